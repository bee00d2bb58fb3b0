"""Vectorized word tokenization for batches of text, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import ragged

# Byte lookup table that maps non-alphanumeric ASCII to a space and leaves all other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
# Unicode scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_GRAM_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text i are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike `ids`, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = ragged.lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms so that matching ignores case and punctuation.

    In scripts written without spaces, each character is a term.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    return split_words(to_string_array(_PUNCTUATION_TO_SPACE[data], offsets))


def split_at(texts: pa.Array, split_mask: np.ndarray) -> Words:
    """Split texts before each byte flagged in `split_mask`, preserving all bytes."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = to_string_array(data, starts).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_python_strings(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(strings)
    return ragged.mix64(
        ragged.segment_sums(
            ragged.mix64(ragged.places(offsets) << 8 | data), offsets, np.uint64
        )
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's word n-gram hashes, with offsets. A non-empty segment shorter than `n` yields one hash."""
    lengths = np.diff(offsets)
    # Pad with zeros so that no n-gram spans two segments.
    starts = offsets[:-1] + np.arange(len(lengths)) * n
    padded = np.zeros(offsets[-1] + (len(lengths) + 1) * n, np.uint64)
    padded[ragged.concat_ranges(starts, lengths)] = hashes
    ngrams = padded[:-n].copy()
    for shift in range(1, n):
        ngrams *= _GRAM_MULTIPLIER
        ngrams += padded[shift : shift - n]
    ngram_counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    return ragged.mix64(
        ngrams[ragged.concat_ranges(starts, ngram_counts)]
    ), ragged.lengths_to_offsets(ngram_counts)
