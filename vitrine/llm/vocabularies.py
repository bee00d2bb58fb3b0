"""Wrappers for pretrained tokenizers that split texts into pre-tokens and encode each one independently.

No token spans a pre-token boundary, so a text's ids are the concatenated ids of its pre-tokens. Most pre-tokens are
frequent words, so encoding only the distinct ones saves most of the work. The tokenizer file is read on the driver
and serialized with the tasks, so executors do not need a local copy.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from vitrine.llm import ragged
from vitrine.llm.words import (
    Words,
    to_string_array,
    to_python_strings,
    split_at,
    utf8_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "▁"

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


class ByteLevelBpe:
    """A byte-level BPE model from `tokenizers`. Its split pattern never attaches whitespace to the preceding text."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def check_cuts(self) -> None:
        config = json.loads(self._definition)
        splitter = config["pre_tokenizer"] or {}
        is_plain = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        spans_space = any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        if config["normalizer"] or spans_space or not is_plain:
            raise ValueError(
                "only plain byte-level BPE can be cut into pre-tokens safely"
            )

    def strings(self) -> list[str]:
        """Return the text of each token."""
        return [
            self._tokenizer.decode([i], skip_special_tokens=False)
            for i in range(len(self._token_bytes))
        ]

    def split(self, texts: pa.Array) -> Words:
        """Split before ASCII whitespace that follows a non-whitespace character."""
        data, _ = utf8_bytes(texts)
        is_boundary = _IS_ASCII_SPACE[data]
        is_boundary[1:] &= data[:-1] > 32
        non_ascii = np.flatnonzero(is_boundary[2:] & (data[1:-1] > 127))
        is_boundary[non_ascii + 2] = ~np.isin(
            data[non_ascii].astype(int) << 8 | data[non_ascii + 1],
            _UNICODE_SPACE_SUFFIXES,
        )
        return split_at(texts, is_boundary)

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each pre-token, with offsets.

        The library is several times faster on long strings, so adjacent pre-tokens are concatenated wherever `split`
        would separate them again. Pre-token boundaries are then recovered from the byte lengths of the tokens.
        """
        data, offsets = utf8_bytes(pretokens)
        boundaries = offsets[1:-1]
        can_merge = (
            _IS_ASCII_SPACE[data[boundaries]]
            & (data[boundaries - 1] > 32)
            & (data[boundaries - 1] < 128)
        )
        can_merge[::256] = False
        merged = to_python_strings(
            to_string_array(
                data, np.concatenate([[0], boundaries[~can_merge], offsets[-1:]])
            )
        )
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in merged
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), offsets
        )


class SentencePieceBpe:
    """A `sentencepiece` model with no text normalization and no piece where a space follows a non-space character."""

    def __init__(self, definition: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=definition)

    def check_cuts(self) -> None:
        probe = " Ａ  ﬁ\t\n\u00a0é "
        is_verbatim = self._processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        has_byte_fallback = any(
            map(self._processor.is_byte, range(self._processor.vocab_size()))
        )
        if (
            not is_verbatim
            or not has_byte_fallback
            or any(" " in piece.lstrip(" ") for piece in self.strings())
        ):
            raise ValueError(
                "only a verbatim model with byte fallback can be cut into pre-tokens safely"
            )

    def strings(self) -> list[str]:
        """Return the text of each token."""
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    def split(self, texts: pa.Array) -> Words:
        """Prepend the model's dummy prefix space to each non-empty text, then split before each run of spaces."""
        data, offsets = utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 32)
        is_boundary = data == 32
        is_boundary[1:] &= data[:-1] != 32
        return split_at(
            to_string_array(data, offsets + ragged.lengths_to_offsets(non_empty)),
            is_boundary,
        )

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each pre-token, with offsets.

        The leading space is stripped because the library adds it back, except when the remaining text is empty.
        """
        texts = to_python_strings(pc.utf8_slice_codeunits(pretokens, 1))
        space_ids = [self._processor.piece_to_id(SPACE_MARK)]
        encoded = [
            ids or space_ids for ids in self._processor.encode(texts, num_threads=1)
        ]
        return np.fromiter(
            chain.from_iterable(encoded), "<u4"
        ), ragged.lengths_to_offsets(np.fromiter(map(len, encoded), int))


Vocabulary = ByteLevelBpe | SentencePieceBpe


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a `.json` or `.model` tokenizer, raising `ValueError` if its tokens could span a pre-token boundary.

    A relative path is resolved against `directory`, which defaults to the TOKENIZER_DIR environment variable.
    """
    path = Path(
        os.environ.get(TOKENIZER_DIR_ENV_VAR, "") if directory is None else directory,
        filename,
    )
    vocabulary = (SentencePieceBpe if path.suffix == ".model" else ByteLevelBpe)(
        path.read_bytes()
    )
    vocabulary.check_cuts()
    return vocabulary


class CachedEncoder:
    """Pre-token encoder that caches the token ids for the first `max_bytes` of pre-tokens seen by a task."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = 16 << 20):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each pre-token, with offsets. `pretokens` must be distinct."""
        cache_idx = np.full(len(pretokens), -1)
        input_idx = pc.index_in(self._known, pretokens).fill_null(-1).to_numpy()
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = pretokens.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        ids, offsets = self._vocabulary.encode(cache_misses)
        ids = np.append(self._ids, ids)
        offsets = np.append(self._offsets, self._offsets[-1] + offsets[1:])
        if self._known.nbytes + cache_misses.nbytes <= self._max_bytes:
            self._known, self._ids, self._offsets = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
                offsets,
            )
        return ragged.take(ids, offsets, cache_idx)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text, with offsets."""
        pretokens = self._vocabulary.split(texts)
        ids, offsets = ragged.take(*self.encode(pretokens.vocabulary), pretokens.ids)
        return ids, offsets[pretokens.offsets]
