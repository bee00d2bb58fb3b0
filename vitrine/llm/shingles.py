"""Shingle sets and the blocking keys that co-locate similar sets in the same task.

The keys rely on the pigeonhole principle, following Arasu, Ganti and Kaushik (2006). Each set's shingles are
hash-partitioned into buckets. Similar sets differ in few shingles, so some of their buckets must be identical, and
the hash of a whole bucket is a key that unrelated texts almost never share. Unlike MinHash LSH banding, this has no
false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import ragged
from vitrine.llm.words import hash_ngrams, split_words

# Size class c covers sets of up to 2 ** c shingles. The class is stored in the low bits of each key.
SIZE_CLASSES = 64


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle length (`n_words`) and the minimum Jaccard similarity (`threshold`) for two texts to match."""

    n_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, with offsets."""
        words = split_words(pc.ascii_lower(texts))
        shingles, offsets = hash_ngrams(words.hashes(), words.offsets, self.n_words)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], ragged.lengths_to_offsets(
            ragged.segment_sums(is_first[:-1], offsets)
        )

    def keys(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's blocking keys, with offsets. Similar sets share more than `spare_keys` in one size class.

        A pair is matched in the size class of its larger set, so each set emits keys for its own class and every
        larger class that could contain a match. Keys come from the largest buckets: the maximum number that could
        differ, plus `spare_keys`, plus one.
        """
        sizes = np.diff(offsets)
        min_class = _size_class(sizes)
        max_class = _size_class(
            sizes * self.threshold.denominator // self.threshold.numerator
        )
        n_classes = np.where(sizes > 0, max_class - min_class + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), n_classes)
        size_class = ragged.concat_ranges(min_class, n_classes)

        n_buckets = (self._most_differences(1 << size_class) + 1) * 3 // 2
        bucket_offsets = ragged.lengths_to_offsets(n_buckets)
        replicated_shingles = shingles[
            ragged.concat_ranges(offsets[set_ids], sizes[set_ids])
        ]
        bucket_ids = (replicated_shingles >> 33).astype(np.int64) * np.repeat(
            n_buckets, sizes[set_ids]
        ) >> 31
        bucket_ids += np.repeat(bucket_offsets[:-1], sizes[set_ids])
        bucket_positions = ragged.places(bucket_offsets)
        bucket_hashes = ragged.mix64(bucket_positions)
        np.add.at(bucket_hashes, bucket_ids, replicated_shingles)

        inverted_sizes = 255 - np.minimum(
            np.bincount(bucket_ids, minlength=len(bucket_positions)), 255
        )
        ranked = (
            np.sort(
                ragged.owners(bucket_offsets) << 40
                | inverted_sizes << 32
                | bucket_positions
            )
            & 0xFFFFFFFF
        )
        n_keys = (
            self._most_differences(sizes[set_ids]) + self.spare_keys(size_class) + 1
        )
        selected = ranked[
            ragged.concat_ranges(bucket_offsets[:-1], n_keys)
        ] + np.repeat(bucket_offsets[:-1], n_keys)
        keys = bucket_hashes[selected].view(np.int64) & -SIZE_CLASSES | np.repeat(
            size_class, n_keys
        )
        return keys, ragged.lengths_to_offsets(
            ragged.segment_sums(n_keys, ragged.lengths_to_offsets(n_classes))
        )

    def spare_keys(self, size_class: np.ndarray | int) -> np.ndarray | int:
        """Return how many of a set's most frequent keys in a size class can be dropped without missing a match."""
        return (self._most_differences(1 << size_class) + 1) // 8

    def _most_differences(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum size of the symmetric difference between a set of this size and any similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)
