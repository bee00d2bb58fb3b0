"""Set similarity search within one tile of a self-join. Candidates are verified locally, before leaving the task.

Uses prefix filtering: with items sorted by ascending frequency, two similar sets must share two prefix items, so
signatures are pairs of rare items (Wang, Li and Feng, 2012). High-frequency items sort last and generate no
candidates. Large sets partition their items into m classes and pair them only within a class, since two of the
first m + 1 shared items must fall in the same class. This keeps the signature count linear in the set size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from vitrine.operators.coded_sets import (
    iter_batch_slices,
    spans,
    sizes_to_starts,
    unpack,
)

MIN_ITEMS_PER_CLASS = 32
BITMAP_BITS = 256
VALUES_PER_BATCH = 1 << 18
PAIR_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "shared": pa.int32(), "similarity": pa.float64()}
)


def search_tile(
    threshold: Fraction, n_buckets: int, most_partners: int, tile: pa.Table
) -> pa.Table:
    """Return the similar set pairs (`a`, `b`) that share a signature whose rarer item is in the tile's `bucket`.

    If the sets sharing a signature have more than about `most_partners` matches each, they form a dense cluster and
    are not paired. Each member is emitted as `a`, with a null `shared` and the cluster's minimum set ID as `b`.
    """
    return pa.concat_tables(
        [
            PAIR_SCHEMA.empty_table(),
            *_Tile(tile, threshold, n_buckets).search(most_partners),
        ]
    )


class _Tile:
    """Sets sorted by size, with items dictionary-encoded from 0. A row is a set's index in that sort order."""

    def __init__(self, tile: pa.Table, threshold: Fraction, n_buckets: int):
        tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
        self.part, self.whole = threshold.as_integer_ratio()
        self.bucket = tile["bucket"][0].as_py()
        self.n_buckets = n_buckets
        self.ids = tile["set_id"].to_numpy()
        self.sizes = tile["size"].to_numpy().astype(np.int64)
        # A single-block tile compares all pairs. A two-block tile compares only cross-block pairs.
        self.sides = (
            self.ids if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()
        )
        self.codes, self.starts = unpack(tile["packed"], self.sizes), sizes_to_starts(
            self.sizes
        )
        self.items = pa.array(self.codes).dictionary_encode().indices.to_numpy()
        self.n_items = int(self.items.max()) + 1
        item_bits = np.zeros((len(tile), BITMAP_BITS), bool)
        item_bits[
            np.repeat(np.arange(len(tile)), self.sizes), self.items % BITMAP_BITS
        ] = True
        self.bitmaps = np.packbits(item_bits, axis=1).view(np.uint64)

    def search(self, most_partners: int) -> Iterator[pa.Table]:
        min_match_size = -(-self.sizes * self.part // self.whole)
        min_classes = _classes(min_match_size)
        own_classes = _classes(self.sizes)
        # The smaller set in a pair determines the class count, so the larger set tries every feasible count.
        for n_classes in np.unique(own_classes):
            set_rows = np.flatnonzero(
                (min_classes <= n_classes) & (n_classes <= own_classes)
            )
            signatures, rows, max_overlap = self._signatures(
                set_rows, min_match_size[set_rows], n_classes
            )
            is_dense = self._crowded(signatures, rows, most_partners)
            yield self._crowds(signatures[is_dense], rows[is_dense])
            max_match_size = (
                max_overlap * (self.part + self.whole) // self.part - self.sizes[rows]
            )
            max_match_size[own_classes[rows] != n_classes] = 0
            for a, b in self._meetings(
                signatures[~is_dense], rows[~is_dense], max_match_size[~is_dense]
            ):
                match_idx, overlap = self._verify(a, b)
                a, b = a[match_idx], b[match_idx]
                similarity = overlap / (self.sizes[a] + self.sizes[b] - overlap)
                yield pa.table(
                    [self.ids[a], self.ids[b], overlap, similarity], schema=PAIR_SCHEMA
                )

    def _signatures(
        self, set_rows: np.ndarray, min_overlap: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, ...]:
        """Return signature IDs, rows and each row's overlap upper bound at that signature, sorted by ID and row."""
        prefix_lengths = self.sizes[set_rows] - min_overlap + n_classes + 1
        rows = np.repeat(set_rows, prefix_lengths)
        positions = spans(np.zeros_like(prefix_lengths), prefix_lengths)
        # Append the same sentinel to every set so that a single shared item still forms a signature.
        is_sentinel = positions == self.sizes[rows]
        offsets = self.starts[rows] + positions
        codes = np.where(is_sentinel, -1, self.codes.take(offsets, mode="clip"))
        items = np.where(
            is_sentinel, self.n_items, self.items.take(offsets, mode="clip")
        )
        groups = rows
        if n_classes > 1:
            groups = rows * n_classes + codes % n_classes
            order = np.argsort(groups, kind="stable")
            groups = groups[order]
            positions = positions[order]
            codes = codes[order]
            items = items[order]
        first = np.flatnonzero(codes % self.n_buckets == self.bucket)
        pair_counts = np.searchsorted(groups, groups[first], "right") - first - 1
        second = spans(first + 1, pair_counts)
        pair_keys = (
            np.repeat(items[first].astype(np.int64), pair_counts) * (self.n_items + 1)
            + items[second]
        )
        order = np.argsort(pair_keys, kind="stable")
        signatures = np.cumsum(np.diff(pair_keys[order], prepend=-1) > 0) - 1
        second = second[order]
        return (
            signatures,
            rows[second],
            self.sizes[rows[second]] - np.maximum(positions[second] - n_classes, 0),
        )

    def _crowded(
        self, signatures: np.ndarray, rows: np.ndarray, most_partners: int
    ) -> np.ndarray:
        """Flag dense clusters. Each set is checked against one random member, so total hits estimate matches per set."""
        set_counts = np.bincount(signatures)
        probe_idx = np.flatnonzero(set_counts[signatures] > most_partners)
        starts = sizes_to_starts(set_counts)[signatures[probe_idx]]
        counts = set_counts[signatures[probe_idx]]
        hits, _ = self._verify(
            rows[probe_idx], rows[starts + np.random.default_rng(0).integers(counts)]
        )
        return (
            np.bincount(signatures[probe_idx[hits]], minlength=len(set_counts))[
                signatures
            ]
            > most_partners
        )

    def _crowds(self, signatures: np.ndarray, rows: np.ndarray) -> pa.Table:
        _, starts, set_counts = np.unique(
            signatures, return_index=True, return_counts=True
        )
        ids = self.ids[rows]
        members = pa.table(
            {"a": ids, "b": np.repeat(np.minimum.reduceat(ids, starts), set_counts)}
        )
        members = members.group_by(["a", "b"], use_threads=False).aggregate([])
        return pa.table(
            [members["a"], members["b"], *[pa.nulls(len(members))] * 2],
            schema=PAIR_SCHEMA,
        )

    def _meetings(
        self, signatures: np.ndarray, rows: np.ndarray, max_match_size: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate pairs that share a signature, filtered by `max_match_size` and bitmap Hamming distance."""
        keys = signatures * len(self.ids)
        next_idx = np.arange(len(rows)) + 1
        stops = np.searchsorted(
            keys + rows, keys + np.searchsorted(self.sizes, max_match_size, "right")
        )
        candidate_counts = np.maximum(stops - next_idx, 0)
        fingerprints = np.bitwise_xor.reduce(self.bitmaps, axis=1)[rows]
        sizes = self.sizes[rows]
        max_distance = np.minimum(
            self._most_different(sizes + sizes[stops - 1]), 64
        ).astype(np.uint8)
        for batch in iter_batch_slices(candidate_counts, VALUES_PER_BATCH):
            counts = candidate_counts[batch]
            other_idx = spans(next_idx[batch], counts)
            distance = np.bitwise_count(
                np.repeat(fingerprints[batch], counts) ^ fingerprints[other_idx]
            )
            near_idx = np.flatnonzero(
                distance <= np.repeat(max_distance[batch], counts)
            )
            a = np.repeat(rows[batch], counts)[near_idx]
            b = rows[other_idx[near_idx]]
            candidate_idx = self._possible(a, b)
            yield np.divmod(
                np.unique(a[candidate_idx] * len(self.ids) + b[candidate_idx]),
                len(self.ids),
            )

    def _possible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return indices of pairs that may match. Bitmap Hamming distance never exceeds the symmetric difference size."""
        distance = np.bitwise_count(
            self.bitmaps.take(a, axis=0) ^ self.bitmaps.take(b, axis=0)
        ).sum(axis=1)
        is_near = distance <= self._most_different(self.sizes[a] + self.sizes[b])
        return np.flatnonzero(is_near & (self.sides[a] != self.sides[b]))

    def _verify(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and intersection sizes of the pairs that meet the similarity threshold."""
        candidate_idx = self._possible(a, b)
        pairs = np.column_stack([a[candidate_idx], b[candidate_idx]])
        combined_sizes = self.sizes[pairs].sum(axis=1)
        overlap = np.zeros(len(pairs), np.int64)
        for batch in iter_batch_slices(combined_sizes, VALUES_PER_BATCH):
            rows = pairs[batch].ravel()
            counts = combined_sizes[batch]
            items = self.items[spans(self.starts[rows], self.sizes[rows])]
            keys = np.sort(
                np.repeat(np.arange(len(counts)) * self.n_items, counts) + items
            )
            overlap[batch] = np.bincount(
                keys[1:][keys[1:] == keys[:-1]] // self.n_items, minlength=len(counts)
            )
        is_match = combined_sizes - 2 * overlap <= self._most_different(combined_sizes)
        return candidate_idx[is_match], overlap[is_match]

    def _most_different(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (self.whole - self.part) // (self.whole + self.part)


def _classes(sizes: np.ndarray) -> np.ndarray:
    """Return the class count for each set size: 1 below 64 items, then doubling each time the size doubles."""
    return 1 << np.log2(np.maximum(sizes // MIN_ITEMS_PER_CLASS, 1)).astype(np.int64)
