"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

All posting lists are split into blocks at the same item ids, as in Dimopoulos, Nepomnyachiy and Suel (2013). Summing
the block maxima of a query's terms gives an upper bound on the score of every item in a block, which prunes most
blocks. In the remaining blocks, WAND advances its cursors from pivot to pivot, vectorized across thousands of queries.
"""

from collections.abc import Iterator

import numpy as np

from vitrine.llm import ragged

BLOCK_ITEMS = 8
BOUNDS_PER_STEP = 1 << 21

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index of (term, item, impact) postings, with unique (term, item) pairs.

    Item ids start at 0 and impacts are integers. A query is a set of terms, and an item's score is the sum of its
    impacts for those terms.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_ITEMS,
    ):
        order = np.lexsort((items, terms))
        self.terms, postings_per_term = ragged.count_by_key(terms)
        self._items = items[order]
        self._impacts = impacts[order]
        self._n_blocks = int(items.max(initial=0)) // block_size + 1
        term_idx = np.repeat(np.arange(len(self.terms)), postings_per_term)
        # Sorted by term and then by item, so that a cursor can skip ahead by binary search.
        self._positions = term_idx * self._n_blocks * block_size + self._items
        self._block_offsets = ragged.find_run_offsets(self._positions // block_size)
        block_starts = self._block_offsets[:-1]
        self._block_numbers = self._items[block_starts] // block_size
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_offsets = ragged.find_run_offsets(term_idx[block_starts])

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Yield (query, item, score) arrays for all items that score at least `threshold`, which must be positive.

        Each query is a segment of `terms`, delimited by `offsets`, containing distinct indices into `self.terms`.
        """
        n_blocks = np.diff(self._term_offsets)[terms]
        cumulative_cost = ragged.lengths_to_offsets(
            ragged.segment_sums(n_blocks, offsets) + self._n_blocks
        )
        for start, stop in ragged.iter_batch_bounds(cumulative_cost, BOUNDS_PER_STEP):
            batch_slice = slice(offsets[start], offsets[stop])
            blocks = ragged.concat_ranges(
                self._term_offsets[terms[batch_slice]], n_blocks[batch_slice]
            )
            # A lane identifies one (query, item block) pair.
            lanes = np.repeat(
                ragged.owners(offsets[start : stop + 1]) * self._n_blocks,
                n_blocks[batch_slice],
            )
            lanes += self._block_numbers[blocks]
            is_candidate = (
                np.bincount(lanes, self._block_maxima[blocks]) >= threshold
            )[lanes]
            for lane, item, score in self._pivot(
                lanes[is_candidate], blocks[is_candidate], threshold
            ):
                yield start + lane // self._n_blocks, item, score

    def _pivot(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per block of postings."""
        cursors = self._block_offsets[blocks]
        while len(cursors):
            order = np.argsort(lanes << 32 | self._items[cursors], kind="stable")
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self._items[cursors]
            offsets = ragged.find_run_offsets(lanes)
            lane_starts = offsets[:-1]
            lane_sizes = np.diff(offsets)

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            upper_bounds = ragged.lengths_to_offsets(self._block_maxima[blocks])
            pivot_idx = (
                np.searchsorted(upper_bounds, upper_bounds[lane_starts] + threshold) - 1
            )
            has_pivot = pivot_idx < offsets[1:]
            pivots = items[np.minimum(pivot_idx, offsets[1:] - 1)]

            is_aligned = has_pivot & (items[lane_starts] == pivots)
            scores = ragged.segment_sums(
                self._impacts[cursors] * (items == np.repeat(pivots, lane_sizes)),
                offsets,
            )
            if (is_hit := is_aligned & (scores >= threshold)).any():
                yield lanes[lane_starts[is_hit]], pivots[is_hit], scores[is_hit]

            distance = np.repeat(pivots + is_aligned, lane_sizes) - items
            is_active = np.repeat(has_pivot, lane_sizes)
            lagging = is_active & (distance > 0)
            cursors[lagging] = np.searchsorted(
                self._positions, self._positions[cursors[lagging]] + distance[lagging]
            )
            is_active &= cursors < self._block_offsets[blocks + 1]
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
