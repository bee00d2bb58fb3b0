"""Adaptive prediction by partial matching (PPM): each text starts with an empty trie, updated after every coded byte.

Escapes and exclusion work as in `context_trie`, but the trie is not built byte by byte. A node's count at a given
position is its number of earlier visits, so sorting the visits gives the counts for all positions at once.
"""

import numpy as np

from vitrine.llm import ragged

EXCLUSIONS_PER_STEP = 1 << 20


class _NodeVisits:
    """Visit index for one trie level: the node at each position, and the number of `earlier` visits to that node."""

    def __init__(self, keys: np.ndarray):
        self.nodes = ragged.factorize(keys)
        self._visits = np.sort(self.nodes << 32 | np.arange(len(keys)))
        self._offsets = ragged.find_run_offsets(self._visits >> 32)
        self.earlier = np.empty(len(keys), np.int64)
        self.earlier[self.by_node()] = ragged.places(self._offsets)

    def by_node(self) -> np.ndarray:
        """Return all positions, sorted by node and then by position."""
        return self._visits & 0xFFFFFFFF

    def before(self, nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the visits to each node before the corresponding position."""
        return (
            np.searchsorted(self._visits, nodes << 32 | positions)
            - self._offsets[nodes]
        )


def adaptive_code_lengths(
    ngrams: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given only the preceding n-grams in its segment."""
    levels = [ragged.owners(offsets).astype(np.int32)]
    for length in range(1, order + 1):
        levels.append(
            ragged.factorize(
                levels[-1].astype(np.int64) << 8 | ngrams >> 8 * length & 255
            ).astype(np.int32)
        )

    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    n_excluded = np.zeros(len(ngrams), np.int64)
    while levels:
        contexts = _NodeVisits(levels.pop())
        symbols = _NodeVisits(contexts.nodes << 8 | ngrams & 255)
        n_distinct, escape_positions = _find_first_occurrences(contexts, symbols)
        counts = symbols.earlier[pending]
        escape_counts = n_distinct[pending] - n_excluded
        totals = contexts.earlier[pending] - _excluded_counts(
            symbols, pending, n_excluded
        )
        has_candidates = escape_counts > 0
        bits[pending[has_candidates]] -= np.log2(
            np.where(counts > 0, counts, escape_counts)[has_candidates]
            / (totals + escape_counts)[has_candidates]
        )
        pending = escape_positions
        n_excluded = n_distinct[escape_positions]
    bits[pending] += np.log2(256 - n_excluded)
    return bits


def _find_first_occurrences(
    contexts: _NodeVisits, symbols: _NodeVisits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prior distinct byte count of each position's context, and first-occurrence positions by context."""
    positions = contexts.by_node()
    is_new = symbols.earlier[positions] == 0
    prefix_sums = ragged.lengths_to_offsets(is_new)[:-1]
    n_distinct = np.empty(len(positions), np.int64)
    n_distinct[positions] = (
        prefix_sums
        - prefix_sums[np.arange(len(positions)) - contexts.earlier[positions]]
    )
    return n_distinct, positions[is_new]


def _excluded_counts(
    symbols: _NodeVisits, pending: np.ndarray, n_excluded: np.ndarray
) -> np.ndarray:
    """Return the total count of each pending position's excluded bytes in the current, shorter context.

    The excluded bytes are those at the `n_excluded` positions immediately before it in `pending`.
    """
    totals = np.zeros(len(pending), np.int64)
    for start, stop in ragged.iter_batch_bounds(
        ragged.lengths_to_offsets(n_excluded), EXCLUSIONS_PER_STEP
    ):
        sizes = n_excluded[start:stop]
        excluded_nodes = symbols.nodes[
            pending[ragged.concat_ranges(np.arange(start, stop) - sizes, sizes)]
        ]
        counts = symbols.before(excluded_nodes, np.repeat(pending[start:stop], sizes))
        totals[start:stop] = ragged.segment_sums(
            counts, ragged.lengths_to_offsets(sizes)
        )
    return totals
