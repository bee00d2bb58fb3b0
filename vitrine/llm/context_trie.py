"""Vectorised prediction by partial matching (PPM; Cleary and Witten, 1984) over arrays of byte n-grams.

An n-gram is a context and the byte after it, packed big-endian into an integer: its lowest byte is the one predicted,
and masking off its highest byte gives the n-gram of the next shorter context. That suffix is its parent in the trie.

A byte is coded in the longest context in which it has occurred. Each longer context that exists adds the cost of an
escape, whose count is its number of distinct bytes (Moffat's method C). The bytes that context could have coded are
then excluded from the shorter one. Below the empty context (order -1), all bytes not yet excluded are equally likely.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from vitrine.llm import ragged


class Level(NamedTuple):
    """Trie nodes for one context length: the sorted n-grams and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    def shortened(self, order: int) -> "Level":
        """Aggregate the counts into the level for contexts of `order` bytes."""
        return Level(*ragged.sum_by_key(suffix(self.grams, order), self.counts))

    def count_of(self, ngrams: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[ragged.find(self.grams, ngrams)]


def suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << 8 * (order + 1)) - 1


def code_lengths(levels: Sequence[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given trie levels indexed by order."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    n_excluded = excluded_counts = np.zeros(len(ngrams), np.int64)
    for order in reversed(range(len(levels))):
        level = levels[order]
        query_ngrams = suffix(ngrams[pending], order)
        context_offsets = ragged.find_run_offsets(level.grams >> 8)
        parent_counts = (
            levels[order - 1].count_of(suffix(level.grams, order - 1))
            if order
            else level.counts
        )
        context_indices = ragged.find(
            level.grams[context_offsets[:-1]] >> 8, query_ngrams >> 8
        )
        context_stats = (
            np.diff(context_offsets),
            ragged.segment_sums(level.counts, context_offsets),
            ragged.segment_sums(parent_counts, context_offsets),
        )
        n_distinct, totals, parent_totals = (
            np.append(values, 0)[context_indices] for values in context_stats
        )

        counts, escape_counts = level.count_of(query_ngrams), n_distinct - n_excluded
        # Escaping costs no bits if the context is unseen or all of its bytes are excluded.
        has_candidates = escape_counts > 0
        probabilities = (
            np.where(counts > 0, counts, escape_counts)[has_candidates]
            / (totals - excluded_counts + escape_counts)[has_candidates]
        )
        bits[pending[has_candidates]] -= np.log2(probabilities)
        pending, n_excluded, excluded_counts = (
            values[counts == 0] for values in (pending, n_distinct, parent_totals)
        )
    bits[pending] += np.log2(256 - n_excluded)
    return bits
