"""Signature trees for a set similarity join over a bounded number of sets within a single task.

Each node stores the bitwise OR of its descendants' bitmaps and the range of their set sizes. The intersection of two
nodes' bitmaps is an upper bound on the overlap of any pair of sets below them, so a dual-tree traversal can prune
entire pairs of subtrees. Each token that occurs in two or more sets has its own bit, making the bound exact at the
leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from vitrine.llm import ragged

FAN_OUT = 4
BITMAP_WORDS_PER_STEP = 1 << 19


class Level(NamedTuple):
    """The nodes at one tree level. The children of node i start at index `i * FAN_OUT` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        child_starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, child_starts)
                for reducer, values in zip(reducers, self)
            )
        )


def find_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    is_right: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and overlap of all pairs with Jaccard similarity of at least `threshold`, in bounded batches.

    Each set must be a non-empty segment of sorted, distinct tokens. If the `is_right` mask is given, it splits the
    sets into left and right sides, and only pairs with one set from each side are returned.
    """
    sizes = np.diff(offsets)
    bitmaps = build_shared_token_bitmaps(tokens, offsets)
    # Tokens are hashes, so similar sets usually share their minimum token. Sorting by it groups them under one node.
    order = np.lexsort((sizes, tokens[offsets[:-1]]))
    sides = (
        [order]
        if is_right is None
        else [order[~is_right[order]], order[is_right[order]]]
    )
    if all(map(len, sides)):
        trees = [[Level(bitmaps[side], sizes[side], sizes[side])] for side in sides]
        while any(len(tree[-1].smallest) > 1 for tree in trees):
            trees = [[*tree, tree[-1].parents()] for tree in trees]
        for a, b, overlap in _traverse_trees(trees[0], trees[-1], threshold):
            yield sides[0][a], sides[-1][b], overlap


def build_shared_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per token that occurs in more than one set."""
    tokens = ragged.factorize(tokens)
    is_shared = np.bincount(tokens) > 1
    shared_mask = is_shared[tokens]
    bits = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        ragged.owners(offsets)[shared_mask] * width + (bits >> 6),
        1 << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def _traverse_trees(
    left: list[Level], right: list[Level], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse both trees depth first, processing node pairs in batches."""
    batch_size = max(
        1, BITMAP_WORDS_PER_STEP // (left[0].bitmaps.shape[1] + FAN_OUT**2)
    )
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        a, b, overlap = _prune(left[height], right[height], a, b, threshold)
        if height == 0:
            distinct = a != b if left is right else slice(None)
            yield a[distinct], b[distinct], overlap[distinct]
            continue
        child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a, b = (a[:, None] * FAN_OUT + child_a).ravel(), (
            b[:, None] * FAN_OUT + child_b
        ).ravel()
        is_valid = (a < len(left[height - 1].smallest)) & (
            b < len(right[height - 1].smallest)
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        stack += [
            (height - 1, a[i : i + batch_size], b[i : i + batch_size])
            for i in range(0, len(a), batch_size)
        ]


def _prune(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the node pairs whose Jaccard upper bound (maximum overlap / minimum union) is at least `threshold`."""
    overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(left.largest[a], right.largest[b]))
    union = (
        np.maximum(left.smallest[a], overlap)
        + np.maximum(right.smallest[b], overlap)
        - overlap
    )
    is_candidate = overlap * threshold.denominator >= union * threshold.numerator
    return a[is_candidate], b[is_candidate], overlap[is_candidate]
