"""Hierarchical sequence packing of a bounded document pool, following Yao et al. (2025). Uses only document lengths."""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of `length` tokens from a document, beginning at token offset `start`."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """A packed training sequence with its context size, training step, data-parallel rank and pieces."""

    tier: int
    step: int
    rank: int
    pieces: list[Piece]


@dataclass(frozen=True)
class PackingPlan:
    """Sequence packing configuration.

    `tiers` are the context sizes. In each step, each of the `ranks` workers trains on `step_tokens` tokens of one tier.
    """

    tiers: Sequence[int] = (256, 512, 1024)
    ranks: int = 8
    step_tokens: int = 4096

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or min(self.tiers) < 1
            or self.ranks < 1
            or self.step_tokens < max(self.tiers)
        ):
            raise ValueError(
                "packing needs a positive tier, a rank, and steps that hold the longest tier"
            )

    def windows(self, lengths: Sequence[int]) -> Iterator[Window]:
        """Yield windows that cover every token exactly once. Only the pool's last window may be partially filled.

        Documents longer than the largest tier are first split into full windows and a remainder. Each piece belongs
        to the smallest tier that fits it, and tiers are packed from largest to smallest. A window is filled greedily
        with the longest pieces that fit, first from its own tier and then from smaller ones. The shortest pending
        piece is split only when no piece fits the remaining capacity.
        """
        tiers = sorted(set(self.tiers), reverse=True)
        pending = _PendingPieces()
        for doc_index, length in enumerate(lengths):
            for start in range(0, length, tiers[0]):
                pending.add(Piece(doc_index, start, min(tiers[0], length - start)))
        step = 0
        for tier, next_tier in zip(tiers, [*tiers[1:], 0]):
            packed_windows = []
            while pending.longest() > next_tier:
                packed_windows.append(pending.fill(tier))
            # Sort windows by cost before batching them into steps, to balance load across ranks and avoid stragglers.
            packed_windows.sort(key=attention_cost, reverse=True)
            windows_per_step = self.ranks * (self.step_tokens // tier)
            for step_start in range(0, len(packed_windows), windows_per_step):
                for index, pieces in enumerate(
                    packed_windows[step_start : step_start + windows_per_step]
                ):
                    round_index, rank = divmod(index, self.ranks)
                    yield Window(
                        tier,
                        step,
                        self.ranks - 1 - rank if round_index % 2 else rank,
                        pieces,
                    )
                step += 1


def attention_cost(pieces: Sequence[Piece]) -> int:
    """Estimate a window's cost as the sum of squared piece lengths, since attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in pieces)


class _PendingPieces:
    """Unassigned pieces, indexed by length. A piece belongs to a tier if it is too long for the next smaller tier."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def longest(self) -> int:
        return self._lengths[-1] if self._lengths else 0

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def fill(self, capacity: int) -> list[Piece]:
        pieces = []
        while capacity and self._lengths:
            piece = self._pop(max(bisect_right(self._lengths, capacity) - 1, 0))
            if piece.length > capacity:
                self.add(
                    Piece(
                        piece.document, piece.start + capacity, piece.length - capacity
                    )
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        return pieces

    def _pop(self, index: int) -> Piece:
        pieces = self._pieces[self._lengths[index]]
        if len(pieces) == 1:
            del self._lengths[index]
        return pieces.pop()
