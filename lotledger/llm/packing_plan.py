"""Plan how to bin-pack pieces into sequences, using only the histogram of piece lengths.

Pieces of equal length are interchangeable, so a plan is a list of layouts, each with a number of copies. Plan size
and planning time depend on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMPLEMENT = 3


@dataclass(frozen=True)
class Layout:
    """A packing pattern shared by ``copies`` sequences, given as ordered ``runs`` of (length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    copies: int

    @property
    def tokens(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.runs)


class PieceInventory:
    """Counts of unassigned pieces, with a subset-sum table for combinations of up to three of them.

    The table is indexed directly by the sum and counts the combinations that reach it. Removing a piece removes
    exactly the combinations that depend on it, so a lookup never returns more pieces of a length than are available.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove them if ``count`` is negative."""
        old_capped_count = min(self.counts[length], MAX_COMPLEMENT)
        self.counts[length] += count
        delta = min(self.counts[length], MAX_COMPLEMENT) - old_capped_count
        sizes = range(1, MAX_COMPLEMENT + 1)
        for _ in range(abs(delta)):
            # The iteration order ensures each size is updated from combinations that exclude this piece.
            for size in reversed(sizes) if delta > 0 else sizes:
                self._ways[size, length:] += (
                    np.sign(delta) * self._ways[size - 1, :-length]
                )

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest piece lengths that sum to ``gap``, or ``None`` if no combination of up to three does."""
        size = next(
            (size for size in range(MAX_COMPLEMENT + 1) if self._ways[size, gap]), None
        )
        return None if size is None else self._combination(gap, size)

    def _combination(self, total: int, size: int) -> list[int] | None:
        """Find ``size`` lengths that sum to ``total``, preferring similar ones to save short pieces for small gaps."""
        if not self._ways[size, total]:
            return None
        if size == 0:
            return []
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[size - 1, total::-1] > 0)
        )
        for length in reversed(lengths[lengths * size <= total].tolist()):
            self.add(length, -1)
            rest = self._combination(total - length, size - 1)
            self.add(length, 1)
            if rest is not None:
                return [*rest, length]
        return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts of at most ``capacity`` tokens that together hold exactly ``counts[length]`` pieces per length."""
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    inventory = PieceInventory(counts, capacity)
    residual_counts = {}
    layouts = []
    while max_length := inventory.longest(capacity):
        if exact_fill := _find_exact_fill(inventory, capacity):
            copies = min(
                int(inventory.counts[length]) // n_pieces
                for length, n_pieces in exact_fill.items()
            )
            layouts.append(Layout(tuple(exact_fill.items()), copies))
            for length, n_pieces in exact_fill.items():
                inventory.add(length, -copies * n_pieces)
        else:
            residual_counts[max_length] = int(inventory.counts[max_length])
            inventory.add(max_length, -residual_counts[max_length])
    return layouts + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack pieces using best-fit decreasing, filling sequences that share a layout in one batch."""
    bins_by_gap: list[tuple[int, tuple, int]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_idx = bisect_left(bins_by_gap, (length,))
            gap, runs, copies = (
                bins_by_gap.pop(best_idx)
                if best_idx < len(bins_by_gap)
                else (capacity, (), n_remaining)
            )
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(copies, n_remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_filled,
                ),
            )
            if runs and n_filled < copies:
                insort(bins_by_gap, (gap, runs, copies - n_filled))
            n_remaining -= per_sequence * n_filled
    return [Layout(runs, copies) for _, runs, copies in bins_by_gap]


def _find_exact_fill(inventory: PieceInventory, capacity: int) -> Counter | None:
    """Find an exact fill by greedily taking the longest piece that fits until the remaining gap has a complement."""
    selected, gap, complement = [], capacity, None
    while complement is None and (length := inventory.longest(gap)):
        inventory.add(length, -1)
        selected.append(length)
        gap -= length
        complement = inventory.complement(gap)
    for length in selected:
        inventory.add(length, 1)
    return None if complement is None else Counter(selected + complement)
