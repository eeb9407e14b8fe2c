"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen 2003, Kärkkäinen 2007).

Suffixes whose start position modulo the period is in the cover are sampled and ranked first. For any
two suffixes, some offset smaller than the period moves both to sampled positions. If their first
``PERIOD`` bytes are equal, one rank comparison therefore orders them, however long their common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillstream.llm.batches import sliding_uint64_view

# Every residue modulo 64 is the difference of two cover elements.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BLOCK_SUFFIXES = 1 << 15

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_COVER_SLOT = np.cumsum(_IN_COVER) - 1
_IN_COVER_AT_OFFSET = _IN_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_STEP_TO_COVER = (_IN_COVER_AT_OFFSET[:, None] & _IN_COVER_AT_OFFSET[None, :]).argmax(
    axis=2
)


class _PartialOrder:
    """Partially sorted suffixes. ``tied`` marks those still tied with their predecessor."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        """Sort by the first ``PERIOD`` bytes, eight at a time."""
        self.suffixes = suffixes.copy()
        self.tied = np.arange(len(suffixes)) > 0
        for depth in range(0, PERIOD, 8):
            tied_indices = self.open_places()
            self.refine(
                tied_indices,
                keys[self.suffixes[tied_indices] + depth].astype(np.uint64),
            )

    def open_places(self) -> np.ndarray:
        return np.flatnonzero(self.tied | np.roll(self.tied, -1))

    def refine(self, tied_indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort each run of ties, given one sort key per entry in ``tied_indices``."""
        tied = self.tied[tied_indices]
        run_ids = np.cumsum(~tied)
        needs_sort = np.zeros(len(tied_indices) + 1, bool)
        needs_sort[run_ids[1:][tied[1:] & (keys[1:] != keys[:-1])]] = True
        to_sort = np.flatnonzero(needs_sort[run_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[
            np.sort(run_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.suffixes[tied_indices[to_sort]] = self.suffixes[tied_indices[order]]
        self.tied[tied_indices[to_sort[1:]]] &= keys[order[1:]] == keys[order[:-1]]


class _CoverRanks:
    """Relative ranks of the sampled suffixes, computed by prefix doubling."""

    def __init__(self, keys: np.ndarray, size: int):
        sample = np.add.outer(np.arange(0, size, PERIOD), COVER).ravel()
        order = _PartialOrder(sample[sample < size], keys)
        self.size = size
        self.ranks = np.zeros(len(sample), np.int32)
        depth = PERIOD
        while True:
            self.ranks[self._slots(order.suffixes)] = np.cumsum(~order.tied)
            tied_indices = order.open_places()
            if not len(tied_indices):
                break
            order.refine(tied_indices, self.at(order.suffixes[tied_indices] + depth))
            depth *= 2

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sampled ranks. They decrease past the end of the text, so a suffix sorts before its extensions."""
        return np.where(
            positions < self.size,
            self.ranks.take(self._slots(positions), mode="clip"),
            self.size - positions,
        )

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        step = _STEP_TO_COVER[left % PERIOD, right % PERIOD]
        return np.sign(self.at(left + step) - self.at(right + step))

    @staticmethod
    def _slots(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _COVER_SLOT[positions % PERIOD]


def iter_sorted_suffix_blocks(
    data: np.ndarray, suffixes: np.ndarray, block_size: int = BLOCK_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the given suffixes of a byte string in lexicographic order, one block at a time.

    Only the sample ranks and one block's sort keys are in memory at a time. Blocks contain about
    ``block_size`` suffixes, and suffixes with the same first two bytes always share a block.
    """
    keys = sliding_uint64_view(data, beyond=PERIOD)
    ranks = _CoverRanks(keys, len(data))
    prefixes = (keys[suffixes] >> np.uint64(48)).astype(np.uint16)
    prefix_to_block = np.unique(
        np.cumsum(np.bincount(prefixes)) // block_size, return_inverse=True
    )[1]
    block_ids = prefix_to_block.astype(np.uint16)[prefixes]
    rng = np.random.default_rng(0)
    for block_id in range(prefix_to_block.max(initial=-1) + 1):
        order = _PartialOrder(suffixes[block_ids == block_id], keys)
        # Quicksort all runs of ties at once, with a separate pivot per run.
        while len(tied_indices := order.open_places()):
            run_starts = np.flatnonzero(~order.tied[tied_indices])
            run_lengths = np.diff(run_starts, append=len(tied_indices))
            tied_suffixes = order.suffixes[tied_indices]
            order.refine(
                tied_indices,
                ranks.compare(
                    tied_suffixes,
                    np.repeat(
                        tied_suffixes[run_starts + rng.integers(run_lengths)],
                        run_lengths,
                    ),
                ),
            )
        yield order.suffixes
