"""Spaced seeds (hashes of word windows that skip fixed positions) and a size-bounded Bloom filter to store them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftrightunsigned

from shelflife.llm.characters import GOLDEN_RATIO_64

_CELLS_PER_SEED = 16
#: Offsets of the 6-bit fields in a seed that select its bits within a cell. The higher bits select the cell.
_BIT_FIELD_OFFSETS = (6, 12, 18, 24, 30)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    An overlap is ``window`` consecutive words of a test item with at most ``substitutions`` words replaced. Shorter
    items must match exactly and in full, and items with fewer than ``shortest_item`` words are ignored.

    In a mask, ``1`` marks a hashed word and ``0`` an ignored one. The masks must be lossless as defined by Kucherov et
    al., "Multiseed lossless filtration" (2005): for any substituted positions, some mask placement avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.shortest_item <= self.window:
            raise ValueError("shortest_item must hold a mask and not exceed the window")
        placements = [
            {shift + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {replaced}"
                )

    def matches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield every valid overlap pattern as its width in words and the positions that must match."""
        for width in range(self.shortest_item, self.window + 1):
            num_matches = width - self.substitutions if width == self.window else width
            yield from (
                (width, np.array(positions, np.int32))
                for positions in combinations(range(width), num_matches)
            )

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the seed hashes, with one row per mask and one column per start position in ``word_hashes``."""
        padded = np.append(word_hashes, np.zeros(max(map(len, self.masks)), np.uint64))
        seeds = np.empty((len(self.masks), len(word_hashes)), np.uint64)
        for mask_index, (seed, mask) in enumerate(zip(seeds, self.masks, strict=True)):
            seed.fill(mask_index)
            for position in _hashed_positions(mask):
                seed += padded[position : position + len(word_hashes)]
                seed *= np.uint64(GOLDEN_RATIO_64)
        return seeds


@dataclass(frozen=True)
class SeedBloomFilter:
    """A blocked Bloom filter that stores all of a seed's bits in one 64-bit cell. It has no false negatives."""

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, seeds: DataFrame, max_bytes: int) -> SeedBloomFilter:
        """Build the filter in Spark from the ``seed`` column.

        The size is capped at ``max_bytes``, beyond which the false positive rate increases.
        """
        max_cells = min(seeds.count() * _CELLS_PER_SEED * 2, max_bytes // 8)
        shift = 64 - max(max_cells.bit_length() - 1, 1)
        one, bitmask = lit(1).cast("long"), lit(0)
        for offset in _BIT_FIELD_OFFSETS:
            bit_index = shiftrightunsigned("seed", offset).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
        nonzero_cells = (
            seeds.groupBy(shiftrightunsigned("seed", shift))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        cells = np.zeros(1 << 64 - shift, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(cells.view(np.uint64), shift)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        cells = self.cells.take((seeds >> self.shift).view(np.int64)).ravel()
        candidates = np.flatnonzero(cells != 0)
        for offset in _BIT_FIELD_OFFSETS:
            candidates = candidates[
                cells[candidates] >> (seeds.ravel()[candidates] >> offset & 63) & 1 == 1
            ]
        might_contain = np.zeros(seeds.shape, bool)
        might_contain.flat[candidates] = True
        return might_contain


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "1"]
