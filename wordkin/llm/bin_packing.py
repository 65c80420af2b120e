"""One island of a grouping genetic algorithm, based on Falkenauer, "A hybrid grouping genetic algorithm" (1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Items are sorted by
descending length. Genes are whole bins: crossover and mutation move and eliminate bins, never single items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 8
MAX_DISSOLVED_BINS = 48


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top ``size`` packings, best first. The input may be empty."""
        by_cost = {
            self.cost(packing): packing for packing in population or self.founders(size)
        }
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        for _ in range(generations):
            costs = sorted(by_cost)[:size]
            if int(costs[0]) == lower_bound:
                break
            host, donor = (
                by_cost[costs[i]]
                for i in np.sort(self.random.choice(len(costs), 2, len(costs) < 2))
            )
            child = self.crossover(host, donor)
            mutant = self.mutate(child)
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child,
                self.cost(mutant): mutant,
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a fractional penalty that is lower when free space is concentrated in few bins."""
        fill_ratios = self._fills(packing) / self.capacity
        return len(fill_ratios) + 1 - float(np.mean(fill_ratios**2))

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and exact fills in increasingly random orders.

        Including best-fit decreasing guarantees that the final result is never worse than that baseline.
        """
        empty = np.full(len(self.lengths), UNASSIGNED)
        return [
            self.best_fit(empty),
            *(self._fill_exactly(empty, disorder=0.1 * i) for i in range(size - 1)),
        ]

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, eliminate host bins that share their items, and best-fit the displaced items.

        Prefers the donor bins that most improve an item's bin fill compared with the host.
        """
        donor_fills = self._fills(donor)
        gains = (donor_fills[donor] - self._fills(host)[host] + 1) * self.random.random(
            len(host)
        )
        candidates = np.flatnonzero(donor_fills[donor] >= donor_fills.mean())
        n_injected = min(
            self.random.integers(1, MAX_INJECTED_BINS + 1), len(candidates)
        )
        is_injected = np.isin(
            donor,
            donor[
                candidates[
                    np.argpartition(gains[candidates], -n_injected)[-n_injected:]
                ]
            ],
        )
        remaining = np.where(np.isin(host, host[is_injected]), UNASSIGNED, host)
        return self.best_fit(np.where(is_injected, host.max() + 1 + donor, remaining))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a random sample of bins, weighted by free space, and repack their items into new bins."""
        free_space = self.capacity - self._fills(packing)
        order = np.argsort(
            self.random.exponential(size=len(free_space)) / (free_space + 0.1)
        )
        is_eliminated = np.isin(
            packing, order[: self.random.integers(2, MAX_DISSOLVED_BINS + 1)]
        )
        return self._fill_exactly(
            np.where(is_eliminated, UNASSIGNED, packing),
            disorder=0.2 * self.random.random(),
        )

    def best_fit(self, partial: np.ndarray) -> np.ndarray:
        """Place each unassigned item, longest first, in the tightest bin that fits it, or in a new bin if none does."""
        packing = self._renumbered(partial)
        base = len(partial)
        free_space = self.capacity - self._fills(packing)
        # Encode each bin as free_space * base + bin, so a binary search of the sorted keys finds the best fit.
        keys = np.sort(
            (free_space * base + np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        n_bins = len(free_space)
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        bins = []
        for scaled_length in (self.lengths[unassigned] * base).tolist():
            if (position := bisect_left(keys, scaled_length)) < len(keys):
                key = keys.pop(position)
            else:
                key = self.capacity * base + n_bins
                n_bins = n_bins + 1
            bins.append(key % base)
            if key - scaled_length >= base:
                insort(keys, key - scaled_length)
        packing[unassigned] = bins
        return packing

    def _fill_exactly(self, partial: np.ndarray, disorder: float) -> np.ndarray:
        """Open a bin for each unassigned item in turn, and fill it exactly with one or two more items if possible."""
        packing = self._renumbered(partial)
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        n_bins = int(packing.max()) + 1
        pool = _UnassignedItems(
            self.capacity, unassigned.tolist(), self.lengths[unassigned].tolist()
        )
        order = np.argsort(
            -self.lengths[unassigned]
            * (1 + disorder * self.random.standard_normal(len(unassigned)))
        )
        for length in self.lengths[unassigned[order]].tolist():
            if pool.items[length]:
                free_space = self.capacity
                while length:
                    packing[pool.take(length)] = n_bins
                    free_space -= length
                    length = pool.best_for(free_space)
                n_bins += 1
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _renumbered(self, partial: np.ndarray) -> np.ndarray:
        return np.append(np.cumsum(self._fills(partial) > 0) - 1, UNASSIGNED)[partial]


class _UnassignedItems:
    """Unassigned items grouped by length. A bitset and its bit-reversed copy track the available lengths."""

    def __init__(self, capacity: int, items: list[int], lengths: list[int]):
        self.capacity = capacity
        self.items = defaultdict(list)
        for item, length in zip(items, lengths):
            self.items[length].append(item)
        self.left = sum(1 << length for length in self.items)
        self.mirrored = sum(1 << capacity - length for length in self.items)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            self.left ^= 1 << length
            self.mirrored ^= 1 << self.capacity - length
        return self.items[length].pop()

    def best_for(self, free_space: int) -> int:
        """Return the best available length for ``free_space``, or 0 if none fits.

        Prefers an exact fit, then the shorter of the most balanced pair that fits exactly, then the longest that fits.
        """
        if free_space == 0 or self.left >> free_space & 1:
            return free_space
        half = (
            free_space // 2
            if len(self.items[free_space // 2]) > 1
            else (free_space - 1) // 2
        )
        pairs = (
            self.left
            & (self.mirrored >> self.capacity - free_space)
            & ((1 << half + 1) - 1)
        )
        return max((pairs or self.left & ((1 << free_space) - 1)).bit_length() - 1, 0)
