"""Operators of a grouping genetic algorithm for bin packing (after Falkenauer, 1996), for a single island.

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0. Genes
are whole bins, so the bins that a child inherits from a parent stay well filled.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
POPULATION_SIZE = 4
# Number of bins injected per crossover and eliminated per mutation.
INJECTED_BINS = 4
ELIMINATED_BINS = 4


@dataclass
class Island:
    """An independent search for a packing of ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing != UNASSIGNED
        return np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )

    def rank(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the fitness key (lower is better): fewer bins, then concentrated free space, which helps empty a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count: all tokens must fit, and items over half capacity cannot share a bin."""
        return max(
            -(-int(self.lengths.sum()) // self.capacity),
            int((2 * self.lengths > self.capacity).sum()),
        )

    def _longest_first(self, packing: np.ndarray) -> np.ndarray:
        unassigned = self.random.permutation(np.flatnonzero(packing == UNASSIGNED))
        return unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]

    def best_fit(self, packing: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Place each unassigned item, in the given order, into the fullest bin that can hold it."""
        free_space = self.capacity - self.loads(packing)
        min_length = int(self.lengths[order].min(initial=self.capacity))
        usable_bins = np.flatnonzero(free_space >= min_length)
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[order].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                remaining, bin_id = open_bins.pop(index)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if remaining - length >= min_length:
                insort(open_bins, (remaining - length, bin_id))
        packing = packing.copy()
        packing[order] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the shorter item that gives the tightest fit, then best-fit the rest."""
        free_space = np.append(self.capacity - self.loads(packing), 0)
        for item in self._longest_first(packing).tolist():
            gain = self.lengths[item] - self.lengths
            free_after_swap = free_space[packing] - gain
            candidates = np.flatnonzero((gain > 0) & (free_after_swap >= 0))
            if len(candidates):
                evicted = candidates[free_after_swap[candidates].argmin()]
                free_space[packing[evicted]] = free_after_swap[evicted]
                packing[item], packing[evicted] = packing[evicted], UNASSIGNED
        return self.best_fit(packing, self._longest_first(packing))

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        count = min(count, np.count_nonzero(weights))
        return self.random.choice(
            len(weights), count, replace=False, p=weights / weights.sum()
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop the receiver bins that contain the same items, and repair.

        Donor bins are weighted by the free space in the receiver bins that currently hold their items.
        """
        donor_loads = self.loads(donor)
        receiver_free_space = self.capacity - self.loads(receiver)
        is_well_filled = donor_loads >= np.median(donor_loads)
        weights = is_well_filled * (
            np.bincount(donor, receiver_free_space[receiver]) + 1
        )
        is_injected = np.isin(donor, self._draw(weights, INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = (
            len(receiver_free_space)
            + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few random bins, weighted by free space, and repair."""
        eliminated_bins = self._draw(
            self.capacity - self.loads(packing) + 1, ELIMINATED_BINS
        )
        return self._repair(
            np.where(np.isin(packing, eliminated_bins), UNASSIGNED, packing)
        )

    def _exactly_filled(self) -> np.ndarray:
        """Build full bins, longest item first, closing each with one or two items; other items stay unassigned."""
        packing = np.full(len(self.lengths), UNASSIGNED)
        n_bins = 0
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        items_by_length = self._longest_first(packing)[::-1]
        offsets = np.cumsum(counts) - counts

        def choose_next_length(free_space: int) -> int:
            pair_counts = (
                counts[: free_space + 1] * counts[free_space::-1]
                if free_space < self.capacity
                else np.zeros(1)
            )
            if counts[free_space] or not pair_counts.any():
                return int(np.flatnonzero(counts[: free_space + 1]).max(initial=0))
            return int(pair_counts.argmax())

        while counts.any():
            free_space, bin_items = self.capacity, []
            while length := choose_next_length(free_space):
                counts[length] -= 1
                free_space -= length
                bin_items.append(items_by_length[offsets[length] + counts[length]])
            if not free_space:
                packing[bin_items], n_bins = n_bins, n_bins + 1
        return packing

    def founders(self) -> list[np.ndarray]:
        """Return the initial population, starting with the best-fit decreasing packing.

        Unless that is provably optimal, add random-order packings and one seeded with exactly filled bins.
        """
        empty = np.full(len(self.lengths), UNASSIGNED)
        best_fit_decreasing = self.best_fit(empty, self._longest_first(empty))
        if best_fit_decreasing.max() + 1 == self.fewest_bins():
            return [best_fit_decreasing]
        random_packings = [
            self.best_fit(empty, self.random.permutation(len(empty)))
            for _ in range(POPULATION_SIZE - 2)
        ]
        partial_packing = self._exactly_filled()
        return [
            best_fit_decreasing,
            *random_packings,
            self.best_fit(partial_packing, self._longest_first(partial_packing)),
        ]

    def evolve(self, packings: list[np.ndarray], generations: int) -> list[np.ndarray]:
        """Evolve the population and return it fittest first, stopping early if a packing is provably optimal."""
        population, lower_bound = {
            self.rank(packing): packing for packing in packings
        }, self.fewest_bins()
        for _ in range(generations):
            ranks = sorted(population)[:POPULATION_SIZE]
            if ranks[0][0] == lower_bound:
                break
            population = {rank: population[rank] for rank in ranks}
            first, second, donor = self.random.integers(len(ranks), size=3)
            child = self.crossover(
                population[ranks[min(first, second)]], population[ranks[donor]]
            )
            population |= {
                self.rank(packing): packing for packing in (child, self.mutate(child))
            }
        return [population[rank] for rank in sorted(population)[:POPULATION_SIZE]]
