"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin index. Genetic operators treat whole bins as genes.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 6
_MUTATED_BINS = 3


@dataclass
class Island:
    """A bin packing instance with its own random number generator, so that islands evolve differently."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total size of the items in each bin."""
        return np.bincount(packing - _UNPLACED, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: bin count, then a tiebreaker that concentrates free space to help empty bins."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing: exact order first, then with increasing sort noise."""
        n_items = len(self.sizes)
        orders = (
            np.argsort(-self.sizes * self.random.normal(1, 0.01 * noise, n_items))
            for noise in range(count)
        )
        return [self._best_fit(np.full(n_items, _UNPLACED), order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Return the top `size` packings, best first, after `n_offspring` children or at the bin count lower bound."""
        lower_bound = max(
            -(-self.sizes.sum() // self.capacity),
            np.count_nonzero(2 * self.sizes > self.capacity),
        )
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            ranking = sorted(by_cost)[:size]
            if ranking[0][0] == lower_bound:
                break
            parent_ranks = self.random.integers(len(ranking), size=(2, 2)).min(axis=1)
            child = self.child(*(by_cost[ranking[rank]] for rank in parent_ranks))
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover and mutation: inject well-filled donor bins, drop conflicting bins and reinsert the rest."""
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        fuller_bins = np.unique(donor[donor_fills[donor] > receiver_fills[receiver]])
        candidates = self.random.permutation(fuller_bins)[: 2 * _MAX_INJECTED_BINS]
        selected = candidates[
            np.argsort(-donor_fills[candidates])[
                : self.random.integers(1, _MAX_INJECTED_BINS + 1)
            ]
        ]
        is_injected = np.isin(donor, selected)
        # Mutation drops a few more bins at random, favoring emptier ones.
        mutated = np.argsort(
            (receiver_fills - self.capacity)
            / self.random.exponential(size=len(receiver_fills))
        )[:_MUTATED_BINS]
        in_dropped_bin = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated])
        )
        child = np.where(
            is_injected,
            donor + len(receiver_fills),
            np.where(in_dropped_bin, _UNPLACED, receiver),
        )
        self._trade_up(child)
        unplaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(child, unplaced[np.argsort(-self.sizes[unplaced])])

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unplaced item with a smaller placed item where it fits, increasing that bin's fill."""
        free_space = np.append(self.capacity - self.fills(packing), 0)
        for item in np.flatnonzero(packing == _UNPLACED):
            gains = self.sizes[item] - self.sizes
            gains *= gains <= free_space[packing]
            if gains[evicted := gains.argmax()] > 0:
                free_space[packing[evicted]] -= gains[evicted]
                packing[item], packing[evicted] = packing[evicted], _UNPLACED

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place each item in the fullest bin that fits it, or in a new bin, then renumber the bins consecutively."""
        fills = self.fills(packing)
        partial_bins = np.flatnonzero((fills > 0) & (fills < self.capacity))
        open_bins = sorted(
            zip(
                (self.capacity - fills[partial_bins]).tolist(),
                partial_bins.tolist(),
                strict=True,
            )
        )
        n_bins = len(fills)
        for item, size in zip(items.tolist(), self.sizes[items].tolist(), strict=True):
            if (best_idx := bisect_left(open_bins, (size,))) < len(open_bins):
                free_space, bin_id = open_bins.pop(best_idx)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
