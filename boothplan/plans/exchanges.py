"""Reoptimize the bookings of a fixed-size working set of facilities within their office's remaining capacity.

Arrays have one row per facility and one column per day. A *move* releases one day and books another. The node after
the last day is a dummy node: a move from it adds an event, and a move to it drops one.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# Differences below this fraction of the largest gain are treated as floating-point error.
_GAIN_EPSILON = 1e-13
_PERTURBATION = 1e-6
_CORE_EVENTS = 60
_MAX_RETAINED_CHOICES = 1 << 12


def _find_improving_cycle(
    move_gains: np.ndarray, epsilon: float
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Find a positive-gain cycle with Bellman-Ford. If none exists, the returned path gains are the day prices."""
    dummy_node = len(move_gains) - 1
    path_gains = np.zeros(len(move_gains))
    predecessors = np.full(len(move_gains), dummy_node)
    for _ in move_gains:
        new_gains = path_gains[:, None] + move_gains
        improved = np.flatnonzero(
            new_gains.max(axis=0)[:-1] > path_gains[:-1] + epsilon
        )
        if not improved.size:
            break
        path_gains[improved], predecessors[improved] = (
            new_gains.max(axis=0)[improved],
            new_gains.argmax(axis=0)[improved],
        )
    if not improved.size and new_gains[:, dummy_node].max() <= epsilon:
        return [], path_gains[:-1]
    predecessors[dummy_node], path = new_gains[:, dummy_node].argmax(), [
        improved[0] if improved.size else dummy_node
    ]
    while predecessors[path[-1]] not in path:
        path.append(predecessors[path[-1]])
    return [
        (predecessors[node], node)
        for node in path[path.index(predecessors[path[-1]]) :]
    ], path_gains[:-1]


@dataclass(frozen=True)
class WorkingSet:
    """A subset of facilities, with the daily capacity, goal and budget left after the office's other bookings."""

    targets: np.ndarray
    costs: np.ndarray
    facility_limits: np.ndarray
    daily_room: np.ndarray
    goal: int
    budget: int

    def _totals(self, booked: np.ndarray) -> tuple[int, int]:
        return int(self.targets[booked].sum()), int(self.costs[booked].sum())

    def _merit(self, booked: np.ndarray) -> tuple[bool, int, int, int]:
        contracts, cost = self._totals(booked)
        return cost <= self.budget, min(contracts, self.goal), -cost, -contracts

    def _overshoots(self, booked: np.ndarray) -> bool:
        contracts, cost = self._totals(booked)
        return contracts > self.goal or cost > self.budget

    def _best_at(
        self, yen_price: float, booked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bookings that maximize ``contracts - yen_price * cost``, and the day prices."""
        return deque(self._ascent(yen_price, booked), maxlen=1).pop()

    def _ascent(
        self, yen_price: float, booked: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step toward :meth:`_best_at`, one improving cycle at a time. Every step respects the limits."""
        gains = np.where(
            self.targets > 0, self.targets - yen_price * self.costs, -np.inf
        )
        epsilon = _GAIN_EPSILON * np.abs(gains[self.targets > 0]).max()
        gains = np.pad(gains, ((0, 0), (0, 1)))
        booked = np.pad(booked, ((0, 0), (0, 1)))
        nodes = np.arange(booked.shape[1])
        move_gains = np.zeros((len(nodes), len(nodes)))
        move_facilities = np.zeros((len(nodes), len(nodes)), int)
        stale_nodes = nodes
        while True:
            has_capacity = booked.sum(axis=1) < self.facility_limits
            for node in stale_nodes:
                eligible = np.flatnonzero(
                    booked[:, node] if node < nodes[-1] else has_capacity
                )
                gain_deltas = (
                    np.where(booked[eligible], -np.inf, gains[eligible])
                    - gains[eligible, node, None]
                )
                move_gains[node] = gain_deltas.max(axis=0, initial=-np.inf)
                move_facilities[node] = (
                    eligible[gain_deltas.argmax(axis=0)] if eligible.size else -1
                )
            # Slack edges let a day lose an event without a replacement, or gain one if it has spare capacity.
            is_slack = np.zeros(move_gains.shape, bool)
            is_slack[-1, :-1], is_slack[:-1, -1] = (
                True,
                booked[:, :-1].sum(axis=0) < self.daily_room,
            )
            is_slack &= move_gains < 0
            cycle, day_prices = _find_improving_cycle(
                np.where(is_slack, 0, move_gains), epsilon
            )
            yield booked[:, :-1].copy(), day_prices
            if not cycle:
                return
            applied_moves = [
                (move_facilities[move], *move) for move in cycle if not is_slack[move]
            ]
            for facility, from_day, to_day in applied_moves:
                booked[facility, from_day], booked[facility, to_day] = (
                    False,
                    to_day < nodes[-1],
                )
            facilities, from_day, _ = zip(*applied_moves)
            stale_nodes = {
                nodes[-1],
                *from_day,
                *np.flatnonzero(booked[list(facilities)].any(axis=0)),
            }

    def _fitted(self, booked: np.ndarray, prefer_cheapest: bool) -> np.ndarray:
        """Drop events, highest cost per contract first, until within budget and goal, then greedily add what fits.

        Events are added by lowest cost per contract if ``prefer_cheapest`` is set, otherwise by most contracts.
        """
        booked = booked.copy()
        unit_costs = self.costs / np.maximum(self.targets, 1)
        while booked.any() and self._overshoots(booked):
            booked.flat[np.where(booked, unit_costs, -np.inf).argmax()] = False
        while (totals := self._totals(booked))[0] < self.goal:
            has_capacity = (booked.sum(axis=1) < self.facility_limits)[:, None] & (
                booked.sum(axis=0) < self.daily_room
            )
            candidates = np.flatnonzero(
                has_capacity
                & ~booked
                & (self.targets > 0)
                & (self.costs <= self.budget - totals[1])
            )
            if not candidates.size:
                break
            capped_contracts = np.minimum(
                self.targets.flat[candidates], self.goal - totals[0]
            )
            costs = self.costs.flat[candidates]
            order = np.lexsort(
                (costs, -capped_contracts, costs / capped_contracts * prefer_cheapest)
            )
            booked.flat[candidates[order[0]]] = True
        return booked

    def _trimmed(self, booked: np.ndarray) -> np.ndarray:
        """Drop events that are not needed to reach the goal, most expensive first."""
        booked = booked.copy()
        while (
            is_redundant := booked
            & (self.targets <= self._totals(booked)[0] - self.goal)
        ).any():
            booked.flat[np.where(is_redundant, self.costs, -1).argmax()] = False
        return booked

    def _core(self, booked: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Select the knapsack core: booked and unbooked events with margins nearest zero, raw or scaled by size."""
        events = np.flatnonzero(self.targets > 0)
        sizes = self.targets.flat[events]
        ranks = np.full(len(events), len(events))
        for power, mask in product(
            range(3), (booked.flat[events], ~booked.flat[events])
        ):
            scaled_margins = (
                np.abs(margins.flat[events[mask]]) / sizes[mask].astype(float) ** power
            )
            ranks[mask] = np.minimum(
                ranks[mask], np.argsort(np.argsort(scaled_margins, kind="stable"))
            )
        core = np.argsort(ranks, kind="stable")[:_CORE_EVENTS]
        return events[core[np.argsort(-sizes[core], kind="stable")]]

    def _polished(self, booked: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Reoptimize the knapsack core. If there are too many states, keep the cheapest per bucket of contracts."""
        core = self._core(booked, margins)
        refined = booked.copy()
        refined.flat[core] = False
        capacities = self.facility_limits - refined.sum(
            axis=1
        ), self.daily_room - refined.sum(axis=0)
        bits = 1 << np.arange(len(core))
        core_indices = np.unravel_index(core, booked.shape)
        states = np.array([[0, *self._totals(refined)]])
        for i, event in enumerate(core):
            is_feasible = (states[:, 1] < self.goal) & (
                states[:, 2] <= self.budget - self.costs.flat[event]
            )
            for indices, capacity in zip(core_indices, capacities):
                is_feasible &= (
                    np.bitwise_count(states[:, 0] & bits[indices == indices[i]].sum())
                    < capacity[indices[i]]
                )
            increment = bits[i], self.targets.flat[event], self.costs.flat[event]
            states = np.vstack([states, states[is_feasible] + increment])
            if len(states) > _MAX_RETAINED_CHOICES:
                capped_contracts = np.minimum(states[:, 1], self.goal)
                buckets = -(
                    (capped_contracts - capped_contracts.max())
                    // (np.ptp(capped_contracts) // (_MAX_RETAINED_CHOICES // 2) + 1)
                )
                order = np.lexsort((states[:, 2], buckets))
                states = states[order[np.diff(buckets[order], prepend=-1) > 0]]
        best_index = np.lexsort(
            (states[:, 1], states[:, 2], -np.minimum(states[:, 1], self.goal))
        )[0]
        refined.flat[core] = states[best_index, 0] & bits > 0
        return max(booked, refined, key=self._merit)

    def rebook(self, booked: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Return bookings at least as good as the input, the yen price (contracts per yen), and the day prices.

        The yen price is the slope between two solutions: a lower one within both goal and budget, and an upper one
        that exceeds either. The optimum at that price replaces one of the two until it no longer improves on them. A
        slightly lower price then steps from the lower solution toward the upper one, as far as goal and budget allow.
        """
        yen_price, lower = 0.0, np.zeros_like(booked)
        upper, day_prices = self._best_at(yen_price, booked)
        trial = upper
        while (
            self._overshoots(upper)
            and (delta := np.subtract(self._totals(upper), self._totals(lower))).min()
            > 0
        ):
            yen_price = delta[0] / delta[1]
            trial, day_prices = self._best_at(yen_price, trial)
            extra_contracts, extra_cost = np.subtract(
                self._totals(trial), self._totals(lower)
            ).tolist()
            if extra_contracts * int(delta[1]) <= extra_cost * int(delta[0]):
                break
            lower, upper = (lower, trial) if self._overshoots(trial) else (trial, upper)
        for trial, _ in (
            self._ascent(yen_price * (1 - _PERTURBATION), lower) if yen_price else ()
        ):
            if self._overshoots(trial):
                upper = trial
                break
            lower = trial
        greedy_solutions = (
            self._fitted(start, prefer_cheapest)
            for start in (upper, lower, booked)
            for prefer_cheapest in (True, False)
        )
        margins = self.targets - yen_price * self.costs - day_prices
        best = max([booked, *greedy_solutions], key=self._merit)
        while self._merit(
            refined := self._trimmed(self._polished(best, margins))
        ) > self._merit(best):
            best = refined
        return best, yen_price, day_prices
