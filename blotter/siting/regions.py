"""Assign districts to precincts within one small region.

Each precinct has an additive *penalty* in kilometres, and each district is assigned to the precinct
that minimizes distance plus penalty. Raising the penalties of overloaded precincts balances the
loads, and the assignment minimizes total distance for the resulting loads (Aurenhammer, Hoffmann
and Aronov, 1998). Districts disconnected from their precinct are reassigned to an adjacent one.
A local search then moves border districts to less loaded precincts while the balance improves.
"""

import sys
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLAN_SCHEMA = "district_no int, prec int"

_PENALTY_ITERATIONS = 400


def make_region_planner(
    detour_km: float, target_load: float
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that maps a region's stations and districts to precinct assignments."""

    def plan_region(members: pa.Table) -> pa.Table:
        members = members.sort_by("number").flatten()
        is_station = members["is_station"].to_numpy()
        stations = members.filter(is_station)
        districts = members.filter(~is_station & is_station.any())
        columns = {"district_no": districts["number"], "prec": stations["number"][:0]}
        if len(districts):
            region = _Region(districts, stations, detour_km, target_load)
            is_connected = region.reconnect()
            while region.move_border_district(is_connected):
                pass
            columns["prec"] = stations["number"].take(region.owners)
        return pa.table(columns)

    return plan_region


def spare_districts(precinct: pa.Table) -> pa.Table:
    """Return the districts that can each be removed without splitting a connected precinct.

    These are all districts except the articulation points, found in one depth-first search.
    """
    adjacency = dict(
        zip(*precinct.select(["district_no", "neighbours"]).to_pydict().values())
    )
    root = min(adjacency)
    preorder = {root: 0}
    low_link = {root: 0}
    cut_counts = Counter({root: -1})
    stack = [(root, iter(adjacency[root] or ()))]
    while stack:
        district, neighbours = stack[-1]
        if (neighbour := next(neighbours, None)) is None:
            stack.pop()
            if stack:
                parent = stack[-1][0]
                low_link[parent] = min(low_link[parent], low_link[district])
                cut_counts[parent] += low_link[district] >= preorder[parent]
        elif neighbour in preorder:
            low_link[district] = min(low_link[district], preorder[neighbour])
        elif neighbour in adjacency:
            preorder[neighbour] = low_link[neighbour] = len(preorder)
            stack.append((neighbour, iter(adjacency[neighbour])))
    removable = [district for district in preorder if not cut_counts[district]]
    return pa.table({"district_no": pa.array(removable, pa.int32())})


class _Region:
    """Districts and stations indexed by row; ``owners`` holds each district's assigned station."""

    def __init__(
        self,
        districts: pa.Table,
        stations: pa.Table,
        detour_km: float,
        target_load: float,
    ):
        deltas = [
            np.subtract.outer(
                districts[f"at.{axis}"].to_numpy(), stations[f"at.{axis}"].to_numpy()
            )
            for axis in "xyz"
        ]
        self._km = np.linalg.norm(deltas, axis=0)
        self._loads = districts["load"].to_numpy()
        self._is_in_reach = self._km <= self._km.min(axis=1, keepdims=True) + detour_km
        row_by_number = {
            number: row for row, number in enumerate(districts["number"].to_pylist())
        }
        self._around = [
            sorted(
                row_by_number[number]
                for number in neighbours or ()
                if number in row_by_number
            )
            for neighbours in districts["neighbours"].to_pylist()
        ]
        edges = [
            (src, dst)
            for src, neighbours in enumerate(self._around)
            for dst in neighbours
        ]
        self._borders = np.array(edges, int).reshape(-1, 2).T
        self.owners = self._by_handicaps(detour_km, target_load)

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self._loads, self._km.shape[1])

    def reconnect(self) -> np.ndarray:
        """Reassign disconnected districts by expanding each precinct's highest-load component.

        Return a mask of the districts that end up connected.
        """
        is_connected = np.zeros(len(self.owners), bool)
        for owner in np.unique(self.owners):
            unvisited = set(np.flatnonzero(self.owners == owner).tolist())
            components = []
            while unvisited:
                components.append(self._take_part(unvisited))
            is_connected[
                max(components, key=lambda component: self._loads[component].sum())
            ] = True
        src, dst = self._borders
        while len(frontier := np.flatnonzero(~is_connected[src] & is_connected[dst])):
            edge = frontier[np.argmin(self.totals()[self.owners[dst[frontier]]])]
            self.owners[src[edge]] = self.owners[dst[edge]]
            is_connected[src[edge]] = True
        return is_connected

    def move_border_district(self, is_connected: np.ndarray) -> bool:
        """Apply the move with the best balance gain per added distance that splits no precinct.

        Return whether a district moved. Every move lowers the sum of squared loads, which
        guarantees termination.
        """
        src, dst = self._borders
        donors = self.owners[src]
        recipients = self.owners[dst]
        totals = self.totals()
        gains = totals[donors] - totals[recipients] - self._loads[src]
        added_km = np.maximum(self._km[src, recipients] - self._km[src, donors], 0)
        moves = np.flatnonzero(
            (gains > 0) & is_connected[src] & self._is_in_reach[src, recipients]
        )
        for move in moves[
            np.argsort(-gains[moves] / (1 + added_km[moves]), kind="stable")
        ]:
            remaining = set(
                np.flatnonzero((self.owners == donors[move]) & is_connected).tolist()
            )
            remaining.remove(src[move])
            if remaining and self._take_part(remaining) and not remaining:
                self.owners[src[move]] = recipients[move]
                return True
        return False

    def _by_handicaps(self, detour_km: float, target_load: float) -> np.ndarray:
        """Tune penalties with a decaying step size and return the most balanced assignment seen."""
        relative_loads = np.minimum(self._loads / target_load, 1)
        penalties = np.zeros(self._km.shape[1])
        best_owners = None
        min_error = np.inf
        initial_step = np.average(
            self._km.min(axis=1).clip(0.1, detour_km), weights=relative_loads
        )
        for iteration in range(_PENALTY_ITERATIONS):
            owners = np.argmin(self._km + penalties, axis=1)
            imbalances = np.bincount(owners, relative_loads, len(penalties)) - 1
            if (error := imbalances @ imbalances) < min_error:
                best_owners, min_error = owners, error
            penalties += initial_step * imbalances.clip(-1, 1) / (1 + iteration / 20)
            penalties = penalties.clip(-detour_km / 2, detour_km / 2)
        return best_owners

    def _take_part(self, districts: set[int]) -> list[int]:
        """Remove one connected component from ``districts`` and return it."""
        component = [min(districts)]
        districts.remove(component[0])
        for row in component:
            neighbours = districts.intersection(self._around[row])
            districts -= neighbours
            component += neighbours
        return component
