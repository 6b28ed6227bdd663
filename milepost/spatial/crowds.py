"""Range counting for the sites of a dense box, run in memory within one task.

Sites are split k-d tree style on the spatial axes only and stay sorted by time within each node. A node entirely
within a probe's radius answers any time range from prefix sums, so only boundary nodes are searched further.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from milepost.functions.geo import EARTH_RADIUS_MILES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SITES_PER_LEAF = 128
_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class DenseNeighbourSearch:
    """Radius search that prefilters on squared chord length.

    Values up to `surely` match and values above `at_most` do not. In between, the great-circle distance is
    compared with `miles`.
    """

    miles: float
    surely: float
    at_most: float

    def count(self, probe_table: pa.Table, site_table: pa.Table) -> pa.Table:
        """Return the total `weight` and maximum `label` of the sites in range of each `probe`.

        Probes with no match are omitted. Labels must increase with time.
        """
        probes = _as_arrays(probe_table.drop_columns("probe"))
        sites = _as_arrays(site_table.sort_by("label"))
        weights = np.zeros(len(probe_table), np.int64)
        labels = np.zeros(len(probe_table), np.int64)
        time_order = np.argsort(probes["latest"])
        for probe_idx, weight, label in self._search(
            probes, sites, time_order, np.arange(len(site_table))
        ):
            weights[probe_idx] += weight
            labels[probe_idx] = np.maximum(labels[probe_idx], label)
        return pa.table(
            {"probe": probe_table["probe"], "weight": weights, "label": labels}
        ).filter(weights > 0)

    def _search(
        self, probes: dict, sites: dict, probe_idx: np.ndarray, site_idx: np.ndarray
    ) -> Iterator[tuple]:
        times = sites["at"][site_idx]
        points = sites["point"][:, site_idx]
        origins = probes["point"][:, probe_idx]
        start = np.searchsorted(times, probes["earliest"][probe_idx])
        end = np.searchsorted(times, probes["latest"][probe_idx], side="right")
        low = points.min(axis=1, keepdims=True)
        high = points.max(axis=1, keepdims=True)
        min_sq_dist = np.square(np.clip(origins, low, high) - origins).sum(axis=0)
        max_sq_dist = np.square(np.maximum(origins - low, high - origins)).sum(axis=0)

        inside = (start < end) & (max_sq_dist <= self.surely)
        prefix_sums = np.concatenate([[0], np.cumsum(sites["weight"][site_idx])])
        yield probe_idx[inside], prefix_sums[end[inside]] - prefix_sums[
            start[inside]
        ], sites["label"][site_idx[end[inside] - 1]]

        boundary_idx = np.flatnonzero(
            (start < end) & (min_sq_dist <= self.at_most) & ~inside
        )
        if len(site_idx) <= _SITES_PER_LEAF:
            for offset in range(0, len(boundary_idx), _PROBE_BATCH_SIZE):
                batch = boundary_idx[offset : offset + _PROBE_BATCH_SIZE]
                yield self._site_by_site(
                    probes,
                    sites,
                    probe_idx[batch],
                    site_idx[start[batch[0]] : end[batch[-1]]],
                )
        elif len(boundary_idx):
            widest_axis_order = np.argsort(points[np.argmax(high - low)])
            for half in np.array_split(widest_axis_order, 2):
                yield from self._search(
                    probes, sites, probe_idx[boundary_idx], site_idx[np.sort(half)]
                )

    def _site_by_site(
        self, probes: dict, sites: dict, probe_idx: np.ndarray, site_idx: np.ndarray
    ) -> tuple:
        sq_dist = np.square(
            probes["point"][:, probe_idx, None] - sites["point"][:, None, site_idx]
        ).sum(axis=0)
        times = sites["at"][site_idx]
        in_window = (times >= probes["earliest"][probe_idx, None]) & (
            times <= probes["latest"][probe_idx, None]
        )
        in_range = in_window & (sq_dist <= self.at_most)
        i, j = np.nonzero(in_range & (sq_dist > self.surely))
        coords = (
            probes["lat"][probe_idx[i]],
            probes["lng"][probe_idx[i]],
            sites["lat"][site_idx[j]],
            sites["lng"][site_idx[j]],
        )
        in_range[i, j] = _great_circle_miles(*coords) <= self.miles
        return (
            probe_idx,
            in_range @ sites["weight"][site_idx],
            (in_range * sites["label"][site_idx]).max(axis=1),
        )


def _as_arrays(table: pa.Table) -> dict[str, np.ndarray]:
    columns = {name: table[name].to_numpy() for name in table.column_names}
    return columns | {"point": np.stack([columns[axis] for axis in "xyz"])}


def _great_circle_miles(
    lat_a: np.ndarray, lng_a: np.ndarray, lat_b: np.ndarray, lng_b: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(lat_b - lat_a) / 2) ** 2
    lng_term = np.sin(np.radians(lng_b - lng_a) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * lng_term
    )
    return np.arcsin(np.sqrt(haversine)) * (2 * EARTH_RADIUS_MILES)
