"""Exact radius and nearest-neighbour searches, implemented as equi-joins on a spatial grid.

Space is partitioned into cubic cells as wide as the search diameter, so each probe (query point) only checks
eight cells. In a sparse cell, the probe is compared with every point. Dense cells are subdivided recursively,
and a cell entirely inside or outside the radius is resolved from its bounding box without scanning its
points. This avoids an all-pairs comparison even when many points share a location.

Probes and points must have a `position` column built by `functions.geo.to_geo_point`.
"""

import itertools
import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from platewise.operators.keyed import (
    repartition_for_compute,
    skew_safe_join,
    union_batches,
)
from platewise.sources.storage import checkpoint

AXES = ("x", "y", "z")
DENSE_CELL_THRESHOLD = 128
CELL_SPLIT_FACTOR = 4
MIN_CELL_SIZE_M = 1e-4

# Tolerance for bounding-box checks, in metres. Borderline cases fall back to the great-circle distance.
MARGIN_M = 1e-6


def _norm(component: Callable[[str], Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, (length * length for length in map(component, AXES)))
    )


def _distance_to_box(farthest: bool) -> Column:
    """Return the Euclidean distance from a probe to the closest or farthest point of a cell's bounding box."""

    def axis_distance(axis: str) -> Column:
        coord, low, high = (
            F.col(f"{name}.{axis}") for name in ("position", "_low", "_high")
        )
        return (
            F.greatest(coord - low, high - coord)
            if farthest
            else F.greatest(low - coord, coord - high, F.lit(0))
        )

    return _norm(axis_distance)


@dataclass(frozen=True)
class _GridLevel:
    """The cells and points at one subdivision level of the dense top-level cells."""

    cells: DataFrame
    points: DataFrame


@dataclass(frozen=True)
class Grid:
    """Spatial grid for searching within `radius_m` metres (inclusive) among rows matching on the join keys `on`."""

    radius_m: float
    on: Sequence[str] = ()
    crowd: int = DENSE_CELL_THRESHOLD

    @property
    def key(self) -> list[str]:
        """The columns that identify a cell."""
        return [*self.on, "_cell"]

    @property
    def _chord(self) -> float:
        """The chord length corresponding to the great-circle search radius."""
        return 2 * EARTH_RADIUS_M * math.sin(self.radius_m / (2 * EARTH_RADIUS_M))

    def _side(self, depth: int) -> float:
        return 2 * (self.radius_m + MARGIN_M) / CELL_SPLIT_FACTOR**depth

    def _cell(self, depth: int) -> Column:
        return F.xxhash64(
            F.lit(depth),
            *(F.floor(F.col(f"position.{axis}") / self._side(depth)) for axis in AXES),
        )

    def home(self, points: DataFrame) -> DataFrame:
        """Add each point's top-level cell ID as `_cell`."""
        return points.withColumn("_cell", self._cell(0))

    def around(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per top-level cell that its search radius may overlap."""
        min_indices = [
            F.floor(F.col(f"position.{axis}") / self._side(0) - 0.5) for axis in AXES
        ]
        cell_id = F.xxhash64(
            F.lit(0),
            *(
                idx + F.getbit("_corner", F.lit(bit))
                for bit, idx in enumerate(min_indices)
            ),
        )
        corners = probes.withColumn(
            "_corner", F.explode(F.sequence(F.lit(0), F.lit(7)))
        )
        return corners.withColumn("_cell", cell_id).drop("_corner")

    def crowded_cubes(self, cell_points: DataFrame) -> DataFrame:
        """Return the keys of dense cells, those with more than `crowd` points."""
        return checkpoint(
            cell_points.groupBy(*self.key)
            .count()
            .filter(F.col("count") > self.crowd)
            .drop("count")
        )

    def with_representative(self, points: DataFrame, id_column: str) -> DataFrame:
        """Add the minimum ID in each cell as `representative`, using cells whose diagonal fits within the radius.

        All points in such a cell are within the radius of each other, so clustering can treat them as one.
        """
        side = (self._chord - MARGIN_M) / math.sqrt(3)
        binned = points.withColumn(
            "_cell",
            F.array(*(F.floor(F.col(f"position.{axis}") / side) for axis in AXES)),
        )
        representatives = binned.groupBy(*self.key).agg(
            F.min(id_column).alias("representative")
        )
        return skew_safe_join(binned, representatives, self.key, "inner").drop("_cell")

    def pairs(self, cell_probes: DataFrame, cell_points: DataFrame) -> DataFrame:
        """Join probes to points (`near`) on the cell key and keep the pairs within the radius."""
        value_columns = [name for name in cell_points.columns if name not in self.key]
        neighbours = cell_points.select(
            *self.key, F.struct(*value_columns).alias("near")
        )
        origin = F.col("position")
        target = F.col("near.position")
        euclidean = _norm(lambda axis: origin[axis] - target[axis])
        haversine = haversine_distance_m(origin, target)
        is_within_radius = (euclidean <= self._chord + MARGIN_M) & (
            (euclidean <= self._chord - MARGIN_M) | (haversine <= self.radius_m)
        )
        candidates = skew_safe_join(cell_probes, neighbours, self.key, "inner").drop(
            "_cell"
        )
        return candidates.filter(is_within_radius).withColumn("distance_m", haversine)

    def _levels(self, points: DataFrame) -> Iterator[_GridLevel]:
        """Yield successively finer grid levels over the points in dense cells, until every cell is a leaf."""
        diagonal = _norm(lambda axis: F.col(f"_high.{axis}") - F.col(f"_low.{axis}"))
        is_leaf = (F.col("_size") <= self.crowd / CELL_SPLIT_FACTOR) | (
            diagonal < MIN_CELL_SIZE_M
        )
        for depth in itertools.count():
            points = checkpoint(
                points.withColumns(
                    {"_parent": F.col("_cell"), "_cell": self._cell(depth)}
                )
            )
            bounding_boxes = points.groupBy(*self.key, "_parent").agg(
                F.count("*").alias("_size"),
                F.struct(
                    *(F.min(f"position.{axis}").alias(axis) for axis in AXES)
                ).alias("_low"),
                F.struct(
                    *(F.max(f"position.{axis}").alias(axis) for axis in AXES)
                ).alias("_high"),
            )
            cells = checkpoint(
                bounding_boxes.withColumns({"_span": diagonal, "_is_leaf": is_leaf})
            )
            yield _GridLevel(cells, points.drop("_parent"))
            cells_to_split = cells.filter(~F.col("_is_leaf")).select(*self.key)
            if cells_to_split.isEmpty():
                return
            points = skew_safe_join(points, cells_to_split, self.key, "left_semi")

    def _search(
        self,
        probes: DataFrame,
        points: DataFrame,
        prune: Callable[[DataFrame, _GridLevel], DataFrame],
    ) -> DataFrame:
        """Return probe-point pairs from sparse cells and from the unpruned leaves of dense cells.

        At each level, `prune` receives the probe-cell pairs within the radius and returns those still to search.
        """
        cell_probes = self.around(probes)
        cell_points = self.home(points)
        dense_cells = self.crowded_cubes(cell_points)
        if dense_cells.isEmpty():
            return self.pairs(cell_probes, cell_points)

        probe_batches = [
            skew_safe_join(cell_probes, dense_cells, self.key, "left_anti")
        ]
        point_batches = [
            skew_safe_join(cell_points, dense_cells, self.key, "left_anti")
        ]
        frontier = repartition_for_compute(
            skew_safe_join(cell_probes, dense_cells, self.key, "left_semi")
        )
        for level in self._levels(
            skew_safe_join(cell_points, dense_cells, self.key, "left_semi")
        ):
            candidates = (
                skew_safe_join(
                    frontier.withColumnRenamed("_cell", "_parent"),
                    level.cells,
                    [*self.on, "_parent"],
                    "inner",
                )
                .withColumns(
                    {
                        "_closest": _distance_to_box(farthest=False),
                        "_farthest": _distance_to_box(farthest=True),
                    }
                )
                .filter(F.col("_closest") <= self._chord + MARGIN_M)
            )
            unresolved = checkpoint(
                prune(candidates, level).select(*cell_probes.columns, "_is_leaf")
            )
            probe_batches.append(unresolved.filter("_is_leaf").drop("_is_leaf"))
            point_batches.append(level.points)
            frontier = unresolved.filter(~F.col("_is_leaf")).drop("_is_leaf")
        return self.pairs(union_batches(probe_batches), union_batches(point_batches))

    def within_radius(
        self,
        probes: DataFrame,
        points: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return each probe's neighbours within the radius, as rows with a `near` struct for the caller to aggregate.

        `near` is a single point or a pre-aggregated group, and every point in range is covered exactly once.
        Its fields are the `by` columns and the keys of `agg_funcs`, which maps each column to the function that
        aggregates it for a group. All points in a group are within the radius of each other.
        """
        near_columns = [*by, *agg_funcs]
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        cell_matches = []

        def aggregate_contained_cells(
            candidates: DataFrame, level: _GridLevel
        ) -> DataFrame:
            is_contained = F.greatest("_farthest", "_span") <= self._chord - MARGIN_M
            cell_aggregates = level.points.groupBy(*self.key, *by).agg(*aggregates)
            neighbours = cell_aggregates.select(
                *self.key, F.struct(*near_columns).alias("near")
            )
            cell_matches.append(
                skew_safe_join(
                    candidates.filter(is_contained), neighbours, self.key, "inner"
                )
            )
            return candidates.filter(~is_contained)

        point_matches = self._search(probes, points, aggregate_contained_cells)
        near_struct = F.struct(*(f"near.{name}" for name in near_columns)).alias("near")
        return union_batches(
            df.select(*probes.columns, near_struct)
            for df in [point_matches, *cell_matches]
        )

    def closest_candidates(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Return each probe's candidates within the radius (`near`, `distance_m`), including the two nearest and ties.

        Probes must be distinct rows, and points must have distinct positions.
        """

        def prune_distant_cells(candidates: DataFrame, _: _GridLevel) -> DataFrame:
            second_nearest_bound = F.when(F.col("_size") >= 2, F.col("_farthest"))
            tightest_bound = F.min(second_nearest_bound).over(
                Window.partitionBy(*probes.columns)
            )
            bounded = candidates.withColumn(
                "_enough", F.coalesce(tightest_bound, "_closest")
            )
            return bounded.filter(F.col("_closest") <= F.col("_enough") + MARGIN_M)

        return self._search(probes, points, prune_distant_cells)
