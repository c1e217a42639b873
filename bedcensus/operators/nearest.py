"""Exact nearest-neighbour search within a radius, avoiding all-pairs comparisons in dense areas.

Points are deduplicated by location, and each location is searched through progressively finer grids. Any
site in a cell gives an upper bound on the nearest distance, and cells entirely beyond the best bound are
pruned. Sites are compared individually only in sparse cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bedcensus.functions.geo import cartesian_km, distance_km
from bedcensus.operators.salted import salted_join
from bedcensus.sources.scratch import materialize

# Cells with more sites than this are subdivided. This does not affect the result.
CELL_CAPACITY = 64
# Each level divides the cell edge by 2^_LEVEL_BITS. A 200 km cell shrinks to about a centimetre at the finest level.
_LEVEL_BITS = 2
_MAX_LEVEL = 12
# Distances that are equal to this many decimal places are ties, so pruning uses a slightly wider margin.
_TIE_DECIMAL_PLACES = 6
_MARGIN_KM = 1e-5
_AXES = ("x", "y", "z")


def nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add the nearest site's ``site_id`` and ``distance_km`` to each point, or nulls if none is within the radius.

    Both DataFrames need ``lat`` and ``long``, and ``sites_df`` also needs ``site_id``. Ties are broken by lowest id.
    """
    normalized_df = _with_normalized_coordinates(points_df)
    locations_df = (
        normalized_df.select("spot_lat", "spot_long")
        .distinct()
        .withColumns(cartesian_km("spot_lat", "spot_long"))
    )
    targets_df = (
        _with_normalized_coordinates(sites_df)
        .groupBy("spot_lat", "spot_long")
        .agg(F.min("site_id"))
        .toDF("lat", "long", "site_id")
    )
    grid = _SpatialGrid(radius_km + _MARGIN_KM)
    targets_df = materialize(targets_df.withColumns(cartesian_km()))

    frontier_df = grid.around(locations_df)
    leaf_dfs = []
    for level in range(_MAX_LEVEL + 1):
        cells_df = materialize(
            _prune(frontier_df, grid.cells(targets_df, level), capacity)
        )
        leaf_dfs.append(cells_df.filter("NOT is_crowded"))
        frontier_df = cells_df.filter("is_crowded")
        if frontier_df.isEmpty():
            break

    cell_keys_sql = ", ".join(grid.cell(level) for level in range(len(leaf_dfs)))
    site_cells_df = targets_df.selectExpr(
        "lat", "long", "site_id", f"explode(array({cell_keys_sql})) AS cell"
    )
    nearest_df = (
        reduce(DataFrame.union, leaf_dfs)
        .join(site_cells_df, "cell")
        .withColumn("distance_km", distance_km("spot_lat", "spot_long", "lat", "long"))
        .filter(col("distance_km") <= radius_km)
        .groupBy("spot_lat", "spot_long")
        .agg(
            expr(
                f"min(struct(round(distance_km, {_TIE_DECIMAL_PLACES}), site_id, distance_km)) AS best"
            )
        )
    )
    joined_df = salted_join(
        normalized_df,
        nearest_df,
        ["spot_lat", "spot_long"],
        spread_by=", ".join(points_df.columns),
        how="left",
    )
    return joined_df.select(*points_df.columns, "best.site_id", "best.distance_km")


def _with_normalized_coordinates(df: DataFrame) -> DataFrame:
    # At a pole, all longitudes refer to the same location.
    return df.selectExpr(
        "*", "lat AS spot_lat", "IF(abs(lat) = 90, 0, long) AS spot_long"
    )


class _SpatialGrid:
    """A hierarchical 3D grid of cubic cells.

    Chord distance is a valid proxy for great-circle distance, since it is shorter and increases monotonically with it.
    """

    def __init__(self, reach_km: float):
        self.reach_km = reach_km

    def cell(self, level: int, coords: tuple[str, ...] = _AXES) -> str:
        """Build SQL for the cell containing a point. A top-level cell is as wide as the whole search area."""
        min_edge_km = 2 * self.reach_km / 2 ** (_LEVEL_BITS * _MAX_LEVEL)
        shift = _LEVEL_BITS * (_MAX_LEVEL - level)
        indices = (
            f"shiftright(floor(({c}) / {min_edge_km!r}D), {shift}) AS {axis}"
            for c, axis in zip(coords, _AXES)
        )
        return f"struct({level} AS level, {', '.join(indices)})"

    def around(self, locations_df: DataFrame) -> DataFrame:
        """Pair each location with the eight top-level cells that overlap its search area."""
        offsets = (f"- {self.reach_km!r}D", f"+ {self.reach_km!r}D")
        corners = (
            self.cell(0, (f"x {dx}", f"y {dy}", f"z {dz}"))
            for dx in offsets
            for dy in offsets
            for dz in offsets
        )
        return locations_df.selectExpr(
            "*",
            f"{self.reach_km!r}D AS bound",
            f"explode(array({', '.join(corners)})) AS cell",
        )

    def cells(self, targets_df: DataFrame, level: int) -> DataFrame:
        """Return a level's non-empty cells, each with its parent ``cell``, bounding box and a representative site."""
        extent_exprs = [
            f"{agg}({axis}) AS {agg}_{axis}"
            for agg in ("min", "max", "first")
            for axis in _AXES
        ]
        keys = expr(f"{self.cell(max(level - 1, 0))} AS cell"), expr(
            f"{self.cell(level)} AS part"
        )
        return targets_df.groupBy(*keys).agg(
            count("*").alias("site_count"), *map(expr, extent_exprs)
        )


def _prune(frontier_df: DataFrame, cells_df: DataFrame, capacity: int) -> DataFrame:
    """Descend one grid level, keeping only the cells that may still contain each location's nearest site."""

    def build_norm_sql(offset_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({offset_template.format(axis)}, 2)' for axis in _AXES)})"

    bounds_df = frontier_df.join(cells_df, "cell").selectExpr(
        "spot_lat",
        "spot_long",
        *_AXES,
        "part AS cell",
        f"site_count > {capacity} AND part.level < {_MAX_LEVEL} AS is_crowded",
        f"{build_norm_sql('greatest(min_{0} - {0}, {0} - max_{0}, 0)')} AS gap",
        f"least(bound, {build_norm_sql('first_{0} - {0}')} + {_MARGIN_KM}) AS bound",
    )
    best_bound = F.min("bound").over(Window.partitionBy("spot_lat", "spot_long"))
    return (
        bounds_df.filter("gap <= bound")
        .withColumn("bound", best_bound)
        .filter("gap <= bound")
        .drop("gap")
    )
