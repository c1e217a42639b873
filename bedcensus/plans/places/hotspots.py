"""Detect COVID hotspot regions on a latitude/longitude grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, min_by

from bedcensus.functions.geo import is_valid_coordinate
from bedcensus.functions.measures import sum_columns, total
from bedcensus.operators.components import connected_components
from bedcensus.schema import ADULT_USED, COVID_USED, PK, WEEK
from bedcensus.sources.scratch import materialize

CELLS_PER_DEGREE = 4
# A cell is a hotspot if COVID patients occupy at least 1 / HOTSPOT_RANK_DIVISOR of its adult beds in use.
HOTSPOT_RANK_DIVISOR = 10

# Cell IDs are row-major within each week. The stride exceeds the grid width to prevent wraparound.
_ROW_STRIDE = 1000 * CELLS_PER_DEGREE
# ID offsets of the eastern and three northern neighbours. Adjacency is symmetric, which covers the other four.
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_hotspot_cells(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Return each week's hotspot grid cells with their hospital counts and bed totals."""
    hospital_cells_df = hospitals.filter(is_valid_coordinate()).selectExpr(
        PK,
        f"int(floor({CELLS_PER_DEGREE} * lat)) AS cell_y",
        f"int(floor({CELLS_PER_DEGREE} * long)) AS cell_x",
    )
    return (
        beds.filter(f"{COVID_USED} IS NOT NULL AND {ADULT_USED} IS NOT NULL")
        .join(hospital_cells_df, PK)
        .groupBy(WEEK, "cell_y", "cell_x")
        .agg(count("*").alias("hospital_count"), *sum_columns(COVID_USED, ADULT_USED))
        .filter(
            f"{COVID_USED} > 0 AND {COVID_USED} * {HOTSPOT_RANK_DIVISOR} >= {ADULT_USED}"
        )
    )


def hotspot_regions(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Merge hotspot cells that share an edge or corner into weekly regions, each identified by its lowest-ID cell."""
    cell_id = expr(
        f"(bigint(unix_date({WEEK})) * {_ROW_STRIDE} + cell_y) * {_ROW_STRIDE} + cell_x"
    )
    cells_df = materialize(
        find_hotspot_cells(hospitals, beds).withColumn("cell", cell_id)
    )
    neighbour_ids_sql = ", ".join(f"cell + {offset}" for offset in _NEIGHBOUR_OFFSETS)
    edges_df = cells_df.selectExpr(
        WEEK, "cell AS origin", f"explode(array({neighbour_ids_sql})) AS neighbour"
    ).join(cells_df.selectExpr("cell AS neighbour"), "neighbour", "left_semi")
    components_df = connected_components(
        edges_df, "origin", "neighbour", near=WEEK
    ).toDF("cell", "root")
    return (
        cells_df.join(components_df, "cell", "left")
        .groupBy(WEEK, coalesce("root", "cell").alias("region"))
        .agg(
            min_by("cell_y", "cell").alias("cell_y"),
            min_by("cell_x", "cell").alias("cell_x"),
            count("*").alias("cell_count"),
            F.sum("hospital_count").alias("hospital_count"),
            total(COVID_USED).alias("covid_cases"),
        )
        .drop("region")
    )
