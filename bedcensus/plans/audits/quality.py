"""Read-only data quality metrics for the tables and feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    spark_partition_id,
    trunc,
    when,
)

from bedcensus.functions import parsing
from bedcensus.functions.formatting import normalize_text
from bedcensus.functions.parsing import (
    HHS_MARKERS,
    MISSING_MARKERS,
    SUPPRESSED_MARKERS,
    SUPPRESSED_VALUE,
)
from bedcensus.operators import constraints
from bedcensus.operators.changes import changed_cells, with_stored_values
from bedcensus.operators.constraints import DUPLICATE_KEY, NULL_KEY, UNKNOWN_HOSPITAL
from bedcensus.operators.temporal import latest_per_key
from bedcensus.plans.feeds.cleaning import HHS_TYPED_FIELDS, parse_hhs_fields
from bedcensus.schema import (
    ARRIVAL_ORDER,
    HHS_FIELDS,
    HOSPITALS,
    MEASURES,
    PK,
    SHARED_ATTRIBUTES,
    WEEK,
    Table,
)

# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Enough counters to keep the error in a frequent value's count below 0.2% of the total count.
FREQUENT_VALUE_COUNTERS = 1024
SKETCH_MERGE_GROUPS = 256
HEAVY_HITTER_SHARE = 0.0075


def count_violations(
    name: str,
    rows: DataFrame,
    table: Table,
    hospitals: DataFrame,
    today: date,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each constraint of ``table``. Key uniqueness is checked per ``within`` group."""
    rules = constraints.row_rules(table, today)
    key_stats_df = rows.groupBy(*table.keys, *within).agg(
        count("*").alias("row_count"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    violations = {rule: rule for rule in rules} | {
        DUPLICATE_KEY: f"IF({NULL_KEY} = 0, row_count - 1, 0)"
    }
    if table is not HOSPITALS:
        key_stats_df = constraints.with_unknown_hospital(key_stats_df, hospitals)
        violations[UNKNOWN_HOSPITAL] = f"IF({UNKNOWN_HOSPITAL}, row_count, 0)"
    metrics = {"rows_checked": "row_count", **violations}
    totals_df = key_stats_df.selectExpr(
        f"'{name}' AS table_name",
        *(f"coalesce(sum({expr}), 0) AS {alias}" for alias, expr in metrics.items()),
    )
    return totals_df.unpivot(
        ["table_name", "rows_checked"], list(violations), "rule", "violations"
    ).select("table_name", "rule", "rows_checked", "violations")


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Count suppressed, missing, malformed and usable values per weekly file and field."""

    def classify_field(field: str) -> Column:
        suppressed_sql = f"{field} IN {SUPPRESSED_MARKERS}"
        if field in MEASURES:
            suppressed_sql += f" OR parsed_{field} = {SUPPRESSED_VALUE}"
        kind = when(F.expr(suppressed_sql), "suppressed").when(
            parsing.is_missing(field, MISSING_MARKERS), "missing"
        )
        if field in HHS_TYPED_FIELDS:
            kind = kind.when(isnull(f"parsed_{field}"), "malformed")
        return kind.otherwise("usable").alias(field)

    # There are few distinct combinations of kinds, so aggregate first to reduce the rows to unpivot.
    classified_df = parse_hhs_fields(raw_df).select(
        "file_id", *map(classify_field, HHS_FIELDS)
    )
    pattern_counts_df = classified_df.groupBy("file_id", *HHS_FIELDS).count()
    kinds = ("suppressed", "missing", "malformed", "usable")
    return (
        pattern_counts_df.unpivot(
            ["file_id", "count"], list(HHS_FIELDS), "field", "kind"
        )
        .groupBy("file_id", "field")
        .agg(
            *(F.expr(f"sum(IF(kind = '{kind}', count, 0)) AS {kind}") for kind in kinds)
        )
    )


def id_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct hospital IDs by the combination of sources they appear in, flagged as ``in_<name>``."""
    tagged_dfs = (
        df.selectExpr(PK, f"{1 << bit} AS source")
        for bit, df in enumerate(sources.values())
    )
    ids_df = (
        reduce(DataFrame.union, tagged_dfs)
        .dropna(subset=PK)
        .groupBy(PK)
        .agg(bit_or("source").alias("sources"))
    )
    flags = (
        f"sources & {1 << bit} <> 0 AS in_{name}" for bit, name in enumerate(sources)
    )
    return (
        ids_df.groupBy("sources").count().selectExpr(*flags, "count AS hospital_count")
    )


def feed_disagreements(hhs_df: DataFrame, cms_df: DataFrame) -> DataFrame:
    """Return the shared attributes that differ between each hospital's latest parseable HHS and CMS rows."""
    latest_hhs_df, latest_cms_df = (
        latest_per_key(
            df.filter("NOT is_bad").select(PK, *ARRIVAL_ORDER, *SHARED_ATTRIBUTES), [PK]
        )
        for df in (hhs_df, cms_df)
    )
    joined_df = with_stored_values(
        latest_cms_df, latest_hhs_df, [PK], SHARED_ATTRIBUTES
    )
    diff_df = changed_cells(joined_df, SHARED_ATTRIBUTES, keep=[PK]).toDF(
        PK, "variable", "hhs_value", "cms_value"
    )
    mismatch_kind = (
        when(constraints.has_null(["hhs_value", "cms_value"]), "one_missing")
        .when(normalize_text("hhs_value") == normalize_text("cms_value"), "spelling")
        .otherwise("value")
    )
    return diff_df.withColumn("kind", mismatch_kind)


def find_heavy_hitters(
    raw_df: DataFrame, fields: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find values that make up roughly ``min_share`` or more of a weekly feed field, such as placeholder IDs.

    Builds frequent-items sketches in a single pass, so no input rows are shuffled. Sketches are merged in
    two stages because a large feed produces too many for a single task to merge.
    """
    values_df = raw_df.select(
        *(parsing.missing_to_null(field, HHS_MARKERS).alias(field) for field in fields)
    )
    partial_sketches_df = (
        values_df.unpivot([], list(fields), "field", "value")
        .dropna()
        .groupBy("field", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(value, {FREQUENT_VALUE_COUNTERS}) AS sketch"
            ),
        )
    )
    # At most 1 / min_share values can reach the threshold; double that to allow for sketch error.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENT_VALUE_COUNTERS}), {int(2 / min_share)})"
    return (
        partial_sketches_df.groupBy("field")
        .agg(F.sum("rows").alias("field_rows"), F.expr(top_k_sql).alias("top"))
        .selectExpr("field", "field_rows", "inline(top) AS (value, estimated_rows)")
        .filter(f"estimated_rows >= {min_share} * field_rows")
        .select("field", "value", "field_rows", "estimated_rows")
    )


def estimate_reporting_hospitals(raw_df: DataFrame) -> DataFrame:
    """Estimate the distinct hospitals in the weekly feed by state and month, with subtotals and a grand total.

    Uses HyperLogLog sketches, so the totals merge sketches instead of re-aggregating rows.
    """
    reports_df = raw_df.select(
        parsing.missing_to_null(PK, HHS_MARKERS).alias(PK),
        parsing.missing_to_null("state", HHS_MARKERS).alias("state"),
        WEEK,
    ).dropna(subset=PK)
    sketches_df = (
        reports_df.groupBy("state", WEEK)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(PK, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month_start", trunc(parsing.parse_date(WEEK), "month"))
        .dropna(subset="month_start")
    )
    totals_df = sketches_df.cube("state", "month_start").agg(
        F.expr(
            "array('state_month', 'state', 'month', 'all')[int(grouping_id())] AS scope"
        ),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("hospital_estimate"),
    )
    return totals_df.select(
        "scope", "state", "month_start", "row_count", "hospital_estimate"
    )
