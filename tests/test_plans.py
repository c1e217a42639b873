"""Tests for the query plan properties that performance at scale depends on: pruning, partial aggregation and skew handling."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, spark_partition_id

from bedcensus.operators.changes import changed_cells, with_stored_values
from bedcensus.operators.key_filter import with_bloom_filter_flag
from bedcensus.operators.salted import with_group_aggregates
from bedcensus.operators.temporal import with_previous
from bedcensus.plans.analyses import publish_analyses
from bedcensus.plans.dates import LOAD_DATE, REPORT_DATE
from bedcensus.plans.feeds.cleaning import clean_hhs, is_valid_report
from bedcensus.plans.loading.deliveries import (
    IS_REPEATED,
    LOADED,
    DeliveredFile,
    DeliveryBatch,
    hhs_deliveries,
)
from bedcensus.plans.loading.load import load
from bedcensus.plans.loading.targets import (
    filter_to_delivered_hospitals,
    plan_merge,
    find_target,
)
from bedcensus.plans.reports import publishing, weekly
from bedcensus.plans.trends import capacity, ratings
from bedcensus.schema import (
    BEDS,
    CMS,
    COVID_USED,
    HHS,
    HHS_FEED,
    HHS_HEADERS,
    HOSPITALS,
    PK,
    QUALITY,
    WAREHOUSE_TABLES,
    WEEK,
)
from bedcensus.sources.csv_files import read_by_header
from bedcensus.sources.scratch import bucketed_copy
from bedcensus.sources.tables import read_table
from bedcensus.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    bed_row,
    day,
    make_df,
    hhs_row,
    hospital,
    settings,
    measure_shuffle_bytes,
    to_tuples,
    write_csv,
)

# Spark's default AQE skew join handling, with thresholds scaled down for small tables.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture(scope="module")
def stocked(spark, data_root):
    warehouse = Warehouse.create(spark)
    for table in WAREHOUSE_TABLES:
        warehouse.publish(table.name, read_table(spark, data_root / "sf0.001", table))
    return warehouse


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_weekly_report_prunes_partitions_and_columns(stocked, plan):
    plan_text = plan(weekly.covid_by_city(*stocked.tables()[:2], REPORT_DATE))
    assert re.search(rf"PartitionFilters: .*{WEEK}#\d+ = {REPORT_DATE}", plan_text)
    assert f"ReadSchema: struct<{PK}:string,{COVID_USED}:decimal(18,6)>" in plan_text


def test_single_week_load_reads_and_rewrites_only_its_partition(spark, stocked, plan):
    delivery = hhs_deliveries(make_df(spark, HHS_FEED, [hhs_row(1, "new")]))
    plan_text = plan(plan_merge(BEDS, stocked.read(BEDS.name), [delivery], LOAD_DATE))
    assert re.search(rf"PartitionFilters: .*{WEEK}#\d+ = 2022-10-07", plan_text)

    paths_before = set(stocked.paths(BEDS.name))
    load(stocked, [delivery], LOAD_DATE)
    assert [path[-10:] for path in paths_before ^ set(stocked.paths(BEDS.name))] == [
        "2022-10-07"
    ] * 2


def test_merge_uses_two_shuffles_regardless_of_file_count(
    spark, data_root, stocked, plan
):
    deliveries = hhs_deliveries(read_table(spark, data_root / "sf0.001", HHS_FEED))
    plan_text = plan(plan_merge(BEDS, stocked.read(BEDS.name), [deliveries], LOAD_DATE))
    assert len(deliveries.files) > 10
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_text)) == 2
        and "partial_min_by" in plan_text
    )


def test_filter_on_cleaned_rows_does_not_repeat_parsing(spark, data_root, plan):
    cleaned = clean_hhs(read_table(spark, data_root / "sf0.001", HHS_FEED))
    plan_text = plan(cleaned.filter(is_valid_report(LOAD_DATE)))
    assert (
        plan_text.count("RLIKE") == plan(cleaned).count("RLIKE")
        and "Python" not in plan_text
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, data_root, plan):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan_text = plan(
            clean_hhs(read_table(spark, data_root / "sf0.001", HHS_FEED)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text))) < 8000


def test_csv_reader_stays_below_jit_limit_and_shuffles_only_multiline_records(
    spark, tmp_path, plan
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = read_by_header(
            spark,
            write_csv(tmp_path / "week.csv", HHS_HEADERS, [hhs_row(0, "H1")]),
            HHS_HEADERS,
        )
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))))
            < 8000
        )
        (shuffle,) = re.findall(r"Exchange hashpartitioning.*", plan(df, "simple"))
    assert "record" in shuffle


def test_top_hospitals_limit_is_applied_before_shuffle(stocked, plan):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan(capacity.top_utilized(*stocked.tables()[:2])),
    )


def test_with_previous_spreads_skewed_key_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id AS row_id", "1L AS file_id", "'flood' AS key", "id AS figure"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        by_partition = with_previous(df, ["key"], "figure").groupBy(
            spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in by_partition.agg(
                count_if(F.expr("previous = figure - 1"))
            ).collect()
        ]
    assert sum(partition_sizes) == 399_999 and max(partition_sizes) < 100_000


def test_with_group_aggregates_spreads_skewed_key_across_partitions(spark):
    df = spark.range(80_000).selectExpr("id", "id div 80000 AS key")
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        joined_df = with_group_aggregates(
            df, ["key"], [F.max("id").alias("last")], "id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id())
            .agg(count("last"))
            .collect()
        ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000


def test_bucketed_copies_are_joined_and_windowed_without_a_shuffle(
    spark, stocked, plan
):
    with ExitStack() as stack, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        facts = ratings.week_facts(
            *(
                stack.enter_context(bucketed_copy(table, PK, 4))
                for table in stocked.tables()
            )
        )
        assert "Exchange" not in plan(facts)
        assert_rows(facts, ratings.week_facts(*stocked.tables()))
    assert not spark.catalog.listTables(pattern="bucketed_*")


def test_change_detection_uses_aqe_skew_join(spark, plan):
    source_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS figure"
    )
    stored_df = spark.range(90_000).selectExpr("id AS key", "id AS figure")
    with settings(spark, SKEW_JOIN_SETTINGS):
        changes_df = changed_cells(
            with_stored_values(source_df, stored_df, ["key"], ["figure"]),
            ["figure"],
            keep=["key"],
        )
        assert len(changes_df.collect()) == 29_999
    assert "skew=true" in plan(changes_df)


@pytest.mark.parametrize("step, joins", [("merge", 1), ("rejects", 2)])
def test_joining_ratings_to_failed_hospitals_uses_aqe_skew_join(
    spark, plan, step, joins
):
    ids_df = spark.range(90_000).selectExpr(
        "id AS row_id", "1L AS file_id", f"string(id) AS {PK}"
    )
    rating_exprs = [
        "DATE '2022-10-07' AS record_date",
        "hash(row_id) AS quality_rating",
    ]
    rating_exprs += ["false AS is_bad", "true AS has_rating"]
    ratings_df = ids_df.withColumn(
        PK, F.expr(f"IF(row_id % 2 = 0, '0', {PK})")
    ).selectExpr("*", *rating_exprs)
    failed_df = ids_df.selectExpr(
        "'cms' AS feed",
        "file_id",
        PK,
        "'insert' AS action",
        "bigint(NULL) AS winner_row_id",
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        if step == "merge":
            delivery = DeliveryBatch(
                CMS, [DeliveredFile(1, LOADED, REPORT_DATE)], ratings_df
            )
            ledger = plan_merge(
                QUALITY, make_df(spark, QUALITY, []), [delivery], LOAD_DATE, failed_df
            )
            reject_totals = ledger.agg(F.sum("rejected"))
        else:
            rejects = find_target(CMS, QUALITY).rejects(
                ratings_df, failed_df, LOAD_DATE, failed_df
            )
            reject_totals = rejects.agg(count("reason"), F.sum("quality_rating"))
        assert to_tuples(reject_totals)[0][0] == 90_000
    assert plan(reject_totals, "simple").count("skew=true") == joins


def wide_delivery(spark):
    """Build a synthetic weekly delivery of 20,000 rows (over 5 MB) in which the first ten IDs appear twice."""
    template = make_df(spark, HHS_FEED, [hhs_row(1, None)])
    columns = {
        name: lit(value).cast(dtype)
        for (name, dtype), value in zip(template.dtypes, template.first())
    }
    overrides = {
        "row_id": "id",
        PK: "string(id % 19990)",
        "hospital_name": "sha2(string(id), 512)",
        "address": "sha2(string(-id), 512)",
    }
    columns |= {name: F.expr(expr) for name, expr in overrides.items()}
    return hhs_deliveries(
        spark.range(20_000, numPartitions=4).withColumns(columns).drop("id")
    )


def test_staging_flags_duplicate_ids_without_shuffling_full_rows(spark):
    delivery, staged = wide_delivery(spark), []
    assert (
        measure_shuffle_bytes(spark, lambda: staged.append(delivery.staged())) < 500_000
    )
    duplicates_df = staged[0].rows.filter(IS_REPEATED).select("row_id")
    assert_rows(
        duplicates_df, [(row_id,) for row_id in (*range(10), *range(19_990, 20_000))]
    )


def test_reject_lookup_shuffles_only_rows_of_hospitals_with_rejects(spark):
    keys_with_rejects = spark.range(10).selectExpr(
        f"'{HHS}' AS feed",
        "1L AS file_id",
        f"string(id) AS {PK}",
        "'insert' AS action",
        "id AS winner_row_id",
    )
    rejects = find_target(HHS, BEDS).rejects(
        wide_delivery(spark).rows, keys_with_rejects, LOAD_DATE
    )
    actual = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle_bytes(spark, lambda: actual.extend(rejects.collect()))
            < 100_000
        )
    assert [row.reason for row in sorted(actual)] == [None] * 10 + [
        "duplicate_key"
    ] * 10


def test_undersized_bloom_filter_has_no_false_negatives_or_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("bedcensus.operators.key_filter.FILTER_WORDS", 4)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    flagged = with_bloom_filter_flag(
        df, df.filter("id < 100").selectExpr("int(key) AS key"), "flag"
    ).collect()
    assert sorted(row.id for row in flagged) == list(range(1000))
    assert (
        all(row.flag for row in flagged if row.id < 100)
        and 100 < sum(row.flag for row in flagged) < 1000
    )


def test_merge_excludes_hospitals_not_in_delivery(spark, stocked):
    hospitals = stocked.read(HOSPITALS.name)
    pk = hospitals.first()[PK]
    delivery = hhs_deliveries(
        make_df(
            spark, HHS_FEED, [hhs_row(1, pk), hhs_row(1, pk), hhs_row(1, "unknown")]
        )
    )
    assert to_tuples(
        filter_to_delivered_hospitals(hospitals, [delivery]).select(PK)
    ) == [(pk,)]


def test_refresh_after_new_hospital_reads_only_affected_weeks(spark, warehouse):
    bed_rows = [
        bed_row("known", "09-23", covid_used=1),
        bed_row("known", "09-30", covid_used=2),
        bed_row("new", "09-30", covid_used=4),
    ]
    warehouse.publish(HOSPITALS.name, make_df(spark, HOSPITALS, [hospital("known")]))
    warehouse.publish(BEDS.name, make_df(spark, BEDS, bed_rows))
    publishing.refresh_trend(warehouse)
    load(
        warehouse,
        [hhs_deliveries(make_df(spark, HHS_FEED, [hhs_row(1, "new", covid_used="8")]))],
        LOAD_DATE,
    )
    with patch.object(
        warehouse, "read_staged", wraps=warehouse.read_staged
    ) as read_spy:
        trend = publishing.refresh_trend(warehouse)
        assert warehouse.newest_date(BEDS.name) == day("10-07")
    assert [
        call.args[1]
        for call in read_spy.call_args_list
        if call.args[0].name == BEDS.name
    ] == [[day("09-30"), day("10-07")]]
    assert_rows(
        trend.select(WEEK, "covid_beds_used"),
        [(day("09-23"), 1), (day("09-30"), 6), (day("10-07"), 8)],
    )


def test_publish_analyses_cleans_up_intermediate_results(spark, stocked):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    publish_analyses(stocked, ["box_stats_by_rating", "link_hospital_ids"])
    assert set(checkpoint_dir.iterdir()) == paths_before
