"""Feed-to-table mappings and the row validation applied to each target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct

from bedcensus.operators.constraints import (
    BAD_VALUE,
    DUPLICATE_KEY,
    UNKNOWN_HOSPITAL,
    first_violation,
    row_rules,
)
from bedcensus.operators.key_filter import with_bloom_filter_flag
from bedcensus.operators.merge import INSERT, MergeSource, build_merge_ledger
from bedcensus.operators.temporal import on_dates
from bedcensus.plans.loading.deliveries import IS_REPEATED, DeliveryBatch
from bedcensus.schema import (
    BEDS,
    CMS,
    CMS_ATTRIBUTES,
    HHS,
    HHS_ATTRIBUTES,
    HOSPITALS,
    PK,
    QUALITY,
    Table,
)
from bedcensus.sources.scratch import materialize


@dataclass(frozen=True)
class Target:
    """A feed-to-table mapping. ``offered`` and ``unreadable`` are SQL predicates on the feed's typed rows."""

    name: str
    feed: str
    table: Table
    columns: Sequence[str]
    offered: str = "true"
    unreadable: str = "is_bad"

    def judge(
        self, df: DataFrame, today: date, hospital_rejects_df: DataFrame | None = None
    ) -> DataFrame:
        """Validate rows, adding ``is_unreadable`` and a ``reason`` column with the first violated rule.

        Ratings require ``hospital_rejects_df``: a hospital is unknown if and only if the same file failed
        to insert it. Bed rows do not need it, since a valid bed row is also a valid hospital row.
        """
        rules = {BAD_VALUE: expr(self.unreadable), **row_rules(self.table, today)}
        if self.table is QUALITY:
            failed_inserts_df = hospital_rejects_df.filter(
                f"feed = '{self.feed}' AND action = '{INSERT}' AND winner_row_id IS NULL"
            )
            # No downstream aggregate can reuse a null-safe join's partitioning, so Spark may split a skewed key.
            failed_inserts_df = failed_inserts_df.selectExpr(
                "file_id AS failed_in", f"{PK} AS failed_hospital"
            )
            df = df.join(
                failed_inserts_df,
                expr(f"file_id = failed_in AND {PK} <=> failed_hospital"),
                "left",
            )
            rules[UNKNOWN_HOSPITAL] = isnotnull("failed_in")
        return df.withColumns(
            {"is_unreadable": rules[BAD_VALUE], "reason": first_violation(rules)}
        )

    def offer(
        self,
        batch: DeliveryBatch,
        today: date,
        hospital_rejects_df: DataFrame | None = None,
    ) -> MergeSource:
        """Build the table's merge source from the batch's accepted files."""
        validated_df = self.judge(
            batch.only(batch.files).rows.filter(self.offered),
            today,
            hospital_rejects_df,
        )
        # Different missing-value markers all become the same null key.
        is_unique_sql = (
            f"NOT {IS_REPEATED} AND {PK} IS NOT NULL"
            if IS_REPEATED in batch.rows.columns
            else "false"
        )
        return MergeSource(self.feed, validated_df, self.columns, is_unique_sql)

    def rejects(
        self,
        df: DataFrame,
        ledger_rejects_df: DataFrame,
        today: date,
        hospital_rejects_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return all rows for each file and hospital with at least one reject, along with the attempted ``action``.

        ``reason`` holds the reject reason. It is null for the other rows, which are included for context.
        """
        df = df.drop(IS_REPEATED)
        rejected_keys_df = ledger_rejects_df.filter(f"feed = '{self.feed}'").withColumn(
            "troubled", struct("file_id", PK)
        )
        candidates_df = with_bloom_filter_flag(
            df, rejected_keys_df.select("file_id", PK), "is_suspect"
        ).filter("is_suspect")
        # A struct join key is null-safe. Spark may split skewed partitions here too, as ``judge`` joins on other keys.
        matched_df = candidates_df.join(
            rejected_keys_df.drop("file_id", PK),
            struct("file_id", PK) == col("troubled"),
        )
        duplicate_reason_sql = f"IF(action = '{INSERT}' AND row_id <> winner_row_id, '{DUPLICATE_KEY}', NULL)"
        return self.judge(matched_df, today, hospital_rejects_df).selectExpr(
            *df.columns,
            "action",
            f"IF({self.offered}, coalesce(reason, {duplicate_reason_sql}), NULL) AS reason",
        )


TARGETS = (
    Target("hhs_hospital", HHS, HOSPITALS, HHS_ATTRIBUTES),
    Target("hospital_beds", HHS, BEDS, BEDS.values),
    Target(
        "cms_hospital", CMS, HOSPITALS, CMS_ATTRIBUTES, unreadable="is_bad OR bad_flag"
    ),
    Target("cms_quality", CMS, QUALITY, QUALITY.values, offered="has_rating"),
)


def find_target(feed: str, table: Table) -> Target | None:
    """Return the target for a feed and table, or None if the feed does not write to the table."""
    return next(
        (target for target in TARGETS if target.feed == feed and target.table is table),
        None,
    )


def filter_to_delivered_hospitals(
    existing_df: DataFrame, deliveries: Sequence[DeliveryBatch]
) -> DataFrame:
    """Filter existing rows to the delivered hospitals. For a small delivery, Spark does not shuffle the table."""
    delivered_keys_df = reduce(
        DataFrame.union, (batch.rows.select(PK) for batch in deliveries)
    )
    return existing_df.join(delivered_keys_df.distinct(), PK, "left_semi")


def plan_merge(
    table: Table,
    existing_df: DataFrame,
    deliveries: Sequence[DeliveryBatch],
    today: date,
    hospital_rejects_df: DataFrame | None = None,
) -> DataFrame:
    """Build a table's merge ledger from the accepted files, reading only their dates if it has a date column."""
    sources = [
        target.offer(batch, today, hospital_rejects_df)
        for target in TARGETS
        for batch in deliveries
        if target is find_target(batch.feed, table)
    ]
    if table.date_column:
        existing_df = on_dates(
            existing_df,
            table.date_column,
            {file_date for batch in deliveries for file_date in batch.dates},
        )
    return build_merge_ledger(table, existing_df, sources)


def materialize_ledger_rejects(ledger_df: DataFrame, folder: str) -> DataFrame:
    """Return the ledger rows with rejects: at most one per file and hospital, since an accepted file has one date.

    They are written to ``folder`` so that Spark has size statistics. The result is usually small enough
    to broadcast, so looking up the rejected rows does not shuffle the feed.
    """
    return materialize(
        ledger_df.filter("rejected > 0").select(
            "feed", "file_id", PK, "action", "winner_row_id"
        ),
        folder,
    )
