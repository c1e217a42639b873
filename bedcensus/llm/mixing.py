"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. Rounding these independently
would miss the target by a random error that grows with the source. Instead, pairs of documents exchange their
size-weighted fractional parts until one is rounded up or down. The other is paired with the next document, and
each group's remainder moves up a reduction tree. This preserves the expected number of copies, and each source
ends within half a document of its target. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from bedcensus.llm.columns import deterministic_uniform, word_count
from bedcensus.sources.scratch import materialize, temporary_folder


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(
        sorted_sources.withColumns(
            {"part": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        indexed.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1].part + 1 if partitions else 1)
    for (partition_id, first_row, _), start in zip(
        partitions, accumulate((count for *_, count in partitions), initial=0)
    ):
        offsets[partition_id] = (start - first_row) % len(cycle)
    index = (col("row") + lit(offsets)[col("part")]) % len(cycle)
    return indexed.select(
        "source",
        lit([float(weight) for weight in cycle])[index.cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``fraction`` times the total word count is split across sources by ``weights`` (source, weight).
    Each target is capped at ``max_copies`` times the source's size; the excess is redistributed to the other
    sources by weight. A node of the reduction tree holds about ``fan_in`` documents, regardless of source size.
    The result is deterministic for the same rows and ``seed``.

    Returns doc_id, source, size, source_size, target, copies and taken, with sizes in words. A null source
    is treated like any other, and a source without a weight gets no copies. Null and empty texts have size 0 and
    no copies. Rows are deduplicated by id, including null, keeping the largest.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sized = docs.select(
        "doc_id", struct(word_count(col("text")).alias("size"), "source").alias("doc")
    )
    with temporary_folder(docs.sparkSession) as tmp_dir:
        sizes = materialize(
            sized.groupBy("doc_id")
            .agg(F.max("doc").alias("doc"))
            .select("doc_id", "doc.*"),
            tmp_dir,
        )
        totals = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("members")
        )
        weighted = _null_safe_join(
            totals,
            weights.groupBy("source").agg(F.max("weight").alias("weight")),
            "source",
        )
        sources = materialize(
            weighted.withColumn("weight", greatest("weight", lit(0.0))), tmp_dir
        )
        rate = least(col("target") / col("source_size"), lit(float(max_copies)))
        rates = _null_safe_join(
            sizes, _with_targets(sources, fraction, max_copies), "source"
        ).withColumn("rate", when(col("size") > 0, rate).otherwise(0.0))
        max_source_docs = sources.agg(F.max("members")).first()[0] or 0
        rounded_up = (
            _select_docs_to_round_up(rates, max_source_docs, seed, fan_in, tmp_dir)
            .withColumn("extra", lit(1))
            .hint("shuffle_hash")
        )
        plan = _null_safe_join(rates, rounded_up, "doc_id").withColumn(
            "copies", expr("floor(rate) + nvl(extra, 0)")
        )
        columns = [
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        ]
        return materialize(plan.selectExpr(*columns))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its id's ``copies`` in ``plan``, returning only the original columns."""
    copy_counts = (
        plan.filter("copies > 0").select("doc_id", "copies").hint("shuffle_hash")
    )
    joined = _null_safe_join(
        docs.select("doc_id", struct("*").alias("row")), copy_counts, "doc_id", "inner"
    )
    return joined.select(inline(array_repeat("row", col("copies").cast("int"))))


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on ``key``, treating null keys as equal."""
    condition = col(key).eqNullSafe(col("right_key"))
    return left.join(right.withColumnRenamed(key, "right_key"), condition, how).drop(
        "right_key"
    )


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * float(fraction) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _select_docs_to_round_up(
    rates: DataFrame, max_source_docs: int, seed: int, fan_in: int, tmp_dir: str
) -> DataFrame:
    """Return the ids of the documents whose fractional copy count is rounded up."""
    mass = (col("rate") - floor("rate")) * col("size")
    leaf = floor(
        deterministic_uniform("doc_id", lit(seed)) * ceil(col("members") / fan_in)
    )
    pending = rates.filter(mass > 0).select(
        "source",
        leaf.alias("node"),
        struct("doc_id", "size", mass.alias("mass")).alias("open"),
    )
    selected_by_level = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_source_docs:
        nodes = pending.groupBy("source", "node").agg(
            sort_array(collect_list("open")).alias("members")
        )
        outcome = _pivotal_sample(
            col("members"), lit([seed, len(selected_by_level)])
        ).alias("outcome")
        reduced = materialize(
            nodes.select("source", "node", outcome).select(
                "source", "node", "outcome.*"
            ),
            tmp_dir,
        )
        selected_by_level.append(reduced.select(explode("won").alias("doc_id")))
        pending = reduced.selectExpr("source", f"node DIV {fan_in} AS node", "open")
    # The remainder at the root has nothing left to pair with, so round it to the nearest integer.
    return reduce(
        DataFrame.union,
        selected_by_level,
        pending.filter("2 * open.mass >= open.size").select("open.doc_id"),
    )


def _pivotal_sample(members: Column, salt: Column) -> Column:
    """Round a node's members pairwise, returning the ids rounded up (``won``) and the undecided member (``open``)."""

    def round_pair(state: Column, incoming: Column) -> Column:
        current, selected = state["open"], state["won"]
        total = current["mass"] + incoming["mass"]
        upper = least(total, current["size"])
        lower = greatest(total - incoming["size"], lit(0.0))
        # This probability preserves the expected mass of the current document, and therefore of the incoming one.
        current_gains = (
            deterministic_uniform(current["doc_id"], incoming["doc_id"], salt)
            * (upper - lower)
            < current["mass"] - lower
        )

        def transfer(receiver: Column, donor: Column) -> Column:
            rounded_up = _state(
                donor.withField("mass", total - receiver["size"]),
                array_append(selected, receiver["doc_id"]),
            )
            return when(total >= receiver["size"], rounded_up).otherwise(
                _state(receiver.withField("mass", total), selected)
            )

        return when(current_gains, transfer(current, incoming)).otherwise(
            transfer(incoming, current)
        )

    initial_state = _state(members[0], F.slice(members["doc_id"], 1, 0))
    return aggregate(F.slice(members, 2, size(members)), initial_state, round_pair)


def _state(pending: Column, selected: Column) -> Column:
    return struct(pending.alias("open"), selected.alias("won"))
