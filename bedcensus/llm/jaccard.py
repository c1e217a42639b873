"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Count shingles in a fixed-size table, so that the global token orderings can put boilerplate last.
2. Shuffle the prefixes under the first ordering by token to build an inverted index.
3. Group documents that may match through a token by its pivot, the smallest doc_id that contains it. A cluster of
   near-duplicates shares hundreds of tokens but rarely more than one pivot, so each text is shuffled about once.
4. Within a candidate group, verify only the pairs that pass the prefix filters of all orderings, skipping pairs
   that are already connected. A task emits only the links that merge two components.
5. Search a group too large for one task in overlapping blocks first, which connects a large cluster of duplicates
   at linear cost. Only documents still outside its largest component are then compared with all other blocks.

No candidate is ever dropped. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from bedcensus.llm.columns import utf8_bytes
from bedcensus.llm.prefix_filter import PrefixFilter, token_overlap_matrix
from bedcensus.llm.shingles import shingle_hashes
from bedcensus.llm.tasks import map_partitions
from bedcensus.operators.components import connected_components
from bedcensus.operators.salted import salted_join, with_group_aggregates
from bedcensus.sources.scratch import materialize, temporary_folder

_COUNTER_SLICES = 256
# For tokens in at most this many documents, candidate pairs are filtered by size before their texts are shuffled.
_LOW_DOC_FREQUENCY = 32
# Fixed per-document overhead, in shingles, which also bounds the number of documents in a block.
_DOCUMENT_WEIGHT = 1000


@dataclass(frozen=True)
class NearDuplicates:
    """The result of the similarity join.

    ``members`` has doc_id, n_shingles and component_id, the smallest id in the connected component. ``links`` has
    doc_id, other_id and similarity: verified pairs that span every component, without listing all duplicate pairs.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    counters: int = 1 << 23,
    block_shingles: int = 1_000_000,
    count_links: bool = False,
) -> NearDuplicates:
    """Link the (doc_id, text) rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``shingle_hashes`` defines the sets. Null and blank texts match nothing. Rows with a null id are dropped,
    and rows with the same id must be duplicates and count once. ``orders``, ``counters`` (the size of the frequency
    table, broadcast at one byte per counter) and ``block_shingles`` affect only speed and memory.

    With ``count_links``, members also get ``n_links``, the exact number of other documents that each one matches.
    Identical texts are compared once and no pairs are shuffled, but the cost is quadratic in the size of a
    near-duplicate cluster.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    )
    levels = _frequency_levels(texts, words_per_shingle, counters)
    search = _SimilaritySearch(
        spark.sparkContext.broadcast(PrefixFilter(ratio, orders, levels)),
        words_per_shingle,
        block_shingles,
    )
    with temporary_folder(spark) as tmp_dir:
        prefixes = materialize(search.prefixes(texts), tmp_dir)
        groups = materialize(
            _group_candidates(materialize(_shared_tokens(prefixes), tmp_dir), ratio),
            tmp_dir,
        )
        sized_groups = with_group_aggregates(
            groups, ["pivot"], [search.blocks(lit(True)).alias("blocks")], "doc_id"
        )
        # Candidate groups grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
        candidates = materialize(
            texts.join(sized_groups.hint("shuffle_hash"), "doc_id"), tmp_dir
        )
        links = materialize(search.within_blocks(candidates))
        roots = _find_component_roots(links)
        oversized = candidates.filter("blocks > 1")
        if not oversized.isEmpty():
            cross_links = materialize(
                search.across_blocks(
                    materialize(_with_components(oversized, roots), tmp_dir)
                )
            )
            links = links.union(cross_links)
            roots = roots if cross_links.isEmpty() else _find_component_roots(links)
        members = _with_components(
            prefixes.select("doc_id", "n_shingles").distinct(), roots
        )
        if count_links:
            members = members.join(
                search.link_counts(candidates, tmp_dir), "doc_id", "left"
            ).fillna(0, "n_links")
        members = materialize(members)
    search.prefix_filter.destroy()
    return NearDuplicates(members, links.drop("pivot").distinct())


@dataclass(frozen=True)
class _SimilaritySearch:
    """The stages of the join that read document text."""

    prefix_filter: Broadcast[PrefixFilter]
    words_per_shingle: int
    block_shingles: int

    def prefixes(self, texts: DataFrame) -> DataFrame:
        """Return each document's shingle count and its rare and frequent prefix tokens under the first ordering."""

        def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
            prefix_filter = self.prefix_filter.value
            for doc_id, text in rows:
                tokens = shingle_hashes(text, self.words_per_shingle)
                prefix = prefix_filter.prefix(tokens, 0)
                is_rare = prefix_filter.level(prefix) == 0
                yield doc_id, len(tokens), prefix[is_rare], prefix[~is_rare]

        return map_partitions(
            texts,
            extract,
            "doc_id long, n_shingles long, rare array<long>, frequent array<long>",
        )

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the documents that match ``condition``."""
        weight = least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(self.block_shingles))
        return ceil(F.sum(when(condition, weight).otherwise(0)) / self.block_shingles)

    def within_blocks(self, candidates: DataFrame) -> DataFrame:
        """Find links within each block. Documents are hashed to up to two blocks, so that a group's blocks overlap."""
        block_ids = array_distinct(
            array(*(_assign_block(col("blocks"), seed) for seed in (0, 1)))
        )
        tiled_docs = candidates.withColumn("tile", explode(block_ids)).withColumn(
            "component_id", col("doc_id")
        )
        return self._link(tiled_docs)

    def across_blocks(self, oversized: DataFrame) -> DataFrame:
        """Compare documents outside their group's largest component with each other and the rest of the group."""
        sizes = oversized.groupBy("pivot", "component_id").count()
        largest = sizes.groupBy("pivot").agg(
            F.max(struct("count", "component_id"))["component_id"].alias("main")
        )
        is_outside = col("component_id") != col("main")
        aggregates = [
            self.blocks(is_outside).alias("loose"),
            self.blocks(~is_outside).alias("settled"),
        ]
        joined = salted_join(oversized, largest, ["pivot"], "doc_id")
        sized_groups = with_group_aggregates(
            joined, ["pivot"], aggregates, "doc_id", having="loose > 0"
        )
        n_outside = col("loose")
        n_total = col("loose") + col("settled")
        block = when(is_outside, _assign_block(n_outside, 2)).otherwise(
            n_outside + _assign_block(col("settled"), 2)
        )
        paired = sized_groups.withColumn(
            "partner",
            explode(
                sequence(lit(0), when(is_outside, n_total).otherwise(n_outside) - 1)
            ),
        )
        return self._link(
            paired.withColumn(
                "tile", least(block, "partner") * n_total + greatest(block, "partner")
            )
        )

    def link_counts(self, candidates: DataFrame, tmp_dir: str) -> DataFrame:
        """Compute each candidate's ``n_links`` by deduplicating identical texts and comparing every pair of blocks."""
        # A document has at most one pivot per prefix token.
        digests = candidates.groupBy("doc_id", sha2("text", 256).alias("digest")).agg(
            collect_set("pivot").alias("pivots")
        )
        aggregates = [F.min("doc_id").alias("first_copy"), count("*").alias("copies")]
        copies = materialize(
            with_group_aggregates(
                materialize(digests, tmp_dir), ["digest"], aggregates, "doc_id"
            ),
            tmp_dir,
        )
        texts = candidates.drop("blocks").join(
            copies.filter("doc_id = first_copy").hint("shuffle_hash"), "doc_id"
        )
        sized_groups = with_group_aggregates(
            texts, ["pivot"], [self.blocks(lit(True)).alias("blocks")], "doc_id"
        )
        paired = sized_groups.withColumn(
            "block", _assign_block(col("blocks"), 2)
        ).withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        counts = materialize(
            self._count(paired)
            .groupBy("first_copy")
            .agg(F.sum("links").alias("links")),
            tmp_dir,
        )
        doc_counts = salted_join(
            copies.select("doc_id", "first_copy", "copies"),
            counts,
            ["first_copy"],
            "doc_id",
        )
        return doc_counts.selectExpr("doc_id", "links + copies - 1 AS n_links")

    def _count(self, paired: DataFrame) -> DataFrame:
        """Count each matching pair exactly once, in the tile for its two blocks under its smallest shared pivot."""

        def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, tile_rows in groupby(rows, itemgetter(0, 1)):
                docs_by_id = {doc_id: fields for _, _, doc_id, *fields in tile_rows}
                texts, copies, blocks, partners, earlier_pivots = zip(
                    *docs_by_id.values()
                )
                already_compared = token_overlap_matrix(
                    [np.array(pivots, np.int64) for pivots in earlier_pivots]
                )
                shingle_sets = [
                    shingle_hashes(text, self.words_per_shingle) for text in texts
                ]
                mask = np.equal.outer(blocks, partners) & ~already_compared
                yield from zip(
                    docs_by_id,
                    self.prefix_filter.value.link_counts(
                        shingle_sets, np.array(copies), mask
                    ),
                )

        tile_expr = "least(block, partner) * blocks + greatest(block, partner) AS tile"
        earlier_expr = "filter(pivots, other -> other < pivot) AS earlier"
        tiles = paired.selectExpr(
            "pivot",
            tile_expr,
            "doc_id",
            "text",
            "copies",
            "block",
            "partner",
            earlier_expr,
        )
        sorted_tiles = tiles.repartition("pivot", "tile").sortWithinPartitions(
            "pivot", "tile"
        )
        return map_partitions(
            sorted_tiles, count_partition, "first_copy long, links long"
        )

    def _link(self, tiled_docs: DataFrame) -> DataFrame:
        def find_links(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (pivot, _), tile_rows in groupby(rows, itemgetter(0, 1)):
                docs_by_id = {
                    doc_id: (component, text)
                    for _, _, doc_id, component, text in tile_rows
                }
                ids = list(docs_by_id)
                components = np.array(
                    [component for component, _ in docs_by_id.values()]
                )
                shingle_sets = [
                    shingle_hashes(text, self.words_per_shingle)
                    for _, text in docs_by_id.values()
                ]
                for left, right, similarity in self.prefix_filter.value.spanning_links(
                    shingle_sets, components
                ):
                    yield pivot, ids[left], ids[right], similarity

        tiles = tiled_docs.select(
            "pivot", "tile", "doc_id", "component_id", "text"
        ).repartition("pivot", "tile")
        schema = "pivot long, doc_id long, other_id long, similarity double"
        return map_partitions(
            tiles.sortWithinPartitions("pivot", "tile", "doc_id"), find_links, schema
        )


def _assign_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("pivot", "doc_id", lit(seed)), n_blocks)


def _frequency_levels(
    texts: DataFrame, words_per_shingle: int, counters: int
) -> np.ndarray:
    """Return each counter's level: 0 if its corpus-wide count is within noise, otherwise the log of the excess."""

    def count_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(counters, np.uint32)
        for (text,) in rows:
            counts[shingle_hashes(text, words_per_shingle) % counters] += 1
        for slice_id, slice_counts in enumerate(
            np.array_split(counts, _COUNTER_SLICES)
        ):
            if slice_counts.any():
                downcast = slice_counts.astype(np.min_scalar_type(slice_counts.max()))
                yield slice_id, downcast.dtype.str, zstandard.compress(
                    downcast.tobytes(), 1
                )

    def compute_levels(rows: Iterator[tuple]) -> Iterator[tuple]:
        for slice_id, parts in groupby(rows, itemgetter(0)):
            total = sum(
                np.frombuffer(zstandard.decompress(blob), dtype).astype(np.int64)
                for _, dtype, blob in parts
            )
            median = np.median(total)
            excess = np.maximum((total - median) / (5 * np.sqrt(median) + 5), 1)
            yield slice_id, np.ceil(np.log2(excess)).astype(np.uint8).tobytes()

    partial_counts = map_partitions(
        texts.select("text"), count_shingles, "slice int, kind string, counts binary"
    )
    by_slice = partial_counts.repartition("slice").sortWithinPartitions("slice")
    slices = np.array_split(np.zeros(counters, np.uint8), _COUNTER_SLICES)
    for slice_id, levels in map_partitions(
        by_slice, compute_levels, "slice int, levels binary"
    ).collect():
        slices[slice_id] = np.frombuffer(levels, np.uint8)
    return np.concatenate(slices)


def _shared_tokens(prefixes: DataFrame) -> DataFrame:
    """Return one row per document and shared prefix token, with the token's pivot and document frequency."""
    rare, frequent = (
        prefixes.select("doc_id", "n_shingles", explode(column).alias("token"))
        for column in ("rare", "frequent")
    )
    aggregates = {"pivot": F.min("doc_id"), "holders": count("*")}
    # The counters bound a rare token's frequency, so a window is safe from skew. Frequent tokens are salted.
    rare_stats = rare.withColumns(
        {
            name: agg.over(Window.partitionBy("token"))
            for name, agg in aggregates.items()
        }
    )
    frequent_stats = with_group_aggregates(
        frequent,
        ["token"],
        [agg.alias(name) for name, agg in aggregates.items()],
        "doc_id",
    )
    return rare_stats.unionByName(frequent_stats).filter("holders > 1")


def _group_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (pivot, doc_id, n_shingles) rows such that any two matching documents share a pivot."""
    numer, denom = threshold.as_integer_ratio()
    low_freq = postings.filter(col("holders") <= _LOW_DOC_FREQUENCY)
    others = low_freq.selectExpr(
        "token", "doc_id AS other_id", "n_shingles AS other_shingles"
    )
    min_size = "least(n_shingles, other_shingles)"
    max_size = "greatest(n_shingles, other_shingles)"
    joined = low_freq.join(others, "token").filter(
        f"doc_id < other_id AND {denom} * {min_size} >= {numer} * {max_size}"
    )
    pairs = joined.groupBy("doc_id", "n_shingles", "other_id", "other_shingles").agg(
        F.min("pivot").alias("pivot"), count("*").alias("in_prefixes")
    )
    # All other shared tokens come after the prefix that ends first. A pair that also shares a
    # high-frequency token may fail this filter, but is still grouped through that token.
    max_overlap = f"(in_prefixes + ({numer} * {max_size} - 1) DIV {denom})"
    candidate_pairs = pairs.filter(
        f"{numer + denom} * {max_overlap} >= {numer} * (n_shingles + other_shingles)"
    )
    endpoints = candidate_pairs.selectExpr(
        "pivot",
        "stack(2, doc_id, n_shingles, other_id, other_shingles) AS (doc_id, n_shingles)",
    )
    return endpoints.union(
        postings.filter(col("holders") > _LOW_DOC_FREQUENCY).select(*endpoints.columns)
    ).distinct()


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "doc_id", "other_id", near="pivot").toDF(
        "doc_id", "component_id"
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
