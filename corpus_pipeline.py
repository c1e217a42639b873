"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. All but the last
return a DataFrame of documents. ``run`` materializes each result as Parquet before the next stage reads it, so
losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from bedcensus.llm.columns import WORD
from bedcensus.llm.jaccard import jaccard_join
from bedcensus.llm.line_dedup import remove_repeated_runs
from bedcensus.llm.mixing import apply_mix, cyclic_weights, plan_mix
from bedcensus.llm.packing import pack_documents
from bedcensus.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    default_tokenizer_file,
)
from bedcensus.llm.tables import read_corpus_table
from bedcensus.llm.toxicity import score_toxicity, train_toxicity_model
from bedcensus.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    temporary_folder,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Documents with no words are kept."""
    model = train_toxicity_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first. Drop a document only if it was modified and has no words left."""
    is_unchanged = col("removed_lines") == 0
    deduped_df = remove_repeated_runs(docs).filter(
        is_unchanged | col("text").rlike(WORD)
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Rows with no ID or no words are kept."""
    duplicates_df = (
        jaccard_join(docs).members.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.select(*DOCUMENT_COLUMNS).join(
        duplicates_df.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Up- or downsample whole documents to each source's target word share. Documents with no words are dropped."""
    return apply_mix(
        docs.select(*DOCUMENT_COLUMNS),
        plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 2,048-token sequences. Return the chunks with their IDs and positions."""
    return pack_documents(docs, default_tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, retaining only the final output. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_folder(spark) as temp_dir:
        output_dirs = [temp_dir] * (len(STAGES) - 1) + [get_shared_folder(spark)]
        for (_, stage), output_dir in zip(STAGES, output_dirs):
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs
