"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from bedcensus.llm.jaccard import jaccard_join
from bedcensus.llm.language import identify_languages, train_language_model
from bedcensus.llm.line_dedup import remove_repeated_runs
from bedcensus.llm.mixing import cyclic_weights, plan_mix
from bedcensus.llm.packing import pack_documents
from bedcensus.llm.tables import read_corpus_table
from bedcensus.llm.top_k import quantize, top_inner_products
from bedcensus.llm.toxicity import score_toxicity, train_toxicity_model
from bedcensus.llm.warc import read_warc, resolve_revisits, sha1_base32, write_warc
from bedcensus.sources.scratch import materialize, temporary_folder

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 1


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard >= 0.85 on four-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(
        docs, words_per_shingle=4, threshold=0.85, count_links=True
    ).members


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "gain"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning each cleaned text and the removed positions."""
    cleaned = remove_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_runs")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count, with source weights cycling through 5, 2, 1 and at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and summarize the records read back, to check that the round trip is lossless."""
    with temporary_folder(spark) as temp_dir:
        write_warc(read_corpus_table(spark, data_dir, "pages"), f"{temp_dir}/archive")
        payload = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1_base32(col("payload")),
        }
        records = materialize(
            read_warc(spark, f"{temp_dir}/archive").withColumns(payload).drop("payload")
        )
    resolved = resolve_revisits(records, *payload)
    return resolved.select(
        "page_id", *payload, "record_type", "refers_to", "segments", "problem"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, tokenizer_file or default_tokenizer_file(), END_OF_DOCUMENT
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
