"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from bedcensus.session import create_literal_df

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples of doc_id, text and, optionally, lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENT_COLUMNS).repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "odd.name"))
    )


def random_words(rng: random.Random, count, letters="abcdefghijklmnop"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def read_sample_table(data_root, name, scale="sf0.001"):
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def write_table(folder, name, rows, **types):
    columns = zip(*rows) if rows else [[]] * len(types)
    pq.write_table(
        pa.table(
            [pa.array(c, t) for c, t in zip(columns, types.values())], list(types)
        ),
        folder / f"{name}.parquet",
    )
    return str(folder)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
