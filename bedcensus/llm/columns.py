"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: body(x))[0]


def utf8_bytes(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8, returning empty bytes for null."""
    return coalesce(text, lit("")).cast("binary")
