"""Find all spelling variants among known hospitals for each word in a facility's name and street.

Distinct words are compared once, and only if they share a signature. Similar words are guaranteed to share one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, when

from bedcensus.functions.similarity import (
    WORD_MATCH_THRESHOLD,
    DISTINCTIVE_WORD_WEIGHT,
    distinctive_words,
    word_similarity,
)
from bedcensus.operators.salted import with_shuffle_hint
from bedcensus.sources.scratch import materialize

FIELDS = ("name", "street")

# Longer words have too many deletion variants, so they are indexed by character bigrams instead.
_SHORT_WORD_LENGTH = 13


def with_spellings(
    facilities: DataFrame,
    hospitals: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Add ``<field>_spellings`` for each of ``fields``: the words that match some hospital word, rarest first.

    Each entry has its ``weight``, its spelling variants (``partners``) and their total ``partner_weight``. Each
    variant has its ``word``, its similarity (``likeness``) and the maximum weight of a name or street containing it
    (``heaviest``). It also records whether it is distinctive (``is_telling``), whether it ever precedes another
    distinctive word (``leads``), and its maximum weight combined with a field's common words (``with_common``).
    """
    facility_words = _explode_words(facilities, fields, "facility").select(
        "facility", "field", "word", "weight"
    )
    word_aggregates = (
        "count(*) AS holders",
        "max(weight) AS weight",
        "max(field_weight) AS heaviest",
        "bool_or(weight > 1 AND word <> last_telling) AS leads",
        "max(common_weight + IF(weight > 1, weight, 0)) AS with_common",
    )
    vocabulary = (
        _explode_words(hospitals, fields)
        .groupBy("field", "word")
        .agg(*map(expr, word_aggregates))
    )
    signature_index = _with_signatures(vocabulary, is_stored=True).withColumnRenamed(
        "word", "partner"
    )
    similar_words = (
        _with_signatures(
            facility_words.select("field", "word").distinct(), is_stored=False
        )
        .join(with_shuffle_hint(signature_index), ["field", "signature"])
        .withColumn("likeness", expr(word_similarity("word", "partner")))
        .filter(f"likeness >= {WORD_MATCH_THRESHOLD}")
        .drop("signature")
        .distinct()
    )
    variant_struct = "struct(partner AS word, likeness, heaviest, weight > 1 AS is_telling, leads, with_common)"
    variant_aggregates = (
        "sum(holders) AS holders",
        f"collect_list({variant_struct}) AS partners",
        "sum(weight) AS partner_weight",
    )
    variants = materialize(
        similar_words.groupBy("field", "word").agg(*map(expr, variant_aggregates)),
        folder,
    )
    entry = struct("holders", "word", "weight", "partners", "partner_weight")
    spelling_columns = (
        sort_array(collect_list(when(col("field") == field, entry))).alias(
            f"{field}_spellings"
        )
        for field in fields
    )
    matched_words = facility_words.join(with_shuffle_hint(variants), ["field", "word"])
    return facilities.join(
        with_shuffle_hint(matched_words.groupBy("facility").agg(*spelling_columns)),
        "facility",
        "left",
    )


def required_words(field: str, min_similarity: str) -> str:
    """Build SQL for the stored words of which a hospital's ``field`` must contain one to reach ``min_similarity``.

    A variant is pruned if its spelling penalty plus missing all rarer words puts the threshold out of reach,
    however well the remaining words match.
    """
    spellings = f"{field}_spellings"
    suffix = f"slice({spellings}, place + 1, size({spellings}))"
    facility_weight = (
        f"{_array_sum(f'{suffix}.weight')} - entry.weight * (1 - partner.likeness)"
    )
    hospital_weight = (
        f"least({_array_sum(f'{suffix}.partner_weight')}, partner.heaviest)"
    )
    upper_bound = f"({facility_weight} + {hospital_weight}) / ({_array_sum(f'{field}.weight')} + {hospital_weight})"
    viable_variants = (
        f"filter(entry.partners, partner -> {upper_bound} >= {min_similarity}).word"
    )
    return f"array_distinct(flatten(transform({spellings}, (entry, place) -> {viable_variants})))"


def index_keys(field: str) -> str:
    """Build SQL for the hospital-side keys that join to ``probe_keys``.

    There is one key per pair of distinctive words, and one per word with a flag for whether another is distinctive.
    """
    distinctive = distinctive_words(field)
    following_words = f"slice({distinctive}, place + 2, size({field}))"
    pair_keys = f"flatten(transform({distinctive}, (one, place) -> transform({following_words}, other -> xxhash64(one, other))))"
    return f"concat({pair_keys}, transform({field}.word, one -> xxhash64(one, size(array_remove({distinctive}, one)) > 0)))"


def probe_keys(field: str, min_similarity: str) -> str:
    """Build SQL for the keys of which a hospital must have one for its ``field`` to reach ``min_similarity``.

    Pair keys cover the case where two distinctive words match, such as house number and street name. Otherwise a
    single word plus the common words must reach the threshold, which is harder if the hospital also has an
    unmatched distinctive word.
    """
    spellings = f"{field}_spellings"
    variants = f"flatten({spellings}.partners)"
    following_words = (
        f"filter({variants}, other -> other.is_telling AND other.word <> one).word"
    )
    leading_words = f"filter({variants}, partner -> partner.leads).word"
    pair_keys = f"transform({leading_words}, one -> transform({following_words}, other -> xxhash64(one, other)))"
    best_similarity = "array_max(filter(entry.partners, partner -> partner.word = one.word OR NOT partner.is_telling).likeness)"
    facility_weight = f"aggregate({spellings}, 0D, (total, entry) -> total + entry.weight * coalesce({best_similarity}, 0))"
    # Maximum total weight of the hospital's words that may remain unmatched.
    max_unmatched = f"({facility_weight} + one.with_common) / ({min_similarity}) - {_array_sum(f'{field}.weight')} - one.with_common"
    cases = ", ".join(
        f"IF(room >= {unmatched}, xxhash64(one.word, {unmatched > 0}), NULL)"
        for unmatched in (0, DISTINCTIVE_WORD_WEIGHT)
    )
    single_word_keys = f"transform({variants}, one -> flatten(transform(array({max_unmatched}), room -> array({cases}))))"
    return f"array_distinct(array_compact(flatten(concat({pair_keys}, {single_word_keys}))))"


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _explode_words(df: DataFrame, fields: Sequence[str], *columns: str) -> DataFrame:
    def explode_field(field: str) -> DataFrame:
        return df.selectExpr(
            *columns,
            f"'{field}' AS field",
            f"{_array_sum(f'{field}.weight')} AS field_weight",
            f"size({field}) - size({distinctive_words(field)}) AS common_weight",
            f"try_element_at({distinctive_words(field)}, -1) AS last_telling",
            f"inline({field})",
        )

    return reduce(DataFrame.union, map(explode_field, fields))


def _with_signatures(words: DataFrame, is_stored: bool) -> DataFrame:
    """Explode to one row per word and ``signature``. Similar incoming and stored words always share a signature.

    Similar short words are either anagrams or share a deletion variant within the allowed edit ratio. If either
    word is long, at least one character bigram survives the edits. Two numbers must match exactly.
    """
    this_side, other_side = ("stored", "sent") if is_stored else ("sent", "stored")
    single_deletions = "flatten(transform(forms, form -> transform(sequence(1, length(form)), at -> overlay(form, '', at, 1))))"
    deletion_steps = (
        f"array_repeat(0, int(length(word) * (1 - {WORD_MATCH_THRESHOLD})))"
    )
    deletion_variants = f"aggregate({deletion_steps}, array(word), (forms, loss) -> array_union(forms, {single_deletions}))"
    sorted_letters = "array_join(sort_array(split(word, '')), '')"
    short_forms = f"IF(length(word) <= {_SHORT_WORD_LENGTH}, array_append({deletion_variants}, {sorted_letters}), array()) AS short_forms"
    bigrams = "transform(sequence(1, length(word) - 1), at -> substr(word, at, 2))"
    is_number = "word RLIKE '^[0-9]+$'"
    signature_kinds = {
        "equal": ("true", "array(word)"),
        "words": (f"NOT {is_number}", "short_forms"),
        f"{this_side} number": (is_number, "short_forms"),
        f"{other_side} number": (
            f"NOT {is_number} AND word RLIKE '[0-9]'",
            "short_forms",
        ),
        f"{this_side} long": (f"length(word) > {_SHORT_WORD_LENGTH}", bigrams),
        f"{other_side} long": (
            f"length(word) >= {_SHORT_WORD_LENGTH + 1} * {WORD_MATCH_THRESHOLD}",
            bigrams,
        ),
    }
    signatures = ", ".join(
        f"IF({condition}, transform({parts}, part -> xxhash64('{kind}', part)), array())"
        for kind, (condition, parts) in signature_kinds.items()
    )
    return words.selectExpr("*", short_forms).selectExpr(
        *words.columns, f"explode(array_distinct(concat({signatures}))) AS signature"
    )
