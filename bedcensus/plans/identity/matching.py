"""Match facilities that report under a placeholder, hashed or mistyped id to known hospitals.

Candidates are scored on name, address and location similarity. A match requires two independent signals, since
chains share names and campuses share addresses. Two blocking passes give the same result as a full cross join:

1. Compute a lower bound on each facility's best score from the hospital that shares the most selective blocking
   keys with it, such as distinctive name words plus zip. This pass only reduces the work in the next one.
2. Look up every hospital that could satisfy a rule and reach that bound by id, location or street, regardless of
   block size. A higher bound means a smaller search radius and fewer spelling variants to probe.

Candidate pairs in the second pass can far outnumber the input rows. They are evaluated in the join that produces
them and are never shuffled or materialized. Both sides of every join grow with the input, so neither is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from bedcensus.functions.geo import cartesian_km, distance_km
from bedcensus.functions.parsing import (
    CMS_MARKERS,
    HHS_MARKERS,
    missing_to_null,
    parse_point,
    parse_zip,
)
from bedcensus.functions.similarity import (
    may_reach_similarity,
    similarity,
    similarity_bound,
    normalize_words,
    distinctive_words,
    assign_word_weights,
)
from bedcensus.operators.reshape import with_columns_no_pushdown
from bedcensus.operators.salted import salt_many_to_many, with_shuffle_hint
from bedcensus.plans.identity.spellings import (
    index_keys,
    required_words,
    probe_keys,
    with_spellings,
)
from bedcensus.schema import CMS, CMS_COLUMN_NAMES, HHS, PK, POINT
from bedcensus.sources.scratch import materialize, temporary_folder

# Values reported by facilities that have no id.
PLACEHOLDER_IDS = ("9999999999",)

# Blocking keys shared by more distinct descriptions than this are left to the second pass. Affects performance only.
BLOCK_SIZE_THRESHOLD = 16
# Grid cell or street blocks with more descriptions than this are split by word. Affects performance only.
CROWDED_PLACE = 512
NEAR_KM, FAR_KM = 1, 50

# The first pass buckets coordinates into a 0.02-degree grid.
_CELLS_PER_DEGREE = 50

# Bounds are widened by this tolerance so that rounding cannot exclude a hospital exactly on the boundary.
_SCORE_TOLERANCE = 1e-6

_LEAST_NAME = 0.75
_LEAST_ADDRESS = 0.7
_LEAST_ADDRESS_NEARBY = 0.85
_SIMILAR_NAME = f"name_similarity >= {_LEAST_NAME}"
_SIMILAR_ADDRESS = f"address_similarity >= {_LEAST_ADDRESS}"
_NO_LOCATION_CONFLICT = f"(zip <> matched.zip AND distance_km > {FAR_KM}) IS NOT TRUE"
# Sufficient conditions for a match. Each match is labeled with the first rule it satisfies.
MATCH_RULES = {
    "id_and_name": f"id = matched.id AND {_SIMILAR_NAME}",
    "id_and_address": f"id = matched.id AND {_SIMILAR_ADDRESS}",
    "name_and_address": f"name_similarity = 1 AND address_similarity = 1 AND {_NO_LOCATION_CONFLICT}",
    "name_and_position": f"{_SIMILAR_NAME} AND distance_km <= {NEAR_KM}",
    "address_and_position": f"address_similarity >= {_LEAST_ADDRESS_NEARBY} AND distance_km <= {NEAR_KM}",
    "similar_name_and_address": f"{_SIMILAR_NAME} AND address_similarity = 1 AND {_NO_LOCATION_CONFLICT}",
    "name_and_similar_address": f"{_SIMILAR_NAME} AND {_SIMILAR_ADDRESS} AND {_NO_LOCATION_CONFLICT}",
}
# Terms summed into a candidate's score. Null terms count as zero.
_SCORE_TERMS = (
    "name_similarity",
    "address_similarity",
    f"1 / (1 + distance_km / {NEAR_KM})",
    "int(id = matched.id)",
    "int(zip = matched.zip) / 4",
)

_DESCRIPTION_COLUMNS = ["hospital_name", "address", "zip"]
_COMPARISON_COLUMNS = ["name", "street", "zip", "lat", "long"]

# Lookup methods in priority order. A pair is kept only for the first method that applies to it.
_BY_ID, _BY_POSITION, _BY_STREET = range(3)
_MAX_SCORE = "int(name IS NOT NULL) + int(street IS NOT NULL) + int(lat + long IS NOT NULL) + int(zip IS NOT NULL) / 4"
# How far a hospital with a different id may fall below a perfect score, summed over all score terms.
_SCORE_MARGIN = f"({_MAX_SCORE} - to_reach + {_SCORE_TOLERANCE})"


def unidentified_facilities(
    hhs_raw: DataFrame,
    cms_raw: DataFrame,
    hospitals: DataFrame,
    placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Return the facility descriptions that lack a known hospital id, with their latest coordinates and row count."""
    hhs = hhs_raw.selectExpr(
        f"'{HHS}' AS feed", "row_id", PK, *_DESCRIPTION_COLUMNS, POINT
    )
    cms = cms_raw.withColumnsRenamed(CMS_COLUMN_NAMES).selectExpr(
        f"'{CMS}'", "row_id", PK, *_DESCRIPTION_COLUMNS, "NULL"
    )
    hhs, cms = (
        df.withColumns(
            {
                field: missing_to_null(field, markers)
                for field in (PK, *_DESCRIPTION_COLUMNS)
            }
        )
        for df, markers in ((hhs, HHS_MARKERS), (cms, CMS_MARKERS))
    )
    # Facilities report the same text every week, so deduplicate before parsing.
    descriptions = hhs.union(cms).groupBy("feed", PK, *_DESCRIPTION_COLUMNS, POINT)
    descriptions = descriptions.agg(
        count("*").alias("row_count"), F.max("row_id").alias("row_id")
    )
    long, lat = parse_point(POINT)
    latest_coords = (
        F.expr(f"max_by({axis}, IF(lat + long IS NULL, NULL, row_id)) AS {axis}")
        for axis in ("lat", "long")
    )
    return (
        descriptions.withColumns({"zip": parse_zip("zip"), "lat": lat, "long": long})
        .groupBy("feed", PK, *_DESCRIPTION_COLUMNS)
        .agg(*latest_coords, F.sum("row_count").alias("row_count"))
        .join(
            with_shuffle_hint(_drop_placeholder_ids(hospitals, placeholder_ids)),
            PK,
            "left_anti",
        )
        .withColumnRenamed(PK, "reported_id")
    )


def match_facilities(
    facilities: DataFrame,
    hospitals: DataFrame,
    placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Assign each facility the highest-scoring ``hospital_pk`` that satisfies a match rule, or null if none does.

    ``facilities`` must have reported_id, hospital_name, address, zip, lat and long; other columns pass through.
    Ties resolve to the lowest id and set ``is_ambiguous``. The ``rule``, similarities (0 to 1) and distance are
    included for manual review.
    """
    numbered = facilities.withColumn("facility", monotonically_increasing_id())
    with temporary_folder(facilities.sparkSession) as folder:
        standardized = materialize(
            _standardize_descriptions(numbered, "reported_id"), folder
        )
        known_hospitals = materialize(
            _standardize_descriptions(
                _drop_placeholder_ids(hospitals, placeholder_ids).select(
                    PK, *_DESCRIPTION_COLUMNS, "lat", "long"
                ),
                PK,
            ),
            folder,
        )
        descriptions = standardized.select("facility", "id", *_COMPARISON_COLUMNS)
        lower_bounds = _score_matching_pairs(
            _find_initial_candidates(descriptions, known_hospitals, folder)
        ).selectExpr("facility", "score AS to_reach")
        with_bounds = descriptions.join(
            with_shuffle_hint(lower_bounds), "facility", "left"
        ).fillna(0, "to_reach")
        with_bounds = materialize(
            with_bounds.withColumn("spare", F.expr(_SCORE_MARGIN)), folder
        )
        best_matches = _best(
            _prune_candidates(
                _find_all_candidates(with_bounds, known_hospitals, folder)
            )
        )
        matched = standardized.select("facility", *facilities.columns).join(
            with_shuffle_hint(best_matches), "facility", "left"
        )
        return materialize(matched.drop("facility", "lat", "long"))


def _drop_placeholder_ids(
    hospitals: DataFrame, placeholder_ids: Sequence[str]
) -> DataFrame:
    # A placeholder is stored like any other id, but its row only describes the last facility that used it.
    return hospitals.filter(~col(PK).isin(*placeholder_ids))


def _standardize_descriptions(df: DataFrame, id_column: str) -> DataFrame:
    """Add the unpadded ``id`` and tokenized ``name`` and ``street``. Coordinates (0, 0) are treated as missing."""
    column_exprs = {
        "id": f"nullif(trim(LEADING '0' FROM upper(trim({id_column}))), '')",
        "name": assign_word_weights(normalize_words("hospital_name")),
        "street": assign_word_weights(normalize_words("address")),
        "lat": "IF(lat = 0 AND long = 0, NULL, lat)",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def _with_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode to one row per blocking ``key``, such as the id, all words, or distinctive words plus zip or grid cell."""

    def concat_sorted(words: str) -> str:
        return f"array_join(sort_array({words}), ' ')"

    grid_cell = (
        f"floor(lat * {_CELLS_PER_DEGREE}) || ' ' || floor(long * {_CELLS_PER_DEGREE})"
    )
    name = concat_sorted(distinctive_words("name"))
    street = concat_sorted(distinctive_words("street"))
    key_parts = [
        ("id",),
        (concat_sorted("name.word"), concat_sorted("street.word")),
        (name, street),
        ("street[0].word", "zip"),
    ]
    key_parts += [
        (text, location) for text in (name, street) for location in ("zip", grid_cell)
    ]
    keys = ", ".join(" || '|' || ".join(parts) for parts in key_parts)
    keyed = df.withColumn(
        "key", explode(F.expr(f"array_distinct(array_compact(array({keys})))"))
    )
    return keyed.withColumn("key", xxhash64("key"))


def _join_hospital_attributes(rows: DataFrame, hospitals: DataFrame) -> DataFrame:
    return rows.join(
        with_shuffle_hint(
            hospitals.select(
                PK, struct("hospital_name", "id", *_COMPARISON_COLUMNS).alias("matched")
            )
        ),
        PK,
    )


def _find_initial_candidates(
    facilities: DataFrame, hospitals: DataFrame, folder: str
) -> DataFrame:
    """Pair each facility with the hospital sharing the most selective blocking keys, weighting rarer keys higher."""
    deduplicated = (
        _with_blocking_keys(hospitals)
        .groupBy("key", F.hash("name", "street", "zip"))
        .agg(F.min(PK).alias(PK))
    )
    # Spark applies the per-key row limit before the shuffle, which still leaves enough rows to detect oversized blocks.
    ranked = deduplicated.selectExpr(
        "key", PK, f"row_number() OVER (PARTITION BY key ORDER BY {PK}) AS place"
    )
    blocks = (
        ranked.filter(f"place <= {BLOCK_SIZE_THRESHOLD + 1}")
        .groupBy("key")
        .agg(collect_list(PK).alias("holders"))
    )
    selective_blocks = with_shuffle_hint(
        materialize(blocks.filter(f"size(holders) <= {BLOCK_SIZE_THRESHOLD}"), folder)
    )
    shared_blocks = (
        _with_blocking_keys(facilities)
        .select("facility", "key")
        .join(selective_blocks, "key")
    )
    candidate_lists = shared_blocks.groupBy("facility").agg(
        collect_list("holders").alias("lists")
    )
    overlap_score = "aggregate(lists, 0D, (total, holders) -> total + int(array_contains(holders, holder)) / size(holders))"
    top_candidate = f"array_max(transform(array_distinct(flatten(lists)), holder -> struct({overlap_score}, holder AS holder)))"
    candidates = candidate_lists.selectExpr(
        "facility", f"explode(array({top_candidate}.holder)) AS {PK}"
    )
    return facilities.join(
        with_shuffle_hint(_join_hospital_attributes(candidates, hospitals)), "facility"
    )


def _find_all_candidates(
    facilities: DataFrame, hospitals: DataFrame, folder: str
) -> DataFrame:
    """Return a superset of the pairs that satisfy a rule with a score of at least ``to_reach``.

    Hospitals that would always tie are deduplicated. Every rule requires the same id, a nearby location or a
    similar street.
    """
    distinct_hospitals = hospitals.groupBy(*_COMPARISON_COLUMNS).agg(
        F.min(PK).alias(PK), F.expr("count(*) > 1 AS has_twin")
    )
    distinct_hospitals = materialize(distinct_hospitals, folder)
    hospital_columns = (PK, "has_twin")
    index = (
        _explode_lookup_keys(
            hospitals.withColumn("has_twin", lit(False)),
            _BY_ID,
            "array_compact(array(id))",
            *hospital_columns,
        )
        .union(_explode_grid_cells(distinct_hospitals, "0", *hospital_columns))
        .union(
            _explode_lookup_keys(
                distinct_hospitals, _BY_STREET, index_keys("street"), *hospital_columns
            )
        )
    )
    index = materialize(index, folder)

    unresolved = facilities.filter(
        "spare >= 0 AND (name IS NOT NULL OR street IS NOT NULL)"
    )
    # A hospital beyond NEAR_KM loses at least half of the distance term.
    radius_km = (
        f"{NEAR_KM} * least(spare, 0.5) / (1 - least(spare, 0.5)) + {_SCORE_TOLERANCE}"
    )
    needs_street_lookup = unresolved.filter(
        "name IS NOT NULL AND street IS NOT NULL AND (spare >= 0.5 OR lat + long IS NULL)"
    )
    with_variants = with_spellings(
        needs_street_lookup, distinct_hospitals, folder, ["street"]
    )
    probes = (
        _explode_lookup_keys(facilities, _BY_ID, "array_compact(array(id))", "facility")
        .union(_explode_grid_cells(unresolved, radius_km, "facility"))
        .union(
            _explode_lookup_keys(
                with_variants,
                _BY_STREET,
                probe_keys("street", _required_similarity(_LEAST_ADDRESS)),
                "facility",
            )
        )
    )
    probes, index = _split_oversized_blocks(
        materialize(probes, folder), index, facilities, distinct_hospitals, folder
    )
    probes, index = salt_many_to_many(
        probes, index.drop("way"), "key", "facility", folder
    )
    enriched_probes = probes.join(
        with_shuffle_hint(facilities.drop("spare")), "facility"
    )
    return enriched_probes.join(
        with_shuffle_hint(_join_hospital_attributes(index, hospitals)), ["key", "lane"]
    )


def _required_similarity(rule_threshold: float) -> str:
    """Build SQL for the minimum field similarity that satisfies both the rule threshold and the score bound."""
    return f"greatest({rule_threshold}, 1 - spare) - {_SCORE_TOLERANCE}"


def _explode_lookup_keys(
    df: DataFrame, lookup_method: int, keys: str, *columns: str
) -> DataFrame:
    """Explode ``keys`` to one row per hashed ``key``, keeping ``columns`` and adding the lookup method as ``way``."""
    exploded = df.selectExpr(*columns, f"explode({keys}) AS key")
    return exploded.selectExpr(
        *columns, f"{lookup_method} AS way", f"xxhash64({lookup_method}, key) AS key"
    )


def _explode_grid_cells(df: DataFrame, radius_km: str, *columns: str) -> DataFrame:
    """Explode to one row per grid cell within ``radius_km`` of the row's coordinates."""
    cell_ranges = {
        axis: sequence(
            *(
                floor((km + sign * F.expr(radius_km)) / (2 * NEAR_KM))
                for sign in (-1, 1)
            )
        )
        for axis, km in cartesian_km().items()
    }
    cells = "flatten(transform(x, i -> flatten(transform(y, j -> transform(z, k -> xxhash64(i, j, k))))))"
    return _explode_lookup_keys(
        df.withColumns(cell_ranges), _BY_POSITION, cells, *columns
    )


def _split_oversized_blocks(
    probes: DataFrame,
    index: DataFrame,
    facilities: DataFrame,
    hospitals: DataFrame,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Replace each oversized grid cell or street key with one key per required word, on both sides of the join.

    A street match also requires a name word. A location match also requires a name or street word.
    """
    block_sizes = index.filter(f"way <> {_BY_ID}").groupBy("key").count()
    hot_keys = with_shuffle_hint(
        materialize(
            block_sizes.filter(f"count > {CROWDED_PLACE}").select("key"), folder
        )
    )
    hot_probes = materialize(probes.join(hot_keys, "key", "left_semi"), folder)
    if hot_probes.isEmpty():
        return probes, index

    def split_hot_keys(
        keyed: DataFrame, hot_rows: DataFrame, id_column: str, words: DataFrame
    ) -> DataFrame:
        keys = (
            f"coalesce(transform({words_expr}, word -> xxhash64(key, {field_index}, word)), array())"
            for field_index, words_expr in enumerate(
                ("names", f"IF(way = {_BY_POSITION}, streets, NULL)")
            )
        )
        rekeyed = hot_rows.join(with_shuffle_hint(words), id_column).withColumn(
            "key", explode(F.expr(f"concat({', '.join(keys)})"))
        )
        return keyed.join(hot_keys, "key", "left_anti").unionByName(
            materialize(rekeyed.select(keyed.columns), folder)
        )

    hot_index = materialize(
        index.join(
            with_shuffle_hint(hot_probes.select("key").distinct()), "key", "left_semi"
        ),
        folder,
    )
    affected_hospitals = hospitals.join(with_shuffle_hint(hot_index), PK, "left_semi")
    affected_facilities = facilities.join(
        with_shuffle_hint(hot_probes), "facility", "left_semi"
    )
    probe_words = with_spellings(
        affected_facilities, affected_hospitals, folder
    ).selectExpr(
        "facility",
        f"{required_words('name', _required_similarity(_LEAST_NAME))} AS names",
        f"{required_words('street', _required_similarity(_LEAST_ADDRESS_NEARBY))} AS streets",
    )
    index_words = hospitals.selectExpr(
        PK, "name.word AS names", "street.word AS streets"
    )
    return split_hot_keys(probes, hot_probes, "facility", probe_words), split_hot_keys(
        index, hot_index, PK, index_words
    )


def _prune_candidates(pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose upper bounds satisfy a rule and reach ``to_reach``. The cheapest filters run first."""
    meets_bound = f">= to_reach - {_SCORE_TOLERANCE}"
    first_method = f"""CASE WHEN id = matched.id THEN {_BY_ID} WHEN distance_km <= {NEAR_KM} THEN {_BY_POSITION}
                         WHEN {_NO_LOCATION_CONFLICT} THEN {_BY_STREET} END"""
    coarse_bounds = _with_match_features(
        pairs, lambda left, right: f"int({left} IS NOT NULL AND {right} IS NOT NULL)"
    )
    prefiltered = coarse_bounds.filter(
        f"way = {first_method} AND score {meets_bound}"
    ).select(pairs.columns)
    name_may_match = may_reach_similarity(
        "name", "matched.name", _LEAST_NAME - _SCORE_TOLERANCE
    )
    street_may_match = may_reach_similarity(
        "street", "matched.street", _LEAST_ADDRESS_NEARBY - _SCORE_TOLERANCE
    )
    may_match = f"way = {_BY_ID} OR {name_may_match} OR way = {_BY_POSITION} AND {street_may_match}"
    candidates = with_columns_no_pushdown(
        prefiltered, {"resembles": F.expr(may_match)}
    ).filter("resembles")
    return (
        _score_matching_pairs(candidates, similarity_bound)
        .filter(f"score {meets_bound}")
        .select(pairs.columns)
    )


def _with_match_features(
    pairs: DataFrame, similarity_fn: Callable[[str, str], str]
) -> DataFrame:
    """Add the name and address similarities from ``similarity_fn``, the distance and the ``score``."""
    features = {
        "name_similarity": F.expr(similarity_fn("name", "matched.name")),
        "address_similarity": F.expr(similarity_fn("street", "matched.street")),
        "distance_km": distance_km("lat", "long", "matched_lat", "matched_long"),
    }
    with_features = with_columns_no_pushdown(
        pairs.selectExpr(
            "*", "matched.lat AS matched_lat", "matched.long AS matched_long"
        ),
        features,
    )
    return with_features.withColumn(
        "score", F.expr(" + ".join(f"coalesce({term}, 0)" for term in _SCORE_TERMS))
    )


def _score_matching_pairs(
    pairs: DataFrame, similarity_fn: Callable[[str, str], str] = similarity
) -> DataFrame:
    """Return the pairs that satisfy a ``rule``, with their match features and ``score``."""
    rule = coalesce(
        *(when(F.expr(condition), name) for name, condition in MATCH_RULES.items())
    )
    return (
        _with_match_features(pairs, similarity_fn)
        .withColumn("rule", rule)
        .filter("rule IS NOT NULL")
    )


def _best(pairs: DataFrame) -> DataFrame:
    feature_columns = ("name_similarity", "address_similarity", "distance_km")
    match_fields = f"{PK}, matched.hospital_name AS matched_hospital_name, rule, has_twin, {', '.join(feature_columns)}"
    aggregates = F.expr(f"min(struct(-score, {match_fields})) AS first"), F.expr(
        f"max(struct(score, {PK})) AS last"
    )
    return (
        _score_matching_pairs(pairs)
        .groupBy("facility")
        .agg(*aggregates)
        .selectExpr(
            "facility",
            *(f"first.{column}" for column in (PK, "matched_hospital_name", "rule")),
            f"first.has_twin OR first.{PK} <> last.{PK} AS is_ambiguous",
            *(f"first.{column}" for column in feature_columns),
        )
    )
