"""Fuzzy matching for names and addresses. Each function takes and returns SQL expression strings."""

from __future__ import annotations

# Frequent words in names and addresses, mapped to their abbreviations. They do little to distinguish sites.
COMMON_WORDS = {
    "avenue": "av ave",
    "boulevard": "blvd",
    "campus": "",
    "care": "",
    "center": "centre cntr ctr",
    "clinic": "",
    "community": "cmty comm",
    "county": "",
    "court": "ct",
    "drive": "dr",
    "east": "e",
    "general": "gen",
    "health": "hlth",
    "highway": "hwy",
    "hospital": "hosp",
    "inc": "incorporated llc",
    "infirmary": "",
    "lane": "ln",
    "medical": "med",
    "memorial": "mem",
    "north": "n",
    "of": "",
    "parkway": "pkwy",
    "recovery": "",
    "regional": "reg",
    "road": "rd",
    "south": "s",
    "specialty": "",
    "street": "saint st",
    "the": "",
    "west": "w",
}

# Unit designators identify part of a site rather than a different site.
_ADDRESS_UNIT_PATTERN = (
    r" (main campus|(building|bldg|suite|ste|floor|unit|loading dock) \w+)\b"
)
DISTINCTIVE_WORD_WEIGHT = 4
# Pairs scoring below this threshold are treated as different words, not spelling variants.
WORD_MATCH_THRESHOLD = 0.7


def normalize_words(text: str) -> str:
    """Tokenize text into distinct lowercase words and expand abbreviations. Return null if there are no words."""
    cleaned = rf"regexp_replace(lower({text}), r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' ')"
    words = f"split(nullif(trim(regexp_replace({cleaned}, r'{_ADDRESS_UNIT_PATTERN}', '')), ''), ' ')"
    expansions = " ".join(
        f"WHEN '{abbrev}' THEN '{word}'"
        for word, abbrevs in COMMON_WORDS.items()
        for abbrev in abbrevs.split()
    )
    return f"array_distinct(transform({words}, word -> CASE word {expansions} ELSE word END))"


def assign_word_weights(words: str) -> str:
    """Pair each ``word`` with a ``weight``: 1 for common words and their typos, higher for distinctive words."""
    common_words = f"array{tuple(COMMON_WORDS)}"
    is_common = f"exists({common_words}, common -> levenshtein(word, common, int(length(common) div 4)) >= 0)"
    return f"transform({words}, word -> named_struct('word', word, 'weight', IF({is_common}, 1, {DISTINCTIVE_WORD_WEIGHT})))"


def distinctive_words(weighted_words: str) -> str:
    return f"filter({weighted_words}, entry -> entry.weight > 1).word"


def similarity(one: str, other: str) -> str:
    """Score two ``assign_word_weights`` arrays from 0 to 1 by each word's best match in the other, ignoring order."""

    def weighted_sum(words: str, score: str) -> str:
        return f"aggregate({words}, 0D, (total, own) -> total + own.weight * {score})"

    def matched_weight(words: str, candidates: str) -> str:
        scores = f"transform({candidates}.word, partner -> {word_similarity('own.word', 'partner')})"
        best_score = f"coalesce(array_max(filter({scores}, score -> score >= {WORD_MATCH_THRESHOLD})), 0)"
        return weighted_sum(
            words, f"IF(array_contains({candidates}.word, own.word), 1D, {best_score})"
        )

    total_weight = weighted_sum(f"concat({one}, {other})", "1")
    return f"IF({one}.word = {other}.word, 1D, ({matched_weight(one, other)} + {matched_weight(other, one)}) / {total_weight})"


def similarity_bound(one: str, other: str) -> str:
    """Return a cheap upper bound on ``similarity`` that treats typos and all common words as exact matches."""
    unmatched_count = " + ".join(
        f"size(filter({words}, own -> NOT {_may_have_match(candidates)}))"
        for words, candidates in ((one, other), (other, one))
    )
    return f"IF({one}.word = {other}.word, 1D, 1 - ({unmatched_count}) * {_distinctive_weight_share(one, other)})"


def may_reach_similarity(one: str, other: str, threshold: float) -> str:
    """Build a prefilter that passes every pair with a ``similarity`` of at least ``threshold``.

    This is cheaper than ``similarity_bound`` because it short-circuits on the first unmatched word.
    """
    return f"(forall({one}, own -> {_may_have_match(other)}) OR 1 - {_distinctive_weight_share(one, other)} >= {threshold}D)"


def _may_have_match(candidates: str) -> str:
    max_typos = f"int(greatest(length(own.word), length(partner)) * {1 - WORD_MATCH_THRESHOLD + 1e-9}D)"
    # A transposition counts as one typo but has a Levenshtein distance of 2.
    max_edits = f"greatest({max_typos}, IF(length(own.word) > 3, 2, 0))"
    is_close = f"partner = own.word OR levenshtein(own.word, partner, {max_edits}) >= 0"
    return f"(own.weight = 1 OR exists({candidates}.word, partner -> {is_close}))"


def _distinctive_weight_share(one: str, other: str) -> str:
    return f"{DISTINCTIVE_WORD_WEIGHT} / aggregate(concat({one}.weight, {other}.weight), 0, (total, weight) -> total + weight)"


def word_similarity(word: str, other: str) -> str:
    """Return 1 minus the normalized edit distance. A transposition is one edit, and numbers must match exactly."""
    is_transposition = f"levenshtein({word}, {other}, 2) = 2 AND sort_array(split({word}, '')) = sort_array(split({other}, ''))"
    edit_distance = f"IF({is_transposition}, 1, levenshtein({word}, {other}))"
    return f"""CASE WHEN {word} = {other} THEN 1D
                    WHEN {word} || {other} RLIKE '^[0-9]+$' THEN 0D
                    ELSE 1 - {edit_distance} / greatest(length({word}), length({other})) END"""
