"""Document fingerprints as Merkle trees: a root over sections, and sections over paragraphs.

Equal roots mean equal texts. Where roots differ, only the sections with differing digests are opened, and
the paragraphs that differ within them locate the edits. A paragraph ends at a line feed. A section ends at
an empty paragraph, or after one whose digest has a certain form. That depends on content and not on
position, so an inserted paragraph leaves the sections after it as they were.

A tree also lists a short key for every sentence. These take no part in the root, and are read only where
paragraphs differ, so that a small edit in a long paragraph does not count as the loss of all of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    lit,
    replace,
    sha2,
    shiftleft,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bedcensus.llm.columns import let
from bedcensus.llm.tasks import make_struct_udf

# One hex digest in eight sorts below this, which gives sections of eight paragraphs on average.
_SECTION_BOUNDARY_THRESHOLD = "2"
# The last character of each of these parts two sentences, as a line feed does.
_SENTENCE_ENDS = (". ", "! ", "? ", "。")
# A sentence's key has its length in these low bits, and a hash above them.
_LENGTH_BITS = 31
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_SPAN_SCHEMA = "start: long, length: long"
_EDITS_SCHEMA = f"array<struct<section: int, {_SPAN_SCHEMA}, sentences: array<struct<{_SPAN_SCHEMA}>>>>"


def merkle_tree(text: Column) -> Column:
    """The tree of a whole text: its ``root``, and ``sections`` with a ``digest``, ``paragraphs`` and their ``lengths``.

    Digests are SHA-256 in hex, and lengths count code points. A null text has the tree of the empty one.
    ``sentences`` has the keys of all sentences in order. The result must be selected as a column of its own.
    """

    def leaf(paragraph: Column) -> Column:
        return struct(
            _digest("paragraph", paragraph).alias("digest"),
            F.length(paragraph).alias("length"),
        )

    def section(leaves: Column) -> Column:
        digest = _digest("section", array_join(leaves["digest"], "")).alias("digest")
        return struct(
            digest,
            leaves["digest"].alias("paragraphs"),
            leaves["length"].alias("lengths"),
        )

    def grouped(leaves: Column) -> Column:
        def end(paragraph: Column, at: Column) -> Column:
            is_break = (paragraph["length"] == 0) | (
                paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD
            )
            return when(is_break | (at == F.size(leaves) - 1), at + 1)

        def between(cuts: Column) -> Column:
            ends = F.slice(cuts, 2, F.size(cuts))
            return transform(
                ends, lambda last, at: F.slice(leaves, cuts[at] + 1, last - cuts[at])
            )

        return let(
            array_prepend(
                F.filter(transform(leaves, end), lambda at: at.isNotNull()), 0
            ),
            between,
        )

    def rooted(sections: Column) -> Column:
        root = _digest("root", array_join(sections["digest"], "")).alias("root")
        return struct(
            root, sections.alias("sections"), _sentence_keys(text).alias("sentences")
        )

    text = coalesce(text, lit(""))
    paragraphs = split(text, "\n")
    # As the output of a generator the tree is built once, and is not copied into the expressions that use it.
    return explode(
        array(
            let(transform(let(transform(paragraphs, leaf), grouped), section), rooted)
        )
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """All rows and columns, with the ``tree`` of ``text`` and its root as ``fingerprint`` set. Nothing is shuffled."""
    return docs.withColumn("tree", merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.root")
    )


def compare_trees(old: Column, new: Column) -> Column:
    """The ``likeness`` of two texts from their trees alone, and the paragraphs ``removed`` and ``added``.

    Each such paragraph comes with its section, its start and length in code points, and the spans of its
    ``sentences`` that the other side's such paragraphs lack. Likeness is the share of both texts' characters outside
    those sentences and their ends: 1 if the texts are equal or parts were merely moved, 0 if nothing is shared.
    What is repeated is matched as often as both texts have it. A null tree gives nulls.
    """
    return make_struct_udf(
        lambda: _diff_trees,
        f"likeness double, removed {_EDITS_SCHEMA}, added {_EDITS_SCHEMA}",
    )(old, new)


def tree_similarity(old: Column, new: Column) -> Column:
    """The likeness of ``compare_trees`` alone. It needs only the sentences' keys, and so is much cheaper."""
    return make_struct_udf(lambda: _sentence_similarity, "likeness double")(
        old["sentences"], new["sentences"]
    )["likeness"]


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The documents whose root differs between two fingerprinted snapshots: doc_id, likeness, removed and added.

    Ids that are null or in one snapshot only get no row. Repeated rows count once.
    """
    old, new = (
        snapshot.select("doc_id", col("tree").alias(name)).distinct()
        for snapshot, name in ((before, "old"), (after, "new"))
    )
    changed = old.join(new, "doc_id").filter("old.root <> new.root")
    return changed.withColumn("edits", compare_trees(col("old"), col("new"))).select(
        "doc_id", "edits.*"
    )


def _digest(level: str, content: Column) -> Column:
    """The level's name goes first, so that no paragraph can pose as a section."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _sentence_keys(text: Column) -> Column:
    def key(sentence: Column) -> Column:
        return shiftleft(xxhash64(sentence), _LENGTH_BITS).bitwiseOR(F.length(sentence))

    # Replacing plain strings and splitting at one character is several times faster than a pattern.
    for end in _SENTENCE_ENDS:
        text = replace(text, lit(end), lit(f"{end[:-1]}\n"))
    return transform(split(text, "\n"), key)


def _diff_trees(old: dict | None, new: dict | None) -> tuple:
    if old is None or new is None:
        return None, None, None
    if old["root"] == new["root"]:
        return 1.0, [], []
    old_leaves = list(_changed_section_paragraphs(old, new))
    new_leaves = list(_changed_section_paragraphs(new, old))
    removed, added = list(_unmatched_nodes(old_leaves, new_leaves)), list(
        _unmatched_nodes(new_leaves, old_leaves)
    )
    old_keys = _paragraph_sentence_keys(old, removed)
    new_keys = _paragraph_sentence_keys(new, added)
    removed, added = list(_unmatched_sentence_spans(removed, old_keys, new_keys)), list(
        _unmatched_sentence_spans(added, new_keys, old_keys)
    )
    size = sum(
        _section_length(section) for tree in (old, new) for section in tree["sections"]
    )
    return (
        1
        - sum(
            length + 1 for *_, sentences in removed + added for _, length in sentences
        )
        / size,
        removed,
        added,
    )


def _sentence_similarity(
    old_keys: list[int] | None, new_keys: list[int] | None
) -> tuple:
    if old_keys is None or new_keys is None:
        return (None,)
    common = sum(
        ((key & _LENGTH_MASK) + 1) * times
        for key, times in (Counter(old_keys) & Counter(new_keys)).items()
    )
    return (
        (
            2 * common / sum((key & _LENGTH_MASK) + 1 for key in old_keys + new_keys)
            if common
            else 0.0
        ),
    )


def _section_length(section: dict) -> int:
    return sum(section["lengths"]) + len(section["lengths"])


def _changed_section_paragraphs(tree: dict, other: dict) -> Iterator[tuple[str, tuple]]:
    """The digest and span of each paragraph in the sections that ``other`` lacks."""
    branches, start = [], 0
    for number, section in enumerate(tree["sections"]):
        branches.append((section["digest"], (number, start, section)))
        start += _section_length(section)
    for number, start, section in _unmatched_nodes(
        branches, [(section["digest"], None) for section in other["sections"]]
    ):
        for digest, length in zip(section["paragraphs"], section["lengths"]):
            yield digest, (number, start, length)
            start += length + 1


def _paragraph_sentence_keys(tree: dict, spans: list[tuple]) -> list[list[int]]:
    """The keys of the sentences in each of these paragraphs."""
    keys = tree["sentences"]
    starts = list(accumulate([(key & _LENGTH_MASK) + 1 for key in keys], initial=0))
    return [
        keys[bisect_left(starts, start) : bisect_left(starts, start + length + 1)]
        for _, start, length in spans
    ]


def _unmatched_sentence_spans(
    spans: list[tuple], keys: list[list[int]], other_keys: list[list[int]]
) -> Iterator[tuple]:
    """Each paragraph's span, with the spans of its sentences that find no partner among ``other_keys``."""
    partners = Counter(chain.from_iterable(other_keys))
    for span, own_keys in zip(spans, keys):
        start, lost = span[1], []
        for key in own_keys:
            length = key & _LENGTH_MASK
            if partners.get(key):
                partners[key] -= 1
            else:
                lost.append((start, length))
            start += length + 1
        yield *span, lost


def _unmatched_nodes(nodes: list[tuple], others: list[tuple]) -> Iterator[tuple]:
    """What the ``nodes`` (digest, content) hold that find no partner of the same digest among ``others``."""
    partners = Counter(digest for digest, _ in others)
    for digest, content in nodes:
        partners[digest] -= 1
        if partners[digest] < 0:
            yield content
