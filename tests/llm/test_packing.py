"""Tests for cutting-stock plans against known optima, and for lossless packing of token IDs into sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from bedcensus.llm.cutting_stock import (
    solve_cutting_stock,
    find_best_patterns,
    solve_relaxation,
)
from bedcensus.llm.packing import assemble_sequences, pack_documents
from bedcensus.llm.queries import default_tokenizer_file, packed_pieces
from bedcensus.llm.tokens import pack_ids, text_encoder
from tests.llm.support import (
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_demand_vector(capacity, counts):
    return np.array([counts.get(width, 0) for width in range(1, capacity + 1)])


def sequence_sizes(pieces, max_length):
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= max_length
    return list(sizes.values())


def test_knapsack_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(50):
        widths = np.sort(rng.choice(np.arange(3, 21), 4, replace=False))
        prices = rng.normal(1, 1, 4)
        all_patterns = np.array(list(product(range(7), repeat=4)))
        for item, pattern in enumerate(find_best_patterns(widths, prices, 20)):
            optimum = (
                all_patterns[
                    (all_patterns @ widths <= 20) & (all_patterns[:, item] > 0)
                ]
                @ prices
            ).max()
            assert (
                widths @ pattern <= 20
                and pattern[item]
                and prices @ pattern == pytest.approx(optimum)
            )


def test_lp_relaxation_reaches_textbook_optimum():
    demand = make_demand_vector(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert solve_relaxation(demand, gap=1e-9)[1].sum() == pytest.approx(452.25)
    assert sum(count for _, count in solve_cutting_stock(demand)) == 453


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    plan = solve_cutting_stock(
        make_demand_vector(
            100, {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
        )
    )
    assert sum(count for _, count in plan) == 9 * 10**9


def test_plan_meets_random_demand_exactly():
    rng = np.random.default_rng(1)
    for upper_bound in (1, 2, 4, 50, 10**6) * 6:
        demand = rng.integers(0, upper_bound, 32) * rng.integers(0, 2, 32)
        plan = solve_cutting_stock(demand)
        assert (sum(pattern * count for pattern, count in plan) == demand).all()
        assert all(0 < pattern @ np.arange(1, 33) <= 32 for pattern, _ in plan)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    parts = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 \0",
        "'",
        "s",
        "'ll",
        "İ",
        "Σ",
        "e",
        "́",
        "42",
        "漢",
        "<|endoftext|>",
        "!?",
    ]
    for text in ("".join(rng.choices(parts, k=12)) for _ in range(2000)):
        assert text_encoder(path)(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sequences_contain_every_input_token_exactly_once(spark, ids_of):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.choice([1, 3, 9, 20, 40]))))
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "a " * 63),
        (-4, "a " * 64),
        (-5, "long text " * 9000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "length", "ids", "rank", "offset"
    )
    pieces = pack_documents(
        docs_df, default_tokenizer_file(), end_id=1, length=64, widths=32
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, pad_id=7, length=64).collect()
    }
    pieces = pieces.collect()

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(
            np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
                : piece.length
            ]
        )
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair)
        for doc_id, text in rows
        for ids in [ids_of(text)]
        for pair in enumerate(ids)
    )
    assert np.mean(sequence_sizes(pieces, 64)) > 0.97 * 64
    for sequence in sequences.values():
        padding = 0 if sequence.tokens.bit_count() == 1 else 64 - sequence.tokens
        assert sequence.ids[4 * sequence.tokens :] == pack_ids([7] * padding)


def test_poorly_fitting_documents_are_split_instead_of_padded(spark):
    docs_df = documents(
        spark, [(doc_id, "a " * 33) for doc_id in range(700)] + [(-1, "a " * 63)]
    )
    pieces = pack_documents(
        docs_df, default_tokenizer_file(), end_id=1, length=64
    ).collect()
    assert np.mean(sequence_sizes(pieces, 64)) > 0.99 * 64
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reassembled[piece.doc_id])
        reassembled[piece.doc_id] += piece.ids
    assert sorted(Counter(reassembled.values()).values()) == [1, 700]


def test_sample_is_packed_with_little_padding_and_few_splits(spark, data_root, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_sample_table(data_root, "documents")
    }
    pieces = packed_pieces(spark, data_root / "sf0.001").collect()
    assert all(
        p.ids_crc32 == zlib.crc32(pack_ids(ids_by_doc[p.doc_id][p.start :][: p.length]))
        for p in pieces
    )
    sizes = sequence_sizes(pieces, 2048)
    assert (
        sum(sizes) == sum(map(len, ids_by_doc.values()))
        and np.mean(sizes) > 0.98 * 2048
    )
    assert len(pieces) < 1.05 * sum(
        -(-len(tokens) // 2048) for tokens in ids_by_doc.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), default_tokenizer_file(), end_id=1
    ).isEmpty()
