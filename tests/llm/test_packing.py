import itertools
import math
import os
import random
import string
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm import packing, tokens
from matchlake.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from matchlake.llm.queries import TOKENIZER_FILE, run_sequence_packing
from matchlake.llm.tables import read_corpus_table
from matchlake.llm.tokens import WordEncoder, tokenize_into_chunks
from tests.llm.support import (
    create_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id long, piece int, length long"

EDGE_CASE_TEXTS = (
    st.text() | st.text(st.characters(max_codepoint=255)) | st.text("aZßÿÞ×÷µ., ")
)
WORDS = st.text("aehst", max_size=40) | st.text(tokens.LETTERS + "AZÀÖØÞ")
WORDS_WITH_PUNCTUATION = st.tuples(WORDS, st.text(string.punctuation, max_size=3)).map(
    "".join
)


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(docs, chunk_size, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, piece, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def validate_and_get_sequence_lengths(packed_rows, capacity):
    """Return each sequence's length after checking that its pieces are contiguous and fit within capacity."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def test_packing_is_near_optimal_on_sample_data(spark, medium_dir):
    docs = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = run_sequence_packing(spark, medium_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(docs, 2048)
    ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    sequence_lengths = validate_and_get_sequence_lengths(packed_rows, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sequence_lengths.total() / 2048)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 40))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(Counter(sorted(lengths, reverse=True)), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_outperforms_greedy_packing():
    assert list(plan_sequences({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_plan_is_compact_for_billions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 257)}
    plan = list(plan_sequences(histogram, 256))
    planned_counts = Counter()
    for combination, repeats in plan:
        planned_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert planned_counts == histogram and len(plan) < 1000


def test_grouped_ranking_of_skewed_lengths_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(packing, "MIN_GROUP_ROWS", 10)
    rng = random.Random(2)
    rows = [(n, 0, rng.choice([7, rng.randint(1, 50)])) for n in range(600)] + [
        (None, None, 3)
    ] * 2
    pieces_df = with_conflicting_columns(create_df(spark, rows, LENGTHS_SCHEMA))
    packed_df = pack_pieces(pieces_df, 50)
    assert validate_and_get_sequence_lengths(packed_df.collect(), 50).total() == sum(
        length for *_, length in rows
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 50)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "PORTION_BYTES", 200)
    edge_case_text = "It's  ΟΔΟΣ é ́x y\x1cz  \x0b😀!? 12<|endoftext|>İ\x00"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, edge_case_text),
        (5, "a " * 63),
        (6, "a " * 64),
    ]
    rows.append((7, prose(random.Random(3), 30_000)))
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (4, edge_case_text), (None, "lost")])
    )
    packed_df = pack_pieces(
        tokenize_into_chunks(docs_df, tokenizer_file(name), 64, by_word=by_word), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_pieces(rows, 64, name))


@cache
def word_encoder():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return tokenizer, WordEncoder(tokenizer)


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS | WORDS_WITH_PUNCTUATION).map(" ".join))
def test_word_encoder_matches_tokenizer(text):
    tokenizer, encoder = word_encoder()
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")))


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, [(1, 0, 5), (2, 0, length)], LENGTHS_SCHEMA), 50)


def test_no_documents(spark):
    assert (
        collect_sorted_tuples(
            pack_pieces(
                tokenize_into_chunks(create_df(spark, []), tokenizer_file(), 64)
            )
        )
        == []
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_planned_sequence_lengths_match_brute_force(lengths):
    remaining = Counter(lengths)
    for combination in (
        pattern
        for pattern, repeats in plan_sequences(Counter(lengths), 20)
        for _ in range(repeats)
    ):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = (
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in itertools.combinations(others, size)
        )
        assert longest in combination and combination <= remaining
        assert sum(combination.elements()) == max(
            total for total in sums if total <= 20
        )
        remaining -= combination
    assert not remaining
