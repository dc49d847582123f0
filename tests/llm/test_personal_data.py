"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.char_tagger import Tagger, encode_texts
from matchlake.llm.personal_data import (
    CORE_CHARS,
    CandidateSpan,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
    reconcile_spans,
    predict_candidate_spans,
    with_pattern_labels,
)
from matchlake.llm.personal_patterns import (
    PII_KINDS,
    PATTERNS,
    Span,
    find_pattern_spans,
)
from matchlake.llm.queries import run_personal_data
from matchlake.llm.tables import read_corpus_table
from tests.llm.support import (
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


def luhn_sum(digits):
    return sum(map(int, digits[::-2])) + sum(
        map(int, "".join(str(2 * int(digit)) for digit in digits[-2::-2]))
    )


def reference_spans(text):
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 14 <= len(digits) <= 19
        and luhn_sum(digits) % 10 == 0,
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    matches = [
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if validators[kind](match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def words(rng, count, separator=" "):
    return separator.join(
        "".join(rng.choices("etaoinshrdlucmwy", k=rng.randint(2, 8)))
        for _ in range(count)
    )


def generate_pii_value(kind, rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return {
        "email": f"{words(rng, 2, '.')}@{words(rng, 1)}.example",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": digits + str(-luhn_sum(digits + "0") % 10),
        "phone": f"+1 ({digits[:3]}) 555-{digits[3:7]}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [
        f"{words(rng, 15)} {generate_pii_value(kind, rng)} {words(rng, 15)}."
        for kind in PII_KINDS * 100
    ]
    return fit_tagger(with_pattern_labels(create_df(spark, list(enumerate(texts)))))


def predict_spans(tagger, texts):
    candidates = predict_candidate_spans(pa.array(texts), tagger)
    return [reconcile_spans(candidates[i], []) for i in range(len(texts))]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (é😀1",
                "a@b.c",
                "1.2",
                "256",
                "007",
                "4111111111111111",
                "+1 555 0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference(fragments):
    (spans,) = find_pattern_spans(pa.array(["".join(fragments)]))
    assert sorted(span for span in spans if span.kind) == sorted(
        reference_spans("".join(fragments))
    )


def random_tagger(rng):
    return Tagger(
        *(
            param + rng.normal(0, 0.5, param.shape)
            for param in Tagger.untrained(3, rng, hidden=2)
        )
    )


def test_decoding_and_loss_match_brute_force():
    rng = np.random.default_rng(1)
    tagger = random_tagger(rng)
    symbols = rng.integers(256, size=(5, 40))
    tags = rng.integers(3, size=(5, 40))
    tagger.transitions[0, 0] = 0
    emissions = tagger.emissions(symbols)
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    transition_scores = tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    scores = emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    assert tagger.decode(emissions).T.tolist() == paths[scores.argmax(axis=0)].tolist()
    gold_scores = scores[3 ** np.arange(4, -1, -1) @ tags, np.arange(40)]
    expected = (np.log(np.exp(scores).sum(axis=0)) - gold_scores).sum()
    assert tagger.loss_and_gradient(symbols, tags)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    tagger = random_tagger(rng)
    symbols = rng.integers(256, size=(7, 3))
    tags = rng.integers(3, size=(7, 3))
    for name, gradient in tagger.loss_and_gradient(symbols, tags)[1]._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        delta.flat[0] = 0
        tagger_plus, tagger_minus = (
            tagger._replace(**{name: getattr(tagger, name) + step})
            for step in (delta, -delta)
        )
        loss_diff = (
            tagger_plus.loss_and_gradient(symbols, tags)[0]
            - tagger_minus.loss_and_gradient(symbols, tags)[0]
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4), name


def test_tagger_finds_held_out_spans_regardless_of_window_alignment(tagger):
    rng, texts, expected = random.Random(2), [], []
    for start, kind in zip(
        range(CORE_CHARS - 60, CORE_CHARS + 340), itertools.cycle(PII_KINDS)
    ):
        value = generate_pii_value(kind, rng)
        texts.append(f"{words(rng, 200)[: start - 2]}s {value} {words(rng, 60)}")
        expected.append([(kind, start, start + len(value))])
    assert (
        np.mean(
            [
                predicted == gold
                for predicted, gold in zip(predict_spans(tagger, texts), expected)
            ]
        )
        > 0.97
    )


def test_tagger_detects_pii_missed_by_patterns_and_ignores_other_numbers(spark, tagger):
    values = [
        "(212) 555-0198",
        "4111 1111 1111 1112",
        "10[.]20[.]133[.]4",
        "1987",
        "$129.99",
        "2021-03-04",
    ]
    docs_df = create_df(
        spark,
        [
            (doc_id, f"we wrote {value} on the note")
            for doc_id, value in enumerate(values)
        ],
    )
    assert find_pattern_spans(pa.array(values)) == [[], [(None, 0, 19)], [], [], [], []]
    masked = [
        text[9:-12]
        for _, text in collect_sorted_tuples(mask_personal_data(docs_df, tagger))
    ]
    assert masked == ["[phone]", "[card]", "[ip]", *values[3:]]


def test_reconcile_merges_overlapping_candidates_and_prioritizes_fixed_spans():
    candidates = [
        CandidateSpan("email", 0, 300, 9),
        CandidateSpan("email", 220, 400, 9),
        CandidateSpan("ip", 410, 420, 99),
    ]
    assert reconcile_spans(candidates, [Span("card", 419, 430)]) == [("email", 0, 400)]


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(1, 6), st.integers(1, 9)), max_size=7
    )
)
def test_reconcile_maximizes_total_evidence(spans):
    candidates = {
        str(n): CandidateSpan(str(n), start, start + size, evidence)
        for n, (start, size, evidence) in enumerate(spans)
    }

    def score_spans(selected):
        is_disjoint = all(
            a.end <= b.start or b.end <= a.start
            for a, b in itertools.combinations(selected, 2)
        )
        return (
            sum(candidates[span.kind].evidence for span in selected)
            if is_disjoint
            else -1
        )

    subsets = (
        subset
        for size in range(len(spans) + 1)
        for subset in itertools.combinations(candidates.values(), size)
    )
    assert score_spans(reconcile_spans(list(candidates.values()), [])) == max(
        map(score_spans, subsets)
    )


def test_sample_data_retains_pattern_spans_and_clean_documents_have_no_spans(
    spark, medium_dir
):
    texts = dict(
        collect_sorted_tuples(
            read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    rows = run_personal_data(spark, medium_dir).collect()
    assert sort_rows(row.doc_id for row in rows) == sort_rows(texts) and any(
        row.n_added for row in rows
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(",")) and (
            re.search("[0-9]", texts[row.doc_id]) or not row.spans
        )


def test_edge_case_rows(spark, tagger):
    long_text = "😀 " + "é and the word " * 40_000 + "ann.lee@site.example"
    rows = [(1, None), (2, ""), (3, long_text), *[(None, "at 10.20.30.40 now")] * 2]
    docs_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "1 AS spans"
    )
    assert collect_sorted_tuples(
        find_personal_data(docs_df, tagger), "doc_id", "spans"
    ) == [
        (1, []),
        (2, []),
        (3, [("email", len(long_text) - 20, len(long_text), True)]),
        *[(None, [("ip", 3, 14, True)])] * 2,
    ]
    assert encode_texts(pa.array([long_text, None]))[1].tolist() == [len(long_text), 0]
    assert collect_sorted_tuples(find_personal_data(docs_df.limit(0), tagger)) == []


def test_long_runs_take_linear_time_and_overlapping_spans_are_masked_once(spark):
    repeated_chars = "a" * 300_000 + " " + "7" * 300_000
    docs_df = create_df(
        spark, [(1, f"{repeated_chars} 1.2.3.4@site.example"), (2, None)]
    )
    assert [
        span.kind
        for span in collect_sorted_tuples(find_personal_data(docs_df, None))[0][2]
    ] == ["email", "ip"]
    assert collect_sorted_tuples(mask_personal_data(docs_df, None)) == [
        (1, f"{repeated_chars} [email]"),
        (2, None),
    ]


def test_fit_tagger_returns_none_without_valid_spans(spark):
    invalid_spans = [None, ("ip", 2, 9), ("ip", None, 2), ("unknown", 0, 2)]
    rows = [(None, [("ip", 0, 3)]), ("", []), ("text", None), ("text", invalid_spans)]
    assert (
        fit_tagger(create_df(spark, rows, LABELLED_SCHEMA))
        is fit_tagger(create_df(spark, [], LABELLED_SCHEMA))
        is None
    )
