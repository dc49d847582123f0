import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.language import (
    CHUNK_BYTES,
    fit_languages,
    identify_languages,
    filter_by_language_score,
    count_phrases,
    build_suffix_automaton,
)
from matchlake.llm.queries import fit_language_model, run_language_identification
from matchlake.llm.tables import read_corpus_table
from tests.llm.support import create_df, collect_sorted_tuples, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (1, "the weather is fine this morning", "en"),
    (2, "погода сегодня утром хорошая", "ru"),
]


def reference_phrase_count(text, reference):
    count = 0
    start = 0
    normalized = "".join(f"{word} " for word in text.split()).encode()
    while start < len(normalized):
        end = start + 1
        while end < len(normalized) and normalized[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abcé "), min_size=1, max_size=4),
    st.integers(1, 90),
)
def test_automaton_finds_longest_matches(reference, texts, repeats):
    texts = [*texts, texts[0] * repeats]
    (counts,) = count_phrases(
        pa.array(texts), [build_suffix_automaton("any", reference.encode())]
    )
    assert counts.tolist() == [
        reference_phrase_count(text, reference.encode()) for text in texts
    ]


def test_match_spans_chunk_boundaries():
    text = "".join(random.Random(1).choices("abcdef", k=3 * CHUNK_BYTES))
    automaton = build_suffix_automaton("any", f"{text} ".encode())
    assert count_phrases(
        pa.array([text, text[500:] + text, None]), [automaton]
    ).tolist() == [[1, 2, 0]]


def test_held_out_accuracy(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    rows = (
        run_language_identification(spark, medium_dir)
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) / len(is_correct) > 0.98


def test_held_out_documents_are_excluded_from_training(spark):
    docs_df = create_df(
        spark, [(doc_id, "some words", "seen") for doc_id in range(30)], LABELLED_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) AS lang"
    )
    assert [automaton.language for automaton in fit_language_model(docs_df)] == ["seen"]


def test_reference_text_is_bounded_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = create_df(
        spark,
        [(n, "".join(rng.choices("abc ", k=900)), "xx") for n in range(60)],
        LABELLED_SCHEMA,
    )
    (baseline,), (repartitioned,) = (
        fit_languages(docs_df.repartition(num_partitions), reference_bytes=3000)
        for num_partitions in (1, 5)
    )
    assert (
        3000 <= baseline.length < 3000 + CHUNK_BYTES
        and baseline.targets.tolist() == repartitioned.targets.tolist()
    )


def test_model_supports_many_languages(spark):
    rows = [
        (n, f"{chr(0x4E00 + n)}{chr(0x4F00 + n)} " * 5, f"language {n}")
        for n in range(70)
    ]
    docs_df = create_df(spark, rows, LABELLED_SCHEMA)
    assert all(
        row.lang == row.lang_pred
        for row in identify_languages(docs_df, fit_languages(docs_df)).collect()
    )


def test_edge_case_rows(spark):
    invalid_examples = [(3, None, "de"), (4, "12 34", "fr"), (5, "no label", None)]
    model = fit_languages(
        with_conflicting_columns(
            create_df(spark, EXAMPLES * 2 + invalid_examples, LABELLED_SCHEMA)
        )
    )
    mixed_text = "the weather " * 500 + "погода хорошая " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "42 — 7"),
        (4, "THE MORNING"),
        (4, "THE MORNING"),
        (None, "УТРОМ"),
        (5, mixed_text),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert actual[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [row[:2] for row in actual[3:]] == [
        (4, "en"),
        (4, "en"),
        (5, "ru"),
        (None, "ru"),
    ]
    assert (
        collect_sorted_tuples(filter_by_language_score(docs_df, model))
        == collect_sorted_tuples(docs_df)[3:]
    )


def test_ties_resolve_to_more_frequent_language(spark):
    docs_df = create_df(
        spark,
        [(1, "same", "aa"), (2, "same", "zz"), (3, "same", "zz")],
        LABELLED_SCHEMA,
    )
    model = fit_languages(docs_df)
    assert set(
        collect_sorted_tuples(identify_languages(docs_df, model), "lang_pred", "score")
    ) == {("zz", 0.5)}
    assert filter_by_language_score(docs_df, model, min_score=0.6).isEmpty()


def test_empty_tables(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    assert (
        fit_languages(empty_df) == []
        and collect_sorted_tuples(identify_languages(empty_df, [])) == []
    )
    assert collect_sorted_tuples(
        identify_languages(create_df(spark, [(1, "words")]), [])
    ) == [(1, "words", "und", 0)]
