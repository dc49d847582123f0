import random
import re
from collections import Counter, defaultdict

import pytest

from matchlake.llm import divergence
from matchlake.llm.divergence import audit_sources
from matchlake.llm.queries import run_source_divergence
from matchlake.llm.statements import SOURCE_DIVERGENCE_SQL
from tests.llm.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCS_SCHEMA = "text string, lang string, source string"


def reference_audit(rows, min_docs, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.encode().lower().decode())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, sources in term_counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= min_docs]

        def compute_freqs(counts):
            return [
                1 + 10**9 * (counts[term] + 2) // sum(counts[t] + 2 for t in vocab)
                for term in vocab
            ]

        for source, counts in sources.items():
            source_freqs, lang_freqs = compute_freqs(counts), compute_freqs(
                sum(sources.values(), Counter())
            )
            other_freqs = {
                name: compute_freqs(other)
                for name, other in sources.items()
                if name != source
            }
            pairs = [
                (
                    sum(
                        (p - q) ** 2 // (p + q)
                        for p, q in zip(source_freqs, other_freqs[name])
                    ),
                    name,
                )
                for name in other_freqs
            ]
            terms = [
                ((p - q) ** 2 // (p + q), term)
                for term, p, q in zip(vocab, source_freqs, lang_freqs)
                if counts[term] and p > q
            ]
            for part, items, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(items, key=lambda item: (-item[0], item[1]))[:limit]
                result += [
                    (lang, source, part, item, value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return sort_rows(result)


def generate_rows():
    rng = random.Random(1)
    terms = ["".join(rng.choices("abAé😀￮", k=rng.randint(1, 3))) for _ in range(150)]
    texts = ("-1 ".join(rng.choices(terms, k=rng.randrange(30))) for _ in range(200))
    return [
        (text, rng.choice(["en", "", None]), rng.choice([*"aaaaabcdef", None]))
        for text in texts
    ]


def test_audit_matches_reference(spark):
    rows = generate_rows()
    assert collect_sorted_tuples(
        audit_sources(create_df(spark, rows, DOCS_SCHEMA), min_docs=8, top_terms=4)
    ) == reference_audit(rows, 8, 4)


def test_hash_collisions_and_small_tiles_do_not_affect_results(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(divergence, "BAND_SOURCES", 3)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    rows = generate_rows()
    result_df = audit_sources(
        create_df(spark, rows, DOCS_SCHEMA), min_docs=8, top_terms=4, digest_bits=6
    )
    assert collect_sorted_tuples(result_df) == reference_audit(rows, 8, 4)


def test_relative_frequency_is_exact_beyond_64_bits(spark):
    count = 7 * 10**12 + 1
    occurrences = 3 * 10**13
    terms = 10**9
    df = create_df(
        spark, [(count, occurrences, terms)], "count long, occurrences long, terms long"
    )
    assert collect_sorted_tuples(
        df.select(divergence._relative_frequency("count", "occurrences"))
    ) == [(1 + 10**9 * (count + 2) // (occurrences + 2 * terms),)]


def test_divergence_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        run_source_divergence(spark, medium_dir), SOURCE_DIVERGENCE_SQL, medium_dir
    )


EDGE_CASE_ROWS = [
    *[("tie b a", "en", "twins")] * 2,
    ("Tie " * 300_000 + "a b", "en", "long"),
    (None, "en", None),
    ("", "en", "silent"),
    ("rare", None, "one"),
    ("12", "", "two"),
    ("alone alone", "xx", "one"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_edge_case_rows(spark, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).selectExpr(
        "*", "1 AS name", "2 AS member", "3 AS language"
    )
    assert collect_sorted_tuples(
        audit_sources(docs_df, min_docs=2, top_terms=1)
    ) == reference_audit(rows, 2, 1)
