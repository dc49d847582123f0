import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest

from matchlake.llm import partenum
from matchlake.llm.partenum import (
    VECTOR_BITS,
    insertion_masks,
    find_similar_word_pairs,
    signature_masks,
)
from matchlake.llm.queries import run_spelling_groups
from matchlake.llm.spelling import group_spellings, extract_word_occurrences
from matchlake.llm.statements import SPELLING_GROUPS_SQL
from tests.llm.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_pairs(words):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    sorted_words = sorted(words, key=lambda word: (len(word), word))
    return sort_rows(
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    )


def create_words_df(spark, words):
    return create_df(spark, [(word,) for word in words], "word string")


@pytest.mark.parametrize("shape", [(1, 3), (1, 4), (1, 7), (2, 3), (3, 1)])
def test_vectors_differing_in_up_to_two_bits_share_a_signature(shape):
    masks = signature_masks(*shape)
    for bit_a, bit_b in combinations_with_replacement(range(VECTOR_BITS), 2):
        assert any(
            not mask & (1 << bit_a | 1 << bit_b)
            for mask in (insertion_masks(masks) if bit_a == bit_b else masks)
        )


@pytest.mark.parametrize(
    "settings", [{}, {"groups": 2, "parts_per_group": 2, "bucket_rows": 6}]
)
def test_word_pairs_match_brute_force(spark, settings):
    rng = random.Random(1)
    words = {"".join(rng.choices("aaab😀", k=rng.randint(0, 9))) for _ in range(900)}
    assert collect_sorted_tuples(
        find_similar_word_pairs(create_words_df(spark, [*words, None]), **settings)
    ) == reference_pairs(words)


def test_anagrams_with_common_prefix_are_split_into_small_buckets(spark, monkeypatch):
    rng = random.Random(2)
    bucket_sizes = []
    original_verify = partenum._verified
    words = {"samebeginning" + "".join(rng.sample("abcdefg", 6)) for _ in range(700)}

    def record_bucket_sizes(df):
        bucket_sizes.extend(Counter(row.key for row in df.collect()).values())
        return original_verify(df)

    monkeypatch.setattr(partenum, "_verified", record_bucket_sizes)
    assert (
        collect_sorted_tuples(
            find_similar_word_pairs(create_words_df(spark, words), bucket_rows=30)
        )
        == reference_pairs(words)
        and max(bucket_sizes) <= 30
    )


def test_spelling_groups_match_hand_computed_results(spark):
    counts = {
        "spelling": 200,
        "speling": 20,
        "spelinq": 2,
        "spelinx": 1,
        "bargain": 20,
        "bergain": 20,
        "birgain": 2,
    }
    counts |= {"borgain": 3, "short": 99, None: 5}
    assert collect_sorted_tuples(
        group_spellings(
            with_conflicting_columns(create_words_df(spark, Counter(counts).elements()))
        )
    ) == [
        ("bargain", None, "bargain", 20, 3, None),
        ("bergain", None, "bergain", 20, 3, None),
        ("birgain", "bargain", "bargain", 2, 3, 20),
        ("borgain", None, "borgain", 3, 3, None),
        ("speling", "spelling", "spelling", 20, 2, 200),
        ("spelinq", "speling", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 200, 1, None),
    ]


def test_sample_documents_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        run_spelling_groups(spark, medium_dir), SPELLING_GROUPS_SQL, medium_dir
    )


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 200_000 + f"{long_word} {long_word}c"),
        *[(None, f"ÉCLAIRS,{long_word}c9{long_word}")] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, rows)).selectExpr("*", "1 AS word")
    assert collect_sorted_tuples(
        group_spellings(extract_word_occurrences(docs)), "word", "n", "n_near"
    ) == [
        (long_word, 3, 1),
        (long_word + "c", 3, 1),
        ("Éclairs", 2, 0),
    ]
    assert (
        collect_sorted_tuples(group_spellings(extract_word_occurrences(docs.limit(0))))
        == []
    )
