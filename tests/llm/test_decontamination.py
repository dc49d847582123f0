import random
from pathlib import Path

import pytest

from matchlake.llm import positional_index
from matchlake.llm.decontamination import contamination_report, drop_contaminated
from matchlake.llm.positional_index import build_index, find_phrases
from matchlake.llm.queries import run_contamination
from matchlake.llm.statements import CONTAMINATION_SQL
from matchlake.scratch import get_checkpoint_dir
from tests.llm.support import (
    assert_matches_sql,
    create_df,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        num_matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            num_matched += word == phrase[num_matched]
            if num_matched == len(phrase):
                yield start, end
                break


def test_contamination_matches_sql_on_sample_data(spark, small_dir):
    assert_matches_sql(
        run_contamination(spark, small_dir), CONTAMINATION_SQL, small_dir
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force_across_segments_and_blocks(
    spark, monkeypatch, slop
):
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 200)
    monkeypatch.setattr(positional_index, "PARTS_PER_KEY", 2)
    rng = random.Random(slop)
    docs = [(doc_id, prose(rng, rng.randrange(60), 4)) for doc_id in range(50)]
    items = [(item_id, prose(rng, rng.randrange(1, 12), 5)) for item_id in range(25)]
    expected = set()
    for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
        for phrase in (
            item_words[start : start + 5]
            for start in range(max(1, len(item_words) - 4))
        ):
            for doc_id, text in docs:
                for start, end in reference_occurrences(text.split(), phrase, slop):
                    expected.update(
                        (doc_id, item_id, end - start - len(phrase), pos)
                        for pos in range(start, end)
                    )
    index_df = build_index(create_df(spark, docs), segment_bytes=500)
    hits = find_phrases(
        index_df,
        create_df(spark, items, ITEMS_SCHEMA),
        window=5,
        slop=slop,
        block_bytes=200,
    ).collect()
    assert {
        (doc, item, gaps, pos)
        for doc, item, start, end, gaps in hits
        for pos in range(start, end)
    } == expected


def test_multi_block_search_scans_index_once_and_matches_single_block(spark):
    rng = random.Random(3)
    items = [(f"item {i}", prose(rng, 6)) for i in range(200)]
    docs = [
        (doc_id, f"{prose(rng, 5)} {text}")
        for doc_id, (_, text) in enumerate(items[::4])
    ]
    edge_cases = [(None, items[0][1]), ("null", None), ("no words", "?!"), (None, None)]
    index_df, items = build_index(create_df(spark, docs), 1000), create_df(
        spark, items + edge_cases, "item_id string, text string"
    )
    hits_df = find_phrases(index_df, items, window=4, block_bytes=40)
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("FileScan parquet [segment") == 1
    expected = collect_sorted_tuples(find_phrases(index_df, items, window=4))
    assert len(expected) == len(docs) + 1 and collect_sorted_tuples(hits_df) == expected
    assert (
        collect_sorted_tuples(
            find_phrases(index_df.limit(0), items, window=4, block_bytes=40)
        )
        == []
    )


def test_edge_case_rows(spark):
    rng = random.Random(1)
    item = prose(rng, 13)
    near_match = item.replace(" ", " added ", 1)
    items = [
        (10, item),
        (10, item),
        (9, "Short-ITEM"),
        (None, "nameless"),
        (11, None),
        (12, "?!"),
    ]
    rows = [
        (1, None),
        (2, "..."),
        (3, f"{item} {prose(rng, 247)}"),
        (4, f"{item} {prose(rng, 248)}"),
        (5, near_match),
    ]
    rows += [
        (6, "nameless"),
        (6, "nameless"),
        (7, "short"),
        (8, f"item {item.upper()} short, item"),
        (None, item),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (9, f"{prose(rng, 200_000)} {item}")])
    )
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_tuples(
        contamination_report(build_index(docs_df), benchmark_df, slop=1)
    ) == [
        (1, 0, 0, [], [], False),
        (2, 0, 0, [], [], False),
        (3, 260, 13, [10], [], True),
        (4, 261, 13, [10], [], False),
        (5, 14, 0, [], [10], False),
        (6, 1, 1, [], [], True),
        (7, 1, 0, [], [], False),
        (8, 16, 15, [9, 10], [], True),
        (9, 200_013, 13, [10], [], False),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (4,), (5,), (7,), (9,)]


def test_drop_contaminated_leaves_only_contaminated_ids_in_checkpoint_dir(spark):
    docs_df = create_df(spark, [(1, "some words"), (2, "clean")])
    items_df = create_df(spark, [(1, "some words")], ITEMS_SCHEMA)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("matchlake/stage/*"))
    clean_df = drop_contaminated(docs_df, items_df)
    (staged_path,) = set(checkpoint_dir.glob("matchlake/stage/*")) - existing_paths
    assert collect_sorted_tuples(spark.read.parquet(str(staged_path))) == [(1,)]
    assert collect_sorted_tuples(clean_df) == [(2, "clean")]


def test_empty_tables(spark):
    docs_df = create_df(spark, [(1, "some words")])
    items_df = create_df(spark, [(1, "some words")], ITEMS_SCHEMA)
    assert collect_sorted_tuples(
        contamination_report(build_index(docs_df), items_df.limit(0))
    ) == [(1, 2, 0, [], [], False)]
    assert (
        collect_sorted_tuples(
            contamination_report(build_index(docs_df.limit(0)), items_df)
        )
        == []
    )
