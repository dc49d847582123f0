import random
from pathlib import Path

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from matchlake.scratch import get_checkpoint_dir, stage
from tests.llm.support import (
    create_df,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

RNG = random.Random(1)
STORY, PASSAGE, QUESTION, FIRST, SECOND = (
    prose(RNG, size) for size in (20_000, 60, 30, 100, 100)
)


def documents(spark, texts):
    return create_df(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_documents(spark, data_dir):
    texts = [
        None,
        "1 2 3",
        STORY,
        STORY + " more",
        f"{FIRST}\n{PASSAGE}",
        f"{PASSAGE} {SECOND}",
        PASSAGE,
        QUESTION,
    ]
    df, ids_by_stage = documents(spark, enumerate(texts)), []
    for _, transform in STAGES[:-1]:
        df = stage(transform(spark, df, data_dir))
        assert df.dtypes == documents(spark, []).dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        )
    assert ids_by_stage == [
        [2, 3, 4, 5, 6, 7],
        [2, 4, 5, 6, 7],
        [2, 4, 5, 7],
        [2, 4, 5],
    ]
    assert collect_sorted_tuples(df) == collect_sorted_tuples(
        documents(spark, [(2, STORY), (4, texts[4]), (5, SECOND)])
    )
    assert set(collect_sorted_tuples(STAGES[-1][1](spark, df, data_dir), "doc_id")) == {
        (2,),
        (4,),
        (5,),
    }


@pytest.mark.parametrize(
    ("place", "kept"),
    [(0, [3, 3, None]), (1, [1, 3]), (2, [1, 2, 3]), (3, [1, 2, 3]), (4, [1, 2, 3])],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, data_dir, place, kept):
    docs = documents(
        spark, [(1, None), (2, ""), (3, FIRST), (3, FIRST), (None, SECOND)]
    )
    result = STAGES[place][1](spark, with_conflicting_columns(docs), data_dir)
    assert [doc_id for (doc_id,) in collect_sorted_tuples(result, "doc_id")] == kept
    assert place == 4 or tuple(result.columns) == DOCUMENT_COLUMNS


def test_empty_input_produces_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_sorted_tuples(run(spark, data_dir)) == []


def test_only_final_result_remains_in_checkpoint_dir(spark, data_dir):
    documents(spark, [(1, FIRST), (2, FIRST), (3, SECOND)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    paths_before = set(Path(get_checkpoint_dir(spark)).glob("matchlake/*/*"))
    assert collect_sorted_tuples(run(spark, data_dir), "doc_id") == [(1,), (3,)]
    assert (
        len(set(Path(get_checkpoint_dir(spark)).glob("matchlake/*/*")) - paths_before)
        == 1
    )
