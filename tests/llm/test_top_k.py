import math
import random

import pytest

from matchlake.llm import top_k
from matchlake.llm.queries import run_nearest_vectors
from matchlake.llm.statements import NEAREST_VECTORS_SQL
from matchlake.llm.top_k import quantize, top_k_search
from tests.llm.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPARSE_VECTORS_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def test_sample_embeddings_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        run_nearest_vectors(spark, small_dir), NEAREST_VECTORS_SQL, small_dir
    )


@pytest.mark.parametrize("unit", [1, 10**6, 10**9])
def test_sparse_vectors_match_brute_force_across_shards_and_blocks(
    spark, monkeypatch, unit
):
    monkeypatch.setattr(top_k, "PART_VECTORS", 20)
    rng = random.Random(unit)
    vectors = {
        vec_id: {
            term: unit * rng.randint(-1, 1)
            for term in [0, *rng.sample(range(1, 30), rng.randrange(8))]
        }
        for vec_id in range(150)
    }
    expected = []
    for query_id in range(0, 150, 3):
        scores = [
            (
                -sum(
                    weight * vector.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:4], 1)
        ]
    corpus = create_df(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
        SPARSE_VECTORS_SCHEMA,
    )
    assert collect_sorted_tuples(
        top_k_search(corpus.filter("vec_id % 3 = 0"), corpus, 4)
    ) == sort_rows(expected)


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PART_VECTORS", 1)
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [0.5]),
        (7, [0.5]),
        (8, [0.0, 1.0, 1.0]),
        (9, [1e30]),
    ]
    vectors = quantize(
        with_conflicting_columns(
            create_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)
        )
    )
    assert collect_sorted_tuples(
        top_k_search(vectors.filter("vec_id < 5"), vectors, 9)
    ) == [
        (0, 1, 9, 2**63 - 1),
        (0, 2, 7, 256 * 128),
        (0, 3, 5, 0),
        (0, 4, 6, 0),
        (0, 5, 8, -256),
    ]


def test_empty_tables(spark):
    vectors = quantize(create_df(spark, [(1, [1.0]), (2, [1.0])], EMBEDDINGS_SCHEMA))
    assert collect_sorted_tuples(top_k_search(vectors, vectors.limit(0), 5)) == []
    assert collect_sorted_tuples(top_k_search(vectors.limit(0), vectors, 5)) == []
