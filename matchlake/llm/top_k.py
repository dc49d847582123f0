"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vectors are sparse rows of `vec_id`, `terms` and integer `weights`. The corpus is partitioned into shards and the
queries into blocks, both of bounded size. Each task builds an inverted index for one shard, scores one block against
it, and emits only the top k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import sizes_to_offsets, sizes_to_run_indices
from matchlake.llm.tables import deduplicate_by_id
from matchlake.operators.ordering import top_per_group
from matchlake.operators.partitioning import core_count
from matchlake.scratch import stage

# Approximate size limits for a shard or block; the tighter one applies. Each side is replicated once per partition of
# the other, so partitions are as large as comfortably fits in task memory: 64 MB, and four times that while indexing.
PART_VECTORS = 65_536
WEIGHTS_PER_PARTITION = 4_000_000

INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert rows of `vec_id` and dense `embedding` to sparse vectors, mapping component x to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped. Null and duplicate ids are handled by
    `deduplicate_by_id`, and other columns are ignored. Weights are clamped to the int64 range.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_embeddings = deduplicate_by_id(embeddings, "vec_id", "embedding").filter(
        is_finite
    )
    return valid_embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS dense"
    ).selectExpr(
        "vec_id",
        "array_compact(transform(dense, (weight, term) -> IF(weight != 0, term, NULL))) AS terms",
        "array_remove(dense, 0L) AS weights",
    )


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term count of each vector, followed by the flattened terms and weights."""
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    return (
        terms.value_lengths().to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )


def _select_score_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest dtype that holds every score and partial sum without overflow."""
    bound = 1.0
    for sizes, _, weights in map(_flatten_vectors, (queries, shard)):
        bound *= math.sqrt(
            np.bincount(
                sizes_to_run_indices(sizes), weights.astype(np.float64) ** 2
            ).max(initial=1)
        )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _posting_lists(
    shard: pa.Table, kind: type
) -> Iterator[tuple[int, tuple[np.ndarray | slice, np.ndarray]]]:
    """Yield each term with its row indices and weights. Terms in over half the rows get a dense, zero-filled array."""
    sizes, terms, weights = _flatten_vectors(shard)
    order = np.argsort(terms, kind="stable")
    distinct_terms, starts = np.unique(terms[order], return_index=True)
    postings = zip(
        np.split(sizes_to_run_indices(sizes)[order], starts[1:]),
        np.split(weights[order].astype(kind), starts[1:]),
    )
    for term, (rows, term_weights) in zip(distinct_terms.tolist(), postings):
        if 2 * len(rows) > len(shard):
            dense_weights = np.zeros(len(shard), kind)
            dense_weights[rows] = term_weights
            rows, term_weights = slice(None), dense_weights
        yield term, (rows, term_weights)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores using partition-based selection. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.append(
        above_threshold, np.flatnonzero(scores == threshold)[: k - len(above_threshold)]
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    dtype = _select_score_dtype(queries, shard)
    postings = dict(_posting_lists(shard, dtype))
    sizes, terms, weights = _flatten_vectors(queries)
    offsets = sizes_to_offsets(sizes)
    num_results = min(k, len(shard))
    top_indices, top_scores = np.empty((2, len(queries), num_results), np.int64)
    for query_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
        scores = np.zeros(len(shard), dtype)
        for term, query_weight in zip(
            terms[start:end].tolist(), weights[start:end].tolist()
        ):
            if term in postings:
                rows, term_weights = postings[term]
                scores[rows] += query_weight * term_weights
        if dtype is object:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        top_indices[query_index] = _top_k_indices(scores, num_results)
        top_scores[query_index] = scores[top_indices[query_index]]
    query_ids = np.repeat(queries["vec_id"].to_numpy(), num_results)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": shard["vec_id"].take(top_indices.ravel()),
            "score": top_scores.ravel(),
        }
    )


def _materialize_with_partition_count(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the vectors and return them with the number of partitions they require."""
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id)", "CAST(terms AS ARRAY<LONG>)", "CAST(weights AS ARRAY<LONG>)"
    )
    vectors = stage(typed_vectors.dropna())
    num_vectors, num_weights = vectors.agg(
        F.count("*"), F.sum(F.size("weights"))
    ).first()
    return vectors, max(
        1,
        math.ceil(num_vectors / PART_VECTORS),
        math.ceil((num_weights or 0) / WEIGHTS_PER_PARTITION),
    )


def _partition_and_replicate(
    vectors: DataFrame,
    own: str,
    num_partitions: int,
    other: str,
    num_other_partitions: int,
) -> DataFrame:
    """Assign each vector a hash partition (column `own`) and replicate it per opposite partition (column `other`)."""
    partition_expr = f"int(pmod(xxhash64(vec_id), {num_partitions}))"
    replicate_expr = f"explode(sequence(0, {num_other_partitions - 1}))"
    return vectors.selectExpr(
        "*", f"{partition_expr} AS {own}", f"{replicate_expr} AS {other}"
    )


def top_k_search(
    queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return up to k corpus vectors per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must have unique ids and no duplicate terms within a vector, as produced by `quantize`. Rows with a
    null are dropped. Missing terms count as zero, so vectors may differ in length or be empty. Ties go to the
    smaller id. With `exclude_self`, the corpus row with the query's id is excluded. Scores are exact, but clamped to
    the int64 range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, num_blocks), (corpus, num_shards) = _materialize_with_partition_count(
        queries
    ), _materialize_with_partition_count(corpus)
    num_shards = max(num_shards, core_count(corpus) // num_blocks)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k + exclude_self)

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    corpus_groups = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    candidates = query_groups.cogroup(corpus_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    candidates = candidates.filter("query_id != vec_id") if exclude_self else candidates
    top_results = top_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return top_results.selectExpr("query_id", "place AS rank", "vec_id", "score")
