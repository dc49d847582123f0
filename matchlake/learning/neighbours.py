"""Rank heroes by a score matrix inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.operators.roster import Roster

SIMILARITY_DECIMALS = 9


def top_k_columns(
    scores: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each place from 1 to `k`: the rows that have one, its column and its score.

    Ties go to the first column, and minus infinity never gets a place. The scores are used up.
    """
    rows = np.arange(len(scores))
    for place in range(1, min(k, scores.shape[1]) + 1):
        columns = scores.argmax(axis=1)
        best = scores[rows, columns]
        scores[rows, columns] = -np.inf
        placed = best > -np.inf
        yield place, rows[placed], columns[placed], best[placed]


def find_nearest_neighbours(
    heroes: DataFrame, roster: Roster, vectors: np.ndarray, k: int
) -> DataFrame:
    """Per `hero_id`, by `place`, the `k` other heroes whose vectors have the largest positive cosine with its own."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = vectors / np.where(lengths > 0, lengths, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = roster.positions(batch["id"].to_numpy())
            cosines = directions[own] @ directions.T
            cosines[np.arange(len(own)), own] = 0
            comparable = np.where(
                cosines > 0, cosines.round(SIMILARITY_DECIMALS), -np.inf
            )
            for place, rows, others, _ in top_k_columns(comparable, k):
                yield pa.record_batch(
                    {
                        "hero_id": roster.ids[own[rows]],
                        "place": np.full(len(rows), place, np.int32),
                        "other_id": roster.ids[others],
                        "similarity": cosines[rows, others],
                    }
                )

    return heroes.select("id").mapInArrow(
        search, "hero_id bigint, place int, other_id bigint, similarity double"
    )
