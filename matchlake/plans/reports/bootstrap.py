"""Confidence intervals for pair synergy from a match-level Poisson bootstrap.

A pair's three win rates depend only on how many matches fall into each of twelve cases. Giving every match
a Poisson weight is equivalent to sampling those twelve counts, so the matches are scanned once rather than
once per resample, and the correlation between rates that share matches is preserved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.partitioning import core_count, repartition_small_scan
from matchlake.operators.tallies import (
    explode_encounters,
    filter_known_heroes,
    solo_value,
)
from matchlake.sources.tables import read_matches_and_heroes

# All cases in which a match contributes to a pair's synergy, encoded as 0/1 indicators:
# first hero played, first hero won, second hero played, second hero won, the two were teammates.
SHARED_CASES = [
    (1, won1, 1, won2, same_team)
    for same_team in (0, 1)
    for won1 in (0, 1)
    for won2 in (0, 1)
]
SOLO_CASES = [(1, 0, 0, 0, 0), (1, 1, 0, 0, 0), (0, 0, 1, 0, 0), (0, 0, 1, 1, 0)]
CI_QUANTILES = (0.025, 0.975)


def _case_counts(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each pair's `shared` case counts, its `total` as teammates, and both heroes' overall totals and wins."""
    case_index = F.expr(
        "4 * CAST(together AS INT) + 2 * CAST(won1 AS INT) + CAST(won2 AS INT) AS number"
    )
    case_sum_exprs = ", ".join(
        f"sum(IF(number = {index}, count, 0))" for index in range(len(SHARED_CASES))
    )
    counts = (
        explode_encounters(matches)
        .groupBy("id1", "id2", case_index)
        .count()
        .groupBy("id1", "id2")
        .agg(
            F.expr(f"array({case_sum_exprs}) AS shared"),
            F.expr("sum(IF(number >= 4, count, 0)) AS total"),
            F.expr("sum(IF(number >= 6, count, 0)) AS wins"),
        )
    )
    solo_cols = {
        f"{name}{n}": solo_value(name, f"id{n}")
        for n in (1, 2)
        for name in ("total", "wins")
    }
    return (
        filter_known_heroes(counts, heroes, "id1", "id2")
        .withColumns(solo_cols)
        .filter("id1 < id2")
    )


def _bootstrap_interval(pair: dict, resamples: int, seed: int) -> np.ndarray:
    shared_total, shared_wins1, _, shared_wins2, _ = pair["shared"] @ np.array(
        SHARED_CASES
    )
    counts = list(pair["shared"])
    for n, shared_wins in ((1, shared_wins1), (2, shared_wins2)):
        wins_without_other = pair[f"wins{n}"] - shared_wins
        counts += [
            pair[f"total{n}"] - shared_total - wins_without_other,
            wins_without_other,
        ]
    rng = np.random.default_rng([seed, pair["id1"] % 2**64, pair["id2"] % 2**64])
    samples = rng.poisson(counts, (resamples, len(counts))).astype(float)
    played1, won1, played2, won2, same_team = np.array(
        SHARED_CASES + SOLO_CASES, float
    ).T

    def win_pct(won: np.ndarray, played: np.ndarray) -> np.ndarray:
        return 100 * (samples @ won) / np.maximum(samples @ played, 1)

    return np.quantile(
        win_pct(same_team * won1, same_team)
        - (win_pct(won1, played1) + win_pct(won2, played2)) / 2,
        CI_QUANTILES,
    )


def bootstrap_synergy_intervals(
    matches: DataFrame,
    heroes: DataFrame,
    min_matches: int = 100,
    resamples: int = 600,
    seed: int = 1,
) -> DataFrame:
    """Compute a 95% confidence interval for each pair's unrounded synergy, seeded by its ids for reproducibility."""

    def bootstrap_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.array(
                [
                    _bootstrap_interval(pair, resamples, seed)
                    for pair in batch.to_pylist()
                ]
            )
            passthrough_cols = {name: batch[name] for name in ("id1", "id2", "total")}
            yield pa.record_batch(
                passthrough_cols
                | {"synergy_low": bounds[:, 0], "synergy_high": bounds[:, 1]}
            )

    pairs = _case_counts(matches, heroes).filter(F.col("total") >= min_matches)
    schema = (
        "id1 bigint, id2 bigint, total bigint, synergy_low double, synergy_high double"
    )
    return pairs.repartition(core_count(pairs), "id1", "id2").mapInArrow(
        bootstrap_batches, schema
    )


def run_bootstrap_synergy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a 95% bootstrap confidence interval for each pair's synergy."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return bootstrap_synergy_intervals(
        repartition_small_scan(matches, "match_id"), heroes
    )
