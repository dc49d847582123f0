"""Segment the match history into eras of stable hero popularity, such as between patches, and report on each era.

Matches are aggregated twice: by day and hero to detect change points, then by era and pair for the reports. Only the
daily counts are collected to the driver. A 32-bit start time spans fewer than 25,000 days, so their size is bounded
regardless of the number of matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import win_rate
from matchlake.functions.times import DAY, has_start_time, time_bucket
from matchlake.operators.synergy import default_support_threshold
from matchlake.operators.tallies import hero_tally, filter_known_heroes, pair_tally
from matchlake.plans.reports.standard import standard_reports
from matchlake.scratch import scratch_scope, stage
from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.bundle import Bundle
from matchlake.store.table import output_path

# Relative tolerance within which costs count as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-13


def find_optimal_segmentation(
    counts: np.ndarray, penalty: float
) -> list[tuple[int, int]]:
    """Return the first and last row index of each era in the optimal segmentation of a day-by-hero count matrix.

    An era costs `penalty` plus its negative log-likelihood: the sum of c * ln(C / c) over its hero counts c, whose
    sum is C. Ties are broken by fewer eras, then by earlier change points. This is optimal partitioning, run backwards
    from the last day. Splitting never increases the negative log-likelihood, so a candidate end whose cost exceeds the
    minimum by more than `penalty` can never be optimal and is pruned (PELT; Killick et al., 2012).
    """
    num_days = len(counts)
    prefix_sums = np.vstack([np.zeros((1, counts.shape[1])), counts.cumsum(axis=0)])
    min_cost = np.zeros(num_days + 1)
    num_eras = np.zeros(num_days + 1, int)
    next_start = np.zeros(num_days, int)
    candidate_ends = np.array([num_days])
    for start in reversed(range(num_days)):
        hero_counts = prefix_sums[candidate_ends] - prefix_sums[start]
        nll = (
            hero_counts
            * np.log(
                hero_counts.sum(axis=1, keepdims=True) / np.maximum(hero_counts, 1)
            )
        ).sum(axis=1)
        costs = nll + penalty + min_cost[candidate_ends]
        tie_threshold = costs.min() * (1 + TIE_TOLERANCE)
        next_start[start] = min(
            candidate_ends[costs <= tie_threshold], key=lambda end: (num_eras[end], end)
        )
        min_cost[start], num_eras[start] = costs.min(), num_eras[next_start[start]] + 1
        candidate_ends = np.append(
            candidate_ends[costs <= tie_threshold + penalty], start
        )
    segments, start = [], 0
    while start < num_days:
        segments.append((start, int(next_start[start]) - 1))
        start = int(next_start[start])
    return segments


def era_calendar(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Map each `day` in an era, counted from the Unix epoch, to its `era_start` and `era_end`.

    The penalty per era is the number of heroes played, so a change point must explain more than random variation.
    """
    dated_matches = matches.filter(has_start_time()).withColumn("day", time_bucket(DAY))
    tally = filter_known_heroes(
        hero_tally(dated_matches, "day"), heroes, "hero_id"
    ).toArrow()
    (days, rows), (ids, columns) = (
        np.unique(tally[key].to_numpy(), return_inverse=True)
        for key in ("day", "hero_id")
    )
    counts = np.zeros((len(days), len(ids)))
    counts[rows, columns] = tally["total"].to_numpy()
    spans = [
        days[list(segment)].tolist()
        for segment in find_optimal_segmentation(counts, len(ids))
    ]
    eras = matches.sparkSession.createDataFrame(
        pa.table({"spans": pa.array([spans], pa.list_(pa.list_(pa.int32())))})
    )
    return eras.selectExpr("explode(spans) AS span").selectExpr(
        "explode(sequence(bigint(span[0]), span[1])) AS day",
        "date_from_unix_date(span[0]) AS era_start",
        "date_from_unix_date(span[1]) AS era_end",
    )


def reports_by_era(
    matches: DataFrame, heroes: DataFrame, min_total: int | None = None
) -> dict[str, DataFrame]:
    """Build `eras` with their match counts, the three standard reports by `era_start`, and `hero_records` by id.

    Rates and the default pair support threshold are computed per era. Matches without a start time are excluded.
    """
    dated_matches = matches.filter(has_start_time()).withColumn("day", time_bucket(DAY))
    matches_with_era = dated_matches.join(
        F.broadcast(era_calendar(matches, heroes)), "day"
    )
    eras = stage(
        matches_with_era.groupBy("era_start", "era_end").agg(
            F.count("*").alias("matches")
        )
    )
    pairs = stage(pair_tally(matches_with_era, "era_start", with_solo=True))
    threshold = (
        default_support_threshold(F.col("matches"))
        if min_total is None
        else F.lit(min_total)
    )
    reports = standard_reports(
        pairs, heroes, eras.select("era_start", threshold.alias("threshold"))
    )
    hero_counts = filter_known_heroes(
        pairs.filter("id1 = id2").withColumnRenamed("id1", "hero_id"), heroes, "hero_id"
    )
    hero_records = hero_counts.join(eras, "era_start").select(
        "era_start", "era_end", "hero_id", "total", "wins"
    )
    return {
        "eras": eras,
        "hero_records": hero_records.withColumn("win_rate", win_rate()),
    } | reports


def run_reports_by_era(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_total: int | None = None,
) -> DataFrame:
    """Publish the eras and their reports as one bundle and return each hero's win statistics per era."""
    bundle = Bundle(spark, output_path(spark, out_dir, "era_reports"))
    with scratch_scope():
        bundle.replace_members(
            reports_by_era(*read_matches_and_heroes(spark, data_dir), min_total)
        )
    return bundle.members()["hero_records"]
