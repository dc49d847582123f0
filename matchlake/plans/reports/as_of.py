"""Point-in-time win rates, using each hero's name and primary attribute as of the match start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns, win_rate
from matchlake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    has_start_time,
    time_bucket,
)
from matchlake.operators.ordering import with_prefix_max, with_blocks
from matchlake.operators.partitioning import broadcast_if_small
from matchlake.operators.tallies import hero_tally
from matchlake.plans.sync.heroes import usable_listings
from matchlake.scratch import materialize
from matchlake.sources.tables import read_table

# Exclusive upper bound of the 32-bit `start_time`.
MAX_EPOCH_SECONDS = 1 << 31


def _snapshot_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's validity interval [`since`, `until`) in epoch seconds, one row per day it overlaps."""
    valid_from = f"least(greatest((unix_micros(fetched_at) + {MICROS_PER_SECOND - 1}) DIV {MICROS_PER_SECOND}, 0), {MAX_EPOCH_SECONDS})"
    interval_starts = materialize(
        snapshots.groupBy(F.expr(valid_from).alias("since"))
        .agg(F.expr("max(struct(fetched_at, page_id)).page_id AS page_id"))
        .selectExpr("*", "-since AS latest_first")
    )
    return (
        with_prefix_max(
            with_blocks(interval_starts, "latest_first"),
            "latest_first",
            F.col("latest_first"),
            "next",
        )
        .selectExpr(
            "page_id", "since", f"coalesce(-next, {MAX_EPOCH_SECONDS}) AS until"
        )
        .filter("since < until")
        .selectExpr(
            "*", f"explode(sequence(since DIV {DAY}, (until - 1) DIV {DAY})) AS day"
        )
    )


def hero_win_rate_as_of(matches: DataFrame, hero_pages: DataFrame) -> DataFrame:
    """Compute win rates using the latest usable hero snapshot as of each match's start.

    Matches before the first snapshot are excluded. The as-of join is an equi-join on the day, and names are
    joined only after aggregating by snapshot and hero.
    """
    snapshots = usable_listings(hero_pages).withColumnRenamed("id", "hero_id")
    matches_with_snapshot = (
        matches.filter(has_start_time())
        .withColumn("day", time_bucket(DAY))
        .join(
            broadcast_if_small(
                materialize(
                    _snapshot_validity_intervals(snapshots.filter("row_no = 1"))
                )
            ),
            "day",
        )
        .filter("since <= start_time AND start_time < until")
    )
    return (
        snapshots.join(
            hero_tally(matches_with_snapshot, "page_id"), ["page_id", "hero_id"]
        )
        .groupBy("hero_id", "localized_name", "primary_attr")
        .agg(*sum_columns("wins", "total"))
        .withColumn("win_rate", win_rate())
    )


def run_hero_win_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rates by each hero's name and primary attribute at match time."""
    return hero_win_rate_as_of(
        read_table(spark, data_dir, "public_matches"),
        read_table(spark, data_dir, "hero_pages"),
    )
