"""Streaming reports that update incrementally as matches arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.matches import is_eligible
from matchlake.functions.rates import sum_columns, win_rate, wins_and_total
from matchlake.functions.times import HOUR, has_start_time, time_bucket
from matchlake.operators.feed import latest_versions
from matchlake.operators.ordering import top_per_group
from matchlake.operators.synergy import (
    has_support,
    with_pair_synergy,
    default_support_threshold,
)
from matchlake.operators.tallies import hero_tally, filter_known_heroes, explode_pairs
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import materialize
from matchlake.sources.tables import read_table, open_stored_table, stream_table
from matchlake.store.derived import update_win_counts
from matchlake.store.table import Table
from matchlake.streaming.runner import StreamJob, fold_into

SLIDE_HOURS = 6
WINDOW_HOURS = 24


def stream_hero_win_rate(feed: DataFrame, heroes: DataFrame, job: StreamJob) -> Table:
    """Maintain the `report` table with hero win rates, counting the latest version of each match if it is eligible.

    A correction retracts the counts from the match's previous version. Late deliveries are never dropped.
    """
    latest_matches = job.table("last_versions")
    counts = job.table("counts")
    report = job.table("report")

    def process_batch(batch_df: DataFrame) -> None:
        fold_into(latest_matches, batch_df, latest_versions)
        update_win_counts(
            counts,
            latest_matches,
            lambda matches, group_col: hero_tally(
                matches.filter("eligible"), group_col
            ),
        )
        hero_stats = counts.read().selectExpr(
            "hero_id", "wins", "total - wins AS losses", "total"
        )
        report.replace(
            filter_known_heroes(hero_stats, heroes, "hero_id").withColumn(
                "win_rate", win_rate()
            )
        )

    deliveries = feed.select(
        "match_id",
        "delivery_id",
        "radiant_win",
        *TEAM_COLUMNS,
        is_eligible().alias("eligible"),
    )
    return job.run(deliveries, process_batch, report)


def maintain_streaming_report(
    job: StreamJob,
    data_dir: str,
    aggregate_counts: Callable[..., DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None = None,
) -> Table:
    """Maintain the `report` table from the matches in a store, or from files arriving in a data folder.

    `aggregate_counts` computes `wins` and `total` from matches, also grouping by any extra columns it is given.
    `build_report` turns the cumulative counts into the report. File sources are aggregated in Spark's state store.
    A store is read via its change feed, so corrections retract earlier counts, and neither compaction nor archiving
    affects the report.
    """
    report = job.table("report")
    if not (
        source_table := open_stored_table(job.spark, data_dir, "public_matches")
    ).exists:
        counts = aggregate_counts(
            stream_table(job.spark, data_dir, "public_matches", files_per_batch)
        )
        return job.run(
            counts,
            lambda totals_df: report.replace(build_report(materialize(totals_df))),
            report,
            mode="complete",
        )

    def process_batch(_: DataFrame) -> None:
        history = open_stored_table(job.spark, data_dir, "public_matches")
        report.replace(
            build_report(
                update_win_counts(job.table("counts"), history, aggregate_counts).read()
            )
        )

    return job.run(source_table.live.version_stream(), process_batch, report)


def stream_pair_synergy(
    job: StreamJob, data_dir: str, files_per_batch: int | None = None
) -> Table:
    """Maintain the `report` table with cumulative synergy per pair of hero ids. The state is one row per pair."""

    def aggregate_counts(matches: DataFrame, *group_cols: str) -> DataFrame:
        # The row with null ids holds the match count, which determines the support threshold.
        pairs = explode_pairs(matches, with_solo=True).select(
            *group_cols, "id1", "id2", "won"
        )
        rows = pairs.union(matches.selectExpr(*group_cols, "NULL", "NULL", "FALSE"))
        return rows.groupBy(*group_cols, "id1", "id2").agg(*wins_and_total())

    def build_report(counts: DataFrame) -> DataFrame:
        threshold = (
            counts.filter("id1 IS NULL")
            .agg(default_support_threshold(F.sum("total")))
            .scalar()
        )
        return with_pair_synergy(
            counts, read_table(job.spark, data_dir, "heroes")
        ).filter(has_support(threshold))

    return maintain_streaming_report(
        job, data_dir, aggregate_counts, build_report, files_per_batch
    )


def stream_trending_heroes(
    job: StreamJob, data_dir: str, files_per_batch: int | None = None, k: int = 5
) -> Table:
    """Maintain the `report` table with the `k` most picked heroes per 24-hour window, sliding every six hours.

    The state is one row per hero and six-hour bucket, so no watermark is needed and late matches are never dropped.
    Only these aggregates, not the matches, are expanded into the four overlapping windows.
    """

    def aggregate_counts(matches: DataFrame, *group_cols: str) -> DataFrame:
        return hero_tally(
            matches.filter(has_start_time()).withColumn(
                "slot", time_bucket(SLIDE_HOURS * HOUR)
            ),
            *group_cols,
            "slot",
        )

    def build_report(counts: DataFrame) -> DataFrame:
        slot_start = F.timestamp_seconds(F.col("slot") * (SLIDE_HOURS * HOUR))
        windowed_counts = (
            filter_known_heroes(
                counts, read_table(job.spark, data_dir, "heroes"), "hero_id"
            )
            .groupBy(
                F.window(slot_start, f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"),
                "hero_id",
            )
            .agg(*sum_columns("total", "wins"))
            .selectExpr(
                "window.start AS window_start", "hero_id", "total AS picks", "wins"
            )
        )
        top_heroes = top_per_group(
            windowed_counts, "window_start", [F.desc("picks"), "hero_id"], k
        )
        return top_heroes.select("window_start", "place", "hero_id", "picks", "wins")

    return maintain_streaming_report(
        job, data_dir, aggregate_counts, build_report, files_per_batch
    )


def run_stream_hero_win_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute hero win rates incrementally from the feed, including corrections."""
    feed = stream_table(spark, data_dir, "match_feed", files_per_batch)
    job = StreamJob.under(spark, out_dir, "stream_hero_win_rate")
    return stream_hero_win_rate(feed, read_table(spark, data_dir, "heroes"), job).read()


def run_stream_pair_synergy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the pair synergy report incrementally as matches are appended."""
    job = StreamJob.under(spark, out_dir, "stream_pair_synergy")
    return stream_pair_synergy(job, data_dir, files_per_batch).read()


def run_stream_trending_heroes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report the five most picked heroes in each sliding 24-hour window."""
    job = StreamJob.under(spark, out_dir, "stream_trending_heroes")
    return stream_trending_heroes(job, data_dir, files_per_batch).read()
