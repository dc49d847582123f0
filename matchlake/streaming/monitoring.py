"""Streaming jobs that monitor the match feed: arrivals, corrections and missing outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from matchlake.functions.matches import changed_columns, match_values_struct
from matchlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    has_start_time,
    time_bucket,
)
from matchlake.operators.keys import first_per_key, last_per_key, filter_by_keys
from matchlake.operators.ordering import (
    with_prefix_max,
    with_prefix_sum,
    with_hot_blocks,
)
from matchlake.operators.partitioning import join_group_summaries
from matchlake.schemas import FEED_SCHEMA, MATCHES_SCHEMA
from matchlake.scratch import materialize, stage
from matchlake.sources.tables import stream_table
from matchlake.store.derived import get_unapplied_changes
from matchlake.store.table import Table
from matchlake.streaming.runner import LateDeliveryError, StreamJob, fold_into

CHANGE_LOG_SCHEMA = StructType(
    [
        *(FEED_SCHEMA[name] for name in ("delivery_id", "match_id", "seen_at")),
        StructField("version", IntegerType()),
        StructField("changed_columns", StringType()),
        StructField("sent", MATCHES_SCHEMA[1:]),
    ]
)


def _aggregate_hourly_metrics(matches: DataFrame, late_after: int) -> DataFrame:
    return matches.groupBy(
        "hour", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    ).agg(
        F.expr("count(*) AS matches"),
        F.expr(f"count_if(delay > {late_after:d}) AS late_matches"),
        F.expr("count_if(radiant_win IS NULL) AS undecided"),
        F.expr("max(delay) AS max_delay"),
        F.expr("avg(delay) AS mean_delay"),
    )


def stream_hourly_arrivals(
    feed: DataFrame, job: StreamJob, late_after: int = 6 * HOUR
) -> Table:
    """Maintain the `hours` table with match counts, arrival delays and missing outcomes per start hour.

    Each match is counted by its first delivery, however late it arrives. A batch recomputes only the affected hours.
    """
    first_deliveries = job.table("first_deliveries")
    hourly_metrics = job.table("hours")

    def process_batch(batch_df: DataFrame) -> None:
        fold_into(
            first_deliveries,
            batch_df,
            lambda rows: first_per_key(rows, "delivery_id", "match_id"),
        )
        if (changes := get_unapplied_changes(hourly_metrics, first_deliveries)) is None:
            return
        matches = first_deliveries.read().filter("hour IS NOT NULL")
        affected_hours = None
        if hourly_metrics.exists:
            affected_hours = materialize(changes.select("hour").distinct())
            matches = filter_by_keys(matches, affected_hours)
        hourly_metrics.merge(
            _aggregate_hourly_metrics(matches, late_after),
            "hour",
            affected_hours,
            source_version=first_deliveries.version,
        )

    deliveries = feed.filter("match_id IS NOT NULL").select(
        "match_id",
        "delivery_id",
        "radiant_win",
        F.when(has_start_time(), time_bucket(HOUR)).alias("hour"),
        F.expr("unix_seconds(seen_at) - start_time AS delay"),
    )
    return job.run(deliveries, process_batch, hourly_metrics)


def derive_change_log_entries(
    deliveries: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Return the new change log entries produced by `deliveries`.

    A match's latest entry is the only state needed, since later deliveries repeat its values until the next change.
    """
    deliveries = stage(deliveries.distinct())
    latest_entries = last_per_key(
        filter_by_keys(change_log, deliveries.select("match_id")),
        "delivery_id",
        "match_id",
    )
    logged_state = latest_entries.selectExpr(
        "match_id", "struct(delivery_id, version, sent) AS logged"
    )
    match_summaries = (
        deliveries.groupBy("match_id").count().join(logged_state, "match_id", "left")
    )
    # Avoid skew: a plain join would send a hot key's deliveries to one task, and the windows would run there too.
    new_deliveries = join_group_summaries(
        with_hot_blocks(deliveries, "match_id", "delivery_id"),
        stage(match_summaries.filter("logged IS NOT NULL OR count > 1")),
        "match_id",
        "count",
    ).filter("logged IS NULL OR delivery_id > logged.delivery_id")
    changes = (
        with_prefix_max(
            new_deliveries,
            "delivery_id",
            F.struct("delivery_id", "sent"),
            "previous",
            group=["match_id"],
        )
        .withColumn("old", F.coalesce("previous.sent", "logged.sent"))
        .filter("NOT old <=> sent")
    )
    return (
        with_prefix_sum(changes, "delivery_id", F.lit(1), "earlier", group=["match_id"])
        .withColumn(
            "version", F.expr("CAST(coalesce(logged.version, 0) + earlier + 1 AS INT)")
        )
        .withColumn(
            "changed_columns",
            F.when(F.col("version") > 1, changed_columns("old", "sent")),
        )
        .select(CHANGE_LOG_SCHEMA.names)
    )


def _recompute_log_entries(
    change_log: Table, deliveries: DataFrame, match_ids: DataFrame, **notes
) -> None:
    """Recompute the entries for `match_ids` from all their deliveries, and replace those that differ."""
    old_df = stage(filter_by_keys(change_log.read(), match_ids))
    new_df = stage(
        derive_change_log_entries(
            filter_by_keys(deliveries, match_ids), old_df.limit(0)
        )
    )
    change_log.merge(
        new_df.subtract(old_df),
        "delivery_id",
        stage(old_df.subtract(new_df).select("delivery_id")),
        **notes,
    )


def stream_match_changes(
    feed: DataFrame, job: StreamJob, append_only: bool = False
) -> Table:
    """Maintain the `changes` table with each match's first delivery and each one that differs from the previous one.

    The log does not depend on arrival order. In-order batches are appended. An out-of-order batch may turn a
    duplicate into a change, or vice versa, so the entries for its matches are recomputed from the `deliveries`
    table. With `append_only`, such a batch raises LateDeliveryError instead and leaves the log unchanged.
    """
    deliveries = feed.filter("match_id IS NOT NULL").select(
        "delivery_id", "match_id", "seen_at", match_values_struct().alias("sent")
    )
    delivery_table = job.table("deliveries").create(deliveries.schema)
    change_log = job.table("changes").create(CHANGE_LOG_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        existing_ids = filter_by_keys(
            delivery_table.read().select("delivery_id"), batch_df.select("delivery_id")
        )
        delivery_table.append(
            batch_df.distinct().join(existing_ids, "delivery_id", "left_anti")
        )
        if (pending_df := get_unapplied_changes(change_log, delivery_table)) is None:
            return
        min_id, max_id = pending_df.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        if max_id is None:
            return
        high_water_mark = change_log.notes.get("last_delivery", min_id)
        notes = {
            "source_version": delivery_table.version,
            "last_delivery": max(high_water_mark, max_id),
        }
        if min_id >= high_water_mark:
            change_log.append(
                derive_change_log_entries(pending_df.drop("sign"), change_log.read()),
                **notes,
            )
        elif append_only:
            raise LateDeliveryError(
                f"Delivery {min_id} landed after delivery {high_water_mark} was logged"
            )
        else:
            _recompute_log_entries(
                change_log,
                delivery_table.read(),
                pending_df.select("match_id"),
                **notes,
            )

    return job.run(deliveries, process_batch, change_log)


def _aggregate_first_arrival_and_outcome(rows: DataFrame) -> DataFrame:
    return rows.groupBy("match_id").agg(
        F.expr("min(first_id) AS first_id"),
        F.expr("min_by(opened_at, first_id) AS opened_at"),
        F.expr("min(decided_id) AS decided_id"),
        F.expr("min_by(settled_at, decided_id) AS settled_at"),
        F.expr("min_by(radiant_win, decided_id) AS radiant_win"),
    )


def stream_overdue_outcomes(
    feed: DataFrame, job: StreamJob, timeout_seconds: int = DAY
) -> Table:
    """Maintain the `outcomes` table with the status of every match whose first delivery had no outcome.

    Once the outcome arrives, the status is 'late' if it took more than `timeout_seconds`, else 'on_time'. Until then
    it is 'waiting', or 'overdue' once the feed's event time (the maximum `seen_at` so far) has passed the deadline.
    """
    progress = job.table("progress")
    outcomes = job.table("outcomes")
    is_initially_undecided = F.expr("NOT first_id <=> decided_id")
    deadline = F.unix_micros("opened_at") + timeout_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame) -> None:
        max_event_time = batch_df.agg(
            F.greatest(
                F.max(F.unix_micros("opened_at")), F.lit(outcomes.notes.get("clock"))
            )
        ).first()[0]
        status = (
            F.when(F.unix_micros("settled_at") <= deadline, "on_time")
            .when(F.col("settled_at").isNotNull(), "late")
            .when(deadline < F.lit(max_event_time), "overdue")
            .otherwise("waiting")
        )
        fold_into(
            progress,
            batch_df.filter("match_id IS NOT NULL"),
            _aggregate_first_arrival_and_outcome,
        )
        tracked_df = progress.read().filter(is_initially_undecided)
        affected_ids = None
        if outcomes.exists:
            changed_df = progress.changes_since(
                outcomes.notes["source_version"]
            ).filter(is_initially_undecided)
            overdue_df = (
                outcomes.read().filter("status = 'waiting'").filter(status != "waiting")
            )
            affected_ids = materialize(
                changed_df.select("match_id").union(overdue_df.select("match_id"))
            )
            tracked_df = filter_by_keys(tracked_df, affected_ids)
        rows = tracked_df.drop("first_id", "decided_id").withColumn("status", status)
        outcomes.merge(
            rows,
            "match_id",
            affected_ids,
            source_version=progress.version,
            clock=max_event_time,
        )

    # Map each delivery to a single-delivery progress row. Rows with a null match id still advance event time.
    deliveries = feed.selectExpr(
        "match_id",
        "delivery_id AS first_id",
        "seen_at AS opened_at",
        "IF(radiant_win IS NULL, NULL, delivery_id) AS decided_id",
        "seen_at AS settled_at",
        "radiant_win",
    )
    return job.run(deliveries, process_batch, outcomes)


def run_stream_hourly_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report match counts, arrival delays and missing outcomes per start hour."""
    feed = stream_table(spark, data_dir, "match_feed", files_per_batch)
    return (
        stream_hourly_arrivals(
            feed, StreamJob.under(spark, out_dir, "stream_hourly_arrivals")
        )
        .read()
        .drop("hour")
    )


def run_stream_match_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build a change log of new and corrected matches from the feed, skipping unchanged redeliveries."""
    feed = stream_table(spark, data_dir, "match_feed", files_per_batch)
    return (
        stream_match_changes(
            feed, StreamJob.under(spark, out_dir, "stream_match_changes")
        )
        .read()
        .drop("sent")
    )


def run_stream_overdue_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report matches that arrived without an outcome, and whether the outcome followed within a day."""
    feed = stream_table(spark, data_dir, "match_feed", files_per_batch)
    return stream_overdue_outcomes(
        feed, StreamJob.under(spark, out_dir, "stream_overdue_outcomes")
    ).read()
