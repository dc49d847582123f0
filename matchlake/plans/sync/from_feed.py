"""Incrementally sync the store from the match feed, and report what cursor-based syncing loads and skips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.matches import is_eligible, teams_as_json
from matchlake.operators.cursor import get_cursor, with_cursors
from matchlake.operators.feed import latest_versions
from matchlake.operators.keys import key_violations
from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import materialize
from matchlake.sources.tables import read_table
from matchlake.store.match_store import KeyViolationError, Load, MatchStore
from matchlake.store.versions import FIRST_VERSION


def incremental_sync(store: MatchStore, feed: DataFrame) -> Load:
    """Append the matches above the cursor whose latest version is eligible.

    Late arrivals and updates at or below the cursor are skipped; `merge_corrections` handles them.
    """
    new_deliveries = feed.filter(F.col("match_id") > store.cursor())
    return store.append_matches(latest_versions(new_deliveries).filter(is_eligible()))


def append_deliveries(store: MatchStore, deliveries: DataFrame) -> DataFrame:
    """Atomically append the raw deliveries. Return any key violations that caused the batch to be rejected."""
    first_delivery = F.min("delivery_id").alias("first_delivery_id")
    try:
        store.append_matches(
            deliveries, origin=["delivery_id"], evidence=[first_delivery]
        )
    except KeyViolationError as error:
        return error.violations
    return key_violations(
        deliveries.limit(0), store.matches.read(), "match_id", first_delivery
    )


def replay_polls(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per poll and match id, with its `deliveries` and the poll's `cursor_before` and `cursor_after`.

    `candidate` is the match id if the match's latest version in that poll is eligible, and null otherwise.
    """
    poll_matches = materialize(
        feed.select(
            "poll_id", "match_id", "delivery_id", is_eligible().alias("eligible")
        )
        .distinct()
        .groupBy("poll_id", "match_id")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("IF(max_by(eligible, delivery_id), match_id, NULL) AS candidate"),
        )
    )
    polls = poll_matches.groupBy("poll_id").agg(F.max("candidate").alias("top"))
    cursors = materialize(
        with_cursors(materialize(polls), "poll_id", get_cursor(matches))
    )
    return poll_matches.join(broadcast_if_small(cursors), "poll_id")


def sync_progress_by_poll(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each poll's delivery count, start and end cursors, and counts of loaded and skipped candidates."""
    return (
        replay_polls(feed, matches)
        .groupBy("poll_id", "cursor_before", "cursor_after")
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count_if(candidate > cursor_before) AS loaded"),
            F.expr("count_if(candidate <= cursor_before) AS skipped"),
        )
        .select(
            "poll_id",
            "deliveries",
            "cursor_before",
            "loaded",
            "skipped",
            "cursor_after",
        )
    )


def run_incremental_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync from the feed and return all stored matches; `appended` flags the new ones."""
    store = MatchStore.ensure(spark, out_dir, seed_dir=data_dir)
    incremental_sync(store, read_table(spark, data_dir, "match_feed"))
    is_appended = F.col("match_id") > get_cursor(
        store.matches.read(version=FIRST_VERSION)
    )
    return store.history.read().withColumns(teams_as_json() | {"appended": is_appended})


def run_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try to append the raw feed as a single batch and report any key violations."""
    store = MatchStore.ensure(spark, out_dir, seed_dir=data_dir)
    return append_deliveries(store, read_table(spark, data_dir, "match_feed"))


def run_sync_progress_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cursor position and the loaded and skipped counts for each poll of the feed."""
    feed = read_table(spark, data_dir, "match_feed")
    return sync_progress_by_poll(feed, read_table(spark, data_dir, "public_matches"))
