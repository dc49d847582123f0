"""Reconcile a store's derived data and metadata against its matches.

The routine run never rereads old matches: it relies on persisted counts, recorded sizes and earlier key checks.
This audit verifies them with a full scan, for example after restoring files from a backup.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns
from matchlake.operators.tallies import hero_tally, pair_tally
from matchlake.plans.reports.heroes import hero_match_count, hero_win_rate
from matchlake.plans.reports.synergy import pair_synergy
from matchlake.plans.sync.corrections import update_pair_counts
from matchlake.plans.sync.retention import MAX_AGE, archive_old_matches
from matchlake.plans.sync.routine import publish_reports
from matchlake.scratch import stage
from matchlake.store.match_store import MatchStore


def _count_discrepancies(actual: DataFrame | None, expected: DataFrame) -> DataFrame:
    """Count the expected rows and the missing or unexpected rows. An incorrect row is both missing and unexpected."""
    actual = expected.limit(0) if actual is None else actual
    signed = expected.withColumn("sign", F.lit(1)).unionByName(
        actual.withColumn("sign", F.lit(-1))
    )
    row_diffs = signed.groupBy(expected.columns).agg(
        F.expr("count_if(sign = 1) AS due"), F.expr("abs(sum(sign)) AS off")
    )
    return row_diffs.selectExpr(
        "coalesce(sum(due), 0) AS expected", "coalesce(sum(off), 0) AS faults"
    )


def _iter_audit_results(store: MatchStore) -> Iterator[tuple[str, DataFrame]]:
    history = store.history
    key_counts = history.read().groupBy("match_id").count()
    yield "keys", key_counts.selectExpr(
        "count(match_id)", "count_if(match_id IS NULL OR count > 1)"
    )
    yield "archive_size", history.archived().selectExpr(
        "count(*)", f"abs(count(*) - {history.archived_count})"
    )
    archived_counts, live_counts = (
        stage(pair_tally(df, with_solo=True))
        for df in (history.archived(), store.matches.read())
    )
    yield "archived_counts", _count_discrepancies(
        history.archived_pair_counts(), archived_counts
    )
    yield "live_counts", _count_discrepancies(
        update_pair_counts(store).read(), live_counts
    )
    if (reports := store.reports()).exists:
        published, (matches, heroes) = reports.members(), store.as_published()
        hero_counts = stage(hero_tally(matches))
        pair_counts = None
        # Reuse the recomputed counts only if the reports are current. Earlier versions cover different matches.
        if reports.notes["matches_version"] == history.version:
            pair_counts = (
                archived_counts.union(live_counts)
                .groupBy("id1", "id2")
                .agg(*sum_columns("wins", "total"))
            )
        synergy = pair_synergy(matches, heroes, reports.notes["min_total"], pair_counts)
        yield "hero_match_count", _count_discrepancies(
            published["hero_match_count"],
            hero_match_count(matches, heroes, hero_counts),
        )
        yield "hero_win_rate", _count_discrepancies(
            published["hero_win_rate"], hero_win_rate(matches, heroes, hero_counts)
        )
        yield "pair_synergy", _count_discrepancies(published["pair_synergy"], synergy)


def audit_store(store: MatchStore) -> DataFrame:
    """Return the row count `expected` from the stored matches and the discrepancy count (`faults`) for each `subject`.

    Checks cover the keys across the live table and archive, the archive's recorded size, the pair counts of both,
    and each published report. The live counts are refreshed first. A consistent store has no discrepancies.
    """
    results = (
        result.select(F.lit(subject), "*")
        for subject, result in _iter_audit_results(store)
    )
    return reduce(lambda acc, df: acc.union(df), results).toDF(
        "subject", "expected", "faults"
    )


def run_store_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Archive old matches and publish reports, then check the keys, persisted counts and reports with a full recount."""
    store = MatchStore.ensure(spark, out_dir, seed_dir=data_dir)
    archive_old_matches(store, max_age)
    publish_reports(store)
    return audit_store(store)
