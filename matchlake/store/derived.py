"""Incrementally maintain tables derived from a matches table, avoiding full scans.

A derived table records the last applied source version in the same commit as its rows.
Each change is therefore applied exactly once, even if an update is retried or resumed after an interruption.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from matchlake.functions.rates import sum_columns
from matchlake.store.table import Table
from matchlake.store.versions import VersionExpiredError


class ChangeSource(Protocol):
    """A versioned source for a derived table: either a single table or a store's full match history."""

    version: int

    def read(self) -> DataFrame: ...

    def changes_since(self, version: int) -> DataFrame: ...


def get_unapplied_changes(derived: Table, source: ChangeSource) -> DataFrame | None:
    """Return the source's signed changes not yet applied to `derived`, or None if it is up to date."""
    applied_version = derived.notes.get("source_version", 0)
    return (
        None
        if applied_version == source.version
        else source.changes_since(applied_version)
    )


def update_win_counts(
    counts: Table, source: ChangeSource, agg_fn: Callable[[DataFrame, str], DataFrame]
) -> Table:
    """Incrementally update `counts` to the `wins` and `total` that `agg_fn` computes over all source matches.

    `agg_fn` takes a matches DataFrame and the name of a grouping column. If the source versions needed for an
    incremental update have expired, the counts are fully recomputed.
    """
    if counts.notes.get("source_version", 0) == source.version:
        return counts
    try:
        changes = get_unapplied_changes(counts, source) if counts.exists else None
    except VersionExpiredError:
        changes = None
    counts_by_sign = agg_fn(
        source.read().selectExpr("*", "1 AS sign") if changes is None else changes,
        "sign",
    )
    keys = counts_by_sign.drop("sign", "wins", "total").columns
    updated = counts_by_sign.selectExpr(
        *keys, "sign * wins AS wins", "sign * total AS total"
    )
    if changes is not None:
        updated = (
            updated.unionByName(counts.read())
            .groupBy(keys)
            .agg(*sum_columns("wins", "total"))
            .filter("total > 0")
        )
    return counts.replace(updated, source_version=source.version)
