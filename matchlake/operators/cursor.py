"""Compute incremental sync cursors for many pages or polls at once.

Each step loads the candidates with ids above the previous high-water mark. The new high-water mark is the greater of
the previous one and the step's maximum candidate id, regardless of which rows were loaded. The cursor is therefore a
running maximum over one value per step, so the steps do not need to be replayed sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.ordering import with_prefix_max, with_blocks
from matchlake.operators.partitioning import fits_broadcast
from matchlake.scratch import materialize

INITIAL_CURSOR = 0


def high_water_mark() -> Column:
    """Return an aggregate expression for the maximum `match_id`, or INITIAL_CURSOR for an empty table."""
    return F.coalesce(F.max("match_id"), F.lit(INITIAL_CURSOR))


def get_cursor(matches: DataFrame) -> int:
    """Return the `high_water_mark` of the given matches."""
    return matches.agg(high_water_mark()).first()[0]


def with_cursors(
    steps: DataFrame, step_col: str, start_cursor: int, num_steps: int | None = None
) -> DataFrame:
    """Add `cursor_before` and `cursor_after`, given one materialized row per step with its max candidate id `top`."""
    return (
        with_prefix_max(
            with_blocks(steps, step_col, num_steps),
            step_col,
            F.col("top"),
            "earlier_top",
        )
        .selectExpr("*", f"greatest(earlier_top, {start_cursor:d}L) AS cursor_before")
        .selectExpr("*", "greatest(cursor_before, top) AS cursor_after")
        .drop("block", "earlier_top")
    )


def filter_above_cursor(
    candidates: DataFrame, step_col: str, start_cursor: int
) -> DataFrame:
    """Return the candidates a sync would load by processing the steps in ascending order from `start_cursor`."""
    new_candidates = candidates.filter(F.col("match_id") > start_cursor)
    steps = materialize(
        new_candidates.groupBy(step_col).agg(F.max("match_id").alias("top"))
    )
    num_steps = steps.count()
    cursors = with_cursors(steps, step_col, start_cursor, num_steps).select(
        step_col, "cursor_before"
    )
    if fits_broadcast(num_steps):
        cursors = F.broadcast(cursors)
    return (
        new_candidates.join(cursors, step_col)
        .filter("match_id > cursor_before")
        .select(candidates.columns)
    )
