"""Pair synergy by hero id: a pair's win rate as teammates minus the mean of their individual win rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.rates import win_rate
from matchlake.operators.tallies import filter_known_heroes, pair_tally, solo_value

# A pair is reported if its match count exceeds this threshold or, in a small table,
# 1 / PAIR_SUPPORT_DIVISOR of all matches.
FULL_SUPPORT_THRESHOLD = 10_000
PAIR_SUPPORT_DIVISOR = 500

SYNERGY_COLUMNS = (
    "pair_win_rate",
    "hero1_win_rate",
    "hero2_win_rate",
    "expected_win_rate",
    "synergy",
    "total",
)


def default_support_threshold(
    match_count: Column, divisor: int = PAIR_SUPPORT_DIVISOR
) -> Column:
    """Return the support threshold that a group must exceed in a table of `match_count` matches."""
    return F.least(F.lit(FULL_SUPPORT_THRESHOLD), match_count / divisor)


def resolve_support_threshold(
    matches: DataFrame,
    min_total: int | None = None,
    divisor: int = PAIR_SUPPORT_DIVISOR,
) -> Column:
    """Return `min_total` if provided, otherwise the default threshold for the table's size."""
    if min_total is not None:
        return F.lit(min_total)
    return matches.agg(default_support_threshold(F.count("*"), divisor)).scalar()


def with_pair_synergy(counts_df: DataFrame, heroes: DataFrame, *by: str) -> DataFrame:
    """Add win rates and synergy, within each `by` group, to pair counts that include solo rows (`id1 = id2`).

    The three win rates are rounded first; the expected win rate and synergy are not rounded again.
    Solo rows are retained.
    """
    return (
        filter_known_heroes(counts_df, heroes, "id1", "id2")
        .withColumn("pair_win_rate", win_rate())
        .withColumn("hero1_win_rate", solo_value("pair_win_rate", "id1", *by))
        .withColumn("hero2_win_rate", solo_value("pair_win_rate", "id2", *by))
        .selectExpr("*", "(hero1_win_rate + hero2_win_rate) / 2 AS expected_win_rate")
        .selectExpr("*", "pair_win_rate - expected_win_rate AS synergy")
        .select(*by, "id1", "id2", *SYNERGY_COLUMNS)
    )


def has_support(threshold: Column) -> Column:
    """Return whether a `with_pair_synergy` row is a non-solo pair with strictly more matches than `threshold`."""
    return F.expr("id1 < id2") & (F.col("total") > threshold)


def synergy_by_id(
    matches: DataFrame,
    heroes: DataFrame,
    min_total: int | None = None,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute synergy for every pair with enough support. Scans the teams once, unless `counts_df` is provided."""
    synergy_df = with_pair_synergy(
        pair_tally(matches, with_solo=True) if counts_df is None else counts_df, heroes
    )
    return synergy_df.filter(has_support(resolve_support_threshold(matches, min_total)))
