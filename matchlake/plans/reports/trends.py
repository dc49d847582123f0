"""Time-series reports. All window functions run over daily or weekly hero aggregates, never over raw matches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.rates import percentage, win_rate
from matchlake.functions.times import has_start_time, match_day, week_start
from matchlake.operators.ordering import top_per_group
from matchlake.operators.synergy import (
    has_support,
    with_pair_synergy,
    default_support_threshold,
)
from matchlake.operators.tallies import hero_tally, filter_known_heroes, pair_tally
from matchlake.sources.tables import read_matches_and_heroes

WEEK_DAYS = 7
SCORE_DECIMALS = 9


def _with_date_columns(matches: DataFrame) -> DataFrame:
    return matches.filter(has_start_time()).withColumns(
        {"match_day": match_day(), "week_start": week_start()}
    )


def _aggregate_heroes_by_period(
    period_col: str, matches: DataFrame, heroes: DataFrame
) -> DataFrame:
    return filter_known_heroes(
        hero_tally(_with_date_columns(matches), period_col), heroes, "hero_id"
    )


def hero_rolling_trend(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return counts per hero and day played, with win and pick percentages over a trailing seven-day window."""
    trailing_week = (
        Window.partitionBy("hero_id")
        .orderBy(F.unix_date("match_day"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    # Safe to broadcast: a 32-bit start time spans fewer than 25,000 days.
    rolling_match_counts = (
        _with_date_columns(matches)
        .groupBy("match_day")
        .count()
        .selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS days_later")
        .groupBy(F.date_add("match_day", "days_later").alias("match_day"))
        .agg(F.sum("count").alias("matches_7d"))
    )
    return (
        _aggregate_heroes_by_period("match_day", matches, heroes)
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(trailing_week)
                for name in ("total", "wins")
            }
        )
        .join(F.broadcast(rolling_match_counts), "match_day")
        .withColumn("win_pct_7d", percentage("wins_7d", "total_7d"))
        .withColumn("pick_pct_7d", percentage("total_7d", "matches_7d"))
        .select(
            "hero_id",
            "match_day",
            "total",
            "wins",
            "total_7d",
            "wins_7d",
            "win_pct_7d",
            "pick_pct_7d",
        )
    )


def weekly_hero_ranking(
    matches: DataFrame, heroes: DataFrame, min_matches: int = 30
) -> DataFrame:
    """Rank heroes by weekly win rate and compute the week-over-week rank change. Ties share a rank."""
    previous_week = (
        Window.partitionBy("hero_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    return (
        _aggregate_heroes_by_period("week_start", matches, heroes)
        .filter(F.col("total") >= min_matches)
        .select("week_start", "hero_id", "total", win_rate().alias("win_rate"))
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("win_rate"))),
        )
        .withColumn("previous_place", F.max("place").over(previous_week))
        .selectExpr("*", "previous_place - place AS places_gained")
    )


def weekly_pair_synergy(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute weekly synergy per pair of hero ids, using that week's hero win rates and support threshold."""
    dated_matches = _with_date_columns(matches)
    # Safe to broadcast: a 32-bit start time spans fewer than 4,000 weeks.
    thresholds = dated_matches.groupBy("week_start").agg(
        default_support_threshold(F.count("*")).alias("threshold")
    )
    return (
        with_pair_synergy(
            pair_tally(dated_matches, "week_start", with_solo=True),
            heroes,
            "week_start",
        )
        .join(F.broadcast(thresholds), "week_start")
        .filter(has_support(F.col("threshold")))
        .drop("threshold")
    )


def hero_balance_shifts(
    matches: DataFrame, heroes: DataFrame, min_matches: int = 100
) -> DataFrame:
    """Find each hero's change point: the day that best splits its matches into two periods with different win rates.

    The score is the percentage-point difference, weighted by both sample sizes. Ties go to the earliest day.
    """
    all_days = Window.partitionBy("hero_id")
    preceding_days = all_days.orderBy("match_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        _aggregate_heroes_by_period("match_day", matches, heroes)
        .withColumns(
            {
                "n_before": F.sum("total").over(preceding_days),
                "wins_before": F.sum("wins").over(preceding_days),
            }
        )
        .withColumn("n_after", F.sum("total").over(all_days) - F.col("n_before"))
        .withColumn("wins_after", F.sum("wins").over(all_days) - F.col("wins_before"))
        .filter(f"n_before >= {min_matches:d} AND n_after >= {min_matches:d}")
        .withColumn("pct_before", percentage("wins_before", "n_before"))
        .withColumn("pct_after", percentage("wins_after", "n_after"))
        .selectExpr(
            "*",
            "abs(pct_before - pct_after) * sqrt(1D * n_before * n_after / (n_before + n_after)) AS score",
        )
    )
    return top_per_group(
        splits, "hero_id", [F.round("score", SCORE_DECIMALS).desc(), "match_day"], 1
    ).selectExpr(
        "hero_id",
        "match_day AS shift_day",
        "n_before",
        "n_after",
        "pct_before",
        "pct_after",
        "score",
    )


def run_hero_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hero's rolling seven-day pick and win rates by day."""
    return hero_rolling_trend(*read_matches_and_heroes(spark, data_dir))


def run_weekly_hero_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly hero rankings by win rate, with rank changes."""
    return weekly_hero_ranking(*read_matches_and_heroes(spark, data_dir))


def run_weekly_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pair synergy by week, to distinguish stable synergies from short-lived ones."""
    return weekly_pair_synergy(*read_matches_and_heroes(spark, data_dir))


def run_hero_balance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day of each hero's most significant win rate change."""
    return hero_balance_shifts(*read_matches_and_heroes(spark, data_dir))
