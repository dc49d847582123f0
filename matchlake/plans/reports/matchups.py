"""Reports on hero counters and substitutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import win_rate
from matchlake.learning.neighbours import find_nearest_neighbours
from matchlake.operators.roster import Roster
from matchlake.operators.synergy import resolve_support_threshold
from matchlake.operators.tallies import (
    hero_tally,
    filter_known_heroes,
    aggregate_opponents,
    pair_tally,
)
from matchlake.sources.tables import read_matches_and_heroes


def hero_counters(
    matches: DataFrame, heroes: DataFrame, min_total: int | None = None
) -> DataFrame:
    """Compute each hero's matchup win rate minus the mean of its overall win rate and the opponent's loss rate."""
    hero_rates = filter_known_heroes(hero_tally(matches), heroes, "hero_id").select(
        "hero_id", win_rate().alias("rate")
    )
    matchups = aggregate_opponents(matches).filter(
        F.col("total") > resolve_support_threshold(matches, min_total)
    )
    opponent_rates = hero_rates.toDF("opponent_id", "opponent_rate")
    return (
        hero_rates.join(opponent_rates.join(matchups, "opponent_id"), "hero_id")
        .withColumns(
            {
                "matchup_win_rate": win_rate(),
                "expected_win_rate": F.expr("(rate + 100 - opponent_rate) / 2"),
            }
        )
        .select(
            "hero_id",
            "opponent_id",
            "wins",
            "total",
            "matchup_win_rate",
            "expected_win_rate",
        )
        .selectExpr("*", "matchup_win_rate - expected_win_rate AS advantage")
    )


def hero_substitutes(matches: DataFrame, heroes: DataFrame, k: int = 5) -> DataFrame:
    """Find each hero's top `k` substitutes by cosine similarity of their teammate co-occurrence counts."""
    roster = Roster.for_matrices(heroes)
    vectors = roster.matrix(
        filter_known_heroes(pair_tally(matches), heroes, "id1", "id2").select(
            "id1", "id2", "total"
        )
    )
    return find_nearest_neighbours(heroes, roster, vectors, k).withColumnRenamed(
        "other_id", "substitute_id"
    )


def run_hero_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hero's advantage against each opponent, relative to what their overall win rates predict."""
    return hero_counters(*read_matches_and_heroes(spark, data_dir))


def run_hero_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hero, report the five heroes picked with the most similar teammates."""
    return hero_substitutes(*read_matches_and_heroes(spark, data_dir))
