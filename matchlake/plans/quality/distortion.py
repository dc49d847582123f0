"""Measure how much invalid, duplicate or scripted matches distort the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import win_rate
from matchlake.functions.teams import lineup
from matchlake.operators.keys import KeyLookup
from matchlake.operators.synergy import synergy_by_id
from matchlake.operators.tallies import hero_tally, filter_known_heroes
from matchlake.plans.lineups.records import heavy_hitter_lineups
from matchlake.plans.quality.completeness import duplicate_matches
from matchlake.plans.quality.validation import split_by_validity
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import materialize, stage
from matchlake.sources.tables import read_matches_and_heroes


def valid_deduplicated_matches(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Drop invalid matches and duplicates of a match with a lower id. The result is a drop-in input for any report."""
    valid_matches, _ = split_by_validity(matches, heroes)
    return KeyLookup(
        matches, stage(duplicate_matches(matches).select("match_id"))
    ).others(valid_matches)


def hero_win_rate_distortion(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compare each hero's reported win rate with its win rate over `valid_deduplicated_matches`.

    `distortion` is the difference in percentage points, usually negative as reports count unknown outcomes as losses.
    """
    reported_rates = hero_tally(matches).select(
        "hero_id", "total", win_rate().alias("win_rate")
    )
    clean_rates = hero_tally(valid_deduplicated_matches(matches, heroes)).select(
        "hero_id", "total", win_rate()
    )
    joined = reported_rates.join(
        clean_rates.toDF("hero_id", "sound_total", "sound_win_rate"), "hero_id", "left"
    )
    return (
        filter_known_heroes(joined, heroes, "hero_id")
        .fillna(0, ["sound_total"])
        .selectExpr("*", "win_rate - sound_win_rate AS distortion")
    )


def synergy_without_heavy_lineups(
    matches: DataFrame, heroes: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Compare each reported pair's synergy before and after excluding matches with a heavy-hitter lineup on either side.

    A lineup played repeatedly by the same group biases the win rates of its ten pairs. A heavy hitter is used by
    at least 1 / `one_in` of all teams, so there are at most `one_in` of them to broadcast.
    """
    heavy_hitters = F.broadcast(
        materialize(
            heavy_hitter_lineups(matches, one_in).select(F.col("lineup").alias("heavy"))
        )
    )
    filtered_matches = matches
    for team in TEAM_COLUMNS:
        filtered_matches = filtered_matches.join(
            heavy_hitters, lineup(team) == F.col("heavy"), "left_anti"
        )
    remaining_synergy = synergy_by_id(filtered_matches, heroes, min_total=0).selectExpr(
        "id1", "id2", "total AS remaining_total", "synergy AS remaining_synergy"
    )
    return (
        synergy_by_id(matches, heroes)
        .select("id1", "id2", "total", "synergy")
        .join(remaining_synergy, ["id1", "id2"], "left")
        .fillna(0, ["remaining_total"])
        .selectExpr("*", "synergy - remaining_synergy AS distortion")
    )


def run_hero_win_rate_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much invalid and duplicate matches change each hero's win rate."""
    return hero_win_rate_distortion(*read_matches_and_heroes(spark, data_dir))


def run_synergy_without_heavy_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each pair's synergy comes from heavy-hitter lineups."""
    return synergy_without_heavy_lineups(*read_matches_and_heroes(spark, data_dir))
