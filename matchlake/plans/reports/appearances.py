"""Bridge tables linking matches to heroes and hero pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.matches import teams_as_json
from matchlake.functions.teams import has_won, on_same_team, contains_hero, result_label
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.synergy import synergy_by_id
from matchlake.operators.tallies import (
    explode_heroes,
    filter_known_heroes,
    explode_pairs,
)
from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.table import publish


def hero_appearances(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return one row per match and known hero, with its `side` ('radiant', 'dire' or 'both') and `result`."""
    side = F.when(~contains_hero("dire_team", "hero_id"), "radiant").when(
        contains_hero("radiant_team", "hero_id"), "both"
    )
    appearances = explode_heroes(matches).withColumns(
        {"side": side.otherwise("dire"), "result": result_label()}
    )
    return filter_known_heroes(
        appearances.select("match_id", "hero_id", "side", "result"), heroes, "hero_id"
    )


def pair_appearances(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return one row per match and pair of known teammates, with the `result` of the hero with the lower id."""
    appearances = explode_pairs(matches).select(
        "match_id", "id1", "id2", result_label().alias("result")
    )
    return filter_known_heroes(appearances, heroes, "id1", "id2")


def pair_matches(matches: DataFrame, hero_id: int, partner_id: int) -> DataFrame:
    """Filter to matches where the two heroes were teammates and add the pair's `result`, without a shuffle."""
    id1, id2 = sorted((hero_id, partner_id))
    return (
        matches.selectExpr(f"{id1:d}L AS id1", f"{id2:d}L AS id2", "*")
        .filter(on_same_team("id1", "id2"))
        .withColumn("won", has_won("id1"))
        .withColumn("result", result_label())
        .drop("won")
    )


def best_pair_matches(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return `pair_matches` for the highest-synergy pair, or no rows if the synergy report is empty."""
    top_pair = (
        synergy_by_id(matches, heroes).orderBy(F.desc("synergy"), "id1", "id2").first()
    )
    return (
        pair_matches(matches, top_pair.id1, top_pair.id2)
        if top_pair
        else pair_matches(matches.limit(0), 0, 0)
    )


def run_best_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches behind the top row of the synergy report so that it can be verified."""
    return best_pair_matches(*read_matches_and_heroes(spark, data_dir)).withColumns(
        teams_as_json()
    )


def run_hero_appearances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each hero's side and result per match as the `hero_appearances` table."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return publish(
        hero_appearances(repartition_small_scan(matches, "match_id"), heroes),
        out_dir,
        "hero_appearances",
    )


def run_pair_appearances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each teammate pair's result per match as the `pair_appearances` table."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return publish(
        pair_appearances(repartition_small_scan(matches, "match_id"), heroes),
        out_dir,
        "pair_appearances",
    )
