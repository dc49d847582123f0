"""Detect data quality errors that distort the reports and quarantine invalid matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE, concat_teams
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.roster import Roster
from matchlake.operators.tallies import explode_heroes
from matchlake.schemas import MATCH_COLUMNS, TEAM_COLUMNS
from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.table import publish


def _either_team_expr(condition: str) -> str:
    return " OR ".join(f"({condition.format(team=team)})" for team in TEAM_COLUMNS)


VALIDATION_RULES = {
    "no_outcome": "radiant_win IS NULL",
    "bad_start": "coalesce(start_time, 0) <= 0",
    "bad_duration": "coalesce(duration, 0) <= 0",
    "team_size": _either_team_expr(f"NOT array_size({{team}}) <=> {TEAM_SIZE}"),
    "null_hero": _either_team_expr("exists({team}, id -> id IS NULL)"),
    "unknown_hero": "has_unknown_hero",
    "repeated_hero": _either_team_expr(
        "size(array_distinct(array_compact({team}))) < size(array_compact({team}))"
    ),
    "both_sides": "arrays_overlap(radiant_team, dire_team)",
}


def _with_validation_errors(flagged_matches: DataFrame) -> DataFrame:
    error_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in VALIDATION_RULES.items()
    )
    return flagged_matches.selectExpr(
        *MATCH_COLUMNS, f"array_compact(array({error_exprs})) AS faults"
    )


def split_by_validity(
    matches: DataFrame, heroes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split matches into valid and invalid rows, listing each invalid row's failed VALIDATION_RULES in `faults`.

    One cheap predicate selects the valid matches, so only the few invalid ones are checked rule by rule.
    No shuffle is required.
    """
    roster = Roster.listed(heroes)
    is_valid = (
        F.expr("(radiant_win IS NOT NULL AND start_time > 0 AND duration > 0) IS TRUE")
        & roster.fields_ten()
    )
    unknown_hero_expr = f"exists(elements, id -> id IS NOT NULL AND NOT {roster.contains('id')}) AS has_unknown_hero"
    invalid = (
        matches.filter(~is_valid)
        .withColumn("elements", concat_teams())
        .selectExpr("*", unknown_hero_expr)
    )
    return matches.filter(is_valid), _with_validation_errors(invalid)


def validate_matches(
    matches: DataFrame, heroes: DataFrame, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write each match to `clean_matches` or, with its errors, to `quarantined_matches`, then read both back."""
    valid, invalid = split_by_validity(matches, heroes)
    return publish(valid, out_dir, "clean_matches"), publish(
        invalid, out_dir, "quarantined_matches"
    )


def hero_reference_audit(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return played ids missing from the heroes table ('unknown') and known heroes with no matches ('unplayed')."""
    played_heroes = (
        explode_heroes(matches)
        .groupBy("hero_id")
        .agg(
            F.count("*").alias("matches"),
            F.min("match_id").alias("first"),
            F.max("match_id").alias("last"),
        )
    )
    return (
        played_heroes.join(heroes.select("id"), F.expr("hero_id = id"), "full")
        .filter("hero_id IS NULL OR id IS NULL")
        .selectExpr(
            "coalesce(id, hero_id) AS hero_id",
            "IF(id IS NULL, 'unknown', 'unplayed') AS problem",
            "coalesce(matches, 0) AS matches",
            "first AS first_match_id",
            "last AS last_match_id",
        )
    )


def run_validate_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the stored matches into clean and quarantined tables and return one row per validation error."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    _, quarantined = validate_matches(
        repartition_small_scan(matches, "match_id"), heroes, out_dir
    )
    return quarantined.select("match_id", F.explode("faults").alias("fault"))


def run_hero_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown ids and unplayed heroes that the reports silently drop."""
    return hero_reference_audit(*read_matches_and_heroes(spark, data_dir))
