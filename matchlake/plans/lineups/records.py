"""Win rates and play counts for five-hero lineups and team compositions."""

import math

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns, win_rate, wins_and_total
from matchlake.functions.teams import TEAM_SIZE, format_ids, is_valid_lineup, lineup
from matchlake.operators.lineups import explode_lineups, explode_teams
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.sources.tables import read_matches_and_heroes, read_table

HASH_BUCKETS = 1 << 14


def lineup_win_rate(matches: DataFrame, min_teams: int = 2) -> DataFrame:
    """Return the win rate and exact distinct opponent count of every lineup played at least `min_teams` times.

    Pre-aggregating by lineup and opponent limits skew by spreading a popular lineup over all tasks.
    """
    return (
        explode_lineups(matches)
        .groupBy("lineup", lineup("other_team").alias("opponent"))
        .agg(*wins_and_total("teams"), F.max("match_id").alias("match_id"))
        .groupBy("lineup")
        .agg(
            *sum_columns("teams", "wins"),
            F.count("opponent").alias("opponents"),
            F.max("match_id").alias("last_match_id"),
        )
        .filter(F.col("teams") >= min_teams)
        .withColumns(
            {"lineup": format_ids("lineup"), "win_rate": win_rate("wins", "teams")}
        )
        .select("lineup", "teams", "wins", "win_rate", "opponents", "last_match_id")
    )


def heavy_hitter_lineups(matches: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return the lineups, as arrays, played by at least `1 / support_divisor` of all teams. The counts are exact.

    Most lineups occur once, so counting them all would shuffle about a row per team. A first scan counts teams per
    hash bucket instead. At most `support_divisor` buckets reach the threshold, and a second scan counts only those.
    """
    teams = explode_lineups(matches).selectExpr(
        "lineup", f"pmod(xxhash64(lineup), {HASH_BUCKETS}) AS bucket"
    )
    bucket_counts = teams.groupBy("bucket").count().toArrow()
    team_count = pc.sum(bucket_counts["count"], min_count=0).as_py()
    min_teams = math.ceil(team_count / support_divisor)
    candidate_buckets = bucket_counts.filter(pc.field("count") >= min_teams)[
        "bucket"
    ].to_pylist()
    return (
        teams.filter(F.col("bucket").isin(candidate_buckets))
        .groupBy("lineup")
        .agg(F.count("*").alias("teams_estimate"))
        .filter(F.col("teams_estimate") >= min_teams)
        .withColumn("all_teams", F.lit(team_count).cast("long"))
    )


def team_composition_win_rate(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return the win rate per mix of primary attributes and attack types, over teams of five distinct listed heroes."""
    teams = explode_teams(matches).filter(is_valid_lineup("team")).select("team", "won")
    slots = range(TEAM_SIZE)
    for slot in slots:
        hero_attributes = heroes.selectExpr(
            f"id AS id{slot}",
            f"coalesce(primary_attr, '?') AS attr{slot}",
            f"coalesce(attack_type, '?') AS type{slot}",
        )
        teams = teams.join(hero_attributes, F.expr(f"get(team, {slot}) = id{slot}"))
    composition_keys = [
        F.array_join(
            F.sort_array(F.array(*[f"{prefix}{slot}" for slot in slots])), ","
        ).alias(name)
        for name, prefix in (("attrs", "attr"), ("attack_types", "type"))
    ]
    return (
        teams.groupBy(*composition_keys)
        .agg(*wins_and_total("teams"))
        .select(
            "attrs",
            "attack_types",
            "teams",
            "wins",
            win_rate("wins", "teams").alias("win_rate"),
        )
    )


def run_lineup_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the win rate of every lineup that was played more than once."""
    return lineup_win_rate(read_table(spark, data_dir, "public_matches"))


def run_heavy_hitter_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lineups that are played often enough to distort pair statistics."""
    return heavy_hitter_lineups(
        read_table(spark, data_dir, "public_matches")
    ).withColumn("lineup", format_ids("lineup"))


def run_team_composition_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team win rates by their heroes' primary attributes and attack types."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return team_composition_win_rate(
        repartition_small_scan(matches, "match_id"), heroes
    )
