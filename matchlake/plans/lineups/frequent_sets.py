"""Frequent itemset mining for hero sets of any size that are often picked together."""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns, wins_and_total
from matchlake.functions.teams import format_ids, sorted_hero_set
from matchlake.operators.lineups import extend_subset, explode_teams
from matchlake.operators.partitioning import fits_broadcast
from matchlake.operators.roster import Roster
from matchlake.scratch import materialize, stage
from matchlake.sources.tables import read_matches_and_heroes


def _id_columns(size: int, first: int = 1) -> list[str]:
    return [f"id{n}" for n in range(first, first + size)]


def _generate_candidate_subsets(
    teams: DataFrame, previous_sets: DataFrame, size: int
) -> DataFrame:
    """Generate each team's subsets of `size` ids whose prefix and suffix of `size - 1` ids are in `previous_sets`.

    A subset is extended only while it is a prefix of one of those sets, which avoids enumerating every subset of an
    overlong team.
    """
    subsets = teams
    for length in range(1, size):
        subsets = extend_subset(subsets, "team", length).join(
            previous_sets.select(_id_columns(length)), _id_columns(length), "left_semi"
        )
    suffix_columns = _id_columns(size - 1, first=2)
    return extend_subset(subsets, "team", size).join(
        previous_sets.toDF(*suffix_columns), suffix_columns, "left_semi"
    )


def _frequent_sets_by_size(
    teams: DataFrame, roster: Roster, min_teams: int
) -> list[DataFrame]:
    """Return the frequent sets of each size from 1, with ascending id columns (Agrawal and Srikant's Apriori)."""
    levels = []
    candidates = extend_subset(teams, "team", 1).filter(roster.contains("id1"))
    for size in count(1):
        level = materialize(
            candidates.groupBy(_id_columns(size))
            .agg(*sum_columns("teams", "wins"))
            .filter(F.col("teams") >= min_teams)
        )
        levels.append(level)
        set_count = level.count()
        if set_count <= size:
            return levels
        frequent_sets = level.select(_id_columns(size))
        candidates = _generate_candidate_subsets(
            teams,
            F.broadcast(frequent_sets) if fits_broadcast(set_count) else frequent_sets,
            size + 1,
        )


def frequent_hero_sets(
    matches: DataFrame,
    heroes: DataFrame,
    support_divisor: int = 2000,
    min_teams: int = 5,
) -> DataFrame:
    """Return the frequent sets of two or more listed heroes.

    A set must appear in at least `1 / support_divisor` of all teams and in at least `min_teams` teams.
    `lift` is the set's share of the teams divided by the share expected if its heroes were picked independently.
    """
    roster = Roster.listed(heroes)
    teams = stage(
        explode_teams(matches)
        .groupBy(sorted_hero_set("team").alias("team"))
        .agg(*wins_and_total("teams"))
    )
    team_count = (
        teams.filter(f"exists(team, id -> {roster.contains('id')})")
        .agg(F.sum("teams"))
        .first()[0]
        or 1
    )
    levels = _frequent_sets_by_size(
        teams, roster, max(min_teams, math.ceil(team_count / support_divisor))
    )
    as_arrays = [
        level.select(F.array(_id_columns(n)).alias("ids"), "teams", "wins")
        for n, level in enumerate(levels, 1)
    ]
    hero_shares = levels[0].selectExpr("id1", f"teams / {team_count} AS share")
    return (
        reduce(DataFrame.union, as_arrays)
        .filter("size(ids) > 1")
        .withColumn("id1", F.explode("ids"))
        .join(hero_shares, "id1")
        .groupBy("ids", "teams", "wins")
        .agg((F.col("teams") / team_count / F.product("share")).alias("lift"))
        .select(
            format_ids("ids").alias("hero_ids"),
            F.size("ids").alias("set_size"),
            "teams",
            "wins",
            "lift",
        )
    )


def run_frequent_hero_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all hero sets that are frequently picked together, with their lift."""
    return frequent_hero_sets(*read_matches_and_heroes(spark, data_dir))
