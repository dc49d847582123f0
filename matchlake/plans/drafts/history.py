"""Count how often a draft's picks have played on the same team.

This is a set containment join, implemented as an equi-join between distinct pick sets and distinct teams.
The join key (the "anchor") is the four lowest pick ids, padded with the last id if there are fewer. Each team
is exploded into every anchor it contains, and picks beyond the fourth are checked by a post-join filter.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns
from matchlake.functions.teams import sorted_hero_set
from matchlake.operators.partitioning import fits_broadcast, join_group_summaries
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import materialize
from matchlake.sources.tables import read_table

ANCHOR_COLUMNS = ["id1", "id2", "id3", "id4"]


def _record_aggregates() -> list[Column]:
    return [
        *sum_columns("total", "wins"),
        F.max("last_match_id").alias("last_match_id"),
    ]


def _aggregate_teams(matches: DataFrame) -> DataFrame:
    """Aggregate `total`, `wins` and `last_match_id` for each set of hero ids.

    The intersection of the two teams has a weight of -1, so picks present on both sides count once.
    """
    weighted_teams = """array(
        struct(radiant_team AS team, 1 AS total, CAST(radiant_win <=> TRUE AS INT) AS wins),
        struct(dire_team AS team, 1 AS total, CAST(radiant_win <=> FALSE AS INT) AS wins),
        struct(array_intersect(radiant_team, dire_team) AS team, -1 AS total, 0 AS wins))"""
    return (
        matches.withColumns({team: sorted_hero_set(team) for team in TEAM_COLUMNS})
        .selectExpr("match_id AS last_match_id", f"inline({weighted_teams})")
        .filter("size(team) > 0")
        .groupBy("team")
        .agg(*_record_aggregates())
    )


def _explode_anchors(teams_df: DataFrame) -> DataFrame:
    """Return one row per team and subset of up to four ids. Four-id anchors keep the team's higher ids as `rest`."""
    df = teams_df.selectExpr("*", "explode_outer(team) AS id1")
    is_increasing = "TRUE"
    for previous, current in zip(ANCHOR_COLUMNS, ANCHOR_COLUMNS[1:]):
        df = df.selectExpr("*", f"explode_outer(team) AS {current}")
        df = df.filter(
            f"{current} = {previous} OR ({current} > {previous} AND {is_increasing})"
        )
        is_increasing = f"{current} > {previous}"
    higher_ids = f"slice(team, CAST(array_position(team, {ANCHOR_COLUMNS[-1]}) AS INT) + 1, size(team))"
    return df.selectExpr("*", f"IF({is_increasing}, {higher_ids}, NULL) AS rest").drop(
        "team"
    )


def _lookup_pick_set_records(pick_sets_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `total`, `wins` and `last_match_id` for each `set_id` whose `picks` are a subset of some team."""
    anchor_exprs = [
        f"picks[least({index}, size(picks) - 1)] AS own_{name}"
        for index, name in enumerate(ANCHOR_COLUMNS)
    ]
    extra_picks = f"IF(size(picks) > {len(ANCHOR_COLUMNS)}, slice(picks, {len(ANCHOR_COLUMNS) + 1}, size(picks)), NULL) AS further"
    pick_anchors_df = pick_sets_df.selectExpr("set_id", *anchor_exprs, extra_picks)
    team_anchors_df = _explode_anchors(_aggregate_teams(matches))
    if fits_broadcast(pick_sets_df.count()):
        pick_anchors_df = F.broadcast(pick_anchors_df)
    else:
        # Short anchors occur in a large share of all teams, so pre-aggregate to limit skew in the shuffle join.
        team_anchors_df = team_anchors_df.groupBy(*ANCHOR_COLUMNS, "rest").agg(
            *_record_aggregates()
        )
    # Spark joins twice as fast on one numeric key as on four, so join on the hash and then compare the ids.
    same_hash = F.xxhash64(*ANCHOR_COLUMNS) == F.xxhash64(
        *[f"own_{name}" for name in ANCHOR_COLUMNS]
    )
    differing_bits = F.expr(
        " | ".join(f"({name} ^ own_{name})" for name in ANCHOR_COLUMNS)
    )
    return (
        team_anchors_df.join(pick_anchors_df, same_hash & (differing_bits == 0))
        .filter("further IS NULL OR size(array_except(further, rest)) = 0")
        .groupBy("set_id")
        .agg(*_record_aggregates())
    )


def draft_history_lookup(drafts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each draft's match count, wins and latest match id, over teams that contained all its allied picks.

    Drafts with no allied picks are excluded.
    """
    picks_df = drafts.select(
        "draft_id", sorted_hero_set("ally_team").alias("picks")
    ).filter("size(picks) > 0")
    aggregates = F.count("*").alias("drafts"), F.min("draft_id").alias("set_id")
    pick_sets_df = materialize(picks_df.groupBy("picks").agg(*aggregates))
    history_df = pick_sets_df.join(
        _lookup_pick_set_records(pick_sets_df, matches), "set_id", "left"
    ).fillna(0, ["total", "wins"])
    return join_group_summaries(
        picks_df, materialize(history_df), "picks", "drafts"
    ).selectExpr("draft_id", "size(picks) AS picks", "total", "wins", "last_match_id")


def run_draft_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each draft's picks have played on the same team, and how often that team won."""
    return draft_history_lookup(
        read_table(spark, data_dir, "drafts"),
        read_table(spark, data_dir, "public_matches"),
    )
