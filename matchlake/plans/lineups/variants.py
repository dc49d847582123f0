"""Aggregate statistics for lineups that differ by one hero, and group them into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns
from matchlake.functions.teams import format_ids
from matchlake.operators.forest import find_roots
from matchlake.operators.lineups import explode_cores, aggregate_lineups, core_window
from matchlake.operators.partitioning import join_group_summaries
from matchlake.scratch import stage
from matchlake.sources.tables import read_table


def similar_lineup_record(matches: DataFrame) -> DataFrame:
    """Return each lineup's team and win counts, plus totals for the lineups that share exactly four hero ids with it."""
    neighbour_columns = {
        "neighbours": F.count("*").over(core_window()) - 1,
        "neighbour_teams": F.sum("teams").over(core_window()) - F.col("teams"),
        "neighbour_wins": F.sum("wins").over(core_window()) - F.col("wins"),
    }
    return (
        explode_cores(
            aggregate_lineups(matches).withColumn("text", format_ids("lineup"))
        )
        .withColumns(neighbour_columns)
        .groupBy(F.col("text").alias("lineup"), "teams", "wins")
        .agg(*sum_columns(*neighbour_columns))
    )


def lineup_families(matches: DataFrame) -> DataFrame:
    """Assign each lineup a `family`: the root reached by following single-hero swaps to more popular lineups.

    A lineup's parent is the most played among itself and its neighbours, with ties broken lexicographically.
    """
    # Assign node ids in priority order so that each parent can be found with a numeric min.
    lineups = stage(
        aggregate_lineups(matches)
        .select("lineup", "teams", format_ids("lineup").alias("text"))
        .orderBy(F.desc("teams"), "text")
        .withColumn("node", F.monotonically_increasing_id())
    )
    parent_candidates = explode_cores(lineups).select(
        "node", F.min("node").over(core_window()).alias("parent")
    )
    roots = find_roots(
        parent_candidates.groupBy("node").agg(F.min("parent").alias("parent"))
    )
    members = stage(lineups.drop("lineup").join(roots, "node"))
    sizes = members.groupBy("root").agg(
        F.count("*").alias("family_lineups"), F.sum("teams").alias("family_teams")
    )
    families = stage(
        sizes.join(
            members.filter("depth = 0").selectExpr("root", "text AS family"), "root"
        )
    )
    return join_group_summaries(members, families, "root", "family_lineups").selectExpr(
        "text AS lineup",
        "teams",
        "family",
        "depth AS swaps",
        "family_lineups",
        "family_teams",
    )


def run_similar_lineup_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lineup's win record alongside the combined record of lineups that differ by one hero."""
    return similar_lineup_record(read_table(spark, data_dir, "public_matches"))


def run_lineup_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lineup to the more popular lineup that it is a variant of."""
    return lineup_families(read_table(spark, data_dir, "public_matches"))
