"""Find the strongest lineups, played or not, whose hero pairs all meet the support threshold.

The matches are read once, for the pair counts. The candidates are then the five-cliques of the graph of those pairs,
extended one hero at a time by equi-joins. Each task streams through its candidates and keeps only its local top k.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.rates import to_thousandths
from matchlake.functions.teams import TEAM_SIZE
from matchlake.operators.partitioning import broadcast_if_small, core_count
from matchlake.operators.synergy import synergy_by_id
from matchlake.scratch import stage
from matchlake.sources.tables import read_matches_and_heroes

TEAMMATE_COUNT = TEAM_SIZE - 1


def _find_cliques(pairs: DataFrame) -> DataFrame:
    """Return every five-clique of the pair graph as ascending `id1` to `id5`, with the sum of its edges' `points`."""
    edges, cliques = broadcast_if_small(pairs), pairs.repartition(
        4 * core_count(pairs), "id1", "id2"
    )
    for size in range(3, TEAM_SIZE + 1):
        # The first join generates candidates for the next hero; the rest check its edges to the other members.
        for member in reversed(range(1, size)):
            endpoints = [f"id{member}", f"id{size}"]
            joined = cliques.join(
                edges.toDF(*endpoints, "gain"),
                [column for column in endpoints if column in cliques.columns],
            )
            cliques = joined.withColumn("points", F.expr("points + gain")).drop("gain")
    return cliques


def strongest_lineups(
    matches: DataFrame, heroes: DataFrame, k: int = 100, min_total: int | None = None
) -> DataFrame:
    """Return the top `k` lineups by the sum of five win rates and ten synergies, breaking ties by `lineup` as text."""
    # Each hero is in four of its team's pairs, so a pair contributes a quarter of both win rates.
    # Points are in units of 1/4000.
    points = (
        TEAMMATE_COUNT * to_thousandths("synergy")
        + to_thousandths("hero1_win_rate")
        + to_thousandths("hero2_win_rate")
    )
    teams = _find_cliques(
        stage(
            synergy_by_id(matches, heroes, min_total).select(
                "id1", "id2", points.alias("points")
            )
        )
    )
    lineup = F.concat_ws(",", *[f"id{n}" for n in range(1, TEAM_SIZE + 1)]).alias(
        "lineup"
    )
    sort_keys = F.desc("points"), "lineup"
    top_lineups = teams.select(lineup, "points").orderBy(*sort_keys).limit(k)
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_lineups.select(
        rank.alias("place"),
        "lineup",
        (F.col("points") / (1000 * TEAMMATE_COUNT)).alias("score"),
    )


def run_strongest_lineups(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Report the `k` strongest lineups, played or not, that can be formed from the synergy report's pairs."""
    return strongest_lineups(*read_matches_and_heroes(spark, data_dir), k)
