"""Team archetypes and hero embeddings, learned from pick co-occurrence without using match outcomes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns
from matchlake.functions.teams import TEAM_SIZE, format_ids
from matchlake.learning.neighbours import find_nearest_neighbours
from matchlake.operators.lineups import aggregate_lineups
from matchlake.operators.ordering import top_per_group
from matchlake.operators.roster import Roster
from matchlake.operators.tallies import (
    filter_known_heroes,
    aggregate_opponents,
    pair_tally,
)
from matchlake.scratch import stage
from matchlake.sources.tables import read_matches_and_heroes, read_table
from matchlake.store.table import publish

# Added to both observed and expected co-occurrence counts, so the lift of rare pairs stays near 1.
SMOOTHING = 5.0

# Approximate maximum lineups per task. K-means caches its vectors, which are much larger than the stored lineups.
TASK_LINEUPS = 500_000


def with_lineup_features(lineups: DataFrame) -> DataFrame:
    """Add `features`, a sparse multi-hot vector with one dimension per distinct hero id."""
    tokenized = lineups.withColumn("names", F.col("lineup").cast("array<string>"))
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=2**30
    )
    return vectorizer.fit(tokenized).transform(tokenized).drop("names")


def team_archetypes(matches: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Return each lineup's win record and `archetype`, using k-means on multi-hot vectors weighted by team count."""
    lineups = stage(aggregate_lineups(matches))
    if not (num_lineups := lineups.count()):
        return lineups.withColumn("archetype", F.lit(0))
    vectors = with_lineup_features(lineups)
    num_partitions = math.ceil(num_lineups / TASK_LINEUPS)
    training_data = (
        vectors.repartition(num_partitions, "lineup")
        if num_partitions > lineups.rdd.getNumPartitions()
        else vectors
    )
    model = KMeans(
        k=k,
        seed=seed,
        weightCol="teams",
        predictionCol="archetype",
        maxIter=15,
        tol=0.01,
    ).fit(training_data)
    return stage(model.transform(vectors).drop("features"))


def describe_archetypes(lineups: DataFrame) -> DataFrame:
    """Return each archetype's lineup count, team count and five most picked heroes."""
    sizes = lineups.groupBy("archetype").agg(
        F.count("*").alias("lineups"), *sum_columns("teams")
    )
    picks = (
        lineups.withColumn("hero_id", F.explode("lineup"))
        .groupBy("archetype", "hero_id")
        .agg(*sum_columns("teams"))
    )
    top_heroes = top_per_group(
        picks, "archetype", [F.desc("teams"), "hero_id"], TEAM_SIZE
    )
    ranked_hero_ids = F.expr(
        "sort_array(collect_list(struct(place, hero_id))).hero_id AS typical_heroes"
    )
    return sizes.join(top_heroes.groupBy("archetype").agg(ranked_hero_ids), "archetype")


def _log_lift(cooccurrences: np.ndarray) -> np.ndarray:
    """Return each pair's smoothed log ratio of observed co-occurrences to those expected from popularity alone."""
    totals = cooccurrences.sum(axis=1)
    expected = np.outer(totals, totals) / max(totals.sum(), 1)
    np.fill_diagonal(expected, 0)
    return np.log((cooccurrences + SMOOTHING) / (expected + SMOOTHING))


def hero_embeddings(
    matches: DataFrame, heroes: DataFrame, dimensions: int = 8
) -> DataFrame:
    """Return each played hero's embedding and cosine nearest neighbour. The first two dimensions give a 2D plot.

    Embeddings are the truncated SVD of the heroes' pointwise mutual information with teammates and opponents.
    This is the matrix that skip-gram training approximates (Levy and Goldberg 2014), computed from exact counts.
    """
    roster = Roster.for_matrices(heroes)
    teammate_pairs = pair_tally(matches, with_solo=True).select("id1", "id2", "total")
    opponent_pairs = aggregate_opponents(matches).selectExpr(
        "hero_id AS id1", "opponent_id AS id2", "total"
    )
    teammate_counts, opponent_counts = (
        roster.matrix(filter_known_heroes(pairs, heroes, "id1", "id2"))
        for pairs in (teammate_pairs, opponent_pairs)
    )
    match_counts = teammate_counts.diagonal()
    left_vectors, singular_values, _ = np.linalg.svd(
        np.hstack(
            [
                _log_lift(teammate_counts - np.diag(match_counts)),
                _log_lift(opponent_counts),
            ]
        )
    )
    vectors = np.zeros((len(roster), dimensions))
    for dim, component in enumerate((left_vectors * singular_values).T[:dimensions]):
        # The sign of a singular vector is arbitrary. Make its largest-magnitude entry positive for determinism.
        vectors[:, dim] = (
            (match_counts > 0)
            * component
            * np.sign(component[np.abs(component).argmax()])
        )
    columns = {"hero_id": roster.ids, "matches": match_counts.astype(np.int64)}
    embeddings = pa.table(
        columns | {f"dim_{dim + 1}": vectors[:, dim] for dim in range(dimensions)}
    )
    nearest = find_nearest_neighbours(heroes, roster, vectors, 1).selectExpr(
        "hero_id", "other_id AS nearest_id", "similarity"
    )
    return (
        heroes.selectExpr("id AS hero_id", "localized_name")
        .join(
            matches.sparkSession.createDataFrame(embeddings).filter("matches > 0"),
            "hero_id",
        )
        .join(nearest, "hero_id", "left")
    )


def run_team_archetypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the played lineups into eight archetypes, and publish each archetype's size and top heroes."""
    lineups = team_archetypes(read_table(spark, data_dir, "public_matches"))
    publish(describe_archetypes(lineups), out_dir, "archetypes")
    return lineups.select(
        format_ids("lineup").alias("lineup"), "teams", "wins", "archetype"
    )


def run_hero_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hero embeddings from teammates and opponents, for role visualization and similarity search."""
    return hero_embeddings(*read_matches_and_heroes(spark, data_dir))
