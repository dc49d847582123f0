"""Estimate hero and pair effects on the odds of winning, controlling for the rest of the match."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE
from matchlake.learning.outcomes import (
    MatchBlock,
    build_training_blocks,
    fit_outcome_model,
    teammate_pair_indices,
)
from matchlake.learning.team_scores import filter_valid_matches
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.roster import Roster
from matchlake.operators.tallies import hero_tally, pair_tally
from matchlake.scratch import stage
from matchlake.sources.tables import read_matches_and_heroes

# L2 regularization: each weight adds penalty * weight**2 / 2 to the loss.
STRENGTH_PENALTY = 1.0
PAIR_PENALTY = 100.0


def _matches_if_both_outcomes(matches: DataFrame) -> DataFrame:
    """Return the matches if both outcomes occur. Otherwise return no rows, as the side advantage would be infinite."""
    return (
        matches
        if matches.select("radiant_win").distinct().count() == 2
        else matches.limit(0)
    )


def hero_strength_ratings(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Estimate the win odds ratio for each hero and for the radiant side."""
    roster = Roster.listed(heroes)
    valid_matches = _matches_if_both_outcomes(filter_valid_matches(matches, roster))
    blocks = build_training_blocks(valid_matches, roster)
    penalties = np.full(len(roster), STRENGTH_PENALTY)
    # A constant offset to all strengths changes no prediction, so it is not penalized and is removed after fitting.
    strengths, intercept = fit_outcome_model(
        blocks, roster, MatchBlock.sides, penalties, penalized=lambda w: w - w.mean()
    )
    fitted = matches.sparkSession.createDataFrame(
        pa.table({"hero_id": roster.ids, "strength": strengths})
    )
    hero_stats = stage(fitted.join(hero_tally(valid_matches), "hero_id"))
    centred = F.col("strength") - (hero_stats.agg(F.avg("strength")).first()[0] or 0)
    odds_ratios = F.exp(centred).alias("odds_factor"), F.exp(F.lit(intercept)).alias(
        "side_factor"
    )
    return hero_stats.select("hero_id", F.col("total").alias("matches"), *odds_ratios)


def _minimum_norm_weights(weights: np.ndarray) -> np.ndarray:
    """Return the hero and pair weight matrix with the minimum L2 norm that preserves every match's margin.

    A hero belongs to four pairs in its team, so its weight is equivalent to adding a quarter of it to each pair.
    A constant offset to all pair weights cancels out between the two sides.
    """
    num_teammates = TEAM_SIZE - 1
    is_pair = ~np.eye(len(weights), dtype=bool)
    hero_share = weights.diagonal() / num_teammates
    combined = weights + weights.T + hero_share[:, None] + hero_share
    combined = is_pair * (combined - combined[is_pair].mean())
    hero_share = combined.sum(axis=1) / (len(weights) - 2 + num_teammates**2)
    return np.triu(combined - hero_share[:, None] - hero_share, 1) + np.diag(
        num_teammates * hero_share
    )


def adjusted_pair_effects(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Estimate the win odds ratio for each teammate pair, controlling for individual heroes and all other pairs."""
    roster = Roster.for_matrices(heroes)
    valid_matches = _matches_if_both_outcomes(filter_valid_matches(matches, roster))
    num_heroes = len(roster)

    def iter_pair_features(block: MatchBlock) -> Iterator[tuple[np.ndarray, int]]:
        return (
            (indices, sign)
            for team, sign in block.sides()
            for indices in teammate_pair_indices(team, num_heroes)
        )

    def extract_pair_weights(combined: np.ndarray) -> np.ndarray:
        return np.triu(
            _minimum_norm_weights(combined.reshape(num_heroes, num_heroes)), 1
        ).ravel()

    # Each fitted weight combines a pair effect with a share of its heroes' effects. The split is not identifiable
    # from the data, so fitting it directly would converge more slowly as the number of matches grows.
    penalties = np.full(num_heroes**2, PAIR_PENALTY)
    weights, _ = fit_outcome_model(
        build_training_blocks(valid_matches, roster),
        roster,
        iter_pair_features,
        penalties,
        penalized=extract_pair_weights,
    )
    if weights.any():
        weights = extract_pair_weights(weights)
    columns = {
        "id1": np.repeat(roster.ids, num_heroes),
        "id2": np.tile(roster.ids, num_heroes),
        "odds_factor": np.exp(weights),
    }
    odds_ratios = matches.sparkSession.createDataFrame(pa.table(columns))
    return odds_ratios.join(pair_tally(valid_matches), ["id1", "id2"]).select(
        "id1", "id2", "total", "odds_factor"
    )


def run_hero_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's strength, adjusted for its teammates, opponents and side."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return hero_strength_ratings(repartition_small_scan(matches, "match_id"), heroes)


def run_adjusted_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each teammate pair's effect on the win odds, adjusted for every hero and every other pair."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return adjusted_pair_effects(repartition_small_scan(matches, "match_id"), heroes)
