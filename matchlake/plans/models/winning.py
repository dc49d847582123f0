"""Predict the winner of a match from its picks and its rank."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.matches import SCALED_TIER
from matchlake.learning.logistic import chance
from matchlake.learning.outcomes import (
    MatchBlock,
    build_training_blocks,
    fit_outcome_model,
    teammate_pair_indices,
)
from matchlake.operators.feed import incoming_matches
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.roster import Roster
from matchlake.schemas import TEAM_COLUMNS
from matchlake.sources.tables import read_matches_and_heroes, read_table
from matchlake.store.table import Table, open_table, publish

log = logging.getLogger(__name__)

# L2 penalties: the inverse of the prior variance for each type of weight.
STRENGTH_PENALTY = 40.0
TIER_PENALTY = 60.0
INTERACTION_PENALTY = 400.0

# Training stops when the gradient, or the improvement over many iterations, falls to this fraction of the mean log loss.
TOLERANCE = 1e-3
MAX_LOG_ODDS = 10.0
PROBABILITY_DECIMALS = 4


def _iter_features(
    count: int, block: MatchBlock
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield the feature indices and values for a `WinModel` with `count` heroes.

    Indices are laid out in rows with one column per hero: a teammate matrix, a row of strengths, a row of tier
    interactions, and a matrix of radiant versus dire heroes.
    """
    for team, sign in block.sides():
        yield from ((indices, sign) for indices in teammate_pair_indices(team, count))
        yield count * count + team, sign
        yield (count + 1) * count + team, sign * block.tier
    for hero in block.radiant:
        yield (count + 2 + hero) * count + block.dire, 1


def _tied_weights(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie both orderings of each opponent pair to one signed weight, stored below the teammate matrix's diagonal."""
    base_indices, (radiant, dire) = np.arange((count + 2) * count), np.indices(
        (count, count)
    ).reshape(2, count * count)
    opponent_indices = np.maximum(radiant, dire) * count + np.minimum(radiant, dire)
    return (
        np.r_[base_indices, opponent_indices],
        np.r_[np.ones_like(base_indices), np.sign(dire - radiant)],
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


@dataclass(frozen=True, eq=False)
class WinModel:
    """Logistic model of a radiant win. The log odds are the `side` intercept plus radiant's hero scores minus dire's.

    A hero's score is its `strength`, plus `per_tier` times the scaled tier, plus its `per_hero` weight for every
    other hero in the match. That matrix's symmetric part applies to teammates, its antisymmetric part to opponents.
    Instances are serialized to executors, so the class holds only arrays and has no training or table I/O logic.
    """

    roster: Roster
    side: float
    strength: np.ndarray
    per_tier: np.ndarray
    per_hero: np.ndarray

    def edge(self, team: np.ndarray, opponent: np.ndarray) -> np.ndarray:
        """Return the log odds of `team` beating `opponent` at the middle tier, given their hero pick probabilities."""
        return _rowwise_dot(
            team - opponent, self.strength + (team + opponent) @ self.per_hero.T
        )

    def radiant_chance(self) -> Column:
        """Return radiant's win probability, strictly between 0 and 1. Unknown hero ids and nulls are ignored."""

        @F.arrow_udf("double")
        def predict(
            radiant_team: pa.Array, dire_team: pa.Array, tier: pa.Array
        ) -> pa.Array:
            radiant = self.roster.indicators(radiant_team)
            dire = self.roster.indicators(dire_team)
            log_odds = (
                self.side
                + self.edge(radiant, dire)
                + (radiant - dire) @ self.per_tier * tier.to_numpy()
            )
            return pa.array(chance(log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)))

        return predict(*TEAM_COLUMNS, _scaled_tier_column())


def fit_win_model(matches: DataFrame, heroes: DataFrame) -> WinModel:
    """Fit a `WinModel` on all matches with a known outcome."""
    roster = Roster.for_matrices(heroes)
    blocks = build_training_blocks(
        matches.filter("radiant_win IS NOT NULL"), roster, _scaled_tier_column()
    )
    num_heroes = len(roster)
    penalties = np.repeat(
        [INTERACTION_PENALTY] * num_heroes + [STRENGTH_PENALTY, TIER_PENALTY],
        num_heroes,
    )
    weights, intercept = fit_outcome_model(
        blocks,
        roster,
        partial(_iter_features, num_heroes),
        penalties,
        TOLERANCE,
        ties=_tied_weights(num_heroes),
    )
    matrix = weights.reshape(num_heroes + 2, num_heroes)
    teammate_weights = np.triu(matrix[:num_heroes])
    opponent_weights = np.tril(matrix[:num_heroes]).T
    return WinModel(
        roster,
        intercept,
        matrix[-2],
        matrix[-1],
        (teammate_weights + teammate_weights.T + opponent_weights - opponent_weights.T)
        / 2,
    )


def save_win_model(model: WinModel, table: Table) -> None:
    """Write the model as one row per hero."""
    columns = {
        "hero_id": model.roster.ids,
        "strength": model.strength,
        "per_tier": model.per_tier,
    }
    rows = pa.table(
        columns | {"per_hero": pa.array(list(model.per_hero), pa.list_(pa.float64()))}
    )
    table.replace(table.spark.createDataFrame(rows), side=model.side)


def load_win_model(table: Table) -> WinModel:
    """Read a saved model."""
    columns = table.read().toArrow().sort_by("hero_id").to_pydict()
    roster = Roster.of(columns["hero_id"])
    per_hero = np.reshape(columns["per_hero"], (len(roster), len(roster)))
    return WinModel(
        roster,
        table.notes["side"],
        np.array(columns["strength"]),
        np.array(columns["per_tier"]),
        per_hero,
    )


def _scaled_tier_column() -> Column:
    return F.expr(f"coalesce({SCALED_TIER}, 0) AS tier")


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the count, log loss, accuracy and ROC AUC for matches with a known outcome."""
    by_probability = (
        scored.filter("radiant_win IS NOT NULL")
        .groupBy(F.round("radiant_chance", PROBABILITY_DECIMALS).alias("chance"))
        .agg(
            F.expr("CAST(count_if(radiant_win) AS DOUBLE) AS won"),
            F.expr("CAST(count_if(NOT radiant_win) AS DOUBLE) AS lost"),
            F.expr("count_if(radiant_win = (radiant_chance > 0.5)) AS correct"),
            F.expr(
                "-sum(ln(IF(radiant_win, radiant_chance, 1 - radiant_chance))) AS loss"
            ),
        )
    )
    # Rounded probabilities have at most 10,001 distinct values, so an unpartitioned window is safe.
    return by_probability.withColumn(
        "lost_so_far", F.sum("lost").over(Window.orderBy("chance"))
    ).selectExpr(
        "CAST(coalesce(sum(won + lost), 0) AS BIGINT) AS matches",
        "sum(loss) / sum(won + lost) AS log_loss",
        "sum(correct) / sum(won + lost) AS accuracy",
        "try_divide(sum(won * (lost_so_far - lost / 2)), sum(won) * sum(lost)) AS area_under_roc",
    )


def run_win_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a win model, score new feed matches, and publish the predictions and evaluation metrics."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    model_table = open_table(spark, out_dir, "win_model")
    save_win_model(
        fit_win_model(repartition_small_scan(matches, "match_id"), heroes), model_table
    )
    prediction = load_win_model(model_table).radiant_chance().alias("radiant_chance")
    incoming = incoming_matches(read_table(spark, data_dir, "match_feed"), matches)
    scored = publish(
        incoming.select("match_id", prediction, "radiant_win"),
        out_dir,
        "win_predictions",
    )
    log.info(
        "Win prediction: %s",
        publish(
            evaluate_predictions(scored), out_dir, "win_prediction_quality"
        ).first(),
    )
    return scored
