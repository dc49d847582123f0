"""Estimate a draft's win probability, accounting for its remaining picks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE, hero_set
from matchlake.learning.logistic import chance
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.tallies import filter_known_heroes, pair_tally
from matchlake.plans.models.winning import WinModel, fit_win_model
from matchlake.sources.tables import read_matches_and_heroes, read_table

SIDES = ("ally", "enemy")


def _pick_probabilities(
    picked: np.ndarray, available: np.ndarray, cooccurrence: np.ndarray
) -> np.ndarray:
    """Estimate each available hero's pick probability per draft, from co-occurrence with the side's current picks."""
    popularity = (cooccurrence.diagonal() + 1) / (
        cooccurrence.trace() + len(cooccurrence)
    )
    teammate_probs = (cooccurrence + popularity) / (
        cooccurrence.sum(axis=1, keepdims=True) + 1
    )
    weights = available * np.where(
        picked.any(axis=1, keepdims=True), picked @ teammate_probs, popularity
    )
    total = weights.sum(axis=1, keepdims=True)
    return weights / np.where(total > 0, total, 1)


def _win_probabilities(
    drafts: pa.RecordBatch, model: WinModel, cooccurrence: np.ndarray
) -> np.ndarray:
    picked = [model.roster.indicators(drafts[f"{side}_team"]) for side in SIDES]
    expected_teams, variance = [], 0
    for side, side_picks in zip(SIDES, picked):
        open_slots = np.maximum(TEAM_SIZE - drafts[f"{side}_picks"].to_numpy(), 0)
        pick_probs = _pick_probabilities(side_picks, sum(picked) == 0, cooccurrence)
        expected_teams.append(side_picks + open_slots[:, None] * pick_probs)
        variance = variance + open_slots * (
            pick_probs @ model.strength**2 - (pick_probs @ model.strength) ** 2
        )
    logit = model.edge(*expected_teams)
    scale = np.sqrt(1 + np.pi * variance / 8)
    return (
        chance((logit + model.side) / scale) + chance((logit - model.side) / scale)
    ) / 2


def draft_win_probability(
    drafts: DataFrame, matches: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Estimate the allied `win_chance` for each draft, averaged over the remaining picks and both map sides.

    Open slots are filled with fractional heroes weighted by pick probability. The variance of their strengths
    then shrinks the estimate towards 0.5 (MacKay's approximation of a logistic-normal mean).
    """
    model = fit_win_model(matches, heroes)
    pairs_df = filter_known_heroes(
        pair_tally(matches, with_solo=True), heroes, "id1", "id2"
    )
    cooccurrence = model.roster.matrix(pairs_df.select("id1", "id2", "total"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_batch = batch.select(["draft_id", "ally_picks", "enemy_picks"])
            yield output_batch.append_column(
                "win_chance", pa.array(_win_probabilities(batch, model, cooccurrence))
            )

    pick_counts_df = drafts.withColumns(
        {f"{side}_picks": F.size(hero_set(f"{side}_team")) for side in SIDES}
    )
    return pick_counts_df.mapInArrow(
        predict, "draft_id bigint, ally_picks int, enemy_picks int, win_chance double"
    )


def run_draft_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each incomplete draft's win probability, accounting for its remaining picks."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    drafts = read_table(spark, data_dir, "drafts")
    return draft_win_probability(
        repartition_small_scan(drafts, "draft_id"),
        repartition_small_scan(matches, "match_id"),
        heroes,
    )
