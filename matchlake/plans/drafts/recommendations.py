"""Pick and ban recommendations for unfinished drafts.

Each task scores its drafts against hero-by-hero matrices, so the drafts are neither joined nor shuffled.
Scores are computed in integer thousandths of a point, so that sums and comparisons are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import to_thousandths
from matchlake.learning.neighbours import top_k_columns
from matchlake.operators.roster import Roster
from matchlake.operators.synergy import (
    resolve_support_threshold,
    has_support,
    with_pair_synergy,
)
from matchlake.operators.tallies import pair_tally
from matchlake.plans.reports.matchups import hero_counters
from matchlake.sources.tables import read_matches_and_heroes, read_table


def _rates_and_synergy(
    matches: DataFrame, heroes: DataFrame, roster: Roster, min_total: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hero's win rate (-inf if never played) and each pair's synergy (0 below the support threshold)."""
    pair_stats = with_pair_synergy(pair_tally(matches, with_solo=True), heroes)
    cells = pair_stats.filter(
        F.expr("id1 = id2") | has_support(resolve_support_threshold(matches, min_total))
    )
    scores = roster.matrix(
        cells.select(
            "id1", "id2", to_thousandths("IF(id1 = id2, pair_win_rate, synergy)")
        ),
        np.nan,
    )
    return np.where(
        np.isnan(scores.diagonal()), -np.inf, scores.diagonal()
    ), np.nan_to_num(scores)


def _top_available_heroes(
    drafts: DataFrame,
    roster: Roster,
    win_rates: np.ndarray,
    bonuses: dict[str, np.ndarray],
    k: int,
) -> DataFrame:
    """Return the top `k` unpicked heroes per draft by win rate plus bonuses, breaking ties by lower id.

    `bonuses` maps each contributing team column to a matrix with a row per hero in that team and a column per candidate.
    """

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sum(
                (
                    roster.indicators(batch[team]) @ bonus
                    for team, bonus in bonuses.items()
                ),
                win_rates,
            )
            for team in ("ally_team", "enemy_team"):
                scores[roster.picks(batch[team])] = -np.inf
            for rank, rows, hero_indices, top_scores in top_k_columns(scores, k):
                yield pa.record_batch(
                    {
                        "draft_id": batch["draft_id"].take(rows),
                        "place": np.full(len(rows), rank, np.int32),
                        "hero_id": roster.ids[hero_indices],
                        "score": top_scores / 1000,
                    }
                )

    return drafts.mapInArrow(
        recommend, "draft_id bigint, place int, hero_id bigint, score double"
    )


def draft_pick_recommendations(
    drafts: DataFrame,
    matches: DataFrame,
    heroes: DataFrame,
    k: int = 3,
    min_total: int | None = None,
) -> DataFrame:
    """Return the top `k` unpicked, previously played heroes per draft by win rate plus synergy with the allies."""
    roster = Roster.for_matrices(heroes)
    win_rates, synergy = _rates_and_synergy(matches, heroes, roster, min_total)
    return _top_available_heroes(drafts, roster, win_rates, {"ally_team": synergy}, k)


def draft_ban_recommendations(
    drafts: DataFrame,
    matches: DataFrame,
    heroes: DataFrame,
    k: int = 3,
    min_total: int | None = None,
) -> DataFrame:
    """Return the top `k` unpicked heroes per draft by win rate plus synergy with enemies and advantage over allies."""
    roster = Roster.for_matrices(heroes)
    win_rates, synergy = _rates_and_synergy(matches, heroes, roster, min_total)
    counters = hero_counters(matches, heroes, min_total).select(
        "opponent_id", "hero_id", to_thousandths("advantage")
    )
    return _top_available_heroes(
        drafts,
        roster,
        win_rates,
        {"enemy_team": synergy, "ally_team": roster.matrix(counters)},
        k,
    )


def run_draft_pick_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three next picks for every unfinished draft."""
    return draft_pick_recommendations(
        read_table(spark, data_dir, "drafts"), *read_matches_and_heroes(spark, data_dir)
    )


def run_draft_ban_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three bans for every unfinished draft."""
    return draft_ban_recommendations(
        read_table(spark, data_dir, "drafts"), *read_matches_and_heroes(spark, data_dir)
    )
