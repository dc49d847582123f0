"""Compute anomaly scores so that scripted or abandoned matches can be excluded from the reports."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.matches import known_tier
from matchlake.functions.teams import TEAM_SIZE, concat_teams, has_valid_lineups, lineup
from matchlake.learning.linear import fit_vocabulary
from matchlake.operators.lineups import aggregate_lineups
from matchlake.operators.partitioning import (
    join_group_summaries,
    repartition_small_scan,
)
from matchlake.operators.roster import Roster
from matchlake.operators.tallies import filter_known_heroes, pair_tally
from matchlake.plans.models.estimates import (
    LOG_DURATION,
    estimated_tier,
    fit_duration,
    fit_tier,
)
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import materialize
from matchlake.sources.tables import read_matches_and_heroes

SUSPICION_THRESHOLD = 5.0
# Score for values that cannot occur in a real match, such as an incomplete team or no duration.
IMPOSSIBLE_VALUE_SCORE = 8.0
# A lineup's repetition score grows by this much for every tenfold excess over its expected team count.
LOG10_SCORE_SCALE = 2.5
SIGNAL_COLUMNS = ("pick_score", "duration_score", "rank_score", "repetition_score")


class _PickFrequencyModel:
    """Pick frequencies of known heroes and the co-occurrence lift of each teammate pair."""

    def __init__(self, matches: DataFrame, heroes: DataFrame):
        self.roster = Roster.for_matrices(heroes)
        pairs = filter_known_heroes(
            pair_tally(matches, with_solo=True), heroes, "id1", "id2"
        )
        teammate_counts = self.roster.matrix(pairs.select("id1", "id2", "total"))
        pick_counts = teammate_counts.diagonal() + 1
        self.team_count = pick_counts.sum() / TEAM_SIZE
        self.shares = pick_counts / pick_counts.sum()
        expected_counts = (
            self.team_count
            * TEAM_SIZE
            * (TEAM_SIZE - 1)
            * np.outer(self.shares, self.shares)
        )
        self.log_lift = np.log((teammate_counts + 1) / (expected_counts + 1)) * (
            1 - np.eye(len(pick_counts))
        )

    def rarity(self, hero_ids: Column) -> Column:
        """Return the z-score of these heroes' total surprisal, relative to the same number of random picks."""
        surprisal = -np.log(self.shares)
        centred = surprisal - self.shares @ surprisal
        variance = max(self.shares @ centred**2, 1e-6)

        @F.arrow_udf("double")
        def score(teams: pa.Array) -> pa.Array:
            row_indices, hero_indices = self.roster.picks(teams)
            sizes = np.maximum(np.bincount(row_indices, minlength=len(teams)), 1)
            return pa.array(
                np.bincount(row_indices, centred[hero_indices], len(teams))
                / np.sqrt(sizes * variance)
            )

        return score(hero_ids)

    def expected_teams(self, lineup_column: str) -> Column:
        """Estimate a lineup's expected team count, modelling its picks as a chain over four of its ten pairs."""

        @F.arrow_udf("double")
        def log_probability(teams: pa.Array) -> pa.Array:
            indicators = self.roster.indicators(teams)
            return pa.array(
                np.einsum(
                    "ij,ij->i",
                    indicators,
                    np.log(self.shares) + indicators @ self.log_lift / TEAM_SIZE,
                )
            )

        return (
            float(self.team_count)
            * F.factorial(F.lit(TEAM_SIZE))
            * F.exp(log_probability(lineup_column))
        )


def _with_repetition_score(
    matches: DataFrame, pick_model: _PickFrequencyModel
) -> DataFrame:
    """Add `repetition_score`, the higher of the two sides' scores. Only overrepresented lineups are joined."""
    excess = LOG10_SCORE_SCALE * F.log10(
        F.col("teams") / (1 + pick_model.expected_teams("lineup"))
    )
    repeated = (
        aggregate_lineups(matches)
        .filter("teams > 2")
        .select("lineup", "teams", excess.alias("excess"))
    )
    overrepresented = materialize(repeated.filter("excess > 1"))
    scored = matches.withColumn("repetition_score", F.lit(0.0))
    for team in TEAM_COLUMNS:
        joined = join_group_summaries(
            scored.withColumn("lineup", lineup(team)),
            overrepresented,
            "lineup",
            "teams",
        )
        scored = joined.withColumn(
            "repetition_score", F.greatest("repetition_score", "excess")
        ).select(scored.columns)
    return scored


def suspicious_match_scores(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return four anomaly signals per match on a z-score scale, their L2 norm `score`, and a `suspicious` flag.

    - `pick_score`: rare heroes, or teams that are not five distinct heroes against five others.
    - `duration_score`: a duration that is missing, or far from that predicted by the heroes, mode and rank.
    - `rank_score`: a rank far from that predicted by the heroes. A missing rank scores 0.
    - `repetition_score`: a lineup played far more often than expected from its hero and pair frequencies.
    """
    pick_model = _PickFrequencyModel(matches, heroes)
    vocabulary = fit_vocabulary(matches)
    duration_model = fit_duration(matches, vocabulary)
    tier_model = fit_tier(matches, vocabulary)
    rarity = F.greatest(pick_model.rarity(concat_teams()), F.lit(0.0))
    duration_zscore = F.abs(F.expr(LOG_DURATION) - duration_model.prediction()) / max(
        duration_model.error, 0.01
    )
    rank_zscore = F.abs(known_tier() - estimated_tier(tier_model)) / max(
        tier_model.error, 1.0
    )
    signals = {
        "pick_score": F.when(has_valid_lineups(), rarity).otherwise(
            IMPOSSIBLE_VALUE_SCORE
        ),
        "duration_score": F.coalesce(duration_zscore, F.lit(IMPOSSIBLE_VALUE_SCORE)),
        "rank_score": F.coalesce(rank_zscore, F.lit(0.0)),
    }
    return (
        _with_repetition_score(matches, pick_model)
        .withColumns(signals)
        .selectExpr(
            "match_id",
            *SIGNAL_COLUMNS,
            f"sqrt({' + '.join(f'pow({name}, 2)' for name in SIGNAL_COLUMNS)}) AS score",
        )
        .withColumn("suspicious", F.col("score") > SUSPICION_THRESHOLD)
    )


def run_suspicious_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each match for anomalies in its picks, duration, rank and lineup repetition."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return suspicious_match_scores(repartition_small_scan(matches, "match_id"), heroes)
