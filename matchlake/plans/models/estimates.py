"""Predict a match's duration and rank tier from its other features."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.matches import (
    MAX_TIER,
    MIDDLE_TIER,
    MIN_TIER,
    SCALED_TIER,
    known_tier,
)
from matchlake.learning.linear import FeatureSpec, LinearModel, fit_vocabulary
from matchlake.operators.feed import incoming_matches
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.operators.roster import Roster
from matchlake.sources.tables import read_table
from matchlake.store.table import open_table, publish

log = logging.getLogger(__name__)

# Duration is modelled as a log ratio to this baseline in seconds, so effects are multiplicative and the
# prediction is a median, which keeps the absolute error low.
BASELINE_DURATION = 2400
LOG_DURATION = f"IF(duration > 0, ln(duration / {BASELINE_DURATION}), NULL)"
TIER_FOLDS = 5


def fit_duration(matches: DataFrame, vocabulary: dict[str, Roster]) -> LinearModel:
    """Fit a model of LOG_DURATION on the heroes, categorical codes and rank tier."""
    return LinearModel.fit(
        matches, FeatureSpec(vocabulary, (SCALED_TIER,)), F.expr(LOG_DURATION)
    )


def fit_tier(matches: DataFrame, vocabulary: dict[str, Roster]) -> LinearModel:
    """Fit a model of the tier's offset from MIDDLE_TIER on the heroes, categorical codes and duration."""
    clipped_log_duration = f"greatest(-1, least(1, coalesce({LOG_DURATION}, 0)))"
    return LinearModel.fit(
        matches,
        FeatureSpec(vocabulary, (clipped_log_duration,)),
        known_tier() - MIDDLE_TIER,
        TIER_FOLDS,
    )


def predicted_duration(model: LinearModel) -> Column:
    """Return the duration in seconds predicted by a `fit_duration` model."""
    return BASELINE_DURATION * F.exp(model.prediction())


def estimated_tier(model: LinearModel) -> Column:
    """Return the tier predicted by a `fit_tier` model, clipped to the valid range."""
    return F.least(
        F.greatest(MIDDLE_TIER + model.prediction(), F.lit(MIN_TIER)), F.lit(MAX_TIER)
    )


def rank_tier_imputation(matches: DataFrame) -> DataFrame:
    """Compute each match's `estimated_tier` without using its own tier, so the error can be measured without leakage."""
    estimate = estimated_tier(fit_tier(matches, fit_vocabulary(matches)))
    tiers = matches.select(
        "match_id", known_tier().alias("known_tier"), estimate.alias("estimated_tier")
    )
    return tiers.selectExpr("*", "known_tier IS NULL AS imputed")


def _publish_error_metrics(
    predictions: DataFrame, error_expr: str, out_dir: str | None, table_name: str
) -> None:
    metrics = predictions.selectExpr(
        f"count({error_expr}) AS matches",
        f"avg(abs({error_expr})) AS mean_absolute_error",
        f"sqrt(avg(pow({error_expr}, 2))) AS root_mean_squared_error",
    )
    log.info("%s: %s", table_name, publish(metrics, out_dir, table_name).first())


def run_duration_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a duration model, score new feed matches, and publish the predictions and error metrics."""
    matches = read_table(spark, data_dir, "public_matches")
    model_table = open_table(spark, out_dir, "duration_model")
    fit_duration(
        repartition_small_scan(matches, "match_id"), fit_vocabulary(matches)
    ).save(model_table)
    prediction = predicted_duration(LinearModel.load(model_table)).alias(
        "predicted_duration"
    )
    incoming = incoming_matches(read_table(spark, data_dir, "match_feed"), matches)
    scored = publish(
        incoming.select("match_id", prediction, "duration"),
        out_dir,
        "duration_predictions",
    )
    _publish_error_metrics(
        scored.filter("duration > 0"),
        "predicted_duration - duration",
        out_dir,
        "duration_prediction_error",
    )
    return scored


def run_rank_tier_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an estimated rank tier for every match, along with error metrics on the known tiers."""
    matches = repartition_small_scan(
        read_table(spark, data_dir, "public_matches"), "match_id"
    )
    tiers = publish(rank_tier_imputation(matches), out_dir, "rank_tiers")
    _publish_error_metrics(
        tiers, "estimated_tier - known_tier", out_dir, "rank_tier_error"
    )
    return tiers
