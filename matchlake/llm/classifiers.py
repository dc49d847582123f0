"""Shared helpers for text classifiers: sampling labelled rows and converting probability columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import stage

MAX_EXAMPLES = 50_000

# Probabilities are clipped to at least this distance from 0 and 1 before computing log odds.
MIN_PROBABILITY = 1e-6


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id`. Other values are ignored, and conflicting labels resolve to 1."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("double")).alias("label")
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids deterministically by hash, and return their rows with `label`."""
    matched_labels = clean_labels(labels).join(
        df.select("doc_id"), "doc_id", "left_semi"
    )
    sample = stage(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return df.join(broadcast_if_small(sample), "doc_id")


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability, clipped so that it stays finite at 0 and 1."""
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-logit))
