"""Score document quality using hierarchical empirical Bayes.

A text classifier provides the evidence for each document, and the document's site provides the prior: the rate of
good documents under its path, shrunk towards the host rate, which is in turn shrunk towards the corpus rate. Each
level's shrinkage strength is estimated from its between-group variance, so sparse sites stay close to their parent's
prior and uninformative levels have no effect.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import make_text_udf
from matchlake.llm.classifiers import (
    MAX_EXAMPLES,
    sigmoid,
    clean_labels,
    sample_labelled_rows,
    log_odds,
)
from matchlake.llm.urls import extract_host, extract_section
from matchlake.llm.words import CASE_PRESERVING, HASH_MULTIPLIER, Words
from matchlake.operators.partitioning import core_count, join_group_summaries
from matchlake.scratch import stage

# Each character class is measured by its frequency in the whole text and its frequency at the end of words.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

# Bounds on the prior strength: the weight of the parent's rate, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e9


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Compute language-independent text features: lengths, character class ratios and repetition."""
    words = Words(texts, CASE_PRESERVING)
    text_indices = words.owners()
    offsets = words.starts[words.bounds]
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(offsets), 1)

    def compute_word_ratio(selector: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selector], minlength=len(texts)) / n_words

    ratios = [
        np.minimum(pc.count_substring(texts, "\n").fill_null(0).to_numpy() / n_words, 1)
    ]
    for characters in CHARACTER_CLASSES:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        in_class = np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
        ratios.append(
            np.diff(np.searchsorted(np.flatnonzero(in_class), offsets)) / n_bytes
        )
        ratios.append(compute_word_ratio(in_class[words.starts[1:] - 2]))
    lengths = np.diff(words.starts) - 1
    hashes = words.hashes + text_indices.astype(np.uint64)
    ratios += [
        compute_word_ratio(lengths <= 3),
        compute_word_ratio(lengths > 20),
        compute_word_ratio(np.flatnonzero(np.diff(hashes) == 0)),
    ]
    trigrams = (
        hashes[:-2] * HASH_MULTIPLIER + hashes[1:-1]
    ) * HASH_MULTIPLIER + hashes[2:]
    for ngrams in (hashes, trigrams):
        order = np.argsort(ngrams)
        ratios.append(compute_word_ratio(order[1:][np.diff(ngrams[order]) == 0]))
    features = np.column_stack(
        [
            np.log(n_words),
            1 / n_words,
            np.log(n_bytes / n_words),
            *ratios,
            *np.sqrt(ratios),
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * features.shape[1], features.ravel()
    )


def _predict_text_quality(
    features_df: DataFrame, labels: DataFrame, max_examples: int
) -> Column:
    """Fit a classifier on `features` and return P(good) as a column, or a constant if either class is missing."""
    sample_df = sample_labelled_rows(
        features_df.select("doc_id", "features"), labels, max_examples
    ).distinct()
    train_df = stage(sample_df.repartition(core_count(features_df)))
    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    estimator = LogisticRegression(regParam=1 / n_examples, maxIter=50)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sigmoid(sum(terms, F.lit(model.intercept)))


def estimate_prior_strength(groups: DataFrame, parents: int) -> float:
    """Estimate the beta-binomial prior strength, as a pseudo-count of documents, using the method of moments.

    Each group has `n` documents, of which `good` are good, and its parent's rate as `prior`. The greater the
    overdispersion, the weaker the prior and the more weight a group's own documents receive.
    """
    chi_square_term = (
        "pow(good - n * prior, 2) / (n * greatest(prior * (1 - prior), 1e-12))"
    )
    stats_df = groups.selectExpr(
        f"sum({chi_square_term})", "count(*)", "sum(n - n * (n / parent_n))"
    )
    chi_square, n_groups, effective_size = stats_df.first()
    dof = n_groups - parents
    if not n_groups or chi_square <= dof or effective_size <= dof:
        return STRONGEST_PRIOR
    return min(
        max((effective_size - dof) / (chi_square - dof) - 1, WEAKEST_PRIOR),
        STRONGEST_PRIOR,
    )


def _aggregate_site_totals(
    outcomes_df: DataFrame, depth: int, corpus_rate: float
) -> tuple[DataFrame, list[float]]:
    """Return each leaf `site` with the `totals` of its ancestors and itself, plus the prior strength of each level."""
    leaves = stage(
        outcomes_df.groupBy("site").agg(
            F.count("*").alias("n"), F.sum("outcome").alias("good")
        )
    )

    def aggregate_level(level: int) -> DataFrame:
        agg_exprs = (
            F.sum("n").alias("n"),
            F.sum("good").alias("good"),
            F.count("*").alias("leaves"),
        )
        return leaves.groupBy(F.slice("site", 1, level).alias("site")).agg(*agg_exprs)

    empty_totals = F.expr("CAST(array() AS ARRAY<STRUCT<n: LONG, good: DOUBLE>>)")
    groups = aggregate_level(0).withColumns(
        {"share": F.lit(corpus_rate), "totals": empty_totals}
    )
    strengths = []
    for level in range(1, depth + 1):
        parent_df = groups.selectExpr(
            "site AS parent",
            "share AS prior",
            "n AS parent_n",
            "leaves AS below",
            "totals",
        )
        level_df = aggregate_level(level).withColumn(
            "parent", F.slice("site", 1, level - 1)
        )
        level_df = stage(join_group_summaries(level_df, parent_df, "parent", "below"))
        strengths.append(estimate_prior_strength(level_df, groups.count()))
        smoothed_rate = (F.col("good") + strengths[-1] * F.col("prior")) / (
            F.col("n") + strengths[-1]
        )
        groups = level_df.withColumns(
            {
                "share": smoothed_rate,
                "totals": F.array_append("totals", F.struct("n", "good")),
            }
        )
    return groups.select("site", "n", "totals"), strengths


def url_levels(url_col: str = "url") -> list[Column]:
    """Return the hierarchy levels for a web corpus: the host and the first directory of the path."""
    return [extract_host(url_col), extract_section(url_col)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each `doc_id` with its text-only `text_score`, its `site_prior` and the combined `score`.

    `labels` has `doc_id` and `label` columns, with 1 for good and 0 for bad. The text classifier is fitted on at most
    `max_examples` of them. `levels` defines the site hierarchy, from host to path. Site rates cover all documents,
    using the label where there is one and the text score otherwise. Priors are computed leave-one-out, so a
    document's own evidence is not counted twice.

    A null level forms its own group, and null text is scored as empty. Every input row contributes and produces one
    output row, including duplicates and rows with a null id. Without labels, all scores are 0.5. Other columns are
    ignored, long texts are not truncated, and empty input returns no rows.
    """
    site = F.array(
        *[
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        ]
    )
    features = make_text_udf(_extract_text_features, "array<double>")("text")
    features_df = stage(
        docs.select(
            "doc_id",
            site.cast("array<string>").alias("site"),
            features.alias("features"),
        )
    )
    scored_df = features_df.select(
        "doc_id",
        "site",
        _predict_text_quality(features_df, labels, max_examples).alias("text_score"),
    )
    labelled_df = scored_df.join(clean_labels(labels), "doc_id", "left")
    outcomes_df = stage(
        labelled_df.selectExpr(
            "doc_id", "site", "text_score", "coalesce(label, text_score) AS outcome"
        )
    )
    (corpus_rate,) = outcomes_df.selectExpr("coalesce(avg(outcome), 0.5D)").first()
    sites_df, strengths = _aggregate_site_totals(outcomes_df, len(levels), corpus_rate)
    prior = F.lit(corpus_rate)
    for level_idx, strength in enumerate(strengths):
        totals = F.col("totals")[level_idx]
        prior = (totals["good"] - F.col("outcome") + strength * prior) / (
            totals["n"] - 1 + strength
        )
    priors_df = join_group_summaries(outcomes_df, sites_df, "site", "n").select(
        "doc_id", "text_score", prior.alias("site_prior")
    )
    log_likelihood_ratio = log_odds(F.col("text_score")) - log_odds(F.lit(corpus_rate))
    return priors_df.withColumn(
        "score", sigmoid(log_likelihood_ratio + log_odds(F.col("site_prior")))
    )
