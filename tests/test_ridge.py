"""Test ridge regression fitted from sufficient statistics against a dense reference solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.learning.linear import (
    L2_PENALTY,
    FeatureSpec,
    LinearModel,
    fit_vocabulary,
)
from tests.league import generate_league_matches
from tests.support import create_df


def test_fits_all_folds_and_computes_rmse_in_single_pass(spark):
    rows = generate_league_matches(range(300))
    rows_scanned = spark.sparkContext.accumulator(0)
    matches = create_df(spark, "public_matches", rows)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    features = FeatureSpec(fit_vocabulary(matches), ())
    model = LinearModel.fit(
        matches.mapInArrow(count_rows, matches.schema),
        features,
        F.col("duration") / 1000,
        folds=3,
    )
    assert rows_scanned.value == len(rows)

    def has_feature(row: dict, term: str, value: int) -> bool:
        return (
            value in row["radiant_team"] + row["dire_team"]
            if term == "hero"
            else row[term] == value
        )

    design_matrix = np.array(
        [[has_feature(row, *term) for term in features.terms()] + [1] for row in rows],
        float,
    )
    labels = np.array([row["duration"] / 1000 for row in rows])
    expected = np.zeros(len(rows))
    scored_df = matches.select(
        "match_id", F.expr("pmod(xxhash64(match_id), 3)"), model.prediction()
    )
    _, folds, predictions = np.array(sorted(scored_df.collect())).T
    penalty_matrix = np.diag([L2_PENALTY] * len(features.terms()) + [0])
    for holdout_mask in (folds == fold for fold in range(3)):
        x_train = design_matrix[~holdout_mask]
        expected[holdout_mask] = design_matrix[holdout_mask] @ np.linalg.solve(
            x_train.T @ x_train + penalty_matrix, x_train.T @ labels[~holdout_mask]
        )
    assert predictions == pytest.approx(expected)
    assert model.error == pytest.approx(np.sqrt(np.mean((expected - labels) ** 2)))
