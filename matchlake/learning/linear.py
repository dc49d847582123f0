"""Ridge regression of a numeric target on a match's heroes, codes and a few numeric features.

A single pass computes the Gram matrix of each fold. The weights and errors of all folds are derived from these.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.chunks import (
    chunks,
    elements,
    group_indices_by_value,
    sorted_distinct,
)
from matchlake.operators.roster import Roster
from matchlake.scratch import stage
from matchlake.store.table import Table

# Maps each categorical feature to a SQL expression for the array of a match's values.
CATEGORICAL_FEATURES = {
    "hero": "array_union(coalesce(radiant_team, array()), coalesce(dire_team, array()))",
    "lobby_type": "array(lobby_type)",
    "game_mode": "array(game_mode)",
}
L2_PENALTY = 20.0

# Maximum number of category values with their own weight: twenty times the number of heroes and codes in the game.
MAX_VOCABULARY_SIZE = 4000

# Sentinel for a category's out-of-vocabulary values. It is greater than any real value.
OTHER_CATEGORY_ID = 1 << 62

# Approximate number of indicator pairs that a task processes at a time.
MAX_BUFFERED_PRODUCTS = 500_000


@dataclass(frozen=True)
class FeatureSpec:
    """Feature layout: one indicator per category value in `vocabulary`, then the SQL expressions in `numbers`."""

    vocabulary: dict[str, Roster]
    numbers: tuple[str, ...]

    def terms(self) -> list[tuple[str, int | None]]:
        """Return `(category, value)` for each indicator, then `(expression, None)` for each numeric feature."""
        indicators = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in self.vocabulary[name].ids.tolist()
        ]
        return indicators + [(expr, None) for expr in self.numbers]

    def columns(self) -> list[Column]:
        """Return the categorical input columns, then the numeric ones with nulls replaced by 0."""
        numeric_exprs = (f"coalesce(double({expr}), 0D)" for expr in self.numbers)
        return [
            F.expr(sql).alias(f"input{i}")
            for i, sql in enumerate([*CATEGORICAL_FEATURES.values(), *numeric_exprs])
        ]

    def encode(
        self, columns: Sequence[pa.Array | pa.ChunkedArray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the input `columns` as sparse indicators and dense numeric features.

        Returns the row and feature indices of the active indicators in sorted order, and a matrix with one row per
        numeric feature plus a row of ones. Out-of-vocabulary values set the OTHER_CATEGORY_ID indicator, if present.
        """
        packed_indices, offset = [], 0
        for name, column in zip(CATEGORICAL_FEATURES, columns):
            vocab, (rows, values) = self.vocabulary[name], elements(column)
            positions = vocab.positions(values)
            if OTHER_CATEGORY_ID in vocab.ids:
                positions %= len(vocab)
            packed_indices.append((rows << 32 | offset + positions)[positions >= 0])
            offset += len(vocab)
        packed_indices = sorted_distinct(np.concatenate(packed_indices))
        numeric_values = [
            column.to_numpy() for column in columns[len(CATEGORICAL_FEATURES) :]
        ]
        return (
            packed_indices >> 32,
            packed_indices & 0xFFFFFFFF,
            np.array([*numeric_values, np.ones(len(columns[0]))]),
        )


def fit_vocabulary(
    matches: DataFrame, max_values: int = MAX_VOCABULARY_SIZE
) -> dict[str, Roster]:
    """Build a vocabulary of up to `max_values` hero ids and codes, with no minimum frequency.

    The number of invalid ids can grow with the data, but the model size must stay bounded. The rarest values beyond
    the limit therefore share their category's OTHER_CATEGORY_ID entry. Their matches are still trained on and scored.
    """
    values = matches.selectExpr(
        f"posexplode(array({', '.join(CATEGORICAL_FEATURES.values())})) AS (category, values)"
    )
    by_value = (
        values.selectExpr("category", "explode_outer(values) AS value")
        .dropna()
        .groupBy("category", "value")
    )
    top_values = (
        by_value.count()
        .orderBy(F.desc("count"), "category", "value")
        .take(max_values + 1)
    )
    other_ids = [OTHER_CATEGORY_ID] if len(top_values) > max_values else []
    return {
        name: Roster.of(
            other_ids
            + [
                row.value
                for row in top_values[:max_values]
                if row.category == category_index
            ]
        )
        for category_index, name in enumerate(CATEGORICAL_FEATURES)
    }


def _fold_id_expr(folds: int) -> str:
    return f"int(pmod(xxhash64(match_id), {folds}))"


def _compute_gram_entries(
    features: FeatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-fold partial sums for the upper triangle of the Gram matrix of the features, intercept and label."""
    dim = len(features.terms()) + 2
    for chunk in chunks(batches):
        for fold, fold_rows in group_indices_by_value(chunk["fold"].to_numpy()):
            _, labels, *columns = chunk.take(fold_rows).columns
            rows, indices, dense = features.encode(columns)
            dense = np.vstack([dense, labels.to_numpy()])
            gram = np.zeros((dim, dim))
            gram[-len(dense) :, -len(dense) :] = np.triu(
                np.einsum("in,jn->ij", dense, dense)
            )
            for column, values in enumerate(dense, -len(dense)):
                gram[:, column] += np.bincount(indices, values[rows], dim)
            nnz_per_row = np.bincount(rows, minlength=len(fold_rows))
            gram = gram.ravel()
            row_offsets = nnz_per_row.cumsum() - nnz_per_row
            for nnz, group in group_indices_by_value(nnz_per_row):
                left, right = np.triu_indices(nnz)
                for block in np.array_split(
                    group,
                    min(
                        len(group) * len(left) // MAX_BUFFERED_PRODUCTS + 1, len(group)
                    ),
                ):
                    active_indices = indices[
                        row_offsets[block] + np.arange(nnz)[:, None]
                    ]
                    np.add.at(
                        gram,
                        ((active_indices * dim)[left] + active_indices[right]).ravel(),
                        1.0,
                    )
            cells = np.flatnonzero(gram)
            yield pa.record_batch(
                {
                    "fold": np.full(len(cells), fold),
                    "cell": cells,
                    "amount": gram[cells],
                }
            )


def _collect_gram_matrices(
    gram_df: DataFrame, dim: int, *fold_conditions: str
) -> Iterator[np.ndarray]:
    """Yield one symmetric Gram matrix per fold condition, summing the matching `_compute_gram_entries` rows."""
    sums_df = gram_df.groupBy("cell").agg(
        *(F.expr(f"sum(IF({condition}, amount, 0))") for condition in fold_conditions)
    )
    cells, *columns = sums_df.toArrow().columns
    for column in columns:
        upper = np.bincount(cells.to_numpy(), column.to_numpy(), dim**2).reshape(
            dim, dim
        )
        yield upper + np.triu(upper, 1).T


def _solve_ridge(gram: np.ndarray) -> np.ndarray:
    """Solve the ridge normal equations with L2_PENALTY. Return the weights, followed by the unpenalized intercept."""
    num_features = len(gram) - 2
    if not gram[num_features, num_features]:
        return np.zeros(num_features + 1)
    return np.linalg.solve(
        gram[:-1, :-1] + np.diag([L2_PENALTY] * num_features + [0]), gram[:-1, -1]
    )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted ridge model. `weights` has one row per fold with the intercept last, and `error` is the RMSE."""

    features: FeatureSpec
    weights: np.ndarray
    error: float = 0.0

    @classmethod
    def fit(
        cls, matches: DataFrame, features: FeatureSpec, target: Column, folds: int = 1
    ) -> "LinearModel":
        """Fit the model on matches with a non-null target.

        With multiple folds, each fold's weights are trained on the other folds, so a match's own target never
        leaks into its prediction.
        """
        train_columns = [
            F.expr(_fold_id_expr(folds)).alias("fold"),
            target.cast("double").alias("label"),
            *features.columns(),
        ]
        train_df = matches.filter(target.isNotNull()).select(train_columns)
        entries_df = train_df.mapInArrow(
            partial(_compute_gram_entries, features),
            "fold bigint, cell bigint, amount double",
        )
        gram_df = stage(
            entries_df.groupBy("fold", "cell").agg(F.sum("amount").alias("amount"))
        )
        weights, sse, row_count = [], 0, 0
        for fold in range(folds):
            train_condition = f"fold != {fold}" if folds > 1 else "TRUE"
            matrices = _collect_gram_matrices(
                gram_df, len(features.terms()) + 2, train_condition, f"fold = {fold}"
            )
            weights.append(_solve_ridge(next(matrices)))
            fold_gram = next(matrices)
            residual_coefs = np.r_[weights[-1], -1]
            sse = sse + max(residual_coefs @ fold_gram @ residual_coefs, 0)
            row_count = row_count + fold_gram[-2, -2]
        return cls(features, np.array(weights), math.sqrt(sse / max(row_count, 1)))

    def prediction(self) -> Column:
        """Return a column that predicts each match's target using the weights of its fold."""
        features, weights = self.features, self.weights

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            fold_ids, (rows, indices, dense) = columns[0].to_numpy(), features.encode(
                columns[1:]
            )
            categorical_scores = np.bincount(
                rows, weights[fold_ids[rows], indices], len(fold_ids)
            )
            return pa.array(
                categorical_scores
                + (weights[fold_ids, -len(dense) :].T * dense).sum(axis=0)
            )

        return predict(F.expr(_fold_id_expr(len(weights))), *features.columns())

    def save(self, table: Table) -> None:
        """Write the model as one row per feature, plus one for the intercept."""
        terms, values = zip(*self.features.terms(), ("1", None))
        columns = {
            "position": range(len(terms)),
            "term": terms,
            "value": pa.array(values, pa.int64()),
        }
        model_df = table.spark.createDataFrame(
            pa.table(columns | {"weights": self.weights.T.tolist()})
        )
        table.replace(model_df, error=self.error)

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        """Read a saved model."""
        rows = sorted(table.read().collect(), key=lambda row: row.position)
        vocabulary = {
            name: Roster.of(row.value for row in rows if row.term == name)
            for name in CATEGORICAL_FEATURES
        }
        numeric_exprs = tuple(row.term for row in rows[:-1] if row.value is None)
        return cls(
            FeatureSpec(vocabulary, numeric_exprs),
            np.array([row.weights for row in rows]).T,
            table.notes["error"],
        )
