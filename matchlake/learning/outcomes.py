"""Regularized logistic regression of match outcomes on hero pick features.

A match has dozens of features but only ten picks, so only the picks are stored (about twenty bytes per match) and
the features are recomputed on each pass. Each task sums the loss and gradient over its partition.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchlake.learning.descent import minimize
from matchlake.learning.logistic import chance
from matchlake.operators.chunks import (
    first_k_mask,
    chunks,
    batch_by_weight,
    group_indices_by_value,
    sorted_distinct,
)
from matchlake.operators.partitioning import core_count
from matchlake.operators.roster import Roster
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import stage
from matchlake.session import tuned

# Optimization stops when the gradient, or the improvement over many passes, falls to this fraction of the mean loss.
TOLERANCE = 1e-9
# Limit the hero pairs per block so that its features fit in the CPU cache.
MAX_HERO_PAIRS_PER_BLOCK = 1_000_000
# Each block adds overhead to every pass, so buffer this many matches and merge the blocks with rare team sizes.
MAX_BUFFERED_MATCHES = 1_000_000
# Blocks with at least this many matches are processed one row of feature indices at a time to avoid large copies.
LARGE_BLOCK_THRESHOLD = 1000
ROW_GROUP_BYTES = 4 << 20
# Above this many tasks, partial sums are combined on the executors before they reach the driver.
MAX_DIRECT_TASKS = 32


@dataclass(frozen=True)
class MatchBlock:
    """Matches with the same team sizes. Each team array has one column of ascending roster indices per match."""

    radiant: np.ndarray
    dire: np.ndarray
    tier: np.ndarray
    radiant_win: np.ndarray

    def sides(self) -> tuple[tuple[np.ndarray, int], ...]:
        """Return (team, sign) pairs, with +1 for radiant and -1 for dire."""
        return (self.radiant, 1), (self.dire, -1)


# Yields a block's features as (indices, values): one column of indices per match, and per-match values or a scalar.
TermsFunction = Callable[[MatchBlock], Iterable[tuple[np.ndarray, np.ndarray | int]]]


def teammate_pair_indices(team: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield flat upper-triangle indices of teammate pairs in a hero-by-hero matrix, grouped by the higher hero."""
    row_offsets = team * width
    return (row_offsets[:slot] + team[slot] for slot in range(1, len(team)))


def _build_blocks(matches: pa.Table, roster: Roster) -> Iterator[MatchBlock]:
    """Yield one block per pair of team sizes, dropping ids not in the roster and heroes that are on both teams."""
    team_picks = enumerate(roster.picks(matches[team]) for team in TEAM_COLUMNS)
    codes = sorted_distinct(
        np.concatenate(
            [rows << 32 | heroes << 1 | side for side, (rows, heroes) in team_picks]
        )
    )
    codes = codes[first_k_mask(codes >> 1) & first_k_mask(codes[::-1] >> 1)[::-1]]
    codes_by_side = [codes[codes & 1 == side] for side in range(2)]
    heroes = [
        (side_codes.astype(np.uint32) >> 1).astype(np.min_scalar_type(len(roster)))
        for side_codes in codes_by_side
    ]
    sizes = np.array(
        [
            np.bincount(side_codes >> 32, minlength=len(matches))
            for side_codes in codes_by_side
        ]
    )
    starts = sizes.cumsum(axis=1) - sizes
    tiers = matches["tier"].to_numpy()
    outcomes = matches["radiant_win"].to_numpy()
    for _, match_indices in group_indices_by_value(
        sizes[0] * (sizes.max() + 1) + sizes[1]
    ):
        shape = sizes[:, match_indices[0]]
        teams = [
            heroes[side][starts[side, match_indices] + np.arange(shape[side])[:, None]]
            for side in range(2)
        ]
        yield MatchBlock(*teams, tiers[match_indices], outcomes[match_indices])


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], roster: Roster
) -> Iterator[pa.RecordBatch]:
    """Serialize each block to a row of binary columns, after merging small blocks and splitting large ones."""
    blocks = (
        block for chunk in chunks(batches) for block in _build_blocks(chunk, roster)
    )
    for buffered_blocks in batch_by_weight(
        blocks, MAX_BUFFERED_MATCHES, lambda block: len(block.tier)
    ):
        by_shape, rows = defaultdict(list), []
        for block in buffered_blocks:
            arrays = block.radiant, block.dire, block.tier, block.radiant_win
            by_shape[len(block.radiant), len(block.dire)].append(arrays)
        for shape, group in by_shape.items():
            arrays = [np.concatenate(parts, axis=-1) for parts in zip(*group)]
            block_size = max(MAX_HERO_PAIRS_PER_BLOCK // max(sum(shape), 10) ** 2, 1)
            for start in range(0, len(arrays[-1]), block_size):
                rows.append(
                    [
                        array[..., start : start + block_size].tobytes()
                        for array in arrays
                    ]
                )
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["radiant", "dire", "tier", "radiant_win"]
        )


def build_training_blocks(
    decided: DataFrame, roster: Roster, tier: Column | None = None
) -> RDD:
    """Materialize the matches as serialized blocks for `fit_outcome_model`. `tier` must not contain nulls."""
    rows = decided.select(
        "radiant_win",
        *TEAM_COLUMNS,
        (F.lit(0) if tier is None else tier).cast("double").alias("tier"),
    )
    schema = "radiant binary, dire binary, tier binary, radiant_win binary"
    serialized = rows.mapInArrow(
        lambda batches: _serialize_blocks(batches, roster), schema
    )
    # Every pass waits for its slowest task, so write one equal-sized file per core, splittable at small row groups.
    with tuned(decided.sparkSession, {"parquet.block.size": str(ROW_GROUP_BYTES)}):
        return stage(serialized.repartition(core_count(serialized))).rdd


def _summed(
    examples: RDD,
    roster: Roster,
    size: int,
    add: Callable[[MatchBlock, np.ndarray], None],
) -> np.ndarray:
    """Aggregate all blocks in one pass. `add` accumulates each block into an array of `size` sums."""
    index_dtype = np.min_scalar_type(len(roster))

    def sum_partition(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        sums = np.zeros(size)
        for *teams, tiers, outcomes in rows:
            teams = [
                np.frombuffer(team, index_dtype)
                .reshape(-1, len(outcomes))
                .astype(np.intp)
                for team in teams
            ]
            add(
                MatchBlock(*teams, np.frombuffer(tiers), np.frombuffer(outcomes, bool)),
                sums,
            )
        yield sums

    if not (num_tasks := examples.getNumPartitions()):
        return np.zeros(size)
    return examples.mapPartitions(sum_partition).treeReduce(
        np.add, max(math.ceil(math.log(num_tasks, MAX_DIRECT_TASKS)), 1)
    )


def _gather_sum(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and "clip" mode is much faster than bounds checking.
    if indices.shape[1] < LARGE_BLOCK_THRESHOLD or not len(indices):
        return values.take(indices, mode="clip").sum(axis=0)
    total = values.take(indices[0], mode="clip")
    for row in indices[1:]:
        total += values.take(row, mode="clip")
    return total


def _scatter_add(
    sums: np.ndarray, indices: np.ndarray, values: np.ndarray | int
) -> None:
    values = np.asarray(values, float)
    if indices.shape[1] < LARGE_BLOCK_THRESHOLD:
        np.add.at(sums, indices.ravel(), np.full(indices.shape, values).ravel())
    else:
        for row in indices:
            np.add.at(sums, row, values)


def fit_outcome_model(
    examples: RDD,
    roster: Roster,
    terms: TermsFunction,
    penalties: np.ndarray,
    tolerance: float = TOLERANCE,
    penalized: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ties: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the total log loss plus `sum(penalties * weights**2) / 2`.

    To regularize only a component of the weights, pass `penalized`: `weights * penalized(weights)` then replaces the
    square. Each feature has its own weight, unless `ties` maps every feature to a shared weight index and a sign.
    If either outcome is missing from the data, the weights are 0 and the bias is the smoothed log odds of a win.
    """
    size = len(penalties)
    weight_indices, signs = ties or (np.arange(size), 1)
    num_features = len(weight_indices)

    def add_moments(block: MatchBlock, sums: np.ndarray) -> None:
        for indices, values in terms(block):
            _scatter_add(sums, indices, values)
            _scatter_add(sums[num_features:], indices, values**2)
        sums[-2:] += len(block.radiant_win), block.radiant_win.sum()

    totals, squares, (count, wins) = np.split(
        _summed(examples, roster, 2 * num_features + 2, add_moments),
        [num_features, 2 * num_features],
    )
    totals = np.bincount(weight_indices, signs * totals, size)
    squares = np.bincount(weight_indices, squares, size)
    if not size or wins in (0, count):
        return np.zeros(size), math.log((wins + 1) / (count - wins + 1))
    # Precondition by centring the features and scaling by total curvature: sum of squares / 4 plus the penalty.
    means = totals / count
    scales = np.sqrt((squares - totals**2 / count + 4 * penalties) / (count - 1))

    def unscale_params(params: np.ndarray) -> tuple[np.ndarray, float]:
        weights = params[:-1] / scales
        return weights, float(params[-1] - weights @ means)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = unscale_params(params)
        feature_weights = signs * weights[weight_indices]

        def add_loss(block: MatchBlock, sums: np.ndarray) -> None:
            # Computing the feature indices twice is faster than storing them, which would overflow the CPU cache.
            margins = np.full(len(block.tier), bias)
            for indices, values in terms(block):
                margins += _gather_sum(feature_weights, indices) * values
            residuals = chance(margins) - block.radiant_win
            for indices, values in terms(block):
                _scatter_add(sums, indices, residuals * values)
            losses = (
                np.log1p(np.exp(-np.abs(margins)))
                + np.maximum(margins, 0)
                - margins * block.radiant_win
            )
            sums[-2:] += residuals.sum(), losses.sum()

        grad, (grad_bias, loss) = np.split(
            _summed(examples, roster, num_features + 2, add_loss), [num_features]
        )
        grad = np.bincount(weight_indices, signs * grad, size)
        grad_penalty = penalties * penalized(weights)
        return (loss + grad_penalty @ weights / 2) / count, np.r_[
            (grad + grad_penalty - grad_bias * means) / scales, grad_bias
        ] / count

    return unscale_params(
        minimize(
            compute_loss_and_gradient,
            np.r_[np.zeros(size), math.log(wins / (count - wins))],
            tolerance,
        )
    )
