"""Learn the five team positions from picks alone and assign the heroes of every lineup to them.

The model fills each position with one hero drawn from that position's distribution, so heroes of the same position
rarely co-occur. It is initialized by a graph colouring that minimizes the number of teammates sharing a colour.
Expectation-maximization (EM) then weights all 120 permutations of every distinct lineup. Each task returns one integer
sum per hero and position, so the result does not depend on how the lineups are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns, win_rate
from matchlake.functions.teams import TEAM_SIZE, format_ids
from matchlake.operators.lineups import extend_subset, aggregate_lineups
from matchlake.operators.partitioning import BROADCAST_ROWS, repartition_small_scan
from matchlake.operators.roster import MAX_HEROES, Roster
from matchlake.scratch import scratch_scope, stage
from matchlake.sources.tables import read_table
from matchlake.store.bundle import Bundle
from matchlake.store.table import output_path

# For each permutation, the lineup slot assigned to each position.
PERMUTATIONS = np.array(list(permutations(range(TEAM_SIZE))))
# One flattened permutation matrix per row, with a 1 for each (slot, position) assignment.
PERMUTATION_MATRICES = (
    np.eye(TEAM_SIZE)[PERMUTATIONS].swapaxes(1, 2).reshape(len(PERMUTATIONS), -1)
)
POSITION_COLUMNS = [f"position_{number}" for number in range(1, TEAM_SIZE + 1)]

COLOURING_RESTARTS = 20
# Initially, a hero is this many times more likely in the position of its colour than in any other.
INITIAL_PREFERENCE = 16
MAX_ITERATIONS = 30
# Training stops once an iteration reassigns at most this fraction of all placements.
CONVERGENCE_TOLERANCE = 0.005

# Fixed-point scale for probabilities and log probabilities.
UNITS = 4096


@dataclass(frozen=True, eq=False)
class PositionModel:
    """Expected counts of each roster hero in each position. Ids outside the roster have no position preference."""

    roster: Roster
    placements: np.ndarray

    def _scores(self, lineups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each lineup's hero ids and its log-likelihood under every permutation."""
        smoothed = self.placements + 1
        weights = np.vstack(
            [
                np.rint(UNITS * np.log(smoothed / smoothed.sum(axis=0))),
                np.zeros(TEAM_SIZE),
            ]
        )
        ids = lineups.flatten().to_numpy().astype(np.int64).reshape(-1, TEAM_SIZE)
        return (
            ids,
            weights[self.roster.positions(ids)].reshape(-1, TEAM_SIZE**2)
            @ PERMUTATION_MATRICES.T,
        )

    def expected(self, lineups: pa.Array, team_counts: np.ndarray) -> np.ndarray:
        """Return the expected counts per hero and position for these lineups, scaled by UNITS (the E-step)."""
        ids, scores = self._scores(lineups)
        likelihoods = np.exp((scores - scores.max(axis=1, keepdims=True)) / UNITS)
        marginals = (
            np.rint(likelihoods * (UNITS / likelihoods.sum(axis=1, keepdims=True)))
            @ PERMUTATION_MATRICES
        )
        counts = np.zeros((len(self.roster) + 1, TEAM_SIZE), np.int64)
        flat_indices = self.roster.positions(ids)[:, :, None] * TEAM_SIZE + np.arange(
            TEAM_SIZE
        )
        np.add.at(
            counts.ravel(),
            flat_indices.ravel(),
            (marginals.astype(np.int64) * team_counts[:, None]).ravel(),
        )
        return counts[:-1]

    def place(self, lineups: pa.Array) -> np.ndarray:
        """Return each lineup's ids in their most likely position order. Ties put the lower ids first."""
        ids, scores = self._scores(lineups)
        return np.take_along_axis(ids, PERMUTATIONS[scores.argmax(axis=1)], axis=1)


def colour_heroes(cooccurrence: np.ndarray) -> np.ndarray:
    """Assign each hero a position, minimizing conflicts between teammates by local search with random restarts."""
    rng, solutions = np.random.default_rng(0), []
    for _ in range(COLOURING_RESTARTS):
        colours = rng.integers(TEAM_SIZE, size=len(cooccurrence))
        heroes = np.arange(len(cooccurrence))
        conflicts = cooccurrence @ np.eye(TEAM_SIZE)[colours]
        while (gains := conflicts[heroes, colours] - conflicts.min(axis=1)).any():
            hero = gains.argmax()
            old_colour, colours[hero] = colours[hero], conflicts[hero].argmin()
            conflicts[:, old_colour] -= cooccurrence[hero]
            conflicts[:, colours[hero]] += cooccurrence[hero]
        solutions.append((conflicts[heroes, colours].sum(), colours.tolist()))
    return np.array(min(solutions)[1], int)


def _initialize_model(lineups: DataFrame) -> PositionModel:
    """Build the initial model from a colouring of the hero co-occurrence graph.

    Malformed teams can introduce any number of ids, so only the most played get weights, and fewer still a colour.
    """
    picks = extend_subset(lineups, "lineup", 1)
    most_played = (
        picks.groupBy("id1")
        .agg(*sum_columns("teams"))
        .orderBy(F.desc("teams"), "id1")
        .limit(BROADCAST_ROWS)
        .toArrow()
    )
    ids = most_played["id1"].to_pylist()
    roster = Roster.of(ids)
    coloured_roster = Roster.of(ids[:MAX_HEROES])
    pairs = (
        extend_subset(picks, "lineup", 2)
        .groupBy("id1", "id2")
        .agg(*sum_columns("teams"))
    )
    cooccurrence = coloured_roster.matrix(
        pairs.filter(
            f"{coloured_roster.contains('id1')} AND {coloured_roster.contains('id2')}"
        )
    )
    preferences = np.ones((len(roster), TEAM_SIZE))
    preferences[roster.positions(coloured_roster.ids), colour_heroes(cooccurrence)] = (
        INITIAL_PREFERENCE
    )
    team_counts = most_played.sort_by("id1")["teams"].to_numpy()
    return PositionModel(
        roster, preferences * (team_counts / preferences.sum(axis=1))[:, None]
    )


def _update_model(model: PositionModel, lineups: DataFrame) -> PositionModel:
    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(
                model.expected(batch["lineup"], batch["teams"].to_numpy())
                for batch in batches
            )
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "units": counts[counts != 0]}
        )

    partial_sums = lineups.select("lineup", "teams").mapInArrow(
        sum_expected_counts, "cell long, units long"
    )
    totals = partial_sums.groupBy("cell").agg(*sum_columns("units")).toArrow()
    placements = np.zeros_like(model.placements)
    placements.flat[totals["cell"].to_numpy()] = totals["units"].to_numpy() / UNITS
    return PositionModel(model.roster, placements)


def fit_position_model(lineups: DataFrame) -> PositionModel:
    """Fit the model to the materialized output of `aggregate_lineups`. Win counts are ignored."""
    model = _initialize_model(lineups)
    for _ in range(MAX_ITERATIONS):
        previous = model.placements
        model = _update_model(model, lineups)
        if (
            np.abs(model.placements - previous).sum() / 2
            <= CONVERGENCE_TOLERANCE * previous.sum()
        ):
            break
    return model


def lineup_positions(matches: DataFrame) -> DataFrame:
    """Return each observed lineup with its `teams`, `wins` and five ids as `position_1` to `position_5`."""
    lineups = stage(repartition_small_scan(stage(aggregate_lineups(matches)), "lineup"))
    model = fit_position_model(lineups)

    @F.arrow_udf(", ".join(f"{name} long" for name in POSITION_COLUMNS))
    def assign_positions(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(model.place(ids).T), POSITION_COLUMNS)

    assignments = lineups.withColumn("placed", assign_positions("lineup"))
    return assignments.select(
        format_ids("lineup").alias("lineup"), "teams", "wins", "placed.*"
    )


def records_by_position(assignments: DataFrame) -> DataFrame:
    """Aggregate the output of `lineup_positions` into `teams`, `wins` and `win_rate` per hero and `position`."""
    picks = assignments.select(
        "teams",
        "wins",
        F.posexplode(F.array(*POSITION_COLUMNS)).alias("slot", "hero_id"),
    )
    records = picks.groupBy("hero_id", (F.col("slot") + 1).alias("position")).agg(
        *sum_columns("teams", "wins")
    )
    return records.withColumn("win_rate", win_rate("wins", "teams"))


def run_lineup_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return every lineup's position assignments. Also publish each hero's record by position."""
    bundle = Bundle(spark, output_path(spark, out_dir, "positions"))
    with scratch_scope():
        assignments = stage(
            lineup_positions(read_table(spark, data_dir, "public_matches"))
        )
        bundle.replace_members(
            {"lineups": assignments, "hero_records": records_by_position(assignments)}
        )
    return bundle.members()["lineups"]
