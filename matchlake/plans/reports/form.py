"""Pre-match team form: the mean trailing win rate of each team's heroes.

A window partitioned by hero would sort a popular hero's entire history in one task. Instead, matches are
range-partitioned into blocks by id. A block depends only on each hero's most recent prior results, which are
derived from the trailing results of earlier blocks. Blocks are therefore processed in parallel, without
shuffling one row per pick.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.ordering import with_blocks
from matchlake.operators.roster import Roster
from matchlake.schemas import TEAM_COLUMNS
from matchlake.sources.tables import read_matches_and_heroes

DEFAULT_FORM = 50.0
LOSS, WIN = b"LW"
# Target block size regardless of history length, as a task holds a whole block in memory with several values per pick.
BLOCK_MATCHES = 100_000


class _MatchBlock:
    """A block of matches sorted by id, with its deduplicated picks sorted by hero, match and side."""

    def __init__(self, matches: pa.Table, roster: Roster):
        self.matches = matches.sort_by("match_id")
        self.team_count = 2 * len(matches)
        encoded_picks = []
        for side, team_col in enumerate(TEAM_COLUMNS):
            row_indices, heroes = roster.picks(self.matches[team_col])
            encoded_picks.append(heroes * self.team_count + 2 * row_indices + side)
        picks = np.sort(np.concatenate(encoded_picks))
        picks = picks[np.diff(picks, prepend=-1) > 0]
        heroes, self.team_of_pick = np.divmod(picks, self.team_count)

        # A hero on both sides has two picks in a match but only one result.
        is_first_pick = np.diff(picks // 2, prepend=-1) > 0
        self.result_of_pick = np.cumsum(is_first_pick) - 1
        outcome = self.matches["radiant_win"].cast(pa.int8()).fill_null(-1).to_numpy()
        team_won = np.column_stack([outcome == 1, outcome == 0]).ravel()
        results = np.full(is_first_pick.sum(), LOSS, np.uint8)
        results[self.result_of_pick[team_won[self.team_of_pick]]] = WIN
        offsets = np.cumsum(np.bincount(heroes[is_first_pick]))
        self.results = {
            hero: chunk.tobytes()
            for hero, chunk in enumerate(np.split(results, offsets))
            if len(chunk)
        }

    def team_forms(self, history: dict[int, bytes], lookback: int) -> np.ndarray:
        """Return each side's mean form per match (NaN if it has no picks), given each hero's pre-block results."""
        forms = [
            _trailing_win_rates(history[hero], results, lookback)
            for hero, results in self.results.items()
        ]
        pick_forms = np.concatenate([[], *forms])[self.result_of_pick]
        team_sizes = np.bincount(self.team_of_pick, minlength=self.team_count)
        form_sums = np.bincount(self.team_of_pick, pick_forms, self.team_count)
        return (form_sums / np.where(team_sizes, team_sizes, np.nan)).reshape(-1, 2)


def _trailing_win_rates(history: bytes, own: bytes, lookback: int) -> np.ndarray:
    """Return the win percentage over the `lookback` results preceding each of the block's results in `own`."""
    wins = np.cumulative_sum(
        np.frombuffer(history + own, np.uint8) == WIN, include_initial=True
    )
    end = np.arange(len(own)) + len(history)
    start = np.maximum(end - lookback, 0)
    return np.where(
        end > 0,
        (wins[end] - wins[start]) * 100.0 / np.maximum(end - start, 1),
        DEFAULT_FORM,
    )


def team_form_before_match(
    matches: DataFrame, heroes: DataFrame, lookback: int = 500
) -> DataFrame:
    """For each match and side, average the known heroes' win percentages over their previous `lookback` matches.

    Form defaults to 50 for a hero with no prior matches. The current match and all later matches are excluded.
    """
    roster = Roster.listed(heroes)

    def get_trailing_results(
        key: tuple[pa.Scalar], block_matches: pa.Table
    ) -> pa.Table:
        results = _MatchBlock(block_matches, roster).results
        return pa.table(
            {
                "tail_block": pa.repeat(key[0], len(results)),
                "hero": pa.array(list(results), pa.int32()),
                "results": pa.array(
                    [hero_results[-lookback:] for hero_results in results.values()],
                    pa.string(),
                ),
            }
        )

    def compute_block_forms(block_matches: pa.Table, history: pa.Table) -> pa.Table:
        block = _MatchBlock(block_matches, roster)
        forms = block.team_forms(
            {row["hero"]: row["results"].encode() for row in history.to_pylist()},
            lookback,
        )
        return pa.table(
            {
                "match_id": block.matches["match_id"],
                "radiant_form": pa.array(forms[:, 0], from_pandas=True),
                "dire_form": pa.array(forms[:, 1], from_pandas=True),
                "radiant_win": block.matches["radiant_win"],
            }
        )

    match_results = matches.select("match_id", "radiant_win", *TEAM_COLUMNS)
    blocks = with_blocks(match_results, "match_id", max_rows=BLOCK_MATCHES).groupBy(
        "block"
    )
    # A hero has a row only for blocks in which it played, so the preceding `lookback` rows hold enough results.
    lookback_window = (
        Window.partitionBy("hero").orderBy("tail_block").rowsBetween(-lookback, -1)
    )
    history = blocks.applyInArrow(
        get_trailing_results, "tail_block int, hero int, results string"
    ).withColumn(
        "results",
        F.right(
            F.concat_ws("", F.collect_list("results").over(lookback_window)),
            F.lit(lookback),
        ),
    )
    return blocks.cogroup(history.groupBy("tail_block")).applyInArrow(
        compute_block_forms,
        "match_id bigint, radiant_form double, dire_form double, radiant_win boolean",
    )


def run_team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both teams' recent form before each match."""
    return team_form_before_match(*read_matches_and_heroes(spark, data_dir))
