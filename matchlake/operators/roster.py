"""Map hero ids to contiguous indices for jobs that use dense hero vectors or matrices."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE, has_valid_lineups
from matchlake.schemas import TEAM_COLUMNS

# Keeps a hero-by-hero matrix of doubles within 32 MB. The game has well under 200 heroes.
MAX_HEROES = 2000

# Ids in [0, LOOKUP_RANGE) index directly into a lookup table; other ids require a search.
LOOKUP_RANGE = 1 << 12


class RosterTooLarge(ValueError):
    """Raised when there are too many heroes to hold a hero-by-hero matrix in each task."""


@dataclass(frozen=True, eq=False)
class Roster:
    """Hero ids in ascending order. A hero's position is its index in `ids`."""

    ids: np.ndarray

    @classmethod
    def of(cls, ids: Iterable[int]) -> "Roster":
        """Build a roster by deduplicating and sorting `ids`."""
        return cls(np.array(sorted(set(ids)), dtype=np.int64))

    @classmethod
    def listed(cls, heroes: DataFrame) -> "Roster":
        """Collect a roster from the heroes table, whose size does not grow with the number of matches."""
        return cls.of(row.id for row in heroes.select("id").collect())

    @classmethod
    def for_matrices(cls, heroes: DataFrame) -> "Roster":
        """Collect a roster for a job that holds a hero-by-hero matrix, raising if it exceeds MAX_HEROES."""
        roster = cls.listed(heroes.limit(MAX_HEROES + 1))
        if len(roster) > MAX_HEROES:
            raise RosterTooLarge(f"This job handles up to {MAX_HEROES} heroes")
        return roster

    def __len__(self) -> int:
        return len(self.ids)

    def as_array(self) -> Column:
        """Return the ids as an array literal."""
        return F.expr(f"CAST(array({', '.join(map(str, self.ids))}) AS ARRAY<BIGINT>)")

    def position(self, hero: str) -> str:
        """Return SQL for the position of the team element `hero`, which is null if it is not on the roster."""
        index_by_id = {
            hero_id: index for index, hero_id in enumerate(self.ids.tolist())
        }
        map_entries = [
            f"{hero_id}L, {index}"
            for hero_id, index in index_by_id.items()
            if not 0 <= hero_id < LOOKUP_RANGE
        ]
        max_array_id = max(
            (hero_id for hero_id in index_by_id if 0 <= hero_id < LOOKUP_RANGE),
            default=0,
        )
        array_entries = ",".join(
            str(index_by_id.get(hero_id, "NULL")) for hero_id in range(max_array_id + 1)
        )
        array_lookup = f"get(CAST(array({array_entries}) AS ARRAY<INT>), {hero})"
        return (
            f"coalesce({array_lookup}, try_element_at(map({', '.join(map_entries)}), {hero}))"
            if map_entries
            else array_lookup
        )

    def contains(self, hero: str) -> str:
        """Return a SQL predicate for whether the team element `hero` is on the roster. Never null."""
        return f"({self.position(hero)} IS NOT NULL)"

    def fields_ten(self) -> Column:
        """Return whether a match has two teams of five with ten distinct heroes, all on the roster. Never null."""
        slots = [
            f"get({team}, {slot})" for team in TEAM_COLUMNS for slot in range(TEAM_SIZE)
        ]
        return has_valid_lineups() & F.expr(" AND ".join(map(self.contains, slots)))

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the position of each id, or -1 if it is not on the roster."""
        if not len(self):
            return np.full(ids.shape, -1)
        if 0 <= self.ids[0] and self.ids[-1] < LOOKUP_RANGE:
            lookup = np.full(self.ids[-1] + 2, -1)
            lookup[self.ids] = np.arange(len(self))
            return lookup[np.clip(ids, -1, len(lookup) - 1)]
        indices = np.minimum(np.searchsorted(self.ids, ids), len(self) - 1)
        return np.where(self.ids[indices] == ids, indices, -1)

    def picks(self, teams: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the team row index and hero position of every element on the roster, including duplicates."""
        ids = pc.list_flatten(teams)
        row_indices = np.repeat(
            np.arange(len(teams)), pc.list_value_length(teams).fill_null(0).to_numpy()
        )
        positions = self.positions(ids.fill_null(0).to_numpy())
        is_known = (positions >= 0) & ids.is_valid().to_numpy(zero_copy_only=False)
        return row_indices[is_known], positions[is_known]

    def indicators(
        self, teams: pa.Array | pa.ChunkedArray, dtype: type = np.float64
    ) -> np.ndarray:
        """Multi-hot encode the teams as a matrix with one row per team and one column per hero."""
        matrix = np.zeros((len(teams), len(self)), dtype)
        matrix[self.picks(teams)] = 1
        return matrix

    def matrix(self, entries_df: DataFrame, fill_value: float = 0.0) -> np.ndarray:
        """Collect (id, id, value) entries, at most one per cell, into a dense matrix.

        A missing cell takes the value of its transposed cell, or `fill_value` if both are missing.
        """
        row_ids, column_ids, values = (
            column.to_numpy() for column in entries_df.toArrow().columns
        )
        row_indices = self.positions(row_ids)
        column_indices = self.positions(column_ids)
        matrix = np.full((len(self), len(self)), fill_value)
        matrix[column_indices, row_indices] = values
        matrix[row_indices, column_indices] = values
        return matrix
