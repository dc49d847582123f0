"""Explode matches into one row per team, and group lineups that differ by one hero."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.rates import wins_and_total
from matchlake.functions.teams import TEAM_SIZE, is_valid_lineup, sorted_lineup

# A core's four 32-bit ids are packed into two 64-bit columns: one for each id's low 16 bits, one for its high 16 bits.
CORE_KEY_OFFSETS = {"core_low": 0, "core_high": 16}


def explode_teams(matches: DataFrame) -> DataFrame:
    """Return one row per side with the match columns, its `team`, the `other_team` and whether it `won`."""
    return matches.selectExpr(
        "*", "explode(array(TRUE, FALSE)) AS on_radiant"
    ).selectExpr(
        "*",
        "IF(on_radiant, radiant_team, dire_team) AS team",
        "IF(on_radiant, dire_team, radiant_team) AS other_team",
        "on_radiant <=> radiant_win AS won",
    )


def explode_lineups(matches: DataFrame) -> DataFrame:
    """Return the `explode_teams` rows with exactly five distinct ids, adding the ascending ids as `lineup`."""
    return (
        explode_teams(matches)
        .filter(is_valid_lineup("team"))
        .withColumn("lineup", sorted_lineup("team"))
    )


def aggregate_lineups(matches: DataFrame) -> DataFrame:
    """Count the `teams` that played each `lineup`, and their `wins`."""
    # Spark hashes and compares five scalar columns faster than one array.
    slots = {f"slot{index}": F.col("lineup")[index] for index in range(TEAM_SIZE)}
    counts_df = (
        explode_lineups(matches)
        .withColumns(slots)
        .groupBy(*slots)
        .agg(*wins_and_total("teams"))
    )
    return counts_df.select(F.array(*slots).alias("lineup"), "teams", "wins")


def explode_cores(lineups: DataFrame) -> DataFrame:
    """Return five rows per lineup, replacing `lineup` with the packed key of each core (four-id subset).

    Two distinct lineups share exactly four ids if and only if they have a core in common, and that core is
    unique. Aggregates over a lineup's neighbours can therefore be derived per core, without a self-join.
    """
    ids = [
        f"lineup[IF({slot} < left_out, {slot}, {slot + 1})]"
        for slot in range(TEAM_SIZE - 1)
    ]
    key_columns = {
        name: F.expr(
            " | ".join(
                f"((({hero} >> {shift}) & 65535L) << {16 * slot})"
                for slot, hero in enumerate(ids)
            )
        )
        for name, shift in CORE_KEY_OFFSETS.items()
    }
    exploded_df = lineups.selectExpr(
        "*", f"explode(sequence(0, {TEAM_SIZE - 1})) AS left_out"
    )
    return exploded_df.withColumns(key_columns).drop("lineup", "left_out")


def core_window() -> WindowSpec:
    """Return a window that partitions `explode_cores` rows by core.

    For distinct lineups, a partition has at most one row per hero, however popular the core is.
    """
    return Window.partitionBy(*CORE_KEY_OFFSETS)


def extend_subset(df: DataFrame, ids_column: str, size: int) -> DataFrame:
    """Extend ascending `id1` to `id<size - 1>` with `id<size>`, one row per larger id in the set `ids_column`."""
    extended_df = df.selectExpr("*", f"explode_outer({ids_column}) AS id{size}")
    return extended_df.filter(
        f"id{size} > id{size - 1}" if size > 1 else "id1 IS NOT NULL"
    )
