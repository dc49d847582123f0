"""Explode matches into rows per hero, pair or trio, and aggregate them.

This module defines the counting rules shared by all reports:

- A hero or group of teammates counts once per match, even if it is duplicated or appears on both sides.
- A hero wins if it is on the winning side. Everything else is a loss, including an unknown outcome.
- A group of teammates wins if its lowest id wins.

Rows come from nested `explode`s inside one generated loop, so there is no join between heroes and matches.
Partial aggregation runs before the shuffle, so a popular hero or lineup does not cause partition skew.
Ids missing from the heroes table are dropped after aggregation with `filter_known_heroes`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.rates import sum_columns, wins_and_total
from matchlake.functions.teams import concat_teams, has_won, contains_hero
from matchlake.schemas import TEAM_COLUMNS


def explode_distinct(
    df: DataFrame, ids_column: str, name: str, where: str = "TRUE"
) -> DataFrame:
    """Explode each distinct non-null element of `ids_column` into `name`, with its first index as `<name>_at`.

    On arrays this short, skipping later occurrences is much cheaper than the hash set used by `array_distinct`.
    """
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer({ids_column}) AS ({name}_at, {name})"
    )
    return exploded_df.filter(
        f"({where}) AND array_position({ids_column}, {name}) = {name}_at + 1"
    )


def _copy_team_expr(team: str) -> str:
    """Return SQL that copies the team array. Elements read directly from the scan are decoded on every access."""
    return f"concat({team}, array())"


def _order_teams_by_outcome(matches: DataFrame) -> DataFrame:
    """Add non-null `first_team` and `second_team` columns. If the match is `decided`, `first_team` is the winner."""
    return matches.selectExpr(
        "*",
        "coalesce(IF(radiant_win, radiant_team, dire_team), array()) AS first_team",
        "coalesce(IF(radiant_win, dire_team, radiant_team), array()) AS second_team",
        "radiant_win IS NOT NULL AS decided",
    )


def explode_heroes(matches: DataFrame) -> DataFrame:
    """Return one row per match and distinct hero id, with the match columns, `hero_id` and `won`."""
    players_df = _order_teams_by_outcome(matches).selectExpr(
        "*", "concat(first_team, second_team) AS players"
    )
    return explode_distinct(players_df, "players", "hero_id").selectExpr(
        *matches.columns, "hero_id", "decided AND hero_id_at < size(first_team) AS won"
    )


def hero_tally(matches: DataFrame, *by: str) -> DataFrame:
    """Count `wins` and `total`, grouped by the `by` columns and `hero_id`."""
    return explode_heroes(matches).groupBy(*by, "hero_id").agg(*wins_and_total())


def _explode_first_teammates(matches: DataFrame) -> DataFrame:
    """Return one row per side and distinct `id1` in its `team`.

    `again` flags second-team rows whose id is also in the first team. Callers use it to deduplicate groups:
    one fully contained in the first team already has a row for this match.
    """
    sides_df = (
        _order_teams_by_outcome(matches)
        .selectExpr("*", "explode(array(TRUE, FALSE)) AS is_first")
        .withColumn(
            "team", F.expr(_copy_team_expr("IF(is_first, first_team, second_team)"))
        )
    )
    return (
        explode_distinct(sides_df, "team", "id1")
        .selectExpr(
            "*", "(NOT is_first AND array_contains(first_team, id1)) IS TRUE AS again"
        )
        .selectExpr("*", "decided AND (is_first OR again) AS won")
    )


def explode_pairs(matches: DataFrame, with_solo: bool = False) -> DataFrame:
    """Return one row per match and teammate pair (`id1 < id2`), with the match columns, both ids and `won`.

    `with_solo` adds a row per hero with `id1 = id2`, so that one scan counts both pairs and single heroes.
    """
    return (
        explode_distinct(
            _explode_first_teammates(matches),
            "team",
            "id2",
            where="id1 <= id2" if with_solo else "id1 < id2",
        )
        .filter(~(F.col("again") & contains_hero("first_team", "id2")))
        .select(*matches.columns, "id1", "id2", "won")
    )


def pair_tally(matches: DataFrame, *by: str, with_solo: bool = False) -> DataFrame:
    """Count `wins` and `total` over `explode_pairs`, grouped by the `by` columns, `id1` and `id2`."""
    return (
        explode_pairs(matches, with_solo)
        .groupBy(*by, "id1", "id2")
        .agg(*wins_and_total())
    )


def aggregate_trios(matches: DataFrame) -> DataFrame:
    """Count `wins` and `total` for each trio of teammates (`id1 < id2 < id3`)."""
    pairs_df = explode_distinct(
        _explode_first_teammates(matches), "team", "id2", where="id1 < id2"
    )
    return (
        explode_distinct(pairs_df, "team", "id3", where="id2 < id3")
        .filter(
            ~(
                F.col("again")
                & contains_hero("first_team", "id2")
                & contains_hero("first_team", "id3")
            )
        )
        .groupBy("id1", "id2", "id3")
        .agg(*wins_and_total())
    )


def explode_encounters(matches: DataFrame) -> DataFrame:
    """Return one row per match and pair of ids (`id1 <= id2`), regardless of side.

    `together` and `opposed` flag teammates and opponents; both are true if either hero is on both sides.
    `won1` and `won2` hold each hero's result.
    """
    df = matches.withColumn("players", concat_teams())
    for n in (1, 2):
        df = (
            explode_distinct(df, "players", f"id{n}", where=f"id1 <= id{n}")
            .withColumn(
                f"radiant{n}",
                F.expr(f"id{n}_at < coalesce(array_size(radiant_team), 0)"),
            )
            .withColumn(
                f"dire{n}", ~F.col(f"radiant{n}") | contains_hero("dire_team", f"id{n}")
            )
            .selectExpr(
                "*",
                f"radiant_win IS NOT NULL AND IF(radiant_win, radiant{n}, dire{n}) AS won{n}",
            )
        )
    return df.selectExpr(
        "id1",
        "id2",
        "(radiant1 AND radiant2) OR (dire1 AND dire2) AS together",
        "(radiant1 AND dire2) OR (dire1 AND radiant2) AS opposed",
        "won1",
        "won2",
    )


def aggregate_opponents(matches: DataFrame) -> DataFrame:
    """Count `total` matchups and the hero's `wins` for each ordered pair of distinct `hero_id` and `opponent_id`."""
    has_reverse_pair = contains_hero("dire_team", "id1") & contains_hero(
        "radiant_team", "id2"
    )
    teams_df = matches.selectExpr(
        "radiant_win", *[f"{_copy_team_expr(team)} AS {team}" for team in TEAM_COLUMNS]
    )
    radiant_df = explode_distinct(teams_df, "radiant_team", "id1").withColumn(
        "won", has_won("id1")
    )
    counts_df = (
        explode_distinct(radiant_df, "dire_team", "id2")
        .filter(F.expr("id1 < id2") | (F.expr("id1 > id2") & ~has_reverse_pair))
        .groupBy("id1", "id2")
        .agg(*wins_and_total(), count_wins("id2").alias("id2_wins"))
    )
    symmetric_df = symmetrize_pairs(counts_df, "opponent_id", wins="id2_wins")
    return symmetric_df.groupBy("hero_id", "opponent_id").agg(
        *sum_columns("wins", "total")
    )


def count_wins(hero_column: str) -> Column:
    """Return an aggregate that counts the rows whose match was won by the hero in `hero_column`."""
    return F.sum(has_won(hero_column).cast("long"))


def symmetrize_pairs(
    pairs_df: DataFrame, other_column: str, **reverse_columns: str
) -> DataFrame:
    """Emit each (`id1`, `id2`) row in both directions, as `hero_id` and `other_column`. Solo rows are emitted once.

    `reverse_columns` maps each column describing `id1` to the `id2` column that replaces it in the reversed row.
    """
    sources = {"hero_id": ("id1", "id2"), other_column: ("id2", "id1")} | {
        name: (name, reverse_columns[name]) for name in reverse_columns
    }
    return (
        pairs_df.selectExpr(
            "*", "explode(IF(id1 = id2, array(TRUE), array(TRUE, FALSE))) AS forward"
        )
        .withColumns(
            {
                name: F.expr(f"IF(forward, {first}, {second})")
                for name, (first, second) in sources.items()
            }
        )
        .drop("id1", "id2", "forward", *reverse_columns.values())
    )


def solo_value(
    value: str, hero_column: str, *by: str, solo: str = "id1 = id2"
) -> Column:
    """Return `value` from the solo row of the hero in `hero_column`, per `by` group. Requires counts with solo rows."""
    return F.max(F.expr(f"IF({solo}, {value}, NULL)")).over(
        Window.partitionBy(*by, hero_column)
    )


def filter_known_heroes(
    df: DataFrame, heroes: DataFrame, *id_columns: str
) -> DataFrame:
    """Keep the rows whose ids are all in the heroes table, and cast the ids to its key type.

    Uses inner joins on that key because Spark would push semi joins below an aggregate and probe once per
    hero appearance. The planner broadcasts the heroes table only if its measured size is small enough.
    """
    columns = df.columns
    for column in id_columns:
        hero_ids_df = heroes.selectExpr(f"id AS {column}")
        df = df.withColumn(column, F.expr(f"CAST({column} AS BIGINT)")).join(
            hero_ids_df, column
        )
    return df.select(columns)
