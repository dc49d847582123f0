"""Daily Elo ratings for heroes.

Each update depends on the previous day's ratings, so days are processed sequentially. Matches are first
staged with one partition per day. Each day then runs as one job that reads only its own partition, with
a task count that scales with its size, and returns a match count and mean residual per hero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE
from matchlake.functions.times import has_start_time, match_day
from matchlake.learning.team_scores import filter_valid_matches
from matchlake.learning.vectors import double_array_literal
from matchlake.operators.roster import Roster
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import stage
from matchlake.sources.tables import read_matches_and_heroes

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 32.0

RATINGS_SCHEMA = pa.schema(
    {
        "hero_id": pa.int64(),
        "match_day": pa.date32(),
        "matches": pa.int64(),
        "rating": pa.float64(),
    }
)


def mean_residuals(matches: DataFrame, ratings: np.ndarray) -> DataFrame:
    """Return the match count and mean residual (actual minus expected result) for each hero's roster `position`.

    Each match must have a `positions` array with the roster indices of its ten heroes, radiant's first.
    """
    rating_diff = " + ".join(
        f"(rating[positions[{slot}]] - rating[positions[{slot + TEAM_SIZE}]])"
        for slot in range(TEAM_SIZE)
    )
    return (
        matches.selectExpr("*", f"{double_array_literal(ratings)} AS rating")
        .selectExpr(
            "positions",
            f"int(radiant_win) - 1 / (1 + pow(10, -({rating_diff}) / {RATING_SCALE}D)) AS surprise",
        )
        .selectExpr("posexplode(positions) AS (slot, position)", "surprise")
        .groupBy("position")
        .agg(
            F.expr("count(*)"),
            F.expr(f"avg(IF(slot < {TEAM_SIZE}, surprise, -surprise))"),
        )
    )


def daily_hero_elo(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each hero's end-of-day Elo rating for every day on which it played a valid match.

    The expected result is based on the sum of each team's hero ratings at the start of the day. At the
    end of the day, each hero's rating changes by `K_FACTOR` times its mean residual.
    """
    roster = Roster.listed(heroes)
    position_exprs = [
        roster.position(f"get({team}, {slot})")
        for team in TEAM_COLUMNS
        for slot in range(TEAM_SIZE)
    ]
    valid_matches = filter_valid_matches(
        matches.filter(has_start_time()), roster
    ).withColumn("day", match_day())
    indexed = valid_matches.selectExpr(
        "day",
        "match_id",
        "radiant_win",
        f"array({', '.join(position_exprs)}) AS positions",
    )
    by_day = stage(indexed.repartitionByRange("day", "match_id"), "day")

    ratings = np.full(len(roster), INITIAL_RATING)
    history = [RATINGS_SCHEMA.empty_table()]
    # A 32-bit start time spans fewer than 25,000 days, which bounds the data collected to the driver.
    for (day,) in sorted(by_day.select("day").distinct().collect()):
        results = mean_residuals(
            by_day.filter(f"day = DATE '{day}'"), ratings
        ).collect()
        positions, match_counts, residuals = map(np.array, zip(*results))
        ratings[positions] += K_FACTOR * residuals
        history.append(
            pa.table(
                [
                    roster.ids[positions],
                    [day] * len(positions),
                    match_counts,
                    ratings[positions],
                ],
                schema=RATINGS_SCHEMA,
            )
        )
    return matches.sparkSession.createDataFrame(
        pa.concat_tables(history).combine_chunks()
    )


def run_daily_hero_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hero Elo ratings, which give more credit for beating stronger teams."""
    return daily_hero_elo(*read_matches_and_heroes(spark, data_dir))
