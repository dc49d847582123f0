"""Match results broken down by rank, duration, lobby type and game mode."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.matches import rank_bracket
from matchlake.functions.rates import percentage, sum_columns, win_rate
from matchlake.operators.ordering import RankedColumn
from matchlake.operators.tallies import hero_tally, filter_known_heroes
from matchlake.sources.tables import read_matches_and_heroes, read_table

QUARTILES = (1, 2, 3, 4)
DURATION_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def hero_win_rate_by_rank(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each hero's win rate and pick rate per rank bracket. Matches without a valid tier go in bracket 0."""
    matches_with_bracket = matches.withColumn(
        "bracket", F.coalesce(rank_bracket(), F.lit(0))
    )
    bracket_counts = matches_with_bracket.groupBy("bracket").agg(
        F.count("*").alias("matches")
    )
    return (
        filter_known_heroes(
            hero_tally(matches_with_bracket, "bracket"), heroes, "hero_id"
        )
        .join(F.broadcast(bracket_counts), "bracket")
        .withColumns(
            {"win_rate": win_rate(), "pick_rate": percentage("total", "matches")}
        )
        .select("hero_id", "bracket", "wins", "total", "win_rate", "pick_rate")
    )


def hero_win_rate_by_duration(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each hero's win rate per duration quartile. Boundaries are exact, and ties share a quartile."""
    valid_matches = matches.filter("duration > 0")
    durations = RankedColumn(valid_matches, "duration")
    boundaries = [
        durations.value_at(math.ceil(k * durations.count / 4))
        for k in QUARTILES[:-1]
        if durations.count
    ]
    quartile = F.expr(
        " + ".join(
            ["1", *(f"CAST(duration > {boundary} AS INT)" for boundary in boundaries)]
        )
    )
    rate_aggs = [
        F.expr(f"max(rate) FILTER (WHERE quartile = {k}) AS rate_q{k}")
        for k in QUARTILES
    ]
    return (
        filter_known_heroes(
            hero_tally(valid_matches.withColumn("quartile", quartile), "quartile"),
            heroes,
            "hero_id",
        )
        .withColumn("rate", win_rate())
        .groupBy("hero_id")
        .agg(F.sum("total").alias("matches"), *rate_aggs)
    )


def approx_duration_quantiles(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute nearest-rank quantiles of match duration for each hero's wins and losses.

    Durations are whole seconds, so their histogram has only a few thousand rows per hero. It is
    cheaper to build than a quantile sketch and gives exact results.
    """
    histogram = filter_known_heroes(
        hero_tally(matches.filter("duration > 0"), "duration"), heroes, "hero_id"
    )
    duration_window = Window.partitionBy("hero_id").orderBy("duration")
    cumulative_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = [
        F.struct(
            F.lit(result),
            F.sum(count).over(cumulative_window),
            F.sum(count).over(total_window),
        )
        for result, count in (("Win", F.col("wins")), ("Loss", F.expr("total - wins")))
    ]
    quantile_aggs = [
        F.expr(
            f"min(duration) FILTER (WHERE covered >= {probability}D * matches) AS {name}"
        )
        for name, probability in DURATION_QUANTILES.items()
    ]
    return (
        histogram.select("hero_id", "duration", F.array(counts).alias("counts"))
        .selectExpr(
            "hero_id", "duration", "inline(counts) AS (result, covered, matches)"
        )
        .filter("matches > 0")
        .groupBy("hero_id", "result", "matches")
        .agg(*quantile_aggs)
    )


def side_advantage_subtotals(matches: DataFrame) -> DataFrame:
    """Cube Radiant's win rate and the mean duration by lobby type, mode and bracket, labelling subtotals 'all'."""
    dims = {
        "lobby_code": F.col("lobby_type"),
        "mode_code": F.col("game_mode"),
        "bracket": rank_bracket(),
    }
    measures = {
        "matches": "count(*)",
        "decided": "count(radiant_win)",
        "radiant_wins": "count_if(radiant_win)",
        "timed": "count_if(duration > 0)",
        "seconds": "sum(CAST(greatest(duration, 0) AS DOUBLE))",
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    base_agg = (
        matches.withColumns(dims)
        .groupBy(*dims)
        .agg(*[F.expr(f"{sql} AS {n}") for n, sql in measures.items()])
    )
    return (
        base_agg.selectExpr(
            *[f"coalesce(CAST({dim} AS STRING), 'unknown') AS {dim}" for dim in dims],
            *measures,
        )
        .cube(*dims)
        .agg(*sum_columns(*measures))
        .fillna("all", list(dims))
        .withColumn("radiant_pct", percentage("radiant_wins", "decided"))
        .withColumn("mean_duration", F.try_divide("seconds", "timed"))
        .drop("timed", "seconds")
    )


def run_hero_win_rate_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hero's pick rate and win rate by rank bracket."""
    return hero_win_rate_by_rank(*read_matches_and_heroes(spark, data_dir))


def run_hero_win_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hero's win rate by match duration quartile."""
    return hero_win_rate_by_duration(*read_matches_and_heroes(spark, data_dir))


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration quantiles for each hero's wins and losses, including the long tail."""
    return approx_duration_quantiles(*read_matches_and_heroes(spark, data_dir))


def run_side_advantage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Radiant's side advantage by lobby type, game mode and rank bracket, with subtotals."""
    return side_advantage_subtotals(read_table(spark, data_dir, "public_matches"))
