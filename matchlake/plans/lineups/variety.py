"""Approximate distinct lineup counts per hero, using mergeable weekly HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.times import has_start_time, week_start
from matchlake.operators.lineups import explode_lineups
from matchlake.operators.tallies import filter_known_heroes
from matchlake.session import tuned
from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.table import publish

# 2**14 registers give a standard error of 0.8 percent in 16 KB.
SKETCH_BITS = 14
# By default Spark falls back to sort-based aggregation above 128 groups per task. 4096 sketches take 64 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def weekly_lineup_sketches(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return the team count and a `sketch` of the distinct lineups for each hero and week."""
    sketches = (
        explode_lineups(
            matches.filter(has_start_time()).withColumn("week_start", week_start())
        )
        .selectExpr("week_start", "lineup", "xxhash64(lineup) AS fingerprint")
        .withColumn("hero_id", F.explode_outer("lineup"))
        .groupBy("hero_id", "week_start")
        .agg(
            F.count("*").alias("teams"),
            F.hll_sketch_agg("fingerprint", SKETCH_BITS).alias("sketch"),
        )
    )
    return filter_known_heroes(sketches, heroes, "hero_id")


def estimate_lineups_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate each hero's distinct lineup count over a range of weeks, without rescanning the matches."""
    return (
        sketches.filter(F.col("week_start").between(first_week, last_week))
        .groupBy("hero_id")
        .agg(
            F.sum("teams").alias("teams"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lineups"),
        )
    )


def estimate_lineups_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate each hero's weekly and cumulative distinct lineup counts."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("hero_id").orderBy("week_start")
    )
    estimates = {
        "lineups": F.hll_sketch_estimate("sketch"),
        "lineups_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def run_approx_distinct_lineups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sketch table and return each hero's weekly and cumulative distinct lineup estimates."""
    sketches = weekly_lineup_sketches(*read_matches_and_heroes(spark, data_dir))
    with tuned(spark, SKETCH_AGGREGATION_CONF):
        return estimate_lineups_by_week(
            publish(sketches, out_dir, "weekly_lineup_sketches")
        )
