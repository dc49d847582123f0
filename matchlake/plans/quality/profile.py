"""Profile the stored columns by day to identify when the upstream data changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import percentage
from matchlake.functions.times import match_day
from matchlake.schemas import MATCH_COLUMNS, TEAM_COLUMNS
from matchlake.sources.tables import read_table


def _column_summary_expr(column: str) -> str:
    value_expr = f"CAST({f'array_size({column})' if column in TEAM_COLUMNS else column} AS DOUBLE)"
    stats_expr = f"min({value_expr}) AS lowest, avg({value_expr}) AS mean, max({value_expr}) AS highest"
    return f"struct('{column}' AS column_name, count(*) - count({value_expr}) AS missing, {stats_expr})"


def daily_column_profile(matches: DataFrame) -> DataFrame:
    """Compute the null count, null percentage, min, mean and max per UTC day and column in a single scan.

    Outcomes are cast to 0 or 1, and teams use their array size. Matches without a valid start time have a null day.
    """
    summary_exprs = ", ".join(map(_column_summary_expr, MATCH_COLUMNS))
    return (
        matches.groupBy(match_day().alias("match_day"))
        .agg(
            F.count("*").alias("matches"),
            F.expr(f"array({summary_exprs}) AS summaries"),
        )
        .select("match_day", "matches", F.inline("summaries"))
        .withColumn("missing_pct", percentage("missing", "matches"))
        .select(
            "match_day",
            "column_name",
            "matches",
            "missing",
            "missing_pct",
            "lowest",
            "mean",
            "highest",
        )
    )


def run_daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored column's daily null count and value range to detect drift in the source data."""
    return daily_column_profile(read_table(spark, data_dir, "public_matches"))
