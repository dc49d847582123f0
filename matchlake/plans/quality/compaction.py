"""Compact the match table's small appended files into daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from matchlake.functions.teams import concat_teams
from matchlake.functions.times import match_day
from matchlake.schemas import MATCHES_SCHEMA
from matchlake.store.match_store import MatchStore

MATCHES_BY_DAY_SCHEMA = StructType(
    [*MATCHES_SCHEMA, StructField("match_day", DateType())]
)


class RowCountMismatchError(RuntimeError):
    """The compacted table was not published because its row count differs from the original's."""


def compact_matches_by_day(store: MatchStore) -> DataFrame:
    """Rewrite the store's match files partitioned by UTC day, and return statistics for each written partition.

    Matches without a valid start time share one partition. Large days are split by match id across tasks and files.
    """
    matches = store.matches.read_stored()
    expected_count = matches.count()

    def validate_row_count(written: DataFrame) -> None:
        if (actual_count := written.count()) != expected_count:
            raise RowCountMismatchError(
                f"Wrote {actual_count} of {expected_count} matches"
            )

    by_day = matches.withColumn("match_day", match_day()).repartitionByRange(
        "match_day", "match_id"
    )
    store.matches.rearrange(
        by_day.sortWithinPartitions("match_day", "match_id"),
        "match_day",
        validate_row_count,
    )
    return (
        store.spark.read.schema(MATCHES_BY_DAY_SCHEMA)
        .parquet(*store.matches.paths)
        .groupBy("match_day")
        .agg(
            F.count("*").alias("matches"),
            F.min("match_id").alias("min_match_id"),
            F.max("match_id").alias("max_match_id"),
            F.count_if("radiant_win").alias("radiant_wins"),
            F.sum(F.size(concat_teams())).alias("team_elements"),
        )
    )


def run_compact_matches_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the match table into daily partitions and return its manifest."""
    return compact_matches_by_day(MatchStore.ensure(spark, out_dir, seed_dir=data_dir))
