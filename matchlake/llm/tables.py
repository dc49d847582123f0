"""Helpers for reading corpus tables, handling null and duplicate ids, and staging large intermediate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.scratch import CheckpointChain
from matchlake.session import tuned
from matchlake.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output references rows by id.

    Rows with a null id are dropped. Among duplicates, a row with the maximum `content_col` value is kept.
    Only the id column is shuffled unless duplicates exist.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.struct(content_col)).alias("row"))
        .select("row.*")
    )


def stage_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of a large multi-step computation to shared storage and delete its intermediate files.

    Each step's shuffle files are deleted once its table is written. The intermediate tables are deleted at the end.
    """
    with tuned(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return CheckpointChain(spark).advance(build_df)
