"""Word spans in documents, stored as rows of `doc_id`, `start` and `end` (zero-based, end-exclusive)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans that share a document and the same `group_cols` values.

    Requires only one shuffle, on `doc_id`.
    """
    window = Window.partitionBy("doc_id", *group_cols).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("doc_id", *group_cols, "start", "end")
        .repartition("doc_id")
        .withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("doc_id", *group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
