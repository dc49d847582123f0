"""Sparse feature vectors for MLlib, and weights for SQL, both without Python on the executors."""

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from matchlake.scratch import scratch_folder


def with_sparse_features(rows: DataFrame, size: int) -> DataFrame:
    """Compute the rows once, with their ascending `indices` and their `values` joined into the vector `features`.

    No SQL function makes a sparse vector. But Parquet holds one as a plain struct, which can be read back as a vector.
    """
    others = rows.drop("indices", "values").schema
    fields = f"0Y AS type, {size:d} AS size, CAST(indices AS ARRAY<INT>) AS indices"
    vector = f"struct({fields}, CAST(values AS ARRAY<DOUBLE>) AS values) AS features"
    folder = scratch_folder(rows.sparkSession, "features")
    rows.selectExpr(*others.names, vector).write.parquet(folder)
    return rows.sparkSession.read.schema(
        StructType([*others, StructField("features", VectorUDT())])
    ).parquet(folder)


def double_array_literal(numbers: Iterable[float]) -> str:
    """One or more numbers as SQL for a constant array. As one string they are parsed quickly, and lose no digit."""
    return f"CAST(split('{','.join(repr(float(number)) for number in numbers)}', ',') AS ARRAY<DOUBLE>)"
