import pyarrow as pa
import pytest

from matchlake.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)
from matchlake.session import tuned

TEXT_BYTES = 10_000


@pytest.fixture
def own_batch_size(spark):
    with tuned(spark, {BATCH_BYTES_CONFIG_KEY: "1000000"}):
        yield "1000000"


def test_arrow_batches_of_long_texts_respect_byte_limit(spark, own_batch_size):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    configure_arrow_batch_size(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    row_counts = [
        row.rows for row in texts_df.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert sum(row_counts) == 2000
    assert (max(row_counts) - 1) * TEXT_BYTES <= BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark, own_batch_size):
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == own_batch_size
