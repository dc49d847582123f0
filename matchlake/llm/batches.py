"""Helpers for vectorised processing of size-bounded batches within Spark tasks."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum bytes per chunk, unless a single text is larger. Processing needs about 20x the text size in memory.
PORTION_BYTES = 2 << 20

# Arrow buffers grow by doubling. Keeping batches just under 8 MB avoids one more doubling.
BATCH_BYTES = 7680 << 10
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles to the wrapped value. A plain broadcast pickles classes by reference, which executors cannot import."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with the code it needs from this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to about BATCH_BYTES, unless it is already configured.

    A task holds several off-heap copies of its batch, which Spark cannot spill. The size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the byte size of their `text` column."""
    for batch in batches:
        for chunk in slice_by_size(
            _byte_lengths(batch["text"]), max_bytes or PORTION_BYTES
        ):
            release_memory()
            yield batch[chunk]
    release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded chunks. `func` must return one result per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk])
            for chunk in slice_by_size(_byte_lengths(texts), PORTION_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply_in_chunks


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        split_index = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[split_index:]]
        if split_index:
            yield batch[:split_index]
    yield from pending
