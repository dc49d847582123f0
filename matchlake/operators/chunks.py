"""Helpers for processing a partition's rows with NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 100_000


def batch_by_weight[T](
    items: Iterable[T], target_weight: int, weight_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into batches, emitting each as soon as its total weight reaches `target_weight`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about CHUNK_ROWS rows."""
    return map(pa.Table.from_batches, batch_by_weight(batches, CHUNK_ROWS))


def elements(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into the row indices and values of its non-null elements."""
    values = pc.list_flatten(list_array)
    row_indices = np.repeat(
        np.arange(len(list_array)),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )
    return row_indices[
        values.is_valid().to_numpy(zero_copy_only=False)
    ], values.drop_null().to_numpy().astype(np.int64)


def first_k_mask(sorted_values: np.ndarray, k: int = 1) -> np.ndarray:
    """Return a mask selecting the first `k` occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[k:] = sorted_values[k:] != sorted_values[: max(len(sorted_values) - k, 0)]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on high-cardinality integers."""
    values = np.sort(values)
    return values[first_k_mask(values)]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order. Values must be non-negative."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(first_k_mask(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))
