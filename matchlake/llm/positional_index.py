"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each segment covers a bounded amount of text and has one posting list per term.
Segment size therefore bounds the posting list of even the most frequent term, and segments are searched in parallel.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_indices,
    slice_by_size,
    concat_ranges,
    split_text_batches,
)
from matchlake.llm.tables import deduplicate_by_id
from matchlake.llm.words import ALPHANUMERIC, Words
from matchlake.scratch import stage

SEGMENT_BYTES = 8 << 20

# Query items are grouped into blocks of about this size. Each segment is searched for one block at a time.
BLOCK_BYTES = 2 << 20
CANDIDATES_AT_ONCE = 1 << 19

# Approximate number of blocks, and of segments, per salted join key when joining terms to posting lists.
PARTS_PER_KEY = 16

# Sentinel term that matches no word. Its row holds a segment's document ids and end offsets, or a block's items.
DIRECTORY_TERM = ""

POSTINGS_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>"


def _build_segment(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"], ALPHANUMERIC)
    terms, codes = words.encoded
    sorted_postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    sizes = np.concatenate(([len(batch)], np.bincount(codes, minlength=len(terms))))
    positions = np.concatenate((words.bounds[1:], sorted_postings)).astype(np.int32)
    doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
    columns = {
        "segment": np.full(len(sizes), segment_id),
        "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), terms]),
        "positions": pa.ListArray.from_arrays(sizes_to_offsets(sizes), positions),
        "doc_ids": pa.concat_arrays([doc_ids, pa.nulls(len(terms), doc_ids.type)]),
    }
    return pa.record_batch(columns)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index the `positions` of each `term` in each `segment`, without a shuffle. The table can be saved and reused.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts have no terms.
    Null and duplicate ids are handled by `deduplicate_by_id`, and other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_batches = enumerate(
            split_text_batches(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        )
        return (
            _build_segment(segment_id, batch) for segment_id, batch in segment_batches
        )

    return stage(
        deduplicate_by_id(docs)
        .selectExpr("CAST(doc_id AS LONG)", "text")
        .mapInArrow(build_segments, POSTINGS_SCHEMA)
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the word count, `n_words`, of each indexed `doc_id`."""
    length_expr = "(id, i) -> struct(id AS doc_id, bigint(positions[i] - coalesce(get(positions, i - 1), 0)) AS n_words)"
    return index.filter(F.col("term") == DIRECTORY_TERM).selectExpr(
        f"inline(transform(doc_ids, {length_expr}))"
    )


@dataclass(frozen=True)
class Phrases:
    """Encoded phrases: phrase p has `sizes[p]` terms from `codes[starts[p]]` and belongs to `item_ids[items[p]]`."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _encode_block_terms(items: pa.Table) -> pa.Table:
    """Dictionary-encode one block into `term` and `code` rows. The directory row holds the encoded `items`."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
    terms, codes = words.encoded
    fields = items["item_id"].combine_chunks(), pa.ListArray.from_arrays(
        words.bounds, codes
    )
    encoded_items = pa.ListArray.from_arrays(
        [0, len(items)], pa.StructArray.from_arrays(fields, ["item_id", "codes"])
    )
    columns = {
        "block": pa.repeat(items["block"][0], len(terms) + 1),
        "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), terms]),
        "code": np.arange(-1, len(terms)),
        "items": pa.concat_arrays(
            [encoded_items, pa.nulls(len(terms), encoded_items.type)]
        ),
    }
    return pa.table(columns)


def _phrases(items: pa.StructArray, window: int) -> Phrases:
    """Split a block's items into sliding-window phrases."""
    item_ids, codes = items.flatten()
    lengths = codes.value_lengths().to_numpy().astype(np.int64)
    phrase_counts = np.maximum(lengths - window + 1, lengths > 0)
    item_indices = sizes_to_run_indices(phrase_counts)
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], phrase_counts)
    return Phrases(
        codes.flatten().to_numpy(),
        starts,
        np.minimum(lengths, window)[item_indices],
        item_indices,
        item_ids,
    )


class SegmentSearch:
    """Searches one segment's posting lists for the phrases of one block."""

    def __init__(self, rows: pa.Table, window: int, slop: int):
        rows = rows.sort_by("code")
        phrases = _phrases(rows["items"][0].values, window)
        postings = rows["positions"].combine_chunks()
        codes = rows["code"].to_numpy()[1:]
        sizes = postings.value_lengths().to_numpy()[1:]
        self._phrases, self._slop = phrases, slop
        self._doc_ids = rows["doc_ids"][0].values
        self._doc_ends = postings[0].values.to_numpy()
        self._counts = np.zeros(phrases.codes.max(initial=0) + 1, np.int64)
        self._counts[codes] = sizes
        self._offsets = sizes_to_offsets(self._counts)
        self._positions = postings[1:].flatten().to_numpy()
        self._keys = np.append(
            np.repeat(codes << 32, sizes) + self._positions, np.iinfo(np.int64).max
        )

    def _next(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a position past all documents if none."""
        base = codes.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def _rarest_first(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrases whose terms all occur in this segment, and their term offsets by ascending frequency."""
        phrases = self._phrases
        term_counts = self._counts[phrases.codes]
        missing_cumsum = sizes_to_offsets(term_counts == 0)
        phrase_indices = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.sizes]
            == missing_cumsum[phrases.starts]
        )
        offsets = np.minimum(
            np.arange(phrases.sizes.max(initial=1)),
            phrases.sizes[phrase_indices, None] - 1,
        )
        order = np.argsort(
            term_counts[phrases.starts[phrase_indices, None] + offsets],
            axis=1,
            kind="stable",
        )
        return phrase_indices, np.take_along_axis(offsets, order, axis=1)

    def _intersections(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase, start) candidates where every term occurs at its offset or up to `slop` positions later."""
        phrase_indices, offsets = self._rarest_first()
        terms = self._phrases.codes[
            self._phrases.starts[phrase_indices, None] + offsets
        ]
        sizes = self._counts[terms[:, 0]]
        for chunk in slice_by_size(sizes * (self._slop + 1), CANDIDATES_AT_ONCE):
            rows = sizes_to_run_indices(sizes[chunk]) + chunk.start
            starts = (
                self._positions[
                    concat_ranges(self._offsets[terms[chunk, 0]], sizes[chunk])
                ]
                - offsets[rows, 0]
            )
            starts = starts[:, None] - np.arange(self._slop + 1)
            rows, starts = np.divmod(
                np.unique(((rows[:, None] << 32) + starts)[starts >= 0]), 1 << 32
            )
            for rank in range(1, offsets.shape[1]):
                expected = starts + offsets[rows, rank]
                is_match = (
                    self._next(terms[rows, rank], expected) <= expected + self._slop
                )
                rows, starts = rows[is_match], starts[is_match]
            yield phrase_indices[rows], starts

    def _occurrences(
        self, phrase_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return (item, gaps, document, start, end) for candidates whose terms occur in order within one document."""
        codes = self._phrases.codes
        phrase_starts = self._phrases.starts[phrase_indices]
        sizes = self._phrases.sizes[phrase_indices]
        doc_indices = np.searchsorted(self._doc_ends, starts, "right")
        limits = np.minimum(self._doc_ends[doc_indices], starts + sizes + self._slop)
        ends = starts + 1
        is_match = self._next(codes[phrase_starts], starts) == starts
        for offset in range(1, sizes.max(initial=0)):
            rows = np.flatnonzero(is_match & (sizes > offset))
            ends[rows] = (
                self._next(codes[phrase_starts[rows] + offset], ends[rows]).clip(
                    max=limits[rows]
                )
                + 1
            )
            is_match &= ends <= limits
        return np.stack(
            [
                self._phrases.items[phrase_indices],
                ends - starts - sizes,
                doc_indices,
                starts,
                ends,
            ]
        )[:, is_match]

    def matches(self) -> pa.Table:
        """Return the `find_phrases` result rows for this segment."""
        occurrences = [
            _merge_occurrences(self._occurrences(*candidates))
            for candidates in self._intersections()
        ]
        item_indices, gaps, doc_indices, starts, ends = _merge_occurrences(
            np.hstack([np.empty((5, 0), np.int64), *occurrences])
        )
        doc_starts = np.append(0, self._doc_ends)[doc_indices]
        id_columns = {
            "doc_id": self._doc_ids.take(doc_indices),
            "item_id": self._phrases.item_ids.take(item_indices),
        }
        return pa.table(
            id_columns
            | {"start": starts - doc_starts, "end": ends - doc_starts, "gaps": gaps}
        )


def _merge_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Merge overlapping occurrences that have the same item, gap count and document."""
    occurrences = occurrences[:, np.lexsort(occurrences[::-1])]
    group_keys = np.cumsum(np.diff(occurrences[:3], prepend=-1).any(axis=0)) << 32
    max_ends = np.maximum.accumulate(group_keys + occurrences[4])
    run_starts = np.flatnonzero(
        group_keys + occurrences[3] >= np.append(0, max_ends)[:-1]
    )
    return np.vstack(
        [occurrences[:4, run_starts], np.maximum.reduceat(occurrences[4], run_starts)]
    )


def _salted_join(terms: DataFrame, blocks: int, index: DataFrame) -> DataFrame:
    """Join terms to posting lists, salting both sides because frequent terms appear in every block and segment."""
    counts = {
        "block": blocks,
        "segment": index.filter(F.col("term") == DIRECTORY_TERM).count(),
    }
    salt_counts = {
        name: max(1, math.ceil(count / PARTS_PER_KEY)) for name, count in counts.items()
    }

    def add_salt_columns(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed_salt = f"int(pmod(xxhash64({side}), {salt_counts[side]}))"
        exploded_salt = f"explode(sequence(0, {salt_counts[other_side] - 1}))"
        return rows.selectExpr(
            "*",
            f"{hashed_salt} AS {side}_salt",
            f"{exploded_salt} AS {other_side}_salt",
        )

    # Force a sort-merge join: Spark estimates each side's size before the explode and might otherwise broadcast it.
    postings = add_salt_columns(index, "segment", "block").hint("merge")
    return add_salt_columns(terms, "block", "segment").join(
        postings, ["term", "block_salt", "segment_salt"]
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of the query `items` (rows of `item_id` and `text`) in the indexed documents.

    Every `window` consecutive words of an item form a phrase; a shorter item is one phrase, and an item without words
    has none. A phrase matches where its words appear in order with at most `slop` other words between them. Each row
    has `doc_id`, `item_id`, the word range from `start` to `end` (exclusive), and the number of `gaps` (0 if exact).
    Overlapping matches of one item with equal gaps are merged. Items are deduplicated, and null ids are kept.

    The posting lists are read once, regardless of the number of items. A single block of terms uses a broadcast join,
    and multiple blocks use a salted shuffle join.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A phrase needs at least one word, and the slop cannot be negative"
        )
    items = stage(items.select("item_id", "text").distinct())
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', string(item_id), text)))"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    items_by_block = items.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {n_blocks}) AS block"
    ).groupBy("block")
    items_type = f"array<struct<item_id: {id_type}, codes: array<int>>>"
    terms = items_by_block.applyInArrow(
        _encode_block_terms, f"block long, term string, code long, items {items_type}"
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return SegmentSearch(rows, window, slop).matches()

    joined = (
        index.join(F.broadcast(terms), "term")
        if n_blocks == 1
        else _salted_join(terms, n_blocks, index)
    )
    grouped_postings = joined.select(
        "segment", "block", "code", "items", "positions", "doc_ids"
    ).groupBy("segment", "block")
    return grouped_postings.applyInArrow(
        search_segment,
        f"doc_id long, item_id {id_type}, start long, end long, gaps long",
    )
