"""Remove passages that occur earlier in the corpus, using seed-and-extend substring matching.

Each window of `min_words` words is anchored on its lowest-hashing n-gram of `seed_words` words (winnowing; Schleimer
et al., 2003). Identical windows select the same anchor and adjacent windows usually share one, so the join covers only
a small fraction of the corpus positions. Each seed is joined only to the first occurrence of its anchor, then extended
in both directions by comparing the actual words. A window left unmatched may still match at another occurrence, so
such windows become full-length seeds in a second join of the same kind. This ensures that no duplicate is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    sizes_to_run_indices,
    concat_ranges,
    split_text_batches,
)
from matchlake.llm.spans import merge_spans
from matchlake.llm.tables import deduplicate_by_id, stage_and_clean_up
from matchlake.llm.words import CASE_PRESERVING, HASH_MULTIPLIER, Words
from matchlake.operators.partitioning import join_group_summaries
from matchlake.scratch import stage

MIN_WORDS = 20
SEED_WORDS = 8

# Seeds are extended within excerpts aligned to this block size, to avoid copying long documents in full.
BLOCK_WORDS = 96

# Replicate an excerpt once per this many referencing seeds, to spread hot keys across tasks (salting).
SEEDS_PER_COPY = 1000

HALF_BITS = np.uint64(32)

SEED_SCHEMA = "anchor long, doc_id long, at int, before int, after int, shift int"
EXTENDED_MATCH_SCHEMA = (
    "doc_id long, start int, end int, source_id long, shift int, anchor binary"
)


def _find_self_repeats(words: Words, windows: np.ndarray, min_words: int) -> np.ndarray:
    """Return each window's distance in words from its previous occurrence in the same document, or 0 if none."""
    doc_indices, (_, codes) = words.owners(), words.encoded
    keys = (words.gram_hashes(min_words) + doc_indices.astype(np.uint64))[
        windows
    ] * HASH_MULTIPLIER
    sorted_keys = np.sort(
        keys >> HALF_BITS << HALF_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero(np.diff(sorted_keys >> HALF_BITS) == 0)
    earlier = sorted_keys[hash_matches].astype(np.uint32)
    later = sorted_keys[hash_matches + 1].astype(np.uint32)
    is_match = doc_indices[windows[earlier]] == doc_indices[windows[later]]
    for offset in range(min_words):
        is_match &= codes[windows[earlier] + offset] == codes[windows[later] + offset]
    shifts = np.zeros(len(windows), np.int64)
    shifts[later[is_match]] = (windows[later] - windows[earlier])[is_match]
    return shifts


def _find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1)), np.flatnonzero(
        np.diff(values, append=-1)
    )


def _generate_seeds(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's `anchor` hash, its position (`at`), and how far its windows extend `before` and `after` that.

    Repeats within a document need no join, so they are emitted with the `shift` to their source instead of as seeds.
    """
    words = Words(batch["text"], CASE_PRESERVING)

    def build_batch(
        anchors: np.ndarray,
        positions: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        shift: np.ndarray,
    ):
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        offsets = np.array(
            [
                positions - words.bounds[doc_indices],
                positions - first,
                last + min_words - positions,
                shift,
            ],
            np.int32,
        )
        names = ["anchor", "doc_id", "at", "before", "after", "shift"]
        return pa.record_batch(
            [anchors, batch["doc_id"].take(doc_indices), *offsets], names
        )

    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    shifts = _find_self_repeats(words, windows, min_words)
    windows, repeated, shifts = (
        windows[shifts == 0],
        windows[shifts > 0],
        shifts[shifts > 0],
    )
    first, last = _find_run_bounds(shifts << 32 | repeated - np.arange(len(repeated)))
    yield build_batch(
        np.zeros_like(first),
        repeated[first],
        repeated[first],
        repeated[last],
        shifts[first],
    )

    ngram_hashes = words.gram_hashes(seed_words)
    # Pack the position into the low 32 bits so the minimum breaks hash ties by leftmost position.
    keys = ngram_hashes >> HALF_BITS << HALF_BITS | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    min_keys = keys.copy()
    for offset in range(1, min_words - seed_words + 1):
        np.minimum(min_keys[:-offset], keys[offset:], out=min_keys[:-offset])
    seed_starts = min_keys[windows].astype(np.uint32).astype(np.int64)
    first, last = _find_run_bounds(seed_starts)
    yield build_batch(
        ngram_hashes[seed_starts[first]].view(np.int64),
        seed_starts[first],
        windows[first],
        windows[last],
        np.zeros_like(first),
    )


def _join_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Join precomputed seeds to their anchor's first occurrence, keeping only the later occurrences.

    `source_id` is the document of the first occurrence, and `shift` is the offset from its position.
    """
    first_occurrences = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("seeds")
    )
    joined = join_group_summaries(
        seeds, stage(first_occurrences.filter("seeds > 1")), "anchor", "seeds"
    )
    later_occurrences = joined.filter("first.doc_id != doc_id OR first.at != at")
    return later_occurrences.selectExpr(
        "* EXCEPT (anchor, first)",
        "first.doc_id AS source_id",
        "at - first.at AS shift",
    )


def _chain_seeds(seed_matches: DataFrame) -> DataFrame:
    """Chain seeds that link the same pair of excerpts at the same shift."""
    spans = seed_matches.selectExpr(
        "doc_id",
        "source_id",
        "shift",
        "seeds",
        "at - before AS start",
        "at + after AS end",
    )
    return spans.groupBy(
        "doc_id",
        "source_id",
        "shift",
        F.expr(f"int(start div {BLOCK_WORDS}) AS block"),
        F.expr(f"int(greatest(start - shift, 0) div {BLOCK_WORDS}) AS source_block"),
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.expr(
            f"int(pmod(xxhash64(doc_id), max(seeds) div {SEEDS_PER_COPY} + 1)) AS copy"
        ),
    )


def _collect_per_document(df: DataFrame, item_expr: str) -> DataFrame:
    return df.groupBy("doc_id").agg(
        F.expr(f"sort_array(collect_list({item_expr})) AS items")
    )


def _extract_excerpts(
    docs: DataFrame, chains: DataFrame, excerpt_words: int
) -> DataFrame:
    """Extract the `text` of each `block` referenced by a seed chain, with its highest salt value in `last_copy`."""
    block_refs = chains.selectExpr(
        "stack(2, doc_id, block, 0, source_id, source_block, copy) AS (doc_id, block, copy)"
    )
    blocks = block_refs.groupBy("doc_id", "block").agg(F.max("copy").alias("last_copy"))
    # The outer transform binds the word array to a lambda variable, so each text is tokenized only once.
    excerpts_expr = rf"""
        inline(transform(array(regexp_extract_all(text, '\\S+', 0)), words -> transform(items, item -> struct(
            item.block AS block,
            item.last_copy AS last_copy,
            concat_ws(' ', slice(words, item.block * {BLOCK_WORDS} + 1, {excerpt_words})) AS text)))[0])"""
    return docs.join(
        _collect_per_document(blocks, "struct(block, last_copy)"), "doc_id"
    ).selectExpr("doc_id", excerpts_expr)


def _extend_seed_chains(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chain's matches of at least `min_words` words, then each unmatched window with its hash as `anchor`."""
    start, end, shift = (batch[name].to_numpy() for name in ("start", "end", "shift"))
    words = Words(
        pa.concat_arrays([batch["text"], batch["source_text"]]), CASE_PRESERVING
    )
    _, codes = words.encoded
    # Append a sentinel position that never matches to each chain, so matching runs cannot cross chain boundaries.
    rows = sizes_to_run_indices(end - start + 1)
    positions = concat_ranges(start, end - start + 1)
    source_rows = rows + len(batch)
    target_indices = (
        words.bounds[rows] + positions - BLOCK_WORDS * batch["block"].to_numpy()[rows]
    )
    source_indices = (
        words.bounds[source_rows]
        + positions
        - (shift + BLOCK_WORDS * batch["source_block"].to_numpy())[rows]
    )
    is_match = (
        (positions < end[rows])
        & (source_indices >= words.bounds[source_rows])
        & (source_indices < words.bounds[source_rows + 1])
    )
    is_match[is_match] = (
        codes[target_indices[is_match]] == codes[source_indices[is_match]]
    )
    runs = np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2)
    run_starts, run_ends = runs[runs[:, 1] - runs[:, 0] >= min_words].T
    needs_reseed = positions + min_words <= end[rows]
    needs_reseed[concat_ranges(run_starts, run_ends - run_starts - min_words + 1)] = (
        False
    )
    unmatched = np.flatnonzero(needs_reseed)
    anchors = map(
        xxhash.xxh3_128_digest,
        words.phrases(target_indices[unmatched], target_indices[unmatched] + min_words),
    )
    for indices, size, anchor in (
        (run_starts, run_ends - run_starts, [None] * len(run_starts)),
        (unmatched, min_words, anchors),
    ):
        doc_id, source_id, span_shift = (
            batch.select(["doc_id", "source_id", "shift"]).take(rows[indices]).columns
        )
        span = {
            "start": positions[indices].astype(np.int32),
            "end": (positions[indices] + size).astype(np.int32),
        }
        source = {
            "source_id": source_id,
            "shift": span_shift,
            "anchor": pa.array(anchor, pa.binary()),
        }
        yield pa.record_batch({"doc_id": doc_id} | span | source)


def _find_matches(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    def seed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in split_text_batches(batches)
            for result in _generate_seeds(batch, min_words, seed_words)
        )

    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in split_text_batches(batches)
            for result in _extend_seed_chains(batch, min_words)
        )

    seeds = stage(docs.mapInArrow(seed_partition, SEED_SCHEMA))
    self_repeats = seeds.filter("shift > 0").selectExpr(
        "doc_id", "at", "at + after", "doc_id AS source_id", "shift"
    )
    chains = stage(
        _chain_seeds(_join_first_occurrence(seeds.filter("shift = 0").drop("shift")))
    )
    excerpts = stage(
        _extract_excerpts(docs, chains, BLOCK_WORDS + 2 * min_words - seed_words)
    )
    sources = excerpts.selectExpr(
        "doc_id AS source_id",
        "block AS source_block",
        "explode(sequence(0, last_copy)) AS copy",
        "text AS source_text",
    )
    aligned = chains.join(sources, ["source_id", "source_block", "copy"]).join(
        excerpts, ["doc_id", "block"]
    )
    extended = stage(aligned.mapInArrow(extend_partition, EXTENDED_MATCH_SCHEMA))
    windows = _join_first_occurrence(
        extended.filter("anchor IS NOT NULL").selectExpr(
            "anchor", "doc_id", "start AS at"
        )
    )
    reseeded = windows.selectExpr(
        "doc_id", "at AS start", f"at + {min_words} AS end", "source_id", "shift"
    )
    return (
        extended.filter("anchor IS NULL")
        .drop("anchor")
        .union(reseeded)
        .union(self_repeats)
    )


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Find passages that also occur in a document with a smaller ID, or at an earlier position in the same document.

    Each row is a span [`start`, `end`) of at least `min_words` words in `doc_id` that matches `source_id` at
    `source_start`. Together the spans cover exactly the repeated windows; spans from different sources may overlap.
    Words are split on ASCII whitespace and compared verbatim. Null text has no words. Null and duplicate IDs are
    handled by `deduplicate_by_id`, and other columns are ignored. `seed_words` affects only performance: a smaller
    value produces fewer seeds but more spurious candidate matches.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("Windows and seeds need at least one word")
    docs = deduplicate_by_id(docs).selectExpr("CAST(doc_id AS LONG)", "text")
    matches = stage_and_clean_up(
        docs.sparkSession,
        lambda: _find_matches(docs, min_words, min(seed_words, min_words)),
    )
    repeats = merge_spans(matches, "source_id", "shift")
    return repeats.selectExpr(
        "doc_id", "start", "end", "source_id", "start - shift AS source_start"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, adding `n_words` (the original count) and `n_removed`.

    Each word is removed along with its trailing whitespace. Other whitespace, text without repeats and null text are
    unchanged. Other columns are preserved, except that existing `n_words` and `n_removed` columns are overwritten.
    Long text is searched in full, and empty input produces an empty result.
    """
    spans_to_remove = _collect_per_document(
        merge_spans(find_repeats(docs, min_words, seed_words)), "struct(start, end)"
    )
    docs_with_spans = (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans_to_remove, "doc_id", "left")
    )
    cleaned_text_expr = r"""
        IF(items IS NULL, row.text, regexp_extract(row.text, '^\\s*', 0) || concat_ws('', flatten(transform(
            array(regexp_extract_all(row.text, '\\S+\\s*', 0)),
            words -> zip_with(
                array_prepend(items.end, 0),
                array_append(items.start, size(words)),
                (first, stop) -> slice(words, first + 1, stop - first)))[0])))"""
    updated_row = (
        F.col("row")
        .withField("text", F.expr(cleaned_text_expr))
        .withField(
            "n_words", F.expr(r"bigint(coalesce(regexp_count(row.text, '\\S+'), 0))")
        )
        .withField(
            "n_removed",
            F.expr(
                "coalesce(aggregate(items, 0L, (n, cut) -> n + cut.end - cut.start), 0)"
            ),
        )
    )
    return docs_with_spans.select(updated_row.alias("row")).select("row.*")
