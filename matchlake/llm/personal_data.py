"""Detect PII with regex patterns and a character-level tagger that generalises beyond them.

Spark extracts snippets from labelled texts and draws a bounded sample to train the tagger. At inference, tasks run
the tagger over the full length of every text in overlapping windows. Each window is decoded independently, and the
candidate spans from all windows are then reconciled per text. Document text is never shuffled.
"""

import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_indices,
    make_text_udf,
    concat_ranges,
    split_text_batches,
)
from matchlake.llm.char_tagger import PADDING, Tagger, encode_texts, train_tagger
from matchlake.llm.personal_patterns import (
    PII_KINDS,
    Span,
    generate_non_pii_number,
    is_plausible,
    find_pattern_spans,
    generate_format_variant,
)
from matchlake.scratch import scratch_scope, stage

SNIPPET_CHARS = 96
SNIPPETS_PER_STRATUM = 500
TRAINING_STEPS = 600

# Sampling is stratified evenly across each PII kind, these hard negatives, and random positions.
HARD_NEGATIVE_MARKERS = {
    "digits": tuple("0123456789"),
    "marks": (*"#$%&(*+/:=@[_", ".."),
}
STRATA = (*PII_KINDS, *HARD_NEGATIVE_MARKERS, "plain")
UNKNOWN_TAG = 255

# Each window predicts spans for its core, with an overlapping margin on both sides for context.
CORE_CHARS = 256
MARGIN_CHARS = 32
# Sized so that the states for one batch of windows fit in the CPU cache.
WINDOW_BATCH_SIZE = 1024

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}


class CandidateSpan(NamedTuple):
    """A span decoded from one window. `evidence` is the sum of its per-character emission scores."""

    kind: str
    start: int
    end: int
    evidence: float


def with_pattern_labels(docs: DataFrame) -> DataFrame:
    """Add a `spans` column of pattern matches in `text`, for use as weak labels on an unannotated corpus."""
    arrow_type = pa.list_(pa.struct(SPAN_FIELDS))
    sql_type = "array<struct<kind:string,start:int,end:int>>"
    return docs.withColumn(
        "spans",
        make_text_udf(
            lambda texts: pa.array(find_pattern_spans(texts), arrow_type), sql_type
        )("text"),
    )


def _extract_snippets(text: str, spans: list[Span]) -> Iterator[tuple[str, str, bytes]]:
    """Yield (stratum, text, tags) snippets around each span, each type of hard negative, and one random position."""
    margin = SNIPPET_CHARS
    rng = random.Random(zlib.crc32(text.encode()))
    padded = text.center(len(text) + 2 * margin, chr(PADDING))
    tags = np.zeros(len(text) + 2 * margin, np.uint8)
    for kind, start, end in sorted(spans, key=lambda span: span.kind in PII_KINDS):
        tags[margin + start : margin + end] = (
            PII_KINDS.index(kind) + 1 if kind in PII_KINDS else UNKNOWN_TAG
        )
    centres = [
        (kind, (start + end) // 2) for kind, start, end in spans if kind in PII_KINDS
    ]
    centres.append(("plain", rng.randrange(len(text))))
    for stratum, markers in HARD_NEGATIVE_MARKERS.items():
        if positions := [
            pos
            for pos in map(text.find, markers)
            if pos >= 0 and not tags[margin + pos]
        ]:
            centres.append((stratum, rng.choice(positions)))
    for stratum, centre in centres:
        offset = (
            margin + centre - rng.randint(SNIPPET_CHARS // 4, 3 * SNIPPET_CHARS // 4)
        )
        if UNKNOWN_TAG not in (
            snippet_tags := tags[offset : offset + SNIPPET_CHARS].tobytes()
        ):
            yield stratum, padded[offset : offset + SNIPPET_CHARS], snippet_tags


def _sample_snippets(
    labelled_docs: DataFrame, per_stratum: int
) -> list[tuple[str, bytes]]:
    """Collect the distinct snippets with the lowest hashes per stratum, so row order and duplicates have no effect."""

    def extract_snippet_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            if records := [
                snippet
                for text, spans in rows
                if text
                for snippet in _extract_snippets(text, _filter_valid_spans(text, spans))
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*records))), ["stratum", "text", "tags"]
                )

    with scratch_scope():
        snippets = labelled_docs.select("text", "spans").mapInArrow(
            extract_snippet_batches, "stratum string, text string, tags binary"
        )
        snippets, sort_keys = stage(snippets.distinct()), (
            F.xxhash64("text", "tags"),
            "text",
            "tags",
        )
        samples = (
            snippets.filter(F.col("stratum") == name)
            .orderBy(*sort_keys)
            .limit(per_stratum)
            for name in STRATA
        )
        rows = reduce(lambda acc, df: acc.union(df), samples).collect()
    return sorted((row.text, bytes(row.tags)) for row in rows)


def _filter_valid_spans(text: str, spans: list[dict | None] | None) -> list[Span]:
    parsed_spans = (
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    )
    return [
        span
        for span in parsed_spans
        if None not in span[1:] and 0 <= span.start < span.end <= len(text)
    ]


def _augment_snippet(
    text: str, tags: bytes, rng: random.Random
) -> Iterator[tuple[str, bytes]]:
    """Yield the snippet, plus copies that swap its first complete span for a format variant and a non-PII number."""
    yield text, tags
    if match := re.search(rb"(?<=\0)([^\0])\1*(?=\0)", tags):
        (start, end), tag = match.span(), match[1]
        variant = generate_format_variant(PII_KINDS[tag[0] - 1], text[start:end], rng)
        for value, value_tag in ((variant, tag), (generate_non_pii_number(rng), b"\0")):
            augmented_text = (text[:start] + value + text[end:]).ljust(
                SNIPPET_CHARS, chr(PADDING)
            )
            augmented_tags = (tags[:start] + value_tag * len(value) + tags[end:]).ljust(
                SNIPPET_CHARS, b"\0"
            )
            yield augmented_text[:SNIPPET_CHARS], augmented_tags[:SNIPPET_CHARS]


def fit_tagger(
    labelled_docs: DataFrame,
    snippets_per_stratum: int = SNIPPETS_PER_STRATUM,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger | None:
    """Train a tagger on `text` and `spans`, an array of `kind`, `start` and exclusive `end` in code points.

    Samples at most `snippets_per_stratum` snippets from each of seven strata. Text outside the spans is treated as
    non-PII, and snippets that include text of a null or unknown kind are skipped. Null texts, null spans and
    out-of-bounds spans are ignored, and duplicate rows count once. Returns None if the sample contains no spans.
    """
    sample = _sample_snippets(labelled_docs, snippets_per_stratum)
    rng = random.Random(seed)
    examples = [
        example for snippet in sample for example in _augment_snippet(*snippet, rng)
    ]
    tags = np.frombuffer(
        b"".join(example_tags for _, example_tags in examples), np.uint8
    )
    if not tags.any():
        return None
    symbols, _ = encode_texts(pa.array([text for text, _ in examples]))
    return train_tagger(
        symbols.reshape(-1, SNIPPET_CHARS).T,
        tags.reshape(-1, SNIPPET_CHARS).T,
        len(PII_KINDS) + 1,
        steps,
        seed,
    )


def predict_candidate_spans(
    texts: pa.Array, tagger: Tagger
) -> dict[int, list[CandidateSpan]]:
    """Return the spans on each window's best path that overlap that window's core, keyed by text index."""
    symbols, lengths = encode_texts(texts)
    window_counts = -(-lengths // CORE_CHARS)
    width = CORE_CHARS + 2 * MARGIN_CHARS
    # Pad each text separately so that no window crosses into another text.
    text_offsets = sizes_to_offsets(window_counts * CORE_CHARS + 2 * MARGIN_CHARS)
    padded = np.full(text_offsets[-1] + width, PADDING, np.uint8)
    padded[concat_ranges(text_offsets[:-1] + MARGIN_CHARS, lengths)] = symbols
    text_indices = sizes_to_run_indices(window_counts)
    core_starts = CORE_CHARS * concat_ranges(0, window_counts)
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    candidates = defaultdict(list)
    for batch_start in range(0, len(text_indices), WINDOW_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
        emissions = tagger.emissions(
            windows[
                text_offsets[text_indices[batch_slice]] + core_starts[batch_slice]
            ].T
        )
        tags = tagger.decode(emissions)
        for window_idx in np.flatnonzero(tags.any(axis=0)).tolist():
            text_idx = int(text_indices[batch_start + window_idx])
            shift = int(core_starts[batch_start + window_idx]) - MARGIN_CHARS
            for run in re.finditer(rb"([^\0])\1*", tags[:, window_idx].tobytes()):
                tag = run[1][0]
                start = max(run.start() + shift, 0)
                end = min(run.end() + shift, int(lengths[text_idx]))
                if (
                    start < end
                    and run.end() > MARGIN_CHARS
                    and run.start() < MARGIN_CHARS + CORE_CHARS
                ):
                    evidence = float(
                        emissions[run.start() : run.end(), tag, window_idx].sum()
                    )
                    candidates[text_idx].append(
                        CandidateSpan(PII_KINDS[tag - 1], start, end, evidence)
                    )
    return candidates


def reconcile_spans(
    candidates: list[CandidateSpan], fixed_spans: list[Span]
) -> list[Span]:
    """Select the spans to add to a text's `fixed_spans` from the candidates of all its windows.

    Overlapping candidates of the same kind are merged, so a span may be longer than a window. Spans that overlap a
    fixed span are dropped. Weighted interval scheduling then selects the disjoint set with the most evidence.
    """
    merged = []
    for candidate in sorted(candidates):
        if (
            merged
            and (last := merged[-1]).kind == candidate.kind
            and candidate.start < last.end
        ):
            merged[-1] = last._replace(
                end=max(last.end, candidate.end),
                evidence=max(last.evidence, candidate.evidence),
            )
        else:
            merged.append(candidate)
    fixed_intervals = sorted((span.start, span.end) for span in fixed_spans)
    max_ends = [0, *accumulate((end for _, end in fixed_intervals), max)]
    merged.sort(key=lambda span: span.end)
    eligible = [
        span
        for span in merged
        if max_ends[bisect_left(fixed_intervals, (span.end,))] <= span.start
    ]
    ends = [span.end for span in eligible]
    best_scores = [0.0]
    for candidate in eligible:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, candidate.start)]
                + max(candidate.evidence, 1.0),
            )
        )
    selected, remaining = [], len(eligible)
    while remaining:
        if best_scores[remaining] == best_scores[remaining - 1]:
            remaining -= 1
        else:
            selected.append(Span(*eligible[remaining - 1][:3]))
            remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _detect_spans(
    texts: pa.Array, tagger: Tagger | None
) -> Iterator[list[tuple[str, int, int, bool]]]:
    candidates = predict_candidate_spans(texts, tagger) if tagger else {}
    for text_idx, matches in enumerate(find_pattern_spans(texts)):
        validated = [span for span in matches if span.kind]
        spans = [(*span, True) for span in validated]
        if text_idx in candidates:
            text = texts[text_idx].as_py()
            spans += [
                (*span, False)
                for span in reconcile_spans(candidates[text_idx], validated)
                if is_plausible(span, text)
            ]
        yield sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `by_pattern` flag of each PII span in `text`.

    Spans are sorted by start, then kind. All validated pattern matches are kept, even where different kinds overlap;
    the tagger only adds plausible, non-overlapping spans. Every row is kept and processed on its `text` alone, and an
    existing `spans` column is overwritten. Null or empty texts have no spans, and long texts are not truncated.
    """
    arrow_type = pa.list_(pa.struct(SPAN_FIELDS | {"by_pattern": pa.bool_()}))
    sql_type = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
    detect_udf = make_text_udf(
        lambda texts: pa.array(_detect_spans(texts, tagger), arrow_type), sql_type
    )
    return docs.withColumn("spans", detect_udf("text"))


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, such as "[email]". Null texts stay null."""

    def mask_text(text: str | None, spans: list[tuple]) -> str | None:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if spans else text

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), _detect_spans(texts, tagger)), pa.string()
        )

    return docs.withColumn("text", make_text_udf(mask_batch, "string")("text"))
