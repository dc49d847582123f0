"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase count times
the logarithm of the reference length estimates the text's cross-entropy under that language. A suffix automaton of
the reference finds the longest matches with one transition per byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_indices,
    make_text_udf,
    concat_ranges,
    share,
    split_text_batches,
)
from matchlake.llm.words import ALPHABETIC, Words

UNDETERMINED = "und"
REFERENCE_BYTES = 128 << 10

# Total reference text budget, split evenly across languages. The automata use about 20 times this much memory.
MODEL_BYTES = 8 << 20

# Texts are split into chunks of this size for vectorized parsing.
CHUNK_BYTES = 512
# Parses from different offsets converge quickly, so this much warm-up almost always gives a chunk's true start state.
WARMUP_BYTES = 64


@dataclass(frozen=True)
class Automaton:
    """The suffix automaton of one language's reference text, stored as an edge list. State 0 is the initial state."""

    language: str
    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    def parser(self) -> tuple[bytes, np.ndarray, int]:
        """Return a byte-to-column translation table, a flat transition table and the initial entry.

        Each entry is twice the offset of the next state's row, plus 1 if the transition starts a new phrase. The last
        row is a failure state with no edges, reached on any byte that is absent from the reference.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 1
        failure_state = int(self.targets.max()) + 1
        columns = np.full(256, width - 1, np.uint8)
        columns[alphabet] = np.arange(width - 1)
        restart = np.full(width, failure_state, np.int32)
        restart[columns[self.symbols[self.sources == 0]]] = self.targets[
            self.sources == 0
        ]
        table = np.tile(restart * (2 * width) + 1, failure_state + 1)
        table[self.sources * width + columns[self.symbols]] = self.targets * (2 * width)
        return columns.tobytes(), table, 2 * width * failure_state


def build_suffix_automaton(language: str, reference: bytes) -> Automaton:
    """Build the minimal automaton whose paths are exactly the substrings of `reference` (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    sources = sizes_to_run_indices(np.fromiter(map(len, edges), int)).astype(np.int32)
    symbols = np.fromiter(
        (symbol for out_edges in edges for symbol in out_edges), np.uint8
    )
    targets = np.fromiter(
        (target for out_edges in edges for target in out_edges.values()), np.int32
    )
    return Automaton(language, len(reference), sources, symbols, targets)


class TextChunks:
    """Chunks of lowercased text, with each run of non-letter ASCII characters collapsed to a single space."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), ALPHABETIC)
        offsets = words.starts[words.bounds]
        counts = -(-np.diff(offsets) // CHUNK_BYTES)
        self.data = words.data
        self.owners = sizes_to_run_indices(counts)
        self.starts = offsets[self.owners] + CHUNK_BYTES * concat_ranges(0, counts)
        self.sizes = np.minimum(offsets[self.owners + 1] - self.starts, CHUNK_BYTES)


class ByteLanes:
    """Byte ranges (lanes) interleaved by position so an automaton can process them in one vectorized pass."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._order = np.argsort(-sizes, kind="stable")
        # Lanes are sorted longest first, so the active lanes at each step form a prefix.
        self._active = np.searchsorted(
            -sizes[self._order], -np.arange(sizes.max(initial=0))
        )
        starts = starts[self._order]
        self._by_step = b"".join(
            data[starts[:num_lanes] + step].tobytes()
            for step, num_lanes in enumerate(self._active)
        )

    def walk(
        self, columns: bytes, table: np.ndarray, start_entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the automaton and return each lane's final table entry and the number of phrases started in it."""
        symbols = np.frombuffer(self._by_step.translate(columns), np.uint8)
        entries = start_entries[self._order]
        phrase_counts = np.zeros(len(self._order), np.int32)
        for offset, num_lanes in zip(
            sizes_to_offsets(self._active).tolist(), self._active.tolist()
        ):
            entries[:num_lanes] = table.take(
                (entries[:num_lanes] >> 1) + symbols[offset : offset + num_lanes]
            )
            phrase_counts[:num_lanes] += entries[:num_lanes] & 1
        inverse_order = np.argsort(self._order)
        return entries[inverse_order], phrase_counts[inverse_order]


def count_phrases(texts: pa.Array, automata: list[Automaton]) -> np.ndarray:
    """Return the number of longest-match phrases in each full text, indexed by language and text.

    Each chunk is parsed speculatively from the state reached by a short warm-up. If the previous chunk ends in a
    different state, the chunk is reparsed from that state, so the counts exactly match a sequential parse.
    """
    chunks = TextChunks(texts)
    is_continuation = np.diff(chunks.owners, prepend=-1) == 0
    warmup_lanes = ByteLanes(
        chunks.data, chunks.starts - WARMUP_BYTES, WARMUP_BYTES * is_continuation
    )
    lanes = ByteLanes(chunks.data, chunks.starts, chunks.sizes)

    # Transition tables are large, so use a function scope to free each one before building the next.
    def count_for_language(automaton: Automaton) -> np.ndarray:
        columns, table, initial_entry = automaton.parser()
        start_entries, _ = warmup_lanes.walk(
            columns, table, np.full(len(is_continuation), initial_entry, np.int32)
        )
        (end_entries, phrase_counts), transitions = lanes.walk(
            columns, table, start_entries
        ), memoryview(table)
        for index in np.flatnonzero(
            is_continuation & (start_entries != np.roll(end_entries, 1))
        ).tolist():
            while (
                index < len(is_continuation)
                and is_continuation[index]
                and start_entries[index] != end_entries[index - 1]
            ):
                start_entries[index] = entry = int(end_entries[index - 1])
                num_phrases = 0
                for symbol in (
                    chunks.data[chunks.starts[index] :][: chunks.sizes[index]]
                    .tobytes()
                    .translate(columns)
                ):
                    entry = transitions[(entry >> 1) + symbol]
                    num_phrases += entry & 1
                end_entries[index], phrase_counts[index], index = (
                    entry,
                    num_phrases,
                    index + 1,
                )
        return np.bincount(chunks.owners, phrase_counts, len(texts))

    return np.array([count_for_language(automaton) for automaton in automata])


def _sample_by_hash(chunks: set[bytes], target_bytes: int) -> list[bytes]:
    """Take the lowest-hash chunks until `target_bytes` is reached. Input order and duplicates have no effect."""
    sorted_chunks = sorted(chunks, key=xxhash.xxh3_128_digest)
    return sorted_chunks[
        : np.searchsorted(
            sizes_to_offsets(np.fromiter(map(len, sorted_chunks), int)), target_bytes
        )
    ]


def _sample_chunks(labelled_df: DataFrame, target_bytes: int) -> DataFrame:
    """Sample chunks per language within each partition and return them as rows of `lang` and `piece`."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = {}
        for batch in split_text_batches(batches):
            chunks = TextChunks(batch["text"])
            languages = batch["lang"].to_pylist()
            data = chunks.data.tobytes()
            for row_index, start, size in zip(
                chunks.owners.tolist(), chunks.starts.tolist(), chunks.sizes.tolist()
            ):
                samples.setdefault(languages[row_index], set()).add(
                    data[start : start + size]
                )
            samples = {
                language: set(_sample_by_hash(sample, target_bytes))
                for language, sample in samples.items()
            }
        for language, sample in samples.items():
            yield pa.record_batch(
                {"lang": [language] * len(sample), "piece": list(sample)}
            )

    return labelled_df.mapInArrow(sample_partition, "lang string, piece binary")


def fit_languages(
    labelled_df: DataFrame, reference_bytes: int = REFERENCE_BYTES
) -> list[Automaton]:
    """Build one automaton per `lang` from a sample of about `reference_bytes` of its `text`.

    The sample is drawn uniformly from the deduplicated labelled text. Rows with a null language or no letters are
    ignored. Languages are ordered by descending row count, then by name. Any number of languages is supported: if
    the combined samples would exceed MODEL_BYTES, that budget is split evenly between them.
    """
    labelled_df = labelled_df.selectExpr("CAST(lang AS STRING)", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    languages = [
        row.lang
        for row in labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .collect()
    ]
    reference_bytes = min(
        reference_bytes, math.ceil(MODEL_BYTES / max(len(languages), 1))
    )

    def merge_samples(group: pa.Table) -> pa.Table:
        chunks = _sample_by_hash(set(group["piece"].to_pylist()), reference_bytes)
        return pa.table({"lang": group["lang"][: len(chunks)], "piece": chunks})

    def fit_automaton(group: pa.Table) -> pa.Table:
        automaton = build_suffix_automaton(
            group["lang"][0].as_py(),
            b"".join(merge_samples(group)["piece"].to_pylist()),
        )
        edges = {
            name: [getattr(automaton, name).tobytes()]
            for name in ("sources", "symbols", "targets")
        }
        return pa.table(
            {"lang": [automaton.language], "length": [automaton.length], **edges}
        )

    # Merge the per-partition samples in two stages to limit each group to about sqrt(partition count) samples.
    fan_in = math.isqrt(labelled_df.rdd.getNumPartitions()) + 1
    samples_df = _sample_chunks(labelled_df, reference_bytes).withColumn(
        "share", F.pmod(F.xxhash64("piece"), F.lit(fan_in))
    )
    merged_df = samples_df.groupBy("lang", "share").applyInArrow(
        merge_samples, "lang string, piece binary"
    )
    schema = "lang string, length long, sources binary, symbols binary, targets binary"
    automata = [
        Automaton(
            language, length, *map(np.frombuffer, edges, (np.int32, np.uint8, np.int32))
        )
        for language, length, *edges in merged_df.groupBy("lang")
        .applyInArrow(fit_automaton, schema)
        .collect()
    ]
    return sorted(automata, key=lambda automaton: languages.index(automaton.language))


def _predict_languages(texts: pa.Array, automata: list[Automaton]) -> pa.Array:
    labels = pa.array([*(automaton.language for automaton in automata), UNDETERMINED])
    label_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    if automata:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        weights = np.log([automaton.length + 1 for automaton in automata])
        costs = (count_phrases(texts, automata) * (weights / weights.max())[:, None])[
            :, has_letter
        ]
        label_indices[has_letter] = costs.argmin(axis=0)
        scores[has_letter] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), scores], ["lang_pred", "score"]
    )


def _prediction_column(docs_df: DataFrame, automata: list[Automaton]) -> Column:
    model = share(docs_df.sparkSession, automata)
    return make_text_udf(
        lambda texts: _predict_languages(texts, model.value),
        "lang_pred string, score double",
    )("text")


def identify_languages(docs_df: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Add `lang_pred`, the language with the lowest normalized phrase count for the full `text`, and its `score`.

    The score is the predicted language's softmax probability over the negated normalized counts. Ties go to the
    earlier automaton. The result is "und" with score 0 if the text is null or has no letters, or the model is empty.
    All rows are kept and scored independently. Existing `lang_pred` and `score` columns are overwritten.
    """
    prediction = _prediction_column(docs_df, automata)
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs_df: DataFrame, automata: list[Automaton], min_score: float = 0.0
) -> DataFrame:
    """Keep rows that `identify_languages` assigns a language and at least `min_score`, without adding columns."""
    prediction = _prediction_column(docs_df, automata)
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
