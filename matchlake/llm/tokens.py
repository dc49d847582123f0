"""Tokenize documents and split the token ids into chunks that fit one training sequence."""

import json
import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matchlake.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_indices,
    concat_ranges,
    release_memory,
    split_text_batches,
)
from matchlake.llm.tables import deduplicate_by_id
from matchlake.llm.words import CASE_PRESERVING, Words

TOKEN_DTYPE = np.dtype("<u4")

# Bytes of text per batch when encoding by word. Each distinct word is encoded once per batch.
PORTION_BYTES = 8 << 20

LETTERS = string.ascii_lowercase + "".join(
    letter for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()
)
WORD_WITH_PUNCTUATION_PATTERN = f"^[A-ZÀ-ÖØ-Þ{LETTERS}]+[[:punct:]]*$"

# Vectorized BPE merging takes one iteration per byte, so the rare longer words fall back to the tokenizer.
PLAIN_WORD_PATTERN = f"^[{LETTERS}]{{1,32}}$"

# Tokenizer encodings and gather indices are far larger than the token ids, so batch them to limit memory use.
TEXT_BATCH_SIZE = 2048
RUN_BATCH_SIZE = 1 << 16

# Sample text used to detect tokenizers that are incompatible with word-by-word encoding.
PROBE_TEXT = f"One  word,\nÉTÉ {LETTERS[:30]} {LETTERS[30:]}. It's 42! Yes?!"

TOKEN_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    ids, sizes = array("I"), array("q")
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        batch = texts.slice(start, TEXT_BATCH_SIZE).to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            sizes.append(len(encoding))
    return np.array(ids, TOKEN_DTYPE), np.array(sizes, np.int64)


def _take_runs(
    ids: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Treat `ids` as consecutive runs of the given `sizes`, and return the ids and sizes of the runs at `indices`."""
    offsets = sizes_to_offsets(sizes)
    index_batches = np.array_split(indices, len(indices) // RUN_BATCH_SIZE + 1)
    return (
        np.concatenate(
            [
                ids[concat_ranges(offsets[batch], sizes[batch])]
                for batch in index_batches
            ]
        ),
        sizes[indices],
    )


def _encode_by_word(texts: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once, then assemble each text's token ids from those of its words."""
    words = Words(texts, CASE_PRESERVING)
    (distinct_words, codes), bounds = words.encoded, words.bounds
    del words
    release_memory()
    ids, sizes = _take_runs(*encode(distinct_words), codes)
    return ids, np.diff(sizes_to_offsets(sizes)[bounds])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase Latin-letter words and insert a space before trailing punctuation. Other words are unchanged."""
    lowercased = pc.utf8_lower(words)
    letters = pc.ascii_rtrim(lowercased, string.punctuation)
    punctuation = pc.utf8_ltrim(lowercased, LETTERS)
    normalized = pc.binary_join_element_wise(letters, punctuation, " ")
    return pc.if_else(
        pc.match_substring_regex(words, WORD_WITH_PUNCTUATION_PATTERN),
        normalized,
        words,
    )


class WordEncoder:
    """Reproduces a case-insensitive, whitespace-dropping byte-level BPE tokenizer, encoding each distinct word once.

    Most words are plain: Latin letters with optional trailing punctuation. These are lowercased, split from their
    punctuation, and encoded with vectorized BPE merges. All other words fall back to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        if not (suffix := model.get("end_of_word_suffix")):
            raise ValueError(
                "A tokenizer that marks no ends of words cannot encode word by word"
            )
        vocabulary = model["vocab"]
        merges = model["merges"]
        self._tokenizer = tokenizer
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        self._inner, self._last = np.zeros((2, 256), np.int64)
        byte_symbols = "".join(
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(LETTERS)
        )
        for byte, symbol in zip(LETTERS.encode(), byte_symbols):
            self._inner[byte], self._last[byte] = (
                vocabulary[symbol],
                vocabulary[symbol + suffix],
            )
        probe = pa.array([PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], _encode(tokenizer, probe)[0]):
            raise ValueError("This tokenizer cannot encode word by word")

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of mergeable rows, and those rows with their lowest-rank pair merged (leftmost on ties)."""
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        # get_indexer returns -1 for unknown pairs, which ranks last once cast to unsigned.
        ranks = (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )
        positions = ranks.argmin(axis=1)
        best_ranks = ranks[np.arange(len(positions)), positions]
        can_merge = best_ranks < len(self._merged)
        symbols = symbols[can_merge]
        positions = positions[can_merge]
        merged = np.where(
            np.arange(pairs.shape[1]) < positions[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged[np.arange(len(positions)), positions] = self._merged[
            best_ranks[can_merge]
        ]
        return can_merge, merged

    def _encode_plain(self, plain_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to equal-length words as a matrix, longest first. Merged words join the next length down."""
        words = Words(plain_words, CASE_PRESERVING)
        starts = words.starts[:-1]
        lengths = np.diff(words.starts) - 1
        ids = self._inner[words.data]
        sizes = lengths.copy()
        ends = starts + lengths - 1
        ids[ends] = self._last[words.data[ends]]
        for length in range(lengths.max(initial=0), 1, -1):
            rows = np.flatnonzero(sizes == length)
            indices = starts[rows, None] + np.arange(length)
            can_merge, merged = self._merge_once(ids[indices])
            ids[indices[can_merge, :-1]], sizes[rows[can_merge]] = merged, length - 1
        return ids[concat_ranges(starts, sizes)].astype(TOKEN_DTYPE), sizes

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encodings = self._encode_plain(words.filter(is_plain)), _encode(
            self._tokenizer, words.filter(~is_plain)
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return _take_runs(*map(np.concatenate, zip(*encodings)), indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(
                _normalize_words(words), self._encode_distinct
            ),
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // max_tokens)
    doc_indices = sizes_to_run_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(sizes[doc_indices] - chunk_indices * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        chunk_indices * max_tokens,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    separator_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `separator_id`, and split the result into chunks of at most `max_tokens` tokens.

    Each output row has the `doc_id`, the zero-based chunk index (`piece`), its token offset in the document (`start`),
    its `length`, and its `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the
    separator. Null and duplicate document ids are handled by `deduplicate_by_id`, and other columns are ignored.

    `tokenizer_file` uses the JSON format of the `tokenizers` library, and the tokenizer is shipped with the job. Set
    `by_word` for a tokenizer compatible with `WordEncoder` to get the same ids at a fraction of the cost.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = WordEncoder(tokenizer).encode if by_word else partial(_encode, tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in split_text_batches(batches, PORTION_BYTES if by_word else None):
            ids, sizes = encode(batch["text"].fill_null(""))
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(sizes), separator_id),
                sizes + 1,
                max_tokens,
            )

    return (
        deduplicate_by_id(docs)
        .selectExpr("CAST(doc_id AS LONG)", "text")
        .mapInArrow(tokenize, TOKEN_CHUNK_SCHEMA)
    )
