"""Split a batch of texts into words using vectorized operations on their UTF-8 bytes."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchlake.llm.batches import sizes_to_run_indices

SPACE = ord(" ")
ASCII = "".join(map(chr, range(128)))

# Odd 64-bit constant derived from the golden ratio, commonly used in multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: set[str], lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower else table


CASE_PRESERVING = _build_translation_table(set(string.whitespace), lower=False)
LOWER_CASE = _build_translation_table(set(string.whitespace), lower=True)
ALPHANUMERIC = _build_translation_table(
    set(ASCII) - set(string.ascii_letters + string.digits), lower=True
)
ALPHABETIC = _build_translation_table(
    set(ASCII) - set(string.ascii_letters), lower=True
)


class Words:
    """The words in a batch of texts, indexed consecutively across texts. A null text has no words.

    `data` holds every word followed by one space. Word `i` starts at byte offset `starts[i]`, and text `t` spans
    words `bounds[t]` to `bounds[t + 1]` (exclusive). Non-ASCII characters are never treated as separators.
    """

    def __init__(self, texts: pa.Array, spelling: bytes):
        empty = pa.scalar("", pa.large_string())
        space = pa.scalar(" ", pa.large_string())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(""), empty, space
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        text_bytes = np.frombuffer(
            padded.buffers()[2].to_pybytes().translate(spelling), np.uint8
        )[: offsets[-1]]
        in_word = text_bytes != SPACE
        prev_in_word = np.roll(in_word, 1)
        self.data = text_bytes[in_word | prev_in_word]
        self.starts = np.concatenate(([0], np.flatnonzero(self.data == SPACE) + 1))
        self.bounds = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_run_indices(self.counts)

    @cached_property
    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding: the distinct words, and each word's index into them."""
        offsets = self.starts - np.arange(len(self.starts))
        word_bytes = self.data[self.data != SPACE]
        words = pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words for each half-open range of word indices."""
        data = self.data.tobytes()
        return (
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(),
                (self.starts[end_indices] - 1).tolist(),
            )
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct_words, codes = self.encoded
        word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[codes]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes of n-grams that extend past the end of a text are invalid."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes[:-offset] += self.hashes[offset:]
        return ngram_hashes
