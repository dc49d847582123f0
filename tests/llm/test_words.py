import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.batches import slice_by_size, rebatch_by_key
from matchlake.llm.words import ALPHANUMERIC, CASE_PRESERVING, Words

TEXTS = st.lists(
    st.none() | st.text("aB9 \t\n\x0b\x1c\x00.É 😀"), min_size=1, max_size=6
)


def split(texts, normalization):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], normalization)
    vocabulary, token_ids = words.encoded
    tokens = vocabulary.take(token_ids).to_pylist()
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    assert split(texts, CASE_PRESERVING) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    lowercased = [(text or "").replace("B", "b") for text in texts]
    assert split(texts, ALPHANUMERIC) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 15)))
def test_slices_cover_input_within_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes and all(
        sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks
    )


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
        [5],
    ]
