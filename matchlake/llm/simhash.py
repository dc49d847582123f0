"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import sizes_to_run_indices, make_text_udf, concat_ranges
from matchlake.llm.components import connected_components
from matchlake.llm.pigeonhole import find_hamming_edges
from matchlake.llm.tables import deduplicate_by_id
from matchlake.llm.words import LOWER_CASE, Words
from matchlake.operators.partitioning import broadcast_if_small, join_group_summaries
from matchlake.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's built-in `xxhash64`.
SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices = sizes_to_run_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Text shorter than a shingle forms a single shingle.
    Null text and text with no words have fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    partition_count: int | None = None,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest ID in its connected component.

    Fingerprints within `max_distance` are connected, and all documents with the same fingerprint share one node.
    Texts with no words have fingerprint 0 and are linked like any others. Null and duplicate IDs are handled by
    `deduplicate_by_id`. Other columns are ignored, long text is not truncated, and empty input produces an empty result.
    """
    fingerprints = stage(
        deduplicate_by_id(docs).select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    min_doc_id = F.min("doc_id").cast("long")
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            min_doc_id.alias("node"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_hamming_edges(nodes, max_distance, partition_count)
    )
    groups = nodes.join(broadcast_if_small(roots), "node", "left")
    groups = stage(
        groups.selectExpr(
            "fingerprint", "copies", "coalesce(parent, node) AS component_id"
        )
    )
    return join_group_summaries(fingerprints, groups, "fingerprint", "copies").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each group from `group_near_duplicates`, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = stage(groups.filter("doc_id != component_id").select("doc_id"))
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
