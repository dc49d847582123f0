"""Count terms by fixed-width hash digest, to avoid shuffling term strings until they are needed.

Each task writes partial counts for its own texts without a shuffle. Later aggregations are keyed by digest. Only
digests that may meet the frequency threshold are shuffled, once, with their minimum and maximum term. If those two
differ, the digest has a hash collision, and each colliding term is assigned a `variant` number. Counts are therefore
exact for any digest width.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.batches import split_text_batches
from matchlake.llm.words import ALPHABETIC, Words
from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import stage

DIGEST_BITS = 64
TERM_KEY = ["language", "digest", "variant"]
COUNT_BUFFER_BYTES = 6 << 20

# Maximum number of 64-bit rows in the bitmap filter, regardless of vocabulary size.
FILTER_ROWS = 1 << 16


@dataclass(frozen=True)
class TermCounts:
    """Counts of the retained terms, keyed by `language`, `digest` and `variant`.

    `vocabulary` holds each `term` and its `total` occurrences. `counts` holds its `count` per `member`.
    """

    vocabulary: DataFrame
    counts: DataFrame


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per language and term in the batch, with its document frequency and per-member counts (`uses`)."""
    batch = batch.sort_by([("language", "ascending"), ("member", "ascending")])
    words = Words(batch["text"], ALPHABETIC)
    num_docs = len(batch)
    (terms, codes), languages, members = (
        words.encoded,
        batch["language"].to_numpy(),
        batch["member"].to_numpy(),
    )
    is_new_language = np.diff(languages, prepend=-1) != 0
    is_new_member = is_new_language | (np.diff(members, prepend=-1) != 0)
    # Sorting by term and document groups each term's occurrences into nested runs: by document, member and language.
    occurrences = np.sort(codes.astype(np.int64) * num_docs + words.owners())
    doc_starts = _run_starts(occurrences)
    term_indices, doc_indices = np.divmod(occurrences[doc_starts], num_docs)
    member_starts = _run_starts(
        term_indices * num_docs + is_new_member.cumsum()[doc_indices]
    )
    language_starts = _run_starts(
        (term_indices * num_docs + is_new_language.cumsum()[doc_indices])[member_starts]
    )
    counts = np.diff(doc_starts[member_starts], append=len(occurrences))
    member_counts = pa.StructArray.from_arrays(
        [members[doc_indices[member_starts]], counts], ["member", "count"]
    )
    return pa.record_batch(
        {
            "language": languages[doc_indices[member_starts[language_starts]]],
            "term": terms.take(term_indices[member_starts[language_starts]]),
            "docs": np.diff(member_starts[language_starts], append=len(doc_starts)),
            "total": np.diff(
                doc_starts[member_starts[language_starts]], append=len(occurrences)
            ),
            "uses": pa.ListArray.from_arrays(
                np.append(language_starts, len(member_starts)), member_counts
            ),
        }
    )


def _partial_term_counts(docs: DataFrame, digest_bits: int) -> DataFrame:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_count_batch_terms, split_text_batches(batches, COUNT_BUFFER_BYTES))

    schema = "language long, term string, docs long, total long, uses array<struct<member:int,count:long>>"
    partial_counts = stage(
        docs.select("language", "member", "text").mapInArrow(
            count_partition_terms, schema
        )
    )
    return partial_counts.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("language", "term"), 64 - digest_bits)
    )


def _filter_frequent_digests(partial_counts: DataFrame, min_docs: int) -> DataFrame:
    """Keep rows whose digest occurs in at least `min_docs` documents, plus the bitmap filter's false positives."""
    bitmap_row = F.expr(f"shiftright(digest, 6) & {FILTER_ROWS - 1} AS row")
    bit_mask = F.expr("shiftleft(1L, int(digest & 63))")
    frequent_digests = (
        partial_counts.groupBy("digest")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_docs)
    )
    bitmap = stage(
        frequent_digests.groupBy(bitmap_row).agg(F.bit_or(bit_mask).alias("bits"))
    )
    return (
        partial_counts.select("*", bitmap_row)
        .join(F.broadcast(bitmap), "row")
        .filter(F.col("bits").bitwiseAND(bit_mask) != 0)
    )


def count_terms(
    docs: DataFrame, min_docs: int, digest_bits: int = DIGEST_BITS
) -> TermCounts:
    """Count the terms that occur in at least `min_docs` documents of their language.

    `docs` must have `text`, a numeric `language` id, and a numeric `member` id for a subgroup of that language.
    """
    if not 1 <= digest_bits <= 64:
        raise ValueError("A digest has from 1 to 64 bits")
    partial_counts = _filter_frequent_digests(
        _partial_term_counts(docs, digest_bits), min_docs
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("docs", "total")]
    is_frequent = F.col("docs") >= min_docs
    collision_aggs = F.min("term").alias("term"), (
        F.min("term") != F.max("term")
    ).alias("collides")
    digests = stage(
        partial_counts.groupBy("digest", "language")
        .agg(*sum_aggs, *collision_aggs)
        .filter(is_frequent)
    )
    vocabulary = (
        digests.filter("NOT collides").drop("collides").withColumn("variant", F.lit(0))
    )
    collisions = digests.filter("collides").select("language", "digest")
    if collisions.isEmpty():
        partial_counts = partial_counts.withColumn("variant", F.lit(0))
    else:
        colliding_counts = partial_counts.join(
            broadcast_if_small(collisions), collisions.columns
        )
        variant = F.row_number().over(
            Window.partitionBy(collisions.columns).orderBy("term")
        )
        variants = stage(
            colliding_counts.groupBy(*collisions.columns, "term")
            .agg(*sum_aggs)
            .withColumn("variant", variant)
        )
        vocabulary = vocabulary.unionByName(variants.filter(is_frequent))
        variant_lookup = broadcast_if_small(
            variants.select("language", "term", "variant")
        )
        partial_counts = partial_counts.join(
            variant_lookup, ["language", "term"], "left"
        ).fillna({"variant": 0})
    member_counts = (
        partial_counts.select(*TERM_KEY, F.inline("uses"))
        .groupBy(*TERM_KEY, "member")
        .agg(F.sum("count").alias("count"))
    )
    counts = member_counts.join(
        vocabulary.select(*TERM_KEY, "total").hint("merge"), TERM_KEY
    )
    return TermCounts(vocabulary.select(*TERM_KEY, "term", "total"), stage(counts))
