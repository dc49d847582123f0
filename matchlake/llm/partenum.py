"""Find all word pairs at edit distance 1 using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's letter multiset is encoded as a bit vector with one dimension per (letter, occurrence number). A substitution
changes two dimensions and an insertion changes one. The dimensions are partitioned into groups and each group into
parts, and a signature is generated for every combination of parts that the allowed differences could leave unchanged.
Similar words therefore always share a signature. An equi-join finds the candidate pairs, which are then verified.

Anagrams have the same multiset, so buckets grow with the vocabulary. They can be split without losing matches: an edit
affects only one half of a word, so the unchanged half can be added to the join key. Oversized buckets are split
repeatedly until they are small enough or their words all differ at one position, which bounds them by alphabet size.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import stage_and_clean_up
from matchlake.operators.partitioning import (
    join_group_summaries,
    repartition_small_scan,
)
from matchlake.scratch import stage

VECTOR_BITS = 64
MAX_DISTANCE = 2

GROUPS = 1
PARTS_PER_GROUP = 4
MAX_BUCKET_ROWS = 256


def letter_vector(word: Column) -> Column:
    """Hash a word's letter multiset into 64 bits by XOR folding, which never increases Hamming distance."""

    def add_letter(vector: Column, letter: Column) -> Column:
        def add_occurrence(acc: Column, occurrence: Column) -> Column:
            return acc.bitwiseXOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.hash(letter, occurrence)
                )
            )

        count = F.length(word) - F.length(F.replace(word, letter))
        return F.aggregate(F.sequence(F.lit(1), count), vector, add_occurrence)

    letters = F.array_remove(F.array_distinct(F.split(word, "")), "")
    return F.aggregate(letters, F.lit(0).cast("long"), add_letter)


def signature_masks(groups: int, parts_per_group: int) -> list[int]:
    """Return bitmasks such that any two vectors within MAX_DISTANCE match under at least one.

    By the pigeonhole principle, some group has at most MAX_DISTANCE // groups differing bits, which affect at most
    that many of its parts.
    """
    num_parts = groups * parts_per_group
    parts_per_mask = parts_per_group - MAX_DISTANCE // groups
    if parts_per_mask < 1 or num_parts > VECTOR_BITS:
        raise ValueError(
            f"{groups} groups of {parts_per_group} parts give no signatures"
        )
    parts = [
        sum(1 << bit for bit in range(first_bit, VECTOR_BITS, num_parts))
        for first_bit in range(num_parts)
    ]
    return [
        sum(subset)
        for group in range(groups)
        for subset in combinations(parts[group::groups], parts_per_mask)
    ]


def insertion_masks(masks: list[int]) -> list[int]:
    """Select a small subset of `masks` such that any two vectors at Hamming distance 1 match under at least one."""
    selected, common_bits = [], (1 << VECTOR_BITS) - 1
    while common_bits:
        selected.append(min(masks, key=lambda mask: (mask & common_bits).bit_count()))
        common_bits &= selected[-1]
    return selected


def _generate_signatures(vectors_df: DataFrame, masks: list[int]) -> DataFrame:
    """Generate each word's join keys for its own length (`extra` = 0) and for one letter shorter (`extra` = 1).

    `low` and `high` bound the possible edit position in the shorter word and initially span all of it.
    """
    mask_specs = [(mask, 0) for mask in masks] + [
        (mask, 1) for mask in insertion_masks(masks)
    ]
    structs_sql = ", ".join(
        f"({mask - (mask >> 63 << 64)}L AS mask, {extra} AS extra)"
        for mask, extra in mask_specs
    )
    return vectors_df.selectExpr("*", f"inline(array({structs_sql}))").selectExpr(
        "word",
        "vector",
        "extra",
        "xxhash64(mask, vector & mask, length(word) - extra) AS key",
        "0 AS low",
        "length(word) - extra AS high",
    )


def _split_signatures(rows: DataFrame) -> DataFrame:
    """Split each row into one row per half of its edit range, hashing the other, unchanged half into the join key."""
    left_half = "substring(word, low + 1, middle - low)"
    right_half = "substring(word, middle + extra + 1, high - middle)"
    return rows.selectExpr(
        "*", "int((low + high) div 2) AS middle", "explode(array(true, false)) AS late"
    ).selectExpr(
        "word",
        "vector",
        "extra",
        f"xxhash64(key, late, IF(late, {left_half}, {right_half})) AS key",
        "IF(late, middle, low) AS low",
        "IF(late, high, middle) AS high",
    )


def _split_large_buckets(signatures_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Split all signatures once, then keep splitting buckets larger than `bucket_rows` while their edit range allows."""
    finished_dfs = []
    pending_df = _split_signatures(signatures_df)
    while True:
        oversized_df = stage(
            pending_df.filter("high - low > 1")
            .groupBy("key")
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        if oversized_df.isEmpty():
            return reduce(
                lambda acc, df: acc.unionByName(df), finished_dfs, pending_df
            ).drop("low", "high")
        with_counts_df = join_group_summaries(pending_df, oversized_df, "key", "count")
        finished_dfs.append(with_counts_df.filter("count IS NULL").drop("count"))
        pending_df = _split_signatures(
            stage(with_counts_df.filter("count IS NOT NULL"))
        )


def _verified(rows: DataFrame) -> DataFrame:
    join_condition = F.expr(
        f"""own.key = other.key AND bit_count(own.vector ^ other.vector) <= {MAX_DISTANCE}
        AND IF(own.extra + other.extra = 0, own.word < other.word, own.extra < other.extra)
        AND levenshtein(own.word, other.word, 1) = 1"""
    )
    # Force a sort-merge join: Spark estimates each side's size from the words, before they are exploded into signatures.
    pairs_df = rows.alias("own").join(rows.alias("other").hint("merge"), join_condition)
    return pairs_df.selectExpr("own.word AS word", "other.word AS near").distinct()


def find_similar_word_pairs(
    words_df: DataFrame,
    groups: int = GROUPS,
    parts_per_group: int = PARTS_PER_GROUP,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return the distinct pairs (`word`, `near`) of `word` values that differ by one inserted or substituted code point.

    The shorter word comes first, with ties broken lexicographically. Nulls are ignored. The tuning parameters trade
    signature count against candidate count and never affect the result.
    """
    masks = signature_masks(groups, parts_per_group)

    def build_pairs() -> DataFrame:
        vocabulary_df = repartition_small_scan(
            words_df.select("word").filter("word IS NOT NULL"), "word"
        )
        vectors_df = stage(
            vocabulary_df.withColumn("vector", letter_vector(F.col("word")))
        )
        return _verified(
            _split_large_buckets(_generate_signatures(vectors_df, masks), bucket_rows)
        )

    return stage_and_clean_up(words_df.sparkSession, build_pairs)
