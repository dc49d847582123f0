"""Group likely misspellings in a corpus under their more frequent canonical forms."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.partenum import find_similar_word_pairs
from matchlake.llm.tables import stage_and_clean_up
from matchlake.operators.forest import find_roots

LETTERS = "A-Za-zÀ-ÿ"

# Shorter words are too often within edit distance 1 of another valid word.
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` Latin-1 letters, lowercasing A-Z.

    Null or empty text produces no rows. Long text is not truncated, and input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"(?<![{LETTERS}])[{LETTERS}]{{{min_length:d},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.explode(tokens).alias("word"))
    return words.withColumn(
        "word",
        F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word")),
    )


def _with_canonical_forms(counts: DataFrame, dominance_ratio: int) -> DataFrame:
    symmetric_pairs = find_similar_word_pairs(counts).selectExpr(
        "stack(2, word, near, near, word) AS (word, near)"
    )
    neighbors = (
        symmetric_pairs.join(
            counts.selectExpr("word AS near", "n AS near_n").hint("merge"), "near"
        )
        .groupBy("word")
        .agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
    )
    is_dominant = f"-best.rarity >= {dominance_ratio:d} * n"
    return counts.join(neighbors.hint("merge"), "word", "left").selectExpr(
        "word",
        f"IF({is_dominant}, best.near, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_dominant}, -best.rarity, NULL) AS form_n",
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: int = DOMINANCE_RATIO,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    `n_near` counts the other qualifying words at edit distance 1 (one code point inserted, deleted or substituted).
    The most frequent of them, with ties broken lexicographically, is the word's canonical `form` if its count `form_n`
    is at least `dominance_ratio` times `n`; otherwise both are null. `root` is the end of the chain of `form` links,
    or the word itself if it has no `form`.

    Null words and other columns are ignored, long words are not truncated, and empty input produces an empty result.
    """
    if dominance_ratio < 2:
        raise ValueError("A form must be at least twice as frequent as its variants")
    spark = occurrences.sparkSession
    all_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    counts = stage_and_clean_up(
        spark, lambda: all_counts.filter(F.col("n") >= min_count)
    ).filter(F.length("word") >= min_length)
    words = stage_and_clean_up(
        spark, lambda: _with_canonical_forms(counts, dominance_ratio)
    )
    variants = words.filter("form IS NOT NULL")
    edges = variants.selectExpr("stack(2, word, form, form, NULL) AS (node, parent)")
    roots = find_roots(
        edges.groupBy("node").agg(F.expr("coalesce(max(parent), node) AS parent"))
    )
    variants_with_roots = variants.join(
        roots.selectExpr("node AS word", "root").hint("merge"), "word"
    )
    canonical_words = words.filter("form IS NULL").withColumn("root", F.col("word"))
    return variants_with_roots.unionByName(canonical_words).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
