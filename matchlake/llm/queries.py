"""Queries that run each operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import contamination_report
from matchlake.llm.divergence import audit_sources
from matchlake.llm.extraction import extract_main_text
from matchlake.llm.language import Automaton, fit_languages, identify_languages
from matchlake.llm.packing import SEQUENCE_CAPACITY, pack_pieces
from matchlake.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    with_pattern_labels,
)
from matchlake.llm.personal_patterns import PII_KINDS
from matchlake.llm.positional_index import build_index
from matchlake.llm.quality import score_quality
from matchlake.llm.quotations import format_dialogues, link_replies
from matchlake.llm.simhash import group_near_duplicates
from matchlake.llm.spelling import group_spellings, extract_word_occurrences
from matchlake.llm.substrings import remove_repeats
from matchlake.llm.tables import read_corpus_table
from matchlake.llm.tokens import tokenize_into_chunks
from matchlake.llm.top_k import quantize, top_k_search
from matchlake.llm.toxicity import fit_toxicity, score_toxicity
from matchlake.operators.partitioning import repartition_small_scan

TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the validation fold. Documents with a null ID are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(0, 5)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def fit_language_model(docs: DataFrame) -> list[Automaton]:
    """Fit the language identification model on a two-thirds training split."""
    return fit_languages(docs.filter(~_is_held_out(1, 3)))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add an `ids_crc32` checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(
        docs, tokenizer_file, SEQUENCE_CAPACITY, by_word=True
    ).withColumn("ids_crc32", F.crc32("ids"))


def run_chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat text in reply order, without quotes. Each branch starts with its parent message."""
    return format_dialogues(
        link_replies(
            read_corpus_table(spark, data_dir, "conversations"), with_answered=True
        )
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels.

    Documents have no URL, so their source is used as the host and their language as the path.
    """
    labels = _read_training_labels(spark, data_dir, "quality")
    scored = score_quality(read_documents(spark, data_dir), labels, ["source", "lang"])
    return _select_predictions(scored, "text_score", "site_prior")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        score_toxicity(
            docs, fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
        )
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap per document, and count additional items that match with up to two inserted words."""
    index = build_index(read_documents(spark, data_dir))
    return contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark"), slop=2
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(items AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth embedding by inner product, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate passages, and hash the remaining words."""
    digest_expr = (
        r"sha2(concat_ws(' ', regexp_extract_all(text, '\\S+', 0)), 256) AS kept_sha256"
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs).selectExpr(
        "doc_id", "n_words", "n_removed", digest_expr
    )


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out(1, 3).alias("held_out"), "lang_pred", "score"
    )


def run_sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    return pack_pieces(
        tokenize_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans, including the tagger's.

    The tagger is trained on the same corpus, using the pattern matches as labels.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    detections = find_personal_data(docs, fit_tagger(with_pattern_labels(docs)))
    serialize_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return detections.selectExpr(
        "*", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_added",
    )


def run_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to its more frequent canonical spelling."""
    return group_spellings(extract_word_occurrences(read_documents(spark, data_dir)))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from the other sources and its most distinctive terms, per language."""
    return audit_sources(read_documents(spark, data_dir))
