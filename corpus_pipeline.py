"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the document columns. The first stage drops rows that contain no letters. The second drops rows with a null id and
deduplicates by id. Empty input produces empty output.

To bound executor memory, the stages set the session's Arrow batch size unless it is already configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import configure_arrow_batch_size
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.language import filter_by_language_score
from matchlake.llm.packing import pack_pieces
from matchlake.llm.queries import tokenize_with_checksums, fit_language_model
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.substrings import remove_repeats
from matchlake.llm.tables import read_corpus_table
from matchlake.operators.partitioning import repartition_small_scan
from matchlake.scratch import CheckpointChain

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Below this score, three or more languages are about equally likely for a text.
MIN_LANGUAGE_SCORE = 0.35


def _prepare_documents(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the documents' own labels.

    Null and empty texts are dropped, long texts are scored without truncation, and duplicate rows are kept. A tie
    between two languages does not exclude a document. Extra columns are dropped.
    """
    docs = _prepare_documents(docs)
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, long texts are not truncated, and repeated rows are deduplicated. Extra
    columns are dropped.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents that lose all their words as a result.

    Null and empty texts are kept, long texts are searched in full, and repeated rows are deduplicated. Extra columns
    are dropped.
    """
    deduped_df = remove_repeats(_prepare_documents(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark.

    Null and empty texts are kept, long texts are searched in full, and repeated rows are deduplicated. Extra columns
    are dropped.
    """
    return drop_contaminated(
        _prepare_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence.

    A null or empty text becomes a single end token, long texts are split into pieces, and duplicate rows are packed
    once. Extra columns are dropped.
    """
    return pack_pieces(tokenize_with_checksums(_prepare_documents(docs))).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed to the shared directory as Parquet and deleted once the next one is written.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain(spark)
    for _, stage_fn in STAGES:
        df = checkpoints.advance(stage_fn, spark, df, sf_dir)
    return df
