"""Detect training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.positional_index import build_index, document_lengths, find_phrases
from matchlake.llm.spans import merge_spans
from matchlake.llm.tables import deduplicate_by_id, stage_and_clean_up
from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import stage

WINDOW_WORDS = 13

# A document is contaminated if at least 1/N of its words match the benchmark.
CONTAMINATION_THRESHOLD_DIVISOR = 20


def contamination_report(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_divisor: int = CONTAMINATION_THRESHOLD_DIVISOR,
    slop: int = 0,
) -> DataFrame:
    """Report how much each document in a positional index overlaps with `benchmark` (columns `item_id` and `text`).

    - `n_words` and `n_hit`: the total word count, and the number of words covered by an exact match of `window`
      consecutive words of an item, or of an entire shorter item.
    - `items`: the sorted, distinct ids of those items. Items with a null id count towards `n_hit` but are not listed.
    - `near_items`: additional items that match with up to `slop` intervening words. They do not count towards `n_hit`.
    - `contaminated`: whether `n_hit` is positive and at least `n_words / threshold_divisor`.

    Null or empty texts have no words and are never contaminated. Long texts are searched without truncation. If the
    benchmark is empty, no document is contaminated.
    """
    matches = stage(find_phrases(index, benchmark, window, slop))
    hit_counts = (
        merge_spans(matches.filter("gaps = 0"))
        .groupBy("doc_id")
        .agg(F.expr("sum(end - start) AS n_hit"))
    )
    matched_items = matches.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(item_id) FILTER (WHERE gaps = 0)) AS items"),
        F.expr("sort_array(collect_set(item_id)) AS all_items"),
    )
    return (
        document_lengths(index)
        .join(matched_items.join(hit_counts, "doc_id", "left"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(array_except(all_items, items), array()) AS near_items",
            f"coalesce({threshold_divisor} * n_hit >= n_words, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_divisor: int = CONTAMINATION_THRESHOLD_DIVISOR,
) -> DataFrame:
    """Drop documents flagged by `contamination_report`, keeping all columns. Deduplicates with `deduplicate_by_id`.

    The index is about as large as the corpus, so it is deleted as soon as the contaminated ids are materialized.
    """

    def find_contaminated_ids() -> DataFrame:
        report = contamination_report(
            build_index(docs), benchmark, window, threshold_divisor
        )
        return report.filter("contaminated").select("doc_id")

    contaminated_ids = stage_and_clean_up(docs.sparkSession, find_contaminated_ids)
    return deduplicate_by_id(docs).join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    )
