"""Audit how term distributions differ between the sources of a corpus, within each language.

Each source has a smoothed relative frequency for every term in its language, in integer parts per billion. Two
frequencies p and q contribute floor((p - q)^2 / (p + q)), and the sum over terms is the triangular discrimination of
the two distributions. Integer arithmetic keeps the result independent of partitioning. Terms are represented by
their digests until the final join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import stage_and_clean_up
from matchlake.llm.term_digests import DIGEST_BITS, TERM_KEY, TermCounts, count_terms
from matchlake.operators.partitioning import broadcast_if_small, join_group_summaries
from matchlake.scratch import stage

MIN_DOCS = 10
TOP_TERMS = 10
FREQUENCY_SCALE = 1_000_000_000
PSEUDO_COUNT = 2

# Sources are compared in tiles of two source bands by one term block to bound memory use per task.
BAND_SOURCES = 64
BLOCK_TERMS = 4096

GROUP_KEY = ["language", "member"]


def _relative_frequency(count: str, occurrences: str) -> Column:
    """Return the smoothed, scaled frequency of `count` in `occurrences`. The product may exceed 64 bits."""
    scaled = f"CAST({count} + {PSEUDO_COUNT} AS DECIMAL(19)) * {FREQUENCY_SCALE}"
    return F.expr(
        f"1 + ({scaled}) div greatest({occurrences} + {PSEUDO_COUNT} * terms, {PSEUDO_COUNT})"
    )


def _group_name() -> Column:
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("lang", "source")
    )
    return F.struct(*fields).alias("name")


def _assign_group_ids(docs: DataFrame) -> DataFrame:
    """Assign each (lang, source) `name` a numeric `language` id and a zero-based `member` index within the language."""
    groups = stage(
        docs.groupBy(_group_name())
        .count()
        .withColumn("number", F.monotonically_increasing_id())
    )
    # The audit has a row per pair of sources in a language, so a window over just the sources is comparatively small.
    language_window = Window.partitionBy("name.lang")
    id_columns = {
        "language": F.min("number").over(language_window),
        "member": F.row_number().over(language_window.orderBy("name.source")) - 1,
        "members": F.count("*").over(language_window),
    }
    return stage(groups.withColumns(id_columns).drop("number"))


def _with_term_totals(groups: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Add the language's vocabulary size (`terms`) and the total term occurrences (`in_language` and `in_group`)."""
    language_totals = term_counts.vocabulary.groupBy("language").agg(
        F.expr("count(*) terms"), F.expr("sum(total) in_language")
    )
    group_totals = term_counts.counts.groupBy(GROUP_KEY).agg(
        F.sum("count").alias("in_group")
    )
    return stage(
        groups.drop("count")
        .join(language_totals, "language", "left")
        .join(group_totals, GROUP_KEY, "left")
        .fillna(0)
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_divergence(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the divergence of each of its source pairs.

    Rows with a null digest hold a source's default frequency for unseen terms. The first block counts every term in
    the language as unseen by both sources, and each block corrects that baseline for the terms it contains.
    """
    language, block, low_band, high_band = (part.as_py() for part in key)
    has_digest = rows["digest"].is_valid()
    observed = rows.filter(has_digest)
    defaults = rows.filter(rows["digest"].is_null()).sort_by("member")
    members = defaults["member"].to_numpy()
    default_freqs = defaults["p"].to_numpy()
    _, digest_indices = np.unique(observed["digest"].to_numpy(), return_inverse=True)
    terms, term_indices = np.unique(
        digest_indices << 32 | observed["variant"].to_numpy(), return_inverse=True
    )
    freqs = np.repeat(default_freqs[:, None], len(terms), axis=1)
    freqs[np.searchsorted(members, observed["member"].to_numpy()), term_indices] = (
        observed["p"].to_numpy()
    )
    baseline_weight = (0 if block else defaults["terms"][0].as_py()) - len(terms)
    divergences = baseline_weight * _triangular_discrimination(
        default_freqs[:, None], default_freqs
    )
    in_low_band = members // BAND_SOURCES == low_band
    in_high_band = members // BAND_SOURCES == high_band
    pair_mask = np.triu(in_low_band[:, None] & in_high_band, 1)
    for left, right_mask in enumerate(pair_mask):
        divergences[left, right_mask] += _triangular_discrimination(
            freqs[left], freqs[right_mask]
        ).sum(axis=1)
    left, right = np.nonzero(pair_mask)
    languages = np.full(len(left), language, np.int64)
    return pa.table(
        {
            "language": languages,
            "member": members[left],
            "other": members[right],
            "value": divergences[pair_mask],
        }
    )


def _compute_pairwise_divergence(freqs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group's divergence over all terms (`value`) from every other source (`item`) in its language."""
    num_blocks = f"(terms div {BLOCK_TERMS} + 1)"
    observed = freqs.selectExpr(
        *TERM_KEY, "member", "members", "p", f"pmod(digest, {num_blocks}) AS block"
    )
    exploded_blocks = F.expr(f"explode(sequence(0, {num_blocks} - 1)) AS block")
    defaults = groups.select(
        *GROUP_KEY,
        "members",
        "terms",
        _relative_frequency("0", "in_group").alias("p"),
        exploded_blocks,
    )
    band = f"member div {BAND_SOURCES}"
    tiles = (
        observed.unionByName(defaults, allowMissingColumns=True)
        .selectExpr(
            "*", f"explode(sequence(0, (members - 1) div {BAND_SOURCES})) AS band"
        )
        .selectExpr(
            "* EXCEPT (band, members)",
            f"least({band}, band) AS low",
            f"greatest({band}, band) AS high",
        )
        .groupBy("language", "block", "low", "high")
        .applyInArrow(
            _compute_tile_divergence, "language long, member int, other int, value long"
        )
    )
    pair_totals = tiles.groupBy(*GROUP_KEY, "other").agg(F.sum("value").alias("value"))
    symmetric_pairs = pair_totals.selectExpr(
        "language", "value", "stack(2, member, other, other, member) AS (member, other)"
    )
    source_names = groups.selectExpr(
        "language", "member AS other", "name.source AS item"
    )
    return symmetric_pairs.join(broadcast_if_small(source_names), ["language", "other"])


def _rank_within_group(rows: DataFrame, *tie_breakers: str) -> DataFrame:
    return rows.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(GROUP_KEY).orderBy(F.desc("value"), *tie_breakers)
        ),
    )


def _find_distinctive_terms(
    freqs: DataFrame, vocabulary: DataFrame, top_terms: int
) -> DataFrame:
    """Return each group's top terms by `value`, including ties. Only these are joined back to their text (`item`)."""
    overrepresented = freqs.withColumn(
        "q", _relative_frequency("total", "in_language")
    ).filter("p > q")
    scored = stage(
        overrepresented.selectExpr(
            *TERM_KEY, "member", "(p - q) * (p - q) div (p + q) AS value"
        )
    )
    thresholds = stage(
        _rank_within_group(scored)
        .filter(F.col("rank") <= top_terms)
        .groupBy(GROUP_KEY)
        .agg(F.min("value").alias("bar"))
    )
    candidates = stage(
        scored.join(broadcast_if_small(thresholds), GROUP_KEY).filter("value >= bar")
    )
    return vocabulary.withColumnRenamed("term", "item").join(
        broadcast_if_small(candidates), TERM_KEY
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    digest_bits: int = DIGEST_BITS,
) -> DataFrame:
    """Return two rankings per `lang` and `source`, as rows of `item`, `value` and a one-based `rank`.

    Rows with `part` 'pair' rank the language's other sources by divergence from this one. Rows with `part` 'term' list
    the source's `top_terms` most overrepresented terms relative to its language. Ties are broken by ascending `item`.
    Terms are runs of ASCII letters and non-ASCII characters in `text`, with A-Z lowercased. A language's vocabulary
    contains the terms that occur in at least `min_docs` of its rows. `digest_bits` does not affect the result.

    A null text, language or source is treated as an empty string. Long texts are not truncated, rows are not
    deduplicated, and other columns are ignored. Sources with no terms are still compared, languages with no terms have
    zero divergence, and empty input returns an empty result.
    """

    def build_report() -> DataFrame:
        groups = _assign_group_ids(docs)
        docs_with_group_ids = join_group_summaries(
            docs.select(_group_name(), "text"), groups, "name", "count"
        )
        term_counts = count_terms(docs_with_group_ids, min_docs, digest_bits)
        groups = _with_term_totals(groups, term_counts)
        counts_with_totals = term_counts.counts.join(
            broadcast_if_small(groups.drop("name")), GROUP_KEY
        )
        freqs = counts_with_totals.withColumn(
            "p", _relative_frequency("count", "in_group")
        )
        pairs = _rank_within_group(
            _compute_pairwise_divergence(freqs, groups), "item"
        ).withColumn("part", F.lit("pair"))
        terms = _rank_within_group(
            _find_distinctive_terms(freqs, term_counts.vocabulary, top_terms), "item"
        ).withColumn("part", F.lit("term"))
        rankings = pairs.unionByName(
            terms.filter(F.col("rank") <= top_terms), allowMissingColumns=True
        )
        report = rankings.join(
            broadcast_if_small(groups.select(*GROUP_KEY, "name")), GROUP_KEY
        )
        return report.select(
            "name.lang", "name.source", "part", "item", "value", "rank"
        )

    return stage_and_clean_up(docs.sparkSession, build_report)
