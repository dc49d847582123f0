"""Keep tasks evenly loaded: fan out small scans, check broadcasts and treat hot keys apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.scratch import stage

BROADCAST_ROWS = 200_000

# A key is hot if it has more than HOT_ROWS rows and more than one row in HOT_SHARE.
# The second condition proves that there are fewer than HOT_SHARE hot keys.
HOT_ROWS = 10_000
HOT_KEY_DIVISOR = 10_000


def core_count(rows: DataFrame) -> int:
    """How many tasks the rows' session runs at a time."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Share a scan of a few files among all cores before costly work per row. A wide scan is not shuffled."""
    cores = core_count(scan)
    if scan.isStreaming or scan.rdd.getNumPartitions() * 2 > cores:
        return scan
    return scan.repartition(cores, key)


def fits_broadcast(row_count: int) -> bool:
    """Whether this many narrow rows may be sent to every executor."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count narrow, already computed rows and hint a broadcast if they are few. Otherwise the join shuffles."""
    return F.broadcast(rows) if fits_broadcast(rows.count()) else rows


def hot_key_threshold(row_count: int) -> int:
    """The number of rows above which one key of a table of this size is hot."""
    return max(HOT_ROWS, row_count // HOT_KEY_DIVISOR)


def join_group_summaries(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join rows with one already computed summary row per key, where `size` counts the key's rows.

    Few summaries are broadcast. Of many, only the hot ones are; the rows of hot keys, and those without
    a key, then stay out of the shuffle that joins the rest.
    """
    group_count, row_count = groups.agg(F.count("*"), F.sum(size)).first()
    if fits_broadcast(group_count):
        return rows.join(F.broadcast(groups), key, "left")
    hot = F.broadcast(groups.filter(F.col(size) > hot_key_threshold(row_count)))
    probed = rows.join(hot, key, "left")
    settled = F.col(size).isNotNull() | F.col(key).isNull()
    return probed.filter(settled).unionByName(
        probed.filter(~settled).select(rows.columns).join(groups, key, "left")
    )


def skew_safe_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join already computed rows with a table of one row per key at most, however hot a key is in the rows."""
    asked = rows.groupBy(key).agg(F.count("*").alias("times_asked"))
    return join_group_summaries(
        rows, stage(asked.join(table, key, "left")), key, "times_asked"
    ).drop("times_asked")
