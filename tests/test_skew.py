"""Test data skew handling: no single partition receives all rows for a hot key."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.matches import match_values_struct
from matchlake.operators.partitioning import skew_safe_lookup
from matchlake.plans.drafts.history import draft_history_lookup
from matchlake.plans.reports.form import team_form_before_match
from matchlake.streaming.monitoring import derive_change_log_entries
from tests.support import make_delivery, create_df, hero, match

ROW_COUNT = 2000

pytestmark = pytest.mark.usefixtures("as_if_huge")


def assert_not_skewed(df: DataFrame, row_count: int) -> None:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == row_count
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) <= row_count * 0.6
    )


def copies(spark) -> DataFrame:
    return create_df(
        spark, "public_matches", [match(match_id) for match_id in range(ROW_COUNT)]
    ).repartition(8)


def test_change_log_avoids_skew_for_frequently_updated_match(spark):
    feed = create_df(
        spark,
        "match_feed",
        [make_delivery(i, 1, match(1, duration=i)) for i in range(ROW_COUNT)],
    )
    deliveries = feed.select(
        "delivery_id", "match_id", "seen_at", match_values_struct().alias("sent")
    )
    change_log = deliveries.filter("delivery_id = 0").withColumn("version", F.lit(1))
    assert_not_skewed(derive_change_log_entries(deliveries, change_log), ROW_COUNT - 1)


def test_team_form_avoids_skew_when_heroes_play_every_match(spark):
    assert_not_skewed(
        team_form_before_match(
            copies(spark), create_df(spark, "heroes", [hero(1), hero(6)])
        ),
        ROW_COUNT,
    )


def test_draft_lookup_avoids_skew_for_identical_picks(spark):
    drafts = create_df(
        spark,
        "drafts",
        [{"draft_id": draft_id, "ally_team": [2, 1]} for draft_id in range(ROW_COUNT)],
    )
    assert_not_skewed(
        draft_history_lookup(drafts.repartition(8), copies(spark)), ROW_COUNT
    )


@pytest.mark.parametrize("hot_key, answer", [(7, -7), (-1, None)])
def test_lookup_avoids_skew_for_hot_key(spark, hot_key, answer):
    df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        f"IF(id % 10 = 0, id, {hot_key}) AS key"
    )
    result_df = skew_safe_lookup(
        df, spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS answer"), "key"
    )
    assert_not_skewed(result_df, ROW_COUNT)
    assert dict(result_df.collect()) == {
        key: -key for key in range(0, ROW_COUNT, 10)
    } | {hot_key: answer}
