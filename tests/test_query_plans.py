"""Test the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from matchlake.catalog import jobs
from matchlake.operators.keys import filter_by_keys
from matchlake.operators.tallies import hero_tally, pair_tally
from matchlake.plans.drafts import similar_matches
from matchlake.plans.models.elo import mean_residuals
from matchlake.plans.quality.validation import split_by_validity
from matchlake.plans.reports.appearances import pair_appearances
from matchlake.scratch import stage
from matchlake.session import tuned
from matchlake.sources.tables import read_matches_and_heroes, read_table

SHUFFLE_PATTERN = re.compile(r"\bExchange (hash|range|Single|RoundRobin)")


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def matches(spark, small_dir):
    return read_table(spark, small_dir, "public_matches")


@pytest.mark.parametrize("tally", [hero_tally, pair_tally])
def test_aggregations_shuffle_only_partial_counts(matches, plan, tally):
    lines = plan(tally(matches)).splitlines()
    (shuffle_index,) = [
        index for index, line in enumerate(lines) if SHUFFLE_PATTERN.search(line)
    ]
    assert "partial_count" in lines[shuffle_index + 1]


def test_row_level_jobs_do_not_shuffle(spark, small_dir, plan):
    tables = read_matches_and_heroes(spark, small_dir)
    for df in (pair_appearances(*tables), *split_by_validity(*tables)):
        assert not SHUFFLE_PATTERN.search(plan(df))


def test_small_key_lookup_pushes_down_range_filter_without_shuffle(
    spark, matches, plan
):
    filtered_df = filter_by_keys(matches, spark.range(5, 9).toDF("match_id"))
    assert not SHUFFLE_PATTERN.search(plan(filtered_df))
    assert "GreaterThanOrEqual(match_id,5), LessThanOrEqual(match_id,8)" in plan(
        filtered_df, "formatted"
    )


def test_outlier_key_does_not_widen_range_scan(spark, matches, plan):
    keys = spark.range(9000, 9100).union(spark.range(7, 8)).toDF("match_id")
    with tuned(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = plan(filter_by_keys(matches, keys), "formatted")
    assert (
        "LessThanOrEqual(match_id,7)" in plan_text
        and "GreaterThanOrEqual(match_id,9000)" in plan_text
    )


def test_daily_elo_residuals_use_no_python_udfs(spark, plan):
    daily_matches = spark.range(9).selectExpr(
        "id > 3 AS radiant_win", "sequence(0, 9) AS positions"
    )
    assert not re.search(
        "Python|InArrow", plan(mean_residuals(daily_matches, [1500.0] * 10))
    )


def test_similarity_search_does_not_broadcast_explode_output_of_unknown_size(
    spark, small_dir, plan, monkeypatch
):
    plans = []

    def stage_spy(df):
        plans.append(plan(df))
        return stage(df)

    monkeypatch.setattr(similar_matches, "stage", stage_spy)
    monkeypatch.setattr("matchlake.operators.partitioning.BROADCAST_ROWS", -1)
    similar_matches.run_similar_past_matches(spark, small_dir)
    broadcasts = re.findall(
        r"^([ :+-]*)BroadcastExchange.*(?=((?:\n.*)*))", "\n".join(plans), re.MULTILINE
    )
    subplans = [
        re.match(rf"(?:\n[ :+-]{{{len(indent) + 1}}}.*)*", rest)[0]
        for indent, rest in broadcasts
    ]
    assert (
        subplans
        and all(subplans)
        and not any("Generate" in subplan for subplan in subplans)
    )
