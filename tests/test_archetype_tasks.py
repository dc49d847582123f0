"""Test that clustering partition sizes stay bounded as the number of lineups grows."""

from unittest import mock

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from matchlake.plans.models import styles
from tests.league import generate_league_matches
from tests.support import create_df, ids


def test_lineups_are_repartitioned_to_bound_task_size(spark, monkeypatch):
    monkeypatch.setattr(styles, "TASK_LINEUPS", 100)
    with mock.patch.object(
        KMeans, "fit", autospec=True, side_effect=KMeans.fit
    ) as fit_spy:
        lineups = styles.team_archetypes(
            create_df(spark, "public_matches", generate_league_matches(range(300)))
        )
    partition_sizes = ids(
        fit_spy.call_args.args[1]
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count(),
        "count",
    )
    assert max(partition_sizes) < 150 and sum(partition_sizes) == lineups.count()
