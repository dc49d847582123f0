"""Run ad hoc Spark SQL queries against the matches and heroes tables."""

from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.reports.appearances import hero_appearances, pair_appearances
from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.match_store import MatchStore

# Temp views are shared across a session's threads, so none may replace them while another resolves a query.
_views_lock = RLock()

# Count a match only at its first hero of each type to avoid the shuffle of COUNT(DISTINCT match_id).
PICKS_BY_HERO_TYPE_SQL = """
WITH kinds AS (
    SELECT id, primary_attr, attack_type,
           collect_list(try_cast(id AS INT)) OVER (PARTITION BY primary_attr, attack_type) AS same_kind
    FROM heroes
),
players AS (
    SELECT duration, array_union(coalesce(radiant_team, array()), coalesce(dire_team, array())) AS ids
    FROM public_matches
),
played AS (
    SELECT id,
           count(*) AS appearances,
           count_if(arrays_overlap(slice(ids, 1, position), same_kind) IS NOT TRUE) AS first_of_kind,
           count(duration) AS timed,
           sum(CAST(duration AS DOUBLE)) AS seconds
    FROM (SELECT duration, ids, posexplode_outer(ids) AS (position, id) FROM players)
    JOIN kinds USING (id)
    GROUP BY id
)
SELECT primary_attr, attack_type,
       count(*) AS hero_count,
       coalesce(sum(appearances), 0) AS appearances,
       coalesce(sum(first_of_kind), 0) AS matches,
       try_divide(sum(seconds), sum(timed)) AS mean_duration
FROM heroes LEFT JOIN played USING (id)
GROUP BY primary_attr, attack_type
"""


def register_views(matches: DataFrame, heroes: DataFrame) -> None:
    """Register the tables as the temp views `public_matches` and `heroes`."""
    with _views_lock:
        matches.createOrReplaceTempView("public_matches")
        heroes.createOrReplaceTempView("heroes")


def register_bridge_views(matches: DataFrame, heroes: DataFrame) -> None:
    """Register `hero_appearances` and `pair_appearances` so queries can avoid a slow join on `array_contains`."""
    hero_appearances(matches, heroes).createOrReplaceTempView("hero_appearances")
    pair_appearances(matches, heroes).createOrReplaceTempView("pair_appearances")


def register_store_views(store: MatchStore) -> None:
    """Offer a store's `live_matches` and `archived_matches` apart, and each published report under its name."""
    match_views = {
        "live_matches": store.matches.read(),
        "archived_matches": store.history.archived(),
    }
    for name, df in (
        match_views | (reports.members() if (reports := store.reports()).exists else {})
    ).items():
        df.createOrReplaceTempView(name)


def query_tables(matches: DataFrame, heroes: DataFrame, sql: str) -> DataFrame:
    """Register the `public_matches` and `heroes` views and run a SQL query against them."""
    with _views_lock:
        register_views(matches, heroes)
        return matches.sparkSession.sql(sql)


def run_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = PICKS_BY_HERO_TYPE_SQL
) -> DataFrame:
    """Run a user-supplied SQL query. The default query reports picks by hero type."""
    return query_tables(*read_matches_and_heroes(spark, data_dir), sql)
