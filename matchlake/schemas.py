"""Explicit schemas for all input tables. Schemas are never inferred, and columns are resolved by name."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MATCHES_SCHEMA = StructType(
    [
        StructField("match_id", LongType()),
        StructField("radiant_win", BooleanType()),
        StructField("start_time", IntegerType()),
        StructField("duration", IntegerType()),
        StructField("lobby_type", IntegerType()),
        StructField("game_mode", IntegerType()),
        StructField("avg_rank_tier", DoubleType()),
        StructField("num_rank_tier", IntegerType()),
        StructField("radiant_team", ArrayType(IntegerType())),
        StructField("dire_team", ArrayType(IntegerType())),
    ]
)

HEROES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("localized_name", StringType()),
        StructField("primary_attr", StringType()),
        StructField("attack_type", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("poll_id", LongType()),
        StructField("seen_at", TimestampType()),
        *MATCHES_SCHEMA,
    ]
)

PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

DRAFTS_SCHEMA = StructType(
    [
        StructField("draft_id", LongType()),
        StructField("ally_team", ArrayType(IntegerType())),
        StructField("enemy_team", ArrayType(IntegerType())),
    ]
)

MATCH_COLUMNS = tuple(MATCHES_SCHEMA.names)
MATCH_VALUE_COLUMNS = MATCH_COLUMNS[1:]
HERO_COLUMNS = tuple(HEROES_SCHEMA.names)
HERO_VALUE_COLUMNS = HERO_COLUMNS[1:]
TEAM_COLUMNS = ("radiant_team", "dire_team")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )
