"""Run reports directly against the service to preview its matches before a store exists."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.matches import ELIGIBLE_CODES
from matchlake.plans.reports.heroes import hero_win_rate
from matchlake.scratch import stage
from matchlake.sources.archive import endpoint_at
from matchlake.sources.data_source import FORMAT_NAME, register_service_data_source
from matchlake.sources.service import Service


def read_service_tables(
    spark: SparkSession, service: Service, filters: dict[str, int] = ELIGIBLE_CODES
) -> tuple[DataFrame, DataFrame]:
    """Read filtered matches and a snapshot of the heroes from the service. Every action refetches the matches."""
    source_name = f"{FORMAT_NAME}_{uuid.uuid4().hex}"
    register_service_data_source(spark, service, source_name)
    matches = spark.read.format(source_name).load(table="public_matches", **filters)
    return matches, stage(spark.read.format(source_name).load(table="heroes"))


def run_service_hero_win_rate(
    spark: SparkSession,
    data_dir: str,
    page_size: int = Service.page_size,
    pages_per_task: int = Service.pages_per_commit,
) -> DataFrame:
    """Report hero win rates for the service's eligible matches, reading a bounded number of pages per task."""
    service = Service(endpoint_at(data_dir), page_size, pages_per_commit=pages_per_task)
    return hero_win_rate(*read_service_tables(spark, service))
