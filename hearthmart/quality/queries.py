"""Data quality checks and reports exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.history.runs import read_calendar
from hearthmart.marts import gold
from hearthmart.marts.inputs import Bronze, read_listings, read_overview
from hearthmart.quality import bronze_reports, run_reports, topic_reports
from hearthmart.quality.dictionary import data_dictionary
from hearthmart.sources.scratch import materialize
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS, TOPIC_MESSAGES
from hearthmart.sources.topic import FolderTopic
from hearthmart.sources.warehouse import Warehouse


def _all_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    bronze = Bronze.read(spark, data_dir)
    return bronze.silver_views() | bronze.gold_marts()


def describe_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver and gold data dictionary: each column's type, description, tests and null count."""
    return data_dictionary(_all_models(spark, data_dir))


def duplicate_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that occur more than once within a run."""
    return bronze_reports.duplicate_addresses(read_listings(spark, data_dir))


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing field per run: null count, cast failures, distinct values and range."""
    return bronze_reports.profile_listing_fields(BRONZE_LISTINGS.read(spark, data_dir))


def indicator_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staleness and gaps for each indicator series."""
    return bronze_reports.series_freshness(BRONZE_INDICATORS.read(spark, data_dir))


def reconcile_topic_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily message counts at each stage from the topic to the marts."""
    return topic_reports.message_funnel(
        FolderTopic(spark, TOPIC_MESSAGES.path(data_dir)).read()
    )


def discover_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed each day."""
    return topic_reports.payload_fields(
        FolderTopic(spark, TOPIC_MESSAGES.path(data_dir)).read()
    )


def find_replayed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate runs and each run's overlap with the previous run."""
    return run_reports.replayed_runs(
        BRONZE_LISTINGS.read(spark, data_dir), read_calendar(spark, data_dir)
    )


def price_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each state's price distribution between consecutive runs."""
    return run_reports.price_drift(
        read_listings(spark, data_dir), read_calendar(spark, data_dir)
    )
