"""Named queries that run the models over a data directory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthmart.history.current_listings import read_current_listings
from hearthmart.history.indicator_history import read_indicator_history
from hearthmart.history.queries import dedupe_resent_listings
from hearthmart.learning import home_models
from hearthmart.learning.anomalies import with_anomaly_scores
from hearthmart.learning.forecast import forecast_series
from hearthmart.learning.market_clusters import cluster_markets
from hearthmart.marts import gold
from hearthmart.marts.inputs import read_city_totals
from hearthmart.sources import files
from hearthmart.sources.scratch import make_scratch_folder
from hearthmart.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

HELD_OUT_REPORT = "held_out_report"


def _save_with_report(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    state_dir: str | None,
) -> DataFrame:
    spark = predictions.sparkSession
    with SnapshotStore(
        spark, state_dir or make_scratch_folder(spark)
    ).draft() as snapshot_dir:
        saved_predictions = files.write_and_reopen(
            predictions, f"{snapshot_dir}/predictions"
        )
        report = files.write_and_reopen(
            evaluate(saved_predictions), f"{snapshot_dir}/{HELD_OUT_REPORT}"
        )
    log.info("held-out report in %s: %s", snapshot_dir, report.first().asDict())
    return saved_predictions


def predict_listing_price(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Predict each home's asking price and save the results with the held-out model and baseline errors."""
    predictions = home_models.predict_prices(read_current_listings(spark, data_dir))
    return _save_with_report(predictions, home_models.price_errors, state_dir)


def impute_bedroom_segment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Predict each home's bedroom segment and save the results with the held-out model and baseline accuracy."""
    predictions = home_models.predict_segments(read_current_listings(spark, data_dir))
    return _save_with_report(predictions, home_models.segment_accuracy, state_dir)


def cluster_city_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four market clusters."""
    return cluster_markets(gold.city_stats(read_city_totals(spark, data_dir)))


def forecast_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month forecast and backtest for every series with at least two years of observations."""
    return forecast_series(read_indicator_history(spark, data_dir))


def score_listing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deduplicated listings of all runs for anomalies and identify the field most likely to be wrong."""
    return with_anomaly_scores(dedupe_resent_listings(spark, data_dir))
