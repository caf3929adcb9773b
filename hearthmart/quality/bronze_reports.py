"""Data quality reports for bronze: field profiles, duplicate addresses and series freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from hearthmart.functions.casts import to_integer, to_number
from hearthmart.functions.numeric import is_finite
from hearthmart.marts.silver import ADDRESS, HAS_ADDRESS, stage_indicators
from hearthmart.operators.frames import aggregate, with_scalar_columns
from hearthmart.sources.scratch import materialize

_TEXT_FIELDS = ("city", "state", "zip_code")
_NUMERIC_FIELDS = ("price", "bed", "bath", "house_size", "acre_lot")


def profile_listing_fields(bronze: DataFrame) -> DataFrame:
    """Profile each field used by silver, per run: null count, cast failures, distinct raw values and range."""
    unpivoted = bronze.unpivot(
        "run_id", [*_TEXT_FIELDS, *_NUMERIC_FIELDS], "column_name", "text"
    )
    # Grouping by raw value first gives the distinct count for free, and casts each value only once.
    counts = aggregate(
        unpivoted, ["run_id", "column_name", "text"], "count(*) AS copies"
    )
    name, text = col("column_name"), col("text")
    is_numeric = name.isin(*_NUMERIC_FIELDS)
    typed = counts.withColumn(
        "number",
        when(name == "bed", to_integer(text)).when(is_numeric, to_number(text)),
    )
    flagged = typed.withColumns(
        {"is_numeric": is_numeric, "finite": when(is_finite("number"), col("number"))}
    )
    return aggregate(
        flagged,
        ["run_id", "column_name"],
        "sum(copies) AS total_rows",
        "sum(if(text IS NULL, copies, 0)) AS null_rows",
        "count(text) AS distinct_values",
        "sum(if(is_numeric AND text IS NOT NULL AND number IS NULL, copies, 0)) AS unreadable_rows",
        "min(finite) AS min_value",
        "max(finite) AS max_value",
    )


def duplicate_addresses(listings: DataFrame) -> DataFrame:
    """Return addresses duplicated within a run, with their distinct price count and price range."""
    price_counts = aggregate(
        listings.filter(HAS_ADDRESS),
        ["run_id", *ADDRESS, "price"],
        "count(*) AS copies",
    )
    return aggregate(
        price_counts,
        ["run_id", *ADDRESS],
        "sum(copies) AS copies",
        "count(price) AS distinct_prices",
        "min(price) AS min_price",
        "max(price) AS max_price",
    ).filter("copies > 1")


def series_freshness(bronze: DataFrame) -> DataFrame:
    """Report missed runs, lag behind the freshest series and the longest observation gap for each series."""
    series_runs = bronze.select("series_id", "run_id").distinct()
    run_stats = aggregate(
        series_runs, ["series_id"], "max(run_id) AS last_run_id", "count(*) AS runs"
    )
    observations = (
        stage_indicators(bronze)
        .dropna(subset=["observation_date"])
        .filter("indicator_value IS NOT NULL")
    )
    prev_date = lag("observation_date").over(
        Window.partitionBy("series_id").orderBy("observation_date")
    )
    coverage = aggregate(
        observations.select("series_id", "observation_date")
        .distinct()
        .withColumn("date_before", prev_date),
        ["series_id"],
        "count(*) AS observed_dates",
        "max(observation_date) AS newest_date",
        "max(datediff(observation_date, date_before)) AS longest_gap_days",
    )
    series = materialize(
        run_stats.filter("series_id IS NOT NULL").join(coverage, "series_id", "left")
    )
    total_runs = bronze.selectExpr("count(DISTINCT run_id) AS all_runs")
    return with_scalar_columns(
        series, total_runs, series.selectExpr("max(newest_date) AS freshest")
    ).selectExpr(
        "series_id",
        "last_run_id",
        "all_runs - runs AS runs_missed",
        "coalesce(observed_dates, 0L) AS observed_dates",
        "newest_date",
        "datediff(freshest, newest_date) AS days_behind",
        "longest_gap_days",
    )
