"""Backfill the national overview as of each past run, without rebuilding it once per run."""

from pyspark.sql import DataFrame

from hearthmart.marts import gold
from hearthmart.marts.indicators import headline_observations, extract_rates
from hearthmart.marts.silver import CITY, stage_indicators, stage_listings
from hearthmart.marts.totals import (
    SUMMED_TOTALS,
    with_listing_totals,
    roll_up,
    round_median,
)
from hearthmart.operators.frames import aggregate, union_all
from hearthmart.operators.quantiles import (
    find_quantile_bands,
    count_values,
    quantiles_from_bands,
)
from hearthmart.sources.scratch import materialize

_MEDIAN = {"median_price": 0.5}


def _accumulate(counts: DataFrame, keys: list[str], last_run_no: int) -> DataFrame:
    """Compute the running total of `weight` per key, with a row for every run from the key's first run onward."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY run_no)"
    running_totals = counts.selectExpr(
        *keys,
        "run_no",
        f"sum(weight) {window} AS weight",
        f"lead(run_no - 1, 1, {last_run_no}) {window} AS until",
    )
    return running_totals.selectExpr(
        *keys, "weight", "explode(sequence(run_no, until)) AS run_no"
    )


def _compute_cumulative_medians(listings: DataFrame, last_run_no: int) -> DataFrame:
    """Compute the median price as of each run, accumulating per-price counts only in bands that contain a median."""
    counts = materialize(count_values(listings, ["run_no"], "price"))
    band_counts = _accumulate(
        aggregate(counts, ["run_no", "block"], "sum(weight) AS weight"),
        ["block"],
        last_run_no,
    )
    bands = materialize(find_quantile_bands(band_counts, ["run_no"], _MEDIAN.values()))
    median_candidates = _accumulate(
        counts.join(bands, "block", "semi"), ["block", "value"], last_run_no
    )
    return round_median(
        quantiles_from_bands(median_candidates, bands, ["run_no"], _MEDIAN)
    )


def _count_new_locations(listings: DataFrame) -> DataFrame:
    """Count the state and city names first seen in each run."""
    names = aggregate(listings, CITY, "min(run_no) AS run_no").unpivot(
        "run_no", list(CITY), "kind", "name"
    )
    first_seen = aggregate(
        names.filter("name IS NOT NULL"), ["kind", "name"], "min(run_no) AS run_no"
    )
    count_exprs = (
        "count_if(kind = 'state') AS total_states",
        "count_if(kind = 'city') AS total_cities",
    )
    return aggregate(first_seen, ["run_no"], *count_exprs)


def overview_by_run(
    bronze_listings: DataFrame, bronze_indicators: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the overview of all rows up to and including each run in the `runs.build_run_calendar` of both tables."""
    calendar = calendar.select("run_id", "run_no")
    listings = stage_listings(bronze_listings, "run_id").join(calendar, "run_id")
    observations = stage_indicators(bronze_indicators, "run_id").join(
        calendar, "run_id"
    )
    partial_aggregates = union_all(
        [
            calendar,
            roll_up(with_listing_totals(listings), ["run_no"]),
            _count_new_locations(listings),
            headline_observations(observations, ["run_no"]),
            _compute_cumulative_medians(listings, calendar.count()),
        ]
    )
    # At most five rows per run. The default RANGE frame includes all rows of the current run, regardless of order.
    window = "OVER (ORDER BY run_no)"
    cumulative = partial_aggregates.selectExpr(
        "run_id",
        *(
            f"sum({name}) {window} AS {name}"
            for name in (*SUMMED_TOTALS, "total_states", "total_cities")
        ),
        *(f"max({name}) {window} AS {name}" for name in ("mortgage", "price_index")),
        "max(median_price) OVER (ORDER BY run_no RANGE CURRENT ROW) AS median_price",
    )
    return gold.overview_metrics(
        extract_rates(cumulative.filter("run_id IS NOT NULL")), "run_id"
    )
