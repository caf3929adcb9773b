"""Listing additions, removals and price changes between runs.

All functions take silver listings with run_id and street, and the `runs.build_run_calendar` of bronze.
Rows are deduplicated before any window function, so a window has at most one row per address and run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, session_window, timestamp_seconds

from hearthmart.functions.numeric import finite_log
from hearthmart.history.runs import align_consecutive_runs, alias_calendar
from hearthmart.marts.silver import ADDRESS, HAS_ADDRESS, HOME_FACTS
from hearthmart.operators.frames import aggregate, union_all
from hearthmart.operators.quantiles import exact_quantiles
from hearthmart.sources.scratch import materialize

_RUNS_PER_MASK = 64
# Sorting is fastest with a high-cardinality leading column, so state goes last.
_ADDRESS_ORDER = ("city", "street", "state")


def distinct_listings(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate listings and summarise the runs each appeared in. A different price counts as a separate listing.

    Runs are tracked in bitmasks, so counting them takes one large shuffle where a distinct count takes two.
    """
    dedup_keys = [*ADDRESS, *HOME_FACTS]
    masks = aggregate(
        listings.join(calendar, "run_id"),
        [*dedup_keys, expr(f"run_no DIV {_RUNS_PER_MASK}")],
        f"bit_or(shiftleft(1L, run_no % {_RUNS_PER_MASK})) AS mask",
        "min(run_no) AS first_no",
        "max(run_no) AS last_no",
        "count(*) AS copies",
    )
    deduped = aggregate(
        masks,
        dedup_keys,
        "min(first_no) AS first_no",
        "max(last_no) AS last_no",
        "sum(bit_count(mask)) AS runs",
        "sum(copies) AS copies",
    )
    dated = deduped.join(alias_calendar(calendar, "first"), "first_no").join(
        alias_calendar(calendar, "last"), "last_no"
    )
    return dated.select(*dedup_keys, "first_run_id", "last_run_id", "runs", "copies")


def _get_max_prices_per_run(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the maximum price per address and run, partitioned by address and sorted by `run`.

    Grouping by `run_no` would spread an address's runs across partitions and require a second shuffle. Instead, each
    run is its own session window, which deduplicates before the shuffle without being part of the shuffle key.
    """
    # A hash join on a string key allocates a full memory page, while a numeric key needs only a small array.
    # The range predicate rules out hash collisions.
    join_condition = expr(
        "hash(run_id) = hash(own_run_id) AND run_id BETWEEN own_run_id AND own_run_id"
    )
    numbered = listings.filter(HAS_ADDRESS).join(
        alias_calendar(calendar, "own"), join_condition
    )
    run_window = session_window(timestamp_seconds("own_no"), "1 millisecond").alias(
        "run"
    )
    # Max of a struct forces a sort aggregate. Later windows reuse the sort order, and no hash table buffers the rows.
    prices = aggregate(
        numbered, [*_ADDRESS_ORDER, run_window], "max(struct(price)).price AS price"
    )
    # Adding zero normalises -0.0 to 0.0, which is the same price.
    return prices.filter("price IS NOT NULL").selectExpr(
        *ADDRESS, "run", "unix_seconds(run.start) AS run_no", "price + 0 AS price"
    )


def build_price_periods(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of consecutive runs at the same price per address; `valid_to` is exclusive."""
    window = f"OVER (PARTITION BY {', '.join(_ADDRESS_ORDER)} ORDER BY run)"
    flagged = _get_max_prices_per_run(listings, calendar).selectExpr(
        "*",
        f"(lag(run_no) {window} = run_no - 1 AND lag(price) {window} = price) IS NOT TRUE AS opens",
        f"(lead(run_no) {window} = run_no + 1 AND lead(price) {window} = price) IS NOT TRUE AS closes",
    )
    boundaries = flagged.filter("opens OR closes").selectExpr(
        "*",
        f"int(count_if(opens) {window}) AS period_no",
        f"if(opens, run_no, lag(run_no) {window}) AS first_no",
    )
    periods = boundaries.filter("closes").selectExpr(
        "*", "run_no - first_no + 1 AS runs"
    )
    return (
        periods.join(alias_calendar(calendar, "first"), "first_no")
        .join(
            alias_calendar(calendar, "next"), expr("next_no = first_no + runs"), "left"
        )
        .selectExpr(
            *ADDRESS,
            "period_no",
            "price",
            "first_run_id AS valid_from",
            "next_run_id AS valid_to",
            "runs",
        )
    )


def _build_price_pairs(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pair each address's price in a run (`new`) with its price in the previous run (`old`); one may be null."""
    price_pairs = aggregate(
        align_consecutive_runs(listings.filter(HAS_ADDRESS), calendar),
        ["run_id", *ADDRESS],
        "max(if(is_previous, price, NULL)) AS old",
        "max(if(is_previous, NULL, price)) AS new",
    )
    return price_pairs.filter("old IS NOT NULL OR new IS NOT NULL")


def compute_market_movement(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the addresses added, removed, repriced and unchanged since the previous run, per run and state."""
    return aggregate(
        _build_price_pairs(listings, calendar),
        ["run_id", "state"],
        "count_if(old IS NULL) AS added",
        "count_if(new IS NULL) AS removed",
        "count_if(new < old) AS price_cuts",
        "count_if(new > old) AS price_rises",
        "count_if(new = old) AS unchanged",
        "avg(if(new < old AND old > 0, 100 * (old - new) / old, NULL)) AS avg_cut_pct",
    )


def compute_repeat_price_index(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute a repeat-listing index of asking prices per state, with a base of 100 at the first run.

    A simple average shifts with the mix of homes listed. This index chains the geometric mean price change of
    homes listed in two consecutive runs. A run with no matched homes leaves the index unchanged.
    `median_price_index` chains the median change instead, which is robust to outliers such as mistyped prices.
    """
    log_changes = _build_price_pairs(listings, calendar).withColumn(
        "change", finite_log("new") - finite_log("old")
    )
    baseline = listings.filter(f"{HAS_ADDRESS} AND price IS NOT NULL").join(
        calendar.filter("run_no = 1"), "run_id"
    )
    keys = ["run_id", "state"]
    homes = union_all([log_changes, baseline.select(keys)])
    change_counts = materialize(
        aggregate(homes, [*keys, "change"], "count(change) AS n")
    )
    means = aggregate(
        change_counts,
        keys,
        "sum(n) AS matched_homes",
        "try_divide(sum(change * n), sum(n)) AS mean",
    )
    change_stats = means.join(
        exact_quantiles(change_counts, keys, "change", {"median": 0.5}, weight="n"),
        keys,
        "left",
    )
    index_exprs = (
        f"100 * exp(sum(coalesce({stat_col}, 0)) OVER (PARTITION BY state ORDER BY run_id)) AS {index_col}"
        for stat_col, index_col in (
            ("mean", "price_index"),
            ("median", "median_price_index"),
        )
    )
    return change_stats.selectExpr(
        *keys, "matched_homes", "100 * expm1(mean) AS change_pct", *index_exprs
    )
