"""Survival analysis of time on market.

Averaging over delisted homes underestimates time on market, because slow sellers are still listed. The
Kaplan-Meier estimator includes those as right-censored observations.
"""

from pyspark.sql import DataFrame

from hearthmart.history.runs import alias_calendar
from hearthmart.operators.frames import aggregate


def compute_survival_curves(
    current_listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate, per state and duration in runs, the share of homes that stay listed for longer.

    Takes the output of `build_current_listings`. Homes from the first run are excluded because their listing
    date is unknown. Windows run over the counts per duration, so each partition has at most one row per run.
    """
    homes = current_listings.join(
        alias_calendar(calendar, "first"), "first_run_id"
    ).join(alias_calendar(calendar, "last"), "last_run_id")
    duration_counts = aggregate(
        homes.filter("first_no > 1").selectExpr(
            "state", "last_no - first_no + 1 AS runs_listed", "active"
        ),
        ["state", "runs_listed"],
        "count_if(NOT active) AS delisted",
        "count_if(active) AS still_listed",
    )
    at_risk = "sum(delisted + still_listed) OVER (PARTITION BY state ORDER BY runs_listed DESC) AS watched"
    survival = "exp(sum(ln(1 - delisted / watched)) OVER (PARTITION BY state ORDER BY runs_listed))"
    return duration_counts.selectExpr("*", at_risk).selectExpr(
        "*", f"if(delisted = watched, 0, {survival}) AS staying_share"
    )
