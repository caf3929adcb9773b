"""Short-horizon univariate forecasts of the economic series.

Monthly growth is modelled as drift plus one annual harmonic, with recent months weighted most
heavily. Each term is shrunk according to its uncertainty, so a random walk, such as a rate, is simply
carried forward, while a price index follows its trend and seasonality. Growth is measured on the
asinh scale, which is logarithmic for large values but also handles zero and negative ones.
"""

from pyspark.sql import DataFrame

from hearthmart.analytics.series_trends import MONTH_START, compute_monthly_means
from hearthmart.operators.frames import aggregate

HORIZON_MONTHS = 3
MIN_OBSERVED_MONTHS = 24
HALF_LIFE_MONTHS = 48

_MODEL_KEYS = ["series_id", "kind", "origin"]
_RADIANS_PER_MONTH = "(pi() / 6)"


def _select_training_months(monthly_means: DataFrame) -> DataFrame:
    """Select the months up to the backtest and forecast `origin`, per `kind`, for series with enough history."""
    series_window = "OVER (PARTITION BY series_id)"
    origins = f"stack(2, 'backtest', last_month - {HORIZON_MONTHS}, 'forecast', last_month) AS (kind, origin)"
    return (
        monthly_means.selectExpr(
            "*",
            f"max(month_no) {series_window} AS last_month",
            f"count(*) {series_window} AS observed",
        )
        .filter(f"observed >= {MIN_OBSERVED_MONTHS}")
        .selectExpr("*", origins)
        .filter("month_no <= origin")
    )


def _compute_growth_steps(training_df: DataFrame) -> DataFrame:
    """Compute the monthly `growth`, seasonal `phase` and `weight` between successive valid observations."""
    level = "signum(monthly_value) * asinh(abs(monthly_value))"
    return (
        training_df.selectExpr(
            "*",
            f"if(abs({level}) < double('inf'), struct(month_no, {level} AS level), NULL) AS now",
        )
        .selectExpr(
            "*",
            "lag(now) IGNORE NULLS OVER (PARTITION BY series_id, kind ORDER BY month_no) AS was",
        )
        .selectExpr(
            *_MODEL_KEYS,
            "now",
            "(now.level - was.level) / (now.month_no - was.month_no) AS growth",
            f"(now.month_no + was.month_no) / 2 * {_RADIANS_PER_MONTH} AS phase",
            f"(now.month_no - was.month_no) * pow(0.5, (origin - month_no) / {HALF_LIFE_MONTHS}) AS weight",
        )
    )


def _weighted_mean_sql(term: str) -> str:
    return f"try_divide(sum(weight * {term}), sum(weight))"


def _shrinkage_factor_sql(squared_magnitude: str, variance: str) -> str:
    """Return SQL for a factor in [0, 1] that shrinks an estimate by its noise-to-signal ratio."""
    return f"least(greatest(1 - try_divide({variance}, {squared_magnitude}), 0), 1)"


def _fit(growth_steps: DataFrame) -> DataFrame:
    """Fit the shrunk `drift`, `sine` and `cosine` per series and kind, keeping the last `known` month and level."""
    effective_sample_size = f"try_divide(sum(weight), {_weighted_mean_sql('weight')})"
    moments = aggregate(
        growth_steps,
        _MODEL_KEYS,
        "max(now) AS known",
        f"{_weighted_mean_sql('growth')} AS drift",
        f"2 * ({_weighted_mean_sql('growth * sin(phase)')} - {_weighted_mean_sql('growth')} * {_weighted_mean_sql('sin(phase)')}) AS sine",
        f"2 * ({_weighted_mean_sql('growth * cos(phase)')} - {_weighted_mean_sql('growth')} * {_weighted_mean_sql('cos(phase)')}) AS cosine",
        f"try_divide({_weighted_mean_sql('growth * growth')} - pow({_weighted_mean_sql('growth')}, 2), {effective_sample_size}) AS noise",
    )
    # `noise` is the variance of the estimated drift; each of the two seasonal terms has twice that variance.
    seasonal_shrinkage = _shrinkage_factor_sql(
        "sine * sine + cosine * cosine", "4 * noise"
    )
    return moments.selectExpr(
        *_MODEL_KEYS,
        "known",
        f"drift * {_shrinkage_factor_sql('drift * drift', 'noise')} AS drift",
        f"sine * {seasonal_shrinkage} AS sine",
        f"cosine * {seasonal_shrinkage} AS cosine",
    )


def forecast_series(history: DataFrame) -> DataFrame:
    """Backtest the last three months and forecast the next three for each series from `build_indicator_history`."""
    monthly_means = compute_monthly_means(history)
    start = f"known.month_no * {_RADIANS_PER_MONTH}"
    end = f"month_no * {_RADIANS_PER_MONTH}"
    seasonal = f"(sine * (cos({start}) - cos({end})) + cosine * (sin({end}) - sin({start}))) / {_RADIANS_PER_MONTH}"
    growth = f"coalesce(drift * (month_no - known.month_no) + {seasonal}, 0)"
    return (
        _fit(_compute_growth_steps(_select_training_months(monthly_means)))
        .selectExpr(
            "*", f"explode(sequence(origin + 1, origin + {HORIZON_MONTHS})) AS month_no"
        )
        .join(monthly_means, ["series_id", "month_no"], "left")
        .selectExpr(
            "series_id",
            MONTH_START,
            "kind",
            "monthly_value AS actual_value",
            f"coalesce(sinh(known.level + {growth}), double('nan')) AS predicted_value",
        )
    )
