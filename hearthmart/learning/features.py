"""Feature transforms and robust scaling that make home attributes roughly linearly related.

Values are not clipped. Centre and scale are estimated from quartiles, and the tails are compressed
logarithmically, so an outlier keeps its rank but can't dominate a sum.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, percentile_approx, signum, when

from hearthmart.functions.numeric import finite_log, is_finite

# Values within this many robust standard deviations of the median are inliers.
INLIER_SIGMAS = 4

_LOG_SCALE_FEATURES = ("price", "sqft", "acre_lot")
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)


def compute_robust_scaling_stats(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, tuple[float, float]]:
    """Return each column's median and IQR-based standard deviation. The latter defaults to 1 if the IQR is zero."""
    quartiles = df.select(
        *(percentile_approx(column, [0.25, 0.5, 0.75]) for column in columns.values())
    ).first()
    named_quartiles = zip(columns, (values or (0.0, 0.0, 0.0) for values in quartiles))
    return {
        name: (median, (q3 - q1) / _NORMAL_IQR or 1.0)
        for name, (q1, median, q3) in named_quartiles
    }


def _transform_feature(name: str) -> Column:
    count = col(name).cast("double")
    return (
        finite_log(name)
        if name in _LOG_SCALE_FEATURES
        else when(is_finite(count) & (count >= 0), count)
    )


def features(homes: DataFrame, feature_names: Sequence[str]) -> dict[str, Column]:
    """Return each feature as a finite robust z-score over `homes`, with log-compressed tails.

    Missing and invalid values become null. Invalid means non-finite, negative or, for prices and areas, zero.
    """
    transformed = {name: _transform_feature(name) for name in feature_names}
    scaled = {}
    for name, (median, scale) in compute_robust_scaling_stats(
        homes, transformed
    ).items():
        z_score = (transformed[name] - median) / scale
        compressed = signum(z_score) * (
            INLIER_SIGMAS + log1p(F.abs(z_score) - INLIER_SIGMAS)
        )
        scaled[name] = when(F.abs(z_score) <= INLIER_SIGMAS, z_score).when(
            is_finite(z_score), compressed
        )
    return scaled
