"""Multivariate anomaly scoring of listings relative to their city.

Each feature is compared with the other homes in the same city. These deviations are correlated (a larger
home has more rooms and costs more), so the score is their Mahalanobis distance: a mansion is not
anomalous, but a studio priced like one is.

Outliers are clipped or excluded when estimating means and covariances, but are not clipped when scored.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, lit

from hearthmart.learning.features import (
    INLIER_SIGMAS,
    compute_robust_scaling_stats,
    features,
)
from hearthmart.marts.silver import CITY, HOME_FACTS
from hearthmart.operators.frames import aggregate, with_scalar_columns
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

# Pseudo-count of homes used to shrink each city's mean towards the national mean.
CITY_PRIOR_HOMES = 1
_MIN_VARIANCE = 1e-3


def _clipped_value_sql(fact: str) -> str:
    """Return SQL for a scaled feature clipped to the inlier range, which limits its influence on a mean."""
    return f"signum({fact}_x) * least(abs({fact}_x), {INLIER_SIGMAS})"


def _deviation_sql(fact: str) -> str:
    """Return SQL for a feature minus its smoothed leave-one-out city mean."""
    others_sum = (
        f"{fact}_sum - {_clipped_value_sql(fact)} + {CITY_PRIOR_HOMES} * {fact}_nation"
    )
    others_count = f"greatest({fact}_count - 1, 0) + {CITY_PRIOR_HOMES}"
    return f"{fact}_x - ({others_sum}) / ({others_count})"


def _is_invalid_sql(fact: str) -> str:
    """Return SQL for whether a value is present but invalid. Sources use 0 for a missing size."""
    is_present = "price IS NOT NULL" if fact == "price" else f"({fact} <> 0) IS TRUE"
    return f"{fact}_x IS NULL AND {is_present}"


def _with_deviations(listings: DataFrame) -> DataFrame:
    """Add the arrays `deviations` and `impossible` (invalid-value flags), with one element per feature."""
    # An array join key is null-safe, so a location with a missing name still matches itself.
    scaled = listings.withColumn("place", array(*CITY))
    scaled = scaled.withColumns(
        {f"{fact}_x": value for fact, value in features(listings, HOME_FACTS).items()}
    )
    agg_exprs = (
        f"{func}({_clipped_value_sql(fact)}) AS {fact}_{func}"
        for fact in HOME_FACTS
        for func in ("sum", "count")
    )
    city_totals = LookupTable(aggregate(scaled, ["place"], *agg_exprs), ["place"])
    national_means = scaled.selectExpr(
        *(f"avg({_clipped_value_sql(fact)}) AS {fact}_nation" for fact in HOME_FACTS)
    )
    return with_scalar_columns(
        city_totals.attach_to(scaled), national_means
    ).selectExpr(
        *listings.columns,
        f"array({', '.join(map(_deviation_sql, HOME_FACTS))}) AS deviations",
        f"array({', '.join(map(_is_invalid_sql, HOME_FACTS))}) AS impossible",
    )


def _estimate_covariance(df: DataFrame) -> np.ndarray:
    """Estimate covariance from pairwise inliers, flooring the eigenvalues to make it positive definite."""
    num_features = len(HOME_FACTS)
    scaling_stats = compute_robust_scaling_stats(
        df, {f"deviations[{i}]": col("deviations")[i] for i in range(num_features)}
    )
    limits = {name: INLIER_SIGMAS * scale for name, (_, scale) in scaling_stats.items()}
    inliers = [
        f"if(abs({name}) <= {limit}D, {name}, NULL)" for name, limit in limits.items()
    ]
    products = df.selectExpr(
        *(f"avg({a} * {b})" for a in inliers for b in inliers)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(np.array(products, dtype=float)).reshape(
            num_features, num_features
        )
    )
    return (
        eigenvectors @ np.diag(np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T
    )


def _observed_precision_matrix(covariance: np.ndarray) -> Column:
    """Return the inverse covariance of each row's non-null features, zero-padded for the missing ones."""
    num_features, matrices = len(covariance), []
    for bitmask in range(2**num_features):
        observed = [i for i in range(num_features) if bitmask >> i & 1]
        precision = np.zeros_like(covariance)
        precision[np.ix_(observed, observed)] = np.linalg.inv(
            covariance[np.ix_(observed, observed)]
        )
        matrices.append(precision.tolist())
    row_bitmask = " + ".join(
        f"nvl2(deviations[{i}], {1 << i}, 0)" for i in range(num_features)
    )
    return from_json(lit(json.dumps(matrices)), "array<array<array<double>>>")[
        expr(row_bitmask)
    ]


def _dot_deviations_sql(vector: str) -> str:
    """Return SQL for the dot product of an array with the non-null deviations."""
    return " + ".join(
        f"{vector}[{i}] * coalesce(deviations[{i}], 0)" for i in range(len(HOME_FACTS))
    )


def _conditional_z_score_sql(index: int) -> str:
    """Return SQL for a feature's absolute z-score given the others: null if missing, infinite if invalid."""
    z_score = f"try_divide(abs(pulls[{index}]), sqrt(precision[{index}][{index}]))"
    return f"if(impossible[{index}], double('inf'), {z_score})"


def with_anomaly_scores(listings: DataFrame) -> DataFrame:
    """Add `anomaly_score`, in standard deviations, and `suspect_field` to deduplicated listings.

    The suspect field is the least likely one given all the others, or null if every feature is missing.
    With normally distributed deviations, about one valid listing in a thousand would score above 4.5. The score
    rises as a value gets more extreme. Listings with an invalid value, such as a negative size, rank above all
    valid ones, and those whose price is zero, negative or non-finite rank highest.
    """
    df = materialize(_with_deviations(materialize(listings)))
    field_scores = ", ".join(
        f"struct({_conditional_z_score_sql(i)} AS surprise, '{fact}' AS fact)"
        for i, fact in enumerate(HOME_FACTS)
    )
    scored = (
        df.withColumn("precision", _observed_precision_matrix(_estimate_covariance(df)))
        .withColumn(
            "pulls", expr(f"transform(precision, row -> {_dot_deviations_sql('row')})")
        )
        .withColumn("suspect", expr(f"greatest({field_scores})"))
        .withColumn(
            "distance", expr(f"sqrt(greatest({_dot_deviations_sql('pulls')}, 0))")
        )
    )
    severity = f"if(impossible[{HOME_FACTS.index('price')}], 2, int(array_contains(impossible, true)))"
    return with_scalar_columns(
        scored, scored.selectExpr("max(distance) + 1 AS beyond_all")
    ).selectExpr(
        *listings.columns,
        f"distance + {severity} * beyond_all AS anomaly_score",
        "nvl2(suspect.surprise, suspect.fact, NULL) AS suspect_field",
    )
