"""Linear regression with state and city effects, cross-fitted to avoid target leakage.

Homes are assigned to folds by address, and each fold is predicted by a model trained on the other folds. All
models are fitted together from aggregated moments in a few passes. Later passes downweight homes with large
residuals under the previous fit, which makes the models robust to mistyped targets without clipping them.
City has too high a cardinality to be a feature: a city's effect is its mean residual, shrunk towards its state's.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from hearthmart.learning.features import features
from hearthmart.marts.silver import ADDRESS, CITY
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

NUM_FOLDS = 5
RIDGE_PENALTY = 0.1
REWEIGHT_ITERATIONS = 2
# Residuals within this many standard deviations get full weight; larger ones get inverse-square weights.
FULL_WEIGHT_SIGMAS = 2.5
# Pseudo-count of homes used to shrink each state's effect towards zero.
STATE_PRIOR_HOMES = 5.0

_IS_TRAINING_ROW = "fold <> model AND target IS NOT NULL"


class LinearModel(NamedTuple):
    """Fitted coefficients, one per term, and the residual standard deviation."""

    coefficients: list[float]
    residual_deviation: float


def assign_fold_by_address() -> Column:
    """Hash the address to a fold number that is stable across passes and runs."""
    return pmod(xxhash64(*ADDRESS), lit(NUM_FOLDS)).cast("int")


def _build_design_columns(
    homes: DataFrame, feature_names: Sequence[str]
) -> dict[str, Column]:
    """Build the design matrix columns: an intercept, plus a value and a missing indicator per feature."""
    terms = [lit(1.0)]
    for value in features(homes, feature_names).values():
        terms += [coalesce(value, lit(0.0)), value.isNull().cast("double")]
    return {f"x{i}": term for i, term in enumerate(terms)}


def _solve_ridge(moments: np.ndarray) -> LinearModel:
    """Solve a ridge regression from the cross-product matrix of the terms and the target, which comes last."""
    penalty = np.diag([1e-9] + [RIDGE_PENALTY] * (len(moments) - 2))
    coefficients = np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, -1])
    residual_coefficients = np.append(-coefficients, 1.0)
    # A pseudo-observation with residual 1 avoids overconfidence on tiny samples.
    variance = (
        max(residual_coefficients @ moments @ residual_coefficients, 0.0) + 1
    ) / (moments[0, 0] + 1)
    return LinearModel(coefficients.tolist(), float(np.sqrt(variance)))


def _fit_models(weighted_df: DataFrame, terms: Sequence[str]) -> list[LinearModel]:
    """Fit one model per fold, each trained on all the other folds."""
    columns = [*terms, "target"]
    products = ", ".join(
        f"sum(weight * {a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    moments = np.zeros((NUM_FOLDS, len(columns), len(columns)))
    upper = np.triu_indices(len(columns))
    for model, sums in aggregate(
        weighted_df.filter(_IS_TRAINING_ROW), ["model"], f"array({products})"
    ).collect():
        moments[model][upper] = moments[model].T[upper] = sums
    return list(map(_solve_ridge, moments))


def _linear_predictor_sql(
    models: Sequence[LinearModel], terms: Sequence[str], model_col: str
) -> str:
    """Return SQL for the dot product of the terms with the coefficients of the model indexed by `model_col`."""
    term_coefficients = (
        ", ".join(f"{value}D" for value in values)
        for values in zip(*(m.coefficients for m in models))
    )
    return " + ".join(
        f"{term} * array({values})[{model_col}]"
        for term, values in zip(terms, term_coefficients)
    )


def _residual_stddev_sql(models: Sequence[LinearModel], model_col: str) -> str:
    return f"array({', '.join(f'{model.residual_deviation}D' for model in models)})[{model_col}]"


def _with_residuals_and_weights(
    df: DataFrame, models: Sequence[LinearModel], terms: Sequence[str]
) -> DataFrame:
    """Replicate each row per `model`, adding its `weight` and its `residual` under the previous fit, if any."""
    per_model = df.selectExpr("*", f"explode(sequence(0, {NUM_FOLDS - 1})) AS model")
    if not models:
        return per_model.withColumn("weight", lit(1.0))
    threshold = f"{FULL_WEIGHT_SIGMAS}D * {_residual_stddev_sql(models, 'model')}"
    residuals = per_model.selectExpr(
        "*", f"target - ({_linear_predictor_sql(models, terms, 'model')}) AS residual"
    )
    return residuals.selectExpr(
        "*", f"1 / greatest(pow(residual / ({threshold}), 2), 1) AS weight"
    )


def _estimate_location_effects(
    df: DataFrame,
    models: Sequence[LinearModel],
    terms: Sequence[str],
    prior_weight: float,
) -> DataFrame:
    """Estimate the combined state and city effect for each city and fold from the other folds' residuals."""
    city_totals = aggregate(
        _with_residuals_and_weights(df, models, terms),
        [*CITY, "model"],
        f"sum(if({_IS_TRAINING_ROW}, weight, 0)) AS homes",
        f"sum(if({_IS_TRAINING_ROW}, weight * residual, 0)) AS residual",
    )
    state_effects = aggregate(
        city_totals,
        ["state", "model"],
        f"sum(residual) / (sum(homes) + {STATE_PRIOR_HOMES}) AS of_state",
    )
    return city_totals.join(state_effects, ["state", "model"]).selectExpr(
        *CITY,
        "model AS fold",
        f"(residual + {prior_weight} * of_state) / (homes + {prior_weight}) AS place_effect",
    )


def predict_out_of_fold(
    homes: DataFrame,
    target: Column,
    feature_names: Sequence[str],
    city_prior_homes: float,
) -> DataFrame:
    """Add each home's `fold`, a finite `prediction` of `target`, and the model's `residual_deviation`.

    `homes` has one row per address and is scanned twice. Rows with a null target are excluded from
    training. A city needs `city_prior_homes` homes for its own residuals to weigh as much as its state's.
    """
    design = _build_design_columns(homes, feature_names)
    terms = list(design)
    df = materialize(
        homes.withColumns(
            {
                "fold": assign_fold_by_address(),
                "target": target.cast("double"),
                **design,
            }
        )
    )
    models = []
    for _ in range(1 + REWEIGHT_ITERATIONS):
        models = _fit_models(_with_residuals_and_weights(df, models, terms), terms)
    effects = LookupTable(
        _estimate_location_effects(df, models, terms, city_prior_homes), [*CITY, "fold"]
    )
    return effects.attach_to(df).selectExpr(
        *homes.columns,
        "fold",
        f"{_linear_predictor_sql(models, terms, 'fold')} + place_effect AS prediction",
        f"{_residual_stddev_sql(models, 'fold')} AS residual_deviation",
    )
