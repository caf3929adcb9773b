"""Models that predict a home's price and bedroom segment from its other features.

Both take the output of `build_current_listings`. All predictions are out-of-fold, so comparing them with
the actual values is a valid held-out evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, expr, get, lit, nullif

from hearthmart.functions.numeric import finite_log, is_positive_finite
from hearthmart.functions.segments import UNKNOWN_SEGMENT, segment_label, segment_number
from hearthmart.learning.crossfit import (
    NUM_FOLDS,
    assign_fold_by_address,
    predict_out_of_fold,
)
from hearthmart.marts.silver import ADDRESS, HOME_FACTS
from hearthmart.operators.frames import aggregate, with_scalar_columns
from hearthmart.sources.scratch import materialize

# Prices vary far more between cities than within one, whereas room counts barely depend on the city.
_PRICE_CITY_PRIOR_HOMES = 0.5
_SEGMENT_CITY_PRIOR_HOMES = 20.0
_MAX_EXP_ARGUMENT = 709


def _get_predictor_features(target: str) -> list[str]:
    return [name for name in HOME_FACTS if name != target]


def predict_prices(current_listings: DataFrame) -> DataFrame:
    """Return each address with its price and a `predicted_price` based on location, rooms and size."""
    homes = materialize(current_listings.select(*ADDRESS, *HOME_FACTS))
    predictions = predict_out_of_fold(
        homes,
        finite_log("price"),
        _get_predictor_features("price"),
        _PRICE_CITY_PRIOR_HOMES,
    )
    clipped_log_price = (
        f"greatest(least(prediction, {_MAX_EXP_ARGUMENT}), -{_MAX_EXP_ARGUMENT})"
    )
    return predictions.selectExpr(
        *ADDRESS, "price", f"exp({clipped_log_price}) AS predicted_price"
    )


def price_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of `predict_prices` and of a median-price baseline."""
    labelled = predictions.filter(is_positive_finite("price"))
    return with_scalar_columns(
        labelled, labelled.selectExpr("percentile_approx(price, 0.5) AS guess")
    ).selectExpr(
        "count(*) AS held_out_homes",
        "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS model_error",
        "percentile_approx(abs(ln(guess / price)), 0.5) AS baseline_error",
    )


def _candidate_segments(homes: DataFrame) -> Column:
    """Return the segment labels seen outside each row's fold, falling back to all observed labels."""
    fold_labels = (
        homes.select(assign_fold_by_address(), "label").dropna().distinct().collect()
    )
    all_segments = {segment for _, segment in fold_labels}
    per_fold = (
        {segment for label_fold, segment in fold_labels if label_fold != fold}
        or all_segments
        for fold in range(NUM_FOLDS)
    )
    return get(
        lit([sorted(segments) for segments in per_fold]).cast("array<array<int>>"),
        "fold",
    )


def predict_segments(current_listings: DataFrame) -> DataFrame:
    """Return each address with its bedroom segment, a `predicted_segment` and the prediction's `confidence`.

    Segments are ordinal, so the model regresses the segment number and picks the nearest segment. Confidence
    is that segment's Gaussian likelihood around the regression output, normalised over the candidates.
    """
    segment = segment_number(col("bedrooms"))
    label = nullif(segment, lit(UNKNOWN_SEGMENT)).alias("label")
    homes = materialize(current_listings.select(*ADDRESS, *HOME_FACTS, label))
    predictions = predict_out_of_fold(
        homes,
        col("label"),
        _get_predictor_features("bedrooms"),
        _SEGMENT_CITY_PRIOR_HOMES,
    )
    losses = "transform(candidates, s -> struct(pow((s - prediction) / residual_deviation, 2) / 2 AS misfit, s))"
    likelihood_sum = "aggregate(misfits.misfit, 0D, (sum, misfit) -> sum + exp(best.misfit - misfit))"
    return (
        predictions.withColumn("candidates", _candidate_segments(homes))
        .withColumn("misfits", expr(losses))
        .withColumn("best", array_min("misfits"))
        .select(
            *ADDRESS,
            segment_label(segment).alias("bedroom_segment"),
            segment_label(col("best.s")).alias("predicted_segment"),
            expr(f"try_divide(1, {likelihood_sum}) AS confidence"),
        )
    )


def segment_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of `predict_segments` and of a majority-class baseline."""
    labelled = predictions.filter(
        col("bedroom_segment") != segment_label(lit(UNKNOWN_SEGMENT))
    )
    agg_exprs = (
        "count(*) AS homes",
        "count_if(predicted_segment = bedroom_segment) AS hits",
    )
    return aggregate(labelled, ["bedroom_segment"], *agg_exprs).selectExpr(
        "coalesce(sum(homes), 0) AS held_out_homes",
        "sum(hits) / sum(homes) AS model_accuracy",
        "max(homes) / sum(homes) AS baseline_accuracy",
    )
