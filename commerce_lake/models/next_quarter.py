"""Predict each buyer's repeat purchase probability and spend for the next quarter.

The models train on point-in-time snapshots: features are computed as of each earlier quarter and
labelled with the subsequent outcome. If the history is too short, it is split at the midpoint and
the effect of horizon length is learned along with the other features.
"""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    percentile,
    struct,
    when,
)

from commerce_lake.functions.money import as_double, exact_sum, zero_if_null
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.scratch import materialize

QUARTER_DAYS = 92
# Limit history to this quantile of purchase-day ages, so bad timestamps add no training cutoffs.
HISTORY_SHARE = 0.99
# Weight of the pseudo-observations that shrink each coefficient towards zero. They keep the fit
# finite on small or single-class training sets and have negligible effect on large ones.
PRIOR_WEIGHT = 0.5


def _training_windows(history_days: int) -> list[tuple[int, int]]:
    """Return the lookback and label horizon, both in days, for each training cutoff."""
    if history_days >= 2 * QUARTER_DAYS:
        max_lag = history_days - QUARTER_DAYS
        return [
            (lag, QUARTER_DAYS)
            for lag in range(QUARTER_DAYS, max_lag + 1, QUARTER_DAYS)
        ]
    lag = max(history_days // 2, 1)
    return [(lag, horizon) for horizon in {lag, (lag + 1) // 2}]


def _snapshots(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Build per-buyer features and labels as of ``cutoff`` and each earlier training cutoff.

    Each snapshot is taken ``days_back`` days before ``cutoff`` and labelled over ``horizon`` days.
    """
    daily = materialize(
        purchases.withColumn("days_before", datediff(lit(cutoff), "date_achat"))
        .filter(col("id_client").isNotNull() & (col("days_before") > -QUARTER_DAYS))
        .groupBy("id_client", "days_before")
        .agg(count("*").alias("nb_rows"), exact_sum("montant").alias("amount"))
    )
    (history_days,) = (
        daily.filter("days_before > 0")
        .agg(percentile("days_before", HISTORY_SHARE))
        .first()
    )
    windows = [
        struct(lit(lag).alias("days_back"), lit(horizon).alias("horizon"))
        for lag, horizon in [
            (0, QUARTER_DAYS),
            *_training_windows(round(history_days or 0)),
        ]
    ]
    offset = col("days_before") - col("days_back")
    is_past = offset > 0
    age = when(offset > 0, offset)
    return materialize(
        daily.select("*", inline(array(*windows)))
        .filter(offset > -col("horizon"))
        .groupBy("id_client", "days_back", "horizon")
        .agg(
            F.min(age).alias("silence"),
            F.max(age).alias("tenure"),
            count(age).alias("nb_days"),
            F.sum(exp(-age / 30)).alias("pace_lately"),
            F.sum(exp(-age / 120)).alias("pace_overall"),
            F.sum(when(is_past, col("nb_rows"))).alias("nb_before"),
            as_double(F.sum(when(is_past, col("amount")))).alias("spend_before"),
            bool_or(~is_past).alias("bought_again"),
            zero_if_null(as_double(F.sum(when(~is_past, col("amount"))))).alias(
                "actual_spend"
            ),
        )
        .filter(col("nb_days") > 0)
    )


def _features() -> list[Column]:
    active_days = col("nb_days")
    recency = col("silence")
    tenure = col("tenure")
    # Expected visits since the last purchase at the buyer's usual rate; high values suggest churn.
    missed_visits = recency * active_days / (tenure - recency + 60)
    log_horizon = log(col("horizon") / QUARTER_DAYS)
    raw_features = [
        recency,
        tenure,
        active_days,
        col("pace_lately"),
        col("pace_overall"),
        missed_visits,
        col("spend_before") / active_days,
        col("nb_before") / active_days,
    ]
    return [*map(log1p, raw_features), least(missed_visits, lit(10.0)), log_horizon]


def _fit_glm(training: DataFrame, label: Column, family: str, neutral: float) -> Column:
    """Fit a GLM regularized towards the ``neutral`` label and return its linear predictor."""
    features = _features()
    prior_rows = [
        ((sign * unit_vector).tolist(), neutral + offset, PRIOR_WEIGHT)
        for unit_vector in np.eye(len(features))
        for sign in (-1, 1)
        for offset in (-0.5, 0.5)
    ]
    df = literal_table(
        training.sparkSession, prior_rows, "x array<double>, label double, w double"
    )
    df = df.union(training.select(array(*features), label, lit(1.0)))
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="w", regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(
        materialize(df.withColumn("features", array_to_vector("x")).drop("x"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (w * feature for w, feature in zip(weights, features)), lit(model.intercept)
    )


def _fit_repeat_probability(training: DataFrame) -> Column:
    log_odds = _fit_glm(
        training, col("bought_again").cast("double"), "binomial", neutral=0.5
    )
    return 1 / (1 + exp(-log_odds))


def _fit_log_spend(training: DataFrame) -> Column:
    """Fit log spend on repeat buyers and clip predictions to roughly the observed range."""
    repeat_buyers = training.filter("bought_again")
    label = log1p("actual_spend")
    mean, min_label, max_label = repeat_buyers.agg(
        *(zero_if_null(f(label)) for f in (avg, F.min, F.max))
    ).first()
    prediction = _fit_glm(repeat_buyers, label, "gaussian", neutral=mean)
    return least(greatest(prediction, lit(min_label)), lit(max_label + 1))


def predict_repeat_probability(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's purchase ``probability`` and outcome for the quarter from ``cutoff``."""
    snapshots = _snapshots(purchases, cutoff)
    is_training = col("days_back") > 0
    probability = _fit_repeat_probability(snapshots.filter(is_training))
    return snapshots.filter(~is_training).select(
        "id_client", "nb_before", "bought_again", probability.alias("probability")
    )


def forecast_spend(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's predicted and actual spend for the quarter starting at ``cutoff``.

    The expectation is taken on a log scale: purchase probability times conditional log spend.
    Predictions rank clients well, but their sum underestimates expected revenue.
    """
    snapshots = _snapshots(purchases, cutoff)
    is_training = col("days_back") > 0
    training = snapshots.filter(is_training)
    prediction = expm1(_fit_repeat_probability(training) * _fit_log_spend(training))
    return snapshots.filter(~is_training).select(
        "id_client", "spend_before", "actual_spend", prediction.alias("predicted_spend")
    )
