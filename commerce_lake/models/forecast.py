"""Forecast daily revenue per country as purchase count times typical purchase amount.

The count is the product of four estimated factors: the shop's recent level, the seasonal level
shift at the same time last year, weekday seasonality and the country's share. Daily data for small
countries is noisy, so the first three are estimated shop-wide. Using counts and medians makes the
forecast robust to outlier amounts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    get,
    lit,
    median,
    sequence,
    transform,
    weekday,
    when,
)

from commerce_lake.analytics.trends import aggregate_country_daily_sales
from commerce_lake.functions.money import as_double, zero_if_null, safe_divide
from commerce_lake.sources.scratch import materialize

RECENT_DAYS = 28
YEAR_DAYS = 364
AMOUNT_DAYS = 182
SHARE_HALF_LIFE_DAYS = 60
# Pseudocounts added to the numerator and denominator to shrink low-volume ratios towards 1.
STEP_PRIOR, WEEKDAY_PRIOR = 2_000, 20


def _sum_in_age_range(value: Column, min_age: int, max_age: int) -> Column:
    """Sum ``value`` over rows that are ``min_age`` to ``max_age`` days old, inclusive."""
    return as_double(
        zero_if_null(F.sum(when(col("age").between(min_age, max_age), value)))
    )


def _decayed_purchases() -> Column:
    return F.sum(col("nb_purchases") * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS))


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return a single array of weekday factors that scale decayed counts to expected purchases."""
    count = col("nb_purchases")
    level = zero_if_null(
        safe_divide(
            _sum_in_age_range(count, 1, RECENT_DAYS) / RECENT_DAYS, _decayed_purchases()
        )
    )

    max_age = YEAR_DAYS + RECENT_DAYS
    before = _sum_in_age_range(count, YEAR_DAYS + 1, max_age) + STEP_PRIOR
    after = (
        _sum_in_age_range(count, YEAR_DAYS - RECENT_DAYS + 1, YEAR_DAYS) + STEP_PRIOR
    )
    level_shift = when(
        count_if(col("age").between(max_age, max_age + 6)) > 0, after / before
    )

    weekday_mean = _sum_in_age_range(count, 1, YEAR_DAYS) / 7 + WEEKDAY_PRIOR
    weekday_totals = (
        _sum_in_age_range(when(weekday("sale_day") == n, count), 1, YEAR_DAYS)
        for n in range(7)
    )
    return history.agg(
        array(*weekday_totals).alias("weekdays"),
        (level * coalesce(level_shift, lit(1.0)) / weekday_mean).alias("scale"),
    ).select(
        transform("weekdays", lambda total: (total + WEEKDAY_PRIOR) * col("scale"))
    )


def forecast_revenue(
    sales: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily revenue per country from ``cutoff``, with actuals and a constant baseline."""
    daily = materialize(aggregate_country_daily_sales(sales))
    age = col("age")
    history = daily.withColumn("age", datediff(lit(cutoff), "sale_day")).filter(age > 0)

    amount = safe_divide("revenue", "nb_purchases")
    country_stats = history.groupBy("pays").agg(
        (_sum_in_age_range(col("revenue"), 1, RECENT_DAYS) / RECENT_DAYS).alias(
            "baseline"
        ),
        _decayed_purchases().alias("weight"),
        coalesce(median(when(age <= AMOUNT_DAYS, amount)), median(amount)).alias(
            "amount"
        ),
    )
    forecast_dates = sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    weekday_factor = get(_weekday_factors(history).scalar(), weekday("sale_day"))
    return (
        country_stats.withColumn("sale_day", explode(forecast_dates))
        .join(daily, ["pays", "sale_day"], "left")
        .select(
            "pays",
            "sale_day",
            as_double(zero_if_null("revenue")).alias("actual_revenue"),
            "baseline",
            (col("weight") * weekday_factor * col("amount")).alias("forecast"),
        )
    )
