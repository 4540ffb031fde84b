"""Detect daily sales anomalies at shop, country and product level.

The shop baseline is a weekday seasonality factor times a centered rolling median. The baseline for
a country or product is its usual share of actual shop sales, so a shop-wide event is reported once
rather than for every subseries. When the rolling window is abnormally low or too sparse for a
reliable median, the baseline falls back to the long-term level, so outages of any length are
detected. Every day of every series is scored, and weak evidence yields a low score. Purchases
cluster within visits, so counts are overdispersed; dispersion is estimated per series.

All windows run over the days of a single series, so their size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    median,
    percentile,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    weekday,
    when,
)

from commerce_lake.functions.dates import day_of
from commerce_lake.functions.money import (
    as_double,
    to_decimal,
    zero_if_null,
    safe_divide,
)
from commerce_lake.operators.keys import lookup, union_by_name
from commerce_lake.sources.scratch import materialize

SHOP = "shop"
COUNTRY = "country"
PRODUCT = "product"
LEVEL_RADIUS_DAYS = 10
# Minimum daily purchases and fraction of the long-term level required to use the rolling median.
DENSE_PURCHASES, QUIET_SHARE = 5, 0.25
# Downweight days below this fraction of typical shop sales, such as those from bad timestamps.
OUTLIER_SHARE = 0.02
# Amounts are suspect when they are too high or too low by this factor on average.
PRICE_FACTOR = 3.0
# Floor on the standard deviation of log amounts, so a single 10x outlier is not a broken load.
MIN_PRICE_SPREAD = 0.6
# Median absolute deviation (MAD) of a standard normal, and pseudo-observations added per series.
MEDIAN_DEVIATION, PRIOR_DAYS = 0.6745, 8

_SERIES_KEYS = ["scope", "name"]
_SUM_COLUMNS = ("nb_purchases", "revenue", "log_amounts")


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEYS).orderBy("sale_day")


def _array_median(values: Column) -> Column:
    return get(sort_array(values), (size(values) / 2).cast("int"))


def _rolling_median(value: Column) -> Column:
    window = _series_window().rowsBetween(-LEVEL_RADIUS_DAYS, LEVEL_RADIUS_DAYS)
    return _array_median(collect_list(value).over(window))


def _daily_series(sales: DataFrame) -> DataFrame:
    """Sum purchases, revenue and log amounts per series and day, omitting days without sales."""
    return (
        sales.dropna(subset="date_achat")
        .select(
            day_of("date_achat").alias("sale_day"),
            lit(1).alias("nb_purchases"),
            to_decimal("montant").alias("revenue"),
            log("montant").alias("log_amounts"),
            "pays",
            "produit",
        )
        .selectExpr(
            "*",
            f"stack(3, '{SHOP}', '', '{COUNTRY}', pays, '{PRODUCT}', produit) AS (scope, name)",
        )
        .dropna(subset="name")
        .groupBy(*_SERIES_KEYS, "sale_day")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _fill_gaps(daily_sales: DataFrame, time_col: str, end: Column) -> DataFrame:
    """Zero-fill gaps in ``time_col`` from the start of each series through ``end``."""
    current = col(time_col)
    following = lead(current).over(Window.partitionBy(*_SERIES_KEYS).orderBy(current))
    intervals = daily_sales.withColumn(
        "through", coalesce(following - 1, greatest(end, current))
    )
    exploded = intervals.withColumn("each", explode(sequence(current, "through")))
    metrics = (
        zero_if_null(when(col("each") == current, col(name))).alias(name)
        for name in _SUM_COLUMNS
    )
    return exploded.select(*_SERIES_KEYS, *metrics, col("each").alias(time_col))


def _shop_baseline(shop_sales: DataFrame, through: date | None) -> DataFrame:
    """Estimate expected shop-wide purchases for every calendar day.

    The long-term fallback is the lower of the purchase-weighted levels before and after each day.
    """
    count = col("nb_purchases")
    level = col("level")
    week_window = _series_window().rowsBetween(-3, 3)
    weekday_window = Window.partitionBy(*_SERIES_KEYS, weekday("sale_day"))
    full_window = Window.partitionBy(*_SERIES_KEYS)
    level_before, level_after, overall_level = (
        safe_divide(F.sum(level * count).over(window), F.sum(count).over(window))
        for window in (
            _series_window(),
            full_window.orderBy(desc("sale_day")),
            full_window,
        )
    )
    long_term_level = least(level_before, level_after)
    baseline = when(level >= QUIET_SHARE * long_term_level, level).otherwise(
        long_term_level
    )
    return (
        _fill_gaps(shop_sales, "sale_day", lit(through).cast("date"))
        .withColumn("relative", safe_divide(count, avg(count).over(week_window)))
        .withColumn("heft", F.sum(count).over(week_window))
        .withColumn(
            "weight", percentile("relative", 0.5, col("heft")).over(weekday_window)
        )
        .withColumn(
            "level", zero_if_null(_rolling_median(safe_divide(count, "weight")))
        )
        .withColumns(
            {
                "expected": col("weight") * baseline,
                "stray": OUTLIER_SHARE * overall_level,
            }
        )
    )


def _subseries_baseline(subseries: DataFrame, shop_sales: DataFrame) -> DataFrame:
    """Estimate expected purchases per subseries for each shop trading day since its first sale.

    The long-term fallback clamps the observed count to the range implied by the subseries'
    cumulative and overall shares. Both exclude the peak day, so one spike cannot inflate the
    baseline for all other days.
    """
    count = col("nb_purchases")
    total = col("shop_purchases")
    trading_days = shop_sales.select(
        "sale_day",
        count.alias("shop_purchases"),
        row_number().over(_series_window()).alias("day_no"),
    )
    indexed = lookup(subseries, trading_days, ["sale_day"])
    filled = _fill_gaps(indexed, "day_no", lit(trading_days.count()))
    cumulative, overall = (
        total
        * (F.sum(count).over(window) - F.max(count).over(window) + 1)
        / F.sum(total).over(window)
        for window in (_series_window(), Window.partitionBy(*_SERIES_KEYS))
    )
    lower = least(cumulative, overall)
    upper = greatest(cumulative, overall)
    rolling = total * _rolling_median(count / total)
    is_reliable = rolling >= greatest(lit(DENSE_PURCHASES), QUIET_SHARE * lower)
    expected = when(is_reliable, rolling).otherwise(
        least(greatest(count, lower), upper)
    )
    return lookup(filled, trading_days, ["day_no"]).withColumn("expected", expected)


def _with_z_scores(baselines: DataFrame) -> DataFrame:
    """Add robust z-scores for purchase count and price, scaled per series."""
    count = col("nb_purchases")
    expected = greatest(col("expected"), lit(0.1))
    # Poisson deviance residuals are approximately normal even for small counts.
    deviance = 2 * (zero_if_null(count * log(count / expected)) - count + expected)
    volume = greatest(count, expected)
    volume_weight = volume / (volume + zero_if_null("stray"))
    mean_log = safe_divide("log_amounts", count)
    log_factor = mean_log - median(mean_log).over(Window.partitionBy(*_SERIES_KEYS))
    residuals = materialize(
        baselines.select(
            *_SERIES_KEYS,
            "sale_day",
            *_SUM_COLUMNS,
            "expected",
            (volume_weight * signum(count - expected) * sqrt(F.abs(deviance))).alias(
                "score"
            ),
            (log_factor * sqrt(count)).alias("price_score"),
            exp(log_factor).alias("price_factor"),
        )
    )

    def estimate_scale(name: str, min_scale: float) -> Column:
        prior = lit([min_scale * MEDIAN_DEVIATION] * PRIOR_DAYS)
        mad = _array_median(concat(collect_list(F.abs(name)), prior))
        return greatest(mad / MEDIAN_DEVIATION, lit(min_scale)).alias(f"{name}_spread")

    min_scales = {"score": 1.0, "price_score": MIN_PRICE_SPREAD}
    grouped = residuals.filter(count > 0).groupBy(*_SERIES_KEYS)
    scales = grouped.agg(
        *(estimate_scale(name, floor) for name, floor in min_scales.items())
    )
    return lookup(residuals, scales, _SERIES_KEYS).withColumns(
        {name: col(name) / col(f"{name}_spread") for name in min_scales}
    )


def score_days(sales: DataFrame, through: date | None = None) -> DataFrame:
    """Compute ``expected`` purchases, ``score`` and ``price_score`` for each series and day.

    ``through`` is the last date the data should cover and defaults to the latest sale date. Set it
    to detect an ongoing shop-wide outage.
    """
    daily = materialize(_daily_series(sales))
    shop = daily.filter(col("scope") == SHOP)
    subseries = daily.filter(col("scope") != SHOP)
    return _with_z_scores(
        union_by_name(
            [_shop_baseline(shop, through), _subseries_baseline(subseries, shop)]
        )
    )


def detect_anomalies(
    sales: DataFrame, threshold: float = 4.5, through: date | None = None
) -> DataFrame:
    """Return days at least ``threshold`` standard deviations from baseline, with a likely cause."""
    is_price_outlier = ~col("price_factor").between(1 / PRICE_FACTOR, PRICE_FACTOR)
    is_misdated = (col("scope") == SHOP) & (col("expected") == 0)
    cause = (
        when(is_price_outlier & (F.abs("price_score") >= threshold), "broken_load")
        .when(is_misdated & (col("score") >= threshold), "broken_load")
        .when(col("score") <= -threshold, "outage")
        .when(col("score") >= threshold, "promotion")
    )
    flagged = score_days(sales, through).select(
        "scope",
        when(col("scope") != SHOP, col("name")).alias("name"),
        "sale_day",
        cause.alias("likely_cause"),
        "nb_purchases",
        col("expected").alias("expected_purchases"),
        as_double("revenue"),
        "price_factor",
        "score",
    )
    return flagged.dropna(subset="likely_cause")
