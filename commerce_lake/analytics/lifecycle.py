"""Client lifecycle metrics: conversion, retention and churn.

Purchases are deduplicated to distinct days or months per client before any window function, so a
client's partition size is bounded by the date range rather than by purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    when,
)

from commerce_lake.functions.dates import day_of, month_label, month_number
from commerce_lake.functions.money import (
    as_double,
    exact_sum,
    zero_if_null,
    percent,
    safe_divide,
)


def _get_active_periods(purchases: DataFrame, period: Column) -> DataFrame:
    return purchases.select("id_client", period).dropna().distinct()


def _assign_cohorts(clients: DataFrame) -> DataFrame:
    valid_clients = clients.dropna(subset=["id_client", "date_inscription"])
    return valid_clients.withColumn("cohort", month_number("date_inscription"))


def compute_cohort_retention(clients: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per client by sign-up cohort and month offset."""
    cohort_sizes = (
        _assign_cohorts(clients).groupBy("cohort").agg(count("*").alias("cohort_size"))
    )
    activity = (
        _assign_cohorts(sales)
        .withColumn("month_offset", month_number("date_achat") - col("cohort"))
        .filter(col("month_offset") >= 0)
        .groupBy("cohort", "month_offset")
        .agg(
            count_distinct("id_client").alias("nb_active"),
            exact_sum("montant").alias("amount"),
        )
    )
    cumulative_revenue = F.sum("amount").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    cohort_metrics = activity.join(cohort_sizes, "cohort").withColumn(
        "so_far", cumulative_revenue
    )
    return cohort_metrics.select(
        month_label(col("cohort")).alias("cohort"),
        "month_offset",
        "cohort_size",
        "nb_active",
        percent("nb_active", "cohort_size").alias("retention_pct"),
        as_double("amount").alias("revenue"),
        safe_divide("so_far", "cohort_size").alias("cumulative_per_client"),
    )


def compute_conversion_funnel(clients: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute conversions, time to first purchase and repeat buyers by cohort and country."""
    day = day_of("date_achat")
    buyers = (
        sales.filter(col("date_achat") >= col("date_inscription"))
        .groupBy("id_client")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    days_to_convert = datediff("first_day", "date_inscription")
    return (
        _assign_cohorts(clients)
        .join(buyers, "id_client", "left")
        .groupBy("cohort", "pays")
        .agg(
            count("*").alias("nb_clients"),
            count(days_to_convert).alias("nb_buyers"),
            count_if(days_to_convert <= 7).alias("nb_within_7d"),
            count_if(days_to_convert <= 30).alias("nb_within_30d"),
            count_if(col("last_day") > col("first_day")).alias("nb_repeat"),
            # An exact median is cheap: Spark keeps one counter per distinct whole-day value.
            median(days_to_convert).alias("median_delay"),
        )
        .withColumn("cohort", month_label(col("cohort")))
    )


def compute_purchase_intervals(purchases: DataFrame, as_of: date) -> DataFrame:
    """Summarize each repeat buyer's purchase gaps and flag inactivity exceeding the longest one."""
    days = _get_active_periods(purchases, day_of("date_achat").alias("day")).filter(
        col("day") < as_of
    )
    client_window = Window.partitionBy("id_client").orderBy("day")
    month = month_number("day")
    is_streak_start = coalesce(month - month_number("day_before") > 1, lit(True))
    streak_months = month - F.max(when(is_streak_start, month)).over(client_window) + 1
    gap_days = datediff("day", "day_before")
    return (
        days.withColumn("day_before", lag("day").over(client_window))
        .withColumn("streak", streak_months)
        .groupBy("id_client")
        .agg(
            count("*").alias("nb_days"),
            avg(gap_days).alias("mean_gap"),
            median(gap_days).alias("median_gap"),
            F.max(gap_days).alias("max_gap"),
            F.max("streak").alias("longest_streak"),
            (datediff(lit(as_of), F.max("day")) > F.max(gap_days)).alias("overdue"),
        )
        .filter(col("nb_days") > 1)
    )


def compute_buyer_flows(purchases: DataFrame) -> DataFrame:
    """Count each month's new, retained and returned buyers, and prior-month buyers who lapsed."""
    month = col("month")
    active_months = _get_active_periods(
        purchases, month_number("date_achat").alias("month")
    )
    gap = month - lag(month).over(Window.partitionBy("id_client").orderBy(month))
    status = when(gap.isNull(), "new").when(gap == 1, "retained").otherwise("returned")
    flows = (
        active_months.select(month, status.alias("kind"))
        .groupBy("month", "kind")
        .count()
        .selectExpr(
            "stack(2, month, kind, month + 1, 'last_month') AS (month, kind)", "count"
        )
    )
    new, retained, returned, previous_active = (
        zero_if_null(F.sum(when(col("kind") == name, col("count"))))
        for name in ("new", "retained", "returned", "last_month")
    )
    return flows.groupBy(month_label(month).alias("annee_mois")).agg(
        (new + retained + returned).alias("nb_active"),
        new.alias("nb_new"),
        retained.alias("nb_retained"),
        returned.alias("nb_returned"),
        (previous_active - retained).alias("nb_lapsed"),
    )


def count_rolling_active_buyers(purchases: DataFrame) -> DataFrame:
    """Return exact distinct buyer counts for the 1-, 7- and 30-day windows ending on each day.

    Each client is counted only through their most recent purchase day. This makes the counts
    additive, so they are aggregated by start day and duration before being exploded into dates.
    """
    window_sizes = (1, 7, 30)
    active_days = _get_active_periods(purchases, day_of("date_achat").alias("day"))
    next_purchase_day = lead("day").over(Window.partitionBy("id_client").orderBy("day"))
    duration_days = least(datediff(next_purchase_day, "day"), lit(max(window_sizes)))
    active_counts = [
        zero_if_null(F.sum(when(col("age") < size, col("count")))).alias(
            f"active_{size}d"
        )
        for size in window_sizes
    ]
    return (
        active_days.select("day", duration_days.alias("nb_days"))
        .groupBy("day", "nb_days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("nb_days") - 1)))
        .groupBy(date_add("day", "age").alias("sale_day"))
        .agg(*active_counts)
        .withColumn("stickiness", safe_divide("active_1d", "active_30d"))
    )
