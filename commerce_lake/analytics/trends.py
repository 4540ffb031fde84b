"""Revenue trends by country and product.

Window functions run over one country's months or days, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    grouping,
    grouping_id,
    hour,
    last_day,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from commerce_lake.functions.dates import (
    day_of,
    month_label,
    month_number,
    weekday_name,
)
from commerce_lake.functions.money import (
    as_double,
    to_decimal,
    exact_sum,
    zero_if_null,
    percent,
    safe_divide,
)
from commerce_lake.operators.keys import lookup, top_per_group
from commerce_lake.operators.ordered import rank, scan_in_order
from commerce_lake.sources.scratch import materialize


def _sales_aggregates() -> list[Column]:
    return [count("*").alias("nb_purchases"), exact_sum("montant").alias("revenue")]


def _count_distinct_buyers() -> Column:
    return count_distinct("id_client").alias("nb_buyers")


def aggregate_product_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by product and month, with revenue share and rank within the month."""
    product_sales = materialize(
        purchases.dropna(subset=["date_achat", "produit"])
        .groupBy(month_number("date_achat").alias("month"), "produit")
        .agg(*_sales_aggregates(), _count_distinct_buyers())
    )
    ranked = scan_in_order(
        product_sales, ["month"], [desc("revenue")], revenue_rank=rank()
    )
    monthly_totals = product_sales.groupBy("month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    return lookup(ranked, monthly_totals, ["month"]).select(
        "produit",
        month_label(col("month")).alias("annee_mois"),
        "nb_purchases",
        as_double("revenue"),
        "nb_buyers",
        percent("revenue", "month_revenue").alias("share_pct"),
        "revenue_rank",
    )


def compute_country_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue by country, with MoM and YoY growth and a year-to-date total."""
    monthly_revenue = (
        sales.dropna(subset=["date_achat", "pays"])
        .groupBy("pays", month_number("date_achat").alias("month"))
        .agg(exact_sum("montant").alias("amount"))
    )
    country_window = Window.partitionBy("pays").orderBy("month")
    ytd_window = Window.partitionBy("pays", floor(col("month") / 12)).orderBy("month")

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = F.sum("amount").over(
            country_window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(col("amount") - prior_revenue, prior_revenue)

    return monthly_revenue.select(
        "pays",
        month_label(col("month")).alias("annee_mois"),
        as_double("amount").alias("revenue"),
        compute_growth_pct(1).alias("mom_pct"),
        compute_growth_pct(12).alias("yoy_pct"),
        as_double(F.sum("amount").over(ytd_window)).alias("ytd_revenue"),
    )


def aggregate_country_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate purchase count and exact revenue by country and day, for days with sales."""
    return (
        sales.dropna(subset=["date_achat", "pays"])
        .groupBy("pays", day_of("date_achat").alias("sale_day"))
        .agg(*_sales_aggregates())
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily sales and moving averages by country, zero-filled within months with sales."""
    map_entry = struct("sale_day", struct("nb_purchases", "revenue"))
    daily_sales = (
        aggregate_country_daily_sales(sales)
        .groupBy("pays", trunc("sale_day", "month").alias("first_day"))
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
        .withColumn("sale_day", explode(sequence("first_day", last_day("first_day"))))
        .withColumn("day", try_element_at("by_day", "sale_day"))
    )
    country_window = Window.partitionBy("pays").orderBy(unix_date("sale_day"))

    def compute_moving_average(num_days: int) -> Column:
        rolling_revenue = F.sum("day.revenue").over(
            country_window.rangeBetween(1 - num_days, 0)
        )
        return (as_double(zero_if_null(rolling_revenue)) / num_days).alias(
            f"mean_{num_days}d"
        )

    return daily_sales.select(
        "pays",
        "sale_day",
        zero_if_null("day.nb_purchases").alias("nb_purchases"),
        as_double(zero_if_null("day.revenue")).alias("revenue"),
        compute_moving_average(7),
        compute_moving_average(28),
    )


def aggregate_weekday_hour_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate sales for all 168 hours of the week, including hours with no purchases."""
    hour_of_week = weekday("date_achat") * 24 + hour("date_achat")
    hourly_sales = (
        purchases.dropna(subset="date_achat")
        .groupBy(hour_of_week.alias("slot"))
        .agg(*_sales_aggregates(), _count_distinct_buyers())
    )
    all_hours = purchases.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return all_hours.join(hourly_sales, "slot", "left").select(
        weekday_name((col("slot") / 24).cast("int")).alias("jour_semaine"),
        (col("slot") % 24).alias("hour_of_day"),
        zero_if_null("nb_purchases").alias("nb_purchases"),
        as_double(zero_if_null("revenue")).alias("revenue"),
        zero_if_null("nb_buyers").alias("nb_buyers"),
        safe_divide("revenue", "nb_purchases").alias("mean_amount"),
    )


def cube(sales: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct buyers by country, product and month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: country (4), product (2) and month (1).
    Each client has one country, so buyer counts are additive across countries and only four of
    the eight grouping sets need a per-client aggregation.
    """
    client_keys = ["pays", "id_client"]
    levels = [
        client_keys + dims
        for dims in (["produit", "month"], ["produit"], ["month"], [])
    ]
    sums = [F.sum(name).alias(name) for name in ("nb_purchases", "revenue")]
    by_client = (
        sales.withColumns(
            {"month": month_number("date_achat"), "montant": to_decimal("montant")}
        )
        .groupingSets(levels, *client_keys, "produit", "month")
        .agg(grouping_id().alias("level"), *_sales_aggregates())
    )
    keys = ["level", "produit", "month"]
    by_country = by_client.groupBy("pays", *keys).agg(
        *sums, count("id_client").alias("buyers")
    )
    return (
        by_country.groupingSets([["pays", *keys], keys], "pays", *keys)
        .agg(
            grouping("pays").alias("everywhere"),
            *sums,
            F.sum("buyers").alias("nb_buyers"),
        )
        .select(
            (col("everywhere") * 4 + col("level")).cast("int").alias("rolled_up"),
            "pays",
            "produit",
            month_label(col("month")).alias("annee_mois"),
            "nb_purchases",
            as_double("revenue"),
            "nb_buyers",
        )
    )


def get_top_products_by_country(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return each country's top products by revenue; ``affinity`` is local share / global share."""
    totals = materialize(
        sales.dropna(subset=["pays", "produit"])
        .groupBy("pays", "produit")
        .agg(*_sales_aggregates())
    )
    top = top_per_group(totals, ["pays"], [desc("revenue"), "produit"], limit)
    for key in ("pays", "produit"):
        top = lookup(
            top,
            totals.groupBy(key).agg(F.sum("revenue").alias(f"{key}_revenue")),
            [key],
        )
    country_share = percent("revenue", "pays_revenue")
    overall_share = percent("produit_revenue", totals.agg(F.sum("revenue")).scalar())
    return top.select(
        "pays",
        "position",
        "produit",
        "nb_purchases",
        as_double("revenue"),
        country_share.alias("share_pct"),
        safe_divide(country_share, overall_share).alias("affinity"),
    )


def compute_revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Compute a price-volume-mix revenue bridge between consecutive months.

    Each step changes one factor. First, remove products that are no longer sold. Then, for products
    sold in both months, apply the new total volume, the new mix at the previous mean prices, and
    the new prices. Newly sold products account for the remainder.
    """
    stack_expr = (
        "stack(2, month, sold, NULL, month + 1, NULL, sold) AS (month, new, old)"
    )
    product_sales = (
        purchases.dropna(subset=["date_achat", "produit"])
        .groupBy(month_number("date_achat").alias("month"), "produit")
        .agg(struct(*_sales_aggregates()).alias("sold"))
        .selectExpr("produit", stack_expr)
        .groupBy("month", "produit")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = col("old"), col("new")

    def sum_matched(value: Column) -> Column:
        return zero_if_null(
            as_double(F.sum(when(old.isNotNull() & new.isNotNull(), value)))
        )

    volume_ratio = zero_if_null(
        safe_divide(sum_matched(new["nb_purchases"]), sum_matched(old["nb_purchases"]))
    )
    revenue_at_old_prices = new["nb_purchases"] * safe_divide(
        old["revenue"], old["nb_purchases"]
    )
    return (
        product_sales.groupBy(month_label(col("month")).alias("annee_mois"))
        .agg(
            as_double(F.sum(old["revenue"])).alias("previous_revenue"),
            sum_matched(old["revenue"]).alias("after_dropped"),
            (sum_matched(old["revenue"]) * volume_ratio).alias("after_volume"),
            sum_matched(revenue_at_old_prices).alias("after_mix"),
            sum_matched(new["revenue"]).alias("after_price"),
            as_double(F.sum(new["revenue"])).alias("revenue"),
        )
        .dropna()
        .withColumn("price_index", percent("after_price", "after_mix"))
    )
