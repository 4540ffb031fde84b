"""Client value metrics: RFM scores, ABC classes and point-in-time spend."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from commerce_lake.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    timestamp_literal,
)
from commerce_lake.functions.money import (
    as_double,
    to_decimal,
    exact_sum,
    zero_if_null,
    percent,
)
from commerce_lake.operators.ordered import (
    max_before,
    rank,
    running_sum,
    scan_in_order,
    scan_in_time,
    sum_before,
)
from commerce_lake.operators.quantiles import exact_quantiles
from commerce_lake.operators.skew import hot_key_salt_counts
from commerce_lake.sources.scratch import materialize, materialize_as_table

NB_SCORES = 5


def build_buyer_profiles(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency, frequency and exact spend from purchases before ``as_of``."""
    is_eligible = col("id_client").isNotNull() & (
        col("date_achat") < timestamp_literal(as_of)
    )
    return (
        purchases.filter(is_eligible)
        .groupBy("id_client")
        .agg(
            datediff(lit(as_of), F.max("date_achat")).alias("recency_days"),
            count("*").alias("frequency"),
            exact_sum("montant").alias("spend"),
        )
    )


def compute_rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Assign each buyer quintile scores from 1 to 5 for recency, frequency and monetary value.

    A score is 1 plus the number of quintile boundaries that the buyer strictly exceeds, so twelve
    exact boundaries replace three global rankings.
    """
    profiles = materialize(build_buyer_profiles(purchases, as_of))
    metrics = {"r": -col("recency_days"), "f": col("frequency"), "m": col("spend")}
    metric_values = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "axis", "merit"
    )
    quintiles = {f"cut_{n}": Fraction(n, NB_SCORES) for n in range(1, NB_SCORES)}
    cuts = exact_quantiles(metric_values, ["axis"], "merit", **quintiles)
    cuts_map = cuts.agg(
        map_from_entries(collect_list(struct("axis", array(*quintiles))))
    )

    def score_metric(metric: str) -> Column:
        return (
            size(F.filter(col("cuts")[metric], lambda cut: cut < metrics[metric])) + 1
        )

    return profiles.withColumn("cuts", cuts_map.scalar()).select(
        "id_client",
        "recency_days",
        "frequency",
        as_double("spend"),
        *(score_metric(metric).alias(f"{metric}_score") for metric in metrics),
    )


def assign_abc_classes(
    client_summary: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Classify paying clients by spend: A up to ``a_pct`` of revenue, B up to ``b_pct``, then C."""
    payers = materialize(
        client_summary.select("id_client", "montant_total").filter(
            col("montant_total") > 0
        )
    )
    spend = to_decimal("montant_total")
    order_by = [desc("montant_total"), "id_client"]
    ranked = scan_in_order(
        payers, [], order_by, position=rank(), so_far=running_sum(spend)
    )
    prior = (col("so_far") - spend) * 100
    total = col("whole")
    abc_class = (
        when(prior < total * a_pct, "A").when(prior < total * b_pct, "B").otherwise("C")
    )
    return ranked.withColumn("whole", payers.agg(F.sum(spend)).scalar()).select(
        "id_client",
        "position",
        "montant_total",
        percent("so_far", total).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def compute_trailing_spend(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Compute the client's trailing and lifetime spend strictly before each purchase.

    Trailing totals are lifetime totals minus the purchases that have left the window. Both are
    running totals, so the cost does not depend on how many purchases fall within ``days``.
    """
    valid = materialize_as_table(
        purchases.dropna(subset=["id_client", "date_achat"]).select(
            "id_achat", "id_client", "date_achat", to_decimal("montant").alias("amount")
        )
    )
    events = valid.withColumn("at", epoch_seconds(col("date_achat")))
    window_seconds = days * SECONDS_PER_DAY
    if (salt_count := hot_key_salt_counts(valid.select("id_client"))) is None:
        totals = _compute_history_windowed(events, window_seconds)
    else:
        totals = _compute_history_windowed(
            events.filter(salt_count == 1), window_seconds
        ).unionByName(
            _compute_history_sliced(events.filter(salt_count > 1), window_seconds)
        )
    return totals.select(
        "id_achat",
        "id_client",
        "date_achat",
        (zero_if_null("nb_ever") - zero_if_null("nb_expired")).alias(f"nb_{days}d"),
        as_double(zero_if_null("ever") - zero_if_null("expired")).alias(
            f"spend_{days}d"
        ),
        as_double(zero_if_null("ever")).alias("spend_before"),
        (col("at") - col("latest")).alias("seconds_since_last"),
    )


def _compute_history_windowed(purchases: DataFrame, window_seconds: int) -> DataFrame:
    """Compute lifetime and expired totals before each purchase; each client runs in one task."""
    window = Window.partitionBy("id_client").orderBy("at")
    lifetime, expired = (
        window.rangeBetween(Window.unboundedPreceding, -1 - lag)
        for lag in (0, window_seconds)
    )
    return purchases.withColumns(
        {
            "nb_ever": count("*").over(lifetime),
            "ever": F.sum("amount").over(lifetime),
            "latest": F.max("at").over(lifetime),
            "nb_expired": count("*").over(expired),
            "expired": F.sum("amount").over(expired),
        }
    )


def _compute_history_sliced(purchases: DataFrame, window_seconds: int) -> DataFrame:
    """Compute lifetime and expired totals in time slices, for hot keys too large for one task.

    A slice cannot read rows from earlier slices, so each purchase also emits an expiry event.
    """
    is_expiry = col("expires")
    event_time = col("at")
    events = purchases.withColumn("expires", explode(lit([False, True])))
    totals = scan_in_time(
        events.withColumn(
            "at", when(is_expiry, event_time + window_seconds).otherwise(event_time)
        ),
        ["id_client"],
        event_time,
        [],
        nb_ever=sum_before(when(~is_expiry, 1)),
        ever=sum_before(when(~is_expiry, col("amount"))),
        latest=max_before(when(~is_expiry, event_time)),
        nb_expired=sum_before(when(is_expiry, 1)),
        expired=sum_before(when(is_expiry, col("amount"))),
    )
    return totals.filter(~is_expiry).drop("expires")
