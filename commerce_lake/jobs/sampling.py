"""Sample silver for development: clients stratified by country, with all their purchases."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from commerce_lake.functions.money import zero_if_null
from commerce_lake.operators.ordered import rank, scan_in_order
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.plans.silver import join_clients
from commerce_lake.schemas import CLIENTS, PURCHASES
from commerce_lake.sources.lake import Layer


def draw_stratified_sample(
    clients: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Flag exactly ``quota = ceil(count * fraction)`` clients per country as ``sampled``.

    Clients are ranked by a seeded hash of their ID, so the sample is independent of data layout.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {fraction}")
    hashed_clients = clients.dropna(subset="id_client").withColumn(
        "lot", xxhash64(lit(seed), "id_client")
    )
    ranked_clients = scan_in_order(
        hashed_clients, ["pays"], ["lot", "id_client"], place=rank()
    )
    quota = ceil(count("*") * fraction.numerator / fraction.denominator)
    quotas = ranked_clients.groupBy("pays").agg(quota.alias("quota"))
    with_quota = salted_lookup(
        ranked_clients, quotas, ["pays"], "inner", spread_by="id_client"
    )
    return with_quota.withColumn("sampled", col("place") <= col("quota")).drop(
        "lot", "place"
    )


def store_sample(
    target: Layer, flagged_clients: DataFrame, purchases: DataFrame
) -> None:
    """Write the sampled clients, then the purchases of exactly the clients written."""
    sampled_clients = target.write(CLIENTS, flagged_clients.filter("sampled"))
    target.write(
        PURCHASES,
        join_clients(purchases, sampled_clients.select(*CLIENTS.key), "left_semi"),
    )


def compute_sample_coverage(
    target: Layer, flagged_clients: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each client's ``sampled`` flag and purchase counts in the source and the sample."""
    report = flagged_clients.select("id_client", "pays", "quota", "sampled")
    for count_col, df in (
        ("nb_purchases", purchases),
        ("nb_copied", target.read(PURCHASES)),
    ):
        counts = df.groupBy("id_client").agg(count("*").alias(count_col))
        report = report.join(counts, "id_client", "left").withColumn(
            count_col, zero_if_null(count_col)
        )
    return report
