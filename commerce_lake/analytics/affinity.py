"""Product affinity: co-purchase metrics, purchase transitions and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from commerce_lake.functions.dates import epoch_seconds, seconds_between
from commerce_lake.functions.money import safe_divide
from commerce_lake.operators.itemsets import frequent_sets
from commerce_lake.operators.keys import lookup
from commerce_lake.operators.ordered import previous_row, scan_in_time
from commerce_lake.operators.pagerank import page_rank
from commerce_lake.sources.scratch import materialize


def compute_product_pair_metrics(
    purchases: DataFrame, min_buyers: int = 5
) -> DataFrame:
    """Compute lift and two-way confidence for product pairs sharing at least ``min_buyers``."""
    client_products = materialize(
        purchases.select("id_client", "produit")
        .dropna()
        .distinct()
        .toDF("group", "item")
    )
    item_a, item_b = (col("items")[index] for index in (0, 1))
    pairs = frequent_sets(client_products, min_buyers, max_size=2).select(
        item_a["item"].alias("produit_a"),
        item_b["item"].alias("produit_b"),
        col("nb_groups").alias("nb_both"),
        item_a["nb_groups"].alias("nb_a"),
        item_b["nb_groups"].alias("nb_b"),
    )
    num_clients = client_products.agg(count_distinct("group")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide("nb_both", "nb_a"),
            "confidence_ba": safe_divide("nb_both", "nb_b"),
            "lift": safe_divide("nb_both", "nb_a") * safe_divide(num_clients, "nb_b"),
        }
    )


def compute_product_transitions(purchases: DataFrame) -> DataFrame:
    """Compute transition counts, probabilities and mean gaps for clients' consecutive purchases."""
    required_cols = ["id_client", "date_achat", "produit"]
    events = materialize(
        purchases.dropna(subset=required_cols).select("id_achat", *required_cols)
    )
    event_time = epoch_seconds(col("date_achat"))
    previous = previous_row("produit", "date_achat")
    with_previous = scan_in_time(
        events, ["id_client"], event_time, ["id_achat"], before=previous
    )
    gap_seconds = seconds_between(col("before.date_achat"), col("date_achat"))
    transitions = materialize(
        with_previous.filter(col("before").isNotNull())
        .withColumns(
            {"from_produit": col("before.produit"), "to_produit": col("produit")}
        )
        .groupBy("from_produit", "to_produit")
        .agg(count("*").alias("nb_transitions"), avg(gap_seconds).alias("mean_seconds"))
    )
    out_counts = transitions.groupBy("from_produit").agg(
        F.sum("nb_transitions").alias("nb_exits")
    )
    return lookup(transitions, out_counts, ["from_produit"]).select(
        "from_produit",
        "to_produit",
        "nb_transitions",
        safe_divide("nb_transitions", "nb_exits").alias("probability"),
        "mean_seconds",
    )


def compute_product_pagerank(product_transitions: DataFrame) -> DataFrame:
    """Compute each product's PageRank, using transition probabilities as edge weights."""
    edges = product_transitions.selectExpr(
        "from_produit AS source", "to_produit AS target", "probability"
    )
    return page_rank(edges).withColumnRenamed("node", "produit")
