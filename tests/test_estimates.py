"""Test sketch-based estimates and PageRank scores against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from commerce_lake.analytics import estimates, queries
from tests.support import collect_rows, sql_rows


@pytest.fixture(params=["medium_shop", "odd_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_buyers_are_within_tolerance_at_every_cube_level(spark, data_dir):
    exact = sql_rows(
        data_dir,
        "SELECT produit, annee_mois, count(*), count(DISTINCT id_client) FROM silver_sales "
        "WHERE id_client IS NOT NULL AND produit IS NOT NULL AND annee_mois IS NOT NULL "
        "GROUP BY CUBE (produit, annee_mois)",
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_unique_buyers(spark, data_dir))
    }
    assert set(estimated) == {row[:3] for row in exact}
    assert all(
        abs(estimated[row[:3]] - row[3]) <= max(0.05 * row[3], 2) for row in exact
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_sql = (
        "SELECT pays, list(montant ORDER BY montant) FROM silver_sales GROUP BY pays"
    )
    amounts = dict(sql_rows(data_dir, amounts_sql))
    quantiles = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(amounts)
    for country, percentile, count, amount in quantiles:
        min_rank = bisect_left(amounts[country], amount) + 1
        max_rank = bisect_right(amounts[country], amount)
        tolerance = count / 200 + 1
        assert count == len(amounts[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_frequent_buyers(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimated = {row[0]: row[1] for row in actual_rows}
    assert {row[2] for row in actual_rows} == {total}
    assert {
        buyer for buyer, count in exact_counts.items() if count >= total / 1_000
    } <= set(estimated)
    for buyer, estimate in estimated.items():
        assert (
            exact_counts[buyer] >= total / 2_000 >= abs(estimate - exact_counts[buyer])
        )


def test_frequent_buyers(spark, data_dir):
    counts_sql = "SELECT id_client, count(*) FROM silver_sales WHERE id_client IS NOT NULL GROUP BY 1"
    actual_rows = collect_rows(queries.approx_frequent_buyers(spark, data_dir))
    assert_frequent_buyers(actual_rows, dict(sql_rows(data_dir, counts_sql)))


def test_frequent_buyers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    buyer = when(row_id % 2 == 0, -floor(sqrt(row_id))).otherwise(row_id)
    purchases = spark.range(300_000).select(buyer.alias("id_client"))
    exact_counts = dict(collect_rows(purchases.groupBy("id_client").count()))
    assert_frequent_buyers(
        collect_rows(estimates.find_frequent_buyers(purchases)), exact_counts
    )


def test_centrality_matches_exact_pagerank(spark, data_dir):
    edges = sql_rows(
        data_dir,
        "SELECT from_produit, to_produit, probability FROM next_product_transitions",
    )
    names = sorted({name for edge in edges for name in edge[:2]})
    node_index = {name: n for n, name in enumerate(names)}
    transition_matrix = np.zeros((len(names), len(names)))
    for source, target, probability in edges:
        transition_matrix[node_index[target], node_index[source]] = probability
    exact_scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix, np.ones(len(names))
    )

    products, nb_sources, scores = zip(
        *sorted(collect_rows(queries.product_centrality(spark, data_dir)))
    )
    assert list(products) == names
    assert list(nb_sources) == (transition_matrix > 0).sum(axis=1).tolist()
    assert scores == pytest.approx(exact_scores / exact_scores.sum(), rel=1e-4)
