"""Test endpoint sorting, pagination and parameter validation, as well as client sampling."""

from collections import Counter
from datetime import datetime
from itertools import product
from math import ceil

import pytest
from pyspark.sql import functions as F

from commerce_lake.jobs import sampling
from commerce_lake.jobs.queries import sample_clients
from commerce_lake.plans.gold import Marts
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import API_REQUESTS, CLIENT_SUMMARY
from commerce_lake.serving import endpoints, listings, requests
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.support import collect_rows, sql_rows


@pytest.fixture(scope="module")
def marts(spark, medium_shop):
    return Marts(*map(materialize, Shop(spark, medium_shop).marts()))


def ids_in_order(clients_df, field, descending):
    """Sort client IDs by `field` in Python, treating nulls as lowest and breaking ties by ID."""

    def nulls_first_key(value):
        return (value is not None, value)

    rows = sorted(
        collect_rows(clients_df, "id_client", field),
        key=lambda row: nulls_first_key(row[0]),
    )
    rows.sort(key=lambda row: nulls_first_key(row[1]), reverse=descending)
    return [client_id for client_id, _ in rows]


@pytest.mark.parametrize(
    ("field", "direction"), [("dernier_achat", "asc"), ("nb_achats", "desc")]
)
def test_pagination_handles_first_deep_and_last_pages(spark, marts, field, direction):
    clients_df = marts.client_summary
    ids = ids_in_order(clients_df, field, direction == "desc")
    pages = [1, 10, 11, ceil(len(ids) / 100), 2**31 - 1]
    expected = {
        page: list(enumerate(ids, start=1))[(page - 1) * 100 : page * 100]
        for page in pages
    }

    for page in pages:
        response_df = listings.client_page(clients_df, page, 100, "", field, direction)
        assert collect_rows(response_df, "position", "id_client", "total") == [
            (*row, len(ids)) for row in expected[page]
        ]
    assert collect_rows(listings.client_total(clients_df)) == [(len(ids),)]
    requested_at = datetime(2025, 1, 1)
    log = [
        (n, requested_at, "/clients", None, n, 100, None, field, direction, None)
        for n in pages
    ]
    responses_df = requests.client_page_responses(
        literal_table(spark, log, API_REQUESTS.ddl), clients_df
    )
    assert_same_rows(
        responses_df.select("request_id", "position", "id_client"),
        [(page, *row) for page in pages for row in expected[page]],
    )


def test_request_log_paginates_by_every_field_in_both_directions(spark, marts):
    clients_df = marts.client_summary
    requested_at = datetime(2025, 1, 1)
    log = []
    expected = []
    for field, direction in product(CLIENT_SUMMARY.columns, ("asc", "desc")):
        ranked_ids = list(
            enumerate(ids_in_order(clients_df, field, direction == "desc"), start=1)
        )
        for page in (1, 17, 40):
            expected += [
                (len(log), *row) for row in ranked_ids[(page - 1) * 50 : page * 50]
            ]
            log.append(
                (
                    len(log),
                    requested_at,
                    "/clients",
                    None,
                    page,
                    50,
                    None,
                    field,
                    direction,
                    None,
                )
            )
    responses_df = requests.client_page_responses(
        literal_table(spark, log, API_REQUESTS.ddl), clients_df
    )
    assert_same_rows(
        responses_df.select("request_id", "position", "id_client"), expected
    )


@pytest.mark.parametrize(
    ("route", "parameters", "field", "descending"),
    [
        (
            "/products",
            {"sort_by": "prix_moyen", "sort_order": "asc"},
            "prix_moyen",
            False,
        ),
        ("/products/top", {"by": "nb_ventes", "limit": 20}, "nb_ventes", True),
        ("/clients/top", {}, "montant_total", True),
        ("/sales/monthly", {"sort_order": "desc"}, "annee_mois", True),
        ("/sales/by-country", {"sort_by": "pays", "sort_order": "asc"}, "pays", False),
    ],
)
def test_responses_follow_requested_sort_order(
    marts, route, parameters, field, descending
):
    positions, values = zip(
        *collect_rows(
            endpoints.handle_request(marts, route, **parameters), "position", field
        )
    )
    assert list(positions) == list(range(1, len(values) + 1))
    assert list(values) == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    ("route", "parameters"),
    [
        ("/clients", {"page": 0}),
        ("/clients", {"page_size": 0}),
        ("/clients", {"page_size": 101}),
        ("/clients", {"sort_by": "remise"}),
        ("/clients/top", {"limit": 51}),
        ("/clients/{id}", {}),
        ("/products/top", {"limit": 21}),
        ("/products/top", {"by": "remise"}),
        ("/sales/monthly", {"sort_order": "DESC"}),
        ("/kpis", {"page": 1}),
        ("/nowhere", {}),
    ],
)
def test_rejects_invalid_requests(marts, route, parameters):
    with pytest.raises(ValueError):
        endpoints.handle_request(marts, route, **parameters)


def test_client_lookup_handles_existing_and_unknown_ids(marts):
    (max_id,) = marts.client_summary.agg(F.max("id_client")).first()
    responses = (
        endpoints.handle_request(marts, "/clients/{id}", id_client=n)
        for n in (max_id, max_id + 1)
    )
    assert [collect_rows(df, "id_client") for df in responses] == [[(max_id,)], []]


def test_preview_returns_ten_distinct_mart_rows(marts):
    mart_rows = collect_rows(
        marts.client_summary, "id_client", "nom", "pays", "montant_total"
    )
    preview = collect_rows(listings.preview(marts.client_summary))
    assert sorted(row[0] for row in preview) == list(range(1, 11))
    assert len({row[1:-1] for row in preview} & set(mart_rows)) == 10
    assert {row[-1] for row in preview} == {len(mart_rows)}


def test_sample_meets_country_quotas_and_includes_all_client_purchases(spark, odd_shop):
    report = sample_clients(spark, odd_shop).collect()
    quotas = {
        country: ceil(size / 10)
        for country, size in Counter(row.pays for row in report).items()
    }
    assert Counter(row.pays for row in report if row.sampled) == quotas
    assert all(row.quota == quotas[row.pays] for row in report)
    assert all(row.nb_copied == row.nb_purchases * row.sampled for row in report)
    assert_same_rows(
        [(row.id_client, row.pays, row.nb_purchases) for row in report],
        sql_rows(
            odd_shop,
            "SELECT id_client, pays, count(montant) FROM clean_clients "
            "LEFT JOIN clean_purchases USING (id_client) WHERE id_client IS NOT NULL GROUP BY ALL",
        ),
    )


def test_sample_depends_on_seed_but_not_partitioning(marts):
    def sample_ids(clients_df, seed):
        return set(
            collect_rows(
                sampling.draw_stratified_sample(clients_df, seed=seed).filter(
                    "sampled"
                ),
                "id_client",
            )
        )

    baseline_ids = sample_ids(marts.client_summary, 1)
    assert sample_ids(marts.client_summary.repartition(5), 1) == baseline_ids
    assert (
        len(sample_ids(marts.client_summary, 2) & baseline_ids) < len(baseline_ids) / 4
    )
