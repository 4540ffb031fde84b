"""Test model accuracy on holdout purchases and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, mode, when

from commerce_lake.functions.dates import timestamp_literal
from commerce_lake.identity import linkage
from commerce_lake.identity.queries import match_clients_learned
from commerce_lake.models import (
    anomalies,
    forecast,
    imputation,
    next_quarter,
    queries,
    recommender,
)
from commerce_lake.plans.shop import Shop
from commerce_lake.registry import discover_queries
from commerce_lake.settings import HOLDOUT_START
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.support import collect_rows, sql_rows

OUTCOMES_SQL = """
    SELECT
        id_client,
        count(*) FILTER (is_past) AS nb_before,
        bool_or(NOT is_past) AS bought_again,
        (sum(amount) FILTER (is_past))::DOUBLE AS spend_before,
        coalesce(sum(amount) FILTER (NOT is_past), 0)::DOUBLE AS actual_spend
    FROM (SELECT *, date_achat < '2024-10-01' AS is_past FROM silver_sales)
    WHERE id_client IS NOT NULL AND date_achat < '2025-01-01'
    GROUP BY id_client
    HAVING nb_before > 0
"""


@pytest.fixture(scope="module")
def sales(spark, medium_shop):
    return materialize(Shop(spark, medium_shop).sales())


def is_past():
    return col("date_achat") < timestamp_literal(HOLDOUT_START)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def assert_same_predictions(left_df, right_df, *columns):
    left, right = (
        {row[:-1]: row[-1] for row in collect_rows(df, *columns)}
        for df in (left_df, right_df)
    )
    assert left == pytest.approx(right, rel=1e-6)


@pytest.mark.parametrize(
    "query", [*discover_queries(queries).values(), match_clients_learned]
)
def test_models_return_finite_values_on_edge_case_data(spark, odd_shop, query):
    predictions = to_pandas(
        query(spark, odd_shop).drop("id_achat", "merge_into", "price_factor")
    )
    assert np.isfinite(predictions.select_dtypes("number")).all(axis=None)


def test_segments_are_compact_and_ordered_by_spend(spark, medium_shop):
    buyers = to_pandas(queries.client_segments(spark, medium_shop))
    log_features = np.log1p(buyers[["recency_days", "frequency", "spend"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(buyers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        distances[buyers.index, buyers.segment].sum()
        <= 0.3 * (scaled**2).to_numpy().sum()
    )


def test_repeat_purchase_model_is_accurate_without_leakage(sales, medium_shop):
    predictions_df = next_quarter.predict_repeat_probability(sales, HOLDOUT_START)
    assert_same_rows(
        predictions_df.drop("probability"),
        [row[:3] for row in sql_rows(medium_shop, OUTCOMES_SQL)],
    )
    buyers = to_pandas(predictions_df)
    positives, negatives = (
        buyers.probability[buyers.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.75
    brier_score = ((buyers.probability - buyers.bought_again) ** 2).mean()
    assert brier_score <= 0.85 * buyers.bought_again.var(ddof=0)
    no_holdout_df = next_quarter.predict_repeat_probability(
        sales.filter(is_past()), HOLDOUT_START
    )
    assert_same_predictions(predictions_df, no_holdout_df, "id_client", "probability")


def test_spend_forecast_is_accurate_without_leakage(sales, medium_shop):
    spend_df = next_quarter.forecast_spend(sales, HOLDOUT_START)
    outcomes = [(row[0], *row[3:]) for row in sql_rows(medium_shop, OUTCOMES_SQL)]
    assert_same_rows(spend_df.drop("predicted_spend"), outcomes)
    predicted, actual = np.log1p(
        collect_rows(spend_df, "predicted_spend", "actual_spend")
    ).T
    assert predicted.min() >= 0
    assert np.sqrt(((predicted - actual) ** 2).mean()) <= 0.88 * actual.std()
    no_holdout_df = next_quarter.forecast_spend(sales.filter(is_past()), HOLDOUT_START)
    assert_same_predictions(spend_df, no_holdout_df, "id_client", "predicted_spend")


def test_models_fit_on_one_quarter_of_history(sales):
    recent_df = sales.filter(
        col("date_achat") >= timestamp_literal(datetime(2024, 7, 1))
    )
    buyers = to_pandas(
        next_quarter.predict_repeat_probability(recent_df, HOLDOUT_START)
    )
    positives, negatives = (
        buyers.probability[buyers.bought_again == label] for label in (True, False)
    )
    assert (positives.to_numpy()[:, None] > negatives.to_numpy()).mean() > 0.62
    assert buyers.probability.mean() == pytest.approx(
        buyers.bought_again.mean(), abs=0.08
    )
    spend_df = next_quarter.forecast_spend(recent_df, HOLDOUT_START)
    predicted, actual = np.log1p(
        collect_rows(spend_df, "predicted_spend", "actual_spend")
    ).T
    assert np.sqrt(((predicted - actual) ** 2).mean()) < actual.std()


def products_by_client(purchases_df):
    products = defaultdict(set)
    for client_id, product in collect_rows(
        purchases_df.select("id_client", "produit").dropna()
    ):
        products[client_id].add(product)
    return products


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(sales):
    history = products_by_client(sales.filter(is_past()))
    holdout = products_by_client(
        sales.filter(~is_past() & (F.year("date_achat") == 2024))
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_df = materialize(recommender.recommend(sales, HOLDOUT_START))
    by_client = (
        to_pandas(recommendations_df)
        .sort_values("position")
        .groupby("id_client")
        .agg(list)
    )
    assert set(by_client.index) == set(history)
    hits = baseline_hits = 0
    for client_id, positions, products, scores in by_client.itertuples():
        candidates = [
            product for product in best_sellers if product not in history[client_id]
        ]
        assert (
            positions == [1, 2, 3, 4, 5][: len(candidates)]
            and scores == sorted(scores)[::-1]
        )
        assert len(set(products) & set(candidates)) == len(products)
        hits += bool(holdout[client_id] & set(products))
        baseline_hits += bool(holdout[client_id] & set(candidates[:5]))
    assert hits >= 1.5 * baseline_hits > 0
    assert_same_rows(
        recommender.recommend(sales.filter(is_past()), HOLDOUT_START),
        recommendations_df,
    )


def test_revenue_forecast_beats_constant_baseline(sales):
    forecast_df = forecast.forecast_revenue(sales, HOLDOUT_START)
    daily = to_pandas(forecast_df)
    assert set(daily.groupby("pays").size()) == {28} and daily.forecast.min() >= 0
    errors = (
        daily[["forecast", "baseline"]].sub(daily.actual_revenue, axis=0).abs().sum()
    )
    assert errors.forecast < errors.baseline

    sales_pdf = to_pandas(sales.dropna(subset="pays").select("date_achat", "montant"))
    window_starts = {
        "baseline": datetime(2024, 9, 3),
        "actual_revenue": datetime(2024, 10, 1),
    }
    for column, start in window_starts.items():
        in_window = sales_pdf.date_achat.between(
            start, start + timedelta(28), inclusive="left"
        )
        assert daily[column].sum() == pytest.approx(sales_pdf.montant[in_window].sum())
    no_holdout_df = forecast.forecast_revenue(sales.filter(is_past()), HOLDOUT_START)
    assert_same_predictions(forecast_df, no_holdout_df, "pays", "sale_day", "forecast")


def test_revenue_forecast_beats_baseline_by_ten_percent_on_long_history(
    spark, large_shop
):
    daily = to_pandas(queries.forecast_country_revenue(spark, large_shop))
    errors = (
        daily[["forecast", "baseline"]].sub(daily.actual_revenue, axis=0).abs().sum()
    )
    assert errors.forecast <= 0.9 * errors.baseline


def test_product_imputation_beats_mode_baseline_without_leakage(sales):
    imputed_df = materialize(imputation.impute_products(sales, HOLDOUT_START))
    predictions = to_pandas(imputed_df)
    assert len(predictions) == sales.filter(isnull("produit") | ~is_past()).count()
    assert predictions.predicted_produit.notna().all()
    (most_common_product,) = sales.filter(is_past()).agg(mode("produit")).first()
    hits = (predictions.produit == predictions.predicted_produit).sum()
    assert hits >= 3 * (predictions.produit == most_common_product).sum()

    masked_product = when(is_past() | isnull("produit"), col("produit")).otherwise(
        "Hidden"
    )
    masked_df = imputation.impute_products(
        sales.withColumn("produit", masked_product), HOLDOUT_START
    )
    assert_same_rows(masked_df.drop("produit"), imputed_df.drop("produit"))


def test_imputation_prefers_clients_usual_product_at_any_observed_price(spark):
    day = datetime(2024, 9, 1)
    schema = "id_client bigint, date_achat timestamp_ntz, montant double"
    purchases = [(1, day, 10.0, "Tea")] * 60 + [(2, day, 90.0, "Tea")] * 4
    purchases += [(3, day, 90.0, "Pot")] * 5
    labelled_df = literal_table(spark, purchases, f"{schema}, produit string")
    unlabelled_df = literal_table(
        spark, [(1, day, 90.0, 1), (4, day, 90.0, 2)], f"{schema}, id_achat bigint"
    )
    predictions_df = imputation.predict_products(
        labelled_df, unlabelled_df, HOLDOUT_START
    )
    assert_same_rows(
        predictions_df.select("id_client", "predicted_produit"),
        [(1, "Tea"), (4, "Pot")],
    )


def test_flags_long_outages_and_sparse_series_anomalies_but_not_outlier_dates(spark):
    first_day = datetime(2023, 1, 1)
    shop_outage = {*range(50, 150), *range(380, 400)}
    north_outage = set(range(220, 300))
    outlier_dates = [datetime(year, 1, day) for year in (1970, 2031) for day in (1, 9)]
    rows = [(day, "North", "Tea", 10.0) for day in outlier_dates]
    for offset in set(range(400)) - shop_outage:
        day = first_day + timedelta(offset)
        countries = ["South", "East"] + ["North"] * (offset not in north_outage)
        rows += [
            (day, country, name, 10.0)
            for country in countries
            for name in ("Tea", "Cup")
        ] * 30
        rows += [(day, None, "Rare", 10.0)] * (
            40 if offset == 330 else offset % 30 == 0
        )
        rows += [(day, None, "Jam", 1_000.0 if offset == 20 else 10.0)] * 2
    df = literal_table(
        spark,
        rows,
        "date_achat timestamp_ntz, pays string, produit string, montant double",
    )
    history_df = df.filter(F.year("date_achat") < 2031)
    for sales_df, end_date in (
        (df, None),
        (history_df, (first_day + timedelta(399)).date()),
    ):
        anomalies_df = anomalies.detect_anomalies(sales_df, through=end_date)
        detected = collect_rows(anomalies_df, "sale_day", "name", "likely_cause")
        assert {
            ((day - first_day.date()).days, name, cause)
            for day, name, cause in detected
        } == {
            *(
                (offset, None, "outage")
                for offset in shop_outage
                if end_date or offset < 380
            ),
            *((offset, "North", "outage") for offset in north_outage),
            (330, "Rare", "promotion"),
            (20, "Jam", "broken_load"),
        }


def test_detects_injected_anomalies_and_flags_no_other_days(spark):
    rng = np.random.default_rng(5)
    first_day = datetime(2024, 1, 1)
    rows = []
    for offset in range(200):
        day = first_day + timedelta(offset)
        for country in ("North", "South", "East", "West", "Isles"):
            for product in ("Tea", "Cup", "Pot", "Jam", "Tray"):
                rate = (5 + offset / 50) * (2 if day.weekday() == 5 else 1)
                rate *= offset != 40 and (offset, country) != (80, "North")
                rate *= 4 if (offset, product) == (120, "Tea") else 1
                amount = 1_000.0 if (offset, product) == (160, "Cup") else 10.0
                rows += [(day, country, product, amount)] * rng.poisson(rate)
    df = literal_table(
        spark,
        rows,
        "date_achat timestamp_ntz, pays string, produit string, montant double",
    )
    detected = collect_rows(
        anomalies.detect_anomalies(df), "sale_day", "name", "likely_cause"
    )
    flagged = {
        ((day - first_day.date()).days, name, cause) for day, name, cause in detected
    }
    assert flagged >= {
        (40, None, "outage"),
        (80, "North", "outage"),
        (120, "Tea", "promotion"),
        (160, "Cup", "broken_load"),
    }
    assert {offset for offset, *_ in flagged} == {40, 80, 120, 160}


def test_merges_duplicate_accounts_but_not_colleagues_sharing_an_email(spark):
    # Use random strings as synthetic names and email addresses.
    rng = random.Random(11)

    def random_word():
        return "".join(rng.choices("abcdefghilmnoprstu", k=7))

    def random_date():
        return datetime(2022, 1, 1) + timedelta(rng.randrange(900))

    emails = (f"{random_word() if n % 9 else 'office'}@x.example" for n in range(1_500))
    people = [
        (
            n,
            f"{random_word()} {random_word()}",
            email,
            rng.choice("ABCDEF"),
            random_date(),
        )
        for n, email in enumerate(emails)
    ]
    personal_accounts = [person for person in people if person[0] % 9]
    duplicates = [
        (n + 5_000, name + "e", email, country, random_date())
        for n, name, email, country, _ in personal_accounts[:60]
    ]
    duplicates += [
        (n + 5_000, name, f"{random_word()}@y.example", *rest)
        for n, name, _, *rest in personal_accounts[60:120]
    ]
    namesakes = [
        (
            n - 5_000,
            name,
            f"{random_word()}@z.example",
            rng.choice("ABCDEF"),
            random_date() + timedelta(1_000),
        )
        for n, name, *_ in personal_accounts[100:400]
    ]
    duplicates += [
        (n + 5_000, name, email.replace("@x", "@y"), country, random_date())
        for n, name, email, country, _ in personal_accounts[120:150]
    ]
    duplicates += [
        (
            n + 5_000,
            name[1:],
            email.replace("@x", "@y"),
            country,
            signup_date + timedelta(1),
        )
        for n, name, email, country, signup_date in personal_accounts[150:180]
    ]
    clients_df = literal_table(
        spark,
        people + duplicates + namesakes,
        "id_client bigint, nom string, email string, pays string, date_inscription timestamp_ntz",
    )
    proposals_df = linkage.propose_merges(
        clients_df.withColumn("is_email_valid", lit(True))
    )
    merges_df = proposals_df.filter("proposal = 'merge'").select(
        "id_client", "merge_into"
    )
    assert_same_rows(merges_df, [(n, n - 5_000) for n, *_ in duplicates])
