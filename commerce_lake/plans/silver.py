"""Cleaning rules for the bronze-to-silver transformation.

Rule order matters. Deduplication runs first, so an id whose first row is invalid is dropped even if
a later duplicate is valid. Invalid amounts are removed next, then purchases by unknown clients.
"""

from datetime import datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnull,
    lit,
    month,
    weekday,
    when,
    year,
)

from commerce_lake.functions.dates import timestamp_literal, weekday_name
from commerce_lake.functions.parsing import parse_amount, parse_day, parse_timestamp
from commerce_lake.functions.text import clean_email, clean_label, is_valid_email
from commerce_lake.operators.id_sets import (
    join_id_bitmap,
    keep_first_by_id,
    build_id_bitmap,
)
from commerce_lake.operators.keys import keep_first
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.schemas import CLIENT_FIELDS, CLIENTS, PURCHASE_FIELDS, PURCHASES

DUPLICATE = "duplicate"
BAD_AMOUNT = "bad_amount"
ORPHAN = "orphan"


@lru_cache(maxsize=1)
def _cleaning_expressions(context: SparkContext) -> dict[str, Column]:
    """Return each raw column's cleaning expression, cached per context to save hundreds of JVM calls."""
    rules = {
        "nom": clean_label,
        "email": clean_email,
        "date_inscription": parse_day,
        "pays": clean_label,
        "date_achat": parse_timestamp,
        "montant": parse_amount,
        "produit": clean_label,
    }
    return {column: rule(col(column)) for column, rule in rules.items()}


def _apply_cleaning(
    df: DataFrame, fields: dict[str, str], run_time: datetime
) -> DataFrame:
    exprs = _cleaning_expressions(df.sparkSession.sparkContext)
    cleaned_columns = {column: exprs[column] for column in fields if column in exprs}
    return df.withColumns(
        cleaned_columns | {"processed_at": timestamp_literal(run_time)}
    )


def normalize_clients(df: DataFrame, run_time: datetime) -> DataFrame:
    """Normalise raw client values, preserving all rows and any extra columns."""
    cleaned = _apply_cleaning(df, CLIENT_FIELDS, run_time)
    return cleaned.withColumn("is_email_valid", is_valid_email(col("email")))


def clean_clients(raw_clients: DataFrame, run_time: datetime) -> DataFrame:
    """Build silver clients by keeping the first row per id and normalising its values."""
    deduplicated = keep_first(raw_clients, CLIENTS.key, ["line_no"])
    return normalize_clients(deduplicated, run_time).select(CLIENTS.columns)


def deduplicate_purchases(raw_purchases: DataFrame) -> DataFrame:
    """Keep the first raw row for each purchase id, by line number."""
    return keep_first_by_id(raw_purchases, "id_achat", ["line_no"])


def normalize_purchases(df: DataFrame, run_time: datetime) -> DataFrame:
    """Normalise raw purchase values. Invalid amounts and dates become null."""
    return _apply_cleaning(df, PURCHASE_FIELDS, run_time).withColumns(
        {
            "annee_achat": year("date_achat"),
            "mois_achat": month("date_achat"),
            "jour_achat": dayofmonth("date_achat"),
            "jour_semaine": weekday_name(weekday("date_achat")),
        }
    )


def priced_purchases(df: DataFrame, run_time: datetime) -> DataFrame:
    """Filter raw purchases to those with a valid amount and normalise them."""
    valid_purchases = df.filter(
        _cleaning_expressions(df.sparkSession.sparkContext)["montant"].isNotNull()
    )
    # The filter has already validated the format, so a cast is enough.
    with_amount = valid_purchases.withColumn(
        "_amount", col("montant").try_cast("double")
    )
    normalized = normalize_purchases(with_amount, run_time)
    return normalized.withColumn("montant", col("_amount")).drop("_amount")


def join_clients(
    purchases: DataFrame,
    clients: DataFrame,
    how: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join purchases to one row per client, salting hot keys (marketplace and reseller accounts).

    Semi and anti joins only need the client ids. If these fit in a bitmap, purchases are not shuffled.
    """
    if how in ("left_semi", "left_anti"):
        bitmap = build_id_bitmap(
            clients, "id_client", purchases if key_source is None else key_source
        )
        if bitmap is not None:
            return join_id_bitmap(purchases, bitmap, "id_client", how)
    return salted_lookup(purchases, clients, CLIENTS.key, how, "id_achat", key_source)


def clean_purchases(
    raw_purchases: DataFrame, clients: DataFrame, run_time: datetime
) -> DataFrame:
    """Build silver purchases: deduplicated rows with a valid amount and a known client."""
    valid_purchases = priced_purchases(deduplicate_purchases(raw_purchases), run_time)
    matched = join_clients(
        valid_purchases, clients.select(*CLIENTS.key), "left_semi", raw_purchases
    )
    return matched.select(PURCHASES.columns)


def clean_sales(
    raw_purchases: DataFrame, clients: DataFrame, run_time: datetime
) -> DataFrame:
    """Build silver purchases with the client's ``pays`` and ``date_inscription`` in a single join."""
    valid_purchases = priced_purchases(
        deduplicate_purchases(raw_purchases), run_time
    ).select(PURCHASES.columns)
    client_attributes = clients.select("id_client", "pays", "date_inscription")
    return join_clients(valid_purchases, client_attributes, "inner", raw_purchases)


def with_reject_reason(
    deduplicated: DataFrame, clients: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to deduplicated raw purchases, null for valid rows."""
    is_bad_amount = parse_amount(col("montant")).isNull()
    is_orphan = isnull("has_client")
    reason = when(is_bad_amount, BAD_AMOUNT).when(is_orphan, ORPHAN)
    match_flag = {"has_client": lit(True)}
    if (bitmap := build_id_bitmap(clients, "id_client", key_source)) is not None:
        joined = join_id_bitmap(
            deduplicated, bitmap.withColumns(match_flag), "id_client", "left"
        )
    else:
        client_ids = clients.select(*CLIENTS.key).distinct().withColumns(match_flag)
        joined = join_clients(deduplicated, client_ids, "left", key_source)
    return joined.withColumn("reason", reason).drop("has_client")
