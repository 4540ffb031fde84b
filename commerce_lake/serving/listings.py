"""Sorted listings, pagination, top-N queries and lookups.

Nulls sort lowest, and ties are always broken by the mart's key so that pages never overlap. A mart
can be sorted by any of its columns, including those omitted from the response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    when,
)

from commerce_lake.operators.keys import top_per_group
from commerce_lake.operators.ordered import first_rows
from commerce_lake.schemas import (
    CLIENT_SUMMARY,
    COUNTRY_ANALYTICS,
    MONTHLY_SALES,
    PRODUCT_ANALYTICS,
    Table,
)
from commerce_lake.sources.scratch import materialize

# Fields included in client and product responses.
CLIENT_RESPONSE_FIELDS = (
    "id_client",
    "nom",
    "email",
    "pays",
    "date_inscription",
    "nb_achats",
    "montant_total",
    "montant_moyen",
    "produit_favori",
    "valeur_client",
)
OPTIONAL_CLIENT_FIELDS = ("date_inscription", "produit_favori")
PRODUCT_RESPONSE_FIELDS = (
    "produit",
    "nb_ventes",
    "revenu_total",
    "prix_moyen",
    "nb_clients_uniques",
    "part_marche_pct",
)

DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 100
DEFAULT_TOP_CLIENTS, MAX_TOP_CLIENTS = 10, 50
DEFAULT_TOP_PRODUCTS, MAX_TOP_PRODUCTS = 5, 20


def sort_keys(mart: Table, sort_by: str, sort_order: str) -> list[Column]:
    """Validate the sort options and return sort keys, with the mart's key as the tiebreaker."""
    if sort_by not in mart.fields:
        raise ValueError(f"{mart.name} has no field {sort_by!r} to sort by")
    if sort_order not in ("asc", "desc"):
        raise ValueError(f"sort_order must be 'asc' or 'desc', not {sort_order!r}")
    primary_sort = desc(sort_by) if sort_order == "desc" else asc(sort_by)
    return [primary_sort, *(asc(key) for key in mart.key if key != sort_by)]


def _require_between(name: str, value: int, max_value: int) -> None:
    if not 1 <= value <= max_value:
        raise ValueError(f"{name} must be between 1 and {max_value}, not {value}")


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar().alias("total")


def filter_clients_by_country(client_summary: DataFrame, pays: str | None) -> DataFrame:
    """Filter clients by exact match on ``pays``. Return all clients if it is ``None`` or empty."""
    return client_summary.filter(col("pays") == pays) if pays else client_summary


def client_page(
    client_summary: DataFrame,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    pays: str | None = None,
    sort_by: str = "montant_total",
    sort_order: str = "desc",
) -> DataFrame:
    """Return one page of clients, each with its ``position`` and the ``total`` match count."""
    if page < 1:
        raise ValueError(f"page must be at least 1, not {page}")
    _require_between("page_size", page_size, MAX_PAGE_SIZE)
    order_by = sort_keys(CLIENT_SUMMARY, sort_by, sort_order)
    filtered = filter_clients_by_country(client_summary, pays)
    ranked = first_rows(filtered, order_by, page * page_size)
    page_rows = ranked.filter(col("position") > (page - 1) * page_size)
    return page_rows.select(
        "position", *CLIENT_RESPONSE_FIELDS, _row_count(filtered)
    ).orderBy("position")


def client_total(client_summary: DataFrame, pays: str | None = None) -> DataFrame:
    """Return the ``total`` of ``client_page`` as one row, since an out-of-range page is empty."""
    return filter_clients_by_country(client_summary, pays).agg(
        count("*").alias("total")
    )


def find_client(client_summary: DataFrame, id_client: int) -> DataFrame:
    """Look up a client by id. Return an empty DataFrame if the id is unknown."""
    return client_summary.filter(col("id_client") == id_client).select(
        *CLIENT_RESPONSE_FIELDS
    )


def preview(client_summary: DataFrame, size: int = 10) -> DataFrame:
    """Return up to ``size`` arbitrary clients and the mart's row count, without a full sort."""
    sample = client_summary.select("id_client", "nom", "pays", "montant_total").limit(
        size
    )
    return first_rows(sample, ["id_client"], size).select(
        col("position").cast("int").alias("slot"),
        *sample.columns,
        _row_count(client_summary),
    )


def _top_n_by_fields(
    df: DataFrame, mart: Table, by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows for each field in ``by``, in a single pass over the mart."""
    by = [by] if isinstance(by, str) else list(dict.fromkeys(by))
    for field in by:
        sort_keys(mart, field, "desc")
    exploded = df.withColumn("ranked_by", explode(lit(by)))
    order_by = [when(col("ranked_by") == field, col(field)).desc() for field in by]
    top_rows = top_per_group(exploded, ["ranked_by"], [*order_by, *mart.key], limit)
    return top_rows.orderBy("ranked_by", "position").limit(limit * len(by))


def best_clients(
    client_summary: DataFrame,
    by: Sequence[str] = ("montant_total",),
    limit: int = DEFAULT_TOP_CLIENTS,
) -> DataFrame:
    """Return the top ``limit`` clients for each field in ``by``."""
    _require_between("limit", limit, MAX_TOP_CLIENTS)
    top_rows = _top_n_by_fields(client_summary, CLIENT_SUMMARY, by, limit)
    return top_rows.select("ranked_by", "position", *CLIENT_RESPONSE_FIELDS)


def best_products(
    product_analytics: DataFrame,
    by: Sequence[str] = ("revenu_total",),
    limit: int = DEFAULT_TOP_PRODUCTS,
) -> DataFrame:
    """Return the top ``limit`` products for each field in ``by``."""
    _require_between("limit", limit, MAX_TOP_PRODUCTS)
    top_rows = _top_n_by_fields(product_analytics, PRODUCT_ANALYTICS, by, limit)
    return top_rows.select("ranked_by", "position", *PRODUCT_RESPONSE_FIELDS)


def _listing(df: DataFrame, mart: Table, sort_by: str, sort_order: str) -> DataFrame:
    order_by = sort_keys(mart, sort_by, sort_order)
    df = materialize(df)
    total = df.count()
    output_columns = [column for column in mart.columns if column != "processed_at"]
    ranked = first_rows(df, order_by, total).withColumn(
        "total", lit(total).cast("bigint")
    )
    return ranked.select("position", *output_columns, "total").orderBy("position")


def product_listing(
    product_analytics: DataFrame,
    sort_by: str = "revenu_total",
    sort_order: str = "desc",
) -> DataFrame:
    """Return all products, sorted, with ``position`` and ``total`` columns."""
    listing = _listing(product_analytics, PRODUCT_ANALYTICS, sort_by, sort_order)
    return listing.select("position", *PRODUCT_RESPONSE_FIELDS, "total")


def month_listing(monthly_sales: DataFrame, sort_order: str = "asc") -> DataFrame:
    """Return all monthly sales, sorted by month, with ``position`` and ``total`` columns."""
    return _listing(monthly_sales, MONTHLY_SALES, "annee_mois", sort_order)


def country_listing(
    country_analytics: DataFrame,
    sort_by: str = "revenu_total",
    sort_order: str = "desc",
) -> DataFrame:
    """Return all countries, sorted, with a ``position`` column."""
    return _listing(country_analytics, COUNTRY_ANALYTICS, sort_by, sort_order).drop(
        "total"
    )


def missing_required_fields(client_summary: DataFrame) -> DataFrame:
    """Return one row for each required response field that is null, per client."""
    required = [
        field for field in CLIENT_RESPONSE_FIELDS if field not in OPTIONAL_CLIENT_FIELDS
    ]
    missing = array_compact(array(*(when(isnull(field), field) for field in required)))
    return client_summary.select(
        "id_client", explode(missing).alias("field_name"), "montant_total"
    )
