"""Routes of the shop's API. Each handler queries the marts and returns a DataFrame."""

import inspect
from functools import partial

from pyspark.sql import DataFrame

from commerce_lake.plans.gold import Marts
from commerce_lake.serving import dashboard, listings

CLIENT_LIST = "/clients"
ONE_CLIENT = "/clients/{id}"
TOP_CLIENTS = "/clients/top"
PRODUCT_LIST = "/products"
TOP_PRODUCTS = "/products/top"
MONTHS = "/sales/monthly"
COUNTRIES = "/sales/by-country"
KPIS = "/kpis"
ROUTES = (
    CLIENT_LIST,
    ONE_CLIENT,
    TOP_CLIENTS,
    PRODUCT_LIST,
    TOP_PRODUCTS,
    MONTHS,
    COUNTRIES,
    KPIS,
)

PARAMETERS = {
    "id_client": int,
    "page": int,
    "page_size": int,
    "pays": str,
    "sort_by": str,
    "sort_order": str,
    "by": str,
    "limit": int,
}


def handle_request(marts: Marts, route: str, **parameters) -> DataFrame:
    """Dispatch a request. Raise ``ValueError`` for an unknown route or an invalid parameter."""
    clients, products, months, countries = marts
    handlers = {
        CLIENT_LIST: partial(listings.client_page, clients),
        ONE_CLIENT: partial(listings.find_client, clients),
        TOP_CLIENTS: partial(listings.best_clients, clients),
        PRODUCT_LIST: partial(listings.product_listing, products),
        TOP_PRODUCTS: partial(listings.best_products, products),
        MONTHS: partial(listings.month_listing, months),
        COUNTRIES: partial(listings.country_listing, countries),
        KPIS: partial(dashboard.global_kpis, clients, countries, products),
    }
    if route not in handlers:
        raise ValueError(f"unknown route {route!r}")
    try:
        inspect.signature(handlers[route]).bind(**parameters)
    except TypeError as error:
        raise ValueError(f"{route}: {error}") from error
    return handlers[route](**parameters)
