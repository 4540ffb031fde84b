"""Batch-process a log of API requests using joins instead of one query per request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from commerce_lake.functions.dates import epoch_seconds
from commerce_lake.functions.money import zero_if_null
from commerce_lake.operators.id_sets import approx_semi_join
from commerce_lake.operators.keys import lookup
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.operators.slices import (
    SLICE_FIELDS,
    find_slices_for_positions,
    build_slice_columns,
)
from commerce_lake.plans.gold import Marts
from commerce_lake.schemas import CLIENT_SUMMARY
from commerce_lake.serving import listings
from commerce_lake.serving.endpoints import (
    CLIENT_LIST,
    COUNTRIES,
    MONTHS,
    ONE_CLIENT,
    PRODUCT_LIST,
    ROUTES,
    TOP_CLIENTS,
    TOP_PRODUCTS,
)
from commerce_lake.sources.scratch import materialize, materialize_as_table

OK, NOT_FOUND, INVALID = 200, 404, 422

PAGE_FIELDS = ("id_client", "nom", "nb_achats", "montant_total", "valeur_client")

# Requests matching on these columns paginate the same result set. A null scope means all countries.
_ORDERING = ["scope", "sort_by", "descending"]


def _with_defaults(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and fill in defaults for missing parameters."""
    default_top_n = when(
        col("route") == TOP_CLIENTS, listings.DEFAULT_TOP_CLIENTS
    ).otherwise(listings.DEFAULT_TOP_PRODUCTS)
    sort_by = coalesce("sort_by", lit("montant_total"))
    is_sortable = sort_by.isin(CLIENT_SUMMARY.columns)
    return requests.distinct().withColumns(
        {
            "page": coalesce("page", lit(1)).cast("bigint"),
            "page_size": coalesce("page_size", lit(listings.DEFAULT_PAGE_SIZE)).cast(
                "bigint"
            ),
            "top_n": coalesce("top_n", default_top_n),
            "scope": nullif("pays", lit("")),
            # All rows tie on an unknown sort field, so fall back to ascending id order.
            "sort_by": when(is_sortable, sort_by).otherwise("id_client"),
            "descending": is_sortable & (coalesce("sort_order", lit("desc")) == "desc"),
        }
    )


def _has_valid_parameters() -> Column:
    route, top_n = col("route"), col("top_n")
    is_valid_page = (col("page") >= 1) & col("page_size").between(
        1, listings.MAX_PAGE_SIZE
    )
    return (
        when(route == CLIENT_LIST, is_valid_page)
        .when(route == ONE_CLIENT, col("id_client").isNotNull())
        .when(route == TOP_CLIENTS, top_n.between(1, listings.MAX_TOP_CLIENTS))
        .when(route == TOP_PRODUCTS, top_n.between(1, listings.MAX_TOP_PRODUCTS))
        .otherwise(True)
    )


def _with_status(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Left-join requests to clients and add each request's HTTP ``status``."""
    client_lookup = clients.filter(col("id_client").isNotNull()).withColumn(
        "is_found", lit(True)
    )
    route = col("route")
    status = (
        when(route.isNull() | ~route.isin(*ROUTES), NOT_FOUND)
        .when(~_has_valid_parameters(), INVALID)
        .when((route == ONE_CLIENT) & col("is_found").isNull(), NOT_FOUND)
        .otherwise(OK)
    )
    joined = salted_lookup(
        requests, client_lookup, ["id_client"], "left", spread_by="request_id"
    )
    return joined.withColumn("status", status)


def _explode_scopes(clients: DataFrame) -> DataFrame:
    """Explode each client into a row for the null scope and one for its country, if non-empty."""
    global_scope = array(lit(None).cast("string"))
    scopes = when(col("pays") != "", array_append(global_scope, col("pays")))
    return clients.withColumn("scope", explode(coalesce(scopes, global_scope)))


def _with_page_bounds(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the count of matching clients and the page's first and last row positions."""
    counts = (
        _explode_scopes(clients).groupBy("scope").agg(count("*").alias("nb_matching"))
    )
    page_end = col("page") * col("page_size")
    return salted_lookup(
        requests, counts, ["scope"], "left", spread_by="request_id"
    ).withColumns(
        {
            "nb_matching": zero_if_null("nb_matching"),
            "first_place": page_end - col("page_size") + 1,
            "last_place": least(page_end, zero_if_null("nb_matching")),
        }
    )


def client_lookup_responses(
    requests: DataFrame, client_summary: DataFrame
) -> DataFrame:
    """Return the status of each single-client request, with the client's fields if found."""
    lookup_requests = _with_defaults(requests.filter(col("route") == ONE_CLIENT)).drop(
        "pays"
    )
    responses = _with_status(
        lookup_requests, client_summary.select(*listings.CLIENT_RESPONSE_FIELDS)
    )
    return responses.select("request_id", "status", *listings.CLIENT_RESPONSE_FIELDS)


def response_envelopes(requests: DataFrame, marts: Marts) -> DataFrame:
    """Return each request's status, matching row count and returned row count."""
    clients = marts.client_summary
    with_bounds = _with_page_bounds(_with_defaults(requests), clients)
    with_status = _with_status(with_bounds, clients.select("id_client"))
    row_counts = Marts(*(mart.agg(count("*")).scalar() for mart in marts))
    route = col("route")
    match_count = (
        when(route == CLIENT_LIST, col("nb_matching"))
        .when(route == TOP_CLIENTS, row_counts.client_summary)
        .when(route.isin(PRODUCT_LIST, TOP_PRODUCTS), row_counts.product_analytics)
        .when(route == MONTHS, row_counts.monthly_sales)
        .when(route == COUNTRIES, row_counts.country_analytics)
        .otherwise(1)
    )
    page_row_count = greatest(col("last_place") - col("first_place") + 1, lit(0))
    returned_count = (
        when(route == CLIENT_LIST, page_row_count)
        .when(route.isin(TOP_CLIENTS, TOP_PRODUCTS), least("top_n", "total"))
        .otherwise(col("total"))
    )
    is_ok = col("status") == OK
    return with_status.withColumn("total", when(is_ok, match_count)).select(
        "request_id",
        "route",
        "status",
        "total",
        when(is_ok, returned_count).alias("nb_returned"),
    )


def _sort_value(field: str) -> Column:
    is_timestamp = CLIENT_SUMMARY.fields[field] == "timestamp_ntz"
    return epoch_seconds(col(field)) if is_timestamp else col(field)


def _directional_sort_keys(value: Column) -> list[Column]:
    """Return sort keys for ``value``, in the direction set by each row's ``descending`` flag."""
    descending = col("descending")
    return [when(~descending, value), when(descending, value).desc()]


def _explode_sort_slices(clients: DataFrame, sort_fields: list[str]) -> DataFrame:
    """Explode each client into one row per sort field, with its slice in that field's order."""
    slices = build_slice_columns(
        clients, {field: _sort_value(field) for field in sort_fields}, "id_client"
    )
    slices_by_field = map_from_arrays(lit(sort_fields), array(*slices.values()))
    materialized = materialize_as_table(clients.withColumn("slices", slices_by_field))
    exploded = materialized.select(
        *clients.columns, explode("slices").alias("sort_by", "slice")
    )
    return exploded.select(*clients.columns, "sort_by", "slice.*")


def client_page_responses(requests: DataFrame, client_summary: DataFrame) -> DataFrame:
    """Return the rows for every valid client list request, each with its ``position``.

    Clients are counted per slice of each sort field, and only slices that overlap a requested page
    are shuffled and sorted. Deep pagination therefore costs no more than the first page.

    Pages and slices are much larger in memory than on disk, so Spark's file-based size estimates
    are too low. Merge hints force sort-merge joins to keep them from being broadcast.
    """
    clients = materialize(client_summary)
    list_requests = _with_defaults(requests.filter(col("route") == CLIENT_LIST))
    pages = materialize_as_table(
        _with_page_bounds(list_requests.filter(_has_valid_parameters()), clients)
        .filter(col("first_place") <= col("last_place"))
        .selectExpr(
            "request_id",
            *_ORDERING,
            "first_place",
            "last_place",
            "nb_matching AS length"
        )
    )
    # Safe to collect: the list is bounded by the number of columns in the mart.
    sort_fields = pages.agg(collect_set("sort_by")).first()[0] or ["id_client"]
    client_slices = _explode_sort_slices(clients, sort_fields)
    slice_key = ["sort_by", *SLICE_FIELDS]
    slice_counts = (
        _explode_scopes(client_slices.groupBy("pays", *slice_key).count())
        .groupBy("scope", *slice_key)
        .agg(F.sum("count").alias("nb_rows"))
    )
    orderings = pages.select(*_ORDERING).distinct()
    ordering_slices = lookup(
        slice_counts, orderings.hint("merge"), ["scope", "sort_by"], "inner"
    )
    page_slices = find_slices_for_positions(
        ordering_slices,
        pages,
        _ORDERING,
        [*_directional_sort_keys(col("level")), "part"],
    )
    page_slices = materialize_as_table(page_slices)
    candidates = approx_semi_join(
        _explode_scopes(client_slices), page_slices, ["scope", *slice_key]
    )

    sort_value = struct(
        *(when(col("sort_by") == field, _sort_value(field)) for field in sort_fields)
    )
    slice_window = Window.partitionBy(*_ORDERING, *SLICE_FIELDS).orderBy(
        *_directional_sort_keys(sort_value), "id_client"
    )
    ranked = (
        lookup(candidates, page_slices.hint("merge"), ["scope", *slice_key], "inner")
        .withColumn("position", col("ahead") + row_number().over(slice_window))
        .select(*_ORDERING, "position", *PAGE_FIELDS)
    )
    return _join_page_rows(pages, ranked).select("request_id", "position", *PAGE_FIELDS)


def _join_page_rows(pages: DataFrame, ranked: DataFrame) -> DataFrame:
    """Match pages to rows with a binned range join on position. A page spans one or two bins."""

    def bin_index(position_col: str) -> Column:
        return floor((col(position_col) - 1) / listings.MAX_PAGE_SIZE)

    bins = explode(sequence(bin_index("first_place"), bin_index("last_place")))
    binned_pages = pages.withColumn("run", bins)
    binned_rows = ranked.withColumn("run", bin_index("position"))
    joined = salted_lookup(
        binned_pages,
        binned_rows.hint("merge"),
        [*_ORDERING, "run"],
        "inner",
        "request_id",
    )
    return joined.filter(col("position").between(col("first_place"), col("last_place")))
