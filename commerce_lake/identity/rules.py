"""Rule-based account matching: fuzzy name matches and transitive links on shared attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nth_value, when

from commerce_lake.functions.money import zero_if_null, total
from commerce_lake.operators.components import connected_components
from commerce_lake.operators.edit_distance import one_edit_keys
from commerce_lake.operators.keys import union_by_name, top_per_group
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.scratch import materialize

_NAME_KEY = ["pays", "nom"]


def find_similar_names(clients: DataFrame) -> DataFrame:
    """Return the match count and closest match for each client with a similar name.

    Clients match if they share a country and their names are at most one edit apart. Only distinct
    names are compared: each needs just its client count and two lowest ids, however common it is.
    """
    is_matchable = (
        col("id_client").isNotNull() & (col("nom") != "") & (col("pays") != "")
    )
    accounts = materialize(
        clients.filter(is_matchable).select("id_client", *_NAME_KEY, "email")
    )
    names = materialize(
        accounts.groupBy(*_NAME_KEY).agg(
            F.min("id_client").alias("first"), count("*").alias("holders")
        )
    )
    second_ids = (
        top_per_group(accounts, _NAME_KEY, ["id_client"], 2)
        .filter(col("position") == 2)
        .select(*_NAME_KEY, col("id_client").alias("second"))
    )
    matches = (
        names.join(_aggregate_one_edit_matches(names), "first", "left")
        .withColumn("nb_matches", col("holders") - 1 + zero_if_null("near_holders"))
        .filter(col("nb_matches") > 0)
        .join(second_ids, _NAME_KEY, "left")
    )
    is_first = col("id_client") == col("first")
    matched = materialize(
        salted_lookup(
            accounts, matches, _NAME_KEY, "inner", spread_by="id_client"
        ).withColumn(
            "match_id",
            when(is_first, coalesce("second", "nearest")).otherwise(col("first")),
        )
    )
    emails = accounts.selectExpr("id_client AS match_id", "email AS match_email")
    return salted_lookup(
        matched, emails, ["match_id"], "inner", spread_by="id_client"
    ).select(
        "id_client",
        "nb_matches",
        "match_id",
        isnull("second").cast("int").alias("distance"),
        coalesce(col("email") == col("match_email"), lit(False)).alias("same_email"),
    )


def _aggregate_one_edit_matches(names: DataFrame) -> DataFrame:
    """For each name, return the count and lowest id of clients whose name is one edit away."""
    masks_char = col("covers")
    first_id = col("first")
    num_clients = col("holders")
    is_deletable = masks_char & col("first_of_run")
    key_window = Window.partitionBy("pays", "hole")
    ordered_window = key_window.orderBy(first_id).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_clients(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, num_clients)).over(key_window))

    num_substitutions = when(masks_char, count_clients(masks_char) - num_clients)
    num_shorter = count_clients(~masks_char)
    num_longer = count_clients(is_deletable)
    num_indels = when(is_deletable, num_shorter).when(~masks_char, num_longer)
    lowest_id, second_id = (nth_value(first_id, n).over(ordered_window) for n in (1, 2))
    lowest_other_id = when(first_id == lowest_id, second_id).otherwise(lowest_id)
    return (
        one_edit_keys(names, "first", "nom")
        .select(
            first_id,
            zero_if_null(num_substitutions) + zero_if_null(num_indels),
            lowest_other_id,
        )
        .toDF("first", "near", "other")
        .dropna()
        .groupBy(first_id)
        .agg(F.sum("near").alias("near_holders"), F.min("other").alias("nearest"))
    )


def link_to_lowest_id(clients: DataFrame, key_columns: list[str]) -> DataFrame:
    """Link clients sharing a key to their lowest id, forming a star graph instead of all pairs."""
    client_keys = clients.select("id_client", *key_columns)
    shared_keys = (
        client_keys.groupBy(*key_columns)
        .agg(F.min("id_client").alias("linked_id"), count("*").alias("nb_holders"))
        .filter(col("nb_holders") > 1)
    )
    linked = salted_lookup(
        client_keys, shared_keys, key_columns, "inner", spread_by="id_client"
    )
    return linked.select("id_client", "linked_id")


def build_identity_groups(client_summary: DataFrame) -> DataFrame:
    """Assign each client to a group of linked accounts, with the group's size and total spend.

    Accounts are linked if they share a valid email, or the same name, country and sign-up date.
    """
    person_key = ["nom", "pays", "date_inscription"]
    clients = materialize(
        client_summary.dropna(subset="id_client").select(
            "id_client", "email", "is_email_valid", *person_key, "montant_total"
        )
    )
    matchable = clients.dropna(subset=person_key).filter(
        (col("nom") != "") & (col("pays") != "")
    )
    links = union_by_name(
        [
            link_to_lowest_id(clients.filter("is_email_valid"), ["email"]),
            link_to_lowest_id(matchable, person_key),
        ]
    )
    components = connected_components(links, "id_client", "linked_id").toDF(
        "id_client", "group_id"
    )
    group_id = coalesce("group_id", "id_client").alias("group_id")
    members = materialize(
        clients.join(components, "id_client", "left").select(
            "id_client", group_id, "montant_total"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total("montant_total").alias("group_spend")
    )
    return salted_lookup(
        members.drop("montant_total"), groups, ["group_id"], "inner", "id_client"
    )
