"""Queries that report duplicate accounts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.identity import linkage, rules
from commerce_lake.incremental.silver_loads import rebuild_clients
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import CLIENT_FEED


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate clients: same country and names within an edit distance of one."""
    return rules.find_similar_names(Shop(spark, data_dir).clients())


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's total spend across all accounts linked by shared attributes."""
    return rules.build_identity_groups(Shop(spark, data_dir).client_summary())


def match_clients_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account pairs, including accounts from the feed, with a learned match probability."""
    shop = Shop(spark, data_dir)
    clients = rebuild_clients(shop.raw_clients(), shop.read(CLIENT_FEED), shop.run_time)
    return linkage.propose_merges(clients)
