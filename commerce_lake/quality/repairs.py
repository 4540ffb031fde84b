"""Recover purchases that cleaning rejects or leaves undated only because of their formatting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, translate, when

from commerce_lake.functions.parsing import parse_amount, parse_timestamp
from commerce_lake.operators.id_sets import semi_join_by_id, anti_join_by_id
from commerce_lake.operators.keys import keep_first, union_by_name
from commerce_lake.plans import silver
from commerce_lake.quality.rejects import REJECTED_PURCHASES
from commerce_lake.schemas import CLIENTS, PURCHASES
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.scratch import materialize_as_table

RECOVERED, REDATED = "recovered", "redated"

# Regex rewrites from alternative timestamp formats to the standard one. Time zones are ignored.
_TIME_FORMAT_REWRITES = {
    r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z": "$3-$2-$1 $4:00",
    r"\A(\d{4}-\d\d-\d\d)\z": "$1 00:00:00",
    r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:Z|[+-]\d\d:\d\d)?\z": "$1 $2",
}


def _normalize_amount(text: Column) -> Column:
    """Strip a trailing euro sign and replace commas with decimal points."""
    return translate(regexp_replace(text, r"€\z", ""), ",", ".")


def _normalize_time(text: Column) -> Column:
    for pattern, replacement in _TIME_FORMAT_REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def repaired_purchases(
    raw_purchases: DataFrame, clients: DataFrame, run_time: datetime
) -> DataFrame:
    """Return silver rows recovered or redated by reformatting, with ``line_no`` and ``action``.

    As in cleaning, deduplication keeps the first record per id. Only ids with a repairable record
    are shuffled.
    """
    amount = col("montant")
    timestamp = col("date_achat")
    normalized = {
        "montant": _normalize_amount(amount),
        "date_achat": _normalize_time(timestamp),
    }
    can_repair_amount = parse_amount(normalized["montant"]).isNotNull()
    is_undated = parse_timestamp(timestamp).isNull()
    can_repair_date = is_undated & parse_timestamp(normalized["date_achat"]).isNotNull()
    action = when(
        parse_amount(amount).isNull(), when(can_repair_amount, RECOVERED)
    ).when(can_repair_date, REDATED)
    candidates = semi_join_by_id(
        raw_purchases, raw_purchases.filter(action.isNotNull()), "id_achat"
    )
    deduplicated = keep_first(candidates, PURCHASES.key, ["line_no"]).withColumn(
        "action", action
    )
    repaired = deduplicated.dropna(subset="action").withColumns(normalized)
    matched = silver.join_clients(
        repaired, clients.select(*CLIENTS.key), "left_semi", raw_purchases
    )
    return silver.normalize_purchases(matched, run_time)


def repair(lake: Lake, raw_purchases: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert repaired purchases into silver, remove them from quarantine, and return them.

    Both steps are idempotent, so rerunning completes an interrupted run.
    """
    repaired = materialize_as_table(
        repaired_purchases(raw_purchases, lake.silver.read(CLIENTS), run_time)
    )
    lake.silver.rewrite(
        PURCHASES,
        lambda df: union_by_name([anti_join_by_id(df, repaired, "id_achat"), repaired]),
    )
    if lake.quarantine.exists(REJECTED_PURCHASES):
        lake.quarantine.rewrite(
            REJECTED_PURCHASES, lambda df: anti_join_by_id(df, repaired, "line_no")
        )
    return repaired
