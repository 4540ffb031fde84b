"""Test the record linkage model against an exhaustive pairwise comparison of accounts."""

import random
import string
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql.functions import concat_ws, lit, struct

from commerce_lake.identity import linkage
from commerce_lake.sources.literals import literal_table


def test_blocking_retains_all_potential_matches(spark):
    # All names and email addresses are synthetic.
    rng = random.Random(0)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    def make_account(client_id, name, country, day_offset):
        return (
            client_id,
            name,
            f"{random_word()}@x.example",
            country,
            datetime(2020, 1, 1) + timedelta(day_offset),
        )

    rows = [
        make_account(n, random_word(), rng.choice("ABCDEFGHIJKL"), 3 * n)
        for n in range(400)
    ]
    rows += [
        make_account(n + 1_000, name, country, 3 * n + n % 2 * 90)
        for n, name, _, country, _ in rows[:200]
    ]
    rows += [make_account(2_000 + n, "ann roy", "A", 30 * n) for n in range(20)]
    rows += [(2_020, "ann roy", None, "A", None), (2_021, "ann roy", None, None, None)]
    rows += [
        make_account(3_000, "bob kimmel", "B", 5),
        make_account(3_001, "rob kimel", "B", 5),
    ]
    clients = literal_table(
        spark,
        rows,
        "id_client bigint, nom string, email string, pays string, date_inscription timestamp_ntz",
    )
    proposals = linkage.propose_merges(
        clients.withColumn("is_email_valid", lit(True))
    ).collect()
    scored_pairs = {(row.match_id, row.id_client) for row in proposals}
    assert len(scored_pairs) == len(proposals)
    assert (
        len({(3_000, 3_001), *combinations(range(2_000, 2_022), 2)} - scored_pairs) == 0
    )

    accounts = clients.select(struct("*").alias("account"))
    all_pairs = accounts.crossJoin(accounts.toDF("partner"))
    potential_matches = {row[:6] for row in proposals if row.proposal != "keep_apart"}
    is_potential_match = concat_ws(" ", *linkage.AGREEMENTS).isin(
        {" ".join(x[2:]) for x in potential_matches}
    )
    expected = (
        linkage._compare_pairs(all_pairs)
        .filter("match_id < id_client")
        .filter(is_potential_match)
    )
    assert potential_matches == set(map(tuple, expected.collect()))
