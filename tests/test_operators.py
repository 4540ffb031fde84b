"""Compare operators with brute-force results, using hot keys and groups that span partitions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from commerce_lake.analytics.client_value import compute_trailing_spend
from commerce_lake.identity.rules import find_similar_names
from commerce_lake.operators import cooccurrence, edit_distance, keys, ordered, slices
from commerce_lake.operators.components import connected_components
from commerce_lake.operators.id_sets import build_id_set, anti_join_id_set
from commerce_lake.operators.itemsets import frequent_sets
from commerce_lake.operators.pagerank import page_rank
from commerce_lake.operators.quantiles import exact_quantiles
from commerce_lake.operators.sessions import with_session_start
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.literals import literal_table
from tests.comparison import assert_same_rows
from tests.support import collect_rows, session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")

EVENT_SCHEMA = "key string, seq bigint, value bigint"


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def events(dice):
    """Generate skewed events: about half share one key, and some keys and values are null."""
    weighted_keys = ["hot"] * 12 + [None] * 3 + list("abcxyz")
    return [
        (dice.choice(weighted_keys), seq, dice.choice([None, *range(-3, 9)]))
        for seq in dice.sample(range(5_000), 600)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_selects_first_last_and_top_rows_per_key(spark, events):
    df = literal_table(spark, events, EVENT_SCHEMA)
    groups = group_by_key(events).values()
    assert_same_rows(
        keys.keep_first(df, ["key"], ["seq"]), [group[0] for group in groups]
    )
    assert_same_rows(
        keys.keep_last(df, ["key"], ["seq"]), [group[-1] for group in groups]
    )
    assert_same_rows(
        keys.top_per_group(df, ["key"], ["seq"], 3),
        [
            (*row, rank)
            for group in groups
            for rank, row in enumerate(group[:3], start=1)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, events, how):
    labels = {"hot": 1, None: 2, "a": 3, "unused": 4}
    lookup_df = literal_table(spark, labels.items(), "key string, label bigint")
    expected = {
        "inner": [(*row, labels[row[0]]) for row in events if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in events],
        "left_semi": [row for row in events if row[0] in labels],
        "left_anti": [row for row in events if row[0] not in labels],
    }
    joined_df = salted_lookup(
        literal_table(spark, events, EVENT_SCHEMA), lookup_df, ["key"], how, "seq"
    )
    assert_same_rows(joined_df, expected[how])


def test_id_set_membership_is_exact(spark, dice):
    edge_cases = [None, 0, 63, 64, -1, -64, -65, -(2**63), 2**63 - 1]
    ids = list({*edge_cases, *range(-200, 200)})
    for members in (
        edge_cases,
        dice.sample([n for n in ids if n not in edge_cases], 150),
    ):
        batches = (
            literal_table(spark, zip(members[n::2]), "id bigint") for n in (0, 1)
        )
        id_set_df = keys.union_by_name(
            build_id_set(batch_df, "id") for batch_df in batches
        )
        unmatched_df = anti_join_id_set(
            literal_table(spark, zip(ids), "id bigint"), id_set_df, "id"
        )
        assert_same_rows(unmatched_df, zip(set(ids) - set(members)))


@pytest.mark.parametrize("in_time", [False, True])
def test_scan_propagates_all_measures_across_slices(spark, events, in_time):
    expected = []
    for group in group_by_key(events).values():
        for index, row in enumerate(group):
            values = [value for *_, value in group[: index + 1] if value is not None]
            previous = group[index - 1][1:] if index else None
            running_sum, running_max = (
                (sum(values), max(values)) if values else (None, None)
            )
            expected.append((*row, index + 1, running_sum, running_max, previous))
    scanned_df = (ordered.scan_in_time if in_time else ordered.scan_in_order)(
        literal_table(spark, events, EVENT_SCHEMA),
        ["key"],
        *((col("seq"), []) if in_time else (["seq"],)),
        place=ordered.rank(),
        total=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
        before=ordered.previous_row("seq", "value"),
    )
    assert Counter(collect_rows(scanned_df)) == Counter(expected)


def test_trailing_spend_with_skewed_clients(spark, dice):
    """Use midnight or one second later to produce many ties and 30-day window boundary cases."""

    def random_timestamp():
        return datetime(2024, 1, 1) + timedelta(
            10 * dice.randrange(9), dice.randrange(2)
        )

    clients = [0] * 150 + [n % 40 + 1 for n in range(240)]
    rows = [
        (n, client, random_timestamp(), dice.randrange(1, 99) / 4)
        for n, client in enumerate(clients)
    ]
    expected = []
    for purchase_id, client, time, _ in rows:
        history = [
            (time - ts, amount)
            for _, buyer, ts, amount in rows
            if buyer == client and ts < time
        ]
        recent = [amount for age, amount in history if age <= timedelta(days=30)]
        lifetime_spend = sum((amount for _, amount in history), 0.0)
        gap_seconds = int(min(history)[0].total_seconds()) if history else None
        expected.append(
            (
                purchase_id,
                client,
                time,
                len(recent),
                sum(recent, 0.0),
                lifetime_spend,
                gap_seconds,
            )
        )
    schema = (
        "id_achat bigint, id_client bigint, date_achat timestamp_ntz, montant double"
    )
    assert_same_rows(
        compute_trailing_spend(literal_table(spark, rows, schema)), expected
    )


@pytest.mark.parametrize("descending", [False, True])
def test_slices_split_frequent_values_and_are_pruned_by_position(spark, descending):
    """One third of the values are null and another third are identical."""
    df = spark.range(15_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 1 THEN '5' WHEN 2 THEN string(id * 7919 % 2000) END AS value",
    )
    (slice_col,) = slices.build_slice_columns(
        df, {"value": col("value")}, "id"
    ).values()
    sliced_df = df.withColumn("slice", slice_col).selectExpr(
        "1 AS list", "id", "value", "slice.*"
    )
    sorted_rows = sorted(sliced_df.collect(), key=lambda row: row.id)
    sorted_rows.sort(key=lambda row: row.value or "", reverse=descending)
    slice_keys = [(row.level, row.part) for row in sorted_rows]
    assert slice_keys == sorted(
        slice_keys, key=lambda key: (-key[0] if descending else key[0], key[1])
    )
    assert max(Counter(slice_keys).values()) < 8 * slices.ROWS_PER_SLICE

    pages = [(1, first, first + 99, len(slice_keys)) for first in (1, 7_001, 14_901)]
    selected_slices = slices.find_slices_for_positions(
        sliced_df.groupBy("list", *slices.SLICE_FIELDS).agg(
            F.count("*").alias("nb_rows")
        ),
        literal_table(
            spark, pages, "list int, first_place int, last_place int, length int"
        ),
        ["list"],
        [desc("level") if descending else "level", "part"],
    ).collect()
    required_keys = {
        key for _, first, last, _ in pages for key in slice_keys[first - 1 : last]
    }
    assert required_keys <= {(row.level, row.part) for row in selected_slices}
    assert all(
        row.ahead == slice_keys.index((row.level, row.part)) for row in selected_slices
    )
    assert sum(row.nb_rows for row in selected_slices) < len(slice_keys) / 5


def test_tied_rows_share_a_rank(spark, events):
    df = literal_table(spark, events, EVENT_SCHEMA).dropna(subset="value")
    ranked = collect_rows(
        ordered.scan_in_order(df, [], [desc("value")], place=ordered.rank())
    )
    assert all(
        row[3] == 1 + sum(other[2] > row[2] for other in ranked) for row in ranked
    )


@pytest.mark.parametrize("limit", [5, ordered.MAX_TOP_K + 1])
def test_first_rows_with_top_k_and_slice_strategies(spark, limit):
    top_df = ordered.first_rows(spark.range(1_500), [desc("id")], limit)
    assert_same_rows(top_df, [(1_500 - rank, rank) for rank in range(1, limit + 1)])


def test_exact_quantiles(spark, events):
    probabilities = {"low": Fraction(1, 4), "high": Fraction(2, 3), "top": Fraction(1)}
    non_null_rows = [row for row in events if row[2] is not None]
    expected = []
    for key, group in group_by_key(non_null_rows).items():
        values = sorted(row[2] for row in group)
        quantiles = (values[ceil(len(values) * p) - 1] for p in probabilities.values())
        expected.append((key, len(values), *quantiles))
    df = literal_table(spark, non_null_rows, EVENT_SCHEMA)
    assert_same_rows(exact_quantiles(df, ["key"], "value", **probabilities), expected)


def test_sessions_end_only_when_inactivity_exceeds_gap(spark, events):
    base_time = datetime(1969, 12, 31, 23, 30)
    gap = 20
    expected = []
    for key, group in group_by_key(events).items():
        session_start = previous = group[0][1]
        for _, offset, _ in group:
            session_start, previous = (
                offset if offset - previous > gap else session_start
            ), offset
            expected.append(
                (
                    key,
                    *(
                        base_time + timedelta(seconds=s)
                        for s in (offset, session_start)
                    ),
                )
            )
    df = literal_table(
        spark, [row[:2] for row in expected], "key string, at timestamp_ntz"
    )
    assert_same_rows(with_session_start(df, "key", "at", gap), expected)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_find_similar_names_aggregates_matches_within_one_edit(spark, dice):
    names = ["".join(dice.choices("aé😀", k=dice.randint(1, 6))) for _ in range(200)]
    clients = [(n, name, "North", None) for n, name in enumerate(names)]
    clients += [(200, "x" * 20_000, "North", None), (201, "x" * 20_001, "North", None)]
    expected = [(200, 1, 201, 1), (201, 1, 200, 1)]
    for n, name in enumerate(names):
        distances = (
            (levenshtein(name, other), m) for m, other in enumerate(names) if m != n
        )
        if matches := sorted(match for match in distances if match[0] <= 1):
            expected.append((n, len(matches), *matches[0][::-1]))
    df = literal_table(
        spark, clients, "id_client bigint, nom string, pays string, email string"
    )
    assert_same_rows(find_similar_names(df).drop("same_email"), expected)


@pytest.mark.parametrize(("max_distance", "splits"), [(1, 12), (2, 12), (2, 1)])
def test_edit_distance_join_finds_all_pairs_in_oversized_buckets(
    spark, dice, monkeypatch, max_distance, splits
):
    overrides = {"CROWDED_ABOVE": 3, "MAX_SPLITS": splits, "COMPARISONS_PER_TILE": 50}
    for name, value in overrides.items():
        monkeypatch.setattr(edit_distance, name, value)
    tokens = ("".join(dice.choices("aé😀", k=dice.randrange(6))) for _ in range(260))
    templates = ["{}", "Marie {}", "aaa{}aaaaaaa"]
    names = sorted(
        {(dice.randrange(2), dice.choice(templates).format(token)) for token in tokens}
    )
    distances = (
        (a, b, levenshtein(a[1], b[1])) for a in names for b in names if a[0] == b[0]
    )
    df = literal_table(spark, names, "zone int, name string")
    df = df.withColumn("row", struct("zone", "name"))
    pairs_df = edit_distance.edit_distance_join(
        df, df, "row", "name", max_distance, equal_in=["zone"]
    )
    assert Counter(collect_rows(pairs_df)) == Counter(
        row for row in distances if 0 < row[2] <= max_distance
    )


def test_connected_components_with_long_chain_hub_and_self_loops(spark, dice):
    chain = [*dice.sample(range(-60, 60), 120), 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((1_000, spoke) for spoke in range(900, 1_000)),
        (7, 7),
        (500, 500),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        components_df = connected_components(
            literal_table(spark, edges * 2, "a bigint, b bigint"), "a", "b"
        )
    expected = [(node, -60) for node in chain if node != -60]
    expected += [(node, 900) for node in range(901, 1_001)]
    assert_same_rows(components_df, expected)


@pytest.fixture
def baskets(dice, monkeypatch):
    """Generate many small baskets and a few large ones; reduce block sizes to force many blocks."""
    for name, size in {"SHORT_GROUP": 4, "BLOCK_ITEMS": 8, "BLOCK_GROUPS": 3}.items():
        monkeypatch.setattr(cooccurrence, name, size)
    sizes = [20, 19, 15, 12, 9, 8, 7, 6] + [1, 2, 3, 4] * 15
    return [sorted(dice.sample(range(20), size)) for size in sizes]


def create_membership_df(spark, baskets):
    rows = [(group, item) for group, items in enumerate(baskets) for item in items]
    return literal_table(spark, rows, "group bigint, item bigint")


def test_pair_counts_combine_small_groups_and_blocks(spark, baskets):
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts_df = cooccurrence.pair_counts(create_membership_df(spark, baskets), 20)
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_group_containing_all_items_generates_no_candidate_pairs(spark, monkeypatch):
    baskets = [range(3_000), *[[1, 2, 3]] * 4, *[[3, 4]] * 3]
    candidate_counts = []
    original_plus_groups = cooccurrence._plus_groups

    def spy_plus_groups(pairs, members):
        candidate_counts.append(pairs.count())
        return original_plus_groups(pairs, members)

    monkeypatch.setattr(cooccurrence, "_plus_groups", spy_plus_groups)
    counts_df = cooccurrence.pair_counts(
        create_membership_df(spark, baskets), 3_000, min_groups=5
    )
    assert_same_rows(counts_df, [(1, 2, 5), (1, 3, 5), (2, 3, 5)])
    assert candidate_counts == [4]


def test_frequent_sets(spark, baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    itemsets_df = frequent_sets(
        create_membership_df(spark, baskets), min_groups=4, max_size=4
    )
    assert_same_rows(
        itemsets_df.select("items.item", "nb_groups"),
        [(list(items), count) for items, count in counts.items() if count >= 4],
    )


def test_page_rank_with_dangling_node_self_loop_and_unreachable_node(spark):
    edges = [(0, 1, 0.5), (0, 2, 0.5), (1, 1, 0.2), (1, 2, 0.4), (1, 3, 0.4)]
    edges += [(2, 1, 0.3), (2, 3, 0.7)]
    transition_matrix = np.zeros((4, 4))
    for source, target, probability in edges:
        transition_matrix[target, source] = probability
    steady_state = np.linalg.solve(np.eye(4) - 0.85 * transition_matrix, np.ones(4))
    ranks_df = page_rank(
        literal_table(spark, edges, "source int, target int, probability double")
    )
    _, in_degrees, scores = zip(*sorted(collect_rows(ranks_df)))
    assert in_degrees == (0, 3, 2, 2)
    assert scores == pytest.approx(steady_state / steady_state.sum(), rel=1e-4)
