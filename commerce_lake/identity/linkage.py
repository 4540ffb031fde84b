"""Unsupervised probabilistic record linkage of accounts (Fellegi and Sunter, 1969).

Each account pair is reduced to a pattern of per-field agreement levels. Agreement rates for
non-matches (u-probabilities) are estimated from random pairs; those for matches (m-probabilities)
are fitted by expectation maximisation. Spark compares the pairs and counts the patterns. There are
at most 192 patterns, and the model is fitted on their counts.

The model is trained on pairs generated by blocking. It then identifies the patterns that reach the
review threshold, and all profile pairs with those patterns are retrieved, regardless of block size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import product
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring_index,
    unix_date,
    when,
    xxhash64,
)

from commerce_lake.identity.rules import link_to_lowest_id
from commerce_lake.operators.components import connected_components
from commerce_lake.operators.edit_distance import edit_distance_join, one_edit_keys
from commerce_lake.operators.id_sets import approx_semi_join
from commerce_lake.operators.keys import lookup, union_by_name
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.scratch import materialize, materialize_as_table

FIELDS = ("nom", "email", "pays", "date_inscription")
AGREEMENTS = tuple(f"{field}_agreement" for field in FIELDS)
EQUAL = "equal"
CLOSE = "close"
DIFFERENT = "different"
MISSING = "missing"

MAX_NAME_EDITS, CLOSE_DAYS = 2, 7
MERGE_FROM, REVIEW_FROM = 0.9, 0.2
FIT_ITERATIONS = 50

# Accounts are compared if they share an exact blocking key, or if their names are one edit apart
# and they share a fuzzy-name blocking key. Keys with more fields split the oversized blocks of
# shorter keys. ``fortnight`` and ``later_fortnight`` overlap, so close dates share one of them.
_DATE_BLOCKING_KEYS = (("fortnight",), ("later_fortnight",), ("date_inscription",))
EXACT_BLOCKING_KEYS = tuple(
    (*identity_key, *country_key, *date_key)
    for identity_key in (("nom",), ("mailbox",), ("email",), ("nom", "mailbox"))
    for country_key in ((), ("pays",))
    for date_key in ((), *_DATE_BLOCKING_KEYS)
)
FUZZY_NAME_BLOCKING_KEYS = (
    ("pays",),
    ("mailbox",),
    ("date_inscription",),
    *(("pays", *date_key) for date_key in _DATE_BLOCKING_KEYS),
)
# A blocking key shared by more accounts than this is weak evidence that any two of them match.
CROWDED_ABOVE = 16

AgreementPattern = tuple[str, ...]
# Conditions a profile pair must satisfy: a column is equal, close, or null on one side.
BlockingRule = frozenset[tuple[str, str]]
PAIR_ID_COLUMNS = ("id_client", "linked_id")
CLOSE_NAME_CONDITION = (CLOSE, "nom")
CLOSE_MATCH_PRECONDITIONS = {
    "nom": [CLOSE_NAME_CONDITION],
    "email": [(EQUAL, "mailbox")],
    "pays": [],
    "date_inscription": [(EQUAL, "fortnight"), (EQUAL, "later_fortnight")],
}
PATTERNS = tuple(
    pattern
    for pattern in product((EQUAL, CLOSE, DIFFERENT, MISSING), repeat=len(FIELDS))
    if pattern[FIELDS.index("pays")] != CLOSE
)


def _extract_mailbox(email: Column) -> Column:
    return substring_index(email, "@", 1)


def _assign_blocks(
    profiles: DataFrame, blocking_keys: Iterable[tuple[str, ...]]
) -> DataFrame:
    """Return one row per profile and fully non-null blocking key, with its hash as ``block``."""
    hash_exprs = ", ".join(
        f"if({' OR '.join(f'{field} IS NULL' for field in fields)}, NULL, "
        f"xxhash64('{' '.join(fields)}', {', '.join(fields)}))"
        for fields in blocking_keys
    )
    return profiles.selectExpr(
        "id_client", f"explode(array({hash_exprs})) AS block"
    ).dropna()


def _build_distinct_profiles(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts on ``FIELDS``, keeping the lowest id, and add the blocking columns."""
    week = floor(unix_date(col("date_inscription").cast("date")) / CLOSE_DAYS)
    grouped = accounts.select("account.*").groupBy(*FIELDS)
    return grouped.agg(F.min("id_client").alias("id_client")).withColumns(
        {
            "mailbox": _extract_mailbox(col("email")),
            "fortnight": shiftright(week, 1),
            "later_fortnight": shiftright(week + 1, 1),
        }
    )


def _with_shared_edit_keys(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and edit key (``hole``) shared with a name one edit away."""
    named = profiles.dropna(subset="nom").withColumn("name_id", xxhash64("nom"))
    edit_keys = one_edit_keys(
        named.select("name_id", "nom").distinct(), "name_id", "nom"
    )
    with_counts = edit_keys.withColumn(
        "nb_names", F.count("*").over(Window.partitionBy("hole"))
    )
    shared_keys = with_counts.filter("nb_names > 1").select("name_id", "hole")
    return salted_lookup(
        named, shared_keys, ["name_id"], "inner", spread_by="id_client"
    )


def _derive_blocking_rules(patterns: Iterable[AgreementPattern]) -> list[BlockingRule]:
    """Derive blocking rules that together cover every pair with one of these patterns."""

    def get_alternatives(field: str, level: str) -> list[set[tuple[str, str]]]:
        return {
            EQUAL: [
                {(EQUAL, field), *CLOSE_MATCH_PRECONDITIONS[field]}
                - {CLOSE_NAME_CONDITION}
            ],
            CLOSE: [{condition} for condition in CLOSE_MATCH_PRECONDITIONS[field]],
            DIFFERENT: [set()],
            MISSING: [{(side, field)} for side in PAIR_ID_COLUMNS],
        }[level]

    rules = {
        frozenset().union(*combo)
        for x in patterns
        for combo in product(*map(get_alternatives, FIELDS, x))
    }
    return sorted(
        (rule for rule in rules if not any(other < rule for other in rules)), key=sorted
    )


def _join_blocks(members: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """Join members to blocks. Most are singletons and are filtered out before the shuffle."""
    candidates = approx_semi_join(members, blocks, ["block"])
    return salted_lookup(
        candidates, blocks.hint("merge"), ["block"], how, "id_client", members
    )


def _build_join_sides(
    profiles: DataFrame, rules: list[BlockingRule]
) -> list[DataFrame]:
    """Return ``id_client, nom, block`` for each join side; pairs meeting a rule share a block."""

    def build_block_expr(index: int, rule: BlockingRule, side: str) -> str:
        checks = {side: "IS NULL", EQUAL: "IS NOT NULL", CLOSE: "IS NOT NULL"}
        predicates = [
            "true",
            *(f"{x} {checks[kind]}" for kind, x in sorted(rule) if kind in checks),
        ]
        hash_inputs = [str(index), *(x for kind, x in sorted(rule) if kind == EQUAL)]
        return (
            f"if({' AND '.join(predicates)}, xxhash64({', '.join(hash_inputs)}), NULL)"
        )

    def build_side(side: str) -> DataFrame:
        exprs = ", ".join(
            build_block_expr(index, rule, side) for index, rule in enumerate(rules)
        )
        columns = [
            "id_client",
            "nom",
            f"explode(array({exprs})) AS block",
            f"'{side}' AS side",
        ]
        return profiles.selectExpr(*columns).dropna(subset="block")

    members = materialize(union_by_name(map(build_side, PAIR_ID_COLUMNS)))
    has_pairs = expr(
        "min(side) != max(side) AND min(id_client) != max(id_client) AS has_pairs"
    )
    blocks = materialize(members.groupBy("block").agg(has_pairs).filter("has_pairs"))
    members = materialize(_join_blocks(members, blocks, "left_semi"))
    return [
        members.filter(col("side") == side).drop("side") for side in PAIR_ID_COLUMNS
    ]


def _link_by_equal_fields(profiles: DataFrame, rules: list[BlockingRule]) -> DataFrame:
    left, right = (side.drop("nom") for side in _build_join_sides(profiles, rules))
    right = right.withColumnRenamed(*PAIR_ID_COLUMNS)
    return salted_lookup(left, right, ["block"], "inner", "id_client").select(
        *PAIR_ID_COLUMNS
    )


def _link_by_close_names(profiles: DataFrame, rules: list[BlockingRule]) -> DataFrame:
    """Link profiles by fuzzy name match. The rule set is symmetric, so only longer names probe."""
    sides = _build_join_sides(profiles, rules)
    name_id = xxhash64("block", "nom").alias("name_id")
    names = (materialize_as_table(x.select("block", "nom").distinct()) for x in sides)
    names = (x.select("*", name_id) for x in names)
    name_matches = materialize(
        edit_distance_join(
            *names, "name_id", "nom", MAX_NAME_EDITS, ["block"], longer_targets=False
        )
    )
    left, right = (
        approx_semi_join(
            side.select("id_client", name_id).toDF(id_col, key), name_matches, [key]
        )
        for side, id_col, key in zip(sides, PAIR_ID_COLUMNS, ("probe", "target"))
    )
    probes = salted_lookup(left, name_matches, ["probe"], "inner", "id_client")
    links = lookup(probes, right, ["target"], "inner")
    return links.select(greatest(*PAIR_ID_COLUMNS), least(*PAIR_ID_COLUMNS)).toDF(
        *PAIR_ID_COLUMNS
    )


def _find_candidate_links(
    profiles: DataFrame, patterns: list[AgreementPattern]
) -> DataFrame:
    """Return a superset of the profile pairs that have one of these patterns."""
    rules_by_join = defaultdict(list)
    for rule in _derive_blocking_rules(patterns):
        rules_by_join[
            (
                _link_by_close_names
                if CLOSE_NAME_CONDITION in rule
                else _link_by_equal_fields
            )
        ] += [rule]
    return union_by_name(
        join_fn(profiles, rules) for join_fn, rules in rules_by_join.items()
    )


def _build_training_links(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the training pairs, limiting large blocks so they do not outweigh true matches.

    Exact duplicates are paired with their lowest id, which represents their profile. All profiles
    within a block are paired. Oversized blocks are instead split by additional fields, and their
    profiles are also paired with the block's lowest id. Close names with the same sign-up date are
    always paired.
    """
    fuzzy_members = _assign_blocks(
        _with_shared_edit_keys(profiles),
        (("hole", *x) for x in FUZZY_NAME_BLOCKING_KEYS),
    )
    members = materialize(
        union_by_name([_assign_blocks(profiles, EXACT_BLOCKING_KEYS), fuzzy_members])
    )
    blocks = members.groupBy("block").agg(
        F.min("id_client").alias("linked_id"), F.count("*").alias("size")
    )
    min_id_links = materialize(
        _join_blocks(members, materialize(blocks.filter("size > 1")), "inner")
    )
    small_block_links = (
        min_id_links.filter(col("size").between(3, CROWDED_ABOVE))
        .groupBy("block")
        .agg(sort_array(collect_list("id_client")).alias("ids"))
        .select("ids")
        .distinct()
        .withColumn("id_client", explode("ids"))
        .withColumn("linked_id", explode("ids"))
    )
    duplicate_links = link_to_lowest_id(accounts.select("account.*"), list(FIELDS))
    same_day_links = _find_candidate_links(
        profiles, [(CLOSE, DIFFERENT, DIFFERENT, EQUAL)]
    )
    return union_by_name(
        x.select(*PAIR_ID_COLUMNS)
        for x in (min_id_links, small_block_links, duplicate_links, same_day_links)
    )


def _build_candidate_pairs(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve links to distinct pairs of an ``account`` and a ``partner`` with a lower id."""
    pairs = materialize(links.filter(col("linked_id") < col("id_client")).distinct())
    accounts_by_id = accounts.select("account.id_client", "account")
    partners = accounts_by_id.toDF("linked_id", "partner")
    with_partner = salted_lookup(
        pairs, partners, ["linked_id"], "inner", spread_by="id_client"
    )
    return with_partner.join(accounts_by_id, "id_client").select("account", "partner")


def _sample_random_pairs(accounts: DataFrame, num_accounts: int) -> DataFrame:
    """Sample pairs by taking the first and last account, in hash order, of small hash buckets."""
    id_client = col("account.id_client")
    sort_key = xxhash64(lit("lot"), id_client)
    return (
        accounts.groupBy(pmod(xxhash64(id_client), lit(num_accounts // 2 + 1)))
        .agg(
            min_by("account", sort_key).alias("account"),
            max_by("account", sort_key).alias("partner"),
        )
        .filter(id_client != col("partner.id_client"))
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    left, right = col("account"), col("partner")
    days_apart = F.abs(datediff(left["date_inscription"], right["date_inscription"]))
    is_close = {
        "nom": levenshtein(left["nom"], right["nom"], MAX_NAME_EDITS) >= 0,
        "email": _extract_mailbox(left["email"]) == _extract_mailbox(right["email"]),
        "date_inscription": days_apart <= CLOSE_DAYS,
    }
    levels = [
        when(left[field].isNull() | right[field].isNull(), MISSING)
        .when(left[field] == right[field], EQUAL)
        .when(is_close.get(field, lit(False)), CLOSE)
        .otherwise(DIFFERENT)
        for field in FIELDS
    ]
    return pairs.select(left["id_client"], right["id_client"], *levels).toDF(
        "id_client", "match_id", *AGREEMENTS
    )


def _estimate_level_probabilities(
    weights: dict[AgreementPattern, float],
) -> list[dict[str, float]]:
    """Estimate each field's smoothed agreement-level probabilities, ignoring missing values."""
    probabilities = []
    for field_index in range(len(FIELDS)):
        counts = Counter(dict.fromkeys((EQUAL, CLOSE, DIFFERENT), 0.1))
        for pattern, weight in weights.items():
            if pattern[field_index] != MISSING:
                counts[pattern[field_index]] += weight
        probabilities.append(
            {level: count / counts.total() for level, count in counts.items()}
        )
    return probabilities


def fit(
    candidate_counts: dict[AgreementPattern, int],
    random_counts: dict[AgreementPattern, int],
    num_accounts: int,
) -> dict[AgreementPattern, tuple[float, float]]:
    """Fit the model and return each candidate pattern's match weight (in bits) and probability."""
    u_probs = _estimate_level_probabilities(random_counts)
    num_pairs = num_accounts * (num_accounts - 1) / 2
    # Most candidates only share a name, so initialise just near-identical pairs as likely matches.
    probability = {
        x: 0.9 if x.count(DIFFERENT) <= 1 else 0.001 for x in candidate_counts
    }
    match_weights = {}
    for _ in range(FIT_ITERATIONS):
        matches = {
            pattern: count * probability[pattern]
            for pattern, count in candidate_counts.items()
        }
        m_probs, num_matches = _estimate_level_probabilities(matches), sum(
            matches.values()
        )
        for pattern in candidate_counts:
            match_weights[pattern] = sum(
                log2(m[level] / u[level])
                for level, m, u in zip(pattern, m_probs, u_probs)
                if level != MISSING
            )
            odds = (
                num_matches
                / (num_pairs - num_matches + 1)
                * 2 ** match_weights[pattern]
            )
            probability[pattern] = odds / (1 + odds)
    return {
        pattern: (match_weights[pattern], probability[pattern])
        for pattern in candidate_counts
    }


def _count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    return {
        row[:-1]: row[-1]
        for row in sorted(comparisons.groupBy(*AGREEMENTS).count().collect())
    }


def propose_merges(clients: DataFrame) -> DataFrame:
    """Return every compared pair with its agreement levels, match scores and proposed action.

    For a merge, ``merge_into`` is the lowest id in the connected component of proposed merges.
    """
    normalised_columns = {
        "nom": nullif("nom", lit("")),
        "email": when(col("is_email_valid"), col("email")),
        "pays": nullif("pays", lit("")),
    }
    accounts = materialize(
        clients.dropna(subset="id_client")
        .withColumns(normalised_columns)
        .select(struct("id_client", *FIELDS).alias("account"))
    )
    num_accounts = accounts.count()
    profiles = materialize(_build_distinct_profiles(accounts))
    pairs = materialize(
        _compare_pairs(
            _build_candidate_pairs(accounts, _build_training_links(accounts, profiles))
        )
    )
    random_counts = _count_patterns(
        _compare_pairs(_sample_random_pairs(accounts, num_accounts))
    )
    pattern_scores = fit(
        dict.fromkeys(PATTERNS, 0) | _count_patterns(pairs), random_counts, num_accounts
    )
    model = literal_table(
        clients.sparkSession,
        ((*pattern, *scores) for pattern, scores in pattern_scores.items()),
        "".join(f"{name} string, " for name in AGREEMENTS)
        + "weight double, probability double",
    )
    probability = col("probability")
    is_merge = probability >= MERGE_FROM
    is_possible_match = probability >= REVIEW_FROM
    proposal = (
        when(is_merge, "merge")
        .when(is_possible_match, "review")
        .otherwise("keep_apart")
    )
    if match_patterns := [
        pattern for pattern, (_, prob) in pattern_scores.items() if prob >= REVIEW_FROM
    ]:
        extra_pairs = _compare_pairs(
            _build_candidate_pairs(
                accounts, _find_candidate_links(profiles, match_patterns)
            )
        )
        extra_pairs = extra_pairs.join(
            broadcast(model.filter(is_possible_match)), list(AGREEMENTS), "semi"
        )
        pairs = materialize(pairs.unionByName(extra_pairs).distinct())
    scored = pairs.join(broadcast(model), list(AGREEMENTS))
    survivors = connected_components(scored.filter(is_merge), "id_client", "match_id")
    return lookup(
        scored, survivors.toDF("id_client", "survivor"), ["id_client"]
    ).select(
        *pairs.columns,
        "weight",
        probability,
        proposal.alias("proposal"),
        when(is_merge, col("survivor")).alias("merge_into"),
    )
