"""Exact edit-distance join for strings of any length.

If a target is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are bucketed by segment and
compared only within a bucket. A frequent segment, such as a popular first name, produces an
oversized bucket. In that case the shared text is removed and the remainder is split again, until
no bucket is oversized. Buckets that cannot be split further are compared in tiles. No matches are
lost.

For distance 1, ``one_edit_keys`` groups neighbours so they can be summed without generating pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_xor,
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from commerce_lake.functions.parsing import prevent_filter_pushdown
from commerce_lake.operators.id_sets import approx_semi_join
from commerce_lake.operators.keys import lookup, union_by_name, semi_join
from commerce_lake.operators.skew import fits_broadcast, shuffle_partitions
from commerce_lake.sources.scratch import materialize, materialize_as_table

# A bucket is split again if it needs more than this many comparisons per string.
CROWDED_ABOVE = 32
MAX_SPLITS = 12
COMPARISONS_PER_TILE = 10**6


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    text: str,
    max_distance: int,
    equal_in: Sequence[str] = (),
    longer_targets: bool = True,
) -> DataFrame:
    """Return probe-target pairs that match on ``equal_in`` and are 1 to ``max_distance`` edits apart.

    On each side, ``text`` must be unique per ``equal_in`` group. The result has each side's ``key``
    as ``probe`` and ``target``, and their ``distance`` in code points. If ``longer_targets`` is
    false, targets longer than the probe are skipped, which suffices when every pair occurs in both
    directions.

    Each string belongs to many buckets, so entries reference it by hash. The full string is joined
    back for candidate pairs only.
    """
    record = struct(col(key).alias("key"), col(text).alias("text"), *equal_in)
    text_hash = xxhash64(text, *equal_in)

    def build_entries(df: DataFrame, side: str, length_diffs: range) -> DataFrame:
        return df.select(
            text_hash.alias(side),
            xxhash64(lit(0), *equal_in).alias("bucket"),
            col(text).alias("rest"),
            explode(lit(list(length_diffs))).alias("longer_by"),
        )

    allowed_diffs = range(-max_distance if longer_targets else 0, max_distance + 1)
    entries = union_by_name(
        [
            build_entries(probes, "probe", allowed_diffs),
            build_entries(targets, "target", range(1)),
        ]
    )
    bucketed = _refine_oversized_buckets(entries, max_distance)
    left, right = (
        bucketed.dropna(subset=side).selectExpr(
            "bucket", "nb_tiles", side, f"rest AS {side}_rest"
        )
        for side in ("probe", "target")
    )
    left = left.withColumn("tile", pmod("probe", "nb_tiles") + 1).drop("nb_tiles")
    right = right.withColumn("tile", explode(sequence(lit(1), "nb_tiles")))

    probe, target = col("probe"), col("target")
    # Prefilter on the remainders, which are shorter than the full strings and rule out most pairs.
    is_candidate = (probe != target) & (
        levenshtein("probe_rest", "target_rest", max_distance) >= 0
    )
    # Force a sort-merge join: the planner ignores rows added by explode and would broadcast too much.
    joined = left.join(right.hint("merge"), ["bucket", "tile"])
    pairs = (
        joined.filter(is_candidate)
        .select(probe, target)
        .toDF("probe_hash", "target_hash")
        .distinct()
    )
    for side, df in (("probe", probes), ("target", targets)):
        records = df.select(text_hash.alias(f"{side}_hash"), record.alias(side))
        pairs = pairs.join(records.hint("merge"), f"{side}_hash")

    is_comparable = probe["text"] != target["text"]
    for column in equal_in:
        is_comparable &= probe[column].eqNullSafe(target[column])
    distance = when(
        is_comparable, levenshtein(probe["text"], target["text"], max_distance)
    )
    return (
        pairs.select(probe["key"], target["key"], prevent_filter_pushdown(distance))
        .toDF("probe", "target", "distance")
        .filter(col("distance") > 0)
        .distinct()
    )


def one_edit_keys(df: DataFrame, key: str, text: str) -> DataFrame:
    """Explode each row into one row per wildcard position (``hole``) in its non-empty ``text``.

    A wildcard either replaces a code point (``covers``) or is inserted between two. Two distinct
    strings are one edit apart if and only if they share a ``hole`` with ``covers`` set for at least
    one of them. If it is set for both, they share no other ``hole``. If it is set only for the
    longer string, exactly one shared ``hole`` also has ``first_of_run`` set for that string.

    ``hole`` hashes the prefix and suffix around the wildcard, pairing each code point with its
    offset from that end of the string, so the cost is linear in string length. The alphabet size
    bounds the number of strings per ``hole``.
    """
    position = col("place")
    char = col("point")
    length = col("length")
    window = Window.partitionBy(key).orderBy("place")
    prefix_hash = xxhash64(position, char)
    suffix_hash = xxhash64(position - length, char)
    other_cols = [column for column in df.columns if column != text]
    chars = posexplode(split(text, "")).alias("place", "point")
    if not fits_broadcast(df):
        # Repartition before exploding, or the windows would shuffle one row per code point.
        df = df.repartition(shuffle_partitions(df), key)
    return (
        df.withColumn("length", F.length(text))
        .select(*other_cols, "length", chars)
        .withColumns(
            {
                "from_start": prefix_hash,
                "up_to": bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(window),
                "whole": bit_xor(suffix_hash).over(Window.partitionBy(key)),
                "first_of_run": ~char.eqNullSafe(lag(char).over(window)),
            }
        )
        .selectExpr(
            *other_cols,
            "first_of_run",
            """stack(3,
                true, whole ^ up_to ^ from_start,
                false, whole ^ up_to,
                false, if(place = 0, whole, NULL)) AS (covers, hole)""",
        )
        .dropna(subset="hole")
    )


def _refine_oversized_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized buckets iteratively; return entries with their final bucket and ``nb_tiles``."""
    final_entries = []
    for splits_left in reversed(range(MAX_SPLITS)):
        entries = materialize(_split_buckets(entries, max_distance))
        nb_comparisons = count("probe") * count("target").cast("double")
        can_split = F.max(F.length("rest") - col("longer_by")) > max_distance
        targets = entries.dropna(subset="target")
        # Prefilter on targets: there are fewer, and an oversized bucket has over CROWDED_ABOVE.
        target_counts = targets.groupBy("bucket").count()
        oversized = materialize_as_table(
            approx_semi_join(
                entries, target_counts.filter(col("count") > CROWDED_ABOVE), ["bucket"]
            )
            .groupBy("bucket")
            .agg(
                (nb_comparisons > CROWDED_ABOVE * count("*")).alias("is_crowded"),
                (can_split & lit(splits_left > 0)).alias("again"),
                ceil(nb_comparisons / COMPARISONS_PER_TILE).alias("nb_tiles"),
            )
            .filter("is_crowded")
        )
        with_target = approx_semi_join(entries, targets, ["bucket"])
        final_entries.append(
            lookup(with_target, oversized, ["bucket"]).filter("again IS NOT TRUE")
        )
        if oversized.filter("again").isEmpty():
            break
        entries = _strip_common_affixes(
            semi_join(entries, oversized.filter("again"), ["bucket"])
        )
    return union_by_name(final_entries).fillna({"nb_tiles": 1})


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length, from its min and max strings."""
    min_chars = split(F.min(text), "")
    max_chars = split(F.max(text), "")
    matches = zip_with(min_chars, max_chars, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(matches, False), False) - 1


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances."""
    rest = col("rest")
    min_len = F.min(F.length(rest))
    prefix_len = least(_common_prefix_length(rest), min_len)
    suffix_len = least(_common_prefix_length(reverse(rest)), min_len - prefix_len)
    affix_lengths = materialize_as_table(
        entries.groupBy("bucket").agg(
            prefix_len.alias("head"), suffix_len.alias("tail")
        )
    )
    stripped = substring(
        rest, col("head") + 1, F.length(rest) - col("head") - col("tail")
    )
    return (
        lookup(entries, affix_lengths, ["bucket"])
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Emit an entry per potentially intact segment, moving it from ``rest`` into the bucket key.

    If segment ``i`` is the first with at most ``i`` edits up to its end, then ``i`` edits precede
    it and the others follow it, which bounds its shift in the probe.
    """
    nb_segments = max_distance + 1
    segment_shifts = [
        struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
        for segment in range(nb_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("piece")
    shift = col("shift")
    rest = col("rest")
    target_length = col("length") - col("longer_by")
    start, end = (
        (n * target_length / nb_segments).cast("int") + shift
        for n in (segment, segment + 1)
    )
    is_feasible = (
        (col("probe").isNotNull() | (shift == 0))
        & (F.abs(col("longer_by") - shift) <= max_distance - segment)
        & (least(start, target_length) >= 0)
        & (end <= col("length"))
    )
    segment_text = substring(rest, start + 1, end - start)
    return (
        entries.select("*", F.length(rest).alias("length"))
        .select("*", inline(array(*segment_shifts)))
        .filter(is_feasible)
        .select(
            "probe",
            "target",
            "longer_by",
            xxhash64("bucket", target_length, segment, segment_text).alias("bucket"),
            concat(F.left(rest, start), substr(rest, end + 1)).alias("rest"),
        )
    )
