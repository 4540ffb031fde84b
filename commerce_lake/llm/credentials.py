"""Detect credentials in text and link the parts of multi-part credentials.

A credential has up to three parts: an identifier (e.g. a username), a secret (e.g. a password) and
an endpoint (e.g. a host). Strong matches are distinctive enough to always be reported. Weak
matches, such as a URL or a random-looking string, are harmless alone and are reported only with a
complementary part nearby in the same paragraph. Implemented entirely with the DataFrame API.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    size,
    split,
    struct,
    transform,
    when,
)

from commerce_lake.llm.corpus import matches, deduplicate_by_doc_id, select_texts
from commerce_lake.llm.id_joins import join_on_doc_id
from commerce_lake.llm.intervals import (
    replace_spans,
    let,
    merge_intervals,
    overlap_join,
    spans_by_document,
)
from commerce_lake.llm.workspace import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class PartKind:
    """A detection rule: leftmost matches of ``pattern``, filtered by the ``must_hold`` regex."""

    name: str
    role: str | None
    pattern: str
    must_hold: str = ""
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ACCOUNT_NAME = "(?i:user(?:_?name)?|login|account|(?:client|app|key)_?id)"
_SCHEME = "[a-z][a-z0-9+]{1,15}+://"
_WORD_START = "(?<![A-Za-z])"

STRONG_KINDS = (
    PartKind(
        "assign",
        SECRET,
        f"{_SECRET_NAME}{_ASSIGNMENT}{_VALUE_CHAR}+",
        f"^{_SECRET_NAME}{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
    ),
    PartKind("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    PartKind("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_KINDS = (
    PartKind(
        "account",
        IDENTIFIER,
        rf"{_WORD_START}{_ACCOUNT_NAME}{_ASSIGNMENT}[A-Za-z0-9_.@-]{{3,}}",
        weak=True,
    ),
    PartKind(
        "random_key",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    PartKind(
        "passphrase",
        SECRET,
        rf"""{_WORD_START}(?i:pass(?:word|wd|phrase)?|pwd|key){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        weak=True,
    ),
    PartKind(
        "endpoint",
        ENDPOINT,
        rf"""{_WORD_START}(?:{_SCHEME}|(?i:host|server|endpoint){_ASSIGNMENT})[^\s"',;<>]+""",
        weak=True,
    ),
)
PART_KINDS = STRONG_KINDS + WEAK_KINDS
PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"


def find_secrets(
    docs: DataFrame,
    kinds: Sequence[PartKind] = PART_KINDS,
    max_distance: int = 300,
    scope_delimiter: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return one row per finding, with ``doc_id, kind, role, weak, linked`` and its offsets.

    ``start`` and ``end`` are code point offsets, and ``byte_start`` and ``byte_end`` byte offsets;
    both ranges are zero-based and end-exclusive. A part is ``linked`` if a non-overlapping
    complementary part is less than ``max_distance`` code points away, with no ``scope_delimiter``
    in between. Secrets pair with identifiers and endpoints, and vice versa. Weak parts are reported
    only if they are linked and not contained in a strong finding.

    Null and empty texts have no findings, and empty input returns no rows. Runtime is linear in
    text length. See ``select_texts`` for how null or duplicate ids and extra columns are handled.
    """
    parts = store(
        _find_candidate_parts(select_texts(docs), kinds, scope_delimiter),
        "credential-parts",
    )
    search_ranges = parts.withColumns(
        {
            "own_start": col("start"),
            "own_end": col("end"),
            "start": col("start") - max_distance,
            "end": col("end") + max_distance,
        }
    )
    other_parts = parts.selectExpr(
        "doc_id", "scope", "start", "end", "role AS other_role", "weak AS other_weak"
    )
    is_complementary = expr(
        f"(role = '{SECRET}') != (other_role = '{SECRET}')"
        " AND (other_end <= own_start OR own_end <= other_start)"
    )
    is_enclosed = expr(
        "NOT other_weak AND other_start <= own_start AND own_end <= other_end"
    )
    # Every part overlaps its own search range, so the inner join drops no parts.
    return (
        overlap_join(
            search_ranges, other_parts, ["doc_id", "scope"], cell=2 * max_distance + 1
        )
        .groupBy(
            "doc_id",
            "kind",
            "role",
            "weak",
            "own_start",
            "own_end",
            "byte_start",
            "byte_end",
        )
        .agg(
            bool_or(is_complementary).alias("linked"),
            bool_or(is_enclosed).alias("enclosed"),
        )
        .filter("NOT weak OR (linked AND NOT enclosed)")
        .withColumnsRenamed({"own_start": "start", "own_end": "end"})
        .drop("enclosed")
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", length_column: str | None = None
) -> DataFrame:
    """Replace each run of overlapping or adjacent findings in ``text`` with ``placeholder``.

    Rows are deduplicated with ``deduplicate_by_doc_id``. If ``length_column`` exists, it is set to
    the new length of each redacted text. Texts without findings (including nulls) and all other
    columns are unchanged.
    """
    findings = find_secrets(docs).selectExpr(
        "doc_id", "byte_start AS start", "byte_end AS end"
    )
    nested_docs = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    doc_spans = spans_by_document(merge_intervals(findings, ["doc_id"]), "start", "end")
    docs_with_spans = join_on_doc_id(nested_docs, doc_spans, "left")
    text, spans = col("row.text"), col("spans")
    redacted = when(
        spans.isNotNull(), replace_spans(text, spans, placeholder).cast("string")
    )
    row = col("row").withField("text", redacted.otherwise(text))
    if length_column in docs.columns:
        length = F.length(redacted).cast(docs.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return docs_with_spans.select(row.alias("row")).select("row.*")


def _find_candidate_parts(
    texts: DataFrame, kinds: Sequence[PartKind], scope_delimiter: str
) -> DataFrame:
    """Return all matches of each kind, with their offsets and scope index.

    Spark has no function that returns the offsets of all regex matches. Matches alternate with the
    gaps between them, so offsets are derived from a running sum of gap and match lengths.
    """
    # Only scan for scopes, weak identifiers and endpoints if a text has a secret or a strong match.
    primary_kinds = [kind for kind in kinds if kind.role == SECRET or not kind.weak]
    secondary_kinds = [
        *(kind for kind in kinds if kind not in primary_kinds),
        PartKind("", None, scope_delimiter),
    ]

    def measure_all_matches(kinds: Sequence[PartKind]) -> Column:
        return concat(*(_measure_matches(col("text"), kind) for kind in kinds))

    def add_secondary_matches(parts: Column) -> Column:
        return when(
            size(parts) > 0, concat(parts, measure_all_matches(secondary_kinds))
        )

    candidates = texts.select(
        "doc_id", inline(let(measure_all_matches(primary_kinds), add_secondary_matches))
    )
    kind_window = Window.partitionBy("doc_id", "kind").orderBy("ordinal")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        candidates.repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(kind_window))
        .withColumn(
            "byte_end", F.sum(col("gap_bytes") + col("bytes")).over(kind_window)
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn("byte_start", col("byte_end") - col("bytes"))
        .withColumn("scope", count_if(col("role").isNull()).over(doc_window))
        .filter("holds AND role IS NOT NULL")
        .select(
            "doc_id",
            "scope",
            "kind",
            "role",
            "weak",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )


def _measure_matches(text: Column, kind: PartKind) -> Column:
    """Return an array of structs with the lengths of each match and its preceding gap."""

    def build_match_struct(match: Column, gap: Column, ordinal: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            lit(kind.role).cast("string").alias("role"),
            lit(kind.weak).alias("weak"),
            match.rlike(kind.must_hold).alias("holds"),
            ordinal.alias("ordinal"),
            F.length(gap).alias("gap"),
            octet_length(gap).alias("gap_bytes"),
            F.length(match).alias("length"),
            octet_length(match).alias("bytes"),
        )

    def measure(regex_matches: Column) -> Column:
        return let(
            when(size(regex_matches) > 0, split(text, kind.pattern)),
            lambda gaps: transform(
                regex_matches, lambda match, i: build_match_struct(match, gaps[i], i)
            ),
        )

    return let(matches(text, kind.pattern), measure)
