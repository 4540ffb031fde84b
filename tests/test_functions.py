"""Test column expressions against Python's string, date and number handling."""

import unicodedata
from datetime import datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from commerce_lake.functions import dates, money, parsing, text
from commerce_lake.sources.literals import literal_table

# Characters with special case-mapping or whitespace behavior.
EDGE_CASE_CHARS = "aZ éÉ'-+4ßǆǅİıªⅷ\u0301 \t\n\x1c\x85\xa0\u200b\u3000яЯユ😀𐐨"


def evaluate(spark, function, values, data_type="string"):
    df = literal_table(spark, zip(values), f"value {data_type}").coalesce(1)
    return [result for (result,) in df.select(function(col("value"))).collect()]


def expected_label(raw):
    return None if raw in text.MISSING_MARKERS else raw.strip().title()


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=8), min_size=100, max_size=200))
def test_labels_are_stripped_and_title_cased(spark, labels):
    assert evaluate(spark, text.clean_label, labels) == list(
        map(expected_label, labels)
    )


def test_title_case_covers_latin_greek_and_cyrillic(spark):
    code_points = [*range(1, 0x180), *range(0x390, 0x500)]
    letters = [
        chr(code) for code in code_points if unicodedata.category(chr(code)) != "Cn"
    ]
    labels = [
        template.format(letter)
        for letter in letters
        for template in ("{}A", "a{}A", "Ab{}", "Ab {}")
    ]
    assert evaluate(spark, text.clean_label, labels) == list(
        map(expected_label, labels)
    )


def test_long_labels_are_cleaned_without_truncation(spark):
    labels = ["Ab " * 50_000 + "Z", " d'y" * 50_000]
    assert evaluate(spark, text.clean_label, labels) == list(
        map(expected_label, labels)
    )


def test_missing_markers_are_matched_before_stripping(spark):
    labels = [*text.MISSING_MARKERS, None, " N/A", "none", "  "]
    assert evaluate(spark, text.clean_label, labels) == [None] * 20 + [
        "N/A",
        "None",
        "",
    ]


def test_email_validity(spark):
    # Synthetic email addresses.
    cases = {
        " Ann.O+x@Mail-1.Example ": True,
        "a@b": False,
        "a b@c.example": False,
        "é@c.example": False,
        "a@b.example\nx": False,
        "NULL": False,
        None: False,
    }
    actual = evaluate(
        spark, lambda raw: text.is_valid_email(text.clean_email(raw)), cases
    )
    assert actual == list(cases.values())


def test_parse_amount(spark):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        "+1e2": 100.0,
        " 7.125 ": 7.125,
        "99999999999999": 1e14 - 1,
    }
    invalid = [*"0 -0.0 -1 1e14 1e999 NaN inf 12d 0x1F 1,5 .".split(), "\t5", None]
    parsed = evaluate(spark, parsing.parse_amount, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer(spark):
    cases = {
        "007": 7,
        "+7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 7": None,
        "7.0": None,
    }
    assert evaluate(spark, parsing.parse_integer, cases) == list(cases.values())


def test_parse_timestamp_is_strict_and_preserves_times_in_dst_gap(spark):
    cases = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "1678-01-01 00:00:00": datetime(1678, 1, 1),
        "2262-01-01 00:00:00": None,
        "2023-02-29 10:00:00": None,
        "2024-05-05 24:00:00": None,
        "2024-05-05 10:00:00 ": None,
        "2024-05-05": None,
    }
    assert evaluate(spark, parsing.parse_timestamp, cases) == list(cases.values())


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1678, 1, 1),
    ]

    def extract_date_parts(ts):
        month = dates.month_number(ts)
        weekday = F.weekday(ts)
        return struct(
            dates.epoch_seconds(ts),
            dates.month_label(month),
            dates.weekday_name(weekday),
        )

    assert evaluate(spark, extract_date_parts, timestamps, "timestamp_ntz") == [
        ((ts - datetime(1970, 1, 1)).total_seconds(), f"{ts:%Y-%m}", f"{ts:%A}")
        for ts in timestamps
    ]


def test_rounding_matches_numpy_on_every_half_cent(spark):
    values = np.arange(-2_000, 20_000) / 1_000
    rounded = np.array(evaluate(spark, money.round_cents, values.tolist(), "double"))
    assert (rounded == values.round(2)).all()
    assert not np.signbit(rounded[rounded == 0]).any()


def test_sums_are_exact_regardless_of_partitioning(spark):
    amounts = [0.1] * 1_000 + [9e13, 0.000001] * 3
    df = literal_table(spark, zip(amounts), "amount double")
    for nb_partitions in (1, 7):
        (total,) = df.repartition(nb_partitions).agg(money.exact_sum("amount")).first()
        assert total == Decimal("270000000000100.000003")
