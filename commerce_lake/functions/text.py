"""Normalisation of names, countries, products and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

# Strings that represent missing values in exports; matched exactly, before stripping.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A well-formed email address.
EMAIL_PATTERN = r"\A[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+\z"

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# An uncased, non-space character followed by a cased letter. ASCII letters are ruled out first.
_WORD_SEPARATOR_PATTERN = rf"[\P{{Alpha}}&&[^ {_CASED}]](?=[{_CASED}])"
# Fast path for clean labels (the majority): capitalised Latin words and numbers, single separators.
_CLEAN_TEXT_PATTERN = r"\A(?:(?:[A-ZÀ-Ö][a-zà-ö]*+|\d)\d*+(?:[ '-](?!\z)|\z))++\z"


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing(text), text)


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces ``trim`` ignores."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise letters not preceded by a cased letter, lowercase the rest: ``D'Ylmar K4Mini``.

    ``initcap`` only starts a word after a space, so temporary spaces are inserted at the remaining
    word boundaries and then removed. Original spaces are tagged ``+`` and temporary ones ``-``.
    """
    original_space = lit("+ ")
    temp_space = lit("- ")
    tagged = replace(text, lit(" "), original_space)
    spaced = regexp_replace(tagged, _WORD_SEPARATOR_PATTERN, "$0- ")
    return replace(replace(initcap(spaced), temp_space), original_space, lit(" "))


def clean_label(text: Column) -> Column:
    """Strip and title-case a person, country or product name; return null if missing."""
    cleaned = when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(
        title_case(strip(text))
    )
    # Making the expensive branch non-nullable lets Catalyst skip it when evaluating null checks.
    return when(is_missing(text), None).otherwise(coalesce(cleaned, lit("")))


def clean_email(text: Column) -> Column:
    """Strip and lowercase an email address; return null if missing."""
    return lower(strip(null_if_missing(text)))


def is_valid_email(email: Column) -> Column:
    """Check whether a cleaned email address is well formed; return false for null."""
    return coalesce(email.rlike(EMAIL_PATTERN), lit(False))
