"""Text statistics used by the quality rules, computed without shuffles or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from commerce_lake.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, matches
from commerce_lake.llm.intervals import let

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?。؟।"
ODD_ENDINGS = SYMBOLS + "=+^~_@!"


def text_statistics(texts: DataFrame) -> DataFrame:
    """Compute the following counts per ``doc_id, text`` row, splitting words on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    - ``n_letters``, ``n_capitals``, ``n_symbols``, ``n_exclamations``, ``n_sentences``: characters
      in each class; ``n_sentences`` counts sentence terminators.
    - ``n_short_words``: words of two or three characters, a proxy for function words.
    - ``n_odd_words``: words that end in a symbol or an exclamation mark.
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    - ``n_repeat_words``: words in eight-word windows that occur more than once in the text.
    """
    text = col("text")
    parsed = struct(
        matches(text, WORD_PATTERN).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        # Stripping a-z and whitespace usually leaves little text to scan for each character class.
        regexp_replace(text, f"[a-z{WHITESPACE_CHARS}]+", "").alias("marks"),
    )

    def compute_stats(words: Column, lines: Column, marks: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return regexp_count(marks, lit(f"[{char_class}]"))

        word_chars = length(concat_ws("", words))
        n_odd_endings = regexp_count(
            text, lit(f"[{ODD_ENDINGS}](?![^{WHITESPACE_CHARS}])")
        )
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": word_chars,
            "n_letters": word_chars - count_chars(r"^\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_symbols": count_chars(SYMBOLS),
            "n_exclamations": count_chars("!"),
            "n_sentences": count_chars(SENTENCE_ENDS),
            "n_short_words": size(
                F.filter(words, lambda word: length(word).isin(2, 3))
            ),
            "n_odd_words": when(
                marks.rlike(f"[{ODD_ENDINGS}]"), n_odd_endings
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    stats = transform(
        array(parsed), lambda x: compute_stats(x["words"], x["lines"], x["marks"])
    )
    return texts.select("doc_id", inline(stats))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    A cheap hash check rules out most texts. Only the remainder are compared word for word.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(
                let(sort_array(windows), _duplicate_window_starts), _count_covered_words
            )
        )
    )


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda total, count: total + count)
