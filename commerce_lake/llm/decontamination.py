"""Find documents that contain an exact or approximate match of a benchmark item.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle every match
contains at least one piece unchanged. An Aho-Corasick automaton finds all pieces in one pass over a
text, and only the words around each hit are verified, using Myers' bit-parallel edit distance ("A
fast bit-vector algorithm for approximate string matching", 1999). There are no false negatives
within the edit threshold.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    pmod,
    regexp_replace,
    trim,
    unhex,
    upper,
    xxhash64,
)

from commerce_lake.llm.corpus import deduplicate_by_doc_id, select_texts, total_bytes
from commerce_lake.llm.id_joins import exclude_doc_ids
from commerce_lake.llm.workspace import store
from commerce_lake.operators.keys import union_by_name

ERROR_PERCENT = 20
BLOCK_BYTES = 4 * 2**20

# Scripts that are written without spaces; each of their characters counts as a word.
UNSPACED_SCRIPTS = r"[฀-໿぀-ヿ㐀-鿿]"
MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item": pa.binary(), "distance": pa.int64()}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a ``doc_id, item_id, distance`` row for each benchmark item found in a document.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item matches if
    its edit distance (word insertions, deletions and substitutions) to some passage is at most
    ``error_percent`` of its word count; ``distance`` is the minimum over all passages. Items with
    the same normalised text are deduplicated, keeping the lowest id.

    Items are broadcast in blocks of about ``block_bytes``, with one corpus scan per block, so the
    corpus is never shuffled. Long texts are not truncated. Items and documents that are null or
    have no words match nothing, ``item_id`` may be null, and empty input returns no rows. See
    ``select_texts`` for how null or duplicate document ids and extra columns are handled.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = store(
        benchmark.groupBy(_normalise_text(col("text").cast("string")).alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(col("text") != "")
        .withColumn("item", unhex(md5("text"))),
        "benchmark-items",
    )
    texts = select_texts(docs).withColumn("text", _normalise_text(col("text")))
    n_blocks = max(math.ceil(total_bytes(items) / block_bytes), 1)
    block_id = pmod(xxhash64("item"), lit(n_blocks))
    matches = union_by_name(
        _match_block(texts, items.filter(block_id == i), error_percent)
        for i in range(n_blocks)
    )
    return matches.join(items, "item").select("doc_id", "item_id", "distance")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Return the rows of ``deduplicate_by_doc_id`` that contain no benchmark item, unchanged."""
    matches = find_contamination(docs, benchmark, error_percent)
    return exclude_doc_ids(deduplicate_by_doc_id(docs), matches)


def min_substring_edit_distance(pattern: Sequence[str], words: Iterable[str]) -> int:
    """Return the minimum edit distance between ``pattern`` and any contiguous run of ``words``.

    The current column of the distance matrix is stored as two bit vectors, marking the rows with a
    vertical delta of +1 and of -1. Python's arbitrary-precision integers fit any pattern length.
    """
    match_masks = defaultdict(int)
    for index, word in enumerate(pattern):
        match_masks[word] |= 1 << index
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = diag_zero & horiz_pos << 1 & all_rows_mask
    return min_distance


class PieceIndex:
    """Aho-Corasick index over the pieces of one block of benchmark items.

    Items and searched texts must consist of words separated by single spaces.
    """

    def __init__(self, items: dict[bytes, str], error_percent: int):
        self._words = {item: text.split(" ") for item, text in items.items()}
        self._error_percent = error_percent
        postings_by_piece = defaultdict(list)
        for item, words in self._words.items():
            n_pieces = self._budget(item) + 1
            bounds = [len(words) * i // n_pieces for i in range(n_pieces + 1)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                postings_by_piece[f" {' '.join(words[start:end])} "].append((item, end))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[bytes, int]]:
        """Yield ``(item, distance)`` for each item found in the text."""
        starts_by_item = self._suggested_starts(text) if self._words else {}
        words = text.split(" ") if starts_by_item else []
        for item, starts in starts_by_item.items():
            pattern, max_edits = self._words[item], self._budget(item)
            regions = _merge_candidate_regions(
                starts, before=max_edits, after=len(pattern) + max_edits
            )
            distance = min(
                min_substring_edit_distance(pattern, words[start:end])
                for start, end in regions
            )
            if distance <= max_edits:
                yield item, distance

    def _budget(self, item: bytes) -> int:
        return len(self._words[item]) * self._error_percent // 100

    def _suggested_starts(self, text: str) -> dict[bytes, set[int]]:
        """Return each item's candidate start offsets in words, assuming hits are in exact copies."""
        padded = f" {text} "
        starts_by_item = defaultdict(set)
        prev_end_index = n_words = 0
        for end_index, postings in self._automaton.iter(padded):
            n_words += padded.count(" ", prev_end_index, end_index)
            prev_end_index = end_index
            for item, piece_end in postings:
                starts_by_item[item].add(n_words - piece_end)
        return starts_by_item


def _merge_candidate_regions(
    starts: set[int], before: int, after: int
) -> list[list[int]]:
    """Return the ranges around each start offset, merged so that no word is verified twice."""
    regions = []
    for start in sorted(starts):
        if regions and start - before <= regions[-1][1]:
            regions[-1][1] = start + after
        else:
            regions.append([max(start - before, 0), start + after])
    return regions


def _normalise_text(text: Column) -> Column:
    """Normalise text to uppercase alphanumeric words separated by single spaces."""
    spaced = regexp_replace(upper(text), UNSPACED_SCRIPTS, " $0 ")
    return trim(regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}]+", " "))


def _match_block(texts: DataFrame, items: DataFrame, error_percent: int) -> DataFrame:
    item_texts = {
        bytes(item): text for item, text in items.select("item", "text").collect()
    }
    broadcast_items = texts.sparkSession.sparkContext.broadcast(item_texts)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(broadcast_items.value, error_percent)
        for batch in batches:
            rows = [
                {"doc_id": doc_id, "item": item, "distance": distance}
                for doc_id, text in zip(
                    batch["doc_id"].to_pylist(), batch["text"], strict=True
                )
                for item, distance in index.search(text.as_py())
            ]
            yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)

    matches = texts.mapInArrow(
        search_batches, "doc_id bigint, item binary, distance bigint"
    )
    stored_matches = store(matches, "benchmark-matches")
    broadcast_items.unpersist()
    return stored_matches
