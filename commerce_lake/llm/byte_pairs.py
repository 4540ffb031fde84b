"""Byte-level BPE encoding and decoding, parallelised even within a single long text.

Long texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk starts at
an arbitrary byte, so its first pre-token boundaries may be wrong, but once it shares a boundary
with the previous chunk the two stay in sync. Chunks are stitched at that boundary into segments,
which are encoded in parallel. The token ids are identical to encoding the text in a single pass.
"""

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    lag,
    lead,
    length,
    lit,
    octet_length,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from commerce_lake.llm.blocks import lengths_to_bounds
from commerce_lake.llm.corpus import select_texts
from commerce_lake.sources.literals import literal_table

# GPT-2's pre-tokenisation pattern, which the default vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK_BYTES, OVERLAP_BYTES = 2**15, 256
# Boundaries this close to a chunk's edge are unreliable: chunking may split a character or "'ll".
BOUNDARY_MARGIN_BYTES = 8
MAX_VOCABULARY_BYTES = 64 * 2**20
REMEMBERED_PRE_TOKENS, ROWS_PER_BATCH = 2**17, 256


class Vocabulary(NamedTuple):
    """BPE ranks keyed by token bytes, and a split pattern, which must not use lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` ranks file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    lines = map(bytes.split, filter(None, file.read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each document, with no special-token handling.

    Texts that fit in one chunk are not shuffled. Chunks with no common boundary in their overlap
    (e.g. inside a very long word) are encoded as one segment. Null or empty texts have no token
    ids, and empty input returns no rows. See ``select_texts`` for how null or duplicate ids and
    extra columns are handled.
    """
    if not 0 <= overlap_bytes < chunk_bytes:
        raise ValueError("a chunk must be longer than its overlap")
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    texts = select_texts(docs)
    is_long = octet_length("text") > chunk_bytes

    offset = explode(sequence(lit(0), length("data") - 1, lit(chunk_bytes)))
    chunks = (
        texts.filter(is_long)
        .select("doc_id", col("text").cast("binary").alias("data"))
        .withColumn("offset", offset)
        .withColumn(
            "data", substring("data", col("offset") + 1, chunk_bytes + overlap_bytes)
        )
        .repartition("doc_id", "offset")
    )
    segments = _stitch_chunks(
        _pre_tokenise(chunks, vocabulary.pattern, chunk_bytes, overlap_bytes)
    )
    encoded_long_texts = (
        _encode_pieces(
            segments.repartition("doc_id", "offset"), ranks, vocabulary.pattern
        )
        .groupBy("doc_id")
        .agg(flatten(_collect_by_offset("token_ids")).alias("token_ids"))
    )
    short_texts = texts.filter(~is_long).withColumn("offset", lit(0))
    return (
        _encode_pieces(short_texts, ranks, vocabulary.pattern)
        .drop("offset")
        .unionByName(encoded_long_texts)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of each row's ``token_ids``.

    The result is binary because a slice of a text's token ids may end mid-character. Null or empty
    ``token_ids`` decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    tokens = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = token
    lookup_table = literal_table(
        encoded.sparkSession, [(tokens,)], "tokens array<binary>"
    )
    # Spark's binary/string casts don't validate UTF-8, so tokens can be concatenated as strings.
    tokens_by_rank = lookup_table.select(col("tokens").cast("array<string>")).scalar()
    unknown_id_error = raise_error("a token id is not in the vocabulary")
    decoded_tokens = transform(
        "token_ids", lambda rank: coalesce(get("decoded", rank), unknown_id_error)
    )
    decoded = concat_ws("", decoded_tokens).cast("binary")
    return encoded.withColumn("decoded", tokens_by_rank).withColumn("decoded", decoded)


def _pre_tokenise(
    chunks: DataFrame, pattern: str, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Add a ``boundaries`` column with the pre-token boundaries in each chunk's overlap regions.

    Boundaries after whitespace are excluded: the pattern uses lookahead there, so a segment ending
    in whitespace would be split differently.
    """

    def iter_overlap_boundaries(offset: int, data: bytes) -> Iterator[int]:
        position = 0
        for pre_token in regex.findall(pattern, data.decode(errors="surrogateescape")):
            position += len(pre_token.encode(errors="surrogateescape"))
            if (
                (position <= overlap_bytes or position >= chunk_bytes)
                and BOUNDARY_MARGIN_BYTES
                <= position
                <= len(data) - BOUNDARY_MARGIN_BYTES
                and not pre_token[-1].isspace()
            ):
                yield offset + position

    @arrow_udf("array<int>")
    def find_boundaries(offsets: pa.Array, data: pa.Array) -> pa.Array:
        rows = zip(offsets.to_pylist(), data, strict=True)
        boundaries = [
            list(iter_overlap_boundaries(offset, chunk.as_py()))
            for offset, chunk in rows
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    return chunks.withColumn("boundaries", find_boundaries("offset", "data"))


def _stitch_chunks(chunks: DataFrame) -> DataFrame:
    """Return ``doc_id, offset, text`` segments split at adjacent chunks' first common boundary."""
    doc_window = Window.partitionBy("doc_id").orderBy("offset")
    common_boundary = array_min(
        array_intersect("boundaries", lag("boundaries").over(doc_window))
    )
    start = coalesce("seam", "offset")
    offset = col("offset")
    end = coalesce(lead(start).over(doc_window), offset + length("data"))
    return (
        chunks.withColumn("seam", common_boundary)
        .withColumn(
            "part", substring("data", start - offset + 1, end - start).cast("string")
        )
        .withColumn("piece", coalesce(F.max("seam").over(doc_window), lit(0)))
        .groupBy("doc_id", "piece")
        .agg(array_join(_collect_by_offset("part"), "").alias("text"))
        .withColumnRenamed("piece", "offset")
    )


def _collect_by_offset(column: str) -> Column:
    return sort_array(collect_list(struct("offset", column)))[column]


class _PreTokenCache(dict):
    """Per-task cache of each pre-token's packed token ids, since most pre-tokens recur often."""

    def __init__(self, ranks: dict[bytes, int]):
        encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = encoder.encode_ordinary

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= REMEMBERED_PRE_TOKENS:
            self.clear()
        packed_ids = array("i", self._merge(pre_token)).tobytes()
        if len(pre_token) < 64:
            self[pre_token] = packed_ids
        return packed_ids

    def id_lists(self, texts: Iterable[list[str]]) -> pa.Array:
        packed_ids = [
            b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in texts
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_bounds(list(map(len, packed_ids))) // ids.itemsize, ids
        )


def _encode_pieces(segments: DataFrame, ranks: Broadcast, pattern: str) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        split = regex.compile(pattern).findall
        for batch in batches:
            cache = _PreTokenCache(ranks.value) if cache is None else cache
            for start in range(0, len(batch), ROWS_PER_BATCH):
                sub_batch = batch.slice(start, ROWS_PER_BATCH)
                ids = cache.id_lists(
                    split(x, concurrent=False) for x in sub_batch["text"].to_pylist()
                )
                yield sub_batch.select(["doc_id", "offset"]).append_column(
                    "token_ids", ids
                )

    return segments.mapInArrow(
        encode_batches, "doc_id bigint, offset int, token_ids array<int>"
    )
