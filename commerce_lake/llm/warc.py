"""Read and write web pages as Zstandard-compressed WARC archives.

Each archive starts with a skippable frame containing a dictionary trained on its records. Each
record is compressed as a separate frame, which allows random access by offset while the dictionary
captures content shared across pages. The layout follows "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, sha1, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from commerce_lake.llm.workspace import store
from commerce_lake.operators.skew import salted_lookup

ARCHIVE_BYTES = 32 * 2**20
DICTIONARY_BYTES = 112 * 2**10
MIN_REVISIT_BYTES = 1000

# Skippable frames have 16 magic numbers; the WARC format reserves one for the dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
RECORDS_PER_BATCH = 1000


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to archives in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response and the rest as revisits that reference it. A new archive starts
    once the current one reaches ``archive_bytes`` uncompressed; records are never split. A naive
    ``captured_at`` is treated as UTC.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. A page with a null ID is always a response and is never
    referenced by a revisit. Duplicate rows each produce a record. Extra columns are ignored, and
    empty input produces an empty file.

    Files are committed by Spark's built-in writer, so task retries do not duplicate output.
    """
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(timezone.utc)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank")),
        coalesce(col("html").cast("binary"), lit(b"")),
    ).toDF("page_id", "url", "payload")
    pages = pages.withColumn("identity", unhex(sha2("payload", 256)))
    captures = pages.join(
        _find_revisits(pages, min_revisit_bytes), ["page_id", "identity"], "left"
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, RECORDS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), RECORDS_PER_BATCH)
        )
        records = (
            _format_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive_records in _batch_by_size(records, archive_bytes):
            yield pa.record_batch({"archive": [_compress_archive(archive_records)]})

    archives = captures.mapInArrow(build_archives, "archive binary")
    archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of WARC archives as one ``RECORD_SCHEMA`` row per record.

    Revisit records have an empty payload; see ``payload_index``. A corrupt archive fails the read.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows = []
                for offset, size, record in _decompress_archive(
                    memoryview(content.as_buffer())
                ):
                    location = {"archive": name, "offset": offset, "stored_bytes": size}
                    rows.append(location | _parse_record(record))
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_archives, from_arrow_schema(RECORD_SCHEMA))


def payload_index(records: DataFrame) -> DataFrame:
    """Replace each record's payload with ``payload_bytes`` and ``payload_digest`` (SHA-1).

    Revisits inherit both from the referenced response, whose page ID is returned as ``refers_to``.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    index = store(records.withColumn("payload", payload_metadata), "warc-index")
    responses = (
        index.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max("page_id").alias("refers_to"), F.max("payload").alias("payload"))
    )
    revisits = index.filter("record_type = 'revisit'").drop("payload")
    resolved = salted_lookup(
        revisits, responses, ["refers_to_record"], "left", "record_id"
    )
    combined = index.filter("record_type != 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.select("*", "payload.*").drop("payload")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with duplicate payloads, plus the ID and URL of their canonical ``response``."""
    eligible = pages.filter(
        col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = store(eligible.drop("payload"), "warc-digests")
    duplicates = (
        digests.groupBy("identity")
        .agg(
            F.max(F.struct("page_id", "url")).alias("response"),
            F.min("page_id").alias("lowest"),
        )
        .filter("lowest < response.page_id")
    )
    joined = salted_lookup(digests, duplicates, ["identity"], "inner", "page_id")
    revisits = joined.filter("page_id < response.page_id")
    return revisits.select("page_id", "identity", "response").distinct()


def _record_id(date: str, page_id: int | None, url: str, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest.hex()} {url}').urn}>"


def _format_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    identity: bytes,
    response: dict | None,
) -> bytes:
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, identity),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=URI_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if response:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            date, response["page_id"], response["url"], identity
        )
        fields["WARC-Refers-To-Target-URI"] = quote(
            response["url"], safe=URI_PUNCTUATION
        )
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("a frame does not hold exactly one WARC record")
    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }


def _batch_by_size(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    """Yield batches of records, flushing each once it reaches or exceeds ``target_bytes``."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of about 1% of the total record size.

    Small inputs are repeated because the trainer needs at least 12 samples.
    """
    dict_size = min(max(sum(map(len, records)) // 100, 1024), DICTIONARY_BYTES)
    samples = records * (1 + 12 // len(records))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, f=18, split_point=0.9
    )


def _compress_archive(records: list[bytes]) -> bytes:
    dictionary = _train_dictionary(records)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    # Spark's text writer appends a newline to each row; a trailing skippable frame absorbs it.
    trailer = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGIC, 1)
    dict_header = struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
    return b"".join(
        [dict_header, compressed_dict, *map(compressor.compress, records), trailer]
    )


def _decompress_archive(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed bytes of each record."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, content, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            offset += struct.calcsize(SKIPPABLE_HEADER)
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(content[offset : offset + size])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            record, size = _read_frame(decompressor, content[offset:])
            yield offset, size, record
        offset += size


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, int]:
    """Decompress the first frame in ``data`` and return its content and compressed size."""
    stream = decompressor.decompressobj(write_size=2**14)
    parts = []
    chunk_size = 2**13
    for start in range(0, len(data), chunk_size):
        chunk = data[start : start + chunk_size]
        parts.append(stream.decompress(chunk))
        if stream.eof:
            return b"".join(parts), start + len(chunk) - len(stream.unused_data)
    raise ValueError("the archive ends inside a record")
