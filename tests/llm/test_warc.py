"""Test WARC write/read round trips and byte-level compatibility with other readers."""

import hashlib
import io
import struct
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from commerce_lake.llm.warc import payload_index, read_warc, write_warc
from commerce_lake.sources.literals import literal_table
from tests.llm.support import generate_text

NOON = datetime(2025, 1, 2, 12)
DUPLICATE_TEXT = "é" * 500
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", DUPLICATE_TEXT)
        for page_id in range(40)
    ),
    (39, "https://example.org/39", DUPLICATE_TEXT),
    (3, "https://example.org/3", DUPLICATE_TEXT),
    (None, "https://example.org/", DUPLICATE_TEXT),
    (50, None, None),
    (51, "", ""),
    (52, "https://example.org/é \r\nWARC-Type: revisit", "x" * 999),
    (53, "https://example.org/", "x" * 999),
    (54, "https://example.org/", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (55, "https://example.org/", generate_text(1, 60_000)),
    *(
        (100 + seed, "https://example.org/", f"<p>{generate_text(seed, 200)}</p>")
        for seed in range(2, 60)
    ),
]


def write(spark, rows, output_dir):
    pages = literal_table(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    pages = pages.selectExpr("*", "1 AS payload", "2 AS identity", "3 AS response")
    write_warc(pages, str(output_dir), NOON, archive_bytes=50_000)
    return output_dir


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    return write(spark, PAGES, tmp_path_factory.mktemp("warc") / "archives")


def test_pages_round_trip_with_duplicates_as_revisits_of_max_id(spark, archives):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 39) if page_id in range(39) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    index = payload_index(read_warc(spark, str(archives)))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, index.select(*columns).collect())) == Counter(expected)


def test_records_decompress_independently_with_embedded_dictionary(spark, archives):
    records = read_warc(spark, str(archives)).collect()
    files = list(archives.glob("part-*"))
    assert len(files) > 2
    for file in files:
        content = file.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        byte_ranges = sorted(
            (x.offset, x.stored_bytes) for x in records if x.archive.endswith(file.name)
        )
        frames = [content[offset : offset + length] for offset, length in byte_ranges]
        assert {zstandard.get_frame_parameters(x).dict_id for x in frames} == {
            dictionary.dict_id()
        }
        decompressed = [decompressor.decompress(frame) for frame in frames]
        assert all(record.startswith(b"WARC/1.1\r\n") for record in decompressed)
        stream = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        )
        assert stream.read() == b"".join(decompressed)


def test_reading_truncated_archive_raises(spark, archives, tmp_path):
    # Deliberately truncate the archive mid-record.
    (tmp_path / "cut.warc.zst").write_bytes(
        next(archives.glob("part-*")).read_bytes()[:-30]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_insufficient_dictionary_training_data(spark, rows, tmp_path):
    output_dir = write(spark, rows, tmp_path / "archives")
    assert payload_index(read_warc(spark, str(output_dir))).count() == len(rows)
