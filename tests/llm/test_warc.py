"""Tests for WARC archives stored as seekable Zstandard bundles. All pages are synthetic."""

import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.support import bag, get_physical_plan, rows
from triplemill.llm import jobs
from triplemill.llm.seekable_zstd import FrameReader, FrameWriter
from triplemill.llm.warc import (
    ArchiveLayout,
    fetch_pages,
    read_archive,
    read_index,
    build_warc_records,
    with_response,
    write_archive,
)
from triplemill.scale.frames import literal_table

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(frame_bytes=6000, bundle_bytes=8000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["é" * 500] * 3,
    *["x" * 999] * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    *(prose(seed % 30) for seed in range(60)),
]
ROWS = [
    (number - 5, f"https://site.example/{number}", text)
    for number, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive é+%20")
    records_df = build_warc_records(
        literal_table(spark, ROWS, PAGES_SCHEMA),
        captured=datetime(2024, 3, 1, tzinfo=UTC),
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(records_df)
    assert write_archive(records_df, str(archive_dir), SMALL_LAYOUT) == len(ROWS)
    return archive_dir


def parse_records(data: bytes) -> list[tuple[dict, bytes]]:
    """Parse WARC bytes into (headers, payload) pairs using Content-Length, as a standard reader would."""
    records = []
    while data:
        header_block, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        records.append((headers, data[:length].partition(b"\r\n\r\n")[2]))
        data = data[length + 4 :]
    return records


def test_standard_zstd_decoder_reads_bundles_as_valid_warc(archive):
    records = {}
    for bundle in (bundles := list(archive.glob("bundles/*.warc.zst"))):
        stream = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        records |= {
            headers["WARC-Record-ID"]: (headers, payload)
            for headers, payload in parse_records(stream.read())
        }
    pages = [
        (
            int(headers["WARC-Page-ID"]),
            headers["WARC-Target-URI"],
            records[headers.get("WARC-Refers-To", record_id)][1].decode(),
        )
        for record_id, (headers, _) in records.items()
    ]
    assert (
        sorted(pages) == [(page_id, url, html or "") for page_id, url, html in ROWS]
        and len(bundles) > 2
    )
    assert {headers["WARC-Date"] for headers, _ in records.values()} == {
        "2024-03-01T00:00:00Z"
    }
    assert [
        payload
        for headers, payload in records.values()
        if headers["WARC-Type"] == "revisit"
    ] == [b""] * 32


def test_seek_table_and_index_locate_every_record(spark, archive):
    index = rows(read_index(spark, str(archive)))
    for record_id, bundle, frame, offset, length in index:
        data = (archive / "bundles" / bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 12 * num_frames :]
        frame_sizes = [
            compressed_size
            for compressed_size, _, _ in struct.iter_unpack("<III", seek_table[8:-9])
        ]
        assert magic == 0x8F92EAB1 and struct.unpack("<II", seek_table[:8]) == (
            0x184D2A5E,
            len(seek_table) - 8,
        )
        content = zstandard.decompress(
            data[sum(frame_sizes[:frame]) :][: frame_sizes[frame]]
        )
        ((headers, _),) = parse_records(content[offset : offset + length])
        assert headers["WARC-Record-ID"] == record_id and len(content) <= max(
            length, SMALL_LAYOUT.frame_bytes
        )
    assert any(frame and offset for _, _, frame, offset, _ in index)


def test_payloads_round_trip_and_orphaned_bundles_are_ignored(spark, archive):
    (archive / "bundles" / "of-a-lost-executor").write_bytes(b"cut off")
    restored_df = with_response(read_archive(spark, str(archive)), "payload")
    actual = rows(
        restored_df.selectExpr("bigint(key)", "url", "string(response.payload)")
    )
    assert sorted(actual) == [(page_id, url, html or "") for page_id, url, html in ROWS]


def test_fetch_pages_resolves_revisit_payloads_from_unrequested_responses(
    huge, archive
):
    records = rows(
        read_archive(huge, str(archive)).selectExpr(
            "record_id", "bigint(key)", "record_type"
        )
    )
    requested_keys = {
        record_id: key
        for record_id, key, record_type in records
        if record_type == "revisit" or key < 0
    }
    requested_df = literal_table(
        huge,
        zip([*requested_keys, *requested_keys, None, "unknown"]),
        "record_id string",
    )
    fetched_df = fetch_pages(
        huge,
        str(archive),
        requested_df.selectExpr("*", "1 AS payload", "2 AS refers_to"),
    )
    expected = [
        (page_id, html or "")
        for page_id, _, html in ROWS
        if page_id in requested_keys.values()
    ]
    assert (
        sorted(rows(fetched_df.selectExpr("bigint(key)", "string(payload)")))
        == expected
        and len(expected) > 32
    )
    assert not rows(
        fetch_pages(huge, str(archive), requested_df.where("record_id = 'unknown'"))
    )


def test_reads_only_frames_containing_requested_records(spark, tmp_path):
    write_archive(
        build_warc_records(literal_table(spark, ROWS[-30:], PAGES_SCHEMA).coalesce(1)),
        str(tmp_path),
        ArchiveLayout(6000),
    )
    (bundle,) = tmp_path.glob("bundles/*")
    # Deliberately corrupt the first frame.
    bundle.write_bytes(
        bundle.read_bytes()[:100] + bytes(20) + bundle.read_bytes()[120:]
    )
    requested_df = (
        read_index(spark, str(tmp_path)).where("frame = 3").select("record_id")
    )
    assert (
        bag(
            read_archive(spark, str(tmp_path), requested_df.union(requested_df)).select(
                "record_id"
            )
        )
        == bag(requested_df)
        != {}
    )
    with pytest.raises(PySparkException, match="frame 0 is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_rejects_file_without_valid_seek_table():
    sink = pa.BufferOutputStream()
    records = [random.Random(size).randbytes(size) for size in (5, 5, 40, 1)]
    writer = FrameWriter(sink, frame_bytes=10, level=1)
    assert [writer.append(record) for record in records] == [
        (0, 0),
        (0, 5),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    data = sink.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(data)).frame(1) == records[2]
    for truncated in (b"", data[:-1], data[-9:]):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))


def test_handles_nulls_ties_duplicates_and_column_name_collisions(huge, tmp_path):
    html_a, html_b = "a" * 1000, "b" * 1000
    edge_cases = [
        (None, None, None),
        (None, "u\r\nWARC-Type: x", html_a),
        *[(7, "u", html_a)] * 2,
    ]
    edge_cases += [(8, "v", html_b), (8, "w", html_b)]
    pages_df = literal_table(huge, edge_cases, PAGES_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS payload", "3 AS record_id"
    )
    write_archive(build_warc_records(pages_df), str(tmp_path))
    restored_df = with_response(read_archive(huge, str(tmp_path)), "key")
    assert bag(restored_df.select("key", "record_type", "response.key")) == {
        (None, "response", None): 1,
        (None, "revisit", "7"): 1,
        ("7", "response", "7"): 2,
        ("8", "response", "8"): 1,
        ("8", "revisit", "8"): 1,
    }
    assert {row.url for row in restored_df.collect()} == {
        None,
        "u%0D%0AWARC-Type: x",
        "u",
        "v",
        "w",
    }


@pytest.mark.parametrize(
    "pages",
    [[], ROWS + [(100 + n, "u", "hot" * 400) for n in range(60)]],
    ids=["empty", "hot"],
)
def test_archive_report_matches_reference_implementation(huge, tmp_path, pages):
    literal_table(huge, pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert sorted(
        rows(jobs.archive_pages(huge, str(tmp_path)))
    ) == plain.expected_archive_report(pages)
