"""Archive pages as WARC 1.1 records in seekable Zstandard bundles, and read all or some of them back.

An archive is a folder containing ``bundles`` and a Parquet ``index``, which maps each record id to a bundle, a frame
and an offset in that frame. Spark serializes and parses the records; Python only packs them into frames and extracts them.

Each task attempt writes bundles with unique names, and Spark commits the index rows of only one attempt. Bundles left
by a lost executor are therefore never indexed, and retries do not produce duplicate records for readers.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    str_to_map,
    struct,
    to_json,
    unhex,
    url_decode,
    url_encode,
    when,
)

from triplemill.llm.batches import rows_to_batches, batches_to_rows
from triplemill.llm.seekable_zstd import FrameReader, FrameWriter
from triplemill.scale.frames import with_column_evaluated_once
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import pin
from triplemill.session import shuffle_partitions
from triplemill.sources import filesystem
from triplemill.sources.tables import read_table, write_table
from triplemill.sources.task_files import locate

_INDEX_SCHEMA = "record_id string, bundle string, frame int, offset int, length int"
_NEIGHBOURING_FRAMES = 8

# WARC format constants.
_VERSION, _LINE_END = "WARC/1.1", "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits: a frame holds up to ``frame_bytes`` of records, and a bundle rolls over at ``bundle_bytes``."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3


def build_warc_records(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Return ``(record_id, record)`` for every row, dated ``captured`` (default: now). Other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest key becomes the response and
    the others become revisit records without a payload. Null keys sort first, and ties are broken by record id.
    Rows with identical key, url and payload each produce a record, with the same id and type. A null payload is treated
    as empty, line breaks in a url are percent-encoded, and empty input produces no records.
    """
    payload_bytes = coalesce(col(payload).cast("binary"), lit(b""))
    rows = pages.select(col(key), col(url).cast("string"), payload_bytes).toDF(
        "key", "url", "payload"
    )
    # Compare payloads by SHA-256, since pages can be crafted to cause SHA-1 collisions.
    rows = rows.withColumn("fingerprint", unhex(sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )
    by_fingerprint = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "fingerprint"
    )
    response_id = F.max(struct("key", "record_id"))["record_id"].alias("response_id")
    responses = pin(
        by_fingerprint.agg(response_id, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    refers_to = nullif("response_id", "record_id")
    joined = balanced_join(rows, responses, "fingerprint", "left").withColumn(
        "refers_to", refers_to
    )
    return joined.select(
        "record_id", _serialize_record(captured or datetime.now(UTC)).alias("record")
    )


def write_archive(
    records: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> int:
    """Write ``(record_id, record)`` as a new archive without a shuffle, and return the number of records."""
    spark = records.sparkSession
    bundles_path = filesystem.qualify_path(spark, filesystem.join(path, "bundles"))
    filesystem.make_folder(spark, bundles_path)
    index = records.select("record_id", "record").mapInArrow(
        partial(_write_bundles, bundles_path, layout), _INDEX_SCHEMA
    )
    return write_table(index, filesystem.join(path, "index"))["rows"]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(record_id, bundle, frame, offset, length)`` index. Only indexed bundles belong to the archive."""
    return read_table(
        spark, filesystem.join(path, "index"), _INDEX_SCHEMA, "write the archive first"
    )


def read_archive(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(record_id, record_type, key, url, captured, payload_digest, refers_to, payload)`` for each record.

    If ``record_ids`` (a DataFrame with a ``record_id`` column) is given, only the frames of those records are read.
    Large bundles are split across tasks. A corrupt bundle fails the job.
    """
    index = read_index(spark, path)
    if record_ids is not None:
        index = balanced_join(
            index,
            pin(record_ids.select("record_id").distinct()),
            "record_id",
            "left_semi",
        )
    partitioned_index = index.repartition(
        shuffle_partitions(spark), "bundle", floor(col("frame") / _NEIGHBOURING_FRAMES)
    )
    read_partition = partial(
        _read_records, filesystem.qualify_path(spark, filesystem.join(path, "bundles"))
    )
    raw_records = partitioned_index.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, "head binary, payload binary"
    )

    fields = col("fields")
    header_map = str_to_map(col("head").cast("string"), lit(_LINE_END), lit(": "))
    return with_column_evaluated_once(raw_records, "fields", header_map).select(
        fields["WARC-Record-ID"].alias("record_id"),
        fields["WARC-Type"].alias("record_type"),
        url_decode(fields["WARC-Page-ID"]).alias("key"),
        nullif(fields["WARC-Target-URI"], lit(_PLACEHOLDER_URL)).alias("url"),
        fields["WARC-Date"].cast("timestamp").alias("captured"),
        fields["WARC-Payload-Digest"].alias("payload_digest"),
        fields["WARC-Refers-To"].alias("refers_to"),
        "payload",
    )


def fetch_pages(spark: SparkSession, path: str, record_ids: DataFrame) -> DataFrame:
    """Read ``record_ids`` like :func:`read_archive`, but resolve each revisit to the payload of its response.

    Only the frames of those records and responses are read. Unknown and null ids are ignored, and repeated ids are
    deduplicated. The payload is null if a revisit's response is missing from the archive.
    """
    records = pin(read_archive(spark, path, record_ids)).frame
    revisits = records.where(isnotnull("refers_to")).drop("payload")
    responses = read_archive(spark, path, revisits.selectExpr("refers_to AS record_id"))
    payloads = responses.groupBy(col("record_id").alias("refers_to")).agg(
        any_value("payload").alias("payload")
    )
    return records.where(isnull("refers_to")).unionByName(
        balanced_join(revisits, payloads, "refers_to", "left")
    )


def with_response(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``response``, a struct of ``columns`` from the record itself or, for a revisit, the record it refers to.

    Only revisits are joined. ``records`` is scanned several times, so materialize it first with just the needed columns.
    """
    response = struct(*columns)
    is_revisit = isnotnull("refers_to")
    responses = records.where(~is_revisit).withColumn("response", response)
    response_lookup = responses.groupBy(col("record_id").alias("refers_to")).agg(
        any_value("response").alias("response")
    )
    return responses.unionByName(
        balanced_join(
            records.drop("response").where(is_revisit),
            response_lookup,
            "refers_to",
            "left",
        )
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the row, so it is stable across both passes over the pages and across retries."""
    digest = sha2(to_json(struct("key", "url", "fingerprint")), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_record(captured: datetime) -> Column:
    is_revisit = isnotnull("refers_to")
    http_header = format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(escaped_url, lit(_PLACEHOLDER_URL)),
        "WARC-Page-ID": url_encode(col("key").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Truncated": when(is_revisit, "length"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(payload)).cast("string"),
    }
    # Fields with a null value are omitted, since concat_ws skips nulls.
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    headers = concat(
        concat_ws(_LINE_END, lit(_VERSION), *header_lines),
        lit(2 * _LINE_END),
        http_header,
    )
    return concat(headers.cast("binary"), payload, lit(2 * _LINE_END.encode()))


def _write_bundles(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_and_index_records() -> Iterator[tuple]:
        (fs, path), records = locate(folder), batches_to_rows(batches)
        for first_record in records:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as file:
                writer = FrameWriter(file, layout.frame_bytes, layout.level)
                for record_id, record in chain([first_record], records):
                    yield record_id, bundle_name, *writer.append(record), len(record)
                    if file.tell() >= layout.bundle_bytes:
                        break
                writer.finish()

    string_type, int_type = pa.string(), pa.int32()
    return rows_to_batches(
        write_and_index_records(),
        record_id=string_type,
        bundle=string_type,
        frame=int_type,
        offset=int_type,
        length=int_type,
    )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_records() -> Iterator[tuple]:
        fs, path = locate(folder)
        for bundle, bundle_rows in groupby(batches_to_rows(batches), itemgetter(1)):
            with fs.open_input_file(f"{path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, frame_rows in groupby(bundle_rows, itemgetter(2)):
                    content = reader.frame(frame_index)
                    for record_id, _, _, offset, length in frame_rows:
                        yield _split_header_and_payload(
                            record_id, content[offset : offset + length]
                        )

    return rows_to_batches(extract_records(), head=pa.binary(), payload=pa.binary())


def _split_header_and_payload(record_id: str, record: bytes) -> tuple[bytes, bytes]:
    blank_line = 2 * _LINE_END.encode()
    header, _, block = record.removesuffix(blank_line).partition(blank_line)
    if record_id.encode() not in header or not header.endswith(
        b"Content-Length: %d" % len(block)
    ):
        raise ValueError(f"the index does not point at the whole of record {record_id}")
    return header, block.partition(blank_line)[2]
