"""Detect text files that start with a byte order mark (BOM), which Hadoop's line reader silently strips."""

import sys
from collections.abc import Iterator, Sequence
from math import ceil
from posixpath import splitext
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name, substring

from triplemill.scale.frames import literal_table
from triplemill.sources.task_files import locate, reachable

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Arrow codec for each file extension. The gzip codec also reads zlib streams.
_CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}

# Enough compressed bytes to decode some text, even with bzip2, which only decodes whole blocks.
_HEAD_BYTES = 1024 * 1024
_FILES_PER_TASK = 128

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_files_with_bom(
    spark: SparkSession, path: str, uris: Sequence[str]
) -> set[str]:
    """Return the ``uris`` under ``path`` whose decompressed content starts with a BOM.

    Tasks read only the start of each file, and only matching URIs are collected to the driver. File systems that
    Arrow does not support fall back to Spark's ``binaryFile`` source, which limits files to 2 GB.
    """
    if not uris:
        return set()
    if all(map(reachable, uris)):
        uris_df = literal_table(
            spark, [(uri, None) for uri in uris], "uri string, head binary"
        )
        num_tasks = ceil(len(uris) / _FILES_PER_TASK)
        files_df = (
            uris_df.repartition(num_tasks, "uri")
            if num_tasks > 1
            else uris_df.coalesce(1)
        )
    else:
        binary_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        files_df = binary_df.select(
            input_file_name(), substring("content", 1, _HEAD_BYTES)
        ).toDF("uri", "head")
    return {
        row.uri
        for row in files_df.mapInArrow(_filter_files_with_bom, "uri string").collect()
    }


def _filter_files_with_bom(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["uri"]).filter(
            [_is_marked(**row) for row in batch.to_pylist()]
        )


def _is_marked(uri: str, head: bytes | None) -> bool:
    codec = _CODECS.get(splitext(uri)[1])
    bom = BYTE_ORDER_MARK.encode()
    if head is None:
        fs, path = locate(unquote(uri))
        with fs.open_input_stream(path, compression=None) as file:
            head = file.read(_HEAD_BYTES if codec else len(bom))
    try:
        return (
            pa.input_stream(pa.py_buffer(head), compression=codec).read(len(bom)) == bom
        )
    except OSError:
        # Let the main scan decide whether a corrupt file is an error.
        return False
