"""Read and write dumps: UTF-8 text files, usually gzipped, in which line order is significant."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from posixpath import basename, commonprefix
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    floor,
    input_file_name,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    shiftright,
    spark_partition_id,
    substring,
    when,
)

from triplemill.scale.frames import counted, literal_table, union_all
from triplemill.scale.ordering import SortOrder, add_row_numbers_from_blocks
from triplemill.scale.pinning import pin
from triplemill.session import clone_session
from triplemill.sources.byte_order_marks import BYTE_ORDER_MARK, find_files_with_bom
from triplemill.sources.tables import sort_for_write
from triplemill.sources.versions import resolve_read_path

# A position packs the file and split indexes into the high bits and a line counter into the low bits. For splittable
# files, the counter is as wide as Spark's own. Gzip is not splittable, so it uses all bits left by the file index.
_POSITION_BITS = 63
_COUNTER_BITS = 33

# A very high file open cost stops Spark from packing multiple splits into one task.
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Gzip is not splittable, so copies are written as files of bounded length for downstream parallelism. Within these
# bounds, the length is chosen to give each core a few files, assuming about 12 compressed bytes per line.
_MIN_LINES_PER_FILE = 100_000
_MAX_LINES_PER_FILE = 8_000_000
_SMALL_INPUT_BYTES_PER_LINE = 32

# A gzip file this many times the per-core input size causes a straggler, so it is processed by multiple tasks.
# Each task must decompress the whole file, and beyond this many readers, decompression dominates their run time.
_OVERSIZED_FACTOR = 4
_MAX_READERS = 8

# Concurrent writers let a task keep one file open per chunk and stream its lines. Otherwise it would sort them first.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2**31 - 1)
}

_MISSING_INPUT_HINT = "check the path of the dump"
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_dump(
    spark: SparkSession, path: str, error_hint: str = _MISSING_INPUT_HINT
) -> DataFrame:
    """Read a file, directory or glob as ``(pos, line)``, with files ordered by path.

    LF is the only line separator, and invalid UTF-8 is replaced with U+FFFD. ``pos`` is increasing but not
    consecutive. Its ordering is stable across actions, but its values depend on how Spark partitions the files, so
    save the lines or use :func:`read_numbered_lines` before comparing positions across actions.
    """
    return read_shards(spark, path, error_hint).drop("shard")


def read_shards(
    spark: SparkSession, path: str, error_hint: str = _MISSING_INPUT_HINT
) -> DataFrame:
    """Like :func:`read_dump`, but return ``(pos, shard, line)``, where ``shard`` is the source file name."""
    return _read_raw_lines(
        spark, resolve_read_path(spark, path, error_hint)
    ).withColumn("line", make_valid_utf8("line"))


def read_numbered_lines(
    spark: SparkSession, path: str, line_number_col: str = "line_no"
) -> DataFrame:
    """Read a dump with consecutive line numbers starting at 1, without shuffling the lines."""
    lines = pin(read_dump(spark, path)).frame
    blocks = lines.select(
        shiftright("pos", _COUNTER_BITS).alias("_block"),
        col("pos").alias("_index"),
        "line",
    )
    return add_row_numbers_from_blocks(blocks, line_number_col).select(
        line_number_col, "line"
    )


def read_dump_head(spark: SparkSession, path: str, num_lines: int) -> DataFrame:
    """Read at least the first ``num_lines`` lines with stable positions, to preview a large dump."""
    lines = read_dump(spark, path)
    first_file = min(lines.inputFiles(), default="")
    if first_file.endswith(".gz") and num_lines <= _MAX_LINES_PER_FILE:
        # A single task reads a gzip file sequentially and stops at the limit.
        head = pin(read_dump(spark, unquote(first_file)).limit(num_lines))
        if head.rows == num_lines:
            return head.frame
    return pin(lines).frame


def write_dump(
    lines: DataFrame, path: str, order: SortOrder | None = ("pos",), gzip: bool = True
) -> int:
    """Write the ``line`` column as text files sorted by ``order`` within and across files; return the line count.

    Sorting evaluates ``lines`` twice, so pin expensive inputs. Pass ``order=None`` if the input is already sorted.
    """
    sorted_df = lines if order is None else sort_for_write(lines, order)
    observed_df, observation = counted(sorted_df.select("line"))
    observed_df.write.options(**(_FAST_GZIP_OPTIONS if gzip else {})).text(
        str(path), lineSep="\n"
    )
    return observation.get["rows"]


def copy_dump(
    spark: SparkSession,
    source: str,
    target: str,
    filter_fn: Callable[[DataFrame], DataFrame],
    lines_per_file: int | None = None,
) -> int:
    """Copy the lines that pass ``filter_fn`` to gzip text files, byte for byte, and return the line count.

    Each chunk of consecutive lines is written to its own subdirectory. The paths sort in dump order, so no shuffle or
    sort is needed. If a gzip file is oversized, its chunks are assigned round-robin to several tasks. Each task
    decompresses the whole file, which is cheap, but filters and compresses only its own chunks.
    """
    source = resolve_read_path(spark, source, _MISSING_INPUT_HINT)
    total_bytes, max_gzip_bytes = _sizes(spark, source)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    chunk_size = lines_per_file or max(
        _MIN_LINES_PER_FILE,
        min(_MAX_LINES_PER_FILE, bytes_per_core // _SMALL_INPUT_BYTES_PER_LINE),
    )
    # The offset gives all chunk IDs the same number of digits, so their directories sort lexicographically.
    chunk_id = call_function("div", "pos", lit(max(chunk_size, 2))) + 10**18

    lines = _read_raw_lines(clone_session(spark, _CONCURRENT_WRITER_SETTINGS), source)
    skew_factor = max_gzip_bytes // max(bytes_per_core, 1)
    num_readers = (
        min(skew_factor, _MAX_READERS) if skew_factor >= _OVERSIZED_FACTOR else 1
    )
    filtered_df, observation = counted(
        union_all(
            filter_fn(lines.where(chunk_id % num_readers == i))
            for i in range(num_readers)
        )
    )
    filtered_df.select(chunk_id.alias("run"), "line").write.partitionBy("run").options(
        **_FAST_GZIP_OPTIONS
    ).text(str(target), lineSep="\n")
    return observation.get["rows"]


def _sizes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size of a dump and the size of its largest gzip file, in bytes, without opening any file."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    total_bytes, max_gzip_bytes = files.agg(
        F.sum("length"), F.max(when(col("path").endswith(".gz"), col("length")))
    ).first()
    return total_bytes or 0, max_gzip_bytes or 0


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(pos, shard, line)`` in a single scan, preserving the exact bytes of each line.

    Hadoop's line reader strips a leading byte order mark (BOM), so it is restored here. In the rare case that a dump
    has one, it is read with one task per split, so that the first line of each file has counter value 0.
    """
    text_df = _read_text(spark, path)
    uris = text_df.inputFiles()
    files = sorted(uri.encode() for uri in uris) or [b""]
    file_bits = _POSITION_BITS - (len(files) - 1).bit_length()
    if not (bom_files := find_files_with_bom(spark, path, uris)):
        return _with_positions(text_df, files, file_bits)

    lines = _with_positions(
        _read_text(clone_session(spark, _ONE_SPLIT_PER_TASK), path), files, file_bits
    )
    bom_positions = ", ".join(
        f"{file_index << file_bits}L"
        for file_index, file in enumerate(files)
        if file.decode() in bom_files
    )
    line = when(
        expr(f"pos IN ({bom_positions})"), concat(lit(BYTE_ORDER_MARK), "line")
    ).otherwise(col("line"))
    # Cast to binary so that invalid UTF-8 is preserved when moving between sessions.
    restored_df = _rebind_to_session(
        lines.withColumn("line", line.cast("binary")), spark
    )
    return restored_df.withColumn("line", col("line").cast("string"))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session, keeping the partitions planned by its own. Rows never leave the JVM."""
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _with_positions(
    text_df: DataFrame, files: Sequence[bytes], file_bits: int
) -> DataFrame:
    """Add ``pos`` and ``shard`` without copying or hashing the full path per line, which would slow the scan.

    Any access to ``_metadata`` copies the path, so it is used only if some files are splittable.
    """
    if all(file.endswith(b".gz") for file in files):
        pos = _line_counter(file_bits)
    else:
        split_index = _split_index_in_file(2 ** (file_bits - _COUNTER_BITS))
        pos = shiftleft(split_index, _COUNTER_BITS) + _line_counter(_COUNTER_BITS)
    if len(files) == 1:
        return text_df.select(pos, lit(basename(files[0]).decode()), "value").toDF(
            "pos", "shard", "line"
        )

    key_slice = _distinguishing_slice(files)
    join_key = substring(
        input_file_name().cast("binary"),
        key_slice.start + 1,
        key_slice.stop - key_slice.start,
    )
    lines = text_df.select(pos, join_key, "value").toDF("pos", "file", "line")

    # One row per file, which is smaller than the file index Spark already holds in memory to plan the scan.
    file_lookup_df = literal_table(
        text_df.sparkSession,
        [
            (file[key_slice], basename(file).decode(), file_index << file_bits)
            for file_index, file in enumerate(files)
        ],
        "file binary, shard string, start long",
    )
    file_offset = coalesce(
        "start", raise_error("a file of the dump is not in its listing")
    )
    return lines.join(broadcast(file_lookup_df), "file", "left").select(
        (file_offset + col("pos")).alias("pos"), "shard", "line"
    )


def _line_counter(num_bits: int) -> Column:
    """Return the zero-based line index within the task. Evaluation fails if it overflows ``num_bits``."""
    # Each reference to the ID expression is a separate counter, and both advance on every line.
    line_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), _COUNTER_BITS
    )
    overflow_error = raise_error(
        "too many lines in one task to keep their order: split the largest file"
    )
    return when(line_index <= 2**num_bits - 1, line_index).otherwise(overflow_error)


def _distinguishing_slice(paths: Sequence[bytes]) -> slice:
    """Return the byte range that covers the first differing byte of every adjacent pair of sorted paths."""
    prefix_lengths = [len(commonprefix(pair)) for pair in pairwise(paths)]
    return slice(min(prefix_lengths), max(prefix_lengths) + 1)


def _split_index_in_file(splits_per_file: int) -> Column:
    """Return an index below ``splits_per_file`` that increases with the split's offset in its file."""
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    file_size = col("_metadata.file_size")
    stride = floor(file_size / splits_per_file) + 1
    too_many_splits_error = raise_error(
        "too many splits to keep line order: raise spark.sql.files.maxPartitionBytes"
    )
    return when(
        (length >= stride) | (start + length == file_size), floor(start / stride)
    ).otherwise(too_many_splits_error)
