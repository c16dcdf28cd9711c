"""Read and write ZSTD-compressed Parquet tables."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.types import StructType

from triplemill.scale.frames import counted, union_all
from triplemill.scale.ordering import SortOrder, add_row_numbers_from_blocks
from triplemill.session import shuffle_partitions, task_input_limit
from triplemill.sources.versions import resolve_read_path

ROW_GROUP_BYTES = 64 * 1024 * 1024
SORTED_ROW_GROUP_ROWS = 122_880

# Spark pads part file numbers to five digits, so beyond this count the names would not sort in order.
MAX_ORDERED_FILES = 100_000

# Adjacent rows tend to have the same keys, so they are assigned to slices in chunks of this size.
_RUN_ROWS = 256


def write_table(
    frame: DataFrame, path: str, row_group_rows: int | None = None, **metrics: Column
) -> dict[str, Any]:
    """Write a table with 64 MB row groups, and return the ``rows`` count and any additional ``metrics``."""
    observed_df, observation = counted(frame, **metrics)
    writer = observed_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    if row_group_rows is not None:
        writer = writer.option("parquet.block.row.count.limit", row_group_rows)
    writer.parquet(str(path), compression="zstd")
    return observation.get


def write_sorted(
    frame: DataFrame,
    order: SortOrder,
    path: str,
    row_group_rows: int = SORTED_ROW_GROUP_ROWS,
) -> int:
    """Write a table sorted within and across files, so that range filters can prune most row groups."""
    return write_table(sort_for_write(frame, order), path, row_group_rows)["rows"]


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    error_hint: str = "write the table first",
) -> DataFrame:
    """Read a table with an explicit schema. If the table is missing, the error message ends with ``error_hint``."""
    return spark.read.schema(schema).parquet(resolve_read_path(spark, path, error_hint))


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a table and add a ``row_no`` column, ordered by file name and row index."""
    df = read_table(spark, path, schema)
    position_cols = {
        "_block": col("_metadata.file_name"),
        "_index": col("_metadata.row_index"),
    }
    return add_row_numbers_from_blocks(df.withColumns(position_cols), "row_no").select(
        "row_no", *df.columns
    )


def split_large_row_groups(df: DataFrame) -> DataFrame:
    """Distribute each large row group of a DataFrame from :func:`read_table` across multiple tasks.

    Regardless of split size, Spark assigns a whole row group to one task, which holds all of its rows if it groups
    them. Here, several tasks each decode the row group and keep only their own slice, which avoids a shuffle.
    """
    max_task_bytes = task_input_limit(df.sparkSession)
    large_files_df = df.select("_metadata.*").where(
        col("file_size") >= 2 * max_task_bytes
    )
    split_counts_df = large_files_df.groupBy(
        "file_path", "file_size", "file_block_start"
    ).count()
    max_split_bytes = F.max("count") / F.sum("count") * col("file_size")
    file_slices_df = split_counts_df.groupBy("file_path", "file_size").agg(
        floor(max_split_bytes / max_task_bytes).alias("slices")
    )
    num_slices = file_slices_df.agg(F.max("slices")).first()[0] or 1
    if num_slices == 1:
        return df
    slice_id = floor(col("_metadata.row_index") / _RUN_ROWS) % num_slices
    return union_all(df.where(slice_id == i) for i in range(num_slices))


def sort_for_write(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Sort a DataFrame for writing. Equal sort keys may span files, so a hot key does not create an oversized file."""
    repartition_args = [*order, "_source"]
    salted_df = frame.withColumn("_source", spark_partition_id())
    if shuffle_partitions(frame.sparkSession) > MAX_ORDERED_FILES:
        repartition_args = [MAX_ORDERED_FILES, *repartition_args]
    return (
        salted_df.repartitionByRange(*repartition_args)
        .sortWithinPartitions(*order)
        .drop("_source")
    )
