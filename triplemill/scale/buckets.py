"""Bucketed tables, shuffled once on write so that later joins on the bucket key need no shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from triplemill.session import shuffle_partitions
from triplemill.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class BucketedTable:
    """Bucketed and non-bucketed scans of the same files.

    ``buckets`` reads one bucket per task, so joining another table from the same session on the bucket key needs no
    exchange. ``splits`` splits the files by size instead; use it to read a hot key that dominates its bucket.
    """

    buckets: DataFrame
    splits: DataFrame


@contextmanager
def bucketed(
    frame: DataFrame, key: str, *folders: str, unique: bool = False
) -> Iterator[BucketedTable]:
    """Write a DataFrame to scratch space, bucketed by ``key`` with one bucket per shuffle partition; drop it on exit.

    ``folders`` are the partition columns. Adaptive query execution spreads the write of a skewed bucket across tasks.
    A ``unique`` key has no skew, so rows already partitioned by it are written without a shuffle. Spark stores
    bucketing metadata in its catalog, so the table is listed in the current database while it exists.
    """
    spark = frame.sparkSession
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    scratch_folder = ScratchFolder(spark, "bucketed")
    table_name = f"triplemill_{uuid.uuid4().hex}"
    try:
        repartitioned = (
            frame.repartition(num_buckets, key)
            if unique
            else frame.hint("rebalance", num_buckets, key)
        )
        repartitioned.write.partitionBy(*folders).bucketBy(
            num_buckets, key
        ).saveAsTable(table_name, "parquet", path=scratch_folder.path)
        table = spark.table(table_name)
        yield BucketedTable(
            table, spark.read.schema(table.schema).parquet(scratch_folder.path)
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        scratch_folder.remove()
