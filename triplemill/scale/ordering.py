"""Global row numbers and running aggregates without moving the table into a single partition.

The table is range-partitioned into blocks. Only one summary row per block is collected to the driver, which
computes each block's offsets and broadcasts them back.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from triplemill.scale.frames import literal_table
from triplemill.sources.scratch import get_scratch_root

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged across blocks."""

    aggregate: Column
    combine_values: Callable[[Any, Any], Any]
    combine_columns: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 when there are no rows."""
    return RunningAggregate(
        F.sum(column), operator.add, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_min(column: Column | str) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(F.min(column), min, least)


def running_max(column: Column | str) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(F.max(column), max, greatest)


def add_row_numbers(
    df: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. The result is sorted by ``order`` both across and within partitions."""
    return add_row_numbers_from_blocks(_sort_into_blocks(df, order), name, start)


def add_row_numbers_from_blocks(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add row numbers from a ``_block`` ID (one per file or partition) and a consecutive ``_index`` within it."""
    summary_df = df.groupBy("_block").agg(
        count("*").alias("rows"), F.min("_index").alias("first")
    )
    blocks = sorted(summary_df.collect())
    block_starts = accumulate((block.rows for block in blocks), initial=start)
    offsets_df = literal_table(
        df.sparkSession,
        [
            (block["_block"], block_start - block.first)
            for block, block_start in zip(blocks, block_starts, strict=False)
        ],
        summary_df.select("_block", col("rows").alias("_shift")).schema,
    )
    numbered_df = df.join(broadcast(offsets_df), "_block").withColumn(
        name, col("_index") + col("_shift")
    )
    return numbered_df.drop("_block", "_index", "_shift")


def add_running_aggregates(
    df: DataFrame,
    order: SortOrder,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add columns that aggregate all rows strictly ``before``, or strictly ``after``, each row."""
    before, after = dict(before or {}), dict(after or {})
    blocks_df = _sort_into_blocks(df, order)
    summary_df = blocks_df.groupBy("_block").agg(
        *(
            agg.aggregate.alias(f"_other_{name}")
            for name, agg in (before | after).items()
        )
    )
    block_totals = sorted(summary_df.collect(), key=operator.itemgetter("_block"))
    offset_columns = [
        [block["_block"] for block in block_totals],
        *(
            _compute_block_offsets(block_totals, name, agg)
            for name, agg in before.items()
        ),
        *(
            _compute_block_offsets(block_totals[::-1], name, agg)[::-1]
            for name, agg in after.items()
        ),
    ]
    offsets_df = literal_table(
        df.sparkSession, zip(*offset_columns, strict=True), summary_df.schema
    )

    columns = []
    for aggregates, direction in ((before, asc), (after, desc)):
        window = Window.partitionBy("_block").orderBy(direction("_index"))
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        columns += [
            agg.combine_columns(
                agg.aggregate.over(preceding_rows), col(f"_other_{name}")
            ).alias(name)
            for name, agg in aggregates.items()
        ]
    return blocks_df.join(broadcast(offsets_df), "_block").select(*df.columns, *columns)


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank`` column."""
    # The unpartitioned window runs after the limit, so it processes at most k rows.
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def _sort_into_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    # Range partition bounds are sampled, so checkpoint the blocks before anything depends on them.
    get_scratch_root(df.sparkSession)
    position_columns = {
        "_block": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    return df.orderBy(*order).withColumns(position_columns).checkpoint()


def _compute_block_offsets(
    block_totals: Sequence, name: str, agg: RunningAggregate
) -> list:
    """Return, for each block, the combined totals of all preceding blocks (an exclusive prefix scan)."""

    def combine(a: Any, b: Any) -> Any:
        return b if a is None else a if b is None else agg.combine_values(a, b)

    return list(
        accumulate(
            [None, *(block[f"_other_{name}"] for block in block_totals)], combine
        )
    )[:-1]
