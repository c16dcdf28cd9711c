"""Detect hot keys that would overload a task.

A key is hot if it alone would fill a quarter of an average shuffle partition. There are therefore at most four
hot keys per partition, so a hot key table can always be broadcast. Each table stores the key as a single struct
column, ``_key``, so that null keys are handled like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from triplemill.scale.pinning import pin
from triplemill.session import min_hot_key_rows, shuffle_partitions

_SHARES_PER_PARTITION = 4

# Expected number of sampled rows for a key at the minimum hot size. Sampling affects partitioning, not the result.
_SAMPLED_ROWS_PER_HOT_KEY = 50


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key with its salt count (``_ways``), or None if there are no hot keys."""
    return _find_hot_keys_in_sample(df.sample(_sample_fraction(df), seed=0), keys)


def find_hot_values(df: DataFrame, *columns: str) -> dict[str, list]:
    """Return the non-null hot values of each column, from a single sample. The columns must have the same type."""
    sample_df = df.sample(_sample_fraction(df), seed=0)
    values_df = sample_df.select(
        posexplode(array(*columns)).alias("place", "value")
    ).dropna()
    hot_keys = _find_hot_keys_in_sample(values_df, values_df.columns)
    hot_values = [] if hot_keys is None else sorted(hot_keys.select("_key.*").collect())
    return {
        name: [value for index, value in hot_values if columns[index] == name]
        for name in columns
    }


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return each join key with too many output rows, with its ``_left`` and ``_right`` salt counts."""
    key = struct(*keys).alias("_key")
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    match_count = (left_count.cast("double") * right_count).alias("load")
    key_counts = tagged_keys.groupBy("_key").agg(
        match_count, left_count.alias("height"), right_count.alias("width")
    )
    hot_keys, threshold = _find_overloaded_keys(
        key_counts, min_hot_key_rows(left.sparkSession)
    )
    if hot_keys is None:
        return None

    def salt_count(count_col: str, other_count_col: str) -> Column:
        # Square tiles minimize replication. If the other side has too few rows for a square, use longer tiles.
        return ceil(
            col(count_col)
            * least(col(other_count_col), lit(threshold**0.5))
            / threshold
        ).cast("int")

    return hot_keys.select(
        "_key",
        salt_count("height", "width").alias("_left"),
        salt_count("width", "height").alias("_right"),
    )


def with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt count columns from ``hot_keys`` to each row, defaulting to 1 for keys that are not hot."""
    joined_df = df.withColumn("_key", struct(*keys)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined_df.drop("_key").fillna(1, hot_keys.columns[1:])


def _sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_key_rows(df.sparkSession))


def _find_hot_keys_in_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    key_loads = sample_df.groupBy(struct(*keys).alias("_key")).agg(
        count("*").alias("load")
    )
    hot_keys, threshold = _find_overloaded_keys(
        key_loads,
        min_hot_key_rows(sample_df.sparkSession) * _sample_fraction(sample_df),
    )
    return (
        None
        if hot_keys is None
        else hot_keys.select(
            "_key", ceil(col("load") / threshold).cast("int").alias("_ways")
        )
    )


def _find_overloaded_keys(
    key_loads: DataFrame, min_load: float
) -> tuple[DataFrame | None, float]:
    """Return the ``(_key, load, ...)`` rows above the per-task load threshold (None if none), and that threshold."""
    # Collapse small keys into one null-key row so that they count toward the total without being saved individually.
    candidate_key = when(col("load") > min_load, col("_key")).alias("_key")
    collapsed_df = key_loads.groupBy(candidate_key).agg(
        *(F.sum(name).alias(name) for name in key_loads.columns[1:])
    )
    candidate_load = when(col("_key").isNotNull(), col("load"))
    summary = pin(collapsed_df, total=F.sum("load"), heaviest=F.max(candidate_load))

    num_shares = shuffle_partitions(key_loads.sparkSession) * _SHARES_PER_PARTITION
    threshold = max(min_load, (summary.metrics["total"] or 0) / num_shares)
    if (summary.metrics["heaviest"] or 0) <= threshold:
        return None, threshold
    return summary.frame.where(candidate_load > threshold), threshold
