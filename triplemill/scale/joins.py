"""Skew-aware joins that spread hot keys across multiple tasks.

A pinned table is broadcast if its files are small. Otherwise adaptive query execution chooses the join strategy,
unless there are hot keys. Those are salted, and their matching rows on the other side are replicated for each salt.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from triplemill.scale.frames import union_all
from triplemill.scale.pinning import Pinned, ensure_pinned, as_dataframe
from triplemill.scale.skew import find_hot_keys, find_hot_join_keys, with_salt_counts
from triplemill.session import shuffle_partitions

JoinKeys = str | Sequence[str]


class KeyProfile:
    """Rows that represent a join key distribution. Hot keys are detected lazily and at most once."""

    def __init__(self, rows: DataFrame, on: JoinKeys):
        self._rows, self._on = rows, _names(on)

    @cached_property
    def hot(self) -> DataFrame | None:
        """The hot keys with their salt counts, or None if there are none."""
        return find_hot_keys(self._rows, self._on)


Profile = DataFrame | KeyProfile | None


class SkewedJoinSide:
    """The large, possibly skewed side of one or more joins.

    ``profile`` is either a cheaper DataFrame with the same key distribution, for when ``rows`` is expensive to
    compute, or a :class:`KeyProfile` shared by several joins.
    """

    def __init__(self, rows: DataFrame, on: JoinKeys, profile: Profile = None):
        self.rows = rows
        self.on = _names(on)
        profile = rows if profile is None else profile
        self._profile = (
            profile if isinstance(profile, KeyProfile) else KeyProfile(profile, on)
        )

    @property
    def _hot(self) -> DataFrame | None:
        return self._profile.hot

    @cached_property
    def _salted(self) -> DataFrame:
        if self._hot is None:
            return self.rows
        # Hashing the partition ID spreads even duplicate rows. Unlike a random salt, it is stable across task retries.
        bucket = pmod(F.hash(spark_partition_id(), *self.rows.columns), "_ways")
        salt = when(col("_ways") > 1, bucket).otherwise(0)
        return (
            with_salt_counts(self.rows, self._hot, self.on)
            .withColumn("_salt", salt)
            .drop("_ways")
        )

    @property
    def _shuffle_keys(self) -> list[str]:
        return self.on if self._hot is None else [*self.on, "_salt"]

    def join(self, table: DataFrame | Pinned, how: str = "inner") -> DataFrame:
        """Join a table that has few rows per key. ``how`` is inner, left, left_semi or left_anti."""
        if isinstance(table, Pinned) and table.fits_broadcast:
            return self.rows.join(broadcast(table.frame), self.on, how)
        if self._hot is None:
            return self._for_shuffle().join(as_dataframe(table), self.on, how)
        return _salted_join(
            self._for_shuffle(),
            self._copies(as_dataframe(table)),
            self._shuffle_keys,
            how,
        ).drop("_salt")

    def cogroup(self, table: DataFrame) -> PandasCogroupedOps:
        """Cogroup each key's rows with all matching rows in ``table``. A hot key produces multiple cogroups."""
        return self._salted.groupBy(*self._shuffle_keys).cogroup(
            self._copies(table).groupBy(*self._shuffle_keys)
        )

    def _copies(self, table: DataFrame) -> DataFrame:
        if self._hot is None:
            return table
        return (
            with_salt_counts(table, self._hot, self.on)
            .withColumn("_salt", _explode_salts("_ways"))
            .drop("_ways")
        )

    def _for_shuffle(self) -> DataFrame:
        return self._salted


class ResidentSide(SkewedJoinSide):
    """A join side that is shuffled, sorted and cached once for reuse across loop iterations.

    Use it as a context manager around the loop. The data is only cached, so Spark recomputes it from ``rows``
    if an executor is lost.
    """

    _cached: DataFrame | None = None

    def __enter__(self) -> "ResidentSide":
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def _for_shuffle(self) -> DataFrame:
        if self._cached is None:
            partitioned_df = self._salted.repartition(
                shuffle_partitions(self.rows.sparkSession), *self._shuffle_keys
            )
            self._cached = partitioned_df.sortWithinPartitions(
                *self._shuffle_keys
            ).persist()
            # The planner only knows a cache's partitioning after it has been materialized.
            self._cached.count()
        return self._cached


def balanced_join(
    rows: DataFrame,
    table: DataFrame | Pinned,
    on: JoinKeys,
    how: str = "inner",
    profile: Profile = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a ``table`` that has few rows per key."""
    return SkewedJoinSide(rows, on, profile).join(table, how)


def tiled_join(
    left: DataFrame | Pinned, right: DataFrame | Pinned, on: JoinKeys
) -> DataFrame:
    """Inner join two tables of distinct rows, either or both of which may have many rows per key.

    Hot keys are salted on both sides, which splits each key's cross product into task-sized tiles. The output can
    be much larger than the input, so the partition count is fixed and partitions are never coalesced.
    """
    on, left, right = _names(on), ensure_pinned(left), ensure_pinned(right)
    num_partitions = min(
        shuffle_partitions(left.frame.sparkSession), left.rows * right.rows + 1
    )
    if right.fits_broadcast:
        partitioned_df = left.frame.repartition(num_partitions, *left.frame.columns)
        return partitioned_df.join(broadcast(right.frame), on)
    hot_keys = find_hot_join_keys(left.frame, right.frame, on)
    if hot_keys is None:
        return left.frame.join(right.frame, on)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            with_salt_counts(df, hot_keys, on)
            .withColumn(
                salt_col, pmod(xxhash64(*df.columns), col(salt_col)).cast("int")
            )
            .withColumn(other_salt_col, _explode_salts(other_salt_col))
        )

    join_keys = [*on, "_left", "_right"]
    salted_left = add_salts(left.frame, "_left", "_right").repartition(
        num_partitions, *join_keys
    )
    return _salted_join(
        salted_left, add_salts(right.frame, "_right", "_left"), join_keys, "inner"
    ).drop(*join_keys[-2:])


def tiled_left_join(
    left: DataFrame | Pinned, right: DataFrame | Pinned, on: JoinKeys
) -> DataFrame:
    """Like :func:`tiled_join`, but keep unmatched left rows, with nulls in the right-side columns."""
    left = ensure_pinned(left)
    right = ensure_pinned(right)
    unmatched_df = balanced_join(
        left.frame, right.frame.select(*_names(on)).distinct(), on, "left_anti"
    )
    return union_all([tiled_join(left, right, on), unmatched_df])


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def _salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    # Force a sort-merge join, since salting only spreads a key's rows if they are shuffled.
    return left.join(right.hint("merge"), on, how)


def _names(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
