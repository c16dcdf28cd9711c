"""Window operations over groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from triplemill.scale.ordering import SortOrder, add_row_numbers
from triplemill.scale.skew import find_hot_keys


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its local top
    ``k`` rows per group before the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


class SkewAwareWindow:
    """Window functions that use a distributed sort for hot keys and a regular window for all other keys.

    ``profile`` is used to detect hot keys. Its groups must be at least as large as those in the DataFrames
    passed later.
    """

    def __init__(self, profile: DataFrame, keys: Sequence[str], order: SortOrder):
        self.keys = list(keys)
        self.order = list(order)
        self._hot = find_hot_keys(profile, keys)

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""

        def number_hot_rows(numbered_df: DataFrame) -> DataFrame:
            group_starts = numbered_df.groupBy("_key").agg(
                F.min("_number").alias("_start")
            )
            position = col("_number") - col("_start") + 1
            return numbered_df.join(broadcast(group_starts), "_key").withColumn(
                name, position
            )

        return self._apply(df, name, F.row_number(), number_hot_rows)

    def lag(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the value of ``column`` from the previous row in the group, or null for the first row."""

        def lag_hot_rows(numbered_df: DataFrame) -> DataFrame:
            shifted_df = numbered_df.select("_key", col("_number") + 1, column).toDF(
                "_key", "_number", name
            )
            return numbered_df.join(shifted_df, ["_key", "_number"], "left")

        return self._apply(df, name, F.lag(column), lag_hot_rows)

    def _apply(
        self,
        df: DataFrame,
        name: str,
        window_fn: Column,
        hot_key_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        window_expr = window_fn.over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        if self._hot is None:
            return df.withColumn(name, window_expr)
        keyed_df = df.withColumn("_key", struct(*self.keys))
        hot_keys = broadcast(self._hot)
        regular_df = keyed_df.join(hot_keys, "_key", "left_anti").withColumn(
            name, window_expr
        )
        numbered_df = add_row_numbers(
            keyed_df.join(hot_keys, "_key", "left_semi"),
            [*self.keys, *self.order],
            "_number",
        )
        columns = [*df.columns, name]
        return regular_df.select(*columns).union(
            hot_key_fn(numbered_df).select(*columns)
        )
