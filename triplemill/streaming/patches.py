"""Streaming jobs that consume Parquet patch files. No watermark is set, because late patches must never be dropped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, hour, timestamp_add, when
from pyspark.sql.streaming import DataStreamWriter

from triplemill import schemas
from triplemill.operators.patches import (
    LATEST_PATCHES_SCHEMA,
    STATEMENT_KEY,
    validate_patches,
    get_latest_patches,
    unusable_patches,
)
from triplemill.streaming.job import StreamingJob
from triplemill.streaming.sinks import BatchTables, CounterTable, UpsertTable


class PatchState(StreamingJob):
    """Maintain the current state of every patched statement. A late-arriving patch never overwrites a newer one."""

    def result(self) -> DataFrame:
        """Return ``(s, p, o, present, patch_id, changed_at)`` from the latest patch for each statement."""
        return self._state().read()

    def unusable(self) -> DataFrame:
        """Return the deduplicated quarantined patches, with the rejection reason in ``problem``."""
        return (
            self._set_aside()
            .read("patches", f"{schemas.PATCHES}, problem string")
            .distinct()
        )

    def _state(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self._path("state"), LATEST_PATCHES_SCHEMA, STATEMENT_KEY
        )

    def _set_aside(self) -> BatchTables:
        return BatchTables(self.spark, self._path("unusable"))

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        patch_stream = self._source(schemas.PATCHES)
        return {
            "state": get_latest_patches(patch_stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._state().apply),
            "unusable": unusable_patches(patch_stream).writeStream.foreachBatch(
                lambda batch_df, batch_id: self._set_aside().append(
                    batch_id, {"patches": batch_df}
                )
            ),
        }


class PatchRates(StreamingJob):
    """Track patch volume and quality metrics per hour of edit time, deduplicated by patch ID."""

    def result(self) -> DataFrame:
        """Return hourly counts of ``adds``, ``deletes``, ``unusable``, distinct ``editors`` and ``late`` (over an hour)."""
        sum_exprs = (
            F.sum(name).alias(name) for name in ("adds", "deletes", "unusable")
        )
        grouped_by_hour = self._activity().read().groupBy("hour_start")
        return grouped_by_hour.agg(
            *sum_exprs, count("editor").alias("editors"), F.sum("late").alias("late")
        )

    def _activity(self) -> CounterTable:
        """Return the table of counts per hour and editor, a grain that allows exact distinct editor counts."""
        schema = "hour_start timestamp_ntz, editor string, adds long, deletes long, unusable long, late long"
        return CounterTable(
            self.spark, self._path("activity"), schema, ["hour_start", "editor"]
        )

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        changed_at = col("changed_at")
        # Build from the date and hour, because truncation would convert through the session time zone.
        hour_start = timestamp_add(
            "HOUR", hour(changed_at), changed_at.cast("date").cast("timestamp_ntz")
        )
        patches = validate_patches(
            self._source(schemas.PATCHES).where(changed_at.isNotNull())
        ).select(
            "patch_id",
            "editor",
            hour_start.alias("hour_start"),
            when(col("problem").isNull(), col("op"))
            .otherwise("unusable")
            .alias("outcome"),
            (col("received_at") > changed_at + expr("INTERVAL 1 HOUR")).alias("late"),
        )
        return {
            "activity": patches.dropDuplicates(["patch_id"]).writeStream.foreachBatch(
                self._count_new
            )
        }

    def _count_new(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome_by_column = {"adds": "add", "deletes": "delete", "unusable": "unusable"}
        count_exprs = (
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        )
        activity_df = batch_df.groupBy("hour_start", "editor").agg(
            *count_exprs, count_if("late").alias("late")
        )
        self._activity().apply(activity_df, batch_id)
