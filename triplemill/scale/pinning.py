"""Materialize ("pin") DataFrames on shared storage so that they are computed once and survive executor loss."""

from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from triplemill.scale.frames import run_concurrently, counted
from triplemill.session import broadcast_limit, overriding
from triplemill.sources import filesystem
from triplemill.sources.scratch import ScratchFolder, get_scratch_root

# Repeated values compress very well, so file size alone does not bound a table's in-memory size.
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Pinned:
    """A materialized DataFrame with its row count, file paths and any requested metrics."""

    frame: DataFrame
    rows: int
    paths: tuple[str, ...]
    metrics: dict[str, Any]
    folder: ScratchFolder | None = None

    @property
    def size(self) -> int:
        """Total file size in bytes."""
        return sum(
            filesystem.size(self.frame.sparkSession, path) for path in self.paths
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the row count and file size are both within the broadcast limits."""
        return self.rows <= MAX_BROADCAST_ROWS and self.size <= broadcast_limit(
            self.frame.sparkSession
        )

    def view(self, frame: DataFrame) -> "Pinned":
        """Wrap a filter or projection of this DataFrame, reusing its statistics as upper bounds."""
        return Pinned(frame, self.rows, self.paths, self.metrics)

    def renamed(self, *names: str) -> "Pinned":
        """Return a view with the columns renamed."""
        return self.view(self.frame.toDF(*names))

    def union(self, other: "Pinned") -> "Pinned":
        """Union both DataFrames, summing their row counts and sizes."""
        return Pinned(
            self.frame.union(other.frame),
            self.rows + other.rows,
            self.paths + other.paths,
            {},
        )

    def release(self) -> None:
        """Delete the table written by :func:`pin_as_table`. Checkpoints are left to Spark's ContextCleaner."""
        if self.folder is not None:
            self.folder.remove()

    def __enter__(self) -> "Pinned":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


def pin(frame: DataFrame, **metrics: Column) -> Pinned:
    """Write a reliable checkpoint of a DataFrame, computing the aggregate ``metrics`` in the same pass."""
    get_scratch_root(frame.sparkSession)
    observed_df, observation = counted(frame, **metrics)
    checkpoint_df = observed_df.checkpoint()
    return _build_pinned(
        checkpoint_df,
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        observation,
    )


def pin_as_table(frame: DataFrame, **metrics: Column) -> Pinned:
    """Like :func:`pin`, but write a Parquet table that can be released.

    Use this for iterative self-joins: a checkpoint propagates its size estimate, and squaring that
    estimate on every iteration stalls the optimizer.
    """
    folder = ScratchFolder(frame.sparkSession, "pinned")
    return replace(pin_to_path(frame, folder.path, **metrics), folder=folder)


def pin_to_path(frame: DataFrame, path: str, **metrics: Column) -> Pinned:
    """Like :func:`pin_as_table`, but write to a new path that the caller is responsible for cleaning up."""
    observed_df, observation = counted(frame, **metrics)
    # Disable dictionary encoding so that long repeated values take space per occurrence, as they do in memory.
    observed_df.write.option("parquet.enable.dictionary", False).parquet(path)
    return _build_pinned(
        frame.sparkSession.read.schema(frame.schema).parquet(path), path, observation
    )


class Workspace(ExitStack):
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Shuffle output is never reread once its result is written to a table, so within the block Spark deletes each
    step's shuffle files as soon as it finishes instead of waiting for garbage collection.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def __enter__(self) -> "Workspace":
        self.enter_context(overriding(self._spark, _SHUFFLE_CLEANUP_CONF, "true"))
        return self

    def pin(self, frame: DataFrame, **metrics: Column) -> Pinned:
        """Call :func:`pin_as_table` and keep the table until it is released or the block exits."""
        return self.enter_context(pin_as_table(frame, **metrics))


def pin_all(*frames: DataFrame) -> list[Pinned]:
    """Pin independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(pin, frame) for frame in frames)
    )


def ensure_pinned(table: DataFrame | Pinned) -> Pinned:
    """Pin a table unless it is already pinned."""
    return table if isinstance(table, Pinned) else pin(table)


def as_dataframe(table: DataFrame | Pinned) -> DataFrame:
    """Return the underlying DataFrame, whether or not the table is pinned."""
    return table.frame if isinstance(table, Pinned) else table


def _build_pinned(frame: DataFrame, path: str, observation: Observation) -> Pinned:
    metrics = dict(observation.get)
    return Pinned(frame, metrics.pop("rows"), (path,), metrics)
