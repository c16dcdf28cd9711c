"""Exact top-k inner product search, with one KD-tree per shard of vectors.

Rows are hash-partitioned into shards by id, so duplicate vectors cause no skew. A single task builds each shard's tree
once and streams the queries through it in blocks read from the shared workspace. Shards are searched in rounds of
increasing size. A query's current k-th best score is its threshold in the next round, which prunes bounding boxes and
keeps lower-scoring rows out of the shuffle. Each query therefore gets only a few hits per round, regardless of the
number of shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    floor,
    forall,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from triplemill.llm.kdtree import KDTree
from triplemill.scale.frames import literal_table
from triplemill.scale.groups import top_per_group
from triplemill.scale.pinning import Workspace, pin
from triplemill.session import shuffle_partitions
from triplemill.sources.task_files import locate

# Each round multiplies the total number of shards searched by this factor.
_WAVE_GROWTH_FACTOR = 16

# Default memory budget for the vectors of one shard.
_SHARD_BYTES = 32 << 20

_HITS_SCHEMA = "query_id long, match_id long, score long"


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if the vector is null or has a null or non-finite one."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, match_id, score)`` for the ``k`` rows with the highest inner product with each query.

    Both inputs need an integer ``key`` column and a ``vector`` column of integers. A query never matches its own key,
    ties are broken by the smaller key, and all candidates are returned if there are fewer than ``k``. Rows with a null
    key, vector or component are dropped. Duplicate keys are deduplicated, keeping the smallest vector. Shorter vectors
    are zero-padded. Scores are exact; a returned score that overflows 64 bits raises an error. Other columns are
    ignored regardless of their names, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Workspace(rows.sparkSession) as workspace:
        metrics = {"width": F.max(size("vector")), "low": F.min(array_min("vector"))}
        metrics["high"] = F.max(array_max("vector"))
        sides = pinned_queries, pinned_rows = [
            workspace.pin(_select_valid_vectors(side, key, vector), **metrics)
            for side in (queries, rows)
        ]
        width = max(side.metrics["width"] or 1 for side in sides)
        score_bound = width * math.prod(
            max(side.metrics["high"] or 0, -(side.metrics["low"] or 0))
            for side in sides
        )
        config = _SearchConfig(
            k, block_rows, width, np.float64 if score_bound < 2**53 else object
        )
        num_shards = (
            math.ceil(
                pinned_rows.rows / (shard_rows or _SHARD_BYTES // (8 * width) or 1)
            )
            or 1
        )
        sharded_rows = pinned_rows.frame.withColumn(
            "shard", pmod(xxhash64("id"), num_shards)
        )

        top_k, shard_ids = literal_table(
            rows.sparkSession, [], f"{_HITS_SCHEMA}, rank int"
        ), range(1)
        while shard_ids:
            thresholds = (
                top_k.where(col("rank") == k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            with workspace.pin(
                pinned_queries.frame.join(thresholds, "id", "left")
            ) as round_queries:
                hits = _search_shards(
                    config, round_queries.frame.inputFiles(), sharded_rows, shard_ids
                )
                merged = top_per_group(
                    top_k.drop("rank").union(hits),
                    ["query_id"],
                    [desc("score"), "match_id"],
                    k,
                )
                top_k, shard_ids = workspace.pin(merged).frame, range(
                    shard_ids.stop,
                    min(num_shards, shard_ids.stop * _WAVE_GROWTH_FACTOR),
                )
        return pin(top_k.select("query_id", "rank", "match_id", "score")).frame


@dataclass(frozen=True)
class _SearchConfig:
    """Search settings. ``number`` is the fastest dtype that keeps all inner products of this ``width`` exact."""

    k: int
    block_rows: int
    width: int
    number: type

    def hits(
        self, shard: pa.Table, query_files: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` rows in a shard, excluding those that score below its threshold."""
        tree = KDTree(
            shard["id"].to_numpy(), self._matrix(shard["vector"].combine_chunks())
        )
        for fs, path in map(locate, map(unquote, query_files)):
            with fs.open_input_file(path) as file:
                for block in pq.ParquetFile(file).iter_batches(
                    self.block_rows, use_threads=False
                ):
                    yield self._hits_of_block(tree, block)

    def _hits_of_block(self, tree: KDTree, block: pa.RecordBatch) -> pa.RecordBatch:
        thresholds = np.array(
            [
                -math.inf if threshold is None else threshold
                for threshold in block["floor"].to_pylist()
            ],
            object,
        )
        ids, scores = tree.search(
            block["id"].to_numpy(), self._matrix(block["vector"]), self.k, thresholds
        )
        is_hit = scores > -np.inf
        query_ids = block["id"].to_numpy().repeat(is_hit.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "match_id": ids[is_hit],
                "score": scores[is_hit].astype(np.int64),
            }
        )

    def _matrix(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix.astype(self.number)


def _search_shards(
    config: _SearchConfig, query_files: Sequence[str], rows: DataFrame, shard_ids: range
) -> DataFrame:
    """Run all queries against each of the given shards and return the hits."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return config.hits(pa.Table.from_batches(batches), query_files)

    # The search is compute-heavy on little data, so fix the partition count to keep AQE from coalescing partitions.
    num_partitions = min(len(shard_ids), shuffle_partitions(rows.sparkSession))
    selected_rows = rows.where(col("shard").between(shard_ids[0], shard_ids[-1]))
    return (
        selected_rows.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return rows.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
