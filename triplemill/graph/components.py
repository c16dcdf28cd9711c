"""Compute connected components by iterative graph contraction.

Each task merges the edges in its partition into local components. Only nodes seen by multiple tasks can still
connect those components, so they produce the much smaller graph for the next iteration. The edges of a high-degree
node are spread across tasks like any others, and no task needs to hold an entire component.
"""

import sys
from collections.abc import Iterator
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    when,
    xxhash64,
)

from triplemill import vocabulary as ids
from triplemill.operators.facts import filter_by_predicates
from triplemill.scale.frames import run_concurrently
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin, pin_as_table

# Approximate limit on the edges a task merges at once, which bounds its memory usage.
_EDGES_PER_MERGE = 2_000_000
_EDGES_PER_TASK = _EDGES_PER_MERGE // 10

# Pickle the executor-side functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> Pinned:
    """Return ``(node, component)``, labeling each component with its smallest id.

    ``edges`` must have two non-null id columns of the same type. Only the result remains in scratch storage, until
    the caller releases it.
    """
    local_roots = _merge_within_partitions(edges)
    layers = []
    for iteration in count():
        roots = local_roots.frame.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("largest")
        )
        layer = pin_as_table(
            roots, disputed=count_if(col("component") != col("largest"))
        )
        layers.append(replace(layer, frame=layer.frame.drop("largest")))
        with local_roots:
            if not layer.metrics["disputed"]:
                break
            cross_edges = balanced_join(local_roots.frame, layer, "node").where(
                col("root") != col("component")
            )
            partitioned = _partition_edges(
                cross_edges.select("root", "component").distinct(), iteration
            )
            # Coalesce, because more edges per task means fewer remaining iterations.
            local_roots = _merge_within_partitions(
                partitioned.coalesce(
                    (local_roots.rows - layer.rows) // _EDGES_PER_TASK + 1
                )
            )

    labels = layers.pop()
    for layer in reversed(layers):
        with layer, labels:
            merged = balanced_join(
                layer.frame, labels.renamed("component", "merged"), "component", "left"
            )
            labels = pin_as_table(
                merged.select(
                    "node", coalesce("merged", "component").alias("component")
                )
            )
    return labels


def graph_components(links: DataFrame) -> DataFrame:
    """Count the ``entities`` and distinct ``links`` in each connected component of the link graph."""
    edges = pin(
        links.groupBy("subject", "object").agg(
            count_distinct("predicate").alias("links")
        )
    ).frame
    labels, out_link_counts = run_concurrently(
        links.sparkSession,
        lambda: connected_components(edges.select("subject", "object")),
        lambda: pin(
            edges.groupBy(col("subject").alias("node")).agg(
                F.sum("links").alias("links")
            )
        ),
    )
    return (
        balanced_join(labels.frame, out_link_counts, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("entities"), F.sum("links").alias("links"))
    )


def family_trees(people: DataFrame) -> DataFrame:
    """Group people connected by descent or marriage. Each ``family`` is labeled with its smallest person id."""
    relations = filter_by_predicates(
        people, ids.PARENTS, ids.CHILDREN, ids.PERSON_MARRIAGE, ids.MARRIAGE_SPOUSE
    )
    predicate = col("predicate")
    marriage_id = when(predicate == ids.PERSON_MARRIAGE, col("object")).when(
        predicate == ids.MARRIAGE_SPOUSE, col("subject")
    )
    labels, marriages = run_concurrently(
        people.sparkSession,
        lambda: connected_components(relations.select("subject", "object")),
        lambda: pin(relations.select(marriage_id.alias("node")).distinct()),
    )
    persons = balanced_join(labels.frame, marriages, "node", "left_anti")
    families = persons.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("members")
    )
    members = balanced_join(persons, families, "component", profile=labels.frame)
    return members.select(col("node").alias("person"), "family", "members")


def _partition_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Range-partition edges by the hash of one endpoint, re-salted each iteration so that even a chain contracts."""
    partition_key = least(
        *(xxhash64(lit(iteration), endpoint) for endpoint in edges.columns)
    )
    return edges.repartitionByRange(partition_key, xxhash64(*edges.columns))


def _merge_within_partitions(edges: DataFrame) -> Pinned:
    """Return ``(node, root)`` for each task that sees a node, with the smallest id in its local component as root."""
    id_type = edges.dtypes[0][1]
    return pin_as_table(
        edges.toDF("a", "b").mapInArrow(
            _merge_edge_batches, f"node {id_type}, root {id_type}"
        )
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGES_PER_MERGE:
            yield _local_components(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _local_components(pa.Table.from_batches(buffer))


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find: link each root to its smallest adjacent root, compress paths, and repeat."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes), dtype=a.dtype)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
