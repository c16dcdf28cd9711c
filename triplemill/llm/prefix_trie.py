"""Build a prefix trie over conversation turns to measure what prefix sharing saves in training or serving.

No text is shuffled: each turn is reduced map-side to a 128-bit fingerprint and a weight. Conversations are sorted by
their fingerprints and then by id, so even a group of duplicates is spread across many tasks. Each task builds and
contracts the forest for its partition batch by batch, and the contracted forests are merged with a bounded fan-in.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from triplemill.llm.batches import rows_to_batch, rows_to_batches, batches_to_rows
from triplemill.llm.columns import sanitize_text
from triplemill.llm.lcp_forest import (
    TURN_BYTES,
    FinalNode,
    Node,
    Tally,
    contract_run,
    compute_prefix_ids,
)
from triplemill.scale.frames import union_all
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Workspace, pin_all

# Tasks emit three kinds of row with a shared schema; each kind populates a subset of the columns.
_FINAL, _OPEN, _ENDING = range(3)
_COLUMN_TYPES = {
    "kind": pa.int8(),
    "node_id": pa.binary(),
    "parent_id": pa.binary(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "awaited": pa.bool_(),
    **dict.fromkeys(Tally._fields, pa.int64()),
    "block": pa.int32(),
    "place": pa.int32(),
    "path": pa.binary(),
    "numbers": pa.list_(pa.int64()),
}
_NODE_COLUMNS = [
    "node_id",
    "parent_id",
    "conv_id",
    "depth",
    "parent_conv_id",
    *Tally._fields[1:],
]


class PrefixTrie(NamedTuple):
    """The output tables of :func:`build_prefix_trie`.

    ``nodes`` has one row per distinct prefix of turns. Its columns are ``node_id`` and ``parent_id``; ``conv_id`` and
    ``parent_conv_id``, the smallest conversation id under the node and under its parent; ``depth``; ``n_convs``, the
    number of conversations with the prefix; ``n_ends``, the number that end there; ``n_children``; and the subtree
    totals ``n_leaves`` and ``saved_tokens``, the weight of all turns beyond one copy per node.

    ``endings`` lists the conversations that end at each node, as ``(node_id, conv_ids)``. The ids are in ascending
    order, and a large group is split across several rows with consecutive ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    weight: Column | None = None,
    fan_in: int = 256,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``. ``conversations`` may add the integer keys of conversations with no turns.

    Two turns are equal if their role and text match, with null treated as an empty string. ``weight`` computes a
    turn's token count from those two columns and defaults to the text length in code points. Turns are sorted by
    ``order`` with nulls first and ties broken by content alone; duplicate rows count as separate turns. Rows with a
    null key are dropped, other columns are ignored, and an input with no conversations produces no nodes. Texts may
    be of any length, since each conversation is sorted as a single row of 24 bytes per turn.
    """
    if fan_in < 2:
        raise ValueError("at least two forests must be merged at a time")
    clean_role = sanitize_text(role)
    clean_text = sanitize_text(text)
    digest = sha2(
        concat(length(clean_role).cast("string"), lit(":"), clean_role, clean_text), 256
    )
    token_count = zeroifnull(length(clean_text) if weight is None else weight).cast(
        "long"
    )
    fingerprint = unhex(substring(digest, 1, 2 * TURN_BYTES))
    turn = struct(
        col(order).alias("order"),
        fingerprint.alias("mark"),
        token_count.alias("tokens"),
    )
    turn_rows = turns.select(col(key).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        turn_rows = union_all(
            [turn_rows, conversations.select(col(key).cast("long").alias("conv_id"))]
        )

    with Workspace(turns.sparkSession) as workspace:
        trie_rows = _grow(
            _sort_paths(turn_rows.dropna(subset="conv_id")), fan_in, workspace
        )
        final_nodes = trie_rows.where(col("kind") == _FINAL)
        parents = workspace.pin(
            final_nodes.where("awaited").selectExpr(
                "node_id AS parent_id", "conv_id AS parent_conv_id"
            )
        )
        needs_parent = isnull("parent_conv_id") & (col("depth") > 0)
        resolved = balanced_join(
            final_nodes.where(needs_parent).drop("parent_conv_id"), parents, "parent_id"
        )
        nodes = (
            final_nodes.where(~needs_parent)
            .select(_NODE_COLUMNS)
            .union(resolved.select(_NODE_COLUMNS))
        )
        endings = trie_rows.where(col("kind") == _ENDING).selectExpr(
            "node_id", "numbers AS conv_ids"
        )
        return PrefixTrie(*(pinned.frame for pinned in pin_all(nodes, endings)))


def _sort_paths(turn_rows: DataFrame) -> DataFrame:
    """Return ``(block, path, weights, conv_id)`` rows sorted by path and id, where the block is the partition id."""
    conversations = turn_rows.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    path = concat_ws("", col("turns.mark").cast("array<string>")).cast("binary")
    paths = conversations.select(path.alias("path"), col("turns.tokens"), "conv_id")
    return paths.orderBy("path", "conv_id").select(spark_partition_id(), "*")


def _grow(paths: DataFrame, fan_in: int, workspace: Workspace) -> DataFrame:
    """Build the per-partition forests, merge them level by level, and return the rows from all levels.

    Each level is materialized, so losing an executor requires recomputing only part of one level.
    """
    schema = from_arrow_schema(pa.schema(_COLUMN_TYPES))
    last_block = F.max("block")
    levels = [
        workspace.pin(
            paths.mapInArrow(_build_partition_forest, schema), last_block=last_block
        )
    ]
    while (last_block_id := levels[-1].metrics["last_block"]) is not None:
        forests = levels[-1].frame.where(col("kind") == _OPEN)
        open_nodes = forests.select(
            "block", "place", "path", "numbers", "awaited", *Tally._fields
        )
        merge = partial(_merge_forests, fan_in, last_block_id < fan_in)
        merged = open_nodes.groupBy(floor(col("block") / fan_in)).applyInArrow(
            lambda table: merge(table), schema
        )
        levels.append(workspace.pin(merged, last_block=last_block))
    return union_all(level.frame for level in levels)


def _build_partition_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        block, open_nodes = None, []
        for batch in filter(len, batches):
            for (block, path, weights), duplicates in groupby(
                batches_to_rows([batch]), itemgetter(0, 1, 2)
            ):
                conv_ids = [conv_id for *_, conv_id in duplicates]
                open_nodes.append(
                    Node(
                        path, weights, Tally(conv_ids[0], len(conv_ids), len(conv_ids))
                    )
                )
                yield _make_row(
                    kind=_ENDING, node_id=compute_prefix_ids(path)[-1], numbers=conv_ids
                )
            final_nodes, open_nodes = contract_run(open_nodes)
            yield from map(_final_node_to_row, final_nodes)
        yield from _open_nodes_to_rows(block, open_nodes)

    return rows_to_batches(generate_rows(), **_COLUMN_TYPES)


def _merge_forests(fan_in: int, complete: bool, forests: pa.Table) -> pa.Table:
    rows = sorted(batches_to_rows(forests.to_batches()))
    open_nodes = [
        Node(path, weights, Tally(*tally), awaited)
        for _, _, path, weights, awaited, *tally in rows
    ]
    final_nodes, open_nodes = contract_run(open_nodes, complete)
    return pa.table(
        rows_to_batch(
            [
                *map(_final_node_to_row, final_nodes),
                *_open_nodes_to_rows(rows[0][0] // fan_in, open_nodes),
            ],
            **_COLUMN_TYPES,
        )
    )


def _final_node_to_row(node: FinalNode) -> tuple:
    return _make_row(kind=_FINAL, **node._asdict(), **node.tally._asdict())


def _open_nodes_to_rows(block: int | None, open_nodes: list[Node]) -> Iterator[tuple]:
    for position, node in enumerate(open_nodes):
        fields = {
            "path": node.path,
            "numbers": node.weights,
            "awaited": node.awaited,
            **node.tally._asdict(),
        }
        yield _make_row(kind=_OPEN, block=block, place=position, **fields)


def _make_row(**values: object) -> tuple:
    return tuple(map(values.get, _COLUMN_TYPES))
