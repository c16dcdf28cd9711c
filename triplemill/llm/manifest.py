"""Build a Merkle manifest of a dataset: a root hash that commits to every row, with a short inclusion proof per row.

The rows of each shard (e.g. a language) are the leaves of one tree, and the shard roots are the leaves of a top tree.
Every tree is stored as a postorder log. Tasks build aligned blocks of leaves, then blocks of the block roots, and so
on, so a shard of any size is distributed across many tasks. Only digests are shuffled, never proofs: the siblings
above a block are the same for all its leaves, so they are fetched once, by their positions in the log.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from triplemill.llm.batches import rows_to_batch, rows_to_batches, batches_to_rows
from triplemill.llm.postorder import TreeShape
from triplemill.scale.frames import literal_table, union_all
from triplemill.scale.joins import SkewedJoinSide, balanced_join
from triplemill.scale.ordering import add_row_numbers
from triplemill.scale.pinning import Workspace, pin, pin_to_path
from triplemill.sources import filesystem
from triplemill.sources.tables import read_table

_TOP_TREE_ID = -1
_LOG_SCHEMA = "tree long, leaves long, position long, level int, index long, digest binary, is_root boolean"
_PROOF_SCHEMA = (
    "leaf string, subroot string, proof array<struct<before: string, after: string>>"
)
_HEAD_SCHEMA = "root string, trees long, key string, fields array<string>, arity int, block_height int"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree settings: up to ``arity`` children per node, and ``block_height`` levels built per task."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a parent needs room for two children, and a block at least one level"
            )

    def block_of(self, index_col: str, level: Column | int = 0) -> Column:
        """Return the block index of a node that is ``level`` levels above the bottom of its block."""
        level_widths = lit(
            [self.arity**height for height in range(self.block_height, 0, -1)]
        )
        return call_function("div", index_col, get(level_widths, level)).alias("block")


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest. ``root`` is None for an empty dataset."""

    spark: SparkSession
    path: str
    root: str | None
    trees: int
    key: str
    fields: Sequence[str]
    geometry: MerkleTreeConfig

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest that :func:`write_manifest` has finished writing."""
        head_df = read_table(
            spark,
            filesystem.join(path, "head"),
            _HEAD_SCHEMA,
            "write the manifest first",
        )
        *metadata, arity, block_height = head_df.first()
        return cls(spark, path, *metadata, MerkleTreeConfig(arity, block_height))

    @property
    def entries(self) -> DataFrame:
        """One ``(shard, key, digest, tree, leaves, index)`` entry per row: leaf hash, tree, tree size and leaf index."""
        return self.spark.read.parquet(filesystem.join(self.path, "entries"))

    @property
    def log(self) -> DataFrame:
        """All nodes, keyed by ``tree`` and ``position``. Shard trees are numbered from 0, and the top tree is -1."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            filesystem.join(self.path, "log"), recursiveFileLookup=True
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row against the manifest.

        Returns ``(key, leaf, subroot, root, proof, folded_root, verified)``, with all digests in hex. ``leaf`` is the
        first recorded leaf that matches the row's hash, falling back to the first with the same key. ``proof`` lists,
        for each level, the siblings ``before`` and ``after`` the path to the root. ``folded_root`` is the root
        recomputed from the row's current values and that proof. A row whose key is not in the manifest gets nulls
        and fails verification.
        """
        located_df = self._locate(df)
        is_matched = isnotnull("tree")
        requests = located_df.where(is_matched).withColumn(
            "block", self.geometry.block_of("index")
        )
        unmatched_df = located_df.where(~is_matched).select("key", "claim")
        build_proofs = partial(_build_block_proofs, self.geometry, self.trees)
        cogrouped = SkewedJoinSide(requests, ["tree", "block"]).cogroup(
            self._nodes_for(requests)
        )
        proofs_df = cogrouped.applyInArrow(
            lambda block_requests, nodes: build_proofs(block_requests, nodes),
            f"{unmatched_df.schema.toDDL()}, {_PROOF_SCHEMA}",
        )

        computed_root = compute_root_from_proof(lower(F.hex("claim")), col("proof"))
        root_cols = {
            "root": lit(self.root).cast("string"),
            "folded_root": computed_root,
        }
        result_df = union_all([proofs_df, unmatched_df]).withColumns(root_cols)
        is_verified = coalesce(col("folded_root") == col("root"), lit(False)).alias(
            "verified"
        )
        return result_df.select(
            col("key").alias(self.key),
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            is_verified,
        )

    def reconcile(self, df: DataFrame) -> DataFrame:
        """Return ``(key, missing, unexpected)`` counts for each key whose rows differ from the manifest.

        The result is empty for an exact copy. Inclusion proofs cannot detect deleted or duplicated rows, as they only
        cover the rows present and every duplicate verifies. Here a deleted row counts as ``missing``, an inserted or
        duplicated row as ``unexpected``, and a modified row as both. Null is treated as a regular key.
        """
        actual_df = df.select(col(self.key), _leaf_hash(self.fields), lit(1)).toDF(
            "key", "digest", "surplus"
        )
        combined_df = actual_df.union(self.entries.select("key", "digest", lit(-1)))
        diff_df = (
            combined_df.groupBy("key", "digest")
            .agg(F.sum("surplus").alias("surplus"))
            .where("surplus <> 0")
        )
        missing, unexpected = (
            F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (-1, 1)
        )
        return (
            diff_df.groupBy("key")
            .agg(missing, unexpected)
            .toDF(self.key, "missing", "unexpected")
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Look up each row's leaf by digest, then by key, and return ``(key, claim, tree, index, leaves)``.

        The join key is wrapped in a struct to make the join null-safe.
        """
        hashed_df = pin(
            df.select(struct(col(self.key).alias("key")), _leaf_hash(self.fields)).toDF(
                "id", "claim"
            )
        ).frame
        first_location = F.min(struct("tree", "index", "leaves"))
        by_digest_df = self.entries.groupBy(col("digest").alias("claim")).agg(
            first_location.alias("equal")
        )
        by_key_df = self.entries.groupBy(struct("key").alias("id")).agg(
            first_location.alias("keyed")
        )
        joined_df = balanced_join(
            balanced_join(hashed_df, by_digest_df, "claim", "left"),
            by_key_df,
            "id",
            "left",
            profile=hashed_df,
        )
        located_df = joined_df.select(
            "id.key", "claim", coalesce("equal", "keyed").alias("place")
        )
        return pin(located_df.select("key", "claim", "place.*")).frame

    def _nodes_for(self, requests: DataFrame) -> DataFrame:
        """Return ``(tree, block, source, position, digest)`` for each requested block's nodes and the sibling groups above it."""
        blocks = pin(requests.select("tree", "block", "leaves").distinct())
        log_df = self.log.withColumn("source", col("tree"))
        in_leaf_block = (col("tree") != _TOP_TREE_ID) & (
            col("level") < self.geometry.block_height
        )
        block_nodes_df = log_df.where(in_leaf_block).withColumn(
            "block", self.geometry.block_of("index", col("level"))
        )

        positions_schema = "tree long, block long, source long, position long"
        positions_df = blocks.frame.mapInArrow(
            partial(_get_ancestor_positions, self.geometry, self.trees),
            positions_schema,
        )
        upper_nodes = pin(
            log_df.where(~in_leaf_block).select("source", "position", "digest")
        )
        ancestors_df = balanced_join(positions_df, upper_nodes, ["source", "position"])
        node_dfs = (
            balanced_join(block_nodes_df, blocks, ["tree", "block"], "left_semi"),
            ancestors_df,
        )
        return union_all(
            df.select("tree", "block", "source", "position", "digest")
            for df in node_dfs
        )


def write_manifest(
    df: DataFrame,
    path: str,
    key: str,
    shard: str,
    fields: Sequence[str],
    geometry: MerkleTreeConfig = MerkleTreeConfig(),
) -> Manifest:
    """Write a table's manifest to a new directory. The root does not depend on how the table is partitioned.

    A leaf is the SHA-256 of the concatenated ``fields`` cast to strings, each encoded as ``-`` if null and otherwise
    as ``<byte length>:<value>``. ``fields`` should include ``key`` and ``shard``; other columns are ignored. Shards,
    and the leaves within each, are sorted in ascending order with nulls first. Ties on the key are broken by digest,
    and each duplicate row gets its own leaf. An empty table has no root.
    """
    spark = df.sparkSession
    leaves_df = df.select(col(shard), col(key), _leaf_hash(fields)).toDF(
        "shard", "key", "digest"
    )
    with Workspace(spark) as workspace:
        # The unique id lets the sort spread even identical rows across several tasks.
        pinned_df = workspace.pin(
            leaves_df.withColumn("serial", monotonically_increasing_id())
        ).frame
        numbered_df = add_row_numbers(
            pinned_df, pinned_df.columns, "number"
        ).withColumn("group", struct("shard"))
        shard_aggs = F.min("number").alias("first"), F.count("*").alias("leaves")
        shard_stats = workspace.pin(numbered_df.groupBy("group").agg(*shard_aggs))
        trees = shard_stats.view(
            add_row_numbers(shard_stats.frame, ["first"], "tree", start=0)
        )
        indexed_df = balanced_join(numbered_df, trees, "group").withColumn(
            "index", col("number") - col("first")
        )
        entries = pin_to_path(
            indexed_df.select(*leaves_df.columns, "tree", "leaves", "index"),
            filesystem.join(path, "entries"),
        )

        shard_roots_df = _write_tree_logs(
            entries.frame, geometry, filesystem.join(path, "log", "shards")
        )
        top_leaves_df = shard_roots_df.selectExpr(
            f"{_TOP_TREE_ID}L AS tree",
            f"{trees.rows}L AS leaves",
            "tree AS index",
            "digest",
        )
        root = _write_tree_logs(
            top_leaves_df, geometry, filesystem.join(path, "log", "top")
        ).first()
    head_row = (
        root and root.digest.hex(),
        trees.rows,
        key,
        list(fields),
        geometry.arity,
        geometry.block_height,
    )
    literal_table(spark, [head_row], _HEAD_SCHEMA).coalesce(1).write.parquet(
        filesystem.join(path, "head")
    )
    return Manifest.open(spark, path)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its inclusion proof. This is all a consumer needs to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def _leaf_hash(fields: Sequence[str]) -> Column:
    values = [col(name).cast("string") for name in fields]
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return unhex(
        sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)
    )


def _write_tree_logs(
    nodes: DataFrame, geometry: MerkleTreeConfig, output_dir: str
) -> DataFrame:
    """Build trees from ``(tree, leaves, index, digest)`` rows and write their logs, one tier of blocks at a time.

    Returns the root nodes.
    """
    tiers = []
    for base_level in count(0, geometry.block_height):
        levels = range(base_level, base_level + geometry.block_height)
        needs_parent = (col("level") == levels.stop) & ~col("is_root")
        build_log = partial(_build_block_log, geometry.arity, levels)
        blocks = nodes.select(
            "tree", geometry.block_of("index"), "leaves", "index", "digest"
        ).groupBy("tree", "block")
        tier_df = blocks.applyInArrow(lambda block: build_log(block), _LOG_SCHEMA)
        tiers.append(
            pin_to_path(
                tier_df,
                filesystem.join(output_dir, f"level-{base_level}"),
                unfinished=count_if(needs_parent),
            )
        )
        if not tiers[-1].metrics["unfinished"]:
            return union_all(tier.frame for tier in tiers).where("is_root")
        nodes = tiers[-1].frame.where(needs_parent)


def _build_block_log(arity: int, levels: range, block: pa.Table) -> pa.Table:
    block = block.sort_by("index")
    tree, num_leaves, first_index = (
        block[name][0].as_py() for name in ("tree", "leaves", "index")
    )
    shape = TreeShape(num_leaves, arity)
    int64 = pa.int64()
    nodes = shape.append(levels, first_index, block["digest"].to_pylist())
    height = shape.height
    rows = (
        (tree, num_leaves, position, level, index, digest, level == height)
        for position, level, index, digest in nodes
    )
    column_types = {
        "position": int64,
        "level": pa.int32(),
        "index": int64,
        "digest": pa.binary(),
        "is_root": pa.bool_(),
    }
    return pa.table(rows_to_batch(rows, tree=int64, leaves=int64, **column_types))


def _get_ancestor_positions(
    geometry: MerkleTreeConfig, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the log positions of the sibling groups on the path from its top node to the root."""

    def iter_path_positions(
        num_leaves: int, start_level: int, index: int
    ) -> Iterator[int]:
        shape = TreeShape(num_leaves, geometry.arity)
        for level in range(start_level, shape.height + 1):
            yield from shape.position(level, shape.runs(level, index, index)).tolist()
            index //= geometry.arity

    def iter_rows() -> Iterator[tuple]:
        for tree, block, num_leaves in batches_to_rows(batches):
            yield from (
                (tree, block, tree, position)
                for position in iter_path_positions(
                    num_leaves, geometry.block_height, block
                )
            )
            yield from (
                (tree, block, _TOP_TREE_ID, position)
                for position in iter_path_positions(trees, 0, tree)
            )

    return rows_to_batches(
        iter_rows(),
        **dict.fromkeys(("tree", "block", "source", "position"), pa.int64()),
    )


def _build_block_proofs(
    geometry: MerkleTreeConfig, trees: int, requests: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Build proofs for the requested leaves of a block. Each distinct proof step is serialized once and reused."""
    if not len(requests):
        return pa.table({})
    tree = requests["tree"][0].as_py()
    num_leaves = requests["leaves"][0].as_py()
    arity = geometry.arity
    node_rows = batches_to_rows(
        nodes.select(["source", "position", "digest"]).to_batches()
    )
    digest_lookup = {
        (source, position): digest.hex() for source, position, digest in node_rows
    }
    shard_shape = TreeShape(num_leaves, arity)
    top_shape = TreeShape(trees, arity)
    requested_indexes = requests["index"].to_numpy()

    def get_digests(
        source: int, shape: TreeShape, level: int, indexes: np.ndarray
    ) -> list[str]:
        return [
            digest_lookup[source, position]
            for position in shape.position(level, indexes).tolist()
        ]

    steps, step_indexes = [], []
    for source, shape, leaf_indexes in (
        (tree, shard_shape, requested_indexes),
        (_TOP_TREE_ID, top_shape, np.full(len(requested_indexes), tree)),
    ):
        for level in range(shape.height):
            path_indexes, inverse = np.unique(
                leaf_indexes // arity**level, return_inverse=True
            )
            indexes = shape.runs(level, path_indexes[0], path_indexes[-1])
            hex_digests = get_digests(source, shape, level, indexes)
            step_indexes.append(len(steps) + inverse)
            for offset in (path_indexes - indexes[0]).tolist():
                start = offset - offset % arity
                steps.append(
                    (
                        "".join(hex_digests[start:offset]),
                        "".join(hex_digests[offset + 1 : start + arity]),
                    )
                )

    distinct_steps = rows_to_batch(
        steps, before=pa.string(), after=pa.string()
    ).to_struct_array()
    proof_offsets = np.arange(len(requested_indexes) + 1, dtype=np.int32) * len(
        step_indexes
    )
    proof_columns = {
        "leaf": get_digests(tree, shard_shape, 0, requested_indexes),
        "subroot": get_digests(
            _TOP_TREE_ID, top_shape, 0, np.full(len(requested_indexes), tree)
        ),
        "proof": pa.ListArray.from_arrays(
            proof_offsets,
            distinct_steps.take(np.array(step_indexes, np.int64).T.ravel()),
        ),
    }
    return pa.table(
        {"key": requests["key"], "claim": requests["claim"], **proof_columns}
    )
