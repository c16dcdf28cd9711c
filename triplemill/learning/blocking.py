"""Generate candidate pairs that include each record's best match, avoiding all-pairs comparison in large blocks.

The search is exact for any score that is additive over attributes and never weights an exact or fuzzy match below
a mismatch. Ties are broken by the smaller id.

A cell is the set of block members that are missing the same attributes. Each probe record is compared with all
members of a small cell, but only with the first two (by id) of an oversized cell, which is then sub-blocked on each
remaining attribute. The probe is assigned to every sub-block it matches. It is therefore either compared with its
best match in a small cell, or reaches a cell whose members all match it on every attribute that its best match does.
None of those members scores lower, so the best match is the first member other than the probe itself.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, getbit, isnull, lit, xxhash64

from triplemill.scale.frames import union_all
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin, pin_all

SMALL_CELL_SIZE = 32

_CELL_COLUMNS = ["block", "lacking"]

# Maps records to two ``(id, attribute, key)`` DataFrames: their index keys and their probe keys.
# Records sharing an index key must have the same comparison outcome on that attribute against any record probing it.
BlockingKeysFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def generate_candidate_pairs(
    records: Pinned,
    members: Pinned,
    keys_fn: BlockingKeysFn,
    small_cell: int = SMALL_CELL_SIZE,
) -> DataFrame:
    """Return ``(id, record, match_id, match_record)`` pairs that include each record's best match. Pairs may repeat.

    ``records`` is ``(id, record)``. ``members`` is ``(id, block, lacking, free)``, where ``lacking`` is a bitmask of
    the record's missing attributes and ``free`` is a bitmask of the attributes not in the blocking key. Cells with more
    than ``small_cell`` members are split, which affects performance but never the best matches. The search runs at
    most one iteration per attribute.
    """
    probes, candidate_dfs = members, []
    index_keys = probe_keys = None
    members = members.view(
        members.frame.withColumn("parent_size", lit(members.rows + 1))
    )
    while True:
        cell_sizes = members.frame.groupBy(*_CELL_COLUMNS).agg(count("*").alias("size"))
        oversized_cells = pin(cell_sizes.where(col("size") > small_cell))
        if not oversized_cells.rows:
            return union_all(
                [*candidate_dfs, _join_candidates(records, probes, members.frame)]
            )
        with_size = balanced_join(members.frame, oversized_cells, _CELL_COLUMNS, "left")
        # Skip sub-blocks as large as their parent cell, since they yield no new candidates.
        members_to_split = with_size.where(col("size") < col("parent_size"))
        candidates = with_size.where(isnull("size")).unionByName(
            _first_two_per_cell(members_to_split)
        )
        candidate_dfs.append(_join_candidates(records, probes, candidates))

        oversized_blocks = oversized_cells.view(oversized_cells.frame.select("block"))
        active_probes = balanced_join(
            probes.frame, oversized_blocks, "block", "left_semi"
        )
        if index_keys is None:
            index_keys, probe_keys = pin_all(
                *keys_fn(records.frame.join(active_probes, "id", "left_semi"))
            )
        members, probes = pin_all(
            _split_into_sub_blocks(
                members_to_split.withColumn("parent_size", col("size")),
                index_keys,
                "lacking",
                "parent_size",
            ),
            _split_into_sub_blocks(active_probes, probe_keys),
        )


def sample_baseline_pairs(records: Pinned, members: Pinned) -> DataFrame:
    """Pair each record with the first two members of every cell in its blocks.

    The output schema matches :func:`generate_candidate_pairs`.
    """
    return _join_candidates(records, members, _first_two_per_cell(members.frame))


def _first_two_per_cell(members: DataFrame) -> DataFrame:
    return top_per_group(members, _CELL_COLUMNS, ["id"], 2).drop("rank")


def _split_into_sub_blocks(
    df: DataFrame, keys: Pinned, *passthrough_cols: str
) -> DataFrame:
    """Assign each row to one sub-block per key. Further splits use only later attributes, so no sub-block repeats."""
    keyed = df.join(keys.frame, "id").where(getbit("free", "attribute") == 1)
    remaining_mask = expr("free & shiftleft(-2, attribute)")
    return keyed.select(
        "id",
        xxhash64("block", "attribute", "key").alias("block"),
        remaining_mask.alias("free"),
        *passthrough_cols
    )


def _join_candidates(
    records: Pinned, probes: Pinned, candidates: DataFrame
) -> DataFrame:
    """Join probes to candidates by block, attaching records first so pairs are scored and reduced in the join task."""
    probe_records = probes.frame.select("id", "block").join(records.frame, "id")
    candidate_records = (
        candidates.select("id", "block")
        .join(records.frame, "id")
        .toDF("match_id", "block", "match_record")
    )
    pairs = balanced_join(
        probe_records, candidate_records, "block", profile=probes.frame
    )
    return pairs.where("id <> match_id").select(
        "id", "record", "match_id", "match_record"
    )
