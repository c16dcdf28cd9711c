"""Diff two dumps, so that saved tables can be updated incrementally instead of rebuilt."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    shiftright,
    when,
    xxhash64,
)

from triplemill.operators.triples import format_triple
from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import add_row_numbers
from triplemill.schemas import STATEMENT_COLUMNS

# A fingerprint is two 64-bit hashes, summed in chunks narrow enough that four trillion rows cannot overflow a sum.
_NUM_HASHES = 2
_CHUNKS_PER_HASH = 3
_CHUNK_BITS = 21


def diff_statements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(op, s, p, o, pos)`` for each statement that appears in only one of two triple tables.

    ``op`` is ``add`` if it is only in ``new`` and ``delete`` if it is only in ``old``. ``pos`` is its first position
    in that table. Reordered or duplicated lines do not count as changes.

    Successive dumps are mostly identical, so they are first compared by one fingerprint per subject, and only the
    statements of changed subjects are shuffled. A hash collision hides a change with probability 2^-126.
    """
    sides = [triples.select(*STATEMENT_COLUMNS, "pos") for triples in (old, new)]
    combined = (
        sides[0].withColumn("sign", lit(-1)).union(sides[1].withColumn("sign", lit(1)))
    )
    combined = combined.withColumn("block", xxhash64("s"))
    statements = (
        balanced_join(combined, _find_changed_blocks(combined), "block", "left_semi")
        .groupBy(*STATEMENT_COLUMNS)
        .agg(
            F.min("sign").alias("lowest"),
            F.max("sign").alias("highest"),
            F.min("pos").alias("pos"),
        )
    )
    op = when(col("lowest") > 0, "add").otherwise("delete")
    return statements.where(col("lowest") == col("highest")).select(
        op.alias("op"), *STATEMENT_COLUMNS, "pos"
    )


def to_patch_feed(
    differences: DataFrame,
    changed_at: datetime,
    first_id: int = 1,
    editor: str = "diff",
) -> DataFrame:
    """Convert differences to patches timestamped ``changed_at``, a naive datetime in UTC.

    Patches are numbered from ``first_id`` in dump order, so the first of several new titles still takes precedence.
    """
    timestamp = lit(changed_at.isoformat()).cast("timestamp_ntz")
    return add_row_numbers(differences, ["op", "pos"], "patch_id", first_id).select(
        "patch_id",
        timestamp.alias("changed_at"),
        timestamp.alias("received_at"),
        lit(editor).alias("editor"),
        "op",
        format_triple().alias("line"),
    )


def summarize_release_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count ``rows_before``, ``rows_after``, ``added`` and ``removed`` per predicate for two releases of a table.

    Rows are compared null-safely on all columns, including duplicates. A modified row counts as both added and removed.
    """
    combined = before.withColumn("_new", lit(False)).union(
        after.withColumn("_new", lit(True))
    )
    row_counts = combined.groupBy(*before.columns).agg(
        count_if(~combined["_new"]).alias("old"), count_if("_new").alias("new")
    )
    delta = col("new") - col("old")
    return row_counts.groupBy("predicate").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        F.sum(greatest(delta, lit(0))).alias("added"),
        F.sum(greatest(-delta, lit(0))).alias("removed"),
    )


def _find_changed_blocks(combined: DataFrame) -> DataFrame:
    """Return the blocks whose old and new fingerprints differ.

    A subject's lines are contiguous, so map-side aggregation reduces them to about one row before the shuffle.
    """
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *STATEMENT_COLUMNS)
        for seed in range(_NUM_HASHES)
    }
    signed_sums = [
        F.sum(
            shiftright(name, chunk * _CHUNK_BITS).bitwiseAND(2**_CHUNK_BITS - 1)
            * col("sign")
        )
        for name in hashes
        for chunk in range(_CHUNKS_PER_HASH)
    ]
    is_changed = greatest(*(signed_sum != 0 for signed_sum in signed_sums))
    return (
        combined.withColumns(hashes)
        .groupBy("block")
        .agg(is_changed.alias("changed"))
        .where("changed")
        .select("block")
    )
