"""Process a change feed of added and deleted statements that may contain late, duplicate or invalid rows.

Patches are applied in order of ``changed_at`` and then ``patch_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from triplemill.operators.triples import split_terms
from triplemill.scale.frames import union_all
from triplemill.scale.groups import SkewAwareWindow
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, ensure_pinned, pin
from triplemill.scale.sieve import split_by_bloom_filter
from triplemill.schemas import STATEMENT_COLUMNS

STATEMENT_KEY = list(STATEMENT_COLUMNS)
LATEST_PATCHES_SCHEMA = "s string, p string, o string, present boolean, patch_id bigint, changed_at timestamp_ntz"


def validate_patches(patches: DataFrame) -> DataFrame:
    """Parse each patch's line into terms and add a ``problem`` column, which is null for valid patches."""
    problem = (
        when(~coalesce(col("op").isin("add", "delete"), lit(False)), "unknown_op")
        .when(col("changed_at").isNull(), "no_time")
        .when(col("p").isNull(), "no_triple")
    )
    return split_terms(patches).withColumn("problem", problem)


def unusable_patches(patches: DataFrame) -> DataFrame:
    """Return the invalid patches with their original columns and the ``problem`` found."""
    return (
        validate_patches(patches).where(col("problem").isNotNull()).drop(*STATEMENT_KEY)
    )


def select_valid_patches(patches: DataFrame) -> DataFrame:
    """Return the valid patches as ``(s, p, o, present, patch_id, changed_at, editor)``."""
    is_present = (col("op") == "add").alias("present")
    valid_patches = validate_patches(patches).where(col("problem").isNull())
    return valid_patches.select(
        *STATEMENT_KEY, is_present, "patch_id", "changed_at", "editor"
    )


def get_latest_patches(patches: DataFrame) -> DataFrame:
    """Return the latest valid patch for each statement. Supports both batch and streaming DataFrames."""
    latest_patch = F.max(struct("changed_at", "patch_id", "present")).alias("last")
    latest_patches = (
        select_valid_patches(patches).groupBy(*STATEMENT_KEY).agg(latest_patch)
    )
    return latest_patches.select(
        *STATEMENT_KEY, "last.present", "last.patch_id", "last.changed_at"
    )


def split_changes(
    df: DataFrame, latest_patches: DataFrame | Pinned
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``df`` that are not deleted and the new rows to insert, matching on ``(s, p, o)``.

    If the patches are too large to broadcast, a Bloom filter limits the shuffle to rows that may match a patch.
    """
    latest_patches = ensure_pinned(latest_patches)
    if latest_patches.fits_broadcast:
        return _join_changes(df, latest_patches)
    candidate_rows, unaffected_rows = split_by_bloom_filter(
        df, latest_patches, STATEMENT_KEY
    )
    retained_rows, inserted_rows = _join_changes(
        pin(candidate_rows).frame, latest_patches
    )
    return unaffected_rows.union(retained_rows), inserted_rows


def apply_patches(triples: DataFrame, latest_patches: DataFrame | Pinned) -> DataFrame:
    """Apply the patches to the triples. Inserted rows have a ``patch_id`` and ``changed_at`` instead of a ``pos``."""
    return union_all(split_changes(triples, latest_patches))


def patched_order() -> Column:
    """Return the sort key for patched triples: dump rows in file order, then inserted rows in patch order."""
    return struct(col("pos").isNull(), "pos", "changed_at", "patch_id")


def statement_history(triples: DataFrame, patches: DataFrame) -> DataFrame:
    """Build the validity intervals of each patched statement (SCD Type 2), numbered by ``version``.

    ``valid_from`` is null for an interval that starts in the dump, and ``valid_to`` is null while it is current.
    """
    edit_log, statement_window = _build_edit_log(
        triples, select_valid_patches(patches).drop("editor")
    )
    is_present = col("present")
    # Effective edits alternate between add and delete, starting with an add, so each pair forms one interval.
    version = ceil(col("number") / 2).cast("int")
    return (
        statement_window.row_number(edit_log.where("effective"), "number")
        .groupBy(*STATEMENT_KEY, version.alias("version"))
        .agg(
            F.max(when(is_present, col("changed_at"))).alias("valid_from"),
            F.max(when(~is_present, col("changed_at"))).alias("valid_to"),
        )
    )


def editor_impact(triples: DataFrame, patches: DataFrame) -> DataFrame:
    """Count each editor's valid ``patches``, the ``effective`` ones that changed the graph, and those ``undone``.

    An edit is undone by the next effective edit to the same statement, regardless of who makes it.
    """
    edit_log, statement_window = _build_edit_log(triples, select_valid_patches(patches))
    edits = pin(
        edit_log.where(col("patch_id").isNotNull()).withColumn(
            "author", struct("editor")
        )
    ).frame
    reverts = statement_window.lag(edits.where("effective"), "author", "undone").where(
        col("undone").isNotNull()
    )
    return (
        union_all(
            [edits.select("editor", "effective"), reverts.select("undone.editor")]
        )
        .groupBy("editor")
        .agg(
            count("effective").alias("patches"),
            count_if("effective").alias("effective"),
            count_if(col("effective").isNull()).alias("undone"),
        )
    )


def _join_changes(df: DataFrame, latest_patches: Pinned) -> tuple[DataFrame, DataFrame]:
    joined_df = balanced_join(
        df,
        latest_patches.view(latest_patches.frame.select(*STATEMENT_KEY, "present")),
        STATEMENT_KEY,
        "left",
    )
    retained_rows = joined_df.where(coalesce("present", lit(True))).select(*df.columns)
    existing_keys = joined_df.where("present").select(*STATEMENT_KEY).distinct()
    return retained_rows, latest_patches.frame.where("present").join(
        existing_keys, STATEMENT_KEY, "left_anti"
    ).drop("present")


def _build_edit_log(
    triples: DataFrame, valid_patches: DataFrame
) -> tuple[DataFrame, SkewAwareWindow]:
    """Return the deduplicated patches with an ``effective`` flag, and the window that orders them per statement."""
    edits = pin(valid_patches.distinct()).frame
    keys_in_dump = balanced_join(
        triples.select(*STATEMENT_KEY),
        edits.select(*STATEMENT_KEY).distinct(),
        STATEMENT_KEY,
        "left_semi",
    )
    # Treat a statement in the dump as an add with a null timestamp, which sorts before every patch.
    edit_log = union_all(
        [edits, keys_in_dump.distinct().withColumn("present", lit(True))]
    )
    statement_window = SkewAwareWindow(edits, STATEMENT_KEY, ["changed_at", "patch_id"])
    is_effective = col("present") != coalesce("before", lit(False))
    return (
        statement_window.lag(edit_log, "present", "before").withColumn(
            "effective", is_effective
        ),
        statement_window,
    )
