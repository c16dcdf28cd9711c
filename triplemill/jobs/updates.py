"""Jobs that update existing tables and analyze the patch feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from triplemill.jobs.catalog import Catalog
from triplemill.operators import differences, patches
from triplemill.plans import merges
from triplemill.plans.exports import export_table
from triplemill.sources.names import parse_name_entries
from triplemill.sources.versions import current_version


def apply_patches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the patch feed into the triple table at ``out``, creating it from the dump if it does not exist."""
    data = Catalog(spark, data_dir)
    return _merge_patch_feed(
        data, merges.TripleTable(data.spark, data.output(out, "triples"))
    )


def merge_people_patches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the patch feed, including title changes, into the people table at ``out``, building it if missing."""
    data = Catalog(spark, data_dir)
    table = merges.DomainTable(
        data.spark, data.output(out, "people"), data.rules, "people", data.vocabulary
    )
    return _merge_patch_feed(data, table)


def refresh_event_names(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the manually maintained name dictionary to the events table copy at ``out``, and flag changed rows.

    If the copy does not exist yet, it is initialized from ``event_facts``, which is left unchanged.
    """
    data = Catalog(spark, data_dir)
    out = data.output(out, "events")
    source = current_version(spark, out) or data.path("event_facts")
    return merges.refresh_event_names(
        spark, source, parse_name_entries(data.table("name_file_lines")), out
    )


def statement_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a history table with the validity intervals of each statement edited in the patch feed."""
    data = Catalog(spark, data_dir)
    history = patches.statement_history(data.triples, data.table("dump_patches"))
    return export_table(history, data.output(out, "history"))


def graph_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2024-03-15 00:00:00"
) -> DataFrame:
    """Return a point-in-time snapshot of the triples as of ``moment``, for reproducing past results."""
    data = Catalog(spark, data_dir)
    patches_as_of = data.table("dump_patches").where(
        col("changed_at") <= lit(moment).cast("timestamp_ntz")
    )
    return patches.apply_patches(
        data.triples, patches.get_latest_patches(patches_as_of)
    ).select(*patches.STATEMENT_KEY)


def editor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each editor's effective and reverted patches, to detect bots that make no-op or conflicting edits."""
    data = Catalog(spark, data_dir)
    return patches.editor_impact(data.triples, data.table("dump_patches"))


def diff_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements added and deleted between the current dump and the next dump."""
    data = Catalog(spark, data_dir, grouping=True)
    return differences.diff_statements(data.triples, data.next_triples).drop("pos")


def _merge_patch_feed(data: Catalog, table: merges.PatchedTable) -> DataFrame:
    if not table.exists():
        table.save(data.triples)
    table.merge(data.table("dump_patches"))
    return table.read()
