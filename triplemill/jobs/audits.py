"""Jobs that validate the dump's format, consistency and names, and repair its formatting and ordering."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import blocks, names, namespaces, repair, validation
from triplemill.plans.exports import export_lines, export_table
from triplemill.scale.pinning import pin


def check_subject_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each subject's lines are contiguous in the dump, and report the first violating line, if any."""
    return blocks.check_subject_blocks(Catalog(spark, data_dir).lines)


def check_vocabulary(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Report mismatches between the next dump's namespaces and the settings or rule lists, before building from it.

    ``namespace`` and the ``title`` predicate default to the session's values.
    """
    data = Catalog(spark, data_dir)
    overrides = {
        name: uri
        for name, uri in {"namespace": namespace, "title": title}.items()
        if uri is not None
    }
    return namespaces.check_vocabulary(
        data.next_triples, data.rules, replace(data.vocabulary, **overrides)
    )


def regroup_dump(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the dump with statements grouped by subject."""
    data = Catalog(spark, data_dir, grouping=True)
    repaired = blocks.regroup_statements(data.triples)
    export_lines(repaired, data.output(out, "regrouped"), order=None, gzip=True)
    return repaired


def audit_dump_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write malformed lines and their failure reasons to a quarantine table, since builds skip them silently."""
    data = Catalog(spark, data_dir)
    return export_table(
        validation.audit_lines(data.lines), data.output(out, "quarantine")
    )


def repair_dump_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a copy of the dump with space-delimited statements converted to tabs, so that builds can parse them."""
    data = Catalog(spark, data_dir)
    lines = pin(repair.repair_lines(data.lines)).frame
    export_lines(lines, data.output(out, "repaired"), gzip=True)
    return lines


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List link targets that never occur as a subject, a sign of a truncated or partial dump."""
    data = Catalog(spark, data_dir, grouping=True)
    return validation.dangling_references(data.triples, data.vocabulary)


def type_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List type assertions missing one of their three equivalent statements; excluding the others could lose them."""
    data = Catalog(spark, data_dir)
    return validation.find_inconsistent_type_assertions(data.triples, data.vocabulary)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-valued properties with multiple values, and objects of an unexpected type."""
    data = Catalog(spark, data_dir)
    return validation.schema_violations(data.triples, data.vocabulary)


def missing_reverse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links to add so that each pair of reverse properties holds in both directions."""
    data = Catalog(spark, data_dir)
    return validation.missing_reverse_links(data.triples, data.vocabulary)


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids with conflicting titles, whose names therefore depend on the order of the dump."""
    data = Catalog(spark, data_dir)
    return names.title_conflicts(data.triples, data.vocabulary)


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids whose names collide when case and a trailing qualifier are ignored."""
    data = Catalog(spark, data_dir)
    return names.ambiguous_names(names.build_names(data.triples, data.vocabulary))


def names_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extended name dictionary that falls back to names and labels when a title is missing.

    The ``source`` column records where each name came from, so that users can judge its reliability.
    """
    data = Catalog(spark, data_dir)
    return names.names_with_fallback(data.triples, data.vocabulary)


def label_nameless_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label untitled nodes, such as marriages and coordinates, using the named entity they are linked to."""
    data = Catalog(spark, data_dir)
    return names.label_unnamed_nodes(data.filtered_links, data.names)


def most_cited_unnamed(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Rank unnamed ids by the number of subjects that link to them, so that editors can prioritize them."""
    data = Catalog(spark, data_dir, grouping=True)
    return names.most_cited_unnamed(data.filtered_links, data.names, k)
