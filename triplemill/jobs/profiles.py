"""Jobs that profile the dump, to help decide what to exclude and which tables to build."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import profiling, sketches, type_schema
from triplemill.operators.triples import extract_links, parse_triples
from triplemill.plans.exports import export_histogram, export_table
from triplemill.scale.pinning import pin


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in the dump."""
    return profiling.count_lines(Catalog(spark, data_dir).lines)


def predicate_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count lines by predicate (the second field), to show which predicates dominate the dump.

    The counts are also written as ``count predicate`` text in descending order.
    """
    data = Catalog(spark, data_dir)
    counts = pin(profiling.count_predicates(data.lines)).frame
    export_histogram(counts, data.output(out, "histogram"))
    return counts


def dump_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line and byte counts for each exclude rule, for the retained data, and in total."""
    data = Catalog(spark, data_dir)
    return profiling.build_size_report(data.lines, data.rules["exclude"])


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triples matching each rule. Zero hits suggest a typo, and very many suggest an overly broad prefix.

    A triple counts toward every rule that it matches, and no exclusions are applied first.
    """
    data = Catalog(spark, data_dir)
    return profiling.rule_hit_counts(data.triples, data.rules)


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each predicate by size, fan-out and object kinds."""
    data = Catalog(spark, data_dir, grouping=True)
    return profiling.predicate_profile(data.triples, data.vocabulary)


def language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count literals per language, and the properties that an English-only filter would drop entirely."""
    return profiling.language_profile(Catalog(spark, data_dir).triples)


def discover_date_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the ``dates`` list, based on the datatypes of each predicate's literals."""
    data = Catalog(spark, data_dir)
    return profiling.discover_date_predicates(
        data.triples, data.rules["dates"], data.vocabulary
    )


def predicate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up triple and subject counts by dot-separated predicate prefix, showing what each prefix would select."""
    data = Catalog(spark, data_dir, grouping=True)
    return profiling.predicate_rollup(data.triples, data.vocabulary)


def approx_domain_cardinalities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per shard and domain, and estimate distinct subjects and objects from the sketches alone."""
    data = Catalog(spark, data_dir)
    summaries = sketches.summarize_domains(
        parse_triples(data.table("dump_lines")), data.vocabulary
    )
    return sketches.estimate_domain_cardinalities(
        export_table(summaries, data.output(out, "summaries"))
    )


def literal_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p90, p99 and maximum literal length, for tuning ``max_chars``."""
    data = Catalog(spark, data_dir)
    return profiling.literal_length_quantiles(data.triples, vocabulary=data.vocabulary)


def frequent_entities(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """List the ids that are the subject or object of a large share of links. These hot keys cause join skew."""
    data = Catalog(spark, data_dir)
    return profiling.frequent_entities(
        extract_links(data.triples, data.vocabulary), min_share
    )


def infer_type_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each type's schema from the data: its properties, their target types and their fill rates."""
    data = Catalog(spark, data_dir, grouping=True)
    types = type_schema.extract_entity_types(
        extract_links(data.triples, data.vocabulary)
    )
    return type_schema.infer_type_schema(data.filtered_triples, types, data.vocabulary)
