"""Jobs that search and sample the raw lines of the dump."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import search
from triplemill.operators.triples import filter_lines_by_predicate
from triplemill.plans.exports import export_lines
from triplemill.scale.pinning import pin
from triplemill.sources.dump import read_numbered_lines
from triplemill.vocabulary import EVENT_START


def peek_lines(
    spark: SparkSession, data_dir: str, start: int | None = 3000, size: int = 25
) -> DataFrame:
    """Return lines ``start`` to ``start + size`` of the dump. If ``start`` is ``None``, use a random offset."""
    return search.preview_lines(Catalog(spark, data_dir).lines, start, size)


def skim_dump(spark: SparkSession, data_dir: str, rule_list: str = "skim") -> DataFrame:
    """Return the lines whose predicate is in ``rule_list``."""
    data = Catalog(spark, data_dir)
    return filter_lines_by_predicate(data.lines, data.rules[rule_list])


def facts_about_entity(
    spark: SparkSession, data_dir: str, entity: str = "m.0a01"
) -> DataFrame:
    """Find every line that mentions an entity."""
    data = Catalog(spark, data_dir)
    return search.search_entity(data.lines, entity, data.vocabulary)


def facts_of_subject(
    spark: SparkSession, data_dir: str, subject: str = "m.0a00"
) -> DataFrame:
    """Find every line with the given subject, regardless of its position in the dump."""
    data = Catalog(spark, data_dir)
    return search.search_subject(data.lines, subject, data.vocabulary)


def export_property_hits(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    predicate: str = EVENT_START,
) -> DataFrame:
    """Write the lines that contain a property's URI as plain text in dump order, and return them numbered."""
    data = Catalog(spark, data_dir)
    out = data.output(out, "hits")
    export_lines(
        pin(
            search.search_property(data.lines, data.vocabulary.namespace + predicate)
        ).frame,
        out,
    )
    return read_numbered_lines(spark, out, "hit_no")


def compact_property_hits(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "event.disaster.type_of_disaster",
) -> DataFrame:
    """Return the lines that contain a property's URI, with the namespace and trailing dot stripped."""
    data = Catalog(spark, data_dir)
    hits = search.search_property(data.lines, data.vocabulary.namespace + predicate)
    return search.compact_lines(hits, data.vocabulary).withColumnRenamed(
        "line", "compact"
    )


def sample_subject_blocks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a small, reproducible sample dump for testing, with all triples of a random fraction of the subjects."""
    data = Catalog(spark, data_dir)
    sample = pin(search.sample_subjects(data.lines, fraction, seed)).frame
    export_lines(sample, data.output(out, "sample"), gzip=True)
    return sample
