"""Jobs that run checks and lookups on the built tables."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import lookups, reports, timeline
from triplemill.scale.frames import union_all


def row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the people, locations and events tables."""
    data = Catalog(spark, data_dir)
    return reports.count_table_rows(
        {**data.fact_tables, "events": data.table("event_facts")}
    )


def table_shape(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Compute row, predicate and subject counts for both fact tables after a build.

    Subject counts are estimated from a sketch unless ``exact`` is set.
    """
    return reports.compute_table_stats(Catalog(spark, data_dir).fact_tables, exact)


def top_predicates(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent predicates in each fact table, to detect overly broad prefixes."""
    return reports.top_predicates(Catalog(spark, data_dir).fact_tables, k)


def name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject name and object name coverage, as percentages of the people and locations rows."""
    return reports.compute_name_coverage(Catalog(spark, data_dir).fact_tables)


def entity_card(
    spark: SparkSession, data_dir: str, person: str = "m.0e01", place: str = "m.0e02"
) -> DataFrame:
    """Return the first facts of one person and one place, as a spot check."""
    return reports.build_entity_card(
        Catalog(spark, data_dir).fact_tables, {"people": person, "locations": place}
    )


def events_in_month(
    spark: SparkSession,
    data_dir: str,
    start: str = "1986-03",
    end: str = "1986-04",
    named_only: bool = False,
) -> DataFrame:
    """List the events from ``start`` (inclusive) to ``end`` (exclusive)."""
    return timeline.filter_events_between(
        Catalog(spark, data_dir).table("event_facts"), start, end, named_only
    )


def batch_entity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first facts and the total fact count for each id in ``entity_lookups``."""
    data = Catalog(spark, data_dir)
    return lookups.build_entity_cards(data.table("entity_lookups"), data.facts)


def resolve_name_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in ``entity_lookups`` to the matching id that has the most facts."""
    data = Catalog(spark, data_dir)
    return lookups.resolve_names(
        data.table("entity_lookups"), union_all([data.facts, data.table("event_facts")])
    )


def date_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each date range in ``date_lookups``."""
    data = Catalog(spark, data_dir)
    return lookups.date_range_counts(
        data.table("date_lookups"), data.table("event_facts")
    )
