"""Jobs that build tables from the dump. Jobs that write a table read it back and return it.

Jobs with a ``stage`` option can read the table that ``stage_triples`` wrote to that path and skip parsing the dump.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from triplemill import schemas
from triplemill.jobs.catalog import Catalog
from triplemill.operators import cleaning, differences, tables, timeline
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS
from triplemill.operators.triples import exclude_predicates
from triplemill.plans import build
from triplemill.plans.stage import staged
from triplemill.scale.frames import union_all
from triplemill.scale.pinning import pin_all
from triplemill.sources import rule_lists
from triplemill.sources.names import read_names
from triplemill.sources.tables import read_with_row_numbers, read_table
from triplemill.sources.versions import list_archived_releases


def stage_triples(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the non-excluded triples to Parquet, so that downstream jobs can skip parsing.

    Terms are preserved verbatim, and ``pos`` records their original order in the dump.
    """
    data = Catalog(spark, data_dir)
    out = data.output(out, "triples")
    build.save_triples(data.lines, data.rules["exclude"], out)
    return read_table(spark, out, schemas.TRIPLES)


def build_names(
    spark: SparkSession, data_dir: str, out: str | None = None, stage: str | None = None
) -> DataFrame:
    """Build the name dictionary from each entity's first title and write it as JSON."""
    data = Catalog(spark, data_dir, stage)
    out = data.output(out, "names")
    build.save_names(data.names, out, "json")
    return read_names(spark, out, "json")


def export_names_object(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the name dictionary as a single JSON object keyed by id, for consumers that load it as a map."""
    data = Catalog(spark, data_dir)
    out = data.output(out, "names")
    build.save_names(data.names, out, "object")
    return read_names(spark, out, "object")


def build_people(
    spark: SparkSession, data_dir: str, out: str | None = None, stage: str | None = None
) -> DataFrame:
    """Write the cleaned English facts about people, enriched with subject and object names."""
    data = Catalog(spark, data_dir, stage)
    return _build_domain(
        data,
        data.rules["people"],
        ENGLISH,
        MAX_LITERAL_CHARS,
        data.output(out, "people"),
    )


def build_locations(
    spark: SparkSession, data_dir: str, out: str | None = None, stage: str | None = None
) -> DataFrame:
    """Write the cleaned English facts about locations, enriched with subject and object names."""
    data = Catalog(spark, data_dir, stage)
    return _build_domain(
        data,
        data.rules["locations"],
        ENGLISH,
        MAX_LITERAL_CHARS,
        data.output(out, "locations"),
    )


def build_custom_domain(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    prefix_list: str = "media",
    english_only: bool = False,
    max_chars: int = 2000,
    stage: str | None = None,
) -> DataFrame:
    """Write a fact table for any prefix list, with a configurable language filter and literal length limit."""
    data = Catalog(spark, data_dir, stage)
    language = ENGLISH if english_only else None
    return _build_domain(
        data, data.rules[prefix_list], language, max_chars, data.output(out, "domain")
    )


def build_events(
    spark: SparkSession, data_dir: str, out: str | None = None, stage: str | None = None
) -> DataFrame:
    """Write the literals of the ``dates`` predicates as an unsorted events table, enriched with names.

    Dates are kept as raw text, regardless of language, datatype or validity.
    """
    data = Catalog(spark, data_dir, stage)
    out = data.output(out, "events-unsorted")
    routed = tables.route_triples(
        data.filtered_triples, dates=data.rules["dates"], vocabulary=data.vocabulary
    )
    with staged(routed) as staging:
        build.save_events(staging.events(), out)
    return read_table(spark, out, schemas.EVENTS)


def sort_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the events table sorted by date, so that date range queries scan few row groups."""
    data = Catalog(spark, data_dir)
    out = data.output(out, "events")
    build.save_sorted_events(
        read_table(spark, data.path("event_facts"), *build.TABLES["events-unsorted"]),
        out,
    )
    return read_with_row_numbers(spark, out, schemas.EVENTS)


def named_month_from_dump(
    spark: SparkSession, data_dir: str, start: str = "1986-03", end: str = "1986-04"
) -> DataFrame:
    """Return a month's events that have a named subject, directly from the dump and without writing a table."""
    data = Catalog(spark, data_dir)
    date_facts = tables.extract_date_facts(
        data.filtered_triples, data.rules["dates"], data.vocabulary
    )
    events, names = pin_all(
        timeline.filter_events_between(date_facts, start, end), data.names
    )
    return tables.enrich_events_with_names(events.frame, names.frame).dropna(
        subset="subject_name"
    )


def clean_statements(
    spark: SparkSession, data_dir: str, max_chars: int = MAX_LITERAL_CHARS
) -> DataFrame:
    """Clean every triple in the dump, keeping each object's kind, language and datatype."""
    data = Catalog(spark, data_dir)
    return cleaning.clean_statements(data.triples, max_chars, data.vocabulary)


def pass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a build and report what each of its four passes would scan, keep and truncate.

    Nothing is written, so this is a cheap way to test a change to the rule lists.
    """
    data = Catalog(spark, data_dir)
    return tables.pass_metrics(
        data.filtered_triples, data.rules, vocabulary=data.vocabulary
    )


def publish_next_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the three tables from the current dump, replace them from the next dump, and count the changes.

    Table paths are stable, so downstream tools pick up the new release without reconfiguration.
    """
    data = Catalog(spark, data_dir)
    pipeline = build.BuildPipeline(
        spark, data.output(out, "release"), data.rules, data.vocabulary
    )
    for triples in (data.triples, data.next_triples):
        pipeline.release(exclude_predicates(triples, data.rules["exclude"]))

    def summarize_changes(table: str) -> DataFrame:
        old = read_table(
            spark,
            list_archived_releases(spark, pipeline.path(table))[-1],
            *build.TABLES[table]
        )
        return differences.summarize_release_changes(old, pipeline.read(table)).select(
            lit(table).alias("file"), "*"
        )

    return union_all(map(summarize_changes, build.RELEASED_TABLES))


def export_rule_lists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each rule list to a normalized text file for editing and reuse in builds, and return the lines."""
    data = Catalog(spark, data_dir)
    out = data.output(out, "rules")
    rule_lists.write_rule_lists(data.table("rule_lines"), out)
    return rule_lists.read_rule_lines(spark, out)


def _build_domain(
    data: Catalog,
    prefixes: Sequence[str],
    language: str | None,
    max_chars: int,
    out: str,
) -> DataFrame:
    routed = tables.route_triples(
        data.filtered_triples,
        [prefixes],
        (),
        True,
        language,
        max_chars,
        data.vocabulary,
    )
    with staged(routed) as staging:
        build.save_facts(staging.facts(), out)
    return read_table(data.spark, out, schemas.FACTS)
