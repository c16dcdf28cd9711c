"""Jobs that transform and analyze the people, locations and events tables."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import documents, people, places, similarity, timeline
from triplemill.plans.exports import export_documents


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot people facts into records with dates, gender, birthplace, nationalities and professions."""
    return people.person_profiles(Catalog(spark, data_dir).table("people_facts"))


def married_couples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of spouses that share a marriage node, with their names and the marriage period."""
    return people.married_couples(Catalog(spark, data_dir).table("people_facts"))


def top_professions_by_nationality(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank professions within each nationality, with the count and share of people in each."""
    return people.top_professions_by_nationality(
        Catalog(spark, data_dir).table("people_facts"), k
    )


def place_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot location facts into records for maps, excluding ambiguous or out-of-range coordinates."""
    return places.place_gazetteer(Catalog(spark, data_dir).table("location_facts"))


def nearest_place(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Find the nearest neighbor of each place with coordinates. A distance near 0 suggests a duplicate."""
    return places.find_nearest_places(
        places.extract_place_coordinates(
            Catalog(spark, data_dir).table("location_facts")
        ),
        max_km,
    )


def chronological_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and number the events in chronological order."""
    return timeline.chronological_timeline(
        Catalog(spark, data_dir).table("event_facts")
    )


def events_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by predicate and decade, including how many dates are imprecise or invalid."""
    return timeline.events_per_decade(Catalog(spark, data_dir).table("event_facts"))


def lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifespans from birth and death years, with a plausibility flag and the birth cohort's median age."""
    return timeline.compute_lifespans(Catalog(spark, data_dir).table("event_facts"))


def people_alive_during_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people recorded as alive during each historical event."""
    return timeline.people_alive_during_events(
        Catalog(spark, data_dir).table("event_facts")
    )


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people and events with conflicting dates, accounting for differences in date precision."""
    return timeline.date_conflicts(Catalog(spark, data_dir).table("event_facts"))


def similar_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of names with high trigram similarity, as possible typos for manual review."""
    return similarity.find_similar_names(
        Catalog(spark, data_dir).facts.select("subject_name").toDF("name"), threshold
    )


def export_entity_documents(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    page_size: int = documents.FACTS_PER_PAGE,
) -> DataFrame:
    """Export each subject's facts as size-bounded JSON Lines documents for ingestion by a search engine."""
    catalog = Catalog(spark, data_dir)
    return export_documents(
        documents.build_entity_documents(catalog.facts, page_size),
        catalog.output(out, "documents"),
    )
