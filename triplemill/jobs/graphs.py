"""Graph traversal and analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.functions.text import null_if_empty
from triplemill.graph import (
    ancestry,
    components,
    encoding,
    films,
    patterns,
    rank,
    redirects,
    topics,
)
from triplemill.jobs.catalog import Catalog
from triplemill.operators import keys
from triplemill.operators.names import build_names
from triplemill.operators.triples import extract_links
from triplemill.plans.exports import export_graph, export_lines, export_table
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import pin, pin_as_table
from triplemill.sources import filesystem

# Actors whose director has the same nationality and is not their parent, with the film's genres if it has any.
SAME_NATIONALITY_FILMS_PATTERN = {
    "required": [
        ("actor", "film.actor.film", "film"),
        ("director", "film.director.film", "film"),
        ("actor", "people.person.nationality", "country"),
        ("director", "people.person.nationality", "country"),
    ],
    "optional": [("film", "film.film.genre", "genre")],
    "absent": [("actor", "people.person.parents", "director")],
    "different": [("actor", "director")],
}


def place_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of place containment. A place in a cycle appears as its own ancestor."""
    return ancestry.place_ancestors(Catalog(spark, data_dir).table("location_facts"))


def births_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up birthplaces along the containment hierarchy, counting each person once per region."""
    data = Catalog(spark, data_dir)
    return ancestry.births_by_region(
        data.table("people_facts"), data.table("location_facts")
    )


def ancestor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's known ancestors and generations, and flag ancestry cycles."""
    return ancestry.ancestor_counts(Catalog(spark, data_dir).table("people_facts"))


def family_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person with their family: the connected component over parent, child and spouse links."""
    return components.family_trees(Catalog(spark, data_dir).table("people_facts"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the filtered graph; small components usually indicate a missing link."""
    return components.graph_components(Catalog(spark, data_dir).filtered_links)


def entity_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Run PageRank over the filtered links, so that prominent entities can be shown first."""
    return rank.page_rank(Catalog(spark, data_dir).filtered_links, iterations)


def resolve_replaced_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each replaced id to its final successor, so that stale links can be rewritten with a single join."""
    data = Catalog(spark, data_dir)
    return redirects.resolve_replaced_ids(extract_links(data.triples, data.vocabulary))


def merge_replaced_entities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a deduplicated graph with replaced subject and object ids remapped to their successors."""
    data = Catalog(spark, data_dir, grouping=True)
    merged = redirects.merge_replaced_entities(
        data.triples, resolve_replaced_ids(spark, data_dir), data.vocabulary
    )
    return export_table(merged, data.output(out, "consolidated"))


def build_key_crosswalk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a crosswalk from external keys to current ids, so that other datasets can be joined to the graph.

    The table is written to ``crosswalk`` under ``out``, and rejected key triples are written to ``unusable``.
    """
    data = Catalog(spark, data_dir)
    out = data.output(out, "keys")
    names = build_names(data.triples, data.vocabulary)
    with pin_as_table(keys.parse_keys(data.triples, data.vocabulary)) as parsed:
        rejected = parsed.frame.select(*data.triples.columns, "problem").dropna(
            subset="problem"
        )
        export_table(rejected, filesystem.join(out, "unusable"))
        crosswalk = keys.key_crosswalk(
            parsed.frame, resolve_replaced_ids(spark, data_dir), names
        )
        return export_table(crosswalk, filesystem.join(out, "crosswalk"))


def extract_topic_dump(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    types: tuple | list = ("film.actor", "film.film"),
) -> DataFrame:
    """Write a gzip dump of the entities of the given types, their unnamed nodes, and the titles of referenced ids."""
    data = Catalog(spark, data_dir)
    topic_lines = pin(
        topics.extract_topics(data.lines, types, data.rules["exclude"], data.vocabulary)
    ).frame
    export_lines(topic_lines, data.output(out, "topics"), gzip=True)
    return topic_lines


def match_graph_pattern(
    spark: SparkSession, data_dir: str, pattern: dict | None = None, named: str = "film"
) -> DataFrame:
    """Find every match of a pattern, given as the fields of :class:`triplemill.graph.patterns.Pattern`.

    The default is :data:`SAME_NATIONALITY_FILMS_PATTERN`. If ``named`` is one of the pattern's variables, the name
    of the entity bound to it is added as a column.
    """
    data = Catalog(spark, data_dir)
    links = extract_links(data.triples, data.vocabulary)
    matches = patterns.match_pattern(
        links, patterns.Pattern(**(pattern or SAME_NATIONALITY_FILMS_PATTERN))
    )
    if named not in matches.columns:
        return matches
    names = (
        build_names(data.triples, data.vocabulary)
        .select("id", null_if_empty("name"))
        .toDF(named, f"{named}_name")
    )
    return balanced_join(matches, names, named, "left").select(
        *matches.columns, f"{named}_name"
    )


def encode_graph_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the filtered graph as integer-encoded edges with two dictionaries, and return the edges."""
    data = Catalog(spark, data_dir)
    return export_graph(
        encoding.encode_graph(data.filtered_links), data.output(out, "graph")
    ).edges


def film_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` collaborators of each actor or filmmaker, ranked by number of shared films."""
    return films.top_collaborators(_load_credits(spark, data_dir), k)


def degrees_of_separation(
    spark: SparkSession, data_dir: str, origin: str = "m.0e01"
) -> DataFrame:
    """Find the shortest path through shared films from ``origin`` to every reachable person."""
    return films.degrees_of_separation(_load_credits(spark, data_dir), origin)


def film_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of actors and filmmakers using label propagation over shared films."""
    return films.film_communities(_load_credits(spark, data_dir), iterations)


def _load_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.film_credits(Catalog(spark, data_dir).table("people_facts"))
