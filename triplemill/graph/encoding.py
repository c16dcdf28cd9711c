"""Encode the link graph with the dense integer ids that graph tools expect."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from triplemill.scale.frames import run_concurrently
from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import add_row_numbers
from triplemill.scale.pinning import Pinned, pin


class EncodedGraph(NamedTuple):
    """Integer-encoded edges, with the entity and predicate dictionaries needed to decode them."""

    entities: DataFrame
    predicates: DataFrame
    edges: DataFrame


def encode_graph(links: DataFrame) -> EncodedGraph:
    """Dictionary-encode the distinct links, numbering entities and predicates separately from 0 in id order."""
    distinct_links = pin(
        links.select("subject", "predicate", "object").distinct()
    ).frame

    def build_dictionary(*columns: str) -> Pinned:
        distinct_ids = distinct_links.select(
            explode(array(*columns)).alias("id")
        ).distinct()
        return pin(add_row_numbers(distinct_ids, ["id"], "number", start=0))

    entities, predicates = run_concurrently(
        links.sparkSession,
        lambda: build_dictionary("subject", "object"),
        lambda: build_dictionary("predicate"),
    )
    edges = balanced_join(
        distinct_links, predicates.renamed("predicate", "rel"), "predicate"
    )
    edges = balanced_join(
        edges, entities.renamed("subject", "src"), "subject", profile=distinct_links
    )
    edges = balanced_join(
        edges, entities.renamed("object", "dst"), "object", profile=distinct_links
    )
    return EncodedGraph(
        entities.frame, predicates.frame, edges.select("src", "rel", "dst")
    )
