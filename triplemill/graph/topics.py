"""Extract a self-contained subgraph from a dump: the entities of given types and everything their facts depend on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, every, lit, some

from triplemill.functions import terms
from triplemill.graph.redirects import resolve_redirect_chains
from triplemill.operators.names import is_title_triple
from triplemill.operators.triples import (
    exclude_predicates,
    extract_links,
    is_link,
    split_terms,
)
from triplemill.scale.frames import union_all
from triplemill.scale.joins import SkewedJoinSide, balanced_join
from triplemill.scale.pinning import Pinned, Workspace, pin
from triplemill.vocabulary import DEFAULT_VOCABULARY, OBJECT_TYPE, Vocabulary


def extract_topics(
    lines: DataFrame,
    types: Sequence[str],
    excluded: Sequence[str] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return ``(pos, role, line)`` for the triples describing entities of ``types``, omitting ``excluded`` predicates.

    A topic is an id with a type or a title. A subject's ``role`` is ``seed`` if it has one of the given types, or
    ``node`` if it is not a topic and is reachable from a seed through nodes only. Both keep all their triples. Any
    other id they link to has the role ``border`` and keeps only its titles, so a build of the extract can resolve
    the names of all objects.
    """
    triples = split_terms(lines).where(terms.in_namespace("s", vocabulary))
    triples = triples.withColumn("id", terms.local_id("s", vocabulary))
    included = exclude_predicates(triples, excluded)
    is_type_link = is_link(vocabulary) & (
        terms.local_id("p", vocabulary) == OBJECT_TYPE
    )
    is_seed = is_type_link & terms.local_id("o", vocabulary).isin(list(types))
    topics = (
        triples.where(is_type_link | is_title_triple(vocabulary))
        .groupBy("id")
        .agg(some(is_seed).alias("seed"))
    )

    with Workspace(lines.sparkSession) as workspace:
        links = workspace.pin(
            extract_links(included, vocabulary).select("id", "object").distinct()
        )
        roles = pin(_assign_roles(workspace.pin(topics), links.frame, workspace))
    candidates = included.select(
        "id", "pos", "line", is_title_triple(vocabulary).alias("titles")
    )
    selected = balanced_join(candidates, roles, "id").where(
        (col("role") != "border") | col("titles")
    )
    return selected.select("pos", "role", "line")


def find_reachable_nodes(
    start_nodes: Pinned, edges: DataFrame, workspace: Workspace
) -> Pinned:
    """Return the distinct ids in ``start_nodes`` and all ids reachable from them over distinct ``(id, object)`` edges.

    An id with in-degree 1 is reachable if and only if the head of its chain is. Such chains are collapsed by pointer
    jumping regardless of length, so the breadth-first search needs only one iteration per merge point on a path.
    """
    edges = workspace.pin(
        balanced_join(
            edges.where("id <> object"),
            start_nodes.renamed("object"),
            "object",
            "left_anti",
        )
    )
    if not edges.rows:
        return start_nodes
    in_degrees = edges.frame.groupBy("object").agg(
        F.min("id").alias("target"), count("*").alias("ways")
    )
    chains = resolve_redirect_chains(
        in_degrees.where("ways = 1").selectExpr("object AS id", "target")
    )
    heads = workspace.pin(chains.selectExpr("id", "current_id AS head"))

    merge_edges = workspace.pin(
        balanced_join(
            edges.frame, heads.renamed("object", "head"), "object", "left_anti"
        )
    ).frame
    contracted_edges = balanced_join(merge_edges, heads, "id", "left").selectExpr(
        "coalesce(head, id) AS id", "object"
    )
    adjacency = SkewedJoinSide(workspace.pin(contracted_edges).frame, "id")
    visited = workspace.pin(
        start_nodes.frame.withColumn("new", lit(True)), new=count("*")
    )
    while visited.metrics["new"]:
        neighbors = adjacency.join(
            visited.view(visited.frame.where("new")), "left_semi"
        ).selectExpr("object", "true")
        merged = (
            visited.frame.selectExpr("id", "false AS new")
            .union(neighbors)
            .groupBy("id")
            .agg(every("new"))
        )
        previous = visited
        visited = workspace.pin(merged.toDF("id", "new"), new=count_if("new"))
        previous.release()
    chain_nodes = balanced_join(
        heads.frame, visited.renamed("head", "new"), "head", "left_semi"
    )
    return workspace.pin(visited.frame.select("id").union(chain_nodes.select("id")))


def _assign_roles(topics: Pinned, links: DataFrame, workspace: Workspace) -> DataFrame:
    """Derive ``(id, role)`` from the ``(id, seed)`` topics and the distinct ``(id, object)`` links."""
    seeds = topics.view(topics.frame.where("seed").select("id"))
    edges = workspace.pin(
        balanced_join(links, topics.renamed("object", "seed"), "object", "left_anti")
    ).frame
    seed_neighbors = workspace.pin(
        balanced_join(edges, seeds, "id", "left_semi")
        .selectExpr("object AS id")
        .distinct()
    )
    nodes = find_reachable_nodes(
        seed_neighbors, balanced_join(edges, topics, "id", "left_anti"), workspace
    )
    referenced = balanced_join(links, seeds.union(nodes), "id", "left_semi").selectExpr(
        "object AS id"
    )
    core = [
        table.frame.withColumn("role", lit(role))
        for role, table in (("seed", seeds), ("node", nodes))
    ]
    return (
        union_all([*core, referenced])
        .groupBy("id")
        .agg(coalesce(F.max("role"), lit("border")).alias("role"))
    )
