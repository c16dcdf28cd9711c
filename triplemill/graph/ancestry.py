"""Traverse place and family hierarchies to any depth, with support for multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from triplemill import vocabulary as ids
from triplemill.operators.facts import (
    get_distinct_pairs,
    filter_by_predicates,
    get_display_names,
    get_bidirectional_pairs,
)
from triplemill.scale.frames import run_concurrently
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import Pinned, pin, pin_as_table


def transitive_closure(edges: DataFrame) -> Pinned:
    """Return the closure of distinct ``(node, parent)`` edges as ``(node, ancestor, depth)``, with the minimum depth.

    A node in a cycle is its own ancestor. The covered depth doubles in each iteration, since any shortest path longer
    than ``max_depth`` starts with a shortest path of exactly that length. Each iteration writes only its new pairs.
    """
    paths = delta = pin_as_table(
        edges.toDF("node", "ancestor").withColumn("depth", lit(1)),
        deepest=F.max("depth"),
    )
    max_depth = 1
    while delta.metrics["deepest"] == max_depth:
        frontier = delta.frame.where(col("depth") == max_depth).select(
            "node", col("ancestor").alias("via")
        )
        extended = tiled_join(
            delta.view(frontier), paths.renamed("via", "ancestor", "depth"), "via"
        )
        candidates = paths.frame.union(
            extended.select("node", "ancestor", col("depth") + max_depth)
        )
        shortest = candidates.groupBy("node", "ancestor").agg(
            F.min("depth").alias("depth")
        )
        delta = pin_as_table(
            shortest.where(col("depth") > max_depth), deepest=F.max("depth")
        )
        paths = paths.union(delta)
        max_depth *= 2
    return paths


def find_ancestors(start_nodes: DataFrame, edges: DataFrame) -> Pinned:
    """Return ``(node, ancestor)``, pairing each start node with itself and every node reachable over distinct edges.

    Avoids building the full closure by extending the pairs with walks of exactly 1, 2, 4, ... edges. A chain, cycle or
    tree has only one such walk per node. Stops once a length adds no pairs, since no longer walk can add any.
    """
    ancestors = pin_as_table(
        start_nodes.toDF("node").distinct().withColumn("ancestor", col("node"))
    )
    walks = pin_as_table(edges)
    while walks.rows:
        with ancestors as previous:
            ancestors = pin_as_table(
                previous.frame.union(_extend_paths(previous, walks)).distinct()
            )
        if ancestors.rows == previous.rows:
            break
        with walks as previous_walks:
            walks = pin_as_table(
                _extend_paths(previous_walks, previous_walks).distinct()
            )
    walks.release()
    return ancestors


def place_ancestors(locations: DataFrame) -> DataFrame:
    """Return every ``ancestor`` that contains each ``place``, using containment links in either direction."""
    closure = transitive_closure(
        get_bidirectional_pairs(locations, ids.CONTAINED_BY, ids.CONTAINS)
    )
    return closure.frame.withColumnRenamed("node", "place")


def ancestor_counts(people: DataFrame) -> DataFrame:
    """Count ``ancestors`` and ``generations`` for each person with a parent, and flag who is their own ancestor."""
    # The closure is much larger than the edge list, so compute it on integer surrogate keys instead of string ids.
    edges = raw_edges = pin(
        get_bidirectional_pairs(people, ids.PARENTS, ids.CHILDREN)
    ).frame
    persons = raw_edges.select(
        explode(array("subject", "object")).alias("person")
    ).distinct()
    id_mapping = pin(persons.withColumn("node", monotonically_increasing_id()))
    for id_col, surrogate_col in (("subject", "node"), ("object", "parent")):
        edges = balanced_join(
            edges, id_mapping.renamed(id_col, surrogate_col), id_col, profile=raw_edges
        )
    is_not_self = col("ancestor") != col("node")
    counts = (
        transitive_closure(edges.select("node", "parent"))
        .frame.groupBy("node")
        .agg(
            count_if(is_not_self).alias("ancestors"),
            F.max(when(is_not_self, col("depth")).otherwise(0)).alias("generations"),
            bool_or(~is_not_self).alias("own_ancestor"),
        )
    )
    return balanced_join(counts, id_mapping, "node", profile=id_mapping.frame).select(
        "person", *counts.columns[1:]
    )


def births_by_region(people: DataFrame, locations: DataFrame) -> DataFrame:
    """Count distinct people born in each place, both directly (``born_here``) and at any depth (``born_within``)."""
    ancestors, births, names = run_concurrently(
        people.sparkSession,
        lambda: find_ancestors(
            filter_by_predicates(people, ids.BIRTH_PLACE).select("object"),
            get_distinct_pairs(locations, ids.CONTAINED_BY),
        ),
        lambda: _group_by_birthplace(people),
        lambda: pin(get_display_names(locations).toDF("place", "name")),
    )
    direct_births = when(col("ancestor") == col("node"), col("people")).otherwise(0)
    regions = (
        tiled_join(births, ancestors, "node")
        .groupBy(col("ancestor").alias("place"), "group")
        .agg(F.max("people").alias("people"), F.max(direct_births).alias("here"))
        .groupBy("place")
        .agg(F.sum("here").alias("born_here"), F.sum("people").alias("born_within"))
    )
    with_names = balanced_join(regions, names, "place", "left", profile=names.frame)
    return with_names.select("place", "name", "born_here", "born_within")


def _extend_paths(pairs: Pinned, walks: Pinned) -> DataFrame:
    """Extend each pair with every walk that starts at its end node, returning ``(node, ancestor)``."""
    return tiled_join(
        pairs.renamed("node", "via"), walks.renamed("via", "ancestor"), "via"
    ).select("node", "ancestor")


def _group_by_birthplace(people: DataFrame) -> Pinned:
    """Pre-aggregate births into ``(node, group, people)``, with every person in exactly one group.

    People with a single birthplace are rolled up the hierarchy as one count per place. Only people with multiple
    birthplaces could be double-counted, so each of them gets a separate group.
    """
    births = pin(
        get_distinct_pairs(people, ids.BIRTH_PLACE).toDF("person", "node")
    ).frame
    multi_birthplace = births.groupBy("person").count().where(col("count") > 1)
    has_multiple = col("count").isNotNull()
    group = when(has_multiple, concat(lit("person "), "person")).otherwise(
        concat(lit("place "), "node")
    )
    flagged = balanced_join(births, multi_birthplace, "person", "left")
    return pin(
        flagged.groupBy("node", group.alias("group")).agg(count("*").alias("people"))
    )
