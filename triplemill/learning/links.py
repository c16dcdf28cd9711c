"""Predict missing links using path rules mined from the graph.

A rule states that a *path* between two entities implies a predicate between them, as in "a person has the
nationality of their parent". A path is one or two links, each traversed in either direction (``^`` marks the inverse).

All paths are counted, but paths through hub nodes are never enumerated. A rule's path count is derived from each
entity's fan-out, and its support from the graph's triangles. Candidate generation expands only the edges that can
reach a subject's top k, which gives the same result as expanding all of them.
"""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    rtrim,
    sequence,
    stack,
    struct,
    when,
)

from triplemill.scale.groups import SkewAwareWindow, top_per_group
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import Pinned, Workspace, pin
from triplemill.session import prefer_shuffled_hash_join

MIN_CONFIDENCE = 0.1

# Pseudo-count of failures added to each rule, to discount rules with low support.
_CONFIDENCE_SMOOTHING = 5

# Placeholder for the second step of a one-hop path.
_IDENTITY_STEP = ""

_LINK_COLUMNS = ["subject", "predicate", "object"]
_RULE_COLUMNS = ["first", "second", "predicate"]


def predict_links(
    links: DataFrame, k: int = 3, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the ``k`` most likely new objects per subject and predicate.

    ``score`` is the best rule's confidence, conditioned on whether the subject already has a value, and ``rule`` is
    that rule's path. Ties are broken by higher object degree, then by smaller id. A rule's overall and conditional
    confidence must both reach ``min_confidence``; with 0, every rule with non-zero support produces predictions.
    """
    with Workspace(links.sparkSession) as workspace, prefer_shuffled_hash_join(
        links.sparkSession
    ):
        links = workspace.pin(
            links.select(*_LINK_COLUMNS).where("subject <> object").distinct()
        )
        inverse_predicate = concat(lit("^"), "predicate")
        bidirectional = stack(
            lit(2), *_LINK_COLUMNS, "object", inverse_predicate, "subject"
        ).alias("start", "step", "end")
        edges = links.frame.select(bidirectional)
        fanouts = workspace.pin(
            edges.groupBy("start", "step").agg(count("*").alias("ways"))
        )
        degrees = workspace.pin(
            fanouts.frame.groupBy("start").agg(F.sum("ways").alias("degree"))
        )
        with_degrees = balanced_join(edges, degrees.renamed("end", "degree"), "end")
        edges = workspace.pin(with_degrees.select(*edges.columns, "degree"))

        value_counts = fanouts.renamed("subject", "predicate", "values")
        rule_support = workspace.pin(
            _count_rule_support(
                links, edges, _find_triangles(edges, workspace), value_counts
            )
        )
        scored_paths = _score_paths(
            edges, fanouts, rule_support, value_counts, min_confidence, workspace
        )

        # The subject itself and its existing values may rank first, so fetch enough targets to leave k candidates.
        target_ranks = sequence(
            lit(1).cast("long"), least("ways", col("values") + k + 1)
        )
        expanded_paths = scored_paths.withColumn("place", explode(target_ranks))
        candidates = balanced_join(
            expanded_paths,
            _rank_path_targets(edges.frame, degrees.frame),
            ["middle", "second", "place"],
        )
        path = rtrim(concat_ws(" ", "first", "second"))
        best_per_link = (
            candidates.where("subject <> object")
            .groupBy(*_LINK_COLUMNS)
            .agg(
                F.min(
                    struct((-col("score")).alias("loss"), path.alias("rule"), "degree")
                ).alias("best")
            )
        )
        # The join key is now unique on both sides, so there is no skew.
        new_links = best_per_link.join(links.frame, _LINK_COLUMNS, "left_anti")
        predictions = new_links.select(
            *_LINK_COLUMNS,
            "best.rule",
            "best.degree",
            (-col("best.loss")).alias("score")
        )
        top_k = top_per_group(
            predictions,
            ["subject", "predicate"],
            [desc("score"), desc("degree"), "object"],
            k,
        )
        return pin(
            top_k.select("subject", "predicate", "rank", "object", "score", "rule")
        ).frame


def _find_triangles(edges: Pinned, workspace: Workspace) -> DataFrame:
    """Return ``(subject, middle, object)`` for all six permutations of every triangle in the graph.

    Each triangle is enumerated from its lowest-degree vertex, which avoids pairing up the neighbours of a hub.
    """
    # Linked entities have an edge in each direction, which together provide the degrees of both endpoints.
    is_ascending = col("start") < col("end")
    is_degree_ascending = F.max(when(~is_ascending, col("degree"))) <= F.max(
        when(is_ascending, col("degree"))
    )
    pairs = edges.frame.groupBy(
        least("start", "end").alias("low"), greatest("start", "end").alias("high")
    )
    oriented = pairs.agg(is_degree_ascending.alias("rising")).selectExpr(
        "if(rising, low, high) start", "if(rising, high, low) end"
    )
    oriented_edges = workspace.pin(oriented)
    wedges = tiled_join(
        oriented_edges.renamed("a", "b"), oriented_edges.renamed("a", "c"), "a"
    )
    triangles = balanced_join(
        wedges, oriented_edges.renamed("b", "c"), ["b", "c"], "left_semi"
    )
    permuted_cols = (vertex for order in permutations("abc") for vertex in order)
    return workspace.pin(triangles).frame.select(
        stack(lit(6), *permuted_cols).alias("subject", "middle", "object")
    )


def _count_rule_support(
    links: Pinned, edges: Pinned, triangles: DataFrame, value_counts: Pinned
) -> DataFrame:
    """Count each rule's support, split by whether the subject has one value (``only``) or more (``several``)."""
    edge_labels = edges.view(edges.frame.drop("degree"))
    two_hop_paths = triangles
    for start, step, end in (
        ("subject", "first", "middle"),
        ("middle", "second", "object"),
    ):
        two_hop_paths = balanced_join(
            two_hop_paths,
            edge_labels.renamed(start, step, end),
            [start, end],
            profile=triangles,
        )
    one_hop_paths = edge_labels.frame.toDF("subject", "first", "object").withColumn(
        "second", lit(_IDENTITY_STEP)
    )
    closed_paths = balanced_join(
        one_hop_paths.unionByName(two_hop_paths.drop("middle")),
        links,
        ["subject", "object"],
        profile=triangles,
    )
    nontrivial_paths = closed_paths.where(
        (col("second") != _IDENTITY_STEP) | (col("first") != col("predicate"))
    )
    with_counts = balanced_join(
        nontrivial_paths, value_counts, ["subject", "predicate"], profile=links.frame
    )
    is_single_valued = col("values") == 1
    return with_counts.groupBy(*_RULE_COLUMNS).agg(
        count_if(is_single_valued).alias("only"),
        count_if(~is_single_valued).alias("several"),
    )


def _build_paths(edges: Pinned, fanouts: Pinned) -> DataFrame:
    """Return one row per first edge and second-hop predicate.

    ``ways`` is the second hop's fan-out, and ``cases`` is the same count excluding the reverse of the first edge.
    """
    first_hops = edges.frame.drop("degree").toDF("subject", "first", "middle")
    two_hop_paths = balanced_join(
        first_hops, fanouts.renamed("middle", "second", "ways"), "middle"
    )
    paths = two_hop_paths.unionByName(
        first_hops.withColumns({"second": lit(_IDENTITY_STEP), "ways": lit(1)})
    )
    # Compare lengths first to skip string concatenation for most paths.
    lengths_differ_by_one = F.abs(octet_length("first") - octet_length("second")) == 1
    is_inverse_step = lengths_differ_by_one & expr(
        "concat('^', first) = second OR concat('^', second) = first"
    )
    return paths.withColumn("cases", col("ways") - is_inverse_step.cast("int")).where(
        "cases > 0"
    )


def _score_paths(
    edges: Pinned,
    fanouts: Pinned,
    rule_support: Pinned,
    value_counts: Pinned,
    min_confidence: float,
    workspace: Workspace,
) -> DataFrame:
    """Return paths with each predicate they imply, the subject's count of existing ``values``, and the ``score``."""
    paths = _build_paths(edges, fanouts)
    single_support = col("only")
    multi_support = col("several")
    totals = workspace.pin(
        paths.groupBy("first", "second").agg(
            F.sum(col("cases").cast("double")).alias("total")
        )
    )
    rules = balanced_join(rule_support.frame, totals, ["first", "second"])
    confident_rules = workspace.pin(
        rules.where(
            (single_support + multi_support) / (col("total") + _CONFIDENCE_SMOOTHING)
            >= min_confidence
        )
    )
    matched_paths = balanced_join(paths, confident_rules, ["first", "second"])
    # Each first edge yields at most one path row per rule, so skewed subjects show up without recomputing the paths.
    skew_profile = balanced_join(
        edges.frame.selectExpr("start AS subject", "step AS first"),
        confident_rules,
        "first",
    )
    with_counts = balanced_join(
        matched_paths,
        value_counts,
        ["subject", "predicate"],
        "left",
        profile=skew_profile,
    )
    rule_matches = workspace.pin(with_counts.fillna(0, "values")).frame

    # A second birthplace is far less likely than a first, so score rules separately for first and additional values.
    has_value = col("values") > 0
    cases_without_value = F.sum(when(has_value, 0.0).otherwise(col("cases")))
    confidences = rule_matches.groupBy(*_RULE_COLUMNS, "only", "several", "total").agg(
        (
            single_support
            / (cases_without_value + single_support + _CONFIDENCE_SMOOTHING)
        ).alias("as_first"),
        (
            multi_support
            / (
                col("total")
                - cases_without_value
                - single_support
                + _CONFIDENCE_SMOOTHING
            )
        ).alias("as_further"),
    )
    with_confidence = balanced_join(
        rule_matches,
        workspace.pin(confidences.drop("only", "several", "total")),
        _RULE_COLUMNS,
    )
    score = when(has_value, col("as_further")).otherwise(col("as_first"))
    confident_paths = with_confidence.withColumn("score", score).where(
        (score > 0) & (score >= min_confidence)
    )
    return confident_paths.select(
        "subject", "middle", *_RULE_COLUMNS, "ways", "values", "score"
    )


def _rank_path_targets(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return ``(middle, second, place, object, degree)``, ranking targets per entity and step in tie-break order."""
    ranked = SkewAwareWindow(
        edges, ["start", "step"], [desc("degree"), "end"]
    ).row_number(edges, "place")
    edge_targets = ranked.select(
        "start", "step", col("place").cast("long"), "end", "degree"
    )
    identity_targets = degrees.select(
        "start", lit(_IDENTITY_STEP), lit(1), "start", "degree"
    )
    return edge_targets.union(identity_targets).toDF(
        "middle", "second", "place", "object", "degree"
    )
