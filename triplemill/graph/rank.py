"""Score the importance of entities with PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from triplemill.scale.joins import ResidentSide, balanced_join
from triplemill.scale.pinning import Pinned, Workspace, pin

# Adjacency lists are split into chunks of about this size, so a high-degree node does not produce one oversized row.
_TARGETS_PER_ROW = 500


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(id, score, in_degree, out_degree)``, ignoring duplicate edges and self-loops.

    Scores are initialized uniformly and sum to 1. The scores of dangling nodes are redistributed across all nodes.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    raw_edges = links.select("subject", "object").toDF("id", "target")
    with Workspace(links.sparkSession) as workspace:
        edges = workspace.pin(
            raw_edges.where(col("id") != col("target")).distinct()
        ).frame
        nodes = workspace.pin(_compute_degrees(edges))
        num_nodes = max(nodes.rows, 1)

        inflow = scores = nodes.view(
            nodes.frame.select("id", lit(1 / num_nodes).alias("score"))
        )
        with ResidentSide(
            workspace.pin(_build_adjacency_lists(edges, nodes)).frame, "id"
        ) as adjacency:
            for _ in range(iterations):
                previous, inflow = inflow, workspace.pin(
                    _propagate_scores(adjacency.join(scores)), total=F.sum("inflow")
                )
                previous.release()
                # The score not propagated along any edge is the total score of the dangling nodes.
                dangling_mass = 1 - (inflow.metrics["total"] or 0)
                score = (
                    col("inflow") * damping
                    + (1 - damping + damping * dangling_mass) / num_nodes
                )
                scores = inflow.view(inflow.frame.select("id", score.alias("score")))
        return pin(
            balanced_join(nodes.frame, scores, "id").select(
                "id", "score", "in_degree", "out_degree"
            )
        ).frame


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("id", "target")).alias("incoming", "id"))
    degrees = F.sum("incoming").alias("in_degree"), count_if(
        col("incoming") == 0
    ).alias("out_degree")
    return endpoints.groupBy("id").agg(*degrees)


def _build_adjacency_lists(edges: DataFrame, nodes: Pinned) -> DataFrame:
    """Build chunked adjacency lists, each starting with its source so a node without incoming edges keeps a row."""
    bucket = pmod(xxhash64("target"), ceil(col("out_degree") / _TARGETS_PER_ROW))
    grouped = balanced_join(edges, nodes, "id").groupBy(
        "id", "out_degree", bucket.alias("part")
    )
    receivers = concat(array("id"), collect_list("target"))
    return grouped.agg(receivers.alias("receivers")).drop("part")


def _propagate_scores(scored: DataFrame) -> DataFrame:
    contributions = scored.selectExpr(
        "posexplode(receivers) AS (position, id)", "score / out_degree AS share"
    )
    return contributions.groupBy("id").agg(
        expr("sum(if(position = 0, 0, share)) AS inflow")
    )
