"""Analyze the film collaboration graph. Results are exact for casts of any size.

Only small casts are expanded into pairs, which bounds the number of rows per credit. Large casts are handled by
``scale.crowds``, and the degrees-of-separation search does not generate pairs at all.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    every,
    explode,
    lit,
    min_by,
    struct,
)

from triplemill.operators.facts import get_distinct_pairs
from triplemill.scale.crowds import MAX_SMALL_GROUP_SIZE, split_by_group_size
from triplemill.scale.frames import literal_table, union_all
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import ResidentSide, balanced_join
from triplemill.scale.pinning import pin, pin_all, pin_as_table, pin_to_path
from triplemill.session import clone_session
from triplemill.sources import filesystem
from triplemill.sources.scratch import ScratchFolder
from triplemill.vocabulary import FILM_CREDITS


def film_credits(people: DataFrame) -> DataFrame:
    """Return the distinct ``(person, film)`` pairs for actors, directors, producers and writers."""
    return get_distinct_pairs(people, *FILM_CREDITS).toDF("person", "film")


def top_collaborators(
    credits: DataFrame, k: int = 5, small_cast: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each person's top ``k`` collaborators by ``shared_films``, breaking ties by the smaller id."""
    credits = pin(credits).frame
    small_casts, large_casts = split_by_group_size(credits, small_cast)
    votes = _co_credit_pairs(small_casts).toDF("voter", "choice", "votes")
    if large_casts is not None:
        # Request k + 1, because each person also ranks among the top candidates for their own films.
        votes = large_casts.add_votes(
            votes, large_casts.memberships.frame.toDF("choice", "group"), k + 1
        )
    collaborators = votes.where(col("voter") != col("choice")).toDF(
        "person", "collaborator", "shared_films"
    )
    top_k, film_counts = pin_all(
        top_per_group(
            collaborators, ["person"], [desc("shared_films"), "collaborator"], k
        ),
        credits.groupBy("person").count(),
    )
    with_counts = top_k.frame
    for key in ("person", "collaborator"):
        with_counts = balanced_join(
            with_counts,
            film_counts.renamed(key, f"{key}_films"),
            key,
            profile=top_k.frame,
        )
    union_size = col("person_films") + col("collaborator_films") - col("shared_films")
    jaccard = (col("shared_films") / union_size).alias("jaccard")
    return with_counts.select("person", "rank", "collaborator", "shared_films", jaccard)


def film_communities(
    credits: DataFrame, iterations: int = 10, small_cast: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return ``(person, community, members)`` using label propagation weighted by shared films.

    Each person starts with their own id as their label. Updates are synchronous: everyone adopts the label with the
    highest weight among their collaborators. The current label gets one extra vote, and the smallest label wins ties.
    """
    credits = pin(credits).frame
    small_casts, large_casts = split_by_group_size(credits, small_cast)
    people = credits.select("person").distinct()
    edges = _co_credit_pairs(small_casts).union(
        people.select("person", "person", lit(1))
    )
    if large_casts is not None:
        # Votes in a large cast are aggregated over all members, so subtract each member's own vote.
        edges = edges.union(
            large_casts.memberships.frame.select("voter", "voter", lit(-1))
        )
    edges, labels = pin_all(edges, people.withColumn("choice", col("person")))

    best_label = min_by("choice", struct(-col("votes"), "choice")).alias("choice")
    with ResidentSide(edges.frame, "other") as neighbors:
        for _ in range(iterations):
            neighbor_labels = neighbors.join(labels.renamed("other", "choice"))
            votes = neighbor_labels.groupBy("voter", "choice").agg(
                F.sum("shared").alias("votes")
            )
            if large_casts is not None:
                # Keep the top two: a voter's label may drop below the runner-up once their own vote is subtracted.
                votes = large_casts.add_votes(
                    votes,
                    large_casts.by_voter.join(labels.renamed("voter", "choice")),
                    2,
                )
            previous, labels = labels, pin_as_table(
                votes.groupBy("voter").agg(best_label)
            )
            previous.release()

    communities = labels.frame.toDF("person", "community")
    sizes = communities.groupBy("community").agg(F.count("*").alias("members"))
    return balanced_join(communities, sizes, "community").select(
        "person", "community", "members"
    )


def degrees_of_separation(credits: DataFrame, origin: str) -> DataFrame:
    """Return each reachable person's distance from ``origin`` in shared films, and their predecessor (``via``).

    Runs a breadth-first search that alternates between people and films. If there are several predecessors, the
    smallest id is used. Each BFS level is written once, as a new partition of the result.
    """
    spark = credits.sparkSession
    pinned_credits = pin_as_table(credits)
    # Both sides keep their partitioning, so AQE has nothing to optimize. Without it, each step can run as one job.
    no_aqe_spark = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    credits = no_aqe_spark.read.schema(credits.schema).parquet(*pinned_credits.paths)
    path = ScratchFolder(spark, "degrees").path
    start = literal_table(no_aqe_spark, [(origin, None)], "person string, via string")
    previous = frontier = pin_to_path(start, filesystem.join(path, "degrees=0"))
    with pinned_credits, ResidentSide(credits, "person") as by_person, ResidentSide(
        credits, "film"
    ) as by_film:
        for degrees in count(1):
            films = (
                by_person.join(frontier, "left_semi")
                .groupBy("film")
                .agg(F.min("person").alias("via"))
            )
            next_frontier = _filter_unvisited(
                by_film.join(films), frontier.union(previous).frame
            )
            previous, frontier = frontier, pin_to_path(
                next_frontier, filesystem.join(path, f"degrees={degrees}")
            )
            if not frontier.rows:
                break
    return (
        spark.read.schema("person string, via string, degrees int")
        .parquet(path)
        .select("person", "degrees", "via")
    )


def _filter_unvisited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the candidates that are not in the last two BFS levels. Earlier levels cannot be reached again."""
    combined = union_all([candidates.select("person", "via"), visited.select("person")])
    flagged = combined.groupBy("person").agg(
        F.min("via").alias("via"), every(col("via").isNotNull()).alias("new")
    )
    return flagged.where("new").drop("new")


def _co_credit_pairs(small_casts: DataFrame) -> DataFrame:
    """Count shared films as ``(voter, other, shared)`` from ``(voter, group)`` rows already limited to small casts."""
    return (
        small_casts.groupBy("group")
        .agg(collect_list("voter").alias("cast"))
        .withColumn("voter", explode("cast"))
        .select("voter", explode("cast").alias("other"))
        .where(col("voter") != col("other"))
        .groupBy("voter", "other")
        .agg(F.count("*").alias("shared"))
    )
