"""Resolve redirect chains from replaced ids to their current ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    lit,
    min_by,
    when,
    zeroifnull,
)

from triplemill.scale.joins import KeyProfile, balanced_join
from triplemill.scale.pinning import pin, pin_as_table
from triplemill.schemas import STATEMENT_COLUMNS
from triplemill.vocabulary import DEFAULT_VOCABULARY, REPLACED_BY, Vocabulary


def resolve_replaced_ids(links: DataFrame) -> DataFrame:
    """Return ``(id, current_id, hops)`` for each replaced id. The last two are null if its chain leads to a cycle.

    If an id has several replacements, the one with the lowest ``pos`` is used.
    """
    replacements = links.where(col("predicate") == REPLACED_BY).groupBy(
        col("subject").alias("id")
    )
    return resolve_redirect_chains(
        replacements.agg(min_by("object", "pos").alias("target"))
    )


def resolve_redirect_chains(successors: DataFrame) -> DataFrame:
    """Resolve ``(id, target)`` rows, one per id, to the end of each chain, as in :func:`resolve_replaced_ids`.

    Uses pointer jumping, so a chain of n ids takes about log2(n) iterations. Once an iteration resolves no new ids,
    all remaining ids lead to cycles.
    """
    pointers = pin_as_table(
        successors.selectExpr("id", "target", "1L AS hops", "false AS settled")
    )
    num_resolved = 0
    while num_resolved < pointers.rows:
        next_pointers = pointers.renamed(
            "target", "next_target", "next_hops", "next_settled"
        )
        updated = balanced_join(pointers.frame, next_pointers, "target", "left").select(
            "id",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_settled", lit(True)).alias("settled"),
        )
        previous = pointers
        pointers = pin_as_table(updated, settled=count_if("settled"))
        previous.release()
        if pointers.metrics["settled"] == num_resolved:
            break
        num_resolved = pointers.metrics["settled"]
    return pointers.frame.select(
        "id",
        when(col("settled"), col("target")).alias("current_id"),
        when(col("settled"), col("hops")).cast("int").alias("hops"),
    )


def merge_replaced_entities(
    triples: DataFrame,
    redirects: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rewrite subjects and objects to their ``current_id`` from :func:`resolve_replaced_ids`, then deduplicate.

    Replacement links are left unchanged so old ids can still be looked up. Each statement has the minimum ``pos`` and
    the count (``copies``) of its source triples, and is marked ``inherited`` if all of them were rewritten.
    """
    uri_cols = (
        concat(lit(vocabulary.prefix), name, lit(">")).alias(name)
        for name in ("id", "current_id")
    )
    uri_mapping = pin(redirects.dropna(subset="current_id").select(*uri_cols))
    key_profile = KeyProfile(
        triples.select(explode(array("s", "o")).alias("term")), "term"
    )
    for column in "so":
        triples = balanced_join(
            triples,
            uri_mapping.renamed(column, f"new_{column}"),
            column,
            "left",
            key_profile,
        )
    is_changed = (col("p") != vocabulary.term(REPLACED_BY)) & coalesce(
        "new_s", "new_o"
    ).isNotNull()
    rewritten_cols = {
        column: coalesce(when(is_changed, col(f"new_{column}")), column)
        for column in "so"
    }
    return (
        triples.withColumns({**rewritten_cols, "changed": is_changed})
        .groupBy(*STATEMENT_COLUMNS)
        .agg(
            F.min("pos").alias("pos"),
            count("*").alias("copies"),
            every("changed").alias("inherited"),
        )
    )
