"""Infer a schema from the data itself, as opposed to the schema the dump declares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from triplemill.functions import terms
from triplemill.operators.facts import get_distinct_pairs
from triplemill.scale.joins import balanced_join, tiled_left_join
from triplemill.scale.pinning import Workspace, pin
from triplemill.schemas import STATEMENT_COLUMNS
from triplemill.vocabulary import (
    DEFAULT_VOCABULARY,
    OBJECT_TYPE,
    UNIVERSAL_TYPE,
    Vocabulary,
)

_PROPERTY_COLUMNS = ["predicate", "object_kind", "object_type"]


def extract_entity_types(links: DataFrame) -> DataFrame:
    """Return distinct ``(id, type)`` pairs, excluding the universal type that nearly every entity has."""
    return (
        get_distinct_pairs(links, OBJECT_TYPE)
        .toDF("id", "type")
        .where(col("type") != UNIVERSAL_TYPE)
    )


def infer_type_schema(
    triples: DataFrame, types: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count distinct ``statements`` and ``subjects`` per subject type, predicate, object kind and object type.

    A statement is counted once for each combination of subject and object type; untyped terms get a null type.
    ``coverage`` is the fraction of ids of the subject type that have such a statement.
    """
    statements = (
        triples.where(terms.in_namespace("s", vocabulary))
        .select(*STATEMENT_COLUMNS)
        .distinct()
    )
    statement_counts = statements.groupBy(
        terms.local_id("s", vocabulary).alias("subject"),
        terms.short_id("p", vocabulary).alias("predicate"),
        terms.object_kind("o", vocabulary).alias("object_kind"),
        when(
            terms.in_namespace("o", vocabulary), terms.local_id("o", vocabulary)
        ).alias("object"),
    ).agg(count("*").alias("statements"))
    statement_sum = F.sum("statements").alias("statements")

    with Workspace(triples.sparkSession) as workspace:
        types = workspace.pin(types)
        with_object_types = tiled_left_join(
            workspace.pin(statement_counts),
            types.renamed("object", "object_type"),
            "object",
        )
        # Aggregate to one row per subject and property, so counting subjects needs no distinct.
        per_subject = workspace.pin(
            with_object_types.groupBy("subject", *_PROPERTY_COLUMNS).agg(statement_sum)
        )
        with_subject_types = tiled_left_join(
            per_subject, types.renamed("subject", "subject_type"), "subject"
        )
        schema = workspace.pin(
            with_subject_types.groupBy("subject_type", *_PROPERTY_COLUMNS).agg(
                statement_sum, count("*").alias("subjects")
            )
        )
        type_counts = workspace.pin(
            types.frame.groupBy(col("type").alias("subject_type")).count()
        )
        with_type_counts = balanced_join(
            schema.frame, type_counts, "subject_type", "left"
        )
        return pin(
            with_type_counts.select(
                *schema.frame.columns,
                (col("subjects") / col("count")).alias("coverage")
            )
        ).frame
