"""Shared helpers for querying a fact table. All of them tolerate duplicate rows and nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def filter_by_predicates(facts: DataFrame, *predicates: str) -> DataFrame:
    """Return rows with the given predicates and a non-null subject and object, keeping duplicates."""
    is_complete = col("subject").isNotNull() & col("object").isNotNull()
    return facts.where(col("predicate").isin(*predicates) & is_complete).select(
        "subject", "predicate", "object"
    )


def get_distinct_pairs(facts: DataFrame, *predicates: str) -> DataFrame:
    """Return the distinct ``(subject, object)`` pairs for the given predicates."""
    return (
        filter_by_predicates(facts, *predicates).select("subject", "object").distinct()
    )


def get_bidirectional_pairs(
    facts: DataFrame, predicate: str, inverse_predicate: str
) -> DataFrame:
    """Return the distinct ``(subject, object)`` pairs of a relation, swapping those stated by its inverse."""
    is_forward = col("predicate") == predicate
    subject_col = col("subject")
    object_col = col("object")
    pair_cols = when(is_forward, subject_col).otherwise(object_col), when(
        is_forward, object_col
    ).otherwise(subject_col)
    return (
        filter_by_predicates(facts, predicate, inverse_predicate)
        .select(*pair_cols)
        .toDF("subject", "object")
        .distinct()
    )


def get_subjects_by_predicate_prefix(facts: DataFrame, prefix: str) -> DataFrame:
    """Return the distinct subjects that have a predicate starting with ``prefix``."""
    return (
        facts.where(col("predicate").startswith(prefix))
        .select("subject")
        .dropna()
        .distinct()
    )


def get_display_names(facts: DataFrame) -> DataFrame:
    """Return ``(id, name)`` for each named subject, taking the minimum name if its rows conflict."""
    named_subjects = facts.select("subject", "subject_name").dropna()
    return (
        named_subjects.groupBy("subject").agg(F.min("subject_name")).toDF("id", "name")
    )


def object_for_predicate(predicate: str) -> Column:
    """Return the object for rows matching ``predicate`` and null otherwise, for conditional aggregation."""
    return when(col("predicate") == predicate, col("object"))
