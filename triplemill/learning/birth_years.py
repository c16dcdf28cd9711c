"""Estimate birth years from other years associated with a person.

A feature is any year on the person or on a linked entity, such as their death, a parent's birth or their first
film. For each feature kind, the median offset to the birth year and its spread are learned from people with known
birth dates. The final estimate is the precision-weighted mean of the per-feature estimates, excluding outliers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    median,
    percentile,
    rint,
    stack,
    when,
)

from triplemill.functions.dates import valid_year
from triplemill.learning.holdout import PredictionResult, is_held_out
from triplemill.operators.facts import object_for_predicate
from triplemill.scale.frames import run_concurrently
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin
from triplemill.vocabulary import BIRTH_DATE, PERSON_PREFIX

# Divided by a feature kind's number of training examples and added to its spread, to down-weight rare kinds.
_MAX_UNCERTAINTY_YEARS = 60

# An estimate is dropped as an outlier if it is more than this many spreads from the person's weighted median.
_OUTLIER_THRESHOLD = 3


def estimate_birth_years(people: DataFrame, events: DataFrame) -> PredictionResult:
    """Return ``(subject, held_out, known_year, estimated_year)``. A person's own birth date is never a feature."""
    persons, features = run_concurrently(
        people.sparkSession,
        lambda: _prepare_persons(people),
        lambda: pin(_extract_year_features(people, events)),
    )
    training = persons.view(persons.frame.where(~col("held_out")).dropna())
    examples = balanced_join(features.frame, training, "subject")
    # Differences between four-digit years have low cardinality, so exact percentiles need little memory.
    quartiles = percentile(col("known_year") - col("year"), [0.25, 0.5, 0.75])
    model = examples.groupBy("kind").agg(
        quartiles[1].alias("offset"),
        (quartiles[2] - quartiles[0] + 1 + _MAX_UNCERTAINTY_YEARS / count("*")).alias(
            "spread"
        ),
    )
    estimates = _combine_estimates(balanced_join(features.frame, model, "kind"))

    estimate = coalesce("estimate", lit(persons.metrics["typical"]).cast("double"))
    error = when(
        col("held_out"), rint(F.abs(col("estimated_year") - col("known_year")))
    )
    result = pin(
        persons.frame.join(estimates, "subject", "left").select(
            "subject", "held_out", "known_year", estimate.alias("estimated_year")
        ),
        held_out=count(error),
        median_absolute_error=median(error),
    )
    return PredictionResult(result.frame, result.metrics)


def _prepare_persons(people: DataFrame) -> Pinned:
    persons = (
        people.where(
            col("subject").isNotNull() & col("predicate").startswith(PERSON_PREFIX)
        )
        .groupBy("subject")
        .agg(F.min(valid_year(object_for_predicate(BIRTH_DATE))).alias("known_year"))
        .withColumn("held_out", is_held_out("subject"))
    )
    return pin(persons, typical=median(when(~col("held_out"), col("known_year"))))


def _extract_year_features(people: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(subject, kind, year)`` with the earliest year per subject and feature kind."""
    is_birth = col("predicate").endswith("date_of_birth")
    is_usable = ~(is_birth & is_held_out("subject"))
    facts = people.select("subject", "predicate", "object").dropna().where(is_usable)
    years = pin(
        facts.union(
            events.select("subject", "predicate", "date").dropna().where(is_usable)
        )
        .withColumn("year", valid_year("object"))
        .where(col("year").isNotNull())
        .groupBy("subject", "predicate")
        .agg(F.min("year").alias("year"))
    )
    direct_features = years.frame.where(~is_birth).withColumnRenamed(
        "predicate", "kind"
    )

    inverse_predicate = concat(lit("^"), "predicate")
    bidirectional = stack(
        lit(2), "subject", "predicate", "object", "object", inverse_predicate, "subject"
    )
    links = facts.select(bidirectional.alias("subject", "relation", "other"))
    neighbour_years = balanced_join(
        links, years.renamed("other", "predicate", "year"), "other"
    )
    neighbour_features = (
        neighbour_years.where(col("subject") != col("other"))
        .groupBy("subject", concat_ws(" ", "relation", "predicate").alias("kind"))
        .agg(F.min("year").alias("year"))
    )
    return direct_features.union(neighbour_features)


def _combine_estimates(features: DataFrame) -> DataFrame:
    """Return each person's weighted mean of the estimates (one per feature kind) near their weighted median."""
    # Weights are integers and estimates are multiples of 0.5, so sums are exact regardless of row order.
    weight = ceil(1e6 / F.pow("spread", 2))
    estimates = features.withColumns(
        {"guess": col("year") + col("offset"), "weight": weight}
    )
    subject_window = Window.partitionBy("subject")
    in_upper_half = F.sum("weight").over(subject_window.orderBy("guess")) * 2 >= F.sum(
        "weight"
    ).over(subject_window)
    with_median = estimates.withColumn(
        "upper", when(in_upper_half, col("guess"))
    ).withColumn("middle", F.min("upper").over(subject_window))
    inliers = with_median.where(
        F.abs(col("guess") - col("middle")) <= col("spread") * _OUTLIER_THRESHOLD
    )
    weighted_mean = F.sum(col("guess") * col("weight")) / F.sum("weight")
    return inliers.groupBy("subject").agg(weighted_mean.alias("estimate"))
