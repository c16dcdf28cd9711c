"""Naive Bayes classifier that stores its model as a DataFrame to support high-cardinality features and labels.

Weights are fixed-point integers, so sums and predictions are deterministic regardless of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    min_by,
    rint,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from triplemill.learning.holdout import PredictionResult, is_held_out
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import Pinned, pin, pin_all

# Pseudo-count added to each feature, distributed across labels in proportion to their priors.
SMOOTHING = 4.0

_FIXED_POINT_SCALE = 1_000_000

# Constant feature added to every case. Its weights are the log priors of the labels.
_BIAS_FEATURE = ""


def classify(
    entities: Pinned, features: DataFrame, labels: DataFrame
) -> PredictionResult:
    """Predict a label for each entity, training on the distinct ``(id, label)`` rows that are not held out.

    ``entities`` is ``(id, case)`` and ``features`` is ``(case, feature)``, so entities with identical features can
    share a case and be scored once. Predictions are ``(id, held_out, label, confidence)``. The label is null
    only if there are no training labels, and the confidence is its probability normalized over the top two labels.
    """
    bias_features = entities.frame.select("case", lit(_BIAS_FEATURE))
    features, labelled = pin_all(
        features.union(bias_features).distinct(),
        balanced_join(labels, entities, "id", "left"),
    )
    model = _train(features, labelled.frame.where(~is_held_out("id")))
    case_predictions = pin(_best_labels(_score_labels(features, pin(model))))
    predictions = balanced_join(
        entities.frame, case_predictions, "case", "left"
    ).select(
        "id",
        is_held_out("id").alias("held_out"),
        "label",
        zeroifnull("confidence").alias("confidence"),
    )
    return PredictionResult(
        predictions,
        _compute_accuracy(
            case_predictions, labelled.frame.where(is_held_out("id")).dropna()
        ),
    )


def _train(features: Pinned, labelled: DataFrame) -> DataFrame:
    """Return ``(feature, label, weight)`` for every observed pair. Unobserved pairs have a weight of exactly 0."""
    examples = pin(labelled.groupBy("case", "label").count(), total=F.sum("count"))
    prior = F.sum("count") / (examples.metrics["total"] or 1)
    priors = pin(examples.frame.groupBy("label").agg(prior.alias("share")))
    cooccurrences = (
        tiled_join(features, examples, "case")
        .groupBy("feature", "label")
        .agg(F.sum("count").alias("count"))
    )
    weight = _to_fixed_point(log1p(col("count") / (col("share") * SMOOTHING)))
    weights = balanced_join(cooccurrences, priors, "label").select(
        "feature", "label", weight.alias("weight")
    )
    return weights.union(
        priors.frame.select(lit(_BIAS_FEATURE), "label", _to_fixed_point(log("share")))
    )


def _score_labels(features: Pinned, model: Pinned) -> DataFrame:
    """Return ``(case, label, score)`` for labels observed with a case's features and the two with the highest priors.

    Feature weights are non-negative, so no other label can rank in the top two.
    """
    is_bias = col("feature") == _BIAS_FEATURE
    log_priors = pin(
        model.frame.where(is_bias).groupBy("label").agg(F.sum("weight").alias("start"))
    )
    top_labels = [
        row.label for row in log_priors.frame.orderBy(desc("start"), "label").take(2)
    ]
    top_label_col = explode(
        lit(top_labels).cast(ArrayType(log_priors.frame.schema["label"].dataType))
    )
    feature_weights = tiled_join(
        features.view(features.frame.where(~is_bias)), model, "feature"
    )
    default_candidates = features.frame.where(is_bias).select(
        "case", top_label_col, lit(0)
    )
    candidates = feature_weights.select("case", "label", "weight").union(
        default_candidates
    )
    weight_sums = pin(
        candidates.groupBy("case", "label").agg(F.sum("weight").alias("lift"))
    ).frame
    return balanced_join(weight_sums, log_priors, "label").withColumn(
        "score", col("start") + col("lift")
    )


def _best_labels(scores: DataFrame) -> DataFrame:
    top_two = top_per_group(scores, ["case"], [desc("score"), "label"], 2)
    odds_against = when(
        count("*") == 2, exp((F.min("score") - F.max("score")) / _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return top_two.groupBy("case").agg(
        min_by("label", "rank").alias("label"),
        (1 / (1 + odds_against)).alias("confidence"),
    )


def _compute_accuracy(
    predictions: Pinned, ground_truth: DataFrame
) -> dict[str, float | None]:
    is_correct = F.max(col("confidence").isNotNull().cast("int")).alias("right")
    evaluated = (
        balanced_join(ground_truth, predictions, ["case", "label"], "left")
        .groupBy("id")
        .agg(is_correct)
    )
    return (
        evaluated.agg(count("*").alias("held_out"), avg("right").alias("accuracy"))
        .first()
        .asDict()
    )


def _to_fixed_point(value: Column) -> Column:
    return rint(value * _FIXED_POINT_SCALE).cast("long")
