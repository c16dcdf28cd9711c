"""Tests that Naive Bayes predictions match brute force without scoring every (case, label) pair."""

import math
import random
from collections import Counter
from unittest.mock import patch

import pytest

from tests.support import rows
from triplemill.learning import bayes
from triplemill.scale.frames import literal_table
from triplemill.scale.pinning import pin


def test_predictions_match_brute_force_without_scoring_all_pairs(spark):
    rng = random.Random(0)
    features = {
        f"m.{index}x": {f"f{rng.randrange(400)}" for _ in range(index % 3)}
        for index in range(300)
    }
    labels = {
        case: f"label {int(rng.paretovariate(0.5))}" for case in list(features)[:200]
    }
    label_counts = Counter(labels.values())
    cooccurrences = Counter(
        (feature, label)
        for case, label in labels.items()
        for feature in {"", *features[case]}
    )

    def predict(case: str) -> tuple:
        def score(label: str) -> int:
            prior = label_counts[label] / len(labels)
            log_lifts = [
                math.log1p(cooccurrences[feature, label] / prior / bayes.SMOOTHING)
                for feature in {"", *features[case]}
            ]
            return sum(round(1e6 * weight) for weight in [math.log(prior), *log_lifts])

        best, runner_up, *_ = sorted(
            label_counts, key=lambda label: (-score(label), label)
        )
        return best, pytest.approx(
            1 / (1 + math.exp((score(runner_up) - score(best)) / 1e6))
        )

    with patch.object(
        bayes, "_best_labels", wraps=bayes._best_labels
    ) as best_labels_spy:
        result = bayes.classify(
            pin(
                literal_table(
                    spark,
                    zip(features, features, strict=True),
                    "id string, case string",
                )
            ),
            literal_table(
                spark,
                [
                    (c, f)
                    for c, case_features in features.items()
                    for f in case_features
                ],
                "case string, feature string",
            ),
            literal_table(spark, labels.items(), "id string, label string"),
        )
    assert {row[0]: row[2:] for row in rows(result.predictions)} == {
        case: predict(case) for case in features
    }
    assert (
        best_labels_spy.call_args.args[0].count()
        < 4 * len(features)
        < len(features) * len(label_counts) / 8
    )
