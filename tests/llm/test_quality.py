"""Test the quality filter's counts, distances and keep/reject decisions. All junk texts are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, split, trim

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, column, documents, prose
from triplemill.llm.quality import (
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    judge_quality,
)
from triplemill.scale.frames import literal_table

CLEAN_TEXTS = [prose(seed, 60 + 10 * seed) for seed in range(60)]
JUNK_TEXTS = [
    " ".join(f"{word}$$$" for word in prose(100).split()),
    " ".join(f"{word}!!" for word in prose(101).upper().split()),
    " | ".join(word for word in prose(102).split() if len(word) > 5),
    " ".join(map(str, range(1000, 1200))),
]


def distance(left, right) -> float:
    p, q = (np.array(counts) / sum(counts) for counts in (left, right))
    return (
        sum(
            probs[probs > 0] @ np.log2(2 * probs[probs > 0] / (p + q)[probs > 0]) / 2
            for probs in (p, q)
        )
        ** 0.5
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(documents(spark, CLEAN_TEXTS + JUNK_TEXTS))


def test_counts_match_python_implementation(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices("aab#é    \n\r", k=3 * seed))
            for seed in range(150)
        ),
    ]
    count_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = sorted(
        judge_quality(documents(spark, texts), references)
        .select("doc_id", *count_cols, "kept")
        .collect()
    )
    assert [row[1:-1] for row in actual] == list(map(plain.quality_counts, texts))
    assert not any(row.base_failed and row.kept for row in actual)


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_distributions(
    spark,
):
    pairs = [
        ([1, 2], [2, 4]),
        ([1, 0], [0, 5]),
        ([3, 1, 0], [1, 1, 2]),
        ([0, 0], [1, 1]),
        (None, [1]),
    ]
    df = literal_table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, p array<int>, q array<int>",
    )
    actual = column(
        df.withColumn("distance", jensen_shannon_distance(df.p, df.q)), "distance"
    )
    assert actual == [0.0, 1.0, pytest.approx(distance(*pairs[2])), None, None]


def test_distances_use_language_reference_distributions(spark, references):
    (reference,) = references.languages.frame.collect()
    assert {"the", "of", "and"} < set(reference.words) and sum(
        reference.shares
    ) == pytest.approx(1)
    text = "Of the\tthe 42 Été, of €!"
    (row,) = judge_quality(documents(spark, [text]), references).collect()
    word_counts = Counter(text.split())
    assert row.word_distance == pytest.approx(
        distance(
            [*(word_counts[word] for word in reference.words), 4], reference.shares
        )
    )
    assert row.character_distance == pytest.approx(
        distance([11, 6, 2, 2, 1, 1, 1], reference.characters)
    )


def test_filter_is_robust_when_a_third_of_rows_are_duplicate_junk(huge):
    junk = JUNK_TEXTS + ["BUY now " * 100] * 30
    assert column(judge_quality(documents(huge, CLEAN_TEXTS + junk)), "kept") == [
        True
    ] * len(CLEAN_TEXTS) + [False] * len(junk)


def test_filter_is_robust_when_duplicate_junk_outnumbers_clean_texts(spark):
    assert (
        column(
            judge_quality(documents(spark, CLEAN_TEXTS + JUNK_TEXTS[:1] * 200)), "kept"
        )
        == [True] * 60 + [False] * 200
    )


def test_rejects_junk_with_typical_characters_but_no_common_words(spark, references):
    caesar_shift = str.maketrans(
        string.ascii_lowercase, string.ascii_lowercase[1:] + "a"
    )
    junk = [
        prose(200, num_words).translate(caesar_shift) for num_words in (50, 200, 2000)
    ]
    rows = sorted(
        judge_quality(documents(spark, CLEAN_TEXTS + junk), references).collect()
    )
    assert all(row.character_distance < 0.1 for row in rows)
    assert [row.kept for row in rows] == [True] * len(CLEAN_TEXTS) + [False] * len(junk)


@pytest.mark.parametrize("lang", [None, "rare"])
def test_language_without_references_falls_back_to_character_distance(
    spark, references, lang
):
    rows = sorted(
        judge_quality(
            documents(spark, [CLEAN_TEXTS[0], JUNK_TEXTS[1]], lang), references
        ).collect()
    )
    assert [(row.kept, row.word_distance) for row in rows] == [
        (True, None),
        (False, None),
    ]


def test_only_count_rules_apply_without_reference_data(spark):
    assert column(
        judge_quality(documents(spark, [JUNK_TEXTS[0], "too short"])), "kept"
    ) == [True, False]


@pytest.mark.parametrize("clean", [6, 17, 20])
def test_low_resource_languages_use_both_character_and_word_checks(spark, clean):
    caesar_shift = str.maketrans(
        string.ascii_lowercase, string.ascii_lowercase[1:] + "a"
    )
    texts = [
        *CLEAN_TEXTS[-clean:],
        JUNK_TEXTS[1],
        prose(200, 500).translate(caesar_shift),
    ]
    assert (
        column(judge_quality(documents(spark, texts)), "kept")
        == [True] * clean + [False] * 2
    )


def test_filter_is_robust_when_near_duplicate_junk_outnumbers_clean_texts(spark):
    words = JUNK_TEXTS[0].split()
    near_duplicates = [
        " ".join([*words[:i], f"{i}$$$", *words[i + 1 :]]) for i in range(0, 180, 3)
    ]
    assert (
        column(
            judge_quality(documents(spark, CLEAN_TEXTS[:40] + near_duplicates)), "kept"
        )
        == [True] * 40 + [False] * 60
    )


def test_references_and_decisions_match_python_implementation(spark):
    texts = [
        *CLEAN_TEXTS[:30],
        *(
            f"{text} {JUNK_TEXTS[n % 4][: 40 * n]}"
            for n, text in enumerate(CLEAN_TEXTS[:3] * 10)
        ),
    ]
    df = documents(spark, texts).withColumn("w", split(trim("text"), " "))
    minhash_expr = (
        "array_min(transform(w, (x, n) -> hash(x, get(w, n + 1), get(w, n + 2))))"
    )
    folds = np.array(
        column(df.withColumn("fold", expr(f"pmod({minhash_expr}, 3)")), "fold")
    )
    char_classes = "[a-z]", " ", "[A-Z]", "[0-9]", "[.]", "!", "[$|]"
    char_counts = np.array(
        [[len(re.findall(pattern, text)) for pattern in char_classes] for text in texts]
    )
    freqs = (char_counts / char_counts.sum(axis=1, keepdims=True)).round(3)
    ref_char_freqs = np.median(
        [np.median(freqs[folds == fold], axis=0) for fold in range(3)], axis=0
    )
    word_counts = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*word_counts))
    freqs = np.array(
        [
            [counts[word] / counts.total() for word in vocabulary]
            for counts in word_counts
        ]
    )
    fold_sums = np.array([freqs[folds == fold].sum(axis=0) for fold in range(3)])
    top_word_indices = np.argsort(-np.median(fold_sums, axis=0), kind="stable")[:16]
    ref_word_freqs = np.median(
        fold_sums[:, top_word_indices] / np.bincount(folds)[:, None], axis=0
    )

    def should_keep(doc_id: int) -> bool:
        def threshold_ratio(observed: float, limit: float, bins: int) -> float:
            return observed**2 / (
                limit**2 * (1 + 3 / 60)
                + bins / (8 * np.log(2) * word_counts[doc_id].total())
            )

        word_freqs = freqs[doc_id, top_word_indices]
        word_distance = distance(
            [*word_freqs, 1 - word_freqs.sum()],
            [*ref_word_freqs, 1 - ref_word_freqs.sum()],
        )
        deficit_ratio = threshold_ratio(
            word_distance,
            0.6 * distance([0, 1], [ref_word_freqs.sum(), 1 - ref_word_freqs.sum()]),
            16,
        ) * (word_freqs.sum() < ref_word_freqs.sum())
        return (
            threshold_ratio(distance(char_counts[doc_id], ref_char_freqs), 0.25, 7)
            + threshold_ratio(word_distance, 0.6, 16)
            <= 1
            >= deficit_ratio
        )

    actual = column(judge_quality(df), "kept")
    assert actual == list(map(should_keep, range(60))) and 30 < sum(actual) < 60


def test_word_frequency_ties_are_broken_alphabetically(spark):
    texts = [" ".join(random.Random(seed).sample("dcba", 4)) for seed in range(30)]
    (reference,) = fit_references(
        documents(spark, texts), QualityRules(common_words=2)
    ).languages.frame.collect()
    assert reference.words == ["a", "b"]
