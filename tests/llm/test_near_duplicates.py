"""Test that the Jaccard similarity join finds the same pairs and groups as a brute-force comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from triplemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from triplemill.llm.prefix_join import overlap_upper_bound
from triplemill.llm.shingles import build_rarity_ordered_sets
from triplemill.scale.frames import literal_table
from triplemill.scale.pinning import Workspace


def make_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate texts by replacing, inserting or deleting a word in earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [prose(seed + length, length).split() for length in (8, 30, 45, 60, 90)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["x", "Y", "y", "É", "é"], k=rng.randint(0, 1)
        )
        texts.append(words)
    return [" ".join(words) for words in texts]


def expected_groups(
    texts: list[str | None], width: int = 5, percent: int = 80
) -> list[tuple[int, int, int]]:
    groups = plain.components(dict(enumerate(texts)), width, percent)
    return [
        (doc_id, len(plain.shingle_set(text, width)), groups[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("session", "width", "percent"), [("spark", 5, 80), ("huge", 2, 90)]
)
def test_groups_match_brute_force(request, session, width, percent):
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "a b c",
        "A  b\nc",
        "a b c d",
        *make_near_duplicate_texts(width, 400),
    ]
    docs_df = documents(request.getfixturevalue(session), texts)
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(width, percent, block_bytes=40_000)
    )
    assert sorted(map(tuple, groups_df.collect())) == expected_groups(
        texts, width, percent
    )


@pytest.mark.parametrize(
    "max_fan", [100, 4, 3], ids=["one hop", "two hops", "three hops"]
)
def test_shingle_sets_are_ordered_by_global_document_frequency(spark, max_fan):
    texts = [*make_near_duplicate_texts(3, 200), "", *[prose(9)] * 100]
    keyed_df = documents(spark, texts).select(
        col("text").cast("binary").alias("key"), "text"
    )
    actual = build_rarity_ordered_sets(
        keyed_df, parts=14, max_fan=max_fan, width=5, percent=1
    ).collect()
    doc_freqs = Counter(
        shingle for text in set(texts) for shingle in plain.shingle_set(text)
    )
    assert sorted(row.key.decode() for row in actual) == sorted(set(texts))
    for row in actual:
        log2_freqs = sorted(
            (doc_freqs[shingle] - 1).bit_length()
            for shingle in plain.shingle_set(row.key.decode())
        )
        assert [token >> 57 for token in row.shared] == list(filter(None, log2_freqs))


def test_pairs_match_brute_force_including_at_threshold(spark):
    texts = [
        *dict.fromkeys(make_near_duplicate_texts(7, 300)),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    actual = similar_pairs(
        documents(spark, texts), SimilarityConfig(block_bytes=10_000)
    ).collect()
    assert sorted(((a, b), jaccard) for a, b, jaccard in actual) == sorted(
        plain.find_similar_pairs(dict(enumerate(texts))).items()
    )
    assert (len(texts) - 2, len(texts) - 1, 0.8) in map(tuple, actual)


def test_large_group_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    verified_pairs, original_pin = [], Workspace.pin

    def spy_pin(workspace, frame, **metrics):
        table = original_pin(workspace, frame, **metrics)
        verified_pairs.extend(
            table.frame.select("a", "b").collect() if "linked" in frame.columns else ()
        )
        return table

    monkeypatch.setattr(Workspace, "pin", spy_pin)
    words = prose(1, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1000)
    ]
    shared_passage_texts = [
        f"{prose(seed, 40)} {prose(2, 100)}" for seed in range(10, 1010)
    ]
    actual = find_near_duplicate_groups(
        documents(spark, near_duplicates + shared_passage_texts)
    ).collect()
    assert all(
        row.component_id == (0 if row.doc_id < len(near_duplicates) else row.doc_id)
        for row in actual
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, ""),
        (8, ""),
        (9, None),
        (None, "alone"),
        (5, "b"),
    ]
    deduped_df = drop_near_duplicates(
        literal_table(
            spark, [(*row, 0) for row in rows], "doc_id long, text string, key int"
        )
    )
    expected = [(5, text), (8, ""), (8, ""), (9, None), (None, "alone"), (5, "b")]
    assert sorted(map(str, map(tuple, deduped_df.collect()))) == sorted(
        str((*row, 0)) for row in expected
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 80), min_size=1), st.sets(st.integers(0, 80), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_filter_bound_is_tight_for_shifted_ranges():
    assert overlap_upper_bound(np.arange(100), np.arange(60, 160)) == 40
