"""Tests that KD-tree vector search exactly matches a brute-force comparison of all pairs."""

import math

import numpy as np
import pytest

from tests.llm import plain
from tests.support import count_shuffled_rows
from triplemill.llm.kdtree import KDTree
from triplemill.llm.vector_search import quantise, find_top_inner_products
from triplemill.scale.frames import literal_table
from triplemill.scale.groups import top_per_group

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search(spark, queries, rows, **options) -> set[tuple]:
    result_df = find_top_inner_products(
        literal_table(spark, queries, VECTORS_SCHEMA),
        literal_table(spark, rows, VECTORS_SCHEMA),
        **options,
    )
    return set(map(tuple, result_df.collect()))


@pytest.mark.parametrize(("width", "spread"), [(2, 2), (3, 1000), (24, 50)])
def test_matches_brute_force_across_shards_and_blocks(spark, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (900, width))
    vectors[::3] = vectors[0]
    rows = dict(enumerate(vectors.tolist(), -100))
    queries = {key: vector for key, vector in rows.items() if key % 25 == 0}
    actual = search(
        spark, queries.items(), rows.items(), k=7, shard_rows=300, block_rows=10
    )
    assert actual == plain.top_inner_products(queries, rows, 7)


def test_score_thresholds_from_earlier_rounds_prune_candidates(spark, monkeypatch):
    candidate_counts = []

    def top_per_group_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return top_per_group(candidates_df, *args)

    monkeypatch.setattr("triplemill.llm.vector_search.top_per_group", top_per_group_spy)
    rows = dict(
        enumerate(np.random.default_rng(0).integers(-999, 999, (3000, 8)).tolist())
    )
    queries = {key: rows[key] for key in range(10)}
    assert search(
        spark, queries.items(), rows.items(), k=3, shard_rows=10
    ) == plain.top_inner_products(queries, rows, 3)
    # The rounds end at 1, 16, 256 and 300 shards. Without thresholds, each shard would return three candidates per query.
    assert len(candidate_counts) == 4 and sum(candidate_counts) < 150 * len(queries)


def test_each_vector_is_shuffled_once_regardless_of_block_count(spark, monkeypatch):
    shuffled_row_counts = []

    def top_per_group_spy(candidates_df, *args):
        candidates_df.collect()
        shuffled_row_counts.append(count_shuffled_rows(candidates_df, holding="vector"))
        return top_per_group(candidates_df, *args)

    monkeypatch.setattr("triplemill.llm.vector_search.top_per_group", top_per_group_spy)
    rows = dict(
        enumerate(np.random.default_rng(0).integers(-99, 99, (300, 4)).tolist())
    )
    vectors_df = literal_table(spark, rows.items(), VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS shard", "3 AS floor"
    )
    actual = find_top_inner_products(
        vectors_df, vectors_df, k=2, shard_rows=60, block_rows=5
    ).collect()
    assert set(map(tuple, actual)) == plain.top_inner_products(rows, rows, 2) and sum(
        shuffled_row_counts
    ) == len(rows)


def test_bounding_boxes_and_score_thresholds_prune_most_rows():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(float)
    ids = np.arange(len(vectors))
    queries = vectors[:50]
    tree = KDTree(ids, vectors, leaf_rows=32)
    _, scores = tree.search(-ids[:50] - 1, queries, 5, np.full(50, -np.inf))
    assert (scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    assert tree.scored_pairs < 0.02 * len(queries) * len(vectors)
    assert np.isinf(tree.search(-ids[:50] - 1, queries, 5, scores[:, 0] + 1)[1]).all()


def test_handles_nulls_duplicates_mismatched_dimensions_and_empty_input(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [1, 2, 3]),
    ]
    assert search(spark, [(6, [1, 2, 3]), (4, None)], rows) == {
        (6, 1, 2, 5),
        (6, 2, 1, 3),
        (6, 3, 3, 0),
    }
    assert search(spark, [], rows) == search(spark, rows, []) == set()


def test_scores_are_exact_beyond_float_precision(spark):
    rows = {1: [2**31, 0], 2: [2**31, 1], 3: [2**31, -1]}
    queries = {0: [2**31, 1]}
    assert search(
        spark, queries.items(), rows.items(), k=2, shard_rows=2
    ) == plain.top_inner_products(queries, rows, 2)


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None, []]
    df = literal_table(spark, [(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(quantise(df.vector)).collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]
