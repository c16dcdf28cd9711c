"""Bloom filtering keeps unpatched rows out of the shuffle without missing any row that a patch affects."""

from unittest.mock import patch

import pytest

from tests.support import bag, count_shuffled_rows
from triplemill.operators.patches import apply_patches
from triplemill.plans.merges import TripleTable
from triplemill.scale.pinning import pin
from triplemill.scale.sieve import split_by_bloom_filter


def make_triples_and_patches(spark):
    """Return 4,000 triples and latest patches that delete 20, re-add 20, insert 5 and delete 5 nonexistent triples."""
    triple_exprs = "concat('s', id) AS s", "'p' AS p", "concat('o', id % 7) AS o"
    patch_exprs = (
        "id % 200 = 0 AS present",
        "id AS patch_id",
        "timestamp_ntz'2024-01-01' AS changed_at",
    )
    triples = spark.range(4000).selectExpr("id AS pos", *triple_exprs)
    return triples, spark.range(0, 5000, 100).selectExpr(*triple_exprs, *patch_exprs)


def expected_patched_subjects() -> list[str]:
    return sorted(
        f"s{n}" for n in [*range(4000), *range(4000, 5000, 100)] if n % 200 != 100
    )


@pytest.mark.parametrize("most_words, most_passed", [(1000, 200), (1, 3000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, most_words, most_passed
):
    facts = spark.range(3000).selectExpr("nullif(id % 1500, 1) AS key")
    lookup = pin(spark.range(0, 1500, 20).toDF("key"))
    with patch("triplemill.scale.sieve.MAX_BROADCAST_ROWS", most_words):
        candidates, unmatched = map(bag, split_by_bloom_filter(facts, lookup, ["key"]))
    assert candidates + unmatched == bag(facts)
    assert not unmatched & bag(lookup.frame) and candidates.total() <= most_passed


def test_patches_too_large_to_broadcast_do_not_shuffle_dump(huge):
    patched = apply_patches(*make_triples_and_patches(huge))
    assert sorted(row.s for row in patched.collect()) == expected_patched_subjects()
    assert count_shuffled_rows(patched) < 400


def test_merging_large_patch_feed_does_not_shuffle_target_table(huge, tmp_path):
    (triples, latest_patches), table = make_triples_and_patches(huge), TripleTable(
        huge, str(tmp_path / "triples")
    )
    table.save(triples)
    merged = table._merged(latest_patches)["triples"]
    assert merged.collect() and count_shuffled_rows(merged) < 400
    for _ in range(2):
        table.merge_state(latest_patches)
        assert (
            sorted(row.s for row in table.read().collect())
            == expected_patched_subjects()
        )
