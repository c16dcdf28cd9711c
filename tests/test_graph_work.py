"""Tests that graph jobs bound their work and intermediate data, and that pattern matching is order-independent."""

import random
from itertools import permutations, product
from pathlib import Path

import pytest

from tests.support import LINKS_SCHEMA, bag, rows
from triplemill.graph.ancestry import find_ancestors
from triplemill.graph.films import degrees_of_separation
from triplemill.graph.patterns import Pattern, match_pattern
from triplemill.graph.rank import page_rank
from triplemill.scale.frames import run_concurrently, literal_table
from triplemill.scale.joins import tiled_join
from triplemill.scale.pinning import pin_as_table
from triplemill.sources.scratch import get_scratch_root


def test_page_rank_cleans_up_intermediate_tables(spark):
    session = spark.newSession()
    scratch_root = Path(get_scratch_root(session).removeprefix("file:"))
    paths_before = set(scratch_root.iterdir())
    scores_df = page_rank(
        literal_table(session, [("a", "p", "b"), ("b", "p", "c")], LINKS_SCHEMA),
        iterations=5,
    )
    assert len(set(scratch_root.iterdir()) - paths_before) == 1
    assert sum(score for _, score, _, _ in rows(scores_df)) == pytest.approx(1)


def test_ancestors_match_bfs_with_branches_and_cycles(huge):
    rng = random.Random(5)
    edges = {(rng.randrange(12), rng.randrange(12)) for _ in range(20)} | {
        (leaf, 0) for leaf in range(20, 60)
    }
    start_ids = [*range(0, 60, 2), 0, 0, 99]
    expected = {(start, start) for start in start_ids}
    while (
        frontier := {
            (start, dst)
            for start, node in expected
            for src, dst in edges
            if src == node
        }
        - expected
    ):
        expected |= frontier
    ancestors = find_ancestors(
        literal_table(huge, zip(start_ids), "id long"),
        literal_table(huge, edges, "a long, b long"),
    )
    assert bag(ancestors.frame) == dict.fromkeys(expected, 1)


def test_ancestor_checkpoints_on_long_cycle_are_bounded_by_edge_count(
    spark, monkeypatch
):
    pinned_tables = []

    def pin_spy(df):
        pinned_tables.append(pin_as_table(df))
        return pinned_tables[-1]

    monkeypatch.setattr("triplemill.graph.ancestry.pin_as_table", pin_spy)
    ancestors = find_ancestors(
        spark.range(1), spark.range(250).selectExpr("id", "(id + 1) % 250 AS parent")
    )
    assert bag(ancestors.frame) == {(0, node): 1 for node in range(250)}
    assert max(table.rows for table in pinned_tables) == 250 and len(pinned_tables) < 20
    assert [
        table
        for table in pinned_tables
        if Path(table.paths[0].removeprefix("file:")).exists()
    ] == [ancestors]


def test_degrees_of_separation_runs_fewer_than_three_jobs_per_hop(spark):
    chain = [
        (f"p{film + offset}", f"f{film}") for film in range(40) for offset in (0, 1)
    ]
    spark.sparkContext.setJobGroup("chain", "a chain of films")
    try:
        degrees = rows(
            degrees_of_separation(
                literal_table(spark, chain, "person string, film string"), "p0"
            )
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(degrees) == {(f"p{n}", n, f"p{n - 1}" if n else None) for n in range(41)}
    assert 40 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 120
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_pattern_matches_equal_brute_force_in_any_clause_order(huge):
    nodes = "abcdefg"
    links = set(random.Random(0).sample(list(product(nodes, "pqrs", nodes)), 70))
    expected = {
        (x, y, z, w): 1
        for x, y, z in product(nodes, repeat=3)
        if {(x, "p", y), (y, "q", z), (z, "p", x)} <= links
        and x != z
        and (y, "s", y) not in links
        for w in [dst for dst in nodes if (z, "r", dst) in links] or [None]
    }
    links_df = literal_table(huge, [*links] * 2, LINKS_SCHEMA)

    def collect_matches(required):
        matches_df = match_pattern(
            links_df, Pattern(required, ["zrw"], ["ysy"], ["xz"])
        )
        return bag(matches_df.select(*"xyzw"))

    orders = list(permutations(["xpy", "yqz", "zpx"]))[::2]
    assert (
        expected
        and run_concurrently(
            huge, *(lambda order=order: collect_matches(order) for order in orders)
        )
        == [expected] * 3
    )


def test_pattern_joins_connected_clauses_in_declared_order(spark, monkeypatch):
    joined_columns = []

    def join_spy(matches, pairs, on):
        joined_columns.append(pairs.frame.columns)
        return tiled_join(matches, pairs, on)

    monkeypatch.setattr("triplemill.graph.patterns.tiled_join", join_spy)
    links = [tuple(link) for link in ("apb", "aqc", "aqd", "are", "csf", "bte")]
    matches_df = match_pattern(
        literal_table(spark, links, LINKS_SCHEMA),
        Pattern(["xpy", "zsv", "xqz", "xrw", "ytw"]),
    )
    assert rows(matches_df.select(*"xyzwv")) == [tuple("abcef")]
    assert joined_columns == [["x", "z"], ["z", "v"], ["x", "w"]]


def test_rejects_disconnected_pattern(spark):
    with pytest.raises(ValueError, match="shares no variable"):
        match_pattern(
            literal_table(spark, [("a", "p", "b")], LINKS_SCHEMA),
            Pattern(["xpy", "upv"]),
        )
