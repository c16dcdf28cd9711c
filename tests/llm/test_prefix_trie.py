"""Test the prefix trie against a brute-force trie built from every prefix. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, split

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import rows
from triplemill.llm.jobs import build_prefix_report
from triplemill.llm.lcp_forest import TURN_BYTES, Node, Tally, contract_run
from triplemill.llm.prefix_trie import build_prefix_trie
from triplemill.scale.frames import literal_table
from triplemill.session import clone_session

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def many_blocks(huge):
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    return clone_session(huge, overrides)


def make_turns_df(spark, conversations):
    records = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(records)
    return literal_table(spark, records, TURNS_SCHEMA)


def make_conversations(count: int) -> dict:
    """Generate conversations of which about a third are exact duplicates and the rest overlap heavily."""
    rng = random.Random(1)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é😀?"),
        ("", ""),
        ("use", "rhi"),
    ]
    ids = rng.sample(range(-500, 5000), count)
    return {
        conv_id: (
            turn_pool[:3]
            if conv_id % 3 == 0
            else rng.choices(turn_pool, k=rng.randrange(6))
        )
        for conv_id in ids
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=5), min_size=1, max_size=30),
    st.integers(1, 6),
    st.integers(2, 4),
)
def test_contracted_forests_merge_into_full_trie_for_any_block_size(
    words, block_size, fan_in
):
    input_nodes = [
        Node(
            b"".join(turn.encode() * TURN_BYTES for turn in word),
            [1] * len(word),
            Tally(conv_id, 1, 1),
        )
        for word, conv_id in sorted(
            (word, conv_id) for conv_id, word in enumerate(words)
        )
    ]
    runs, nodes = [
        input_nodes[start : start + block_size]
        for start in range(0, len(input_nodes), block_size)
    ], []
    while any(runs):
        finalized, forests = zip(
            *(contract_run(run, complete=len(runs) == 1) for run in runs), strict=True
        )
        nodes += sum(finalized, [])
        assert all(len(forest) <= 11 for forest in forests)
        runs = [
            sum(forests[start : start + fan_in], [])
            for start in range(0, len(forests), fan_in)
        ]
    parent_conv_ids = {
        node.node_id: node.tally.conv_id for node in nodes if node.awaited
    }
    actual = [
        (
            stats.conv_id,
            depth,
            parent_conv_ids.get(parent_id, parent_conv_id),
            stats.n_convs,
            *stats[3:],
        )
        for _, parent_id, depth, parent_conv_id, _, stats in nodes
    ]
    expected = plain.expected_trie_report(
        {
            conv_id: [("user", turn) for turn in word]
            for conv_id, word in enumerate(words)
        }
    )
    assert sorted(actual, key=lambda row: row[:2]) == [row[:-1] for row in expected]


def test_report_matches_brute_force_across_partitions_and_batches(many_blocks):
    conversations = make_conversations(400)
    ids_df = literal_table(many_blocks, zip(conversations), "conv_id long")
    report = rows(
        build_prefix_report(make_turns_df(many_blocks, conversations), ids_df)
    )
    assert sorted(report, key=lambda row: row[:2]) == plain.expected_trie_report(
        conversations
    )


def test_merges_forests_over_multiple_levels_and_splits_duplicate_groups(many_blocks):
    conversations = {
        conv_id: turns for conv_id, turns in make_conversations(300).items() if turns
    }
    nodes_df, endings_df = build_prefix_trie(
        make_turns_df(many_blocks, conversations), fan_in=2
    )
    actual_df = nodes_df.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    assert sorted(rows(actual_df), key=lambda row: row[:2]) == [
        row[:-1] for row in plain.expected_trie_report(conversations)
    ]
    depths = dict(rows(nodes_df.select("node_id", "depth")))
    endings = rows(endings_df)
    assert sorted(
        (conv_id, depths[node_id]) for node_id, ids in endings for conv_id in ids
    ) == sorted((conv_id, len(turns)) for conv_id, turns in conversations.items())
    assert max(len(ids) for _, ids in endings) == 9


def test_handles_nulls_ties_duplicates_long_conversations_and_column_name_collisions(
    spark,
):
    long_conv = [("user", text or "") for text in EDGE_CASE_TEXTS] * 40
    records = [
        *(
            (1, None, None, None),
            (1, 0, "user", "a"),
            (2, -1, "", ""),
            (2, 5, "user", "a"),
            (2, 5, "user", "a"),
        ),
        *(
            (3, 1, "user", "x"),
            (3, 1, "user", "y"),
            (4, 1, "user", "y"),
            (4, 1, "user", "x"),
            (None, 0, "user", "z"),
        ),
        *(
            (conv_id, i, *turn)
            for conv_id in (5, 6)
            for i, turn in enumerate(long_conv)
        ),
    ]
    turns_df = literal_table(spark, records, TURNS_SCHEMA).selectExpr(
        "*", "1 AS path", "2 AS depth", "3 AS turns"
    )
    blank = ("", "")
    repeated = ("user", "a")
    tied = [("user", "x"), ("user", "y")]
    expected = plain.expected_trie_report(
        {
            1: [blank, repeated],
            2: [blank, repeated, repeated],
            3: tied,
            4: tied,
            5: long_conv,
            6: long_conv,
        }
    )
    assert (
        sorted(rows(build_prefix_report(turns_df)), key=lambda row: row[:2]) == expected
    )


def test_supports_empty_input_and_custom_weights(spark):
    assert build_prefix_report(literal_table(spark, [], TURNS_SCHEMA)).isEmpty()
    turns_df = make_turns_df(spark, dict.fromkeys(range(3), [("user", "two words")]))
    nodes_df, _ = build_prefix_trie(turns_df, weight=size(split("text", " ")))
    assert sorted(rows(nodes_df.select("depth", "n_ends", "saved_tokens"))) == [
        (0, 0, 4),
        (1, 3, 4),
    ]
