"""Bucketed staging matches the output of the unstaged operators and shuffles only the rows it needs to."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    TITLE,
    bag,
    iter_executed_plan_nodes,
    max_partition_fraction,
    line,
    ns,
    rows,
    count_shuffled_rows,
    make_triples_df,
)
from triplemill.jobs.catalog import Catalog
from triplemill.operators import tables
from triplemill.operators.names import join_names, join_object_names, join_subject_names
from triplemill.plans.stage import staged
from triplemill.rules import default_rules
from triplemill.scale.buckets import bucketed
from triplemill.scale.frames import literal_table
from triplemill.session import MIN_HOT_KEY_ROWS_CONF, clone_session

PEOPLE_RULES = default_rules()["people"]
SUBJECTS, FRIENDS = 1200, 300
ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def many_tasks(huge):
    """Return a session in which a few thousand rows are enough to produce many tasks and an oversized bucket."""
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.leafNodeDefaultParallelism": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        MIN_HOT_KEY_ROWS_CONF: "300",
    }
    return clone_session(huge, conf)


@pytest.fixture(scope="module")
def stage(many_tasks):
    """Stage people with a title, quotation, friend and shared country, plus a hot subject with a third of the facts."""
    dump = [line("m.hub", TITLE, '"Hub"'), line("m.land", TITLE, '"Land"')]
    for i in range(SUBJECTS):
        subject = f"m.{i}"
        dump += [
            line(subject, TITLE, f'"Person_{i}"'),
            line(subject, "people.person.quotations", '"hello"@en'),
            line(subject, "people.person.friend", ns(f"m.{i % FRIENDS}")),
            line(subject, "people.person.nationality", ns("m.land")),
            *[line("m.hub", "people.person.quotations", f'"{i}"')] * (1 + i % 2),
        ]
    with staged(
        tables.route_triples(make_triples_df(many_tasks, dump), [PEOPLE_RULES])
    ) as staging:
        yield staging


def test_staged_tables_match_unstaged_operators(huge, odd_dir):
    catalog = Catalog(huge, odd_dir)
    triples = catalog.filtered_triples
    prefix_lists = [catalog.rules["people"], catalog.rules["locations"]]
    with staged(
        tables.route_triples(triples, prefix_lists, catalog.rules["dates"], max_chars=9)
    ) as staging:
        assert all(staging.statements.hot.values())
        assert bag(staging.names) == bag(catalog.names)
        assert bag(staging.events()) == bag(
            tables.build_events(triples, catalog.names, catalog.rules["dates"])
        )
        for index, prefixes in enumerate(prefix_lists):
            assert bag(staging.facts(index)) == bag(
                tables.build_domain(triples, catalog.names, prefixes, max_chars=9)
            )


def test_subject_name_join_has_no_exchange(stage):
    joined = join_subject_names(stage.of(0), stage.names).select(
        "subject", "subject_name"
    )
    expected = {(f"m.{i}", f"Person {i}"): 3 for i in range(SUBJECTS)}
    assert bag(joined) == {**expected, ("m.hub", "Hub"): SUBJECTS * 3 // 2}
    assert "Exchange" not in {
        node.nodeName() for node in iter_executed_plan_nodes(joined)
    }


def test_hot_subjects_and_objects_are_distributed_across_tasks(stage):
    assert stage.statements.hot == {"subject": ["m.hub"], "object_id": ["m.land"]}
    assert (
        max_partition_fraction(
            stage.of(0)
            .rows.sortWithinPartitions("subject")
            .groupBy("subject", "object")
            .count()
        )
        > 0.25
    )
    assert max_partition_fraction(stage.facts()) < 0.2


def test_shuffles_only_links_to_non_hot_objects_and_their_names(stage):
    facts = stage.facts()
    assert sum(row.object_name is not None for row in facts.collect()) == 2 * SUBJECTS
    assert count_shuffled_rows(facts, holding="predicate") == SUBJECTS
    assert count_shuffled_rows(facts, holding="object_name") == FRIENDS


@pytest.mark.parametrize(
    ("limit", "expected"), [("30000", "BroadcastHashJoin"), ("3000", "SortMergeJoin")]
)
def test_join_strategy_depends_on_size_of_referenced_names(many_tasks, limit, expected):
    spark = clone_session(many_tasks, {ADAPTIVE_BROADCAST_THRESHOLD_KEY: limit})
    names = spark.range(50_000).selectExpr(
        "string(id) AS id", "concat('Name ', id) AS name"
    )
    joined = join_object_names(
        spark.range(3000).selectExpr("id AS pos", "string(id % 300) AS object_id"),
        names,
    )
    assert all(row.object_name == f"Name {row.pos % 300}" for row in joined.collect())
    joins = [
        node
        for node in iter_executed_plan_nodes(joined)
        if node.nodeName().endswith("Join")
    ]
    assert [
        join.nodeName() for join in joins if join.joinType().toString() == "LeftOuter"
    ] == [expected]


def test_join_names_preserves_rows_with_null_unmatched_or_duplicate_ids(huge):
    statements = [("a", "a")] * 30 + [
        (None, None),
        ("b", None),
        (None, "b"),
        ("c", "c"),
        ("", ""),
    ] * 2
    names = {"a": "A", "b": "", "": "Blank", "unused": "U"}
    joined = join_names(
        literal_table(huge, statements, "subject string, object_id string"),
        literal_table(huge, names.items(), "id string, name string"),
    ).select("subject", "object_id", "subject_name", "object_name")
    assert sorted(rows(joined), key=repr) == sorted(
        ((*ids, *map(names.get, ids)) for ids in statements), key=repr
    )


def test_bucketed_table_is_cleaned_up_on_error(spark):
    tables_before = spark.catalog.listTables()
    with pytest.raises(InterruptedError), bucketed(
        spark.range(9).withColumn("key", col("id") % 3), "key"
    ) as table:
        assert (
            bag(table.buckets) == bag(table.splits)
            and len(spark.catalog.listTables()) == len(tables_before) + 1
        )
        table_dir = Path(table.splits.inputFiles()[0].removeprefix("file://")).parent
        raise InterruptedError
    assert not table_dir.exists() and spark.catalog.listTables() == tables_before
