"""Aggregation tasks stay small regardless of a dump's file layout. All test entities are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_graph import write_tables
from tests.support import (
    bag,
    iter_executed_plan_nodes,
    max_partition_fraction,
    line,
    ns,
    make_triples_df,
)
from triplemill import vocabulary as ids
from triplemill.jobs import catalog
from triplemill.operators.profiling import predicate_rollup
from triplemill.operators.triples import parse_triples
from triplemill.session import TASK_INPUT_BYTES_CONF, session_for_input, clone_session
from triplemill.sources import tables

NUM_PARTITIONS = 4


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory) -> str:
    """Create a data directory in which each dump is a single Parquet row group."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("coarse")
    predicates = [ids.PARENTS, ids.BIRTH_PLACE, ids.OBJECT_TYPE]
    write_tables(data_dir, {})
    for name in ("dump_lines", "next_dump_lines"):
        pairs = [
            (f"m.0a0{n % 200}", ns(f"m.0a0{rng.randrange(250)}")) for n in range(2047)
        ]
        lines = [line(subject, rng.choice(predicates), term) for subject, term in pairs]
        lines.append(line("m.0a07", ids.REPLACED_BY, ns("m.0a08")))
        dump = pa.table(
            {"pos": range(len(lines)), "shard": ["only"] * len(lines), "line": lines}
        )
        pq.write_table(dump, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_split_large_row_groups_preserves_rows_and_skips_small_groups(spark, tmp_path):
    values = pa.table(
        {"n": [None, None, 1, 1, *random.Random(0).sample(range(2**60), 3000)]}
    )
    pq.write_table(values, tmp_path / "fine.parquet", row_group_size=100)
    session = clone_session(
        spark,
        dict.fromkeys(
            (TASK_INPUT_BYTES_CONF, "spark.sql.files.maxPartitionBytes"), "8000"
        ),
    )
    small_groups_df = tables.read_table(session, str(tmp_path), "n long")
    assert tables.split_large_row_groups(small_groups_df) is small_groups_df

    pq.write_table(values, tmp_path / "coarse.parquet")
    mixed_df = tables.read_table(session, str(tmp_path), "n long")
    split_df = tables.split_large_row_groups(mixed_df)
    assert bag(split_df) == bag(mixed_df)
    assert (
        max_partition_fraction(mixed_df) >= 0.5
        and max_partition_fraction(split_df) < 0.2
    )


def test_grouping_uses_smaller_advisory_partition_size_at_any_input_size(spark):
    for gigabytes in (1, 6):
        tuned_session = session_for_input(spark, gigabytes * 2**30, grouping=True)
        assert (
            int(
                tuned_session.conf.get(
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes"
                )
            )
            == 2**22
        )


def test_rollup_does_not_replicate_subjects_per_level(spark):
    # Lexicographically, the predicate in domain a.b sorts between the two predicates of type a.b.
    lines = [
        line(f"m.0a0{n}", predicate, '"x"')
        for n in range(100)
        for predicate in ("a.b.a", "a.b.c.d", "a.b.z")
    ]
    rollup = predicate_rollup(make_triples_df(spark, lines))
    assert {row for row in bag(rollup) if row[0] < 3} == {
        (0, None, None, None, 300, 100),
        (1, "a", None, None, 200, 100),
        (1, "a.b", None, None, 100, 100),
        (2, "a", "b", None, 200, 100),
        (2, "a.b", "c", None, 100, 100),
    }
    row_metrics = [
        node.metrics().get("numOutputRows") for node in iter_executed_plan_nodes(rollup)
    ]
    assert max(
        metric.get().value() for metric in row_metrics if metric.isDefined()
    ) == len(lines)
