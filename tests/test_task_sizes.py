"""Task count scales with input size while task size stays bounded. All test entities are synthetic."""

import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_graph import write_tables
from tests.support import line, ns
from triplemill import vocabulary as ids
from triplemill.session import session_for_input, clone_session, shuffle_partitions

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NUM_PARTITIONS = 6


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("sized")
    predicates = [ids.PARENTS, ids.BIRTH_PLACE, ids.OBJECT_TYPE]
    lines = [
        line(f"m.0a0{n // 3}", rng.choice(predicates), ns(f"m.0a0{rng.randrange(250)}"))
        for n in range(600)
    ]
    lines.append(line("m.0a07", ids.REPLACED_BY, ns("m.0a08")))
    write_tables(data_dir, {})
    dump = pa.table(
        {"pos": range(len(lines)), "shard": ["only"] * len(lines), "line": lines}
    )
    pq.write_table(dump, data_dir / "dump_lines.parquet", row_group_size=50)
    return str(data_dir)


def test_partition_count_scales_with_input_in_isolated_session(spark):
    original_conf = spark.conf.getAll
    assert (
        session_for_input(spark, 0) is spark
        and session_for_input(spark, 2**20) is spark
    )
    for gigabytes in (1, 6):
        tuned_session = session_for_input(spark, gigabytes * 2**30)
        assert shuffle_partitions(tuned_session) == 128 * gigabytes
        assert [
            int(tuned_session.conf.get(key))
            for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
        ] == [2**23, 2**24]
    assert spark.conf.getAll == original_conf


def test_preserves_existing_settings_that_produce_smaller_tasks(spark):
    small_task_session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "500",
            MAX_PARTITION_BYTES_KEY: "1m",
            ADVISORY_PARTITION_SIZE_KEY: "16k",
        },
    )
    tuned_session = session_for_input(small_task_session, 2**30)
    assert shuffle_partitions(tuned_session) == 500
    assert [
        int(tuned_session.conf.get(key))
        for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
    ] == [2**20, 2**14]
