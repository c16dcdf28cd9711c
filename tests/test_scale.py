"""The helpers for large and skewed tables match native Spark results and balance work across partitions."""

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import bag, max_partition_fraction, get_physical_plan, rows, settings
from triplemill.scale.groups import SkewAwareWindow, top_per_group
from triplemill.scale.joins import (
    ResidentSide,
    SkewedJoinSide,
    balanced_join,
    tiled_join,
)
from triplemill.scale.ordering import (
    add_row_numbers,
    running_max,
    running_min,
    running_sum,
    add_running_aggregates,
)
from triplemill.scale.pinning import pin, pin_as_table
from triplemill.session import BROADCAST_BYTES_CONF, MIN_HOT_KEY_ROWS_CONF
from triplemill.sources.scratch import get_scratch_root

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    MIN_HOT_KEY_ROWS_CONF: "300",
}


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0, a third have a null key, and every row is duplicated."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, num_rows // 2, 1, 16).select(
        key.alias("key"), explode(array("id", "id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_native_join(huge, how):
    facts = make_skewed_df(huge, 600)
    lookup = huge.range(200).selectExpr("id % 100 AS key", "id AS name")
    assert bag(balanced_join(facts, lookup, "key", how)) == bag(
        facts.join(lookup, "key", how)
    )


def test_balanced_join_distributes_hot_and_null_keys(huge):
    facts = make_skewed_df(huge, 12_000)
    lookup = huge.range(500).toDF("key")
    with settings(huge, MANY_PARTITIONS_CONF):
        assert max_partition_fraction(facts.join(lookup, "key", "left")) > 0.33
        assert max_partition_fraction(balanced_join(facts, lookup, "key", "left")) < 0.2


def test_balanced_join_distributes_hot_key_from_single_partition_or_duplicate_rows(
    huge,
):
    single_partition_df = huge.range(0, 4000, 1, 1).withColumn("key", lit(0))
    duplicates_df = huge.range(0, 4000, 1, 32).selectExpr("0 key")
    with settings(huge, MANY_PARTITIONS_CONF):
        for facts in (single_partition_df, duplicates_df):
            assert (
                max_partition_fraction(
                    balanced_join(facts, huge.range(5).toDF("key"), "key")
                )
                < 0.25
            )


@pytest.mark.parametrize("save", [pin, pin_as_table])
def test_table_is_broadcast_only_if_measured_size_is_within_threshold(spark, save):
    table = save(
        spark.range(1000).selectExpr(
            "id AS key", "unhex(sha2(string(id), 512)) AS name"
        )
    )
    assert table.rows == 1000
    files = Path(table.paths[0].removeprefix("file:")).iterdir()
    assert 64_000 < table.size == sum(file.stat().st_size for file in files)
    for threshold, expected in (
        (table.size, "BroadcastHashJoin"),
        (table.size - 1, "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_BYTES_CONF: str(threshold)}):
            assert expected in get_physical_plan(
                balanced_join(make_skewed_df(spark, 60), table, "key")
            )
    with patch("triplemill.scale.pinning.MAX_BROADCAST_ROWS", 999):
        assert not table.fits_broadcast


def test_aqe_selects_join_strategy_for_unmaterialized_table(spark):
    joined = balanced_join(
        make_skewed_df(spark, 60), spark.range(10).toDF("key"), "key"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined
    ) and "ExistingRDD" not in get_physical_plan(joined)
    assert joined.collect() and "BroadcastHashJoin" in get_physical_plan(joined)


def test_cogroup_splits_hot_key_and_replicates_matching_rows(huge):
    facts = make_skewed_df(huge, 6000).dropna()
    lookup = huge.range(1500).selectExpr("id % 500 AS key")
    with settings(huge, MANY_PARTITIONS_CONF):
        groups = SkewedJoinSide(facts, "key").cogroup(lookup)
        sizes = rows(
            groups.applyInArrow(
                lambda a, b: pa.table({"a": [len(a)], "b": [len(b)]}), "a long, b long"
            )
        )
    assert sum(left_count for left_count, _ in sizes) == 4000 and max(sizes)[0] < 1000
    assert {right_count for _, right_count in sizes} == {3}


def test_resident_side_is_not_reshuffled(huge):
    facts = make_skewed_df(huge, 600)
    lookup = pin(huge.range(100).toDF("key"))
    with ResidentSide(facts, "key") as side:
        joined = side.join(lookup)
        assert bag(joined) == bag(facts.join(lookup.frame, "key"))
        assert (
            "Exchange"
            not in get_physical_plan(joined).partition("InMemoryTableScan")[0]
        )


def test_tiled_join_distributes_key_skewed_on_both_sides(huge):
    left, right = (
        huge.range(300).selectExpr("if(id < 100, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    with settings(huge, MANY_PARTITIONS_CONF):
        joined = tiled_join(left, right, "key")
        assert bag(joined) == bag(left.join(right, "key"))
        assert max_partition_fraction(joined) < 0.25


def test_row_numbers_are_consecutive_across_partitions(huge):
    numbered = add_row_numbers(
        huge.range(500).selectExpr("id * 37 % 500 AS value"),
        [desc("value")],
        "number",
        start=0,
    )
    assert rows(numbered) == [(499 - number, number) for number in range(500)]
    assert max_partition_fraction(numbered) < 0.5


def test_running_aggregates_span_partitions(huge):
    df = huge.range(90).selectExpr(
        "id", "if(id BETWEEN 25 AND 65, NULL, id * 37 % 50) AS value"
    )
    preceding_aggs = {"total": running_sum("value"), "highest": running_max("value")}
    result = add_running_aggregates(
        df, ["id"], preceding_aggs, after={"lowest": running_min("value")}
    )
    non_null_rows = rows(df.dropna())
    for position, _, *actual in rows(result):
        preceding = [v for i, v in non_null_rows if i < position]
        following = [v for i, v in non_null_rows if i > position]
        assert actual == [
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ]


def test_skew_aware_window_matches_native_window(huge):
    df = make_skewed_df(huge, 400).distinct()
    skew_aware_window = SkewAwareWindow(df, ["key"], ["value"])
    window = Window.partitionBy("key").orderBy("value")
    assert bag(skew_aware_window.row_number(df, "n")) == bag(
        df.withColumn("n", row_number().over(window))
    )
    assert bag(skew_aware_window.lag(df, "value", "n")) == bag(
        df.withColumn("n", lag("value").over(window))
    )


def test_row_number_distributes_hot_key_across_tasks(huge):
    df = huge.range(6000).selectExpr("0 AS key", "id AS value")
    with settings(huge, MANY_PARTITIONS_CONF):
        assert (
            max_partition_fraction(
                SkewAwareWindow(df, ["key"], ["value"]).row_number(df, "n")
            )
            < 0.2
        )


def test_top_per_group_drops_rows_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_group(make_skewed_df(spark, 60), ["key"], ["value"], 3)
    )
    assert "row_number(), 3, Partial" in plan


def test_partitions_are_recomputed_identically_after_shuffle_and_cache_loss(huge):
    nondeterministic = pin(
        make_skewed_df(huge, 600).withColumn(
            "tag", expr("reflect('java.util.UUID', 'randomUUID')")
        )
    )
    with ResidentSide(nondeterministic.frame, "key") as side:
        results = [
            side.join(huge.range(100).toDF("key"), "left"),
            add_row_numbers(nondeterministic.frame, ["tag"], "number"),
        ]
        with_partition_ids = [
            result.withColumn("partition", spark_partition_id()) for result in results
        ]
        expected = [bag(df) for df in with_partition_ids]

        spark_env = huge._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in huge.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert [bag(df) for df in with_partition_ids] == expected


def test_pinned_data_is_stored_in_scratch_dir_until_released(spark):
    assert (
        get_scratch_root(spark)
        in pin(spark.range(3)).frame._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    with pin_as_table(spark.range(3), top=F.max("id")) as table:
        table_dir = Path(table.folder.path.removeprefix("file:"))
        assert table.folder.path.startswith(get_scratch_root(spark))
        assert table_dir.exists()
        assert table.metrics == {"top": 2}
    assert not table_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    get_scratch_root(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
