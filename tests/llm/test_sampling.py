"""Test that samples are bounded in size and independent of partitioning."""

from pyspark.sql.functions import least, lit

from triplemill.llm.sampling import collect_sample, sample_by_hash


def test_sample_is_bounded_before_collect(spark):
    input_dfs = [
        spark.range(0, 30_000, 1, partitions).select(
            least("id", lit(20_000)).alias("id")
        )
        for partitions in (1, 7)
    ]
    first_df, second_df = (sample_by_hash(df, 100) for df in input_dfs)
    assert 40 < first_df.distinct().count() <= 100
    assert (
        collect_sample(first_df, 30) == collect_sample(second_df, 30)
        and len(set(collect_sample(first_df, 30))) == 30
    )


def test_returns_all_rows_of_small_or_empty_table(spark):
    assert [sample_by_hash(spark.range(size), 100).count() for size in (0, 100)] == [
        0,
        100,
    ]
