"""Ingest a raw dump into a data folder so that the built-in jobs can run on it."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.plans.exports import export_table
from triplemill.rules import RuleBook
from triplemill.sources import filesystem
from triplemill.sources.dump import read_shards
from triplemill.sources.rule_lists import as_rule_lines


def load_dump(
    spark: SparkSession, dump_path: str, rules: RuleBook, data_dir: str
) -> DataFrame:
    """Save a dump as the ``dump_lines`` table and its rules as ``rule_lines``, and return the saved lines.

    Unlike gzip text, the table is splittable and gives each line a stable position.
    """
    lines = export_table(
        read_shards(spark, dump_path), filesystem.join(data_dir, "dump_lines.parquet")
    )
    export_table(
        as_rule_lines(spark, rules).coalesce(1),
        filesystem.join(data_dir, "rule_lines.parquet"),
    )
    return lines
