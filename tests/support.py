"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from triplemill import schemas
from triplemill.operators.triples import parse_triples
from triplemill.scale.frames import literal_table
from triplemill.vocabulary import DEFAULT_VOCABULARY, bracketed

LINKS_SCHEMA = "subject string, predicate string, object string"
TITLE = bracketed(DEFAULT_VOCABULARY.title)
ns = DEFAULT_VOCABULARY.term


def line(subject: str, predicate: str, object_term: str) -> str:
    """Format a triple as a dump line, expanding the subject and predicate from short IDs unless already bracketed."""
    subject, predicate = (
        text if text.startswith("<") else ns(text) for text in (subject, predicate)
    )
    return f"{subject}\t{predicate}\t{object_term}\t."


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Build a DataFrame of lines with non-contiguous positions, stored in reverse order."""
    numbered_lines = [(index * index + 7, text) for index, text in enumerate(lines)]
    return literal_table(spark, numbered_lines[::-1], "pos long, line string")


def make_triples_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Parse dump lines into a DataFrame of triples."""
    return parse_triples(make_lines_df(spark, lines))


def make_facts_df(spark: SparkSession, facts: Iterable[Sequence]) -> DataFrame:
    """Build a facts DataFrame, filling omitted name columns with nulls."""
    return literal_table(
        spark, [(*fact, None, None)[:5] for fact in facts], schemas.FACTS
    )


def rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [_normalize_value(row) for row in frame.collect()]


def bag(frame: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows, ignoring order but counting duplicates."""
    return Counter(rows(frame))


def get_physical_plan(frame: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def iter_executed_plan_nodes(frame: DataFrame) -> Iterator:
    """Yield the nodes of the final adaptive query execution (AQE) plan. The DataFrame must be collected first."""
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(frame: DataFrame, by: str = "", holding: str = "") -> int:
    """Count a collected DataFrame's rows in shuffles partitioned on ``by`` whose output includes ``holding``."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in iter_executed_plan_nodes(frame)
        if node.nodeName() == "Exchange" and by in node.outputPartitioning().toString()
        if holding in node.output().toString()
    )


def max_partition_fraction(frame: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows that are in its largest partition."""
    partition_sizes = Counter(rows(frame.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), [
            _normalize_value(row) for row in result.fetchall()
        ]


def assert_matches_sql(frame: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that columns and rows, including duplicates, match the DuckDB result within floating-point tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    actual = rows(frame)
    assert Counter(map(_row_sort_key, actual)) == Counter(map(_row_sort_key, expected))
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        float_pairs = (
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if isinstance(a, float)
        )
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) for a, b in float_pairs
        ), (actual_row, expected_row)


def _row_sort_key(row: tuple) -> str:
    return repr([float if isinstance(value, float) else value for value in row])


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
