"""Export results in formats that other tools can read: text, JSON Lines and integer edge lists."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, desc

from triplemill.graph.encoding import EncodedGraph
from triplemill.scale.frames import run_concurrently
from triplemill.scale.ordering import SortOrder
from triplemill.sources import filesystem
from triplemill.sources.dump import write_dump
from triplemill.sources.tables import write_table
from triplemill.sources.versions import publishing

log = logging.getLogger(__name__)


def export_lines(
    lines: DataFrame, path: str, order: SortOrder | None = ("pos",), gzip: bool = False
) -> int:
    """Write the ``line`` column as text sorted by ``order``, and return the line count."""
    with publishing(lines.sparkSession, path) as output_dir:
        line_count = write_dump(lines, output_dir, order, gzip)
    log.info("saved %d lines to %s", line_count, output_dir)
    return line_count


def export_histogram(counts: DataFrame, path: str) -> int:
    """Write ``(predicate, n)`` as "count predicate" lines in descending count order, and return the line count."""
    lines = counts.withColumn("line", concat_ws(" ", "n", "predicate"))
    return export_lines(lines, path, [desc("n"), "predicate"])


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    spark = df.sparkSession
    with publishing(spark, path) as output_dir:
        row_count = write_table(df, output_dir)["rows"]
    log.info("saved %d rows to %s", row_count, output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON Lines and read them back."""
    spark = documents.sparkSession
    with publishing(spark, path) as output_dir:
        documents.write.json(output_dir, ignoreNullFields=False)
    return spark.read.json(output_dir, documents.schema, mode="FAILFAST")


def export_graph(graph: EncodedGraph, path: str) -> EncodedGraph:
    """Write the edges and dictionaries as one version, since they must stay consistent, and read them back."""
    spark = graph.edges.sparkSession
    tables = graph._asdict()
    with publishing(spark, path) as output_dir:
        paths = {name: filesystem.join(output_dir, name) for name in tables}
        run_concurrently(
            spark,
            *(partial(write_table, df, paths[name]) for name, df in tables.items())
        )
    return EncodedGraph(
        *(
            spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        )
    )
