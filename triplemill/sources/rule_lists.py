"""Read and write hand-edited rule lists: one URI per line, either bare, with a leading ``<``, or in ``<>``."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from triplemill import schemas
from triplemill.functions.text import trim_space
from triplemill.rules import RuleBook
from triplemill.scale.frames import literal_table
from triplemill.sources import filesystem
from triplemill.sources.task_files import locate
from triplemill.sources.versions import resolve_read_path
from triplemill.vocabulary import bracketed

# Rules are inlined into job filters. Exceeding this limit suggests that a data file was passed by mistake.
MAX_RULES = 100_000

# Output format per list: full terms or term prefixes. Other lists are written as bare URIs.
_RULE_FORMATS = {"exclude": "<{}>", "people": "<{}", "locations": "<{}", "media": "<{}"}

_MISSING_INPUT_HINT = "check the path of the rule lists"

# Pickle this module by value so that executors can run the writer without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``NAME.txt`` file, or a directory of them, as ``(list_name, rule, copies)``."""
    text_df = spark.read.text(
        resolve_read_path(spark, path, _MISSING_INPUT_HINT), lineSep="\n"
    )
    lines = text_df.select(_list_name_column(), col("value").alias("line"))
    return (
        parse_rules(lines).groupBy("list_name", "rule").agg(count("*").alias("copies"))
    )


def read_rule_book(spark: SparkSession, path: str) -> RuleBook:
    """Read rule files into a :class:`RuleBook`. A file with no rules produces an empty list under its name."""
    rules = read_rules(spark, path)
    empty_rule_book = RuleBook(
        {name.removesuffix(".txt"): () for name in filesystem.input_file_names(rules)}
    )
    return empty_rule_book.overridden_by(to_rule_book(rules))


def read_rule_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of rule files as ``(list_name, line_no, line)``."""
    files = spark.read.text(
        resolve_read_path(spark, path, _MISSING_INPUT_HINT), wholetext=True
    )
    lines = posexplode(split(regexp_replace("value", r"\n\z", ""), "\n")).alias(
        "index", "line"
    )
    return files.select(_list_name_column(), lines).selectExpr(
        "list_name", "index + 1L AS line_no", "line"
    )


def write_rule_lists(rule_lines: DataFrame, folder: str) -> None:
    """Write each list's distinct rules, ordered by ``line_id``, to a ``NAME.txt`` file for :func:`read_rule_book`.

    Spark sorts the rules, and tasks stream them to the files. A list with only blank lines produces an empty file.
    Raises ``ValueError`` if the directory already contains rule lists, to avoid overwriting manual edits.
    """
    spark = rule_lines.sparkSession
    list_name = col("list_name")
    if filesystem.exists(spark, filesystem.join(folder, "*.txt")):
        raise ValueError(f"{folder} holds rule lists already")
    if invalid_row := rule_lines.where(list_name.rlike("^[._]|/")).first():
        raise ValueError(
            f"the list {invalid_row.list_name!r} has no name that a readable file could have"
        )
    filesystem.make_folder(spark, folder)
    deduplicated_df = rule_lines.groupBy(list_name, _rule_column()).agg(
        F.min("line_id").alias("line_id")
    )
    sorted_df = deduplicated_df.repartition(list_name).sortWithinPartitions(
        list_name, "line_id"
    )
    sorted_df.foreachPartition(
        partial(_write_lists, filesystem.qualify_path(spark, folder))
    )


def as_rule_lines(spark: SparkSession, rules: RuleBook) -> DataFrame:
    """Convert a :class:`RuleBook` to a DataFrame of rule lines. An empty list becomes one blank line."""
    rows = [
        (name, line)
        for name, entries in rules.lists.items()
        for line in [*map(bracketed, entries)] or [""]
    ]
    return literal_table(
        spark, [(line_id, *row) for line_id, row in enumerate(rows)], schemas.RULE_LINES
    )


def parse_rules(rule_lines: DataFrame) -> DataFrame:
    """Parse ``(list_name, line)`` into ``(list_name, rule)``, dropping lines that contain no rule."""
    return rule_lines.select("list_name", _rule_column()).where(col("rule") != "")


def to_rule_book(rules: DataFrame) -> RuleBook:
    """Collect a DataFrame with ``list_name`` and ``rule`` columns into a :class:`RuleBook`."""
    rules_by_list = defaultdict(list)
    for list_name, rule in _collect_with_limit(rules.select("list_name", "rule")):
        rules_by_list[list_name].append(rule)
    return RuleBook(rules_by_list)


def _write_lists(folder: str, rows: Iterator[Row]) -> None:
    for list_name, list_rows in groupby(rows, attrgetter("list_name")):
        fs, file_path = locate(f"{folder}/{list_name}.txt")
        with fs.open_output_stream(file_path) as file:
            file.writelines(
                f"{_RULE_FORMATS.get(list_name, '{}').format(row.rule)}\n".encode()
                for row in list_rows
                if row.rule
            )


def _collect_with_limit(rules: DataFrame) -> list[tuple]:
    rows = rules.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"the rule lists hold more than {MAX_RULES} lines")
    return rows


def _rule_column() -> Column:
    return regexp_replace(trim_space("line"), r"^<|>\z", "").alias("rule")


def _list_name_column() -> Column:
    # File names are URI-encoded, so "+" is literal and must not be decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return regexp_replace(file_name, r"\.txt\z", "").alias("list_name")
