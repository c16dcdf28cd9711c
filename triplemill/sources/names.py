"""Read and write the name dictionary, which maps entity IDs to names."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    max_by,
    regexp_replace,
    substring,
    to_json,
    when,
)

from triplemill import schemas
from triplemill.functions.escapes import REPLACEMENT_CHARACTER
from triplemill.scale.frames import counted, literal_table, with_column_evaluated_once
from triplemill.scale.pinning import pin
from triplemill.sources.dump import read_dump, write_dump
from triplemill.sources.tables import read_table, write_table
from triplemill.sources.versions import resolve_read_path

# "json" is JSON Lines. "object" is one entry per line, in files that concatenate to a single JSON object.
Layout = Literal["parquet", "json", "object"]

_MISSING_INPUT_HINT = "run step 2 (names) first"

_JSON_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
)
_ENTRY_PATTERN = (
    rf"^\s*+({_JSON_STRING_PATTERN})\s*+:\s*+({_JSON_STRING_PATTERN})\s*+,?\s*+\z"
)

# Matches the next unpaired surrogate escape, capturing all text before it.
_UNPAIRED_SURROGATE_PATTERN = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\u...."
)


def write_names(names: DataFrame, path: str, layout: Layout = "parquet") -> int:
    """Write a name dictionary and return the row count."""
    names = names.select("id", "name")
    if layout == "parquet":
        return write_table(names, path)["rows"]
    if layout == "json":
        observed_df, observation = counted(names)
        observed_df.write.json(str(path))
        return observation.get["rows"]
    if layout == "object":
        return _write_json_object(names, path)
    raise ValueError(f"unknown layout {layout!r}")


def read_names(spark: SparkSession, path: str, layout: Layout = "parquet") -> DataFrame:
    """Read a name dictionary as ``(id, name)``."""
    if layout == "parquet":
        return read_table(spark, path, schemas.NAMES, _MISSING_INPUT_HINT)
    if layout == "json":
        return spark.read.json(
            resolve_read_path(spark, path, _MISSING_INPUT_HINT),
            schemas.NAMES,
            mode="FAILFAST",
        )
    if layout == "object":
        return parse_name_entries(read_dump(spark, path, _MISSING_INPUT_HINT))
    raise ValueError(f"unknown layout {layout!r}")


def parse_name_entries(lines: DataFrame) -> DataFrame:
    """Parse the ``"id":"name",`` lines of a large JSON object without loading the whole object in any task.

    Other lines are skipped. Entries are deduplicated by ID, keeping the one with the highest ``pos``.
    """
    json_array = regexp_replace("line", _ENTRY_PATTERN, "[$1,$2]")
    parsed_entry = from_json(
        regexp_replace(
            json_array, _UNPAIRED_SURROGATE_PATTERN, f"$1{REPLACEMENT_CHARACTER}"
        ),
        "array<string>",
    )
    entries = with_column_evaluated_once(
        lines.where(col("line").rlike(_ENTRY_PATTERN)), "entry", parsed_entry
    )
    latest_name = max_by(get("entry", 1), "pos")
    return entries.groupBy(get("entry", 0).alias("id")).agg(latest_name.alias("name"))


def _write_json_object(names: DataFrame, path: str) -> int:
    entries = pin(names, last=F.max("id"))
    entry_json = to_json(create_map("id", "name"))
    comma = when(col("id") == entries.metrics["last"], "").otherwise(",")
    line = concat(substring(entry_json, 2, length(entry_json) - 2), comma)
    braces_df = literal_table(
        names.sparkSession,
        [(0, None, "{"), (2, None, "}")],
        "part int, id string, line string",
    )
    write_dump(
        braces_df.union(entries.frame.select(lit(1), "id", line)),
        path,
        ["part", "id"],
        gzip=False,
    )
    return entries.rows
