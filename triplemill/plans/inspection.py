"""Read-only inspection of a build folder: output locations and stale files from earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, zeroifnull

from triplemill.plans.build import STEPS, UNSORTED_EVENTS, read_build_table
from triplemill.scale.frames import literal_table, union_all
from triplemill.sources import filesystem
from triplemill.sources.dump import read_dump
from triplemill.sources.names import read_names
from triplemill.sources.versions import (
    MissingInputError,
    current_version,
    list_stale_paths,
)

_OUTPUTS_SCHEMA = (
    "output string, path string, clearable_paths array<string>, clearable_bytes bigint"
)


def inspect_build(spark: SparkSession, build_dir: str) -> DataFrame:
    """Return one row per step ``output`` with its ``path``, row count (``rows``) and stale paths.

    Paths are relative to ``build_dir``. A missing, incomplete or retired output has a null path and 0 rows. Deleting
    all ``clearable_paths`` frees ``clearable_bytes`` without affecting any path or count. In-progress writes look the
    same as files left by a crashed run, so act on the report only when no build is running.
    """
    if not filesystem.exists(spark, build_dir):
        raise MissingInputError(f"{build_dir} is missing: check the path of the build")
    root = filesystem.join(filesystem.qualify_path(spark, build_dir), "")
    report_rows = []
    output_dfs = [literal_table(spark, [], "output string")]
    for folder in STEPS.values():
        name, path = (
            "unsorted_events" if folder == UNSORTED_EVENTS else folder
        ), root + folder
        try:
            output_dfs.append(
                _read(spark, root, folder).select(lit(name).alias("output"))
            )
            current_path = (current_version(spark, path) or path).removeprefix(root)
        except MissingInputError:
            current_path = None
        stale_sizes = {
            stale_path.removeprefix(root): filesystem.size(spark, stale_path)
            for stale_path in list_stale_paths(spark, path)
        }
        report_rows.append(
            (name, current_path, sorted(stale_sizes), sum(stale_sizes.values()))
        )

    row_counts = union_all(output_dfs).groupBy("output").count()
    report = literal_table(spark, report_rows, _OUTPUTS_SCHEMA).join(
        broadcast(row_counts), "output", "left"
    )
    return report.select(
        "output",
        "path",
        zeroifnull("count").alias("rows"),
        "clearable_paths",
        "clearable_bytes",
    )


def _read(spark: SparkSession, root: str, folder: str) -> DataFrame:
    if folder == "filtered":
        return read_dump(spark, root + folder)
    if folder == "names":
        return read_names(spark, root + folder, "object")
    return read_build_table(spark, root, folder)
