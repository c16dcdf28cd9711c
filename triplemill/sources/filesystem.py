"""File system operations that use the session's Hadoop configuration, so they support any path Spark can read."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def join(base_path: str, *names: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def glob(spark: SparkSession, pattern: str, files_only: bool = False) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sorted(
        status.getPath().toString()
        for status in matches
        if not files_only or status.isFile()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the same format as :func:`glob`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return _raw_filesystem(fs).getContentSummary(hadoop_path).getLength()


def input_file_names(df: DataFrame) -> list[str]:
    """Return the names of a DataFrame's input files, including empty files, which scans skip."""
    return [unquote(uri.rpartition("/")[2]) for uri in df.inputFiles()]


def input_paths(df: DataFrame) -> DataFrame:
    """Like :func:`input_file_names` for large listings: return a ``path`` DataFrame built from Spark's file index."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).select(
        url_decode(replace("value", lit("+"), lit("%2B"))).alias("path")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _raw_filesystem(fs).create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target exists."""
    (fs, source_path), (_, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _raw_filesystem(fs):
    """Unwrap the local file system to bypass Hadoop's hidden checksum files. Other file systems are unchanged."""
    return fs.getRaw() if fs.getUri().getScheme() == "file" else fs
