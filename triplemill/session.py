"""SparkSession setup and accessors for the library's configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

BROADCAST_BYTES_CONF = "spark.triplemill.broadcastBytes"
MIN_HOT_KEY_ROWS_CONF = "spark.triplemill.minHotKeyRows"
TASK_INPUT_BYTES_CONF = "spark.triplemill.taskInputBytes"
WHOLE_UPLOAD_BYTES_CONF = "spark.triplemill.wholeUploadBytes"
VOCABULARY_CONF_PREFIX = "spark.triplemill.vocabulary."

SQL_DEFAULTS = {
    # Dump text compresses more than 10x, so Spark's minimum split size of 4 MB would leave cores idle.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Broadcast based on AQE runtime statistics. Static size estimates are far too low for highly compressible text.
_AUTO_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_SETTINGS = {
    _AUTO_BROADCAST_THRESHOLD_CONF: "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
}

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Lower bound on the ratio of shuffle file size to stored table size for the same triples.
_SHUFFLE_EXPANSION_FACTOR = 2

# The same ratio for triples that have been aggregated to an ID pair and a count.
_GROUPED_EXPANSION_FACTOR = 0.5

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Cached IDs are mostly distinct, so compressing them costs time and saves little memory.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Jobs consist of many short actions, and these three settings reduce the per-action overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName("triplemill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> None:
    """Apply the SQL defaults for this workload without overriding values already set on the session."""
    # Spark's default of 200 shuffle partitions is too many for one machine and too few for a large cluster.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = 2 * cores if is_local(spark) else max(200, 3 * cores)
    defaults = {
        **SQL_DEFAULTS,
        "spark.sql.shuffle.partitions": str(num_partitions),
        **(extra_defaults or {}),
    }
    if spark.conf.get(_AUTO_BROADCAST_THRESHOLD_CONF, None) is None:
        defaults |= _ADAPTIVE_BROADCAST_SETTINGS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. If blocks overlap, only the one that changed the value restores it."""
    previous_value = spark.conf.get(key)
    if previous_value != value:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins when every partition of one side is small at runtime."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return overriding(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session's config and apply ``settings`` to the clone only, so that other queries are unaffected."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # A builder can leave application-level options in the session config, where they have no effect.
                if key in settings or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def session_for_input(
    spark: SparkSession, input_bytes: int, grouping: bool = False
) -> SparkSession:
    """Return a session that scales task count, rather than task size, with ``input_bytes`` of compressed input.

    Grouping or sorting triples needs about 40x their stored size in memory. Spark splits scans and coalesces shuffle
    partitions by stored size, and never adds shuffle partitions, so all three settings are tuned to the input here.
    Settings that already produce smaller tasks are kept, and ``spark`` is returned unchanged for small inputs.

    Aggregated rows are small in shuffle files but not in memory, so ``grouping`` coalesces fewer partitions.
    """
    bytes_per_task = task_input_limit(spark)
    num_tasks = -(-input_bytes // bytes_per_task)
    if num_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return spark
    num_partitions = max(num_tasks, shuffle_partitions(spark))
    expansion_factor = (
        _GROUPED_EXPANSION_FACTOR if grouping else _SHUFFLE_EXPANSION_FACTOR
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": math.ceil(
            expansion_factor * bytes_per_task
        ),
    }
    size_settings = {
        key: str(min(limit, _get_conf_as_bytes(spark, key)))
        for key, limit in limits.items()
    }
    partition_settings = dict.fromkeys(
        ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_CONF), str(num_partitions)
    )
    return clone_session(spark, size_settings | partition_settings)


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum total file size, in bytes, for broadcasting a pinned table."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(10 * 1024 * 1024)))


def min_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed to be worth splitting across tasks."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS_CONF, "10000"))


def task_input_limit(spark: SparkSession) -> int:
    """Return the target input size per task, in bytes, for a large table's files."""
    return int(spark.conf.get(TASK_INPUT_BYTES_CONF, str(8 * 1024 * 1024)))


def whole_upload_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, for reading an uploaded file without splitting it."""
    return int(spark.conf.get(WHOLE_UPLOAD_BYTES_CONF, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def session_vocabulary(spark: SparkSession) -> Vocabulary:
    """Return the default vocabulary with any ``spark.triplemill.vocabulary.FIELD`` URI overrides applied."""
    uris = asdict(DEFAULT_VOCABULARY)
    return Vocabulary(
        **{
            name: spark.conf.get(VOCABULARY_CONF_PREFIX + name, uri)
            for name, uri in uris.items()
        }
    )


def _get_conf_as_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
