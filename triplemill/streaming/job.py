"""Base class for streaming jobs with a landing directory, an output directory and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplemill.session import apply_defaults
from triplemill.sources import filesystem
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# There is no watermark, so state is never evicted and may outgrow the heap. RocksDB stores it on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass
class StreamingJob(ABC):
    """A job that ingests files from ``landing`` and writes its tables and checkpoints to ``out``.

    A new job on the same directories resumes from the last checkpoint with exactly-once semantics. Files must
    appear in ``landing`` atomically, for example by being moved there.
    """

    spark: SparkSession
    landing: str
    out: str
    _: KW_ONLY
    files_per_batch: int | None = None
    vocabulary: Vocabulary = DEFAULT_VOCABULARY

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest published state of the job's main table."""

    @abstractmethod
    def _writers(self) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Poll for new files at the given trigger interval until the returned queries are stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, **trigger_options: str | bool) -> list[StreamingQuery]:
        # Cap listing parallelism; otherwise Spark launches one listing task per file in a batch.
        listing_parallelism = max(self.spark.sparkContext.defaultParallelism, 16)
        apply_defaults(
            self.spark,
            {
                **STATE_STORE_DEFAULTS,
                _LISTING_PARALLELISM_CONF: str(listing_parallelism),
            },
        )
        return [
            writer.trigger(**trigger_options).start(
                checkpointLocation=self._path("checkpoints", name)
            )
            for name, writer in self._writers().items()
        ]

    def _source(self, schema: str, file_format: str = "parquet") -> DataFrame:
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(str(self.landing), file_format, schema)

    def _path(self, *names: str) -> str:
        return filesystem.join(self.out, *names)
