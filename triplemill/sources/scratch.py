"""Working space that every executor can reach: the folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

from triplemill.session import is_local
from triplemill.sources import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_CONF, None)
                or _create_local_temp_folder(spark)
            )
        return sc.getCheckpointDir()


class ManagedFolder:
    """An output path owned by this run, which must not already exist. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, path: str):
        if filesystem.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        self._spark = spark
        self._path = path

    @property
    def path(self) -> str:
        """The path to write to. It does not exist until it is written."""
        return self._path

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = filesystem.get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


class ScratchFolder(ManagedFolder):
    """A new, uniquely named path under the scratch root."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark,
            filesystem.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}"),
        )


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="triplemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
