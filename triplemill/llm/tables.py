"""Read the tables of a corpus directory, each stored as ``NAME.parquet``, and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from triplemill.llm.arrays import SLICE_BYTES
from triplemill.session import apply_defaults
from triplemill.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Arrow batches sent to Python are copied off-heap several times, so Spark's 64 MB default would strain executor memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings`` tables."""
    apply_defaults(spark, _SMALL_BATCH_CONF)
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)
