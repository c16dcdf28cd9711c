"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last return the documents table columns and drop any extra columns,
regardless of name. Texts are never truncated, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from triplemill.llm.jobs import (
    TOXICITY_THRESHOLD,
    build_packed_pieces,
    fit_toxicity_model,
)
from triplemill.llm.near_duplicates import drop_near_duplicates
from triplemill.llm.quality import judge_quality
from triplemill.llm.secret_scan import redact_secrets
from triplemill.llm.tables import read_corpus_table
from triplemill.llm.toxicity import score_toxicity
from triplemill.session import create_session
from triplemill.sources import filesystem
from triplemill.sources.scratch import ScratchFolder
from triplemill.sources.tables import write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    scored_df = score_toxicity(docs, fit_toxicity_model(spark, sf_dir))
    return scored_df.where(col("toxicity") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty), repetitive, or atypical for their language."""
    return judge_quality(docs).where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Rows without secrets are unchanged."""
    n_chars = when(size("secret_spans") > 0, length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position. Null text yields one EOS token."""
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", blank_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes at most part of
    one stage. Outputs are kept in ``output_dir`` under their stage names. If it is not set, they are written to the
    shared scratch space, where each is deleted once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        scratch = ScratchFolder(spark, name)
        path = filesystem.join(output_dir, name) if output_dir else scratch.path
        write_table(result_df, path)
        if previous_scratch:
            previous_scratch.remove()
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(create_session(), arguments.corpus, arguments.out)
