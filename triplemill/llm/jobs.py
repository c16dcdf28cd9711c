"""Jobs that run each operator on a full table of a corpus directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from triplemill.llm import bpe, personal_data, secret_scan, warc
from triplemill.llm.digests import concat_sha256_by_key
from triplemill.llm.likelihood import score_likelihood, train_masked_model
from triplemill.llm.main_text import extract_main_text, train_labeller
from triplemill.llm.manifest import write_manifest
from triplemill.llm.near_duplicates import find_near_duplicate_groups
from triplemill.llm.packing import SequenceLimits, load_encoder, pack_examples
from triplemill.llm.prefix_trie import build_prefix_trie
from triplemill.llm.quality import judge_quality
from triplemill.llm.spans import format_spans
from triplemill.llm.tables import read_corpus_table, resolve_vocabulary_path
from triplemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from triplemill.llm.vector_search import quantise, find_top_inner_products
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import pin
from triplemill.sources.scratch import ScratchFolder

TOXICITY_THRESHOLD = 0.5

_EOS_TOKEN_ID = 1
_MIN_SPLIT_TOKENS = 8
_QUERY_STRIDE = 100
_MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# DuckDB SQL equivalent of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    codec = bpe.BytePairCodec.from_ranks(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tagged_df = personal_data.find_personal_data(
        documents, personal_data.train_tagger(prose=documents)
    )
    spans = col("personal_spans")
    return _build_span_report(
        tagged_df,
        spans,
        F.filter(spans, lambda span: span.by_pattern),
        tuple(personal_data.PATTERNS),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets detected in each document."""
    scanned_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = col("secret_spans")
    known_spans = F.filter(spans, lambda span: span.kind != secret_scan.RANDOM_KIND)
    return _build_span_report(scanned_df, spans, known_spans, secret_scan.KNOWN_KINDS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document with the references for its language and flag whether it passes the quality filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = judge_quality(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each one by pseudo-likelihood."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_likelihood(documents, train_masked_model(documents))
    return scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "nats_per_token"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    matches_df = find_top_inner_products(
        vectors.where(col("vec_id") % _QUERY_STRIDE == 0), vectors
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, train_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained on the labels outside the holdout set."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    n_clauses = size("toxic_clauses").alias("n_clauses")
    return scored_df.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        score.alias("score"),
        predicted,
        n_clauses,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and report on each record and its resolved payload."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = output_dir or ScratchFolder(spark, "archive").path
    warc.write_archive(warc.build_warc_records(pages), output_dir)
    records_df = warc.read_archive(spark, output_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        col("key").cast(pages.schema["page_id"].dataType).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    resolved_df = warc.with_response(
        pin(records_df).frame, "page_id", "payload_bytes", "payload_digest"
    )
    refers_to = when(col("record_type") == "revisit", col("response.page_id")).alias(
        "refers_to"
    )
    return resolved_df.select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        refers_to,
    )


def build_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the ids of the conversations that end at it."""
    nodes, endings = build_prefix_trie(turns, conversations)
    conv_ids = col("conv_ids")
    digests_df = concat_sha256_by_key(
        endings,
        "node_id",
        conv_ids[0],
        concat_ws(",", conv_ids.cast("array<string>")),
        ",",
    )
    digest = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return nodes.join(digests_df, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *count_cols, digest
    )


def audit_manifest(
    released_df: DataFrame, received_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a manifest of the released documents (one Merkle tree per language) and verify the received ones."""
    output_dir = output_dir or ScratchFolder(released_df.sparkSession, "manifest").path
    audit_df = write_manifest(
        released_df, output_dir, "doc_id", "lang", _MANIFEST_FIELDS
    ).verify(received_df)
    siblings = concat_ws(
        "", transform("proof", lambda step: concat(step["before"], step["after"]))
    )
    digest = when(isnotnull("proof"), sha2(siblings, 256)).alias("proof_sha256")
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out 20% of the documents for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_holdout())
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity(balanced_join(documents, pin(doc_labels), "doc_id"))


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return document pieces packed for pre-training, with no loss masking and documents split to fill gaps."""
    encoder = load_encoder(resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return pack_examples(
        documents, encoder, _EOS_TOKEN_ID, SequenceLimits(), _MIN_SPLIT_TOKENS
    ).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _build_span_report(
    df: DataFrame, spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return df.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )
