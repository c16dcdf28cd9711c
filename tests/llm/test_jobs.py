"""End-to-end tests for the jobs and the pipeline on a full corpus directory."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32, lit, when

import corpus_pipeline
from tests.llm import plain
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from triplemill.llm import jobs
from triplemill.llm.tables import resolve_vocabulary_path
from triplemill.scale.frames import literal_table

pytestmark = pytest.mark.usefixtures("scalable_plans")


def table(directory: str, name: str, key_col: str, value_col: str) -> dict:
    arrow_table = pq.read_table(f"{directory}/{name}")
    return dict(
        zip(
            arrow_table[key_col].to_pylist(),
            arrow_table[value_col].to_pylist(),
            strict=True,
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return table(corpus_dir, "documents.parquet", "doc_id", "text")


def test_encode_documents(spark, corpus_dir, texts):
    encode = plain.load_tiktoken_encoding(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    ).encode_ordinary
    token_ids = {key: encode(text) for key, text in texts.items()}
    expected = [
        (key, len(ids), sha256(",".join(map(str, ids))), sha256(texts[key]))
        for key, ids in token_ids.items()
    ]
    assert sorted(
        map(tuple, jobs.encode_documents(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_pack_documents(spark, corpus_dir, texts):
    encode = plain.load_tiktoken_encoding(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    ).encode_ordinary
    token_ids = {
        key: np.array([*encode(text), 1], "<u4") for key, text in texts.items()
    }
    pieces = jobs.pack_documents(spark, corpus_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    n_tokens = sum(row.length for row in pieces)
    assert (
        sum(map(len, token_ids.values()))
        == n_tokens
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


@pytest.mark.parametrize(
    ("job", "find"),
    [
        (jobs.personal_data_report, plain.personal_spans),
        (jobs.secret_report, plain.secret_spans),
    ],
)
def test_span_reports(spark, corpus_dir, texts, job, find):
    rows = job(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))
        counts = Counter(
            {
                name[2:]: count
                for name, count in row.asDict().items()
                if name.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, _, _ in spans)


def test_quality_predictions_match_labels(spark, corpus_dir, texts):
    labels = table(corpus_dir, "labels.parquet", "doc_id", "quality")
    rows = jobs.quality_report(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        key: plain.quality_counts(text) for key, text in texts.items()
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.98


def test_every_document_has_likelihood_score(spark, corpus_dir, texts):
    rows = jobs.document_likelihoods(spark, corpus_dir).collect()
    assert sorted(
        row.doc_id for row in rows if row.pseudo_log_likelihood <= 0
    ) == sorted(texts)


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(jobs.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and sorted(
        map(tuple, jobs.nearest_embeddings(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_duplicate_groups(spark, corpus_dir, texts):
    actual = {
        row.doc_id: row.component_id
        for row in jobs.duplicate_groups(spark, corpus_dir).collect()
    }
    assert actual == plain.components(texts)


def test_page_texts_match_article_content(spark, corpus_dir):
    def extract_article(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = table(corpus_dir, "pages.parquet", "page_id", "html")
    actual = {
        row.page_id: row.text for row in jobs.page_texts(spark, corpus_dir).collect()
    }
    assert actual == {key: extract_article(page) for key, page in pages.items()}


def test_predicts_toxicity_on_held_out_documents(spark, corpus_dir):
    labels = table(corpus_dir, "labels.parquet", "doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] > 2 * (confusion[1, 0] + confusion[0, 1])


def test_held_out_labels_do_not_leak_into_model(spark, corpus_dir, tmp_path):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    flipped = when(
        crc32(labels.doc_id.cast("string")) % 5 == 0, 1 - labels.toxic
    ).otherwise(labels.toxic)
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{corpus_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert jobs.fit_toxicity_model(spark, str(tmp_path)) == jobs.fit_toxicity_model(
        spark, corpus_dir
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic text, low-quality text and credential are synthetic test data.
    edge_cases = [
        prose(0) + " Again.",
        prose(40) + " token=abcdefghijklmnop",
        prose(41).upper(),
        None,
        "",
    ]
    input_texts = [
        *map(prose, range(30)),
        *edge_cases,
        *(f"Gnarf {prose(seed)} Gnarf, gnarf." for seed in range(50, 60)),
    ]
    rows = [
        (key, text, "en" if key else None, None, None, "clash")
        for key, text in enumerate(input_texts)
    ]
    literal_table(
        spark, rows + rows[1:2], f"{DOCUMENTS_SCHEMA}, kept string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(key, int(key >= 35)) for key in range(len(input_texts))]
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = {
        name: pq.read_table(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        tuple(output.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs.values()
    )
    assert {
        name: sorted(output["doc_id"].to_pylist())
        for name, output in stage_outputs.items()
    } == {
        "toxicity": sorted([1, *range(35)]),
        "quality": sorted([1, *range(32)]),
        "near_duplicates": [*range(30), 31],
        "secrets": [*range(30), 31],
    }
    redacted = table(f"{tmp_path}/out", "secrets", "doc_id", "text")
    assert redacted == {
        **dict(enumerate(input_texts[:30])),
        31: prose(40) + " [SECRET]",
    }
    decode = plain.load_tiktoken_encoding(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    ).decode
    packed_ids = b"".join(
        row.ids for row in sorted(pieces_df.where("doc_id = 31").collect())
    )
    assert decode(np.frombuffer(packed_ids, "<u4").tolist()[:-1]) == redacted[31]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", []),
        ("quality", [None, *range(9)]),
        ("near_duplicates", [4, 9]),
        ("secrets", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, dropped):
    """Cover nulls in every column, empty and very long texts, duplicate texts and rows, and column name conflicts."""
    literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (key, text, "en", "test", None)
        for key, text in enumerate([*EDGE_CASE_TEXTS, *map(prose, range(1, 30))])
    ]
    rows += [(None,) * 5, rows[9]]
    conflicting_cols = dict.fromkeys(
        ["toxicity", "kept", "n_words", "key", "secret_spans", "ids", "start"],
        lit("mine"),
    )
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    input_df = literal_table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_cols
    )

    result_df = stage_fn(spark, input_df, str(tmp_path))
    expected_counts = Counter(row[0] for row in rows) - Counter(dropped)
    if stage == "packing":
        assert (
            Counter(row.doc_id for row in result_df.where("start = 0").collect())
            == expected_counts
        )
    else:
        actual = list(map(tuple, result_df.collect()))
        assert Counter(row[0] for row in actual) == expected_counts and set(
            actual
        ) <= set(rows)
    assert stage_fn(
        spark, literal_table(spark, [], DOCUMENTS_SCHEMA), str(tmp_path)
    ).isEmpty()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
