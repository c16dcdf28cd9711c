"""Contract tests that every column-adding operator must pass for any input DataFrame."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, unhex

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from triplemill.llm import bpe
from triplemill.llm.likelihood import score_likelihood, train_masked_model
from triplemill.llm.main_text import extract_main_text, train_labeller
from triplemill.llm.personal_data import find_personal_data, train_tagger
from triplemill.llm.quality import fit_references, judge_quality
from triplemill.llm.secret_scan import find_secrets
from triplemill.llm.tables import resolve_vocabulary_path
from triplemill.llm.toxicity import ToxicityModel, score_toxicity
from triplemill.scale.frames import literal_table

OPERATORS = {
    "bpe": lambda _: partial(
        bpe.round_trip,
        codec=bpe.BytePairCodec.from_ranks(
            resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        ),
    ),
    "personal data": lambda _: partial(
        find_personal_data, tagger=train_tagger(max_examples=100)
    ),
    "secrets": lambda _: partial(find_secrets, limits={10: 0.05}),
    "quality": lambda docs: partial(judge_quality, references=fit_references(docs)),
    "likelihood": lambda docs: partial(
        score_likelihood, model=train_masked_model(docs, phases=1)
    ),
    "main text": lambda docs: partial(
        extract_main_text,
        labeller=train_labeller(docs, "text", layouts=50),
        html="text",
    ),
    "toxicity": lambda _: partial(score_toxicity, model=ToxicityModel({"one": 1.0})),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_other_columns_without_shuffle(spark, odd_documents, name):
    operator = OPERATORS[name](odd_documents)
    empty_df = operator(documents(spark, []))
    added_cols = [
        column for column in empty_df.columns if column not in odd_documents.columns
    ]
    assert added_cols and not empty_df.collect()

    null_df = literal_table(spark, [(None,) * 5] * 2, DOCUMENTS_SCHEMA)
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8_df = null_df.withColumn("text", unhex(lit("61FFE2")).cast("string"))
    conflicting_df = (
        odd_documents.union(null_df)
        .union(invalid_utf8_df)
        .withColumns(dict.fromkeys([*added_cols, "words", "_key"], lit("mine")))
    )
    result_df = operator(conflicting_df)
    rows = result_df.collect()
    assert (
        result_df.columns == conflicting_df.columns
        and len(rows) == len(EDGE_CASE_TEXTS) + 4
    )
    assert all(
        row.words == row["_key"] == "mine"
        and "mine" not in [row[column] for column in added_cols]
        for row in rows
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert ("Python" in plan) == (name not in ("secrets", "quality"))
