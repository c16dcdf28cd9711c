"""Sample texts and DataFrame helpers. All data is synthetic."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplemill.scale.frames import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_COMMON_WORDS = (
    "the the the the of of and and to a in is that it for on with as was by".split()
)


def prose(seed: int, words: int = 200) -> str:
    """Generate sentences of random words, about 40% of which are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(string.ascii_lowercase, k=6))
        )

    tokens = [generate_word() for _ in range(words)]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "a\x00b \x1c\x85  　 c",
    "﻿Été naïve İ ß 漢字 😀😀 é 'quoted' it’s",
    "  two  spaces \n\n and   more \n",
    "x" * 5000,
    prose(0, 30_000),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    rows = [
        (doc_id, text, lang, "test", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


def column(df: DataFrame, col_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            df.select("doc_id", col_name).collect(), key=lambda row: row[0]
        )
    ]
