"""Tests that splitting large blocks matches an all-pairs comparison at linear cost. All person data is synthetic."""

import logging
import random
import string

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.support import (
    TITLE,
    bag,
    line,
    ns,
    rows,
    count_shuffled_rows,
    make_triples_df,
)
from triplemill import vocabulary as ids
from triplemill.learning import duplicates
from triplemill.learning.duplicates import match_duplicate_people
from triplemill.learning.typos import (
    find_fuzzy_matches,
    char_bitmask,
    passes_bitmask_filter,
)
from triplemill.scale.frames import run_concurrently, literal_table

pytestmark = pytest.mark.usefixtures("scalable_plans")

ALL_CLOSE_PAIRS_SQL = """
    WITH texts AS (SELECT unnest($texts) AS text)
    SELECT 0, a.text, b.text FROM texts a, texts b
    WHERE levenshtein(a.text, b.text) BETWEEN 1 AND least(2, length(a.text) // 3, length(b.text) // 3)
"""


def make_same_town_people(count: int) -> list[str]:
    """Generate people sharing a birthplace and nationality, including one duplicate pair with a typo in each name part."""
    rng = random.Random(count)
    names = [
        "_".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in "ab")
        for _ in range(count)
    ]
    names[77:79] = "Bartholomew_Quincy", "Bartholomeu_Quincey"
    lines = [line(f"m.{n}x", TITLE, f'"{name}"') for n, name in enumerate(names)]
    facts = {ids.BIRTH_PLACE: ns("m.town"), ids.NATIONALITY: ns("m.land")}
    return lines + [
        line(f"m.{n}x", *fact) for n in range(count) for fact in facts.items()
    ]


def test_fuzzy_matches_equal_all_pairs_comparison(spark):
    rng = random.Random(0)
    short_texts = {"".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(300)}
    padding = string.ascii_lowercase + "012"
    texts = sorted(
        {
            variant
            for text in short_texts
            for variant in (text, padding + text, text + padding)
        }
    )
    input_rows = [*((0, text) for text in [*texts, *texts[:9], None]), (1, "abcabd")]
    matches_df = find_fuzzy_matches(
        literal_table(spark, input_rows, "kind int, text string")
    )
    assert sorted(rows(matches_df)) == sorted(
        duckdb.execute(ALL_CLOSE_PAIRS_SQL, {"texts": texts}).fetchall()
    )


def test_bitmask_filter_prunes_most_pairs_without_false_negatives(spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices(string.ascii_lowercase + "éж漢😀 ", k=9)) for _ in range(40)
    ]
    texts = sorted(
        {
            variant
            for name in names
            for variant in (name, name[2:], f"x{name}y", f"qz{name[2:]}", "")
        }
    )
    pairs_df = literal_table(
        spark, [(0, a, b) for a in texts for b in texts], "kind int, a string, b string"
    )
    candidates = set(
        rows(
            pairs_df.where(
                passes_bitmask_filter(char_bitmask(col("a")), char_bitmask(col("b")))
            )
        )
    )
    assert candidates >= set(
        duckdb.execute(ALL_CLOSE_PAIRS_SQL, {"texts": texts}).fetchall()
    )
    assert len(candidates) < len(texts) ** 2 / 10


def test_low_score_pairs_are_filtered_before_shuffle(spark):
    columns = (
        "id % 1000 AS id",
        "id AS match_id",
        "if(id = 1005, 0.9d, id / 1e6) AS score",
        "id % 1000 = 7 AS known",
    )
    best_matches_df = duplicates._select_best_matches(
        spark.range(3000).selectExpr(*columns), 0.05
    )
    assert sorted(rows(best_matches_df)) == [(5, 1005, 0.9), (7, 2007, 2007 / 1e6)]
    assert count_shuffled_rows(best_matches_df) <= 4


def test_splitting_large_blocks_preserves_matches(spark):
    rng = random.Random(1)
    value_options = {
        ids.BIRTH_DATE: [
            '"1950"',
            '"1950-03"',
            '"1950-03-02"',
            '"1950-03-02T10:00"',
            '"1950-04-01"',
            '"1951"',
            None,
        ],
        ids.BIRTH_PLACE: [ns("m.town")],
        ids.NATIONALITY: [ns("m.land")] * 5 + [ns("m.far")],
        ids.PROFESSION: [*(ns(f"m.trade{n}") for n in range(12)), None],
    }
    lines = []
    for n in range(300):
        name = "_".join(
            "".join(rng.choices("abcd", k=rng.choice([2, 3, 6]))) for _ in "ab"
        )
        facts = {TITLE: f'"{name}"' if n % 9 else None} | {
            pred: rng.choice(values) for pred, values in value_options.items()
        }
        lines += [
            line(f"m.{n}x", pred, value) for pred, value in facts.items() if value
        ]
    triples = make_triples_df(
        spark, [*lines, line("m.1x", ids.REPLACED_BY, ns("m.2x"))]
    )
    split_matches, all_pairs_matches = run_concurrently(
        spark,
        lambda: bag(
            match_duplicate_people(
                triples, min_score=0, max_share=1, small_cell=3
            ).predictions
        ),
        lambda: bag(
            match_duplicate_people(
                triples, min_score=0, max_share=1, small_cell=300
            ).predictions
        ),
    )
    assert split_matches == all_pairs_matches and len(split_matches) == 300


def test_large_block_needs_few_comparisons_per_person(spark, caplog):
    with caplog.at_level(logging.INFO, duplicates.__name__):
        result = match_duplicate_people(
            make_triples_df(spark, make_same_town_people(3000)),
            min_score=0,
            max_share=1,
        )
    ((num_comparisons, num_people),) = [
        record.args for record in caplog.records if record.name == duplicates.__name__
    ]
    assert num_people == 3000 and num_comparisons < 3 * num_people
    likely_matches = rows(
        result.predictions.where("score > 0.5").select("id", "match_id")
    )
    assert set(likely_matches) == {("m.77x", "m.78x"), ("m.78x", "m.77x")}
