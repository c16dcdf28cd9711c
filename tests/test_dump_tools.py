"""Tests for slicing, sampling, validating and exporting dump lines, and for approximate table statistics."""

import gzip
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import bag, make_lines_df, rows, run_sql
from triplemill.jobs import audits, builds, profiles, reports, searches
from triplemill.jobs.catalog import Catalog
from triplemill.jobs.crosscheck import prepend_shared_ctes
from triplemill.operators.blocks import check_subject_blocks
from triplemill.operators.reports import compute_name_coverage
from triplemill.operators.search import preview_lines, sample_subjects
from triplemill.scale.pinning import pin
from triplemill.sources.dump import read_dump
from triplemill.sources.versions import MissingInputError


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["", "# note", " \t\r"], ("empty", 0, None, None)),
        (["z 1", "", "z\t2", "# a", " z 3", "a 1", "m"], ("sorted", 5, None, None)),
        (["a", "b", "", "c", "b", "a"], ("not_sorted", 5, 5, "b")),
        (["a", "a", "b", "a", "c", "b", "a"], ("not_sorted", 7, 4, "a")),
    ],
)
def test_check_subject_blocks(huge, lines, expected):
    assert rows(check_subject_blocks(make_lines_df(huge, lines))) == [expected]


def test_regrouped_dump_passes_block_check(huge, odd_dir, tmp_path):
    regrouped_df = audits.regroup_dump(huge, odd_dir, str(tmp_path))
    saved_df = pin(read_dump(huge, str(tmp_path))).frame
    assert rows(saved_df.orderBy("pos").select("line")) == rows(
        regrouped_df.orderBy("line_no").select("line")
    )
    assert (
        check_subject_blocks(saved_df.where(col("line").startswith("<"))).first().status
        == "sorted"
    )


@pytest.mark.parametrize("start", [1, 17, 298, 301])
def test_preview_uses_line_numbers_not_positions(spark, start):
    lines_df = make_lines_df(spark, [str(line_no) for line_no in range(1, 301)])
    assert rows(preview_lines(lines_df, start, 4)) == [
        (line_no, str(line_no)) for line_no in range(start, min(start + 5, 301))
    ]


def test_preview_random_start_is_reproducible_with_seed(spark):
    lines_df = spark.range(1_000_100).selectExpr(
        "id * 3 - 99 AS pos", "cast(id + 1 AS string) AS line"
    )
    preview = rows(preview_lines(lines_df, seed=5))
    assert len(preview) == 26
    assert all(str(line_no) == text for line_no, text in preview)
    assert preview == rows(preview_lines(lines_df, seed=5))


def test_sampling_keeps_whole_subjects_and_is_deterministic_per_subject(
    spark, data_root, tmp_path
):
    catalog = Catalog(spark, str(data_root / "sf0.01"))
    triples = [
        (pos, text)
        for pos, text in sorted(rows(catalog.lines))
        if text.count("\t") >= 2
    ]
    sample = sorted(
        rows(searches.sample_subject_blocks(spark, catalog.data_dir, str(tmp_path)))
    )
    all_subjects, sampled_subjects = (
        {text.split("\t")[0] for _, text in lines} for lines in (triples, sample)
    )

    assert abs(len(sampled_subjects) - len(all_subjects) / 10) <= 1 + 1.5 * math.sqrt(
        len(all_subjects)
    )
    assert sample == [
        (pos, text) for pos, text in triples if text.split("\t")[0] in sampled_subjects
    ]
    saved_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in sorted(tmp_path.rglob("*.gz"))
    )
    assert saved_bytes.decode() == "".join(f"{text}\n" for _, text in sample)
    even_pos_df = catalog.lines.where("pos % 2 = 0").repartition(5)
    assert sorted(rows(sample_subjects(even_pos_df, 0.1))) == [
        row for row in sample if row[0] % 2 == 0
    ]
    assert sorted(rows(sample_subjects(catalog.lines, 0.1, seed=1))) != sample


def test_histogram_is_saved_in_descending_count_order(huge, odd_dir, tmp_path):
    counts = sorted(
        rows(profiles.predicate_histogram(huge, odd_dir, str(tmp_path))),
        key=lambda row: (-row[1], row[0]),
    )
    saved_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.rglob("*.txt"))
    )
    assert saved_bytes.decode() == "".join(
        f"{n} {predicate}\n" for predicate, n in counts
    )


def test_sort_events_preserves_all_rows(huge, odd_dir):
    events = sorted(rows(builds.sort_events(huge, odd_dir)))
    assert [row[0] for row in events] == list(range(1, len(events) + 1))
    assert events == sorted(events, key=lambda row: (row[1] is None, row[1]))
    assert Counter(row[1:] for row in events) == bag(
        Catalog(huge, odd_dir).table("event_facts")
    )


def assert_estimates_are_close(estimated, exact, num_exact_cols):
    assert sorted(row[:num_exact_cols] for row in estimated) == sorted(
        row[:num_exact_cols] for row in exact
    )
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[num_exact_cols:] == pytest.approx(
            exact_row[num_exact_cols:], rel=0.05, abs=2
        )


def test_approx_domain_cardinalities_are_within_tolerance(spark, data_root, odd_dir):
    sql = prepend_shared_ctes("""-- uses: statements
        SELECT split_part(predicate, '.', 1), count(*), count(DISTINCT s), count(DISTINCT o)
        FROM statements WHERE local_predicate GROUP BY ALL
        """)
    for data_dir in (str(data_root / "sf0.1"), odd_dir):
        _, exact = run_sql(data_dir, sql)
        assert_estimates_are_close(
            rows(profiles.approx_domain_cardinalities(spark, data_dir)), exact, 2
        )


def test_table_stats_match_sql_in_approx_and_exact_modes(spark, data_root, odd_dir):
    sql = prepend_shared_ctes("""-- uses: facts
        SELECT file, count(*), count(DISTINCT predicate), count(DISTINCT subject) FROM facts GROUP BY file
        """)
    for data_dir in (str(data_root / "sf0.1"), odd_dir):
        _, exact = run_sql(data_dir, sql)
        assert_estimates_are_close(rows(reports.table_shape(spark, data_dir)), exact, 3)
        assert bag(reports.table_shape(spark, data_dir, exact=True)) == Counter(exact)


def test_name_coverage_rounds_half_up(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 1, '', NULL) AS subject_name", "if(id < 23, '', NULL) AS object_name"
    )
    assert rows(compute_name_coverage({"t": df})) == [("t", 0.1, 1.2)]


@pytest.mark.parametrize(
    ("job", "remedy"),
    [
        (reports.table_shape, "step 3"),
        (builds.sort_events, "step 5"),
        (reports.events_in_month, "step 5 .* step 6"),
    ],
)
def test_missing_table_error_names_required_step(spark, tmp_path, job, remedy):
    with pytest.raises(MissingInputError, match=remedy):
        job(spark, str(tmp_path))
