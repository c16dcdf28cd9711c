"""Tests for diffing two dumps and merging the changes into a saved table. All dumps are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import TITLE, bag, line, ns, rows, make_triples_df
from triplemill import cli, schemas
from triplemill.jobs.builds import publish_next_release
from triplemill.operators.differences import to_patch_feed, diff_statements
from triplemill.operators.names import build_names
from triplemill.operators.tables import build_people
from triplemill.plans.build import RELEASED_TABLES
from triplemill.plans.merges import DomainTable
from triplemill.rules import default_rules
from triplemill.scale.joins import balanced_join
from triplemill.sources.tables import read_table
from triplemill.vocabulary import PARENTS


def statements(lines) -> set[tuple]:
    return {tuple(text.split("\t")[:3]) for text in lines if text.count("\t") >= 2}


@pytest.mark.parametrize("session", ["spark", "huge"])
def test_diff_matches_set_difference_of_statements(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    subjects = ["m.hot"] * 30 + [f"m.{i}" for i in range(60)]
    old_lines = [
        line(rng.choice(subjects), PARENTS, f'"{rng.randrange(40)}"')
        for _ in range(400)
    ]
    new_lines = [
        *rng.sample(old_lines, 370),
        line("m.new", PARENTS, ns("m.1")),
        "\t\t",
        "",
        "cut\toff",
    ]
    old_lines += ["twice\tp\tgone"] * 2 + ["shifted\tab\tc", "ending\tp\to\t.\r"]
    new_lines += ["twice\tp\tcome"] * 2 + ["shifted\ta\tbc", "ending\tp\to"]

    expected = [
        ("add", *terms) for terms in statements(new_lines) - statements(old_lines)
    ]
    expected += [
        ("delete", *terms) for terms in statements(old_lines) - statements(new_lines)
    ]
    assert bag(
        diff_statements(
            make_triples_df(spark, old_lines), make_triples_df(spark, new_lines)
        ).drop("pos")
    ) == Counter(expected)


def test_diff_compares_statements_only_for_changed_subjects(spark):
    old_lines = [line(f"m.{i % 50}", PARENTS, f'"{i}"') for i in range(200)]
    with patch(
        "triplemill.operators.differences.balanced_join", wraps=balanced_join
    ) as join_spy:
        diff_df = diff_statements(
            make_triples_df(spark, old_lines), make_triples_df(spark, old_lines[:0:-1])
        )
    assert rows(diff_df.select("op", "o")) == [("delete", '"0"')]
    assert join_spy.call_args.args[1].count() == 1


@pytest.mark.parametrize(
    "lines", [[], [line("m.a", PARENTS, ns("m.b"))]], ids=["empty", "one line"]
)
def test_identical_dumps_produce_no_patches(spark, lines):
    triples = make_triples_df(spark, lines)
    assert (
        rows(to_patch_feed(diff_statements(triples, triples), datetime(2024, 3, 1)))
        == []
    )


def test_merging_diff_matches_full_rebuild_from_new_dump(spark, tmp_path):
    unchanged = line("m.a", PARENTS, ns("m.b"))
    old_df = make_triples_df(
        spark, [line("m.b", TITLE, '"Old"'), unchanged, line("m.a", PARENTS, ns("m.c"))]
    )
    titles = [line("m.b", TITLE, f'"{title}"') for title in ("Zed", "Abel")]
    new_df = make_triples_df(
        spark, [unchanged, *titles, line("m.b", PARENTS, ns("m.d"))]
    )
    table = DomainTable(spark, str(tmp_path), default_rules())
    table.save(old_df)
    table.merge(to_patch_feed(diff_statements(old_df, new_df), datetime(2024, 3, 1)))
    assert rows(table.names()) == [("m.b", "Zed")]
    assert bag(table.read()) == bag(build_people(new_df, build_names(new_df)))


def test_cli_diff_writes_patch_feed(spark, tmp_path):
    deleted, unchanged, added = (
        line("m.a", PARENTS, ns(parent)) for parent in ("m.b", "m.c", "m.d")
    )
    for dump_name, lines in {
        "old": [deleted, unchanged],
        "new": [unchanged, added],
    }.items():
        (tmp_path / dump_name).mkdir()
        for shard, text in enumerate(lines):
            (tmp_path / dump_name / f"{shard}.gz").write_bytes(
                gzip.compress(text.encode())
            )
    paths = [str(tmp_path / name) for name in ("old", "new", "feed")]
    assert cli.main(["diff", *paths, "--first-id", "7"], spark) == 0
    feed_df = read_table(spark, paths[-1], schemas.PATCHES)
    assert sorted(rows(feed_df.select("patch_id", "op", "line"))) == [
        (7, "add", added),
        (8, "delete", deleted),
    ]
