"""Tests for the external key crosswalk and topic extraction. All dumps are synthetic."""

import random

import pytest

from tests.odd_graph import write_tables
from tests.support import TITLE, line, make_lines_df, ns, rows
from triplemill.graph.topics import extract_topics, find_reachable_nodes
from triplemill.jobs.graphs import build_key_crosswalk, extract_topic_dump
from triplemill.scale.frames import literal_table
from triplemill.scale.pinning import Workspace
from triplemill.sources.dump import read_dump
from triplemill.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("scalable_plans")

KEY = "type.object.key"
TYPE = "type.object.type"
REPLACED = "common.topic.replaced_by"

# (expected role in the film extract, dump line) pairs. The role is None for lines that should not be extracted.
FILMS = [
    (None, line("m.film", TYPE, ns("film.film"))),
    ("seed", line("m.film", TITLE, '"Film"')),
    *[("seed", line("m.film", "film.film.starring", ns("m.role")))] * 2,
    ("seed", line("m.film", "film.film.note", '"m.spelled"')),
    ("node", line("m.role", "film.performance.actor", ns("m.star"))),
    ("node", line("m.role", "film.performance.fee", ns("m.fee"))),
    ("node", line("m.fee", "measure.of", ns("m.role"))),
    ("node", line("m.fee", "measure.unit", ns("m.typed"))),
    ("border", line("m.star", TITLE, '"Star"')),
    ("border", line("m.star", TITLE, '"Second_title"@fr')),
    (None, line("m.star", TITLE, '"unclosed')),
    (None, line("m.star", "people.person.spouse_s", ns("m.marriage"))),
    (None, line("m.marriage", "people.marriage.from", '"1990"')),
    (None, line("m.typed", TYPE, ns("finance.currency"))),
    (None, line("m.typed", "finance.currency.code", '"XXX"')),
    (None, line("m.spelled", "measure.value", "1")),
    (None, line("<m.film>", "film.film.note", '"outside the namespace"')),
]


def write_data_dir(data_dir, dump_lines, excluded=()) -> str:
    tables = {
        "dump_lines": [(pos, "shard", text) for pos, text in enumerate(dump_lines)],
        "rule_lines": [(i, "exclude", ns(rule)) for i, rule in enumerate(excluded)],
    }
    return write_tables(data_dir, tables)


def test_crosswalk_resolves_keys_to_current_ids_and_reports_owners(spark, tmp_path):
    dump_lines = [
        line("m.old", KEY, '"/en/zo$00EB_lane"'),
        line("m.old", KEY, r'"\u002Fen/zo$00EB_lane"@fr'),
        line("m.new", KEY, '"/en/zo$00EB_lane"'),
        line("m.old", REPLACED, ns("m.new")),
        line("m.new", TITLE, '"New"'),
        *(line(subject, KEY, '"/7"') for subject in ("m.new", "m.loop")),
        line("m.loop", REPLACED, ns("m.loop")),
        line("m.loop", TITLE, '""'),
        *(line("m.new", KEY, term) for term in ('"plain"', '"/en/"', ns("en.x"))),
        line("<elsewhere>", KEY, '"/en/x"'),
    ]
    crosswalk_df = build_key_crosswalk(
        spark, write_data_dir(tmp_path, dump_lines), str(tmp_path / "out")
    )
    assert sorted(rows(crosswalk_df)) == [
        ("", "7", "m.loop", "7", "m.loop", None, 2),
        ("", "7", "m.new", "7", "m.new", "New", 2),
        ("/en", "zo$00EB_lane", "m.new", "zoë_lane", "m.new", "New", 1),
        ("/en", "zo$00EB_lane", "m.old", "zoë_lane", "m.new", "New", 1),
    ]
    invalid_keys_df = read_table(
        spark, str(tmp_path / "out" / "unusable"), "pos long, problem string"
    )
    assert sorted(rows(invalid_keys_df)) == [
        (9, "no_slash"),
        (10, "empty_key"),
        (11, "no_literal"),
    ]


def test_extract_contains_seeds_reachable_nodes_and_border_titles(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [text for _, text in FILMS], excluded=[TYPE])
    extract_df = extract_topic_dump(
        spark, data_dir, str(tmp_path / "out"), ["film.film"]
    )
    assert sorted(rows(extract_df)) == [
        (pos, role, text) for pos, (role, text) in enumerate(FILMS) if role
    ]
    saved_rows = sorted(rows(read_dump(spark, str(tmp_path / "out"))))
    assert [text for _, text in saved_rows] == [text for role, text in FILMS if role]
    assert list(tmp_path.glob("out/*/*.gz"))


def test_extract_is_empty_without_seeds(spark):
    assert extract_topics(
        make_lines_df(spark, [text for _, text in FILMS]), ["music.album"]
    ).isEmpty()


def test_reachable_nodes_match_bfs_and_long_chain_needs_few_iterations(
    spark, monkeypatch
):
    rng = random.Random(3)
    edges = {(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(80)}
    edges |= {(f"c{i}", f"c{i + 1}") for i in range(500)} | {
        ("n0", "c0"),
        ("c500", "n5"),
    }
    edges |= {("x", "y"), ("y", "x"), ("y", "z"), ("w", "z")}
    expected = {"n0", "n1"}
    while frontier := {dst for src, dst in edges if src in expected} - expected:
        expected |= frontier

    pin_calls, original_pin = [], Workspace.pin
    monkeypatch.setattr(
        Workspace,
        "pin",
        lambda *args, **kwargs: pin_calls.append(args) or original_pin(*args, **kwargs),
    )
    with Workspace(spark) as workspace:
        start_nodes = workspace.pin(
            literal_table(spark, [("n0",), ("n1",)], "id string")
        )
        reachable = find_reachable_nodes(
            start_nodes,
            literal_table(spark, edges, "id string, object string"),
            workspace,
        )
        assert sorted(rows(reachable.frame)) == sorted(zip(expected))
    assert "c500" in expected and len(pin_calls) < 20
