"""Tests for merging patches and updated names into persisted tables."""

from collections import Counter
from datetime import datetime

from tests.support import TITLE, bag, line, ns, rows, make_triples_df
from triplemill import schemas
from triplemill.jobs import updates
from triplemill.operators.names import build_names, label_unnamed_nodes, update_names
from triplemill.operators.patches import get_latest_patches
from triplemill.operators.tables import build_people
from triplemill.operators.triples import extract_links
from triplemill.plans.merges import DomainTable, TripleTable
from triplemill.rules import default_rules
from triplemill.scale.frames import literal_table
from triplemill.vocabulary import MARRIAGE_FROM, PARENTS, PERSON_MARRIAGE


def feed(spark, *edits):
    """Build a patch DataFrame from ``(day, op, line)`` tuples, with arrival times in reverse of the listed order."""
    patches = [
        (
            patch_id,
            day and datetime(2024, 3, day),
            datetime(2024, 4, 28 - patch_id),
            "editor",
            op,
            text,
        )
        for patch_id, (day, op, text) in enumerate(edits)
    ]
    return literal_table(spark, patches, schemas.PATCHES)


def test_merging_patches_is_idempotent(spark, odd_dir, tmp_path):
    for job in (updates.apply_patches, updates.merge_people_patches):
        output_dir = tmp_path / job.__name__
        assert bag(job(spark, odd_dir, str(output_dir))) == bag(
            job(spark, odd_dir, str(output_dir))
        )
        assert len(list(output_dir.iterdir())) == 3


def test_invalid_patches_are_quarantined_with_reason(spark, tmp_path):
    existing_line = line("m.a", PARENTS, ns("m.b"))
    new_line = line("m.a", PARENTS, ns("m.c"))
    table = TripleTable(spark, str(tmp_path))
    table.save(make_triples_df(spark, [existing_line]))
    table.merge(
        feed(
            spark,
            (1, "DELETE", existing_line),
            (None, "delete", existing_line),
            (1, "add", "cut\toff"),
            (1, "add", new_line),
        )
    )
    assert set(rows(table.read().select("o", "patch_id"))) == {
        (ns("m.b"), None),
        (ns("m.c"), 3),
    }
    problems = dict(rows(table.unusable_patches().select("patch_id", "problem")))
    assert problems == {0: "unknown_op", 1: "no_time", 2: "no_triple"}


def test_title_patches_update_subject_and_object_names_across_merges(spark, tmp_path):
    first, second, third = (
        line("m.a", TITLE, f'"{name}"') for name in ("First", "Second", "Third")
    )
    table = DomainTable(spark, str(tmp_path), default_rules())
    table.save(
        make_triples_df(
            spark,
            [
                first,
                second,
                line("m.a", PARENTS, ns("m.b")),
                line("m.c", PARENTS, ns("m.a")),
            ],
        )
    )

    def assert_entity_name(name):
        assert bag(table.read().select("subject_name", "object_name")) == Counter(
            [(name, None), (None, name)]
        )
        assert rows(table.names()) == ([("m.a", name)] if name else [])

    table.merge(feed(spark, (1, "add", third), (2, "delete", first)))
    assert_entity_name("Second")
    table.merge(feed(spark, (3, "add", first), (4, "delete", second)))
    assert_entity_name("Third")
    table.merge_state(
        get_latest_patches(feed(spark, (5, "delete", first), (5, "delete", third)))
    )
    assert_entity_name(None)


def test_missing_names_are_backfilled_from_first_named_owner(spark):
    titles = [
        line(person, TITLE, f'"{title}"')
        for person, title in {"m.a": "", "m.b": "Zed", "m.c": "Abel"}.items()
    ]
    spouses = [
        line(person, PERSON_MARRIAGE, ns("m.node")) for person in ("m.a", "m.b", "m.c")
    ]
    triples = make_triples_df(
        spark, [*titles, *spouses, line("m.node", MARRIAGE_FROM, '"1986"')]
    )
    names = build_names(triples)
    people = update_names(
        build_people(triples, names), label_unnamed_nodes(extract_links(triples), names)
    )
    assert rows(people.where("changed").select("subject", "subject_name")) == [
        ("m.node", "Zed (spouse s)")
    ]


def test_in_place_name_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        updates.refresh_event_names(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert first.where("changed").count() > 0
    assert second.where("changed").count() == 0
    assert bag(first.drop("changed")) == bag(second.drop("changed"))
