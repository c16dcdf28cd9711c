"""End-to-end tests of the build pipeline, from gzip files to tables, on a synthetic dump of edge cases."""

import gzip
import json
import shutil
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    TITLE,
    bag,
    line,
    ns,
    get_physical_plan,
    rows,
    settings,
    count_shuffled_rows,
    make_triples_df,
)
from triplemill import cli, schemas
from triplemill.operators import tables
from triplemill.operators.names import build_names
from triplemill.operators.timeline import filter_events_between
from triplemill.operators.triples import (
    exclude_lines,
    include_predicates,
    filter_by_prefixes,
)
from triplemill.plans.build import BuildPipeline, StepReport, save_facts, save_triples
from triplemill.plans.inspection import inspect_build
from triplemill.rules import RuleBook, default_rules
from triplemill.scale.frames import counted
from triplemill.session import VOCABULARY_CONF_PREFIX
from triplemill.sources.dump import copy_dump, read_dump
from triplemill.sources.rule_lists import read_rule_book
from triplemill.sources.tables import read_with_row_numbers, read_table
from triplemill.sources.versions import MissingInputError, new_staging_path
from triplemill.vocabulary import DEFAULT_VOCABULARY

QUOTE = "people.person.quotations"
BORN = "people.person.date_of_birth"
START = "time.event.start_date"
END = "time.event.end_date"
DUMP = [
    line("m.a", TITLE, '"Zo$00EB_Lane"'),
    line("m.a", TITLE, '"Another"'),
    line("m.a", "people.person.place_of_birth", ns("m.b")),
    line("m.a", BORN, '"1986-03-15"^^<http://vocab.example/XMLSchema#date>'),
    line("m.a", QUOTE, r'"say \"hi\",\r\nbye"@en'),
    line("m.a", QUOTE, '"salut"@fr'),
    line("m.a", QUOTE, '"colour"@en-GB'),
    line("m.a", QUOTE, '""'),
    line("m.a", QUOTE, '"m.b"'),
    line("m.a", QUOTE, '"open'),
    line("m.a", QUOTE, r'"a\\nb\b\u0001"'),
    line("m.a", QUOTE, '"\\uD83D\\uDE00\\U0001F600"'),
    line("m.a", "people.person.height_meters", "1.8"),
    line("m.a", "type.object.type", ns("people.person")),
    line("m.b", TITLE, "<http://example.org/x>"),
    line("m.b", TITLE, '"Port$005FTown"'),
    line("m.b", "location.location.containedby", ns("m.c")),
    line("m.b", "geography.river.origin", "<http://example.org/r>"),
    line("m.c", TITLE, '""'),
    line("m.c", TITLE, '"Late"'),
    line("m.c", START, '"1986"'),
    line("m.c", START, '"1986-03"'),
    line("m.c", END, '"1986-04"@fr'),
    line("m.c", START, '"-0500"'),
    line("m.c", START, '"-0044"'),
    line("m.c", END, '""'),
    line("m.c", END, ns("m.b")),
    line("m.d", "type.property.reverse_property", ns("people.person.parents")),
    line("m.d", "type.property.delegated", ns("type.object.type")),
    f"{ns('m.d')}\t{ns('people.person.gender')}",
    "",
    "# note",
    line("m.a", "people.person.place_of_birth", ns("m.b")),
]
EXPECTED_PEOPLE = Counter(
    [
        *[("m.a", "people.person.place_of_birth", "m.b", "Zoë Lane", "Port Town")] * 2,
        ("m.a", BORN, "1986-03-15", "Zoë Lane", None),
        ("m.a", "people.person.height_meters", "1.8", "Zoë Lane", None),
        *(
            ("m.a", QUOTE, text, "Zoë Lane", None)
            for text in ('say "hi",\nbye', None, "m.b", r"a\nbb")
        ),
        ("m.a", QUOTE, "\U0001f600" * 2, "Zoë Lane", None),
    ]
)
EXPECTED_LOCATIONS = Counter(
    [
        ("m.b", "location.location.containedby", "m.c", "Port Town", None),
        ("m.b", "geography.river.origin", "http://example.org/r", "Port Town", None),
    ]
)
EXPECTED_EVENTS = [
    *((date, "m.c", START, None) for date in ("-0044", "-0500", "1986", "1986-03")),
    ("1986-03-15", "m.a", BORN, "Zoë Lane"),
    ("1986-04", "m.c", END, None),
    (None, "m.c", END, None),
]


@pytest.fixture(scope="module")
def dump(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("dump") / "dump.nt.gz"
    path.write_bytes(gzip.compress("\n".join(DUMP).encode()))
    return str(path)


@pytest.fixture(scope="module")
def built(spark, dump, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("built")
    assert rows(BuildPipeline(spark, str(out_dir), default_rules()).run(dump)) == [
        ("people", 9),
        ("locations", 2),
        ("events", 7),
    ]
    return out_dir


def assert_tables_match_expected(spark, out_dir):
    pipeline = BuildPipeline(spark, str(out_dir), default_rules())
    assert bag(pipeline.read("people")) == EXPECTED_PEOPLE
    assert bag(pipeline.read("locations")) == EXPECTED_LOCATIONS
    assert [
        row[1:]
        for row in sorted(
            rows(read_with_row_numbers(spark, f"{out_dir}/events", schemas.EVENTS))
        )
    ] == EXPECTED_EVENTS


def test_full_build_writes_three_zstd_tables_and_filtered_dump(spark, built):
    assert_tables_match_expected(spark, built)
    assert {path.name for path in built.iterdir()} == {
        "filtered",
        "people",
        "locations",
        "events",
    }
    filtered_lines = [
        text for _, text in sorted(rows(read_dump(spark, f"{built}/filtered")))
    ]
    assert filtered_lines == DUMP[:13] + DUMP[14:]
    footers = [pq.read_metadata(path) for path in built.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_rebuild_overwrites_tables_regardless_of_sharding(spark, dump, tmp_path):
    out_dir = tmp_path / "out"
    shards_dir = tmp_path / "shards"
    assert rows(BuildPipeline(spark, str(out_dir), RuleBook({})).run(dump)) == [
        ("people", 0),
        ("locations", 0),
        ("events", 0),
    ]
    shards_dir.mkdir()
    for i, text in enumerate(DUMP):
        (shards_dir / f"{i:02d}.gz").write_bytes(gzip.compress(f"{text}\n".encode()))
    BuildPipeline(spark, str(out_dir), default_rules()).run(str(shards_dir))
    assert_tables_match_expected(spark, out_dir)


def test_external_readers_see_only_latest_build(spark, dump, tmp_path):
    for _ in range(2):
        BuildPipeline(spark, str(tmp_path), default_rules()).run(dump)
    people_path = str(tmp_path / "people")
    assert pq.read_table(people_path).num_rows == EXPECTED_PEOPLE.total()
    assert (
        bag(spark.read.parquet(people_path))
        == bag(spark.read.parquet(people_path, recursiveFileLookup=True))
        == EXPECTED_PEOPLE
    )


def test_single_large_file_is_filtered_in_parallel_without_shuffle(spark, tmp_path):
    (tmp_path / "dump.gz").write_bytes(gzip.compress("\n".join(DUMP * 50).encode()))
    line_filter = partial(exclude_lines, rules=default_rules()["exclude"])
    with (
        patch("triplemill.sources.dump.counted", wraps=counted) as counted_spy,
        patch("pyspark.SparkContext.defaultParallelism", 8),
    ):
        num_copied = copy_dump(
            spark,
            str(tmp_path / "dump.gz"),
            str(tmp_path / "out"),
            line_filter,
            lines_per_file=100,
        )
    assert num_copied == 50 * (len(DUMP) - 1) and "Exchange" not in get_physical_plan(
        counted_spy.call_args.args[0]
    )
    assert (
        len({file.name.split("-")[1] for file in (tmp_path / "out").rglob("*.gz")}) == 8
    )


def test_large_name_lookup_join_does_not_materialize_facts(huge):
    triples = make_triples_df(huge, DUMP)
    with patch("triplemill.scale.pinning.counted", wraps=counted) as counted_spy:
        assert (
            bag(tables.build_people(triples, build_names(triples))) == EXPECTED_PEOPLE
        )
    assert [call.args[0].columns for call in counted_spy.call_args_list] == [
        ["_key", "load"]
    ]


def test_steps_run_individually_and_resume_after_interruption(spark, dump, tmp_path):
    pipeline = BuildPipeline(spark, str(tmp_path), default_rules())
    with pytest.raises(MissingInputError, match="step 1"):
        pipeline.run_step(2)
    assert pipeline.run_step(1, dump) == StepReport(32)
    for step in (3, 4, 5):
        with pytest.raises(MissingInputError, match="step 2"):
            pipeline.run_step(step)
    assert [pipeline.run_step(step).rows for step in (2, 3)] == [3, 9]
    with pytest.raises(MissingInputError, match="step 5"):
        pipeline.run_step(6)

    (tmp_path / "locations" / "v000001").mkdir(parents=True)
    (tmp_path / "locations" / "v000001" / "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(MissingInputError, match="step 4"):
        pipeline.read("locations")
    assert [pipeline.run_step(step).rows for step in (4, 5, 6, 5, 6)] == [2, 7, 7, 7, 7]
    with pytest.raises(MissingInputError, match="step 5"):
        pipeline.run_step(6)
    assert not list((tmp_path / "events-unsorted").iterdir())
    assert_tables_match_expected(spark, tmp_path)
    names_json = "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(tmp_path.glob("names/part-*"))
    )
    assert json.loads(names_json) == {"m.a": "Zoë Lane", "m.b": "Port Town", "m.c": ""}


def test_inspect_reports_stale_files_after_rebuild_and_crash(spark, dump, tmp_path):
    out_dir = tmp_path / "out"
    new_dump = tmp_path / "later.gz"
    new_dump.write_bytes(gzip.compress("\n".join(DUMP[:4]).encode()))
    old_pipeline, pipeline = (
        BuildPipeline(spark, str(out_dir), default_rules()) for _ in range(2)
    )
    for step in (1, 2, 3, 5):
        old_pipeline.run_step(step, dump)
    for step in (6, 1, 2):
        pipeline.run_step(step, str(new_dump))
    (orphaned_dir := Path(new_staging_path(pipeline.path("people")))).mkdir()
    (orphaned_dir / "part-00000.parquet").write_bytes(b"PAR1")

    def get_file_sizes() -> dict[Path, int]:
        return {
            path: path.stat().st_size for path in out_dir.rglob("*") if path.is_file()
        }

    sizes_before = get_file_sizes()
    report = rows(inspect_build(spark, str(out_dir)))
    assert get_file_sizes() == sizes_before
    assert [row[:4] for row in report] == [
        ("filtered", "filtered", 4, ("_superseded/filtered/v000001",)),
        ("names", "names", 1, ("_superseded/names/v000001",)),
        ("people", "people", 9, (orphaned_dir.name,)),
        ("locations", None, 0, ()),
        ("unsorted_events", None, 0, ("events-unsorted/v000001",)),
        ("events", "events", 7, ()),
    ]
    assert [
        row.value for row in spark.read.text(str(out_dir / "filtered")).collect()
    ] == DUMP[:4]
    for path in (path for row in report for path in row[3]):
        shutil.rmtree(out_dir / path)
    assert sum(sizes_before.values()) - sum(get_file_sizes().values()) == sum(
        row[4] for row in report
    )
    assert rows(inspect_build(spark, str(out_dir))) == [
        (*row[:3], (), 0) for row in report
    ]


def test_failed_step_keeps_previous_output_and_cleans_up_staging_files(
    spark, dump, tmp_path
):
    pipeline = BuildPipeline(spark, str(tmp_path / "out"), default_rules())
    corrupt_dump = tmp_path / "damaged.gz"
    corrupt_dump.write_bytes(Path(dump).read_bytes()[:-20])
    pipeline.run_step(1, dump)
    with pytest.raises(Exception, match="damaged.gz"):
        pipeline.run_step(1, str(corrupt_dump))
    assert read_dump(spark, pipeline.path("filtered")).count() == 32
    assert not [
        path for path in (tmp_path / "out").glob("filtered.*/**/*") if path.is_file()
    ]


def test_rejects_unknown_step_and_missing_dump(spark, tmp_path):
    pipeline = BuildPipeline(spark, str(tmp_path), default_rules())
    with pytest.raises(ValueError, match="unknown step 7"):
        pipeline.run_step(7)
    with pytest.raises(MissingInputError, match="absent.gz is missing"):
        pipeline.run(str(tmp_path / "absent.gz"))
    assert not list(tmp_path.iterdir())


def test_operators_build_same_tables_from_dataframes(spark):
    triples = make_triples_df(spark, DUMP)
    names = build_names(triples)
    assert dict(rows(names)) == {"m.a": "Zoë Lane", "m.b": "Port Town", "m.c": ""}
    assert bag(tables.build_people(triples, names)) == EXPECTED_PEOPLE
    assert bag(tables.build_locations(triples, names)) == EXPECTED_LOCATIONS
    assert (
        rows(
            tables.sort_events(
                tables.build_events(triples, names, default_rules()["dates"])
            )
        )
        == EXPECTED_EVENTS
    )


def test_small_fact_table_joins_name_lookup_too_large_to_broadcast(huge):
    triples = make_triples_df(huge, DUMP)
    names = build_names(triples).union(
        huge.range(500).selectExpr("concat('m.', id)", "'Unused'")
    )
    assert bag(tables.build_people(triples, names)) == EXPECTED_PEOPLE


def test_object_name_join_shuffles_only_entity_rows(huge):
    triples = make_triples_df(huge, DUMP)
    people_df = tables.build_people(triples, build_names(triples))
    assert bag(people_df) == EXPECTED_PEOPLE
    assert count_shuffled_rows(people_df, by="object_id", holding="predicate") == 2


def test_literals_are_truncated_after_decoding_and_counted(spark, tmp_path):
    expected = {
        '"abcd"': "abcd",
        '"abcde"': "abcd",
        r'"\t\r\n\t\t"': "\t\n\t\t",
        "bare_and_long": "bare_and_long",
    }
    expected['"' + "\U0001f600" * 5 + '"@de'] = "\U0001f600" * 4
    triples = make_triples_df(spark, [line("m.a", QUOTE, term) for term in expected])
    facts_df = tables.build_domain(
        triples,
        build_names(triples),
        default_rules()["people"],
        language=None,
        max_chars=4,
    )
    assert save_facts(facts_df, str(tmp_path)) == StepReport(rows=5, truncated=2)
    assert bag(
        read_table(spark, str(tmp_path), schemas.FACTS).select("object")
    ) == Counter(zip(expected.values()))


def test_long_prefix_lists_select_the_same_triples(spark):
    triples = make_triples_df(spark, DUMP)
    prefixes = default_rules()["people"]
    padded_prefixes = [*prefixes, *(f"x:unused{i}." for i in range(300))]
    assert bag(filter_by_prefixes(triples, padded_prefixes)) == bag(
        filter_by_prefixes(triples, prefixes)
    )


def test_filters_are_pushed_down_to_parquet_scan(spark, dump, built, tmp_path):
    save_triples(read_dump(spark, dump), default_rules()["exclude"], str(tmp_path))
    staged_df = read_table(spark, str(tmp_path), schemas.TRIPLES)
    assert "StringStartsWith(p,<x:a)" in get_physical_plan(
        filter_by_prefixes(staged_df, ["x:a", "x:b"])
    )
    assert "In(p, [<x:a>,<x:b>])" in get_physical_plan(
        include_predicates(staged_df, ["x:a", "x:b"])
    )
    march_df = filter_events_between(
        read_table(spark, f"{built}/events", schemas.EVENTS), "1986-03", "1986-04"
    )
    assert (
        "GreaterThanOrEqual(date,1986-03), LessThan(date,1986-04)"
        in get_physical_plan(march_df)
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "check {built} people --subject m.a",
            ["|people|9   |4         |1       |", "22.2", "Port Town"],
        ),
        ("events {built} 1986-03 1986-04 --named-only", ["1986-03-15"]),
        ("sql {built} SELECT(min(date))FROM(events)", ["-0044"]),
        (
            "inspect {built}",
            [
                "|filtered       |filtered |32  |[]",
                "|names          |NULL     |0   |[]",
            ],
        ),
        ("path {built}/filtered", ["/filtered\n"]),
        ("path {built}/people", ["/people\n"]),
        ("count {dump}", ["|33 |"]),
        ("histogram {dump} --save {tmp}", [QUOTE]),
        ("blocks {dump}", ["|not_sorted|31     |33     |"]),
        ("peek {dump} --start 2 --size 1", ["Another", "|3 "]),
        ("peek {dump} --start 32 --size 5", ["|32     |# note", "|33 "]),
        ("search {dump} --entity m.b --compact", ["</m.b>", "|7  |"]),
        ("search {dump} --subject m.b --save {tmp}", ["|4  |"]),
        ("search {dump} --text type.object.type", ["|2  |"]),
        ("search {dump} --skim", ["|7  |"]),
        ("job top_predicates {sample} --set k=1 --save {tmp}", ["|people   |1   |"]),
        (
            "job events_in_month {sample} --set start=1986 --set named_only=true",
            ["|1986 "],
        ),
    ],
    ids=lambda value: value.split(" {")[0] if isinstance(value, str) else "",
)
def test_cli_prints_expected_output(
    spark, dump, built, data_root, tmp_path, capsys, command, printed
):
    paths = {
        "dump": dump,
        "built": built,
        "sample": data_root / "sf0.001",
        "tmp": tmp_path,
    }
    assert cli.main([arg.format(**paths) for arg in command.split()], spark) == 0
    output = capsys.readouterr().out
    assert all(text in output for text in printed), output


def test_cli_loads_raw_dump_and_runs_jobs(spark, dump, tmp_path, capsys):
    data_dir = str(tmp_path)
    assert cli.main(["load", dump, data_dir], spark) == 0
    assert (
        cli.main(
            [
                "job",
                "build_people",
                data_dir,
                "--set",
                f"out={data_dir}/people_facts.parquet",
            ],
            spark,
        )
        == 0
    )
    capsys.readouterr()
    assert cli.main(["job", "person_profiles", data_dir], spark) == 0
    assert "|m.a    |Zoë Lane|1986-03-15|" in capsys.readouterr().out


def test_cli_builds_custom_domain_with_saved_names(spark, dump, tmp_path):
    rules_path = tmp_path / "rivers.txt"
    names_path = tmp_path / "names.json"
    out_dir = str(tmp_path / "out")
    rules_path.write_text(f"{DEFAULT_VOCABULARY.prefix}geography.river.\n")
    names_path.write_text('{\n"m.b":"Harbour"\n}\n')
    assert cli.main(["build", out_dir, "--step", "1", "--dump", dump], spark) == 0
    assert (
        cli.main(
            [
                "build",
                out_dir,
                "--domain",
                "rivers",
                "--rules",
                str(rules_path),
                "--names",
                str(names_path),
            ],
            spark,
        )
        == 0
    )
    expected = [
        ("m.b", "geography.river.origin", "http://example.org/r", "Harbour", None)
    ]
    assert rows(read_table(spark, f"{out_dir}/rivers", schemas.FACTS)) == expected


def test_cli_round_trips_exported_rules_and_names(spark, dump, tmp_path):
    rules_dir = tmp_path / "rules"
    out_dir = str(tmp_path / "out")
    assert cli.main(["rules", str(rules_dir)], spark) == 0
    assert read_rule_book(spark, str(rules_dir)).lists == default_rules().lists
    (rules_dir / "people.txt").write_text((rules_dir / "locations.txt").read_text())
    for options in (["1", "--dump", dump], ["2"], ["3", "--names", f"{out_dir}/names"]):
        assert (
            cli.main(
                ["build", out_dir, "--rules", str(rules_dir), "--step", *options], spark
            )
            == 0
        )
    assert bag(spark.read.parquet(f"{out_dir}/people")) == EXPECTED_LOCATIONS


def test_cli_warns_on_vocabulary_mismatch(spark, dump, tmp_path, caplog, capsys):
    with settings(
        spark, {VOCABULARY_CONF_PREFIX + "namespace": "http://other.example/id/"}
    ):
        assert cli.main(["build", str(tmp_path), "--dump", dump], spark) == 0
        assert (
            "people is empty" in caplog.text and "triplemill vocabulary" in caplog.text
        )
        assert cli.main(["vocabulary", dump], spark) == 0
    assert "expected namespace 'http://other.example/id/'" in caplog.text
    assert "|unknown|" in capsys.readouterr().out


def test_cli_stream_ingests_pending_files_from_landing_dir(
    spark, dump, tmp_path, capsys
):
    assert (
        cli.main(["stream", "uploads", dump.rpartition("/")[0], str(tmp_path)], spark)
        == 0
    )
    assert "|dump.nt.gz|loaded|33   |30     |29  |" in capsys.readouterr().out


def test_cli_reports_missing_prerequisite_step(spark, tmp_path, capsys):
    assert cli.main(["build", str(tmp_path), "--step", "6"], spark) == 1
    assert "run step 5" in capsys.readouterr().err


def test_cli_builds_dump_with_custom_vocabulary(spark, tmp_path):
    overrides = {
        "namespace": "http://other.example/id/",
        "title": "http://other.example/title",
    }
    text = "\n".join(DUMP)
    for field, uri in overrides.items():
        text = text.replace(getattr(DEFAULT_VOCABULARY, field), uri)
    (tmp_path / "dump.nt").write_text(text, encoding="utf-8")
    with settings(
        spark, {VOCABULARY_CONF_PREFIX + field: uri for field, uri in overrides.items()}
    ):
        assert (
            cli.main(
                ["build", str(tmp_path / "out"), "--dump", str(tmp_path / "dump.nt")],
                spark,
            )
            == 0
        )
    assert_tables_match_expected(spark, tmp_path / "out")
