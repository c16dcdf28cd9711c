"""Command-line interface for building tables from a dump, checking them, and inspecting the dump."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from triplemill.jobs import (
    analyses,
    audits,
    builds,
    graphs,
    models,
    profiles,
    reports,
    searches,
    steps,
    updates,
)
from triplemill.operators import (
    blocks,
    differences,
    namespaces,
    profiling,
    search,
    timeline,
)
from triplemill.operators import reports as table_reports
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS
from triplemill.operators.triples import filter_lines_by_predicate, parse_triples
from triplemill.plans.build import (
    RELEASED_TABLES,
    STEPS,
    BuildPipeline,
    read_build_table,
    save_repaired_dump,
)
from triplemill.plans.exports import export_histogram, export_lines, export_table
from triplemill.plans.inspection import inspect_build
from triplemill.plans.loading import load_dump
from triplemill.rules import RuleBook, default_rules
from triplemill.scale.pinning import pin
from triplemill.session import create_session, session_vocabulary
from triplemill.sources.dump import read_dump_head, read_dump
from triplemill.sources.names import read_names
from triplemill.sources.rule_lists import (
    as_rule_lines,
    read_rule_book,
    write_rule_lists,
)
from triplemill.sources.versions import MissingInputError, resolve_read_path
from triplemill.streaming.patches import PatchRates, PatchState
from triplemill.streaming.shards import EventAppender, FirstTitles, PredicateCounts
from triplemill.streaming.uploads import UploadIngest

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        builds,
        steps,
        searches,
        profiles,
        audits,
        reports,
        analyses,
        updates,
        graphs,
        models,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "uploads": UploadIngest,
    "predicate-counts": PredicateCounts,
    "first-titles": FirstTitles,
    "events": EventAppender,
    "patch-state": PatchState,
    "patch-rates": PatchRates,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its results and return the exit status. Creates a SparkSession if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("triplemill").setLevel(logging.INFO)
    spark = spark or create_session(args.master, dict(args.conf))
    try:
        for result in args.command(spark, args):
            result.show(args.show, truncate=False)
    except (MissingInputError, ValueError) as error:
        print(f"triplemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Build the people, locations and events tables, or run selected pipeline steps."""
    language = None if args.all_languages else ENGLISH
    pipeline = BuildPipeline(
        spark,
        args.out,
        _load_rules(spark, args),
        session_vocabulary(spark),
        language,
        args.max_chars,
    )
    names = read_names(spark, args.names, "object") if args.names else None
    if args.domain:
        if args.domain not in pipeline.rules.lists:
            raise ValueError(f"there is no list {args.domain}.txt among the rules")
        pipeline.run_domain(args.domain, names)
    elif args.step is not None:
        for step in args.step:
            pipeline.run_step(step, args.dump, names)
    elif args.dump is None or args.names:
        raise ValueError("a whole build needs --dump, and takes its names from there")
    else:
        yield pipeline.run(args.dump)


def _check(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Report summary statistics, top predicates and name coverage for a built table."""
    tables = {args.table: read_build_table(spark, args.out, args.table)}
    yield table_reports.compute_table_stats(tables)
    yield table_reports.top_predicates(tables)
    yield table_reports.compute_name_coverage(tables)
    if args.subject:
        yield table_reports.build_entity_card(tables, {args.table: args.subject})


def _events(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """List the built events in a half-open date range."""
    events = read_build_table(spark, args.out, "events")
    yield timeline.filter_events_between(
        events, args.start, args.end, args.named_only
    ).orderBy(*events.columns)


def _sql(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Query the built people, locations and events tables with Spark SQL."""
    for table in RELEASED_TABLES:
        read_build_table(spark, args.out, table).createOrReplaceTempView(table)
    yield spark.sql(args.query)


def _path(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Print the directory containing the current version of a saved output."""
    print(
        resolve_read_path(
            spark, args.output, "check the path, or run the job that writes it"
        )
    )
    yield from ()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Show the path of each build output, and stale files from earlier runs that can be deleted."""
    yield inspect_build(spark, args.out)


def _export_rules(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Write the rule lists as text files, to be edited and passed back with --rules."""
    write_rule_lists(as_rule_lines(spark, _load_rules(spark, args)), args.folder)
    yield from ()


def _vocabulary(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Compare the namespaces that a dump uses with those that the settings and rules expect."""
    triples = parse_triples(read_dump(spark, args.dump))
    report = namespaces.check_vocabulary(
        triples, _load_rules(spark, args), session_vocabulary(spark)
    )
    yield report.orderBy("status", desc("triples"), "namespace")


def _count(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Count the lines of a dump."""
    yield profiling.count_lines(read_dump(spark, args.dump))


def _histogram(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Count the lines per predicate in a dump."""
    counts = pin(profiling.count_predicates(read_dump(spark, args.dump))).frame
    if args.save:
        export_histogram(counts, args.save)
    yield counts.orderBy(desc("n"), "predicate")


def _blocks(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Check that each subject's lines are contiguous in a dump."""
    yield blocks.check_subject_blocks(pin(read_dump(spark, args.dump)).frame)


def _peek(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Preview a slice of a dump, starting at a given or random line."""
    start = search.random_start_line() if args.start is None else args.start
    yield search.preview_lines(
        read_dump_head(spark, args.dump, max(start + args.size, 1)), start, args.size
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Search the lines of a dump by entity, subject, text or the skim list."""
    lines = read_dump(spark, args.dump)
    vocabulary = session_vocabulary(spark)
    if args.entity:
        matches = search.search_entity(lines, args.entity, vocabulary)
    elif args.subject:
        matches = search.search_subject(lines, args.subject, vocabulary)
    elif args.text:
        matches = search.search_property(lines, args.text)
    else:
        matches = filter_lines_by_predicate(lines, _load_rules(spark, args)["skim"])
    matches = pin(
        search.compact_lines(matches, vocabulary) if args.compact else matches
    ).frame
    if args.save:
        export_lines(matches, args.save)
    yield matches.orderBy("pos").select("line")
    yield profiling.count_lines(matches)


def _repair(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Copy a dump, converting space-separated statements to tab-separated ones."""
    save_repaired_dump(spark, args.dump, args.out)
    yield from ()


def _diff(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Save the diff between two dumps as a patch feed, and count its adds and deletes."""
    old_triples, new_triples = (
        parse_triples(read_dump(spark, dump)) for dump in (args.old, args.new)
    )
    now = datetime.now(UTC).replace(tzinfo=None)
    feed = differences.to_patch_feed(
        differences.diff_statements(old_triples, new_triples), now, args.first_id
    )
    yield export_table(feed, args.out).groupBy("op").count().orderBy("op")


def _load(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Load a dump and its rule lists into tables in a data directory."""
    yield profiling.count_lines(
        load_dump(spark, args.dump, _load_rules(spark, args), args.data_dir)
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Run a built-in job on a data directory."""
    job = JOBS[args.name]
    options = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, text in args.set:
        if name not in options:
            raise ValueError(
                f"{args.name} has no option {name!r}; it has: {', '.join(options) or 'none'}"
            )
        job_kwargs[name] = (
            text if isinstance(text, options[name].annotation) else json.loads(text)
        )
    result = job(spark, args.data_dir, **job_kwargs)
    yield export_table(result, args.save) if args.save else result


def _stream(spark: SparkSession, args: argparse.Namespace) -> Iterator[DataFrame]:
    """Process the files that have arrived in a landing directory since the last run."""
    job_class, job_args = STREAMS[args.name], []
    if job_class is UploadIngest:
        job_args = [_load_rules(spark, args)["exclude"], args.hidden_names]
    elif job_class is EventAppender:
        if args.names is None:
            raise ValueError("appending events needs --names")
        job_args = [_load_rules(spark, args), read_names(spark, args.names, "object")]
    options = {
        "files_per_batch": args.files_per_batch,
        "vocabulary": session_vocabulary(spark),
    }
    job = job_class(spark, args.landing, args.out, *job_args, **options)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    yield job.result()


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> RuleBook:
    defaults = default_rules(session_vocabulary(spark))
    return (
        defaults.overridden_by(read_rule_book(spark, args.rules))
        if args.rules
        else defaults
    )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triplemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    rules_help = (
        "a folder of NAME.txt files, each replacing the built-in list of that name"
    )

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="how many rows to print",
        )
        return subparser

    build_parser = add_command("build", _build, "out")
    build_parser.add_argument("--dump", help="the raw dump: a file, a folder or a glob")
    scope_group = build_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--domain",
        help="after steps 1 and 2, build a table for the prefix list of this name",
    )
    scope_group.add_argument(
        "--step",
        type=int,
        nargs="+",
        help=", ".join(f"{step} {name}" for step, name in STEPS.items()),
    )
    build_parser.add_argument("--rules", help=rules_help)
    build_parser.add_argument(
        "--names",
        help="for steps 3 to 5, a JSON object of names to use instead of step 2's",
    )
    build_parser.add_argument(
        "--all-languages",
        action="store_true",
        help="keep literals that are not English",
    )
    build_parser.add_argument(
        "--max-chars", type=int, default=MAX_LITERAL_CHARS, help="where to cut literals"
    )

    check_parser = add_command("check", _check, "out")
    check_parser.add_argument("table", choices=["people", "locations"])
    check_parser.add_argument("--subject", help="also show the first facts of this id")

    events_parser = add_command("events", _events, "out", "start", "end")
    events_parser.add_argument(
        "--named-only", action="store_true", help="leave out subjects without a name"
    )

    add_command("sql", _sql, "out", "query")
    add_command("inspect", _inspect, "out")
    add_command("path", _path, "output")
    add_command("rules", _export_rules, "folder").add_argument(
        "--rules", help=rules_help
    )
    add_command("vocabulary", _vocabulary, "dump").add_argument(
        "--rules", help=rules_help
    )
    add_command("count", _count, "dump")
    add_command("histogram", _histogram, "dump").add_argument(
        "--save", help="a folder for the whole histogram as text"
    )
    add_command("blocks", _blocks, "dump")

    peek_parser = add_command("peek", _peek, "dump")
    peek_parser.add_argument("--start", type=int, help="the first line, counted from 1")
    peek_parser.add_argument(
        "--size", type=int, default=25, help="how many lines follow the first"
    )

    search_parser = add_command("search", _search, "dump")
    filter_group = search_parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument("--entity", help="lines that mention this id")
    filter_group.add_argument("--subject", help="lines that start with this id")
    filter_group.add_argument(
        "--text", help="lines that contain this text, such as a property's URI"
    )
    filter_group.add_argument(
        "--skim", action="store_true", help="lines of the predicates on the skim list"
    )
    search_parser.add_argument("--rules", help=rules_help)
    search_parser.add_argument(
        "--compact",
        action="store_true",
        help="remove the namespace and the closing dot",
    )
    search_parser.add_argument("--save", help="a folder for all hits as text")

    add_command("repair", _repair, "dump", "out")
    diff_parser = add_command("diff", _diff, "old", "new", "out")
    diff_parser.add_argument(
        "--first-id", type=int, default=1, help="where to start numbering the patches"
    )

    add_command("load", _load, "dump", "data_dir").add_argument(
        "--rules", help=rules_help
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=sorted(JOBS), metavar="NAME", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--set", help="an option of the job", **assignment_kwargs)
    job_parser.add_argument("--save", help="a folder for the whole result as Parquet")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument("landing")
    stream_parser.add_argument("out")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, at an interval such as "1 minute"',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    stream_parser.add_argument(
        "--hidden-names",
        action="store_true",
        help="for uploads, take names with a leading . or _ too",
    )
    stream_parser.add_argument("--rules", help=rules_help)
    stream_parser.add_argument("--names", help="for events, a JSON object of names")
    return parser
