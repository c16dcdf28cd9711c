"""Streaming jobs match the batch result regardless of micro-batch boundaries or replay after a crash."""

import gzip
import os
import random
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import bag, line, rows, settings
from triplemill import schemas
from triplemill.jobs.catalog import Catalog
from triplemill.operators.names import build_names, select_titles
from triplemill.operators.patches import get_latest_patches, unusable_patches
from triplemill.operators.tables import build_events
from triplemill.scale.frames import literal_table
from triplemill.sources.names import parse_name_entries
from triplemill.streaming.patches import PatchRates, PatchState
from triplemill.streaming.shards import EventAppender, FirstTitles, PredicateCounts


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch was written but before it was committed to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_and_restart(spark, make_job, source_path: str, work_dir: Path):
    """Stream a table as three files: one before a simulated crash and two after, one with a years-old mtime."""
    table = pq.read_table(source_path)
    landing_dir = work_dir / "landing"
    output_dir = work_dir / "out"
    landing_dir.mkdir()
    rows_per_file = table.num_rows // 3 + 1
    pq.write_table(table.slice(0, rows_per_file), landing_dir / "first.parquet")
    make_job(spark, str(landing_dir), str(output_dir)).catch_up()
    delete_last_commit(output_dir)
    pq.write_table(
        table.slice(rows_per_file, rows_per_file), landing_dir / "second.parquet"
    )
    pq.write_table(table.slice(2 * rows_per_file), landing_dir / "old.parquet")
    os.utime(landing_dir / "old.parquet", (1e9, 1e9))
    job = make_job(spark, str(landing_dir), str(output_dir), files_per_batch=1)
    job.catch_up()
    return job


def test_predicate_counts_match_batch_result(huge, odd_dir, tmp_path):
    catalog = Catalog(huge, odd_dir)
    job = run_with_crash_and_restart(
        huge, PredicateCounts, catalog.path("dump_lines"), tmp_path
    )
    counts, first_seen = Counter(), {}
    for pos, shard, text in sorted(rows(catalog.table("dump_lines"))):
        if text.count("\t") >= 2:
            counts[text.split("\t")[1]] += 1
            first_seen.setdefault(text.split("\t")[1], (pos, shard))
    assert bag(job.result()) == Counter(
        (predicate, n, *first_seen[predicate]) for predicate, n in counts.items()
    )


def test_name_dictionary_keeps_first_title(huge, odd_dir, tmp_path):
    catalog = Catalog(huge, odd_dir)
    job = run_with_crash_and_restart(
        huge, FirstTitles, catalog.path("dump_lines"), tmp_path
    )
    assert bag(job.result().select("id", "name")) == bag(build_names(catalog.triples))
    title_stats = (
        select_titles(catalog.triples).groupBy("id").agg(F.min("pos"), F.count("*"))
    )
    assert bag(job.result().drop("name")) == bag(title_stats)


def test_events_are_appended_exactly_once(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    names = parse_name_entries(catalog.table("name_file_lines"))
    make_job = partial(EventAppender, rules=catalog.rules, names=names)
    job = run_with_crash_and_restart(
        spark, make_job, catalog.path("dump_lines"), tmp_path
    )
    assert bag(job.result()) == bag(
        build_events(catalog.filtered_triples, names, catalog.rules["dates"])
    )


def test_patch_state_matches_batch_result(huge, odd_dir, tmp_path):
    catalog = Catalog(huge, odd_dir)
    job = run_with_crash_and_restart(
        huge, PatchState, catalog.path("dump_patches"), tmp_path
    )
    assert bag(job.result()) == bag(get_latest_patches(catalog.table("dump_patches")))
    assert bag(job.unusable()) == bag(
        unusable_patches(catalog.table("dump_patches")).distinct()
    )


def test_patch_rates_include_late_data_in_any_time_zone(huge, tmp_path):
    # Daylight saving time starts in New York on this date, skipping 02:00 to 03:00.
    ts = partial(datetime, 2024, 3, 10)
    text = line("m.a", "x.y", "1")
    patches = [
        (1, ts(2, 10), ts(3, 10), "ann", "add", text),
        (2, ts(9, 0), ts(9, 1), None, "add", None),
        (3, None, ts(9, 2), "ann", "add", text),
        (1, ts(2, 10), ts(3, 10), "ann", "add", text),
        (4, ts(2, 59, 59), ts(23, 0), "ann", "delete", text),
        (5, ts(2, 0), ts(3, 0, 0, 1), "bot", "move", text),
    ]
    pq.write_table(
        literal_table(huge, patches, schemas.PATCHES).toArrow(),
        tmp_path / "feed.parquet",
    )
    with settings(huge, {"spark.sql.session.timeZone": "America/New_York"}):
        job = run_with_crash_and_restart(
            huge, PatchRates, str(tmp_path / "feed.parquet"), tmp_path
        )
        assert sorted(rows(job.result())) == [
            (ts(2), 1, 1, 1, 2, 2),
            (ts(9), 0, 0, 1, 0, 0),
        ]


def test_running_job_processes_files_as_they_arrive(huge, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = PredicateCounts(huge, str(landing_dir), str(tmp_path / "out"))
    (query,) = job.start("100 milliseconds")
    try:
        for count, pos in enumerate([9, 4], start=1):
            shard = literal_table(
                huge, [(pos, f"shard-{pos}", "s\tp\to")], schemas.DUMP_LINES
            )
            shard.coalesce(1).write.parquet(str(landing_dir / str(pos)))
            query.processAllAvailable()
            assert rows(job.result()) == [("p", count, pos, f"shard-{pos}")]
    finally:
        query.stop()
