"""Tests for the arrival log and the streaming ingestion that reads from it."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starstreak.cli import parse_arguments, run_command
from starstreak.operators.triage import triage_files
from starstreak.plans.archive_run import extract_files
from starstreak.plans.reduction import Reduction
from starstreak.sources import arrivals
from starstreak.sources.archive import list_archive
from starstreak.sources.arrivals import ArrivalLog
from starstreak.streaming.ingest import run_arrival_stream, start_ingest
from tests.support import builders as build
from tests.support.compare import collect_tuples
from tests.support.observatory import (
    EARLY,
    FILES,
    LATE,
    RUN_NUMBERS,
    STATUSES,
    hadoop_only_uri,
    delete_last_commit,
)


@pytest.fixture
def log(site, spark):
    return ArrivalLog(spark, str(site.home / "log"), site.archive)


def test_scan_lists_only_modified_nights(site, spark, log):
    site.deliver(EARLY)
    for night_dir in Path(site.archive).iterdir():
        os.utime(night_dir, (1e9, 1e9))
    assert log.scan() == ["007", "n 2"]
    assert log.scan() == []
    site.deliver(["007/b.fits", "n3/only.fits"])
    # Recently modified folders are rescanned, as they could change again with the same mtime.
    assert log.scan() == log.scan() == ["007", "n3"]
    assert len(log.entries().inputFiles()) == 2

    # Simulate a truncated scan state file.
    (site.home / "log" / ".scanned_nights.json.crc").unlink()
    (site.home / "log" / "scanned_nights.json").write_text('{"n 2": 10')
    assert log.scan() == ["007", "n 2", "n3"]
    files_df = list_archive(spark, site.archive)
    assert collect_tuples(log.entries(), *files_df.columns) == collect_tuples(files_df)


def test_ingests_announced_files_without_listing_archive(site, spark, monkeypatch):
    site.deliver(FILES)
    home_uri = hadoop_only_uri(spark, site.home)
    site.archive = f"{home_uri}/archive"
    monkeypatch.delattr(arrivals, "night_times")
    for paths in (EARLY, [*LATE, "007"]):
        command = ["announce", "--archive", site.archive, "--output", f"{home_uri}/log"]
        run_command(spark, parse_arguments([*command, "--file", *paths]))
        site.run("ingest", "--arrivals", f"{home_uri}/log")
    site.assert_saved(STATUSES)
    assert dict(collect_tuples(site.output.exposures(), "path", "run")) == RUN_NUMBERS


def test_batches_are_compacted_into_night_partitions_and_replay_is_idempotent(
    site, log
):
    def start_query(files_df):
        return start_ingest(files_df, reduction, site.output, compact_every=2)

    reduction = site.reduction()
    for batch in (EARLY, LATE):
        site.deliver(batch)
        run_arrival_stream(log, start_query)
    compacted_files = site.stored_files()
    assert compacted_files == set(site.out.rglob("*.parquet"))
    delete_last_commit(site.out / "checkpoints" / "ingest")
    run_arrival_stream(log, start_query, scan=False)
    assert site.stored_files() == compacted_files
    site.assert_saved(STATUSES)
    assert dict(collect_tuples(site.output.exposures(), "path", "run")) == RUN_NUMBERS


def test_running_stream_detects_new_files_but_fails_if_output_was_replaced(site, log):
    def start_query_and_replace_output(files_df):
        query = start_ingest(files_df, site.reduction(), site.output, "1 second")
        with site.output.releases.draft():
            site.deliver(EARLY)
        return query

    with pytest.raises(StreamingQueryException, match="has a new release"):
        run_arrival_stream(log, start_query_and_replace_output, "1 second")
    assert not list(site.out.rglob("*.parquet"))


def test_new_file_joins_do_not_broadcast_logbook_or_saved_paths(site, spark):
    extract_files(
        list_archive(spark, site.deliver(EARLY)), site.reduction(), str(site.out)
    )
    new_files_df = site.output.table.without_stored(
        list_archive(spark, site.deliver(LATE))
    )
    triaged_df = triage_files(
        new_files_df, build.entries(spark, [build.logbook_line("b.fits")])
    )
    statuses = {row.path: row.status for row in triaged_df.collect()}
    assert statuses == dict.fromkeys(LATE, "not_in_logbook") | {
        "007/b.fits": "attempted"
    }
    assert "Broadcast" not in triaged_df._jdf.queryExecution().executedPlan().toString()


def test_logbook_is_filtered_to_batch_tags_before_join(site, log, monkeypatch):
    def plan_spy(reduction, files_df):
        tags.extend(tag for (tag,) in collect_tuples(reduction.entries, "tag"))
        return original_plan(reduction, files_df)

    tags = []
    original_plan = Reduction.plan
    reduction = site.reduction()
    monkeypatch.setattr(Reduction, "plan", plan_spy)
    site.deliver(EARLY)
    run_arrival_stream(
        log, lambda files_df: start_ingest(files_df, reduction, site.output)
    )
    assert tags == ["a.fits", "cut.fits", "flagged.fits"]
    site.assert_saved({path: STATUSES[path] for path in EARLY})
