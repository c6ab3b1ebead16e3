"""Tests for logbook corrections against a pure-Python reference on sample and edge-case tables."""

from starstreak import schemas
from starstreak.queries import logbook
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.corrections import corrected_entries, parse_sheet_lines


def test_revision_scan_parses_lines_and_quarantines_rejects(spark, folder, tmp_path):
    expected_lines = parse_sheet_lines(folder)
    assert_same_rows(
        logbook.logbook_revision_scan(spark, folder, str(tmp_path)), expected_lines
    )
    rejected_lines = [line for line in expected_lines if line["verdict"] != "accepted"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected_lines")), rejected_lines
    )


def test_upsert_applies_logbook_corrections(spark, folder):
    assert_same_rows(logbook.logbook_upsert(spark, folder), corrected_entries(folder))


def test_upsert_does_not_overwrite_newer_revision(spark, tmp_path):
    lines = [build.logbook_line("a", line_no=1)]
    build.write_table(tmp_path / "logbook.parquet", schemas.LOGBOOK_LINES, lines)
    for revision_id, target in ((2, "Deneb"), (1, "Altair")):
        revision = {
            "revision_id": revision_id,
            "received_at": build.NOON.replace(minute=revision_id),
        }
        revisions = [revision | {"csv_text": f"tag,target,xpos,ypos\na,{target},1,1"}]
        build.write_table(
            tmp_path / "logbook_revisions.parquet", schemas.LOGBOOK_REVISIONS, revisions
        )
        entries_df = logbook.logbook_upsert(spark, str(tmp_path), str(tmp_path / "out"))
        assert collect_tuples(entries_df, "target", "revision_id") == [("Deneb", 2)]
