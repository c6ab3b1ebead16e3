"""Tests for logbook reading, type casting and corrections. Malformed values are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from starstreak import schemas
from starstreak.operators.logbook import summarize_observing_conditions
from starstreak.operators.triage import triage_files
from starstreak.plans.intake import load_logbook
from starstreak.plans.stores import LogbookStore
from starstreak.sources.corrections import parse_correction_lines
from starstreak.sources.logbook import read_logbook_csv
from tests.support import builders as build
from tests.support.compare import collect_tuples

CELL_PARSING_CASES = {
    "xpos": {
        " +07 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "9.5": None,
        "9\n": None,
        "\t9": None,
        "٩": None,
    },
    "skip": {
        "Y ": True,
        "tRuE": True,
        "0": False,
        "n": False,
        "?": None,
        "yes please": None,
        "": None,
    },
    "airmass": {
        "1.": 1.0,
        "-.5e1": -5.0,
        "1,5": None,
        "NaN": None,
        "1e999": None,
        "1.5d": None,
        "0x10": None,
    },
    "obs_time": {
        " 2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
        "2026-02-30 01:00:00": None,
        "2026-03-01 24:00:00": None,
        "2026-03-01T01:00:00": None,
        "2026-03-01": None,
    },
    "target": {"  ve ga ": "ve ga", "\tVega": "\tVega", "  ": None},
}


@pytest.mark.parametrize("column", CELL_PARSING_CASES)
def test_casts_cells_to_column_types(spark, column):
    entries = build.entries(
        spark,
        [{"tag": repr(text), column: text} for text in CELL_PARSING_CASES[column]],
    )
    assert [value for _, value in collect_tuples(entries, "line_no", column)] == list(
        CELL_PARSING_CASES[column].values()
    )


def test_deduplication_keeps_earliest_line_without_merging_fields(spark):
    lines = [
        build.logbook_line("a", xpos=None),
        build.logbook_line(" a", seeing="1.1"),
        build.logbook_line("b", skip="no"),
        build.logbook_line("b", skip="0", xpos="+9"),
        build.logbook_line("B"),
        build.logbook_line("  "),
        build.logbook_line(None),
    ]
    entries = build.entries(spark, lines)
    assert collect_tuples(
        entries, "tag", "line_no", "xpos", "seeing", "n_lines", "conflict"
    ) == [
        ("B", 5, 9, None, 1, False),
        ("a", 1, None, None, 2, True),
        ("b", 3, 9, None, 2, False),
    ]


def test_reads_csv_with_column_mapping_and_quoted_fields(spark, tmp_path):
    header = "\N{BOM}Notes,File.Name,TARGET,X,ypos\n"
    csv_files = {
        "march 1.csv": header
        + '"thin, ""high""\ncloud \\",a.fits,Vega,9,10\n,b.fits,Vega,abc,10\n',
        "march 2.csv": header + ",a.fits,Deneb,9,10" + " " * 200 + "\n",
    }
    csv_dir = build.write_files(
        tmp_path / "csv", {name: text.encode() for name, text in csv_files.items()}
    )
    column_mapping = {"file.name": "tag", "X": "xpos", "Notes": "remarks"}
    assert collect_tuples(
        read_logbook_csv(spark, csv_dir, column_mapping), "line_no", "remarks"
    )[0] == (
        1,
        'thin, "high"\ncloud \\',
    )
    entries = load_logbook(spark, csv_dir, str(tmp_path), column_mapping)
    assert collect_tuples(entries, "tag", "target", "xpos", "skip") == [
        ("a.fits", "Vega", 9, None),
        ("b.fits", "Vega", None, None),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "conflicting_lines")), "target"
    ) == [
        ("Deneb",),
        ("Vega",),
    ]
    with pytest.raises(ValueError, match="file name"):
        read_logbook_csv(spark, csv_dir)


def test_ignores_unnamed_columns_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("tag,,xpos,\na.fits,,9,\n")
    assert collect_tuples(read_logbook_csv(spark, str(tmp_path)), "tag", "xpos") == [
        ("a.fits", "9")
    ]
    (tmp_path / "1.csv").write_text("tag,xpos,ypos\na.fits,9,10\n")
    (tmp_path / "2.csv").write_text("tag,ypos,xpos\nb.fits,10,9\n")
    with pytest.raises(ValueError, match="one common header"):
        read_logbook_csv(spark, str(tmp_path))


def test_triage_with_default_and_custom_reject_rules(spark):
    files = build.make_packed_files(
        spark,
        dict.fromkeys(
            ["n/a.fits", "m/a.fits", "n/b.fits", "n/c.fits", "n/d.fits"], b"x"
        ),
    )
    entries = build.entries(
        spark,
        [
            build.logbook_line("a.fits", xpos="0", ypos="-1", seeing="3"),
            build.logbook_line("b.fits", skip="true"),
            build.logbook_line("c.fits", ypos=""),
            build.logbook_line("D.FITS"),
        ],
    )
    assert collect_tuples(triage_files(files, entries), "path", "status", "xpos") == [
        ("m/a.fits", "attempted", 0),
        ("n/a.fits", "attempted", 0),
        ("n/b.fits", "flagged", 9),
        ("n/c.fits", "incomplete", None),
        ("n/d.fits", "not_in_logbook", None),
    ]
    for rule in ("seeing > 2", col("seeing") > 2):
        assert collect_tuples(
            triage_files(files, entries, rule).filter("status = 'attempted'"), "path"
        ) == [("n/b.fits",)]


def make_sheets(spark, csv_by_revision: dict[int, str]):
    """Build a logbook revisions DataFrame in which higher IDs have earlier `received_at` times."""
    rows = [
        {
            "revision_id": revision_id,
            "received_at": build.NOON - timedelta(hours=revision_id),
            "csv_text": csv_text,
        }
        for revision_id, csv_text in csv_by_revision.items()
    ]
    return build.table(spark, schemas.LOGBOOK_REVISIONS, rows)


def test_parses_and_validates_correction_lines(spark):
    long_note = '"' + 'a, ""b"" ' * 20_000 + '"'
    csv_by_revision = {
        1: f'\N{BOM}Note, X ,FILE,tag\r\n\r\n{long_note},"7","a ""1"",2",other\r\n'
        '"open,1,a,b\n1,2,3\n,1, ,b',
        2: "object,y\nVega,3\n",
        3: "",
    }
    lines = parse_correction_lines(make_sheets(spark, csv_by_revision))
    assert collect_tuples(
        lines, "revision_id", "sheet_line", "verdict", "tag", "xpos"
    ) == [
        (1, 3, "accepted", 'a "1",2', 7),
        (1, 4, "bad_quotes", None, None),
        (1, 5, "bad_width", None, None),
        (1, 6, "no_tag", None, None),
        (2, 2, "no_tag", None, None),
    ]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_corrections_are_order_independent_and_idempotent(spark, tmp_path, order):
    header = "tag,target,xpos,ypos\n"
    csv_by_revision = {
        1: header + "a,Deneb,1,1\na,Deneb,,2\nb,Vega,9,10",
        2: header + "a,Altair,3,3\nb,Altair,3,3\nnew,Vega,4,4",
    }
    store = LogbookStore(spark, str(tmp_path))
    store.install(build.entries(spark, [build.logbook_line(tag) for tag in "abc"]))
    for revision_id in (*order, order[0]):
        store.correct(make_sheets(spark, {revision_id: csv_by_revision[revision_id]}))
    assert collect_tuples(
        store.read(), "tag", "target", "xpos", "change", "revision_id"
    ) == [
        ("a", "Deneb", None, "updated", 1),
        ("b", "Vega", 9, "confirmed", 1),
        ("c", "Vega", 9, "kept", None),
        ("new", "Vega", 4, "inserted", 2),
    ]


def test_observing_conditions_are_grouped_noon_to_noon(spark):
    seeing_by_time = {
        "2026-03-01 12:00:00": "1",
        "2026-03-02 11:59:59": "2",
        "2026-03-02 12:00:00": None,
    }
    entries = build.entries(
        spark,
        [
            build.logbook_line(time, obs_time=time, seeing=seeing)
            for time, seeing in seeing_by_time.items()
        ],
    )
    assert collect_tuples(
        summarize_observing_conditions(entries), "evening", "n_entries", "median_seeing"
    ) == [
        (date(2026, 3, 1), 2, 1.5),
        (date(2026, 3, 2), 1, None),
    ]
