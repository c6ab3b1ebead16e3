"""Reference implementation for parsing and merging correction sheets, using the `csv` module."""

import csv
import re

from tests.support.brute_force import table_rows
from tests.support.compare import run_named_query

CELLS = ("target", "xpos", "ypos", "skip")
SYNONYMS = {"file": "tag", "object": "target", "x": "xpos", "y": "ypos", "flag": "skip"}
FLAGS = {
    **dict.fromkeys(["true", "t", "yes", "y", "1"], True),
    **dict.fromkeys(["false", "f", "no", "n", "0"], False),
}


def parse_line(header: list[str], text: str) -> dict:
    null_fields = dict.fromkeys(("tag", *CELLS))
    if text.count('"') % 2:
        return {"verdict": "bad_quotes", **null_fields}
    values = next(csv.reader([text]))
    if len(values) != len(header):
        return {"verdict": "bad_width", **null_fields}
    cells = {
        name: values[header.index(name)].strip(" ") if name in header else ""
        for name in null_fields
    }
    if not cells["tag"]:
        return {"verdict": "no_tag", **null_fields}
    return {
        "verdict": "accepted",
        "tag": cells["tag"],
        "target": cells["target"] or None,
        **{
            axis: (
                int(cells[axis]) if re.fullmatch(r"[+-]?\d{1,9}", cells[axis]) else None
            )
            for axis in ("xpos", "ypos")
        },
        "skip": FLAGS.get(cells["skip"].lower()),
    }


def parse_sheet_lines(folder: str) -> list[dict]:
    lines = []
    for sheet in table_rows(folder, "logbook_revisions"):
        header_line, *data_lines = (
            sheet["csv_text"].removeprefix("\N{BOM}").replace("\r\n", "\n").split("\n")
        )
        column_names = [
            name.strip().lower() for name in next(csv.reader([header_line]))
        ]
        header = [SYNONYMS.get(name, name) for name in column_names]
        lines += [
            {
                **sheet,
                "sheet_line": line_no,
                "raw_text": text,
                **parse_line(header, text),
            }
            for line_no, text in enumerate(data_lines, start=2)
            if text
        ]
    return lines


def corrected_entries(folder: str) -> list[dict]:
    original = {
        entry["tag"]: entry for entry in run_named_query(folder, "logbook_entries")
    }
    merged = {
        tag: {**entry, "change": "kept", "revision_id": None}
        for tag, entry in original.items()
    }
    accepted = [
        line for line in parse_sheet_lines(folder) if line["verdict"] == "accepted"
    ]
    for line in sorted(
        accepted,
        key=lambda line: (line["received_at"], line["revision_id"], line["sheet_line"]),
    ):
        if entry := original.get(line["tag"]):
            change = (
                "confirmed"
                if all(entry[name] == line[name] for name in CELLS)
                else "updated"
            )
        else:
            change = "inserted"
        merged[line["tag"]] = {**line, "change": change}
    return list(merged.values())
