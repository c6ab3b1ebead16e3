"""Read the observers' manually entered logbook from CSV and parse it into typed entries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starstreak.functions.cells import (
    decimal_cell,
    flag_cell,
    integer_cell,
    text_cell,
    time_cell,
)
from starstreak.functions.sql import aliased_columns
from starstreak.sources.csv_records import read_csv_records

CELL_TYPES = {
    "tag": text_cell,
    "target": text_cell,
    "xpos": integer_cell,
    "ypos": integer_cell,
    "skip": flag_cell,
    "obs_time": time_cell,
    "disperser": text_cell,
    "airmass": decimal_cell,
    "seeing": decimal_cell,
    "humidity": decimal_cell,
    "pressure": decimal_cell,
    "temperature": decimal_cell,
    "wind": decimal_cell,
}

# The columns that determine whether and how an exposure is processed.
CONFLICT_COLUMNS = ("target", "xpos", "ypos", "skip")


def read_logbook_csv(
    spark: SparkSession, location: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a logbook CSV file, or a directory of files with the same header, as raw strings.

    Quoted commas, quotes and line breaks are preserved. Headers match case-insensitively and in any
    order, and `column_mapping` maps source headers to logbook column names. Missing columns are
    null. If there is no `line_no` column, lines are numbered in source order. Large files are read
    in parallel, with the same result.
    """
    headers, records = read_csv_records(spark, location)
    aliases = {
        source.strip().lower(): target
        for source, target in (column_mapping or {}).items()
    }
    source_cols = {}
    for index, header in enumerate(headers):
        name = header.strip().lower()
        source_cols.setdefault(aliases.get(name, name), f"cell_{index}")
    if "tag" not in source_cols:
        raise ValueError(f"no column of {location} holds the file name: {headers}")
    source_cols.setdefault("line_no", "record_no")
    return records.selectExpr(
        f"CAST({source_cols['line_no']} AS BIGINT) AS line_no",
        *(
            f"string({source_cols.get(name, 'NULL')}) AS {name}"
            for name in [*CELL_TYPES, "remarks"]
        ),
    )


def cast_logbook_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a tag and cast the columns. Blank and invalid values become null."""
    cast_exprs = [f"{cast_fn(name)} AS {name}" for name, cast_fn in CELL_TYPES.items()]
    return lines.filter("trim(tag) != ''").selectExpr("line_no", *cast_exprs)


def logbook_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate lines to one typed entry per tag, taking all values from its earliest line.

    `n_lines` counts the tag's lines, and `conflict` flags whether they differ in any of
    `CONFLICT_COLUMNS`. Each column is aggregated separately, so that unused columns are pruned
    rather than read and parsed.
    """
    conflict_struct = f"struct({', '.join(CONFLICT_COLUMNS)})"
    aggregates = aliased_columns(
        line_no="min(line_no)",
        **{name: f"min_by({name}, line_no)" for name in CELL_TYPES if name != "tag"},
        n_lines="count(*)",
        conflict=f"min({conflict_struct}) != max({conflict_struct})",
    )
    return cast_logbook_lines(lines).groupBy("tag").agg(*aggregates)


def conflicting_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all raw lines for tags that have conflicting values."""
    conflicting_tags = entries.filter("conflict").selectExpr("tag AS disputed_tag")
    return lines.join(conflicting_tags, expr("trim(tag) = disputed_tag"), "left_semi")
