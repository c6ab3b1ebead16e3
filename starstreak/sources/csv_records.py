"""Read multiline CSV files in parallel, with one task per input split.

Spark reads a multiline CSV file in a single task, because a task starting mid-file can't tell
whether it is inside quotes. Since there are only two possible quote states, each split is parsed
speculatively for both. A sequential pass over one summary row per split then resolves the actual
states (Ge et al. 2019, Speculative distributed CSV data parsing). As usual, a quote starts a
quoted cell only if it is the cell's first character.
"""

import csv
import io
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast

from starstreak.filesystem import escape_glob
from starstreak.functions.sql import aliased_columns, with_struct_fields
from starstreak.scratch import checkpoint_df

_RECORDS_PER_FILE = 2**33
_MAX_HEADER_LENGTH = 2**16

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'

_SPLIT_WINDOW = (
    "PARTITION BY file, split ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND"
)
_EARLIER = f"({_SPLIT_WINDOW} 1 PRECEDING)"
_SO_FAR = f"({_SPLIT_WINDOW} CURRENT ROW)"


def _quote_states_sql(template: str) -> str:
    """Build a SQL array of `template` for a split starting outside (0) and inside (1) quotes."""
    return f"array({template.format(0)}, {template.format(1)})"


def _read_lines(spark: SparkSession, location: str, line_sep: str) -> DataFrame:
    """Read lines and compute `starts_open`, `ends_open` and `record` for both initial states.

    Most lines preserve or flip the quote parity. Some `reset` it: their end state is independent
    of their start state, because a quote in the middle of a cell is a literal character.
    """
    lines = spark.read.text(escape_glob(location), lineSep=line_sep).selectExpr(
        "struct(_metadata.file_name AS name, _metadata.file_path AS path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS text",
        f"int(value RLIKE r'{_ENDS_INSIDE_QUOTES}') AS opens",
        f"""int(concat('"', value) RLIKE r'{_ENDS_INSIDE_QUOTES}') AS stays_open""",
    )
    column_exprs = {
        "flips": f"coalesce(sum(opens) OVER {_EARLIER}, 0)",
        "reset": f"max(IF(opens = stays_open, flips, NULL)) OVER {_EARLIER}",
        "starts_open": _quote_states_sql("(flips - coalesce(reset, -{0})) % 2 = 1"),
        "ends_open": _quote_states_sql("IF(starts_open[{0}], stays_open, opens)"),
        "is_blank": r"text IN ('', '\r')",
        "record": _quote_states_sql(
            f"count_if(NOT (starts_open[{{0}}] OR is_blank)) OVER {_SO_FAR}"
        ),
    }
    for name, expr in column_exprs.items():
        lines = lines.selectExpr("*", f"{expr} AS {name}")
    return checkpoint_df(lines.drop("opens", "stays_open", "flips", "reset"))


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Collect one summary per split, in order. A file's first split includes its `header` lines."""
    line_sql = f"struct(position, left(text, {_MAX_HEADER_LENGTH}) AS text)"
    in_header = "split = 0 AND record[0] = 1 AND (starts_open[0] OR NOT is_blank)"
    aggregations = aliased_columns(
        last="max_by(struct(ends_open, record), position)",
        header=f"sort_array(collect_list(IF({in_header}, {line_sql}, NULL))).text",
    )
    return sorted(lines.groupBy("file", "split").agg(*aggregations).collect())


def _resolve_split_states(splits: list[Row]) -> pa.Table:
    """Resolve each split's initial quote state (`inside`) and preceding record number (`n`)."""
    states = []
    for file_index, (file, file_splits) in enumerate(
        groupby(splits, lambda split: split.file)
    ):
        in_quotes = 0
        record_no = file_index * _RECORDS_PER_FILE - 1
        for split in file_splits:
            states.append(
                {
                    "path": file.path,
                    "at": split.split,
                    "inside": in_quotes,
                    "n": record_no,
                }
            )
            in_quotes, record_no = (
                split.last.ends_open[in_quotes],
                record_no + split.last.record[in_quotes],
            )
    return pa.Table.from_pylist(states)


def _assemble_records(lines: DataFrame, splits: list[Row], line_sep: str) -> DataFrame:
    """Return each record's `record_no` and `text`. Only multiline records are shuffled."""
    split_states_df = broadcast(
        lines.sparkSession.createDataFrame(_resolve_split_states(splits))
    )
    lines = lines.join(
        split_states_df, F.expr("file.path = path AND split = at")
    ).selectExpr(
        "*",
        "n + record[inside] AS record_no",
        "starts_open[inside] OR ends_open[inside] = 1 AS cut",
    )
    ordered_lines = F.expr(
        "sort_array(collect_list(struct(split, position, text))).text"
    )
    multiline_df = (
        lines.filter("cut")
        .groupBy("record_no")
        .agg(array_join(ordered_lines, line_sep))
    )
    return (
        lines.filter("NOT (cut OR is_blank)")
        .select("record_no", "text")
        .union(multiline_df)
    )


def read_csv_records(
    spark: SparkSession, location: str, line_sep: str = "\n"
) -> tuple[list[str], DataFrame]:
    """Read a CSV file, or a directory of CSV files with the same header, skipping blank lines.

    Supports LF, CR and CRLF line endings. Line breaks inside quotes are preserved exactly.

    Returns:
        The column names from the header and a DataFrame of records. Records have string columns
        `cell_0`, `cell_1`, etc. (null if empty or missing) and a `record_no` that starts at 1 and
        increases by file name, then by position.
    """
    lines = _read_lines(spark, location, line_sep)
    splits = _summarize_splits(lines)
    headers = {
        line_sep.join(split.header).removesuffix("\r")
        for split in splits
        if split.header
    }
    if line_sep == "\n" and any(
        "\r" in re.sub('"[^"]*"', "", header) for header in headers
    ):
        return read_csv_records(spark, location, "\r")
    parsed_headers = sorted(
        next(csv.reader(io.StringIO(header, newline=""))) for header in headers
    )
    if len({tuple(map(str.lower, names)) for names in parsed_headers}) != 1:
        raise ValueError(
            f"the files of {location} need one common header, but have {parsed_headers}"
        )

    records = _assemble_records(lines, splits, line_sep).filter(
        f"record_no % {_RECORDS_PER_FILE} > 0"
    )
    schema = ", ".join(
        f"cell_{index} string" for index in range(len(parsed_headers[0]))
    )
    text_sql = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    cells_sql = f"""from_csv({text_sql}, '{schema}', map('escape', '"'))"""
    return parsed_headers[0], with_struct_fields(records, cells_sql).drop("text")
