"""Parse uploaded logbook correction sheets, each a small CSV file with its own header."""

from pyspark.sql import DataFrame

from starstreak.functions.cells import has_unclosed_quote, split_csv_line
from starstreak.functions.sql import let, named_struct, with_struct_fields
from starstreak.sources.logbook import CELL_TYPES

# Accepted header aliases for each column.
HEADINGS = {
    "tag": ("tag", "file"),
    "target": ("target", "object"),
    "xpos": ("xpos", "x"),
    "ypos": ("ypos", "y"),
    "skip": ("skip", "flag"),
}


def _column_index_sql(aliases: tuple[str, ...]) -> str:
    """Return SQL for the zero-based index of the first `header` entry matching an alias, or -1."""
    pattern = rf"r'(?i)^ *({'|'.join(aliases)}) *\z'"
    return f"int(array_position(transform(header, name -> name RLIKE {pattern}), true)) - 1"


def _typed_cell_sql(name: str) -> str:
    return CELL_TYPES[name](f"get(cells, {name}_at)")


def parse_correction_lines(sheets: DataFrame) -> DataFrame:
    """Return one row per non-empty data line of each sheet, with its `raw_text` and `verdict`.

    The verdict is `bad_quotes`, `bad_width` (cell count differs from the header), `no_tag` or
    `accepted`. Only accepted lines have parsed values, which use the logbook's column types.
    """
    line_arrays_df = sheets.selectExpr(
        "revision_id",
        "received_at",
        r"split(regexp_replace(csv_text, r'^\x{FEFF}', ''), r'\r?\n') AS texts",
    )
    layout_sql = let(
        header=split_csv_line("get(texts, 0)"),
        result=named_struct(
            n_columns="size(header)",
            **{
                f"{name}_at": _column_index_sql(aliases)
                for name, aliases in HEADINGS.items()
            },
        ),
    )
    lines = (
        with_struct_fields(line_arrays_df, layout_sql)
        .selectExpr("*", "posexplode_outer(texts) AS (position, raw_text)")
        .filter("position > 0 AND raw_text != ''")
    )
    cells_sql = (
        f"IF({has_unclosed_quote('raw_text')}, NULL, {split_csv_line('raw_text')})"
    )
    validated_df = with_struct_fields(lines, named_struct(cells=cells_sql)).selectExpr(
        "*",
        f"""CASE WHEN cells IS NULL THEN 'bad_quotes'
                 WHEN size(cells) != n_columns THEN 'bad_width'
                 WHEN {_typed_cell_sql("tag")} IS NULL THEN 'no_tag'
                 ELSE 'accepted' END AS verdict""",
    )
    return validated_df.selectExpr(
        "revision_id",
        "received_at",
        "position + 1 AS sheet_line",
        "verdict",
        *(
            f"IF(verdict = 'accepted', {_typed_cell_sql(name)}, NULL) AS {name}"
            for name in HEADINGS
        ),
        "raw_text",
    )
