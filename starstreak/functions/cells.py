"""Parse manually entered CSV cells into typed values. Blank or malformed cells become null."""

from starstreak.functions.numbers import finite_or_null

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TRUE_PATTERN = "(?i)true|t|yes|y|1"
_FALSE_PATTERN = "(?i)false|f|no|n|0"

# A cell ends at the next unquoted comma. Possessive quantifiers keep matching linear on long lines.
_CSV_CELL_PATTERN = '((?:"[^"]*+"|[^,"]++)*+),'


def _full_match_regex(pattern: str) -> str:
    return rf"r'^ *({pattern}) *\z'"


def _if_matches(cell: str, pattern: str, value: str) -> str:
    return f"IF({cell} RLIKE {_full_match_regex(pattern)}, {value}, NULL)"


def text_cell(cell: str) -> str:
    """Trim leading and trailing spaces, returning null for a blank cell."""
    return f"nullif(trim({cell}), '')"


def integer_cell(cell: str) -> str:
    """Parse a 32-bit integer with an optional sign. Values such as '9.5' become null."""
    return _if_matches(cell, _INTEGER_PATTERN, f"try_cast({cell} AS INT)")


def decimal_cell(cell: str) -> str:
    """Parse a finite double with an optional exponent. Values such as '1,5' and 'NaN' become null."""
    return _if_matches(
        cell, _DECIMAL_PATTERN, finite_or_null(f"try_cast({cell} AS DOUBLE)")
    )


def time_cell(cell: str) -> str:
    """Parse a timestamp in 'yyyy-MM-dd HH:mm:ss' format."""
    return _if_matches(cell, _TIMESTAMP_PATTERN, f"try_cast({cell} AS TIMESTAMP_NTZ)")


def flag_cell(cell: str) -> str:
    """Parse a boolean from common spellings of true and false, ignoring case."""
    return f"""CASE WHEN {cell} RLIKE {_full_match_regex(_TRUE_PATTERN)} THEN true
                    WHEN {cell} RLIKE {_full_match_regex(_FALSE_PATTERN)} THEN false END"""


def normalize_name(name: str) -> str:
    """Trim and uppercase a manually entered name for comparison."""
    return f"upper(trim({name}))"


def has_unclosed_quote(line: str) -> str:
    """Check whether a CSV line contains an odd number of double quotes."""
    return f"""((length({line}) - length(replace({line}, '"', ''))) % 2 = 1)"""


def split_csv_line(line: str) -> str:
    """Split a CSV line into cells, stripping enclosing quotes and unescaping doubled quotes."""
    return rf"""transform(
        regexp_extract_all(concat({line}, ','), '{_CSV_CELL_PATTERN}', 1),
        cell -> IF(cell RLIKE r'(?s)^ *".*" *\z',
                   replace(substring(trim(cell), 2, length(trim(cell)) - 2), '""', '"'),
                   cell))"""
