"""Final exposure statuses and their run log labels.

A skipped file is `not_in_logbook`, `flagged` or `incomplete`. An attempted file is `ok` or has one
of three errors: `value_error` (invalid image or no star detected), `remote_error` (target not in
the catalogue) or `index_error` (logged position outside the frame).
"""

SKIPPED_STATUSES = ("not_in_logbook", "flagged", "incomplete")

# Suffix appended to a failed file's path in the run log, keyed by status.
ERROR_SUFFIXES = {
    "value_error": "_ValueError_BAD",
    "remote_error": "_RemoteServiceError_BAD",
    "index_error": "_IndexError_BAD",
}

# Aggregate expressions that count attempted files by `status`.
STATUS_COUNTS = {
    "ok": "count_if(status = 'ok')",
    "index_errors": "count_if(status = 'index_error')",
    "value_errors": "count_if(status = 'value_error')",
    "remote_errors": "count_if(status = 'remote_error')",
}


def is_skipped(status: str) -> str:
    """Check whether a file was skipped due to a missing, flagged or incomplete logbook entry."""
    return f"({status} IN {SKIPPED_STATUSES})"


def format_status_label(path: str, status: str) -> str:
    """Return the path on success, the path plus an error suffix on failure, and null otherwise."""
    error_cases = " ".join(
        f"WHEN '{name}' THEN '{suffix}'" for name, suffix in ERROR_SUFFIXES.items()
    )
    return f"concat({path}, CASE {status} WHEN 'ok' THEN '' {error_cases} END)"


def parse_label_status(label: str) -> str:
    """Parse the status from a label. Only a complete, trailing suffix indicates an error."""
    error_cases = " ".join(
        f"WHEN endswith({label}, '{suffix}') THEN '{name}'"
        for name, suffix in ERROR_SUFFIXES.items()
    )
    return f"CASE {error_cases} ELSE 'ok' END"


def parse_label_path(label: str) -> str:
    """Extract the file path from a label by stripping any error suffix."""
    suffix_pattern = "|".join(ERROR_SUFFIXES.values())
    return rf"regexp_replace({label}, r'({suffix_pattern})\z', '')"
