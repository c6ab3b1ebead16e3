"""Select which files to process using only the logbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from starstreak.sources.archive import with_content
from starstreak.sources.packed import join_to_files

# A predicate on a logbook entry, as a SQL string or Column. Null is treated as not rejected.
RejectRule = str | Column


def _is_rejected(reject_rule: RejectRule) -> Column:
    return coalesce(
        expr(reject_rule) if isinstance(reject_rule, str) else reject_rule, lit(False)
    )


def join_logbook(files: DataFrame, entries: DataFrame, how: str = "left") -> DataFrame:
    """Join files to logbook entries on `tag`. Same-named files from different nights share an entry.

    Files without `content` are as cheap to shuffle as the logbook, so they use a sort-merge join.
    Without the hint, Spark would estimate the logbook from its compressed size and broadcast it.
    """
    if "content" in files.columns:
        return join_to_files(files, entries, "tag", how)
    return files.join(entries.hint("merge"), "tag", how)


def with_pointing(entries: DataFrame) -> DataFrame:
    """Add a `pointing` struct of target, xpos and ypos, which is null if any of them is null."""
    return entries.selectExpr(
        "*",
        """IF(target IS NOT NULL AND xpos IS NOT NULL AND ypos IS NOT NULL,
              struct(target, xpos, ypos), NULL) AS pointing""",
    )


def filter_complete(entries: DataFrame) -> DataFrame:
    """Keep rows with a complete pointing. Zero and negative coordinates count as present."""
    return with_pointing(entries).filter("pointing IS NOT NULL").drop("pointing")


def filter_unflagged(entries: DataFrame, reject_rule: RejectRule = "skip") -> DataFrame:
    """Drop rows that match `reject_rule`, by default those flagged by an observer."""
    return entries.filter(~_is_rejected(reject_rule))


def triage_entries(entries: DataFrame, reject_rule: RejectRule = "skip") -> DataFrame:
    """Return each entry's pointing and `status`: `flagged`, `incomplete` or `attempted`."""
    annotated_entries = with_pointing(entries).withColumn(
        "rejected", _is_rejected(reject_rule)
    )
    return annotated_entries.selectExpr(
        "tag",
        """CASE WHEN rejected THEN 'flagged'
                WHEN pointing IS NULL THEN 'incomplete'
                ELSE 'attempted' END AS status""",
        "pointing.*",
        "line_no",
    )


def triage_files(
    files: DataFrame, entries: DataFrame, reject_rule: RejectRule = "skip"
) -> DataFrame:
    """Join each file to its `triage_entries` result. Unmatched files get the status `not_in_logbook`."""
    triaged_files = join_logbook(files, triage_entries(entries, reject_rule))
    return triaged_files.withColumn(
        "status", expr("coalesce(status, 'not_in_logbook')")
    )


def select_attempted_files(
    files: DataFrame, entries: DataFrame, reject_rule: RejectRule = "skip"
) -> DataFrame:
    """Return the files that pass triage, with their target, xpos and ypos."""
    pointings = filter_complete(filter_unflagged(entries, reject_rule))
    return join_logbook(
        files, pointings.select("tag", "target", "xpos", "ypos"), "inner"
    )


def attach_payloads(
    files: DataFrame, entries: DataFrame, reject_rule: RejectRule = "skip"
) -> DataFrame:
    """Return the pointing and full `content` of the files that pass triage."""
    payloads = with_content(select_attempted_files(files, entries, reject_rule))
    return payloads.select("path", "target", "xpos", "ypos", "content")
