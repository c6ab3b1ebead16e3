"""Apply corrections to logbook entries and summarise observing conditions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starstreak.functions.times import observing_night_date
from starstreak.operators.quantiles import prepare_median_groups
from starstreak.sources.logbook import CONFLICT_COLUMNS

REVISION_TYPE = (
    "struct<received_at: timestamp_ntz, revision_id: bigint, sheet_line: int>"
)
_DECISION_STRUCT_EXPR = f"struct({', '.join(CONFLICT_COLUMNS)})"


def with_revision_tracking(entries: DataFrame) -> DataFrame:
    """Add `original`, a snapshot of each entry's `CONFLICT_COLUMNS`, and a null `revision`."""
    return entries.selectExpr(
        "*",
        f"{_DECISION_STRUCT_EXPR} AS original",
        f"CAST(NULL AS {REVISION_TYPE}) AS revision",
    )


def apply_corrections(logbook: DataFrame, correction_lines: DataFrame) -> DataFrame:
    """Upsert the latest accepted correction per tag into entries from `with_revision_tracking`.

    A correction overwrites all `CONFLICT_COLUMNS` together, or inserts a new entry. Existing
    entries are updated only by a newer revision, so the merge is idempotent and sheets can be
    applied in any order.
    """
    revision_expr = "struct(received_at, revision_id, sheet_line) AS revision"
    latest_corrections = (
        correction_lines.filter("verdict = 'accepted'")
        .groupBy("tag")
        .agg(
            expr(f"max(struct({revision_expr}, {', '.join(CONFLICT_COLUMNS)})) AS line")
        )
    )
    is_newer = "line IS NOT NULL AND (revision IS NULL OR line.revision > revision)"
    column_updates = {
        name: expr(f"IF({is_newer}, line.{name}, {name})")
        for name in (*CONFLICT_COLUMNS, "revision")
    }
    return (
        logbook.join(latest_corrections, "tag", "full")
        .withColumns(column_updates)
        .drop("line")
    )


def with_change_type(logbook: DataFrame) -> DataFrame:
    """Add `change`, the type of change relative to the original entry, and `revision_id`."""
    return logbook.selectExpr(
        "*",
        f"""CASE WHEN revision IS NULL THEN 'kept'
                 WHEN original IS NULL THEN 'inserted'
                 WHEN original = {_DECISION_STRUCT_EXPR} THEN 'confirmed'
                 ELSE 'updated' END AS change""",
        "revision.revision_id",
    )


def summarize_observing_conditions(entries: DataFrame) -> DataFrame:
    """Aggregate timestamped entries into counts and weather statistics per observing night."""
    timestamped_entries = entries.filter("obs_time IS NOT NULL").selectExpr(
        f"{observing_night_date('obs_time')} AS evening",
        "skip",
        "target",
        "seeing",
        "humidity",
        "pressure",
        "wind",
        "airmass",
    )
    count_exprs = {
        "n_entries": "count(*)",
        "n_flagged": "count_if(skip)",
        "n_targets": "count(DISTINCT upper(target))",
    }
    weather_exprs = {
        "mean_humidity": "avg(humidity)",
        "mean_pressure": "avg(pressure)",
        "max_wind": "max(wind)",
        "min_airmass": "min(airmass)",
        "max_airmass": "max(airmass)",
    }
    nightly_stats = prepare_median_groups(timestamped_entries, ["evening"]).agg(
        {"median_seeing": "seeing"}, **count_exprs, **weather_exprs
    )
    return nightly_stats.select(
        "evening", *count_exprs, "median_seeing", *weather_exprs
    )
