"""Per-night counts of successful and failed files, updated as images arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstreak.functions.outcomes import STATUS_COUNTS, is_skipped
from starstreak.functions.sql import aliased_columns
from starstreak.operators.stars import locate_stars
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.streaming.live_table import LiveTable


class NightlyReport(LiveTable):
    """One row per night. State never expires, so files that arrive days late are still counted."""

    name = "nightly_report"
    schema = """night string, found bigint, skipped bigint, ok bigint, index_errors bigint,
                value_errors bigint, remote_errors bigint, last_arrival timestamp_ntz"""
    keys = ("night",)

    def start(
        self,
        work_list: DataFrame,
        settings: ExtractionSettings = DEFAULT_SETTINGS,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the report from `build_work_list` output for a file stream and a static logbook."""
        outcomes = locate_stars(work_list, settings, keep=["modified_at"])
        aggregates = aliased_columns(
            found="count(*)",
            skipped=f"count_if({is_skipped('status')})",
            **STATUS_COUNTS,
            last_arrival="max(modified_at)",
        )
        return self._follow(outcomes.groupBy("night").agg(*aggregates), interval)
