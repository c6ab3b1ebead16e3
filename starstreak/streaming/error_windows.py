"""Monitor the outcome labels of running jobs to detect catalogue outages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstreak.functions.outcomes import STATUS_COUNTS, parse_label_status
from starstreak.functions.sql import aliased_columns
from starstreak.functions.times import truncate_to_hour
from starstreak.streaming.live_table import LiveTable, start_stream

_VALID_ROW_CONDITION = "logged_at IS NOT NULL AND coalesce(label, '') != ''"
_OUTAGE_CONDITION = "remote_errors >= 3 AND remote_errors > n / 4"


class HourlyErrors(LiveTable):
    """Label counts by status for each clock hour, with a flag for suspected catalogue outages.

    Rows are deduplicated, and late rows count toward their event-time hour with no lateness limit.
    """

    name = "hourly_errors"
    schema = """hour_start timestamp_ntz, n bigint, ok bigint, index_errors bigint,
                value_errors bigint, remote_errors bigint, outage boolean"""
    keys = ("hour_start",)

    def start(
        self, labels: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Aggregate a label stream. Rows missing a timestamp or label go to `unusable_labels`."""
        valid_labels = labels.filter(_VALID_ROW_CONDITION).distinct()
        statuses = valid_labels.selectExpr(
            f"{truncate_to_hour('logged_at')} AS hour_start",
            f"{parse_label_status('label')} AS status",
        )
        counts = statuses.groupBy("hour_start").agg(
            *aliased_columns(n="count(*)", **STATUS_COUNTS)
        )
        counts_query = self._follow(
            counts.selectExpr("*", f"{_OUTAGE_CONDITION} AS outage"), interval
        )

        writer = labels.filter(f"NOT ({_VALID_ROW_CONDITION})").writeStream.format(
            "parquet"
        )
        writer = writer.option("path", f"{self.folder}/unusable_labels")
        checkpoint = f"{self.folder}/checkpoints/unusable_labels"
        return [
            counts_query,
            start_stream(labels.sparkSession, writer, checkpoint, interval),
        ]
