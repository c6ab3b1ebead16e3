"""Incrementally ingest an archive, extracting each new file once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstreak.plans.reduction import Reduction
from starstreak.sinks.run_output import RunOutput
from starstreak.sources.arrivals import ArrivalLog
from starstreak.streaming.live_table import for_each_batch


class OutputReplacedError(RuntimeError):
    """Raised when another run has replaced the output that a stream was appending to."""


def start_ingest(
    arrivals: DataFrame,
    reduction: Reduction,
    output: RunOutput,
    interval: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Append the spectra and outcomes of a file stream, such as an `ArrivalLog`'s, to an output.

    Each micro-batch is saved as a separate run keyed by batch ID, so replays are idempotent and a
    late file for an earlier night is handled like any new file. Every `compact_every` batches, the
    batch outputs are compacted by night.

    The checkpoint is stored in the output's current release. If that release is replaced, the
    stream fails on its next batch. A restart then replays the log and extracts the files missing
    from the new release.
    """
    release = output.current()
    table = release.table

    def process_batch(files: DataFrame, batch_id: int) -> None:
        if output.current().folder != release.folder:
            raise OutputReplacedError(
                f"{output.folder} has a new release; start the stream again"
            )
        work_list = reduction.narrowed_to(files).plan(table.without_stored(files))
        release.add_delivery(batch_id, reduction.extract(work_list, run=batch_id + 1))
        if (batch_id + 1) % compact_every == 0:
            release.compact()

    checkpoint = f"{release.folder}/checkpoints/ingest"
    return for_each_batch(arrivals, process_batch, checkpoint, interval)


def run_arrival_stream(
    arrival_log: ArrivalLog,
    start_query: Callable[[DataFrame], StreamingQuery],
    interval: str | None = None,
    scan: bool = True,
) -> None:
    """Run a streaming query over an arrival log and block until it terminates.

    Args:
        arrival_log: The arrival log to read.
        start_query: A callback that starts the query, given the stream of arriving files.
        interval: The query's trigger interval, if it should keep running.
        scan: Whether to scan for new files at startup and after every interval. Not needed if
            new files are reported to the log directly.
    """
    if scan:
        arrival_log.scan()
    query = start_query(arrival_log.stream())
    poll_seconds = None
    try:
        if scan and interval:
            interval_seconds_sql = (
                "SELECT double(timestamp_seconds(0) + CAST(? AS INTERVAL))"
            )
            (poll_seconds,) = arrival_log.spark.sql(
                interval_seconds_sql, [interval]
            ).first()
        while query.awaitTermination(poll_seconds) is False:
            arrival_log.scan()
    finally:
        query.stop()
