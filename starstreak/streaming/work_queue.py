"""Match incoming images with logbook lines, regardless of which arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstreak.functions.sql import aliased_columns
from starstreak.operators.triage import RejectRule, triage_entries
from starstreak.sources.logbook import cast_logbook_lines
from starstreak.streaming.live_table import LiveTable


class WorkQueue(LiveTable):
    """One row per file with its triage status, or `waiting` until its tag has a logbook line.

    A stream-stream join can't retract a match, but a tag's earliest line may arrive last. Instead,
    the streams are unioned and aggregated by tag. The state holds the earliest line and the nights
    that have a file with that name. Partial aggregation reduces a tag's lines before the shuffle.
    """

    name = "work_queue"
    schema = """path string, night string, status string,
                target string, xpos int, ypos int, line_no bigint"""
    keys = ("path",)
    buckets = None

    def start(
        self,
        arrivals: DataFrame,
        lines: DataFrame,
        reject_rule: RejectRule = "skip",
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start updating the queue from streams of nightly files and raw logbook lines."""
        decisions = triage_entries(cast_logbook_lines(lines), reject_rule).selectExpr(
            "tag", "struct(line_no, status, target, xpos, ypos) AS entry"
        )
        events = arrivals.select("tag", "night").unionByName(
            decisions, allowMissingColumns=True
        )
        tag_state = events.groupBy("tag").agg(
            *aliased_columns(entry="min(entry)", nights="collect_set(night)")
        )
        queue = tag_state.selectExpr(
            "tag", "entry", "explode(nights) AS night"
        ).selectExpr(
            "concat(night, '/', tag) AS path",
            "night",
            "coalesce(entry.status, 'waiting') AS status",
            "entry.target",
            "entry.xpos",
            "entry.ypos",
            "entry.line_no",
        )
        return self._follow(queue, interval)
