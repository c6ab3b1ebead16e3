"""Test applying a user-defined function to each row, including error handling and read-ahead."""

import threading

import pytest
from pyspark.errors import PythonException

from starstreak.operators.batches import read_ahead_on_stall
from starstreak.operators.records import RemoteServiceError, try_map_records
from tests.support.compare import collect_tuples


def run(spark, exceptions: list, **options):
    def square_or_raise(row_id):
        if exceptions[row_id]:
            raise exceptions[row_id]
        return {"square": row_id**2, "words": ["fine"]}

    df = spark.range(len(exceptions), numPartitions=1)
    return try_map_records(
        df,
        square_or_raise,
        "square bigint, words array<string>",
        ["id"],
        ["id"],
        **options
    )


def test_expected_errors_are_captured_as_rows(spark):
    exceptions = [
        UnicodeError("a kind of value error"),
        RemoteServiceError("down"),
        None,
        IndexError(),
    ]
    assert collect_tuples(run(spark, exceptions)) == [
        (0, "value_error", None, None, "a kind of value error"),
        (1, "remote_error", None, None, "down"),
        (2, "ok", 4, ["fine"], None),
        (3, "index_error", None, None, "IndexError"),
    ]


def test_first_matching_exception_class_determines_status(spark):
    errors = {KeyError: "no_key", LookupError: "lookup", IndexError: "never"}
    assert collect_tuples(
        run(spark, [KeyError(), IndexError()], errors=errors), "id", "status"
    ) == [
        (0, "no_key"),
        (1, "lookup"),
    ]


def test_unexpected_error_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run(spark, [None, ZeroDivisionError()]).collect()


def shout(batches):
    return map(str.upper, batches)


def test_reads_ahead_only_while_consumer_stalls():
    fetched, exhausted = [], threading.Event()

    def generate_batches():
        for batch in "abc":
            fetched.append(batch)
            yield batch
        exhausted.set()

    active_iter = read_ahead_on_stall(generate_batches(), shout)
    assert (next(active_iter), fetched) == ("A", ["a"])
    active_iter.close()

    stalled_iter = read_ahead_on_stall(generate_batches(), shout, patience=0.01)
    assert next(stalled_iter) == "A"
    assert exhausted.wait(10)
    assert list(stalled_iter) == ["B", "C"]


def test_read_ahead_buffer_is_bounded_during_long_stall():
    batches = iter("abcdef")
    stalled_iter = read_ahead_on_stall(batches, shout, patience=0.001, max_waiting=2)
    assert next(stalled_iter) == "A"
    threading.Event().wait(0.5)
    stalled_iter.close()
    assert list(batches) == ["d", "e", "f"]
