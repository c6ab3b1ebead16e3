"""Test label and path parsing for run logs. Host and bucket names are fictitious."""

from datetime import timedelta

import pytest

from starstreak import schemas
from starstreak.functions.outcomes import format_status_label
from starstreak.operators.history import classify_labels, with_path_keys
from starstreak.plans.intake import load_run_labels
from starstreak.plans.stores import OutcomeStore
from tests.support import builders as build
from tests.support.compare import collect_tuples

LABELS = {
    "run_ValueError_BAD/a.fits": "ok",
    "a.fits_valueerror_bad": "ok",
    "a.fits_IndexError_BAD\n": "ok",
    "a.fits_ValueError_BAD_IndexError_BAD": "index_error",
    "a.fits_ValueError_BAD": "value_error",
    "_RemoteServiceError_BAD": "remote_error",
}


def labels(spark, *entries):
    """Build a run labels DataFrame from (run ID, hours after noon or None, label) tuples."""
    rows = [
        {
            "run_id": run_id,
            "logged_at": None if hours is None else build.NOON + timedelta(hours=hours),
            "label": label,
        }
        for run_id, hours, label in entries
    ]
    return build.table(spark, schemas.RUN_LABELS, rows)


def test_error_status_requires_exact_suffix_and_labels_round_trip(spark):
    classified_df = classify_labels(
        labels(spark, *((1, 0, label) for label in [*LABELS, "", None]))
    )
    assert (
        dict(
            collect_tuples(
                classified_df.selectExpr(
                    format_status_label("path", "status"), "status"
                )
            )
        )
        == LABELS
    )


def test_file_lists_are_partitioned_by_status(spark, tmp_path):
    load_run_labels(labels(spark, *((1, 0, label) for label in LABELS)), str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "file_lists" / "status=value_error")), "path"
    ) == [("a.fits",)]
    assert len(list(tmp_path.glob("file_lists/status=*"))) == 4


def test_path_keys(spark):
    expected = {
        "hdfs://host.example:8020/n1/a.fits": ("/n1/a.fits", "n1", "a.fits"),
        "file:/copy-12:30/n 1/é%20.fits": (
            "/copy-12:30/n 1/é%20.fits",
            "n 1",
            "é%20.fits",
        ),
        "s3a://bucket.example": ("", None, ""),
        "//n1//a.fits": ("//n1//a.fits", None, "a.fits"),
        "12:30/a.fits": ("12:30/a.fits", "12:30", "a.fits"),
        "a.fits": ("a.fits", None, "a.fits"),
    }
    paths_df = build.table(spark, "path string", [{"path": path} for path in expected])
    assert {
        path: tuple(keys) for path, *keys in collect_tuples(with_path_keys(paths_df))
    } == expected


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = [
        [
            (1, 1, "file:/007/a.fits"),
            (1, None, "007/b.fits_IndexError_BAD"),
            (1, 1, "n2/c.fits"),
        ],
        [
            (2, 2, "/x/007/a.fits_ValueError_BAD"),
            (2, 2, "007/b.fits"),
            (1, 3, "007/b.fits_IndexError_BAD"),
        ],
    ]
    store = OutcomeStore(spark, str(tmp_path))
    for batch_index in order:
        store.merge(labels(spark, *batches[batch_index]))
    assert collect_tuples(store.read().drop("logged_at")) == [
        ("007", "a.fits", "value_error", 2, "ok", 2, True),
        ("007", "b.fits", "index_error", 1, "ok", 2, True),
        ("n2", "c.fits", "ok", 1, "ok", 1, True),
    ]
