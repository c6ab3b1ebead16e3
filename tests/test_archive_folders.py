"""Tests for listing and reading directory-based archives."""

import hashlib
import os

import pytest

from starstreak import filesystem
from starstreak.filesystem import DIRECT_SCHEMES_SETTING
from starstreak.operators.triage import attach_payloads
from starstreak.session import session_settings
from starstreak.sources import listing
from starstreak.sources.archive import (
    find_nights,
    list_archive,
    list_folder,
    list_nights,
    with_digest,
)
from tests.support import builders as build
from tests.support.compare import collect_tuples

LISTED = [
    "007/a.fits",
    "n1/a.fits",
    "n1/b c%20.fits",
    "n2 [x],{y}/été.fits",
    "n=3:4/a.fits",
]
IGNORED = [
    "top.fits",
    "n1/deep/d.fits",
    "n1/U.FITS",
    "n1/notes.txt",
    "n1/_u.fits",
    "n1/.h.fits",
    "_n/a.fits",
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    files = {path: path.encode() for path in LISTED + IGNORED} | {"n1/empty.fits": b""}
    return build.write_files(
        tmp_path_factory.mktemp("archives") / "spring [2026]", files
    )


def collect_paths(files_df):
    return [path for (path,) in collect_tuples(files_df, "path")]


@pytest.fixture(params=["file", ""], ids=["direct", "through_hadoop"])
def either_way(spark, request):
    with session_settings(spark, {DIRECT_SCHEMES_SETTING: request.param}):
        yield


def test_nightly_layout(spark, root, either_way):
    files_df = with_digest(list_archive(spark, root))
    assert collect_tuples(files_df, "path", "night", "tag", "n_bytes", "sha256") == [
        (
            path,
            *path.split("/"),
            len(path.encode()),
            hashlib.sha256(path.encode()).hexdigest(),
        )
        for path in LISTED
    ]


def test_executor_listing_matches_hadoop_without_listing_files_on_driver(
    spark, root, monkeypatch
):
    with session_settings(spark, {DIRECT_SCHEMES_SETTING: ""}):
        expected = collect_tuples(list_folder(spark, root))
    listed_dirs = set()
    original_children = filesystem._children
    monkeypatch.setattr(
        filesystem,
        "_children",
        lambda *args: listed_dirs.add(args[1]) or original_children(*args),
    )
    monkeypatch.delattr(listing, "binary_files")
    assert collect_tuples(list_folder(spark, root)) == expected
    assert len(expected) == len(LISTED) + 4
    assert collect_paths(list_archive(spark, root)) == LISTED
    assert listed_dirs == {f"file:{root}/"}


def test_listing_does_not_read_file_content(spark, root):
    assert (
        "content"
        not in list_archive(spark, root)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "spell", [os.path.relpath, "file://{}/".format, "file:{}".format]
)
def test_equivalent_root_paths_return_same_payloads(spark, root, spell):
    entries_df = build.entries(
        spark,
        [build.logbook_line("b c%20.fits"), build.logbook_line("a.fits", skip="yes")],
    )
    payloads_df = attach_payloads(list_archive(spark, spell(root)), entries_df)
    assert collect_tuples(payloads_df) == [
        ("n1/b c%20.fits", "Vega", 9, 10, b"n1/b c%20.fits")
    ]


@pytest.mark.parametrize(
    ("selectors", "picked"),
    [
        ("top.fits", ["top.fits"]),
        ("n1/", ["n1/U.FITS", "n1/a.fits", "n1/b c%20.fits", "n1/notes.txt"]),
        ("n1/d*", ["n1/deep/d.fits"]),
        ("n2 [x],{y}/*", ["n2 [x],{y}/été.fits"]),
        (
            ["*/a.fits", "n1/a.fits", "1999*"],
            ["007/a.fits", "n1/a.fits", "n=3:4/a.fits"],
        ),
        (["N1", "n?", "_n"], []),
    ],
)
def test_glob_selectors(spark, root, either_way, selectors, picked):
    assert collect_paths(list_archive(spark, root, "glob", selectors)) == picked


def test_finds_and_lists_individual_nights(spark, root):
    assert find_nights(spark, root) == ["007", "n1", "n2 [x],{y}", "n=3:4"]
    assert collect_paths(list_nights(spark, root, ["007", "n2 [x],{y}"])) == [
        "007/a.fits",
        "n2 [x],{y}/été.fits",
    ]


def test_empty_missing_and_misconfigured_archives(spark, tmp_path):
    assert collect_paths(list_archive(spark, str(tmp_path))) == []
    with pytest.raises(FileNotFoundError):
        list_archive(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="unknown layout"):
        list_archive(spark, str(tmp_path / "absent"), "weekly")
    with pytest.raises(ValueError, match="selectors"):
        list_archive(spark, str(tmp_path), "nightly", "n1")
