"""Atomic output replacement on any file system, using versioned releases and a commit log.

    <folder>/releases/<name>/...                one version, written only by the run that created it
    <folder>/releases/_commits/<number>.<name>  empty commit marker; the highest number is current

Creating an empty file is atomic, even on stores without atomic rename. Readers therefore see the
previous release before the commit and the new one after it, never a partial release. Files left
by a killed run have no commit marker and are ignored.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starstreak.filesystem import (
    list_child_names,
    resolve_hadoop_path,
    qualify_path,
    write_bytes,
)


class VersionedOutput:
    """A versioned output. Committed releases are never deleted, so long-running reads are safe.

    If two runs commit concurrently, one becomes current and the other is superseded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = qualify_path(spark, f"{folder}/releases")
        self._log = f"{self._folder}/_commits"

    def history(self) -> list[str]:
        """Return the release names in commit order."""
        return [name for _, name in self._commits()]

    def location(self, name: str) -> str:
        """Return the directory of the named release."""
        return f"{self._folder}/{name}"

    def current(self) -> str | None:
        """Return the directory of the current release, or None before the first commit."""
        names = self.history()
        return self.location(names[-1]) if names else None

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new release directory and commit it if the block succeeds.

        The directory is deleted on error. Interrupts skip this cleanup to avoid delaying shutdown.
        """
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        filesystem, path = resolve_hadoop_path(self._spark, self.location(name))
        filesystem.mkdirs(path)
        try:
            yield self.location(name)
        except Exception:
            filesystem.delete(path, True)
            raise
        self._commit(name)

    def restore(self, name: str) -> None:
        """Roll back to a previously committed release."""
        if name not in self.history():
            raise ValueError(f"{self._folder} has no finished release {name!r}")
        self._commit(name)

    def _commits(self) -> list[tuple[int, str]]:
        markers = (
            file.partition(".") for file in list_child_names(self._spark, self._log)
        )
        return [
            (int(commit_id), name)
            for commit_id, _, name in markers
            if commit_id.isdigit()
        ]

    def _commit(self, name: str) -> None:
        next_id = max((commit_id for commit_id, _ in self._commits()), default=0) + 1
        write_bytes(self._spark, f"{self._log}/{next_id:010}.{name}", b"")
