"""Atomic publishing of output as numbered versions, so readers never see a partial write.

Each write goes to its own directory and is committed by a marker file. A failed job leaves an
uncommitted directory, which is ignored. Nothing is ever overwritten or deleted, so a job can read
the version it is replacing. Concurrent writers to the same location are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from forecourt.sources import files

COMMIT_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    """A committed write that either ``replaces`` all earlier versions or appends to them.

    If ``key`` is set, the version is an upsert delta: its rows override earlier rows by key.
    """

    number: int
    replaces: bool
    label: str
    path: str
    key: tuple[str, ...]


class VersionedFolder:
    """A directory of versions named ``<number>.<full, added or by-key>.<attempt>[.<label>]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first. Cached until a new version appears."""
        next_prefix = f"{self._known[-1].number + 1:09d}." if self._known else ""
        if markers := files.glob(
            self.spark, f"{self.path}/{next_prefix}*/{COMMIT_MARKER}"
        ):
            markers = (
                files.glob(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
                if next_prefix
                else markers
            )
            self._known = [
                _parse_version_path(f"{self.path}/{marker.split('/')[-2]}")
                for marker in markers
            ]
        return self._known

    def current(self) -> list[Version]:
        """Return the active versions: the latest full version and all later ones."""
        return versions_since_last_full(self.versions())

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer use, for a retention job to remove."""
        current = self.current()
        return [
            version for version in self.versions() if version.number < current[0].number
        ]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def publish(
        self,
        write_fn: Callable[[str], None],
        replaces: bool,
        label: str = "",
        key: Sequence[str] = (),
    ) -> Version:
        """Call ``write_fn`` with a new version directory, then commit that version.

        ``label`` is an idempotency key: if already published, the existing version is returned.
        """
        versions = self.versions()
        for version in versions:
            if label and version.label == label:
                return version
        number = versions[-1].number + 1 if versions else 1
        write_mode = "full" if replaces else "-".join(["by", *key]) if key else "added"
        name_parts = [f"{number:09d}", write_mode, uuid.uuid4().hex[:8], label]
        path = f"{self.path}/{'.'.join(filter(None, name_parts))}"
        write_fn(path)
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        self._known = [*versions, _parse_version_path(path)]
        return self._known[-1]


def versions_since_last_full(versions: Sequence[Version]) -> list[Version]:
    """Return ``versions`` from the last full version onward, or all of them if none is full."""
    start = max(
        (i for i, version in enumerate(versions) if version.replaces), default=0
    )
    return list(versions[start:])


def _parse_version_path(path: str) -> Version:
    number, write_mode, _, *label_parts = path.rpartition("/")[2].split(".")
    return Version(
        int(number),
        write_mode == "full",
        ".".join(label_parts),
        path,
        tuple(write_mode.split("-")[1:]),
    )
