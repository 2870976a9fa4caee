"""Versioned outputs with atomic commits.

Every write goes to a new numbered subdirectory, which gets a commit marker once it is complete.
Readers ignore subdirectories without the marker. Nothing is renamed or overwritten, so commits are
also atomic on object stores, and an interrupted job leaves the previous output readable. Concurrent
writers are not supported. A writer deletes only its own versions; obsolete versions from earlier runs
are listed by :meth:`VersionedFolder.superseded` for external retention cleanup.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from textduet.sources import filesystem

_COMMIT_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d{10})-(full|delta)-[0-9a-f]+")


def read_paths(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories as one DataFrame, or return an empty DataFrame if there are no paths."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .filter("false")
    )


class Version(NamedTuple):
    """A committed write. A delta adds to earlier versions; a full snapshot replaces them."""

    number: int
    is_delta: bool
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions. With ``may_replay``, the latest version may be written again."""

    spark: SparkSession
    root: str
    may_replay: bool = False
    _written: list[Version] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def _newest_first(self) -> Iterator[Version]:
        last_number = None
        for name in sorted(filesystem.list_dir(self.spark, self.root), reverse=True):
            match = _VERSION_PATTERN.fullmatch(name)
            path = f"{self.root}/{name}"
            if (
                match
                and match[1] != last_number
                and filesystem.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
            ):
                last_number = match[1]
                yield Version(int(match[1]), match[2] == "delta", path)

    def live_paths(self, before: int | None = None) -> list[str]:
        """List the paths of the latest full snapshot and later deltas, optionally below version ``before``."""
        paths = []
        for version in self._newest_first():
            if before is None or version.number < before:
                paths.append(version.path)
                if not version.is_delta:
                    break
        return paths[::-1]

    def superseded(self) -> list[str]:
        """List the version directories, committed or not, that are no longer needed for reads or batch replay."""
        retained_paths = self._needed()
        names = sorted(
            filter(
                _VERSION_PATTERN.fullmatch, filesystem.list_dir(self.spark, self.root)
            )
        )
        return [
            path
            for name in names
            if retained_paths
            and (path := f"{self.root}/{name}") < retained_paths[-1]
            and path not in retained_paths
        ]

    def remove_own_superseded(self) -> None:
        """Delete the superseded versions written by this instance."""
        retained_paths = self._needed()
        for version in [
            version for version in self._written if version.path not in retained_paths
        ]:
            filesystem.remove(self.spark, version.path)
            self._written.remove(version)

    def _needed(self) -> list[str]:
        """List the paths to retain: live versions and, with ``may_replay``, those needed to replay the last batch."""
        latest = next(self._newest_first(), None)
        replay_base_paths = (
            self.live_paths(before=latest.number) if latest and self.may_replay else []
        )
        return sorted({*replay_base_paths, *self.live_paths()})

    def has_version(self) -> bool:
        """Return whether any version has been committed."""
        return next(self._newest_first(), None) is not None

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self._newest_first():
            return version.path
        raise FileNotFoundError(f"No complete output in {self.root}")

    def read(self, schema: StructType | str, subdir: str = "") -> DataFrame:
        """Read the Parquet data of all live versions, optionally from ``subdir`` within each version."""
        return read_paths(
            self.spark, schema, [f"{path}/{subdir}" for path in self.live_paths()]
        )

    @contextmanager
    def new_version(
        self, version_number: int | None = None, is_delta: bool = False
    ) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an exception.

        A stream passes its batch ID as ``version_number``. Readers see only one write per version
        number, so replaying a batch is idempotent.
        """
        if version_number is None:
            latest = next(self._newest_first(), None)
            version_number = latest.number + 1 if latest else 0
        path = f"{self.root}/v{version_number:010d}-{'delta' if is_delta else 'full'}-{uuid.uuid4().hex[:12]}"
        yield path
        filesystem.create_text(self.spark, f"{path}/{_COMMIT_MARKER}")
        self._written.append(Version(version_number, is_delta, path))
