"""Atomic replacement of output directories using versioned commits.

Overwriting a directory in place deletes the old output before the new one exists. Instead, each
write goes to a new numbered subdirectory, which becomes visible only once its commit file exists.
A job that fails at any point leaves the previous output intact, even on object stores, which lack
atomic directory renames. Each location supports a single writer and any number of readers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from equisift.errors import InputError
from equisift.toolkit import files

_COMMIT_FILE = "_commit.json"
_VERSION_NAME_PATTERN = re.compile(r"v[0-9]{10}")


@dataclass(frozen=True)
class Version:
    """A numbered version directory and its commit metadata (`notes`)."""

    path: str
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        """The directory name. Names sort lexicographically in version order."""
        return self.path.rpartition("/")[2]

    @property
    def schema(self) -> StructType:
        """The table schema recorded in the commit metadata."""
        return StructType.fromJson(self.notes["schema"])


def list_version_paths(spark: SparkSession, location: str) -> list[str]:
    """List all version paths at a location, including uncommitted ones, oldest first."""
    names = filter(_VERSION_NAME_PATTERN.fullmatch, files.list_names(spark, location))
    return [f"{location}/{name}" for name in names]


def iter_committed_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield the committed versions at a location, newest first."""
    for path in reversed(list_version_paths(spark, location)):
        commit_path = f"{path}/{_COMMIT_FILE}"
        if files.exists(spark, commit_path):
            yield Version(path, json.loads(files.read_text(spark, commit_path)))


def get_current_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(iter_committed_versions(spark, location), None)


def require_current_version(spark: SparkSession, location: str) -> Version:
    """Return the latest committed version, raising `InputError` if there is none."""
    if version := get_current_version(spark, location):
        return version
    raise InputError(f"there is no table at {location}")


@contextmanager
def new_version(spark: SparkSession, location: str, **notes: Any) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an exception."""
    paths = list_version_paths(spark, location)
    version_number = int(paths[-1].rpartition("/v")[2]) + 1 if paths else 1
    version = Version(f"{location}/v{version_number:010d}", notes)
    yield version
    files.write_text(spark, f"{version.path}/{_COMMIT_FILE}", json.dumps(version.notes))
