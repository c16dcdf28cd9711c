"""Version outputs so that writes never destroy existing data.

Each write goes to a new numbered subdirectory and is committed by a marker file. Readers use the latest committed
version, so a crash leaves the last good output intact, and a job can read the output it is replacing.
Outputs consumed by external tools are swapped in at a fixed path instead, with previous versions archived alongside.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from triplemill.sources import filesystem
from triplemill.sources.scratch import ManagedFolder

PUBLISHED_MARKER = "_PUBLISHED"
_RETIRED_MARKER = "_RETIRED"
_ARCHIVE_DIR = "_superseded"
_STAGING_INFIX = ".incoming-"
_VERSION_DIGITS = 6
VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS


class MissingInputError(FileNotFoundError):
    """Raised when an input is missing or incomplete. The message explains how to produce it."""


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for the next version of ``path``, and publish it if the block succeeds."""
    version_dir = _next_version_path(spark, path)
    yield version_dir
    filesystem.touch(spark, filesystem.join(version_dir, PUBLISHED_MARKER))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory, and rename it to ``path`` if the block succeeds.

    Readers of the path, recursive or not, then see only the new files. The previous contents are archived (see
    :func:`list_archived_releases`). The swap is not atomic: the path is briefly missing between two renames. If the
    block fails, the staging directory is deleted; only a killed process leaves it behind (see :func:`list_stale_paths`).
    """
    staging_dir = ManagedFolder(spark, new_staging_path(path))
    try:
        yield staging_dir.path
    except Exception:
        staging_dir.remove()
        raise
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, _next_version_path(spark, _archive_path(path)))
    filesystem.rename(spark, staging_dir.path, path)


def new_staging_path(path: str) -> str:
    """Return a unique sibling path for staging the replacement of ``path``."""
    return f"{filesystem.join(path)}{_STAGING_INFIX}{uuid.uuid4().hex}"


def list_stale_paths(spark: SparkSession, path: str) -> list[str]:
    """List an output's superseded, retired and incomplete directories. Readers of ``path`` need none of them."""
    staging_dirs = filesystem.glob(
        spark, f"{filesystem.join(path)}{_STAGING_INFIX}{'[0-9a-f]' * 32}"
    )
    stale_versions = set(_list_versions(spark, path)) - {current_version(spark, path)}
    return sorted(
        [*list_archived_releases(spark, path), *staging_dirs, *stale_versions]
    )


def list_archived_releases(spark: SparkSession, path: str) -> list[str]:
    """List the releases of ``path`` archived by :func:`replacing`, oldest first. The data owner may expire them."""
    return _list_versions(spark, _archive_path(path))


def retire_versions(spark: SparkSession, path: str) -> None:
    """Mark all versions as retired, so readers see none until the next is published, even if some are deleted."""
    for version in _list_versions(spark, path):
        if not filesystem.exists(
            spark, marker := filesystem.join(version, _RETIRED_MARKER)
        ):
            filesystem.touch(spark, marker)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest published version, or ``None`` if there is none or it is retired."""
    for version_dir in reversed(_list_versions(spark, path)):
        if filesystem.exists(spark, filesystem.join(version_dir, PUBLISHED_MARKER)):
            return (
                None
                if filesystem.exists(
                    spark, filesystem.join(version_dir, _RETIRED_MARKER)
                )
                else version_dir
            )
    return None


def resolve_read_path(spark: SparkSession, path: str, error_hint: str) -> str:
    """Return the current version of ``path``, or ``path`` itself if it is unversioned."""
    if current := current_version(spark, path):
        return current
    if _list_versions(spark, path):
        raise MissingInputError(f"{path} is used up or incomplete: {error_hint}")
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{path} is missing: {error_hint}")
    return str(path)


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the versions that are retired or older than a published version. The data owner may expire them."""
    markers = filesystem.glob(
        spark, filesystem.join(path, VERSION_PATTERN, PUBLISHED_MARKER)
    )
    current = current_version(spark, path)
    latest_marker = max(markers, default="")
    return [
        version
        for version in _list_versions(spark, path)
        if version < latest_marker and version != current
    ]


def _next_version_path(spark: SparkSession, path: str) -> str:
    versions = _list_versions(spark, path)
    next_version = int(versions[-1][-_VERSION_DIGITS:]) + 1 if versions else 1
    return filesystem.join(path, f"v{next_version:0{_VERSION_DIGITS}d}")


def _archive_path(path: str) -> str:
    parent, separator, name = filesystem.join(path).rpartition("/")
    return f"{parent}{separator}{_ARCHIVE_DIR}/{name}"


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return filesystem.glob(spark, filesystem.join(path, VERSION_PATTERN))
