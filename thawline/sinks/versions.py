"""Versioned output folders with atomic publishing.

Each run writes to a new numbered folder (``v000001``, ``v000002``, ...) and marks it as published on completion.
Readers use the latest published version, so a rerun replaces the output, a failed run leaves the last good output in
place, and no job ever deletes a file. Concurrent writes to the same folder are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from thawline.sinks.locations import Location

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")


def _list_version_numbers(folder: Location) -> list[int]:
    return sorted(
        int(name[1:])
        for name in folder.names("v[0-9]*")
        if _VERSION_PATTERN.fullmatch(name)
    )


def list_versions(folder: Location) -> list[Location]:
    """List all versions, including unpublished ones, newest first."""
    return [
        folder / f"v{number:06d}" for number in reversed(_list_version_numbers(folder))
    ]


def create_version(folder: Location) -> Location:
    version = folder / f"v{max(_list_version_numbers(folder), default=0) + 1:06d}"
    version.make_folder()
    return version


def publish(version: Location) -> None:
    (version / _PUBLISHED_MARKER).touch()


def is_published(version: Location) -> bool:
    return (version / _PUBLISHED_MARKER).exists()


def iter_published_versions(folder: Location) -> Iterator[Location]:
    """Iterate over the published versions, newest first."""
    return filter(is_published, list_versions(folder))


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version, and publish it if the block exits without an error."""
    version = create_version(Location(spark, folder))
    yield version.path
    publish(version)


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or the folder itself if it is unversioned."""
    location = Location(spark, folder)
    if not list_versions(location):
        return folder
    latest = next(iter_published_versions(location), None)
    if latest is None:
        raise FileNotFoundError(f"no run has finished writing {folder}")
    return latest.path
