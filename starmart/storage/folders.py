"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import threading
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Some file systems overwrite the target on rename, so serialize renames within this process.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same location first; this job's changes were not published."""


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute URI."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it does not exist, and return its absolute URI."""
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, path = hadoop_path(spark, target)
    with _PUBLISH_LOCK:
        if file_system.exists(path) or not file_system.rename(
            hadoop_path(spark, source)[1], path
        ):
            raise ConcurrentWriteError(f"Another job has published {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def unique_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:12]}"


def read_latest_manifest(spark: SparkSession, location: str) -> tuple[int, dict]:
    """Return the version and content of the latest manifest, or ``(0, {})`` if there is none."""
    # Versions are contiguous, so an exponential search finds the latest in O(log n) probes.
    version, step = 0, 1
    while exists(spark, _manifest_path(location, version + step)):
        version, step = version + step, 2 * step
    while step := step // 2:
        version += step * exists(spark, _manifest_path(location, version + step))
    if not version:
        if glob_paths(spark, f"{location}/_releases/*.json"):
            raise FileNotFoundError(
                f"The first release files of {location} have been removed"
            )
        return 0, {}
    file_system, path = hadoop_path(spark, _manifest_path(location, version))
    stream = file_system.open(path)
    try:
        return version, json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_manifest(
    spark: SparkSession, location: str, version: int, manifest: dict
) -> None:
    """Write a manifest atomically by writing a temporary file and renaming it."""
    pending_path = f"{location}/_releases/{unique_name()}.pending"
    file_system, path = hadoop_path(spark, pending_path)
    stream = file_system.create(path, False)
    try:
        stream.write(json.dumps(manifest, indent=1).encode())
    finally:
        stream.close()
    move_path(spark, pending_path, _manifest_path(location, version))


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/_releases/{version:010d}.json"
