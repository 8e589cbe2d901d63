"""Versioned directories for replacing output atomically without overwriting existing data.

Each version is a regular Spark write to a new directory under the table path, and becomes visible
once Spark writes its success marker. An interrupted job therefore leaves the previous version
readable, without relying on atomic renames. Names start at ``v00000001`` and may end in a label.
"""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from wattledger.sources.folders import COMPLETE_MARKER, glob_paths

VERSION_GLOB = "v" + "[0-9]" * 8 + "*"


def number_of(name: str) -> int:
    return int(name.removeprefix("v").partition("-")[0])


def label_of(name: str) -> str:
    return unquote(name.partition("-")[2])


def list_complete_versions(
    spark: SparkSession, path: str, marker_subdir: str = ""
) -> list[str]:
    """Return the names of the complete versions under ``path``, oldest first.

    For versions with multiple tables, ``marker_subdir`` names the table written last, whose success
    marker indicates that the whole version is complete.
    """
    marker = f"{marker_subdir}/{COMPLETE_MARKER}".lstrip("/")
    return [
        match.partition("/")[0]
        for match in glob_paths(spark, path, f"{VERSION_GLOB}/{marker}")
    ]


def get_latest_version(
    spark: SparkSession, path: str, marker_subdir: str = ""
) -> str | None:
    """Return the latest complete version directory under ``path``, or ``None`` if there is none."""
    names = list_complete_versions(spark, path, marker_subdir)
    return f"{path}/{names[-1]}" if names else None


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest complete version directory, or ``path`` itself if it is unversioned."""
    if not glob_paths(spark, path, VERSION_GLOB):
        return path
    if not (version_dir := get_latest_version(spark, path)):
        raise FileNotFoundError(f"No write to {path} has been finished.")
    return version_dir


def get_next_version_dir(
    spark: SparkSession, path: str, label: str | None = None
) -> str:
    """Return the next version directory under ``path``. Incomplete versions are left untouched."""
    next_version = (
        max(map(number_of, glob_paths(spark, path, VERSION_GLOB)), default=0) + 1
    )
    return f"{path}/v{next_version:08d}" + (
        f"-{quote(label, safe='')}" if label else ""
    )
