"""Helpers for materializing intermediate DataFrames to shared storage and writing files directly from tasks."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from wattledger.sources.folders import create_scratch_folder

FILES_PER_CORE = 2


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder as Parquet and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss, but it also allows column pruning.
    """
    path = f"{create_scratch_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(df: DataFrame, name: str) -> DataFrame:
    """Coalesce and :func:`materialize` a DataFrame that is far smaller than the corpus.

    Shuffles are sized for the full corpus, so writing one file per partition would create many small files.
    """
    num_files = FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.coalesce(num_files), name)


def absolute_path(path: str) -> str:
    """Make a local ``path`` absolute so it does not depend on the working directory. URIs are left unchanged."""
    return path if re.match(r"\w+:/", path) else os.path.abspath(path)


def open_file(path: str) -> NativeFile:
    """Open a file for random access."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file unique to this task attempt, and rename it to ``path`` on success.

    All attempts of a task write the same bytes, so it does not matter which one renames last.
    """
    file_system, location = _resolve_filesystem(path)
    folder, name = posixpath.split(location)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    local_path = re.sub(r"^file:(//)?", "", path)
    if local_path.startswith("/"):
        return LocalFileSystem(), local_path
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
