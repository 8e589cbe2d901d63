"""Folder utilities for any file system that Spark supports: local, HDFS or an object store."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMPLETE_MARKER = "_SUCCESS"

# Codec for large Parquet tables such as the readings; Spark's default produces much larger files.
COMPRESSION = "zstd"


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``, relative to ``folder``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob = _resolve_filesystem(spark, f"{escaped_folder}/{pattern}")
    paths = [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables it by default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, ready for checkpoints.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = _create_folder(spark, f"file:{tempfile.gettempdir()}", "wattledger")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), prefix)


def _create_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
