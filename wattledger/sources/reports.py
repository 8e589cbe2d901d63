"""Readers and writers for reports: outputs that are fully replaced on each run."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.session import run_concurrently
from wattledger.sources import versions
from wattledger.sources.folders import COMPRESSION, writer_with_success_marker

# Options for each file format, chosen so that all strings round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {"compression": COMPRESSION},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


def save(report: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write ``report`` to ``folder``, which must not exist yet."""
    writer_with_success_marker(report).save(
        folder, file_format, **FORMAT_OPTIONS[file_format]
    )


def load(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a report written by :func:`save`."""
    # Use a null sentinel that never occurs, so an empty CSV field is null unless it is quoted.
    reader = spark.read.option("nullValue", "\0").options(**FORMAT_OPTIONS[file_format])
    return reader.load(folder, file_format, schema)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as the latest version under ``path`` and return a DataFrame that reads it back."""
    folder = versions.get_next_version_dir(report.sparkSession, path)
    save(report, folder)
    return load(report.sparkSession, folder, report.schema)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a report."""
    return spark.read.parquet(versions.resolve_read_path(spark, path))


def write_reports(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build each report and write it with :func:`write_report` to a subfolder named after it."""

    def write(name: str) -> DataFrame:
        return write_report(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, *[partial(write, name) for name in builders]),
        )
    )
