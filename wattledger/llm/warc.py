"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Records are range-partitioned by URL into shards, and one task writes each shard as a sequence of
files. A file gets its final name only when complete, and an archive is committed by its manifest.
Readers follow the manifest, so they never see partial output from a lost executor or an aborted job.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm import warc_records as records
from wattledger.llm.ranges import repartition_by_range_id, assign_range_id
from wattledger.llm.storage import absolute_path, new_file, open_file
from wattledger.llm.workers import map_rows, encode_utf8
from wattledger.session import shuffle_partitions
from wattledger.sources import versions
from wattledger.sources.checkpoints import checkpoint_and_aggregate
from wattledger.sources.folders import writer_with_success_marker

MANIFEST_SCHEMA = "file string, records long, file_bytes long, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Sharding, file size and record settings for an archive."""

    # Uncompressed payload bytes per shard. Each shard is written by one task.
    shard_bytes: int = 32 << 20
    # Maximum compressed file size, unless a single record is larger.
    file_bytes: int = 16 << 20
    # Smaller payloads are cheaper to store again than to reference with a revisit record.
    min_revisit_bytes: int = 100
    compression_level: int = 4
    # Pages have no capture timestamp, and using the current time would make the output nondeterministic.
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per page to a new version of the archive at ``path``, and return its manifest.

    Among pages with identical payloads, the smallest ``page_id`` gets a response record and the rest
    get revisit records that refer to it. Null html becomes an empty payload and a null URL becomes
    ``about:blank``. A page with a null id is always a response. Duplicate rows each get a record with
    a unique id, empty input produces an empty manifest, and other columns are ignored.
    """
    spark = pages.sparkSession
    folder = versions.get_next_version_dir(spark, absolute_path(path))
    payloads = pages.select("url", "page_id", encode_utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    page_metadata, (page_count, total_bytes) = checkpoint_and_aggregate(
        payloads.withColumn("size", F.octet_length("payload")).drop("payload"),
        F.struct(F.count("*"), F.sum("size")),
    )
    num_shards = math.ceil((total_bytes or 0) / layout.shard_bytes)
    shard_id = assign_range_id(
        page_metadata, F.struct("url", "page_id"), page_count, num_shards
    )

    # Union in the revisit markers and sort each just before its page, so payloads are shuffled only once.
    page_keys = ["shard", "url", "page_id", "digest"]
    page_window = Window.partitionBy(*page_keys).orderBy(F.isnotnull("payload"))
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_revisits = payloads.unionByName(
        _find_revisits(page_metadata, layout), allowMissingColumns=True
    )
    sorted_pages = (
        repartition_by_range_id(
            with_revisits.withColumn("shard", shard_id), "shard", num_shards
        )
        .select(
            *page_keys,
            "payload",
            F.first("original").over(running_window),
            F.count("payload").over(running_window),
        )
        .toDF(*page_keys, "payload", "original", "repeat")
        .filter(F.isnotnull("payload"))
        .sortWithinPartitions(*page_keys)
    )
    manifest = map_rows(
        sorted_pages, partial(_write_shards, folder, layout), MANIFEST_SCHEMA
    )
    writer_with_success_marker(manifest).parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records of the latest complete archive at ``path``, verifying every digest.

    A revisit has a null ``payload``, but reports the payload size and digest of the page it ``refers_to``.
    """
    if not (
        folder := versions.get_latest_version(spark, absolute_path(path), "manifest")
    ):
        raise FileNotFoundError(f"No archive has been finished at {path}.")
    files = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("file", "file_bytes")
    )
    return map_rows(
        files.repartition(shuffle_partitions(spark)),
        partial(_read_files, folder),
        RECORD_SCHEMA,
    )


def _find_revisits(page_metadata: DataFrame, layout: ArchiveConfig) -> DataFrame:
    eligible = page_metadata.filter(
        (F.col("size") >= layout.min_revisit_bytes) & F.isnotnull("page_id")
    )
    # Checkpoint so that Spark can split skewed join partitions when one payload is very common.
    originals, original_count = checkpoint_and_aggregate(
        eligible.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1"),
        F.count("*"),
    )
    duplicates = eligible.join(
        originals if original_count else originals.limit(0), "digest"
    )
    return duplicates.filter("page_id > original.page_id").select(
        "url", "page_id", "digest", "original"
    )


def _write_shards(
    folder: str, layout: ArchiveConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for shard_id, shard_rows in groupby(rows, itemgetter(0)):
        pending_records = (
            (row[1], _build_page_record(layout, *row[1:])) for row in shard_rows
        )
        url, record = next(pending_records)
        for file_index in count():
            filename = f"pages-{shard_id:05d}-{file_index:05d}.warc.gz"
            warcinfo = _build_warcinfo_record(layout, filename)
            checksum = sha256(warcinfo)
            size = len(warcinfo)
            record_count = 0
            first_url = url
            with new_file(f"{folder}/{filename}") as stream:
                stream.write(warcinfo)
                while record and (
                    not record_count or size + len(record) <= layout.file_bytes
                ):
                    stream.write(record)
                    checksum.update(record)
                    size, record_count, last_url = (
                        size + len(record),
                        record_count + 1,
                        url,
                    )
                    url, record = next(pending_records, (None, None))
            yield filename, record_count, size, checksum.hexdigest(), first_url, last_url
            if not record:
                break


def _build_warcinfo_record(layout: ArchiveConfig, filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(filename, layout.date),
        "WARC-Date": layout.date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: wattledger\r\nformat: WARC File Format 1.1\r\n"
    return records.build_compressed_record(headers, block, layout.compression_level)


def _build_page_record(
    layout: ArchiveConfig,
    url: str,
    page_id: int,
    digest: bytes,
    payload: bytes,
    original: dict | None,
    occurrence: int,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(page_id, url, digest.hex(), occurrence),
        "WARC-Date": layout.date,
        "WARC-Target-URI": records.encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    block = records.build_http_header(len(payload))
    if original:
        headers |= {
            "WARC-Profile": records.REVISIT_PROFILE,
            "WARC-Refers-To": records.record_id(
                original["page_id"], original["url"], digest.hex(), 1
            ),
            "WARC-Refers-To-Target-URI": records.encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": layout.date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    return records.build_compressed_record(headers, block, layout.compression_level)


def _read_files(folder: str, files: Iterator[tuple]) -> Iterator[tuple]:
    for filename, file_bytes in files:
        with open_file(f"{folder}/{filename}") as source:
            if source.size() != file_bytes:
                raise ValueError(
                    f"{filename} does not have the size that the manifest gives."
                )
            stream = io.BufferedReader(
                pa.CompressedInputStream(source, "gzip"), 1 << 20
            )
            for headers, block in records.read_records(stream):
                if headers["WARC-Type"] != "warcinfo":
                    yield *_parse_page_record(headers, block), filename


def _parse_page_record(headers: dict[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(records.BLANK_LINE)
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"]
    if record_type == "response" and records.compute_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        record_type,
        headers["WARC-Record-ID"],
        refers_to,
        int(http_header.rpartition(b"Content-Length: ")[2]),
        digest.removeprefix("sha256:"),
        payload if record_type == "response" else None,
    )
