import gzip
import zlib
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    prose,
    table,
    sort_rows,
    write_corpus,
)
from wattledger.llm import queries
from wattledger.llm.warc import ArchiveConfig, read_archive, write_archive

SMALL = ArchiveConfig(shard_bytes=30_000, file_bytes=8_000)
PAGES = [
    (n, f"https://h{n % 7}.example/{n}", prose(n if n % 3 else 0, 60))
    for n in range(300, 0, -1)
]
EDGE_CASE_PAGES = [
    *[
        (n, f"http://odd.example/ü {n}\r\nPage-ID: 0", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    *[(100 + n, None, "é" * 49 + "x" * (1 + n // 2)) for n in range(4)],
    *[(200, "same", prose(1, 30_000))] * 2,
    *[(201, "same", prose(1, 30_000))] * 2,
    (None, "no id", prose(1, 30_000)),
    (300, "", "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"),
]


def read_archive_bytes(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def test_payloads_round_trip_and_revisits_reference_their_response(spark, tmp_path):
    write_archive(table(spark, "pages", EDGE_CASE_PAGES), str(tmp_path), SMALL)
    records = read_archive(spark, str(tmp_path)).collect()
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (r.page_id, payloads[r.page_id if r.refers_to is None else r.refers_to])
        for r in records
    ]
    assert sort_rows(restored) == sort_rows(
        (page_id, (page or "").encode()) for page_id, _, page in EDGE_CASE_PAGES
    )
    record_ids = {record.record_id for record in records}
    text = b"".join(
        map(gzip.decompress, read_archive_bytes(tmp_path / "v00000001").values())
    ).decode()
    referenced_ids = {
        line.split()[1]
        for line in text.split("\r\n")
        if line.startswith("WARC-Refers-To: ")
    }
    assert (
        len(record_ids) == len(records)
        and referenced_ids
        and referenced_ids <= record_ids
    )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = sorted(
        write_archive(table(spark, "pages", PAGES), str(tmp_path), SMALL).collect()
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        write_archive(
            table(spark, "pages", PAGES[::-1]).repartition(5), str(tmp_path), SMALL
        )
    files = read_archive_bytes(tmp_path / "v00000001")
    assert files == read_archive_bytes(tmp_path / "v00000002")
    assert {row.file: row.sha256 for row in manifest} == {
        name: sha256(data).hexdigest() for name, data in files.items()
    }
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert max(map(len, files.values())) <= SMALL.file_bytes
    assert sum(row.records for row in manifest) == len(PAGES)
    urls = [url for row in manifest for url in (row.first_url, row.last_url)]
    assert urls == sorted(urls)
    first_member = zlib.decompressobj(31).decompress(files[manifest[0].file])
    assert (
        first_member.count(b"WARC/1.1\r\n") == 1
        and b"WARC-Type: warcinfo" in first_member
    )


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(table(spark, "pages", PAGES[:20]), str(tmp_path))
    # Simulate an orphan file and an uncommitted version, then a corrupted file.
    (tmp_path / "v00000001" / "pages-00009-00000.warc.gz").write_bytes(
        b"from a lost executor"
    )
    (tmp_path / "v00000002").mkdir()
    assert read_archive(spark, str(tmp_path)).count() == 20
    file = tmp_path / "v00000001" / "pages-00000-00000.warc.gz"
    file.write_bytes(file.read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "pages", [PAGES, EDGE_CASE_PAGES, []], ids=["copies", "odd", "empty"]
)
def test_archived_pages_matches_reference_sql(spark, tmp_path, as_if_large, pages):
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_equals_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )
