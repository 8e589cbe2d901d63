"""Store a corpus's token ids in ``doc_id`` order, as independently decodable entropy-coded blocks.

Each version of a store contains:

``frequencies.bin``
    The frequency table shared by all blocks, as little-endian 32-bit integers.
``tokens-<shard>.rans``
    Blocks of whole documents. Each has a header (``HEADER_FORMAT``), the document ids and token counts
    as 64-bit integers, and the encoded tokens.
``checkpoints``
    A Parquet index with one row per block: its location, document id range and global token offset.
    It is written last, and a version is visible to readers only once this index is complete.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.ranges import repartition_by_range_id, assign_range_id
from wattledger.llm.rans import FrequencyTable
from wattledger.llm.storage import absolute_path, materialize, new_file, open_file
from wattledger.llm.tokenization import JsonTokenizer
from wattledger.llm.workers import (
    map_rows,
    broadcast_model,
    chunk_text_rows,
    encode_utf8,
)
from wattledger.session import shuffle_partitions
from wattledger.sources import versions
from wattledger.sources.folders import writer_with_success_marker, create_scratch_folder

MAGIC = b"rANS"

# Magic bytes, frequency table CRC-32, decoded block CRC-32, document count, and null doc_id count.
HEADER_FORMAT = "<4sIIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

SHARD_SCHEMA = "shard int, n_tokens long, counts array<long>"
CHECKPOINT_SCHEMA = "file string, offset long, size long, start long, n_tokens long, first_doc_id long, last_doc_id long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_docs: int = 8192,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Write a new version of the store at ``path``, and return its checkpoints.

    Each file holds about ``shard_docs`` documents, and each block covers about ``block_bytes`` of text.
    Texts are tokenized once: their ids are staged in shared storage until all frequencies are counted.

    Each document ends with ``end_id``, the only token for a null or empty text. Rows with a null id
    sort first, and rows with duplicate ids are all stored, ordered by text checksum. Empty input
    produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = versions.get_next_version_dir(spark, absolute_path(path))
    staging_dir = create_scratch_folder(spark, "uncoded-tokens")
    tokenizer = JsonTokenizer(tokenizer_file)
    symbols = max(tokenizer.vocabulary_size, end_id + 1)

    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    doc_count = texts.count()
    num_shards = math.ceil(doc_count / shard_docs)
    shard_id = assign_range_id(texts, F.struct("doc_id"), doc_count, num_shards)
    sharded_texts = repartition_by_range_id(
        texts.select(shard_id.alias("shard"), "*"), "shard", num_shards
    )
    sharded_texts = sharded_texts.sortWithinPartitions(
        "shard", "doc_id", F.crc32("text")
    )
    tokenize = partial(
        _tokenize_shards,
        staging_dir,
        broadcast_model(spark, tokenizer),
        end_id,
        symbols,
        block_bytes,
    )
    shard_stats = materialize(
        map_rows(sharded_texts, tokenize, SHARD_SCHEMA), "token-shards"
    )

    counts = np.zeros(symbols, np.int64)
    for symbol, total in (
        shard_stats.select(F.posexplode("counts")).groupBy("pos").sum("col").collect()
    ):
        counts[symbol] = total
    table = FrequencyTable.from_counts(counts)
    with new_file(f"{folder}/frequencies.bin") as stream:
        stream.write(table.to_bytes())

    # The unpartitioned window is safe: there is one row per shard, at most ranges.MAX_RANGES in total.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_offsets = shard_stats.select(
        "shard", token_offset.alias("start")
    ).repartition(shuffle_partitions(spark))
    checkpoints = map_rows(
        shard_offsets,
        partial(_encode_shards, staging_dir, folder, table),
        CHECKPOINT_SCHEMA,
    )
    writer_with_success_marker(checkpoints).parquet(f"{folder}/checkpoints")
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{folder}/checkpoints")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version at ``path``, decoding and verifying its blocks in parallel.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    if not (
        folder := versions.get_latest_version(spark, absolute_path(path), "checkpoints")
    ):
        raise FileNotFoundError(f"No token store has been finished at {path}.")
    with open_file(f"{folder}/frequencies.bin") as source:
        table = FrequencyTable.from_bytes(source.read())
    checkpoints = spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{folder}/checkpoints")
    blocks = checkpoints.select("file", "offset", "size", "start").repartition(
        shuffle_partitions(spark)
    )
    return map_rows(blocks, partial(_decode_blocks, folder, table), DOCUMENT_SCHEMA)


def _tokenize_shards(
    waiting: str,
    tokenizer: Broadcast,
    end_id: int,
    symbols: int,
    block_bytes: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    id_type = np.min_scalar_type(symbols)
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.from_numpy_dtype(id_type))}
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for shard_id, shard_rows in groupby(rows, itemgetter(0)):
        counts = np.zeros(symbols, np.int64)
        with (
            new_file(f"{waiting}/{shard_id}") as stream,
            pa.ipc.new_stream(stream, schema, options=options) as writer,
        ):
            for _, doc_ids, texts in chunk_text_rows(shard_rows, block_bytes):
                ids, lengths = tokenizer.value.encode(texts, end_id)
                counts += np.bincount(ids, minlength=symbols)
                ids_per_doc = pa.ListArray.from_arrays(
                    np.append(0, lengths.cumsum()), ids.astype(id_type)
                )
                writer.write_batch(
                    pa.record_batch([list(doc_ids), ids_per_doc], schema=schema)
                )
        yield shard_id, counts.sum(), counts


def _encode_shards(
    waiting: str, folder: str, table: FrequencyTable, shards: Iterator[tuple]
) -> Iterator[tuple]:
    for shard_id, token_offset in shards:
        filename = f"tokens-{shard_id:05d}.rans"
        offset = 0
        with (
            open_file(f"{waiting}/{shard_id}") as source,
            new_file(f"{folder}/{filename}") as stream,
        ):
            for doc_ids, ids in (batch.columns for batch in pa.ipc.open_stream(source)):
                size = stream.write(_encode_block(table, doc_ids, ids))
                yield filename, offset, size, token_offset, len(ids.values), doc_ids[
                    0
                ].as_py(), doc_ids[-1].as_py()
                offset, token_offset = offset + size, token_offset + len(ids.values)


def _encode_block(table: FrequencyTable, doc_ids: pa.Array, ids: pa.ListArray) -> bytes:
    tokens = ids.values.to_numpy()
    doc_index = (
        np.concatenate([doc_ids.fill_null(0), ids.value_lengths()])
        .astype("<i8")
        .tobytes()
    )
    checksum = zlib.crc32(
        tokens.astype("<u4"), zlib.crc32(doc_index, doc_ids.null_count)
    )
    header = struct.pack(
        HEADER_FORMAT, MAGIC, table.checksum, checksum, len(doc_ids), doc_ids.null_count
    )
    return header + doc_index + table.encode(tokens)


def _decode_blocks(
    folder: str, table: FrequencyTable, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    for filename, offset, size, token_offset in blocks:
        with open_file(f"{folder}/{filename}") as source:
            block = source.read_at(size, offset)
        magic, table_checksum, checksum, doc_count, null_id_count = struct.unpack_from(
            HEADER_FORMAT, block
        )
        if (magic, table_checksum) != (MAGIC, table.checksum):
            raise ValueError(
                f"The block at byte {offset} of {filename} does not belong to this store."
            )
        doc_index = np.frombuffer(block, "<i8", 2 * doc_count, HEADER_BYTES)
        doc_ids, lengths = doc_index.reshape(2, -1).tolist()
        tokens = table.decode(block[HEADER_BYTES + doc_index.nbytes :], sum(lengths))
        if zlib.crc32(tokens, zlib.crc32(doc_index, null_id_count)) != checksum:
            raise ValueError(f"The block at byte {offset} of {filename} is damaged.")
        pos = 0
        for doc_id, length in zip(
            [None] * null_id_count + doc_ids[null_id_count:], lengths
        ):
            yield doc_id, token_offset + pos, length, tokens[
                pos : pos + length
            ].tobytes()
            pos += length
