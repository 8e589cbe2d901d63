"""Best-fit packing (Ding et al., 2024): build training sequences without splitting documents that fit."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.storage import materialize
from wattledger.llm.tokenization import JsonTokenizer
from wattledger.llm.workers import (
    map_rows,
    broadcast_model,
    chunk_text_rows,
    encode_utf8,
)

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split those longer than ``capacity`` into chunks.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, its ``length``,
    and its token ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be
    shorter than ``capacity``. Null or empty text yields one chunk containing only ``end_id``. All rows are
    processed, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer = broadcast_model(docs.sparkSession, JsonTokenizer(tokenizer_file))

    def generate_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, texts in chunk_text_rows(rows):
            token_ids, lengths = tokenizer.value.encode(texts, end_id)
            for doc_id, doc_tokens in zip(
                doc_ids, np.split(token_ids.astype("<u4", copy=False), lengths.cumsum())
            ):
                ends = range(
                    (len(doc_tokens) - 1) % capacity + 1, len(doc_tokens) + 1, capacity
                )
                for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    yield doc_id, chunk_index, start, end - start, doc_tokens[
                        start:end
                    ].tobytes()

    return map_rows(
        docs.select("doc_id", encode_utf8("text").alias("text")),
        generate_chunks,
        CHUNK_SCHEMA,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, *, shard_pieces: int = 1 << 18
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit-decreasing bin packing.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Chunks are hash-partitioned
    into shards of about ``shard_pieces`` rows, which are packed in parallel using only their lengths.
    Shards have the same length distribution, so sharding adds almost no extra sequences. Ties on length
    are broken by ``doc_id`` and ``piece``, and duplicate rows are packed separately.
    """
    indexed = chunks.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
    )
    indexed = materialize(indexed, "pieces")
    num_shards = max(math.ceil(indexed.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        placements = np.array(
            list(best_fit(shard["length"].to_numpy().tolist(), capacity))
        )
        sequence_ids = placements[:, 0] * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids,
                "offset": placements[:, 1],
            }
        )

    assignments = (
        indexed.select("row", "given.doc_id", "given.piece", "given.length")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    output_row = (
        F.col("given")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "row")
        .select(output_row.alias("given"))
        .select("given.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each item, choosing the fullest bin that fits it or opening a new one."""
    tree = _CapacitySegmentTree(capacity)
    num_bins = 0
    for length in lengths:
        if not 1 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot go into a sequence of {capacity}."
            )
        if free_space := tree.tightest(length):
            bin_id = tree.take(free_space)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        yield bin_id, capacity - free_space
        if free_space > length:
            tree.put(free_space - length, bin_id)


class _CapacitySegmentTree:
    """Segment tree of bins indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int:
        """Return the smallest free space among bins that can fit ``length``, or 0 if none can."""
        if self.most[1] < length:
            return 0
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        return node - self.leaves

    def take(self, free_space: int) -> int:
        if len(self.bins[free_space]) == 1:
            self._set(free_space, 0)
        return self.bins[free_space].pop()

    def put(self, free_space: int, bin_id: int) -> None:
        if not self.bins[free_space]:
            self._set(free_space, free_space)
        self.bins[free_space].append(bin_id)

    def _set(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.most[node] != value:
            self.most[node] = value
            node, value = node // 2, max(value, self.most[node ^ 1])
