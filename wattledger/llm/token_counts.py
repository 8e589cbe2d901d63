"""Count tokens per document using a pre-token vocabulary, without materializing each document's token ids."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frequencies import most_frequent
from wattledger.llm.storage import materialize
from wattledger.llm.tokenization import load_tokenizer
from wattledger.llm.workers import (
    map_batches,
    broadcast_model,
    chunk_text_rows,
    iter_batch_rows,
    encode_utf8,
)

# Longer pre-tokens are never broadcast.
FREQUENT_MAX_BYTES = 32

# Number of text chunks a task pre-aggregates before emitting partial counts.
CHUNKS_PER_AGGREGATION = 8

FREQUENCY_SCHEMA = "doc_id long, text_hash long, pre_token binary, frequency long, n_tokens long, n_bytes long, copies long"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, max_broadcast: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the tokenizer library's counts.

    Each document's pre-token frequencies are joined to :func:`build_pre_token_vocabulary` and summed. The
    join key is skewed, since a few pre-tokens make up most of any corpus, so at most ``max_broadcast``
    frequent ones are broadcast and resolved map-side, and only the remaining rare ones are shuffled.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts
    have a count of 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = materialize(
        build_pre_token_vocabulary(docs, tokenizer_file), "pre-tokens"
    )
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= FREQUENT_MAX_BYTES
    )
    lookup = (
        most_frequent(short_pre_tokens, "occurrences", max_broadcast)
        .select("pre_token", "pieces")
        .toArrow()
    )
    shared = broadcast_model(spark, (load_tokenizer(tokenizer_file), lookup))
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        encode_utf8("text").alias("text"),
    )
    token_count = F.col("n_tokens") + F.col("frequency") * F.zeroifnull("pieces")
    return (
        map_batches(texts, partial(_count_pre_tokens, shared), FREQUENCY_SCHEMA)
        .join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_bytes", F.expr("tokens DIV copies").alias("n_tokens"))
    )


def build_pre_token_vocabulary(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and token count (``pieces``)."""
    tokenizer = broadcast_model(docs.sparkSession, load_tokenizer(tokenizer_file))

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_token_chunks = (
            tokenizer.value.split(texts).values
            for (texts,) in chunk_text_rows(iter_batch_rows(batches))
        )
        for chunk_counts in batched(
            map(pc.value_counts, pre_token_chunks), CHUNKS_PER_AGGREGATION
        ):
            table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from sums.rename_columns(["pre_token", "occurrences"]).to_batches(
                1 << 16
            )

    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer.value.count(pre_tokens)

    return (
        map_batches(
            docs.select(encode_utf8("text").alias("text")),
            count_occurrences,
            "pre_token binary, occurrences long",
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", F.arrow_udf(count_subwords, "int")("pre_token"))
    )


def _count_pre_tokens(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, yield a token subtotal for its broadcast pre-tokens and one row per distinct rare pre-token."""
    tokenizer, lookup = shared.value
    for doc_ids, text_hashes, texts in chunk_text_rows(iter_batch_rows(batches)):
        keys = pa.record_batch(
            {"doc_id": pa.array(doc_ids, pa.int64()), "text_hash": text_hashes}
        )
        pre_tokens = tokenizer.split(texts)
        encoded = pre_tokens.values.dictionary_encode()
        known_counts = lookup["pieces"].take(
            pc.index_in(encoded.dictionary, lookup["pre_token"])
        )
        pairs = (
            pre_tokens.value_parent_indices().to_numpy().astype(np.int64) << 32
            | encoded.indices.to_numpy()
        )
        pairs, frequency = np.unique(pairs, return_counts=True)
        doc_idx = pairs >> 32
        dict_idx = pairs & 0xFFFFFFFF
        token_counts = known_counts.fill_null(-1).to_numpy()[dict_idx]
        is_rare = token_counts < 0
        subtotals = np.bincount(
            doc_idx, frequency * np.maximum(token_counts, 0), len(texts)
        )
        # With a frequency of 0 the join key cannot affect the total, so use the text hash to avoid skew.
        dummy_join_keys = keys["text_hash"].cast(pa.string()).cast(pa.binary())
        yield _build_record_batch(
            keys, dummy_join_keys, 0, subtotals, list(map(len, texts)), 1
        )
        yield _build_record_batch(
            keys.take(doc_idx[is_rare]),
            encoded.dictionary.take(dict_idx[is_rare]),
            frequency[is_rare],
            0,
            0,
            0,
        )


def _build_record_batch(
    keys: pa.RecordBatch, pre_tokens: pa.Array, *counts: object
) -> pa.RecordBatch:
    columns = [np.broadcast_to(values, len(keys)).astype(np.int64) for values in counts]
    names = [field.split()[0] for field in FREQUENCY_SCHEMA.split(",")]
    return pa.record_batch([*keys.columns, pre_tokens, *columns], names=names)
