"""Tests for tokenization, token counts, storage and packing against reference tokenizers run on full texts."""

import math
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    sort_rows,
    write_corpus,
)
from wattledger.llm import packing, queries, tokenization
from wattledger.llm.rans import FrequencyTable
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.token_store import read_token_store, write_token_store
from wattledger.llm.tokenization import load_tokenizer, tokenizer_path

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"  \n\n\t\r.,;'1é—漢🙂\xa0\x85\x1c ▁",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
    max_size=5,
)


@cache
def library(name: str):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def ours(name: str):
    return load_tokenizer(tokenizer_path(name))


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pre_tokenization_matches_reference_tokenizers(texts):
    encoded = [text.encode() for text in texts]
    ids, lengths = ours(BYTES).encode(encoded, 7)
    assert ids.tolist() == [
        token for text in texts for token in [*library(BYTES)(text), 7]
    ]
    assert lengths.tolist() == [len(library(BYTES)(text)) + 1 for text in texts]
    for name in (PIECES, WORDS):
        counts = [
            sum(ours(name).count(pre_tokens.values).to_pylist())
            for pre_tokens in ours(name).split(encoded)
        ]
        assert counts == [len(library(name)(text)) for text in texts]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 2000)
    tokenizer = load_tokenizer(tokenizer_path(BYTES))
    for text in (prose(seed, 300) for seed in range(6)):
        assert tokenizer.encode([text.encode()], 0)[0].tolist() == [
            *library(BYTES)(text),
            0,
        ]
    assert len(tokenizer.known) < 400 and tokenizer.cuttable and ours(PIECES).cuttable


@pytest.mark.parametrize(
    ("name", "max_broadcast"),
    [(PIECES, 0), (PIECES, 200), (BYTES, 200), (WORDS, 10**5)],
)
def test_token_counts_are_independent_of_broadcast_limit(
    spark, as_if_large, name, max_broadcast
):
    rows = [*make_edge_case_rows(), (5, "the same id with another text")]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_path(name),
        max_broadcast=max_broadcast,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@settings(deadline=None)
@given(st.integers(0, 3000), st.sampled_from([1, 2, 300, 70_000]), st.integers(0, 9))
def test_rans_round_trip_is_lossless(count, alphabet_size, seed):
    symbols = np.random.default_rng(seed).zipf(1.2, count) % alphabet_size
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=alphabet_size))
    assert (
        FrequencyTable.from_bytes(table.to_bytes()).decode(table.encode(symbols), count)
        == symbols
    ).all()


def test_rans_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 500_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        len(FrequencyTable.from_counts(counts).encode(symbols)) < 1.02 * entropy_bytes
    )


def test_token_store_round_trips_in_order_and_detects_corruption(
    spark, as_if_large, tmp_path
):
    rows = [
        *[(10**12 - 7 * n, prose(n, 30)) for n in range(200)],
        *make_edge_case_rows(),
    ]
    checkpoints = write_token_store(
        make_documents_df(spark, rows),
        str(tmp_path),
        tokenizer_path(BYTES),
        end_id=0,
        shard_docs=40,
        block_bytes=2000,
    ).collect()
    rows.sort(key=lambda row: -math.inf if row[0] is None else row[0])
    ids = [[*library(BYTES)(text or ""), 0] for _, text in rows]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(as_bytes, ids),
    )
    assert sort_rows(read_token_store(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )
    assert 1 < len({block.file for block in checkpoints}) < len(checkpoints)

    # Simulate corruption by flipping one bit in a document ID.
    file = tmp_path / "v00000001" / checkpoints[0].file
    content = bytearray(file.read_bytes())
    content[checkpoints[0].offset + 24] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, str(tmp_path)).collect()


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_selects_fullest_bin_with_room(case):
    capacity, lengths = case
    bin_loads = []
    for length, (bin_index, offset) in zip(
        lengths, packing.best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_packed_sequences_preserve_all_document_tokens(spark, as_if_large):
    rows = [
        *[(100 + n, prose(n, n % 50)) for n in range(400)],
        *make_edge_case_rows(),
        (99, "a" + " a" * 62),
    ]
    chunks_df = packing.split_documents(
        make_documents_df(spark, rows), tokenizer_path(BYTES), capacity=64, end_id=2
    )
    name_collision_df = chunks_df.withColumns(
        dict.fromkeys(["row", "given", "shard", "offset"], F.lit("extra"))
    )
    packed_df = packing.pack_chunks(name_collision_df, 64, shard_pieces=600)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text in rows:
        ids = [*library(BYTES)(text or ""), 2]
        ends = sorted(range(len(ids), 0, -64))
        expected += [
            (doc_id, n, max(end - 64, 0), as_bytes(ids[:end][-64:]))
            for n, end in enumerate(ends)
        ]
    packed_chunks = packed_df.collect()
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            sequences[c.sequence_id][4 * c.offset :][: 4 * c.length],
        )
        for c in packed_chunks
    ]
    assert sort_rows(actual) == sort_rows(expected) and {
        c.row for c in packed_chunks
    } == {"extra"}
    assert max(map(len, sequences.values())) <= 4 * 64
    assert len(sequences) <= 1.01 * sum(chunk.length for chunk in packed_chunks) / 64


def test_queries_match_reference_tokenizers_on_sample_documents(spark, small_dir):
    rows = sorted(read_rows(small_dir, "documents"))
    counts = [
        (doc_id, len(text.encode()), len(library(PIECES)(text)))
        for doc_id, text in rows
    ]
    assert sorted(queries.document_lengths(spark, small_dir).collect()) == [
        (*c, c[2] > 4096) for c in counts
    ]
    ids = {doc_id: library(BYTES)(text) for doc_id, text in rows}
    offsets = accumulate((len(tokens) + 1 for tokens in ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens) + 1, zlib.crc32(as_bytes([*tokens, 0])))
        for (doc_id, tokens), offset in zip(ids.items(), offsets)
    ]
    assert sorted(queries.stored_tokens(spark, small_dir).collect()) == expected
    plan = queries.packing_plan(spark, small_dir).collect()
    assert sum(chunk.length for chunk in plan) == sum(row[2] for row in expected)
    assert all(
        c.ids_crc32 == zlib.crc32(as_bytes([*ids[c.doc_id], 2][c.start :][: c.length]))
        for c in plan
    )


@pytest.mark.parametrize(
    "query", [queries.document_lengths, queries.stored_tokens, queries.packing_plan]
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
