"""Detect near-duplicate documents with MinHash (Broder, 1997), verifying matches on full shingle sets.

1. Documents with identical shingle sets are collapsed into one representative.
2. Representatives whose signatures match on a whole band share an LSH bucket.
3. Bucket members with sufficiently similar full signatures form candidate clusters.
4. Each candidate's text is joined to its cluster once, and verified by exact Jaccard similarity.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wattledger.llm.components import connected_components, with_roots
from wattledger.llm.linking import cluster_within_groups
from wattledger.llm.storage import materialize, materialize_compact
from wattledger.llm.workers import map_rows, encode_utf8

# Odd 64-bit constant derived from the golden ratio, used to combine word hashes into a shingle hash.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

SHINGLE_BATCH_SIZE = 512

# Maximum false negative rate of signature verification for a pair exactly at the threshold.
VERIFICATION_RISK = 1e-6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With these
    defaults that is 5e-6 at the threshold and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    rows: int = 4
    seed: int = 1
    # Block size for large buckets and clusters, in documents of typical length.
    block_places: int = 512

    def required_agreement(self) -> int:
        """Return how many MinHash values two signatures must share to qualify for exact comparison."""
        num_hashes = self.bands * self.rows
        p_match = self.threshold_percent / 100
        cdf = 0.0
        for matches in range(num_hashes):
            cdf += (
                math.comb(num_hashes, matches)
                * p_match**matches
                * (1 - p_match) ** (num_hashes - matches)
            )
            if cdf > VERIFICATION_RISK:
                return matches
        return num_hashes


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Returns one row per input row. ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags that document. Null texts and texts without words have no shingles and never match.
    Rows with a null id also never match; they are kept and have no component. Rows with the same id are
    treated as one document with the union of their matches. Other columns are ignored.
    """
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signatures = materialize(
        map_rows(texts, partial(_compute_signatures, settings), schema), "signatures"
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_docs = eligible.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    unique_docs = materialize_compact(unique_docs, "classes")

    required = settings.required_agreement()
    matcher = partial(_make_signature_matcher, required)
    extractor = partial(_signature_features, required)
    clusters = cluster_within_groups(
        _build_lsh_buckets(unique_docs, settings),
        matcher,
        extractor,
        settings.block_places,
    )
    candidates = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    )
    candidates = candidates.distinct().join(texts.toDF("node", "content"), "node")
    exact_matcher = partial(_make_jaccard_matcher, settings)
    exact_extractor = partial(_exact_features, settings)
    verified = cluster_within_groups(
        candidates, exact_matcher, exact_extractor, settings.block_places
    )

    exact_duplicates = eligible.join(unique_docs.filter("n > 1"), "digest").select(
        "doc_id", "node"
    )
    exact_duplicates = with_roots(exact_duplicates, verified, "node").select(
        "doc_id", "root"
    )
    # These edges already form star graphs, unless one id maps to several texts.
    roots = connected_components(verified.union(exact_duplicates))
    return with_roots(
        signatures.select("doc_id", "n_shingles"), roots, "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("root").alias("component_id"),
        F.expr("doc_id <=> root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("given")
    )
    tiebreaker = F.to_json(F.col("given").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(tiebreaker)
    )
    ranked = rows.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "repeat", row_number
    )
    return ranked.filter("repeat = 1").select("given.*")


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word shingles.

    A text with fewer than ``shingle_size`` words forms a single shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_signatures(
    settings: MinHashConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    # Multiply-add-shift on 32-bit keys is a universal hash family (Dietzfelbinger, 1996).
    num_hashes = settings.bands * settings.rows
    factors, addends = np.random.default_rng(settings.seed).integers(
        2**64, size=(2, num_hashes), dtype=np.uint64
    )
    for doc_id, text in rows:
        shingles = hash_shingles(text, settings.shingle_words)
        minhashes = np.full(num_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            hashes = np.multiply.outer(
                shingles[start : start + SHINGLE_BATCH_SIZE] >> 32, factors
            )
            hashes += addends
            np.minimum(minhashes, hashes.min(axis=0), out=minhashes)
        yield doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()), (
            minhashes >> 32
        ).astype("<u4").tobytes()


def _build_lsh_buckets(unique_docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the members and signatures of LSH buckets of size two or more, deduplicating identical buckets."""
    band_bytes = 4 * settings.rows
    bands = [
        F.substring("signature", 1 + i * band_bytes, band_bytes)
        for i in range(settings.bands)
    ]
    bucket_keys = [F.xxhash64(F.lit(i), band) for i, band in enumerate(bands)]
    entries = unique_docs.select(
        F.explode(F.array(*bucket_keys)).alias("group"), "node"
    )
    bucket_stats = entries.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    unique_buckets = (
        bucket_stats.filter("size > 1")
        .groupBy("size", "who")
        .agg(F.min("group").alias("group"))
    )
    members = entries.join(
        materialize_compact(unique_buckets.select("group"), "buckets"),
        "group",
        "left_semi",
    )
    return members.join(
        unique_docs.select("node", F.col("signature").alias("content")), "node"
    )


def _make_signature_matcher(required: int, signatures: Sequence[bytes]) -> Callable:
    minhashes = np.frombuffer(b"".join(signatures), "<u4").reshape(len(signatures), -1)
    return (
        lambda i, candidates: (minhashes[candidates] == minhashes[i]).sum(
            axis=1, dtype=np.uint16
        )
        >= required
    )


def _signature_features(required: int, signature: bytes) -> tuple[np.ndarray, int]:
    minhashes = np.frombuffer(signature, "<u4")
    return np.arange(len(minhashes)) << 32 | minhashes, required


def _exact_features(settings: MinHashConfig, text: bytes) -> tuple[np.ndarray, int]:
    # A union is at least as large as either set, so this is a lower bound on the required overlap.
    shingles = hash_shingles(text, settings.shingle_words)
    return shingles.view(np.int64), math.ceil(
        settings.threshold_percent * len(shingles) / 100
    )


def _make_jaccard_matcher(settings: MinHashConfig, texts: Sequence[bytes]) -> Callable:
    shingle_sets = [hash_shingles(text, settings.shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one text cannot contribute to an intersection.
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids, doc_indices = (
        shingle_ids[is_shared],
        np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared],
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(shingle_sets) + 1))
    shared_counts = np.diff(offsets)

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[i] + sizes[candidates] - overlap
        return (overlap > 0) & (100 * overlap >= settings.threshold_percent * union)

    def match_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
        can_match = meets_threshold(
            np.minimum(shared_counts[i], shared_counts[candidates]), i, candidates
        )
        if not can_match.any():
            return can_match
        in_doc = np.zeros(len(doc_freqs), bool)
        in_doc[shingle_ids[offsets[i] : offsets[i + 1]]] = True
        overlap = np.add.reduceat(
            np.append(in_doc.take(shingle_ids), False), offsets[:-1], dtype=np.int32
        )
        return can_match & meets_threshold(overlap[candidates], i, candidates)

    return match_candidates
