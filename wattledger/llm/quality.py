"""Document quality scoring with a k-nearest-neighbours classifier over latent semantic analysis (LSA) embeddings."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattledger.functions import ColumnOrName
from wattledger.llm.labelled import training_sample
from wattledger.llm.workers import map_rows, broadcast_model, encode_utf8

# Byte classes, numbered from 1. Class 0 is the default and covers lowercase letters and all non-ASCII bytes.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_CLASS_TABLE = bytes(
    sum(n for n, chars in enumerate(BYTE_CLASSES, 1) if chr(b) in chars)
    for b in range(256)
)
NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1

# Term vector layout: hashed words, consecutive duplicate words, word bigrams already seen at least n times
# (one term for each n below), and byte-class trigrams.
REPETITION_NGRAM_SIZES = (1, 2, 3, 4, 6, 8)
NUM_TERMS = 1024
NUM_WORD_TERMS = NUM_TERMS - NUM_BYTE_CLASSES**3 - len(REPETITION_NGRAM_SIZES) - 1

# Documents per matrix multiplication.
BATCH_SIZE = 256


@dataclass(frozen=True)
class LatentSpace:
    """The top singular vectors of a corpus's centred TF-IDF matrix."""

    centre: np.ndarray
    directions: np.ndarray

    def embed(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return an L2-normalised embedding per text, or a zero vector for a text at the corpus mean."""
        vectors = (term_matrix(texts) - self.centre) @ self.directions
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6
        )


@dataclass(frozen=True)
class KnnClassifier:
    """A similarity-weighted k-NN classifier over labelled unit vectors."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def vote(self, texts: Sequence[bytes]) -> np.ndarray:
        has_words = np.array([bool(text.strip()) for text in texts])
        if not len(self.labels):
            return 0.5 * has_words
        similarities = self.space.embed(texts) @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        text_idx, neighbour_idx = np.nonzero(
            similarities >= np.partition(similarities, kth)[:, [kth]] - 1e-9
        )
        weights = (
            np.maximum(similarities[text_idx, neighbour_idx], 1e-3) ** self.sharpness
        )
        return (
            has_words
            * np.bincount(text_idx, weights * self.labels[neighbour_idx])
            / np.bincount(text_idx, weights)
        )


@dataclass(frozen=True)
class QualityModel:
    voters: Broadcast

    def score(self, text: ColumnOrName) -> Column:
        """Return the weighted fraction of a text's nearest neighbours labelled high quality, from 0 to 1.

        All neighbours tied with the k-th nearest are included. Null, empty and blank texts score 0.
        If there are no labelled documents, all other texts score 0.5.
        """
        classifier = self.voters

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                texts[start : start + BATCH_SIZE].to_pylist()
                for start in range(0, len(texts), BATCH_SIZE)
            )
            return pa.array(
                np.concatenate([np.empty(0), *map(classifier.value.vote, batches)])
            )

        return F.round(F.arrow_udf(score_texts, "double")(encode_utf8(text)), 6)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> QualityModel:
    """Fit the latent space on all ``docs`` and embed at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 means high quality. Each neighbour is weighted
    by its cosine similarity raised to ``sharpness``. The broadcast holds the latent space plus at most
    ``max_examples * dimensions`` embedding values. Only ``doc_id`` and ``text`` are read from ``docs``,
    and either DataFrame may be empty.
    """
    spark = docs.sparkSession
    space = fit_latent_space(docs, dimensions)

    def embed_examples(examples: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(examples, BATCH_SIZE):
            doc_ids, batch_labels, texts = zip(*batch)
            yield from zip(doc_ids, batch_labels, space.embed(texts))

    sample = training_sample(docs, labels, max_examples)
    embedded = sorted(
        map_rows(
            sample, embed_examples, "doc_id long, label int, vector array<double>"
        ).collect()
    )
    vectors = np.array([row.vector for row in embedded])
    targets = np.array([row.label for row in embedded])
    return QualityModel(
        broadcast_model(
            spark, KnnClassifier(space, vectors, targets, neighbours, sharpness)
        )
    )


def fit_latent_space(docs: DataFrame, dimensions: int) -> LatentSpace:
    """Run latent semantic analysis on all documents in a single pass.

    Each task computes a partial Gram matrix of the terms, and these are summed row by row in parallel.
    The driver collects only about ``NUM_TERMS`` squared values, regardless of corpus size.
    """
    partial_sums = map_rows(
        docs.select(encode_utf8("text")), _term_sums, "term int, sums binary"
    )

    def merge_sums(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(sums.as_buffer(), np.float32).astype(float)
            for sums in group["sums"]
        )
        return pa.table({"term": group["term"][:1], "sums": [total.tobytes()]})

    sums = np.zeros((NUM_TERMS + 1, NUM_TERMS + 2))
    for term, total in (
        partial_sums.groupBy("term")
        .applyInArrow(merge_sums, partial_sums.schema)
        .collect()
    ):
        sums[term] = np.frombuffer(total)
    doc_count = max(sums[NUM_TERMS, NUM_TERMS], 1)
    mean = sums[:NUM_TERMS, NUM_TERMS] / doc_count
    idf = 1 + np.log((1 + doc_count) / (1 + sums[:NUM_TERMS, -1]))
    covariance = (
        sums[:NUM_TERMS, :NUM_TERMS] / doc_count - np.outer(mean, mean)
    ) * np.outer(idf, idf)
    return LatentSpace(
        mean, idf[:, None] * np.linalg.eigh(covariance).eigenvectors[:, -dimensions:]
    )


def term_matrix(texts: Sequence[bytes]) -> np.ndarray:
    """Build a document-term matrix holding the square root of each term's relative frequency."""
    matrix = np.zeros((len(texts), NUM_TERMS))
    for row, text in zip(matrix, texts):
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            continue
        row[:NUM_WORD_TERMS] = np.bincount(
            (words % NUM_WORD_TERMS).view(np.int64), minlength=NUM_WORD_TERMS
        ) / len(words)
        row[NUM_WORD_TERMS] = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        bigrams = np.sort(words[:-1] * 31 + words[1:])
        for term_idx, min_repeats in enumerate(
            REPETITION_NGRAM_SIZES, NUM_WORD_TERMS + 1
        ):
            row[term_idx] = np.count_nonzero(
                bigrams[min_repeats:] == bigrams[:-min_repeats]
            ) / len(words)
        class_ids = np.frombuffer(
            (b"\n" + text + b"\n").translate(BYTE_CLASS_TABLE), np.uint8
        ).astype(np.uint16)
        trigrams = (
            class_ids[:-2] * NUM_BYTE_CLASSES + class_ids[1:-1]
        ) * NUM_BYTE_CLASSES + class_ids[2:]
        row[-(NUM_BYTE_CLASSES**3) :] = np.bincount(
            trigrams, minlength=NUM_BYTE_CLASSES**3
        ) / len(trigrams)
    return np.sqrt(matrix)


def _term_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each observed term's row of the partition's Gram matrix, with its document frequency appended.

    An extra constant term of 1 provides the per-term totals and the document count.
    """
    sums = np.zeros((NUM_TERMS + 1, NUM_TERMS + 2))
    for batch in batched((text for (text,) in rows), 4 * BATCH_SIZE):
        terms = np.column_stack([term_matrix(batch), np.ones(len(batch))]).astype(
            np.float32
        )
        sums[:, :-1] += terms.T @ terms
        sums[:, -1] += np.count_nonzero(terms, axis=0)
    for term in np.flatnonzero(sums[:, -1]):
        yield term, sums[term].astype(np.float32).tobytes()
