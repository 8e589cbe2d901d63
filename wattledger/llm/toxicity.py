"""Score document toxicity on deobfuscated text.

A cue is a word or word stem that is far more frequent in toxic documents than in clean ones. A
document is scored by its most toxic passage: nearby cues accumulate, scattered chance matches do
not, and surrounding benign text never dilutes a passage's score.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.functions import ColumnOrName
from wattledger.llm.deobfuscation import fit_character_model
from wattledger.llm.labelled import training_sample
from wattledger.llm.minhash import hash_shingles
from wattledger.llm.workers import (
    make_udf,
    map_rows,
    broadcast_model,
    iter_batch_rows,
    encode_utf8,
)
from wattledger.sources.checkpoints import checkpoint

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (6, 5, 4)

# A passage's score decays by one unit over this many characters.
DECAY_CHARACTERS = 400

# Log-likelihood ratio thresholds. A cue that reaches SIGNIFICANT is always selected. SUGGESTIVE is enough
# for the best cue among toxic documents that no selected cue covers.
SIGNIFICANT, SUGGESTIVE = 15.0, 5.0

# Bottom-k sketch size. Examples that share a quarter of these shingle hashes are near-duplicates and count once.
SKETCH_SIZE = 16

NEWTON_STEPS = 50


class Lexicon:
    """Cues weighted by the log ratio of their likelihood in toxic text to that in clean text."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = dict(weights)
        self.search = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in weights:
            self.search.add_word(cue.rstrip("-"))
        self.search.make_automaton()

    def evidence(self, deobfuscated: str) -> float:
        """Return the highest passage score. Each word counts once per passage, using its most specific cue."""
        starts = (
            {end + 1 - length for end, length in self.search.iter(deobfuscated)}
            if self.weights
            else ()
        )
        max_score = 0.0
        score = 0.0
        seen_words = set()
        prev_start = 0
        for start in sorted(
            pos for pos in starts if not (pos and WORD.match(deobfuscated[pos - 1]))
        ):
            score = score - (start - prev_start) / DECAY_CHARACTERS
            prev_start = start
            if score <= 0:
                score, seen_words = 0.0, set()
            if (word := WORD.match(deobfuscated, start)[0]) not in seen_words:
                seen_words.add(word)
                score += next(
                    (
                        self.weights[cue]
                        for cue in _extract_cues(word)
                        if cue in self.weights
                    ),
                    0,
                )
            max_score = max(max_score, score)
        return max_score


@dataclass(frozen=True)
class ToxicityModel:
    characters: Broadcast
    lexicon: Lexicon
    # Logistic calibration: the log odds of toxicity are linear in the evidence score.
    intercept: float
    slope: float

    def restore(self, text: ColumnOrName) -> Column:
        """Lowercase and deobfuscate a text column. Null becomes an empty string."""
        char_model = self.characters
        return make_udf(lambda raw_text: char_model.value.restore(raw_text), "string")(
            encode_utf8(text)
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null, empty or contains no cues."""

        def predict_probability(raw_text: bytes) -> float:
            evidence = self.lexicon.evidence(self.characters.value.restore(raw_text))
            return evidence and _logistic(self.intercept + self.slope * evidence)

        return make_udf(predict_probability, "double")(encode_utf8(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 8192
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the cues on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``label``, where 1 is toxic. Only ``doc_id`` and ``text`` are read from
    ``docs``. Either table may be empty; without toxic examples there are no cues, and every score is 0.
    """
    char_model = broadcast_model(docs.sparkSession, fit_character_model(docs))

    def featurize(examples: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, label, text in examples:
            deobfuscated = char_model.value.restore(text)
            yield doc_id, label, deobfuscated, *_extract_features(deobfuscated)

    schema = "doc_id long, label int, restored string, cues map<string, int>, sketch array<long>"
    sample = checkpoint(
        map_rows(training_sample(docs, labels, max_examples), featurize, schema)
    )
    examples = _deduplicate_toxic_examples(sample)
    n_toxic_cues, n_cues = examples.agg(
        F.sum(F.col("label") * F.size("cues")), F.sum(F.size("cues"))
    ).first()
    base_rate = ((n_toxic_cues or 0) + 1) / ((n_cues or 0) + 2)
    lexicon = Lexicon(
        _fit_cue_weights(*_count_cue_occurrences(examples, base_rate), base_rate)
    )
    scored_examples = examples.select(
        make_udf(lexicon.evidence, "double")("restored"), "label"
    ).collect()
    return ToxicityModel(
        char_model, lexicon, *_fit_calibration(sorted(scored_examples))
    )


def _extract_cues(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _extract_features(deobfuscated: str) -> tuple[list, list[int]]:
    """Return a text's distinct word count per cue, and its sketch for near-duplicate detection."""
    cue_counts = Counter(
        cue for word in set(WORD.findall(deobfuscated)) for cue in _extract_cues(word)
    )
    return (
        list(cue_counts.items()),
        hash_shingles(deobfuscated.encode(), 5)[:SKETCH_SIZE].view(np.int64).tolist(),
    )


def _count_cue_occurrences(
    examples: DataFrame, base_rate: float
) -> tuple[dict[str, dict[int, int]], dict[str, int]]:
    """Count the words matching each candidate cue, per toxic example and across all clean examples.

    Cues are prefiltered with the likelihood-ratio test. Excluding toxic examples only lowers the ratio,
    so :func:`_fit_cue_weights` could never select a cue that fails the test here.
    """
    occurrences = examples.select(
        "doc_id", "label", F.explode("cues").alias("cue", "words")
    )
    n_toxic, n_clean = (
        F.sum(F.when(F.col("label") == label, F.col("words")).otherwise(0))
        for label in (1, 0)
    )

    def llr_term(count: Column, expected_rate: float) -> Column:
        total = F.col("toxic") + F.col("clean")
        return F.when(
            count > 0, count * F.log(count / total / expected_rate)
        ).otherwise(0.0)

    candidates = checkpoint(
        occurrences.groupBy("cue")
        .agg(
            F.sum("label").alias("toxic_examples"),
            n_toxic.alias("toxic"),
            n_clean.alias("clean"),
        )
        .filter("toxic_examples > 1 AND toxic > clean")
        .filter(
            llr_term(F.col("toxic"), base_rate)
            + llr_term(F.col("clean"), 1 - base_rate)
            >= SUGGESTIVE
        )
    )
    toxic_occurrences = occurrences.filter("label = 1").join(
        F.broadcast(candidates), "cue"
    )
    batches = (
        toxic_occurrences.select("cue", "doc_id", "words", "clean")
        .toArrow()
        .to_batches()
    )
    toxic_counts, clean_counts = defaultdict(dict), {}
    for cue, doc_id, word_count, clean_word_count in iter_batch_rows(batches):
        toxic_counts[cue][doc_id], clean_counts[cue] = word_count, clean_word_count
    return toxic_counts, clean_counts


def _deduplicate_toxic_examples(examples: DataFrame) -> DataFrame:
    original_ids = _find_original_ids(
        examples.filter("label = 1").select("doc_id", "sketch").collect()
    )
    return examples.filter(
        (F.col("label") == 0) | F.col("doc_id").isin(sorted(original_ids))
    )


def _find_original_ids(examples: Sequence[Row]) -> set[int]:
    """Return ids excluding near-duplicates, which would make every rare word in a toxic text look like a cue."""
    seen_hashes, original_ids = set(), set()
    for doc_id, sketch in sorted(examples):
        if 4 * len(seen_hashes.intersection(sketch)) < len(sketch):
            original_ids.add(doc_id)
        seen_hashes.update(sketch)
    return original_ids


def _fit_cue_weights(
    toxic_counts: Mapping[str, dict], clean_counts: Mapping[str, int], base_rate: float
) -> dict[str, float]:
    """Select the significant cues, greedily add more for uncovered examples, and return their weights.

    ``base_rate`` is the expected fraction of a cue's matches in toxic examples under the null hypothesis.
    """

    def compute_llr(cue: str, excluded_ids: set[int]) -> float:
        word_counts = [
            count
            for doc_id, count in toxic_counts[cue].items()
            if doc_id not in excluded_ids
        ]
        n_toxic = sum(word_counts)
        total = sum(word_counts) + clean_counts[cue]
        if len(word_counts) < 2 or n_toxic <= base_rate * total:
            return 0.0
        terms = [(n_toxic, base_rate), (clean_counts[cue], 1 - base_rate)]
        return sum(
            count * math.log(count / total / expected_rate)
            for count, expected_rate in terms
            if count
        )

    selected = [cue for cue in toxic_counts if compute_llr(cue, set()) >= SIGNIFICANT]
    covered_ids = {doc_id for cue in selected for doc_id in toxic_counts[cue]}
    candidates = toxic_counts
    while candidates := {
        cue: gain
        for cue in candidates
        if (gain := compute_llr(cue, covered_ids)) >= SUGGESTIVE
    }:
        selected.append(max(candidates, key=lambda cue: (candidates[cue], cue)))
        covered_ids.update(toxic_counts[selected[-1]])
    odds = base_rate / (1 - base_rate)
    return {
        cue: math.log(sum(toxic_counts[cue].values()) / (clean_counts[cue] + 1) / odds)
        for cue in sorted(selected)
    }


def _fit_calibration(scored_examples: Sequence[tuple[float, int]]) -> list[float]:
    """Fit a logistic regression of labels on evidence with a weak normal prior; return intercept and slope."""
    evidence, labels = np.array(scored_examples, float).reshape(-1, 2).T
    design = np.stack([np.ones(len(labels)), evidence])
    coefficients = np.zeros(2)
    ridge = 0.1 * np.eye(2)
    for _ in range(NEWTON_STEPS):
        probabilities = _logistic(coefficients @ design)
        hessian = (design * probabilities * (1 - probabilities)) @ design.T + ridge
        coefficients += np.linalg.solve(
            hessian, design @ (labels - probabilities) - ridge @ coefficients
        )
    return coefficients.tolist()


def _logistic(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
