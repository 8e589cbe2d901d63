"""Normalize leetspeak, spaced-out letters and repeated letters with noisy-channel decoding.

Each suspicious text span is expanded into a lattice of candidate characters. The Viterbi algorithm
finds the most likely decoding given a character language model and the cost of each obfuscation.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frequencies import most_frequent
from wattledger.llm.workers import (
    map_batches,
    chunk_text_rows,
    iter_batch_rows,
    encode_utf8,
)
from wattledger.sources.checkpoints import checkpoint

NGRAM_ORDER = 4
WORD_START = " " * (NGRAM_ORDER - 1)

# Maps each digit or symbol to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._-"

# Channel costs, as negative log probabilities.
SUBSTITUTED = 1.0
DROPPED_SYMBOL = 4.0
KEPT_SYMBOL = 3.0
KEPT_SEPARATOR = 1.0
UNDOUBLED = 6.0

# When other separators dominate, a plain space is usually a real word boundary, as in "a w.o.r.d".
IRREGULAR_SPACE_DELETION_COST = 6.0

# Prune paths whose cost exceeds the best path's by more than this.
BEAM_THRESHOLD = 12.0

# Maximum number of entries in each of a worker's caches.
MAX_CACHE_ENTRIES = 1 << 18

COUNT_BATCH_BYTES = 1 << 20

_LEET_CHARS = re.escape("".join(LEET_SUBSTITUTIONS))
_LETTER = r"[^\W\d_]"
_SYMBOL = f"[{_LEET_CHARS}]"
_GLYPH = rf"[\w{_LEET_CHARS}]"

LETTER = re.compile(_LETTER)
GAP = re.compile(f"[{SEPARATORS}]+")

# Matches three or more single characters with separators between them. An underscore is also a
# glyph, so separator runs are matched possessively to avoid catastrophic backtracking.
SPACED_LETTERS_PATTERN = re.compile(
    rf"(?<!{_GLYPH}){_GLYPH}(?:[{SEPARATORS}]++{_GLYPH}){{2,}}(?!\w)"
)

# Matches a word split by dots, hyphens or underscores, or containing a repeated letter or leetspeak.
# Trailing exclamation marks and trailing runs of symbols do not count as obfuscation.
_SPLIT_WORD = rf"{_GLYPH}++(?:[.-]++{_GLYPH}++)+"
_OBFUSCATION_MARKER = rf"({_LETTER})\1|_{_GLYPH}|{_SYMBOL}(?:{_LETTER}|(?<={_LETTER}[^!])(?![^\w\s]{{2}}))"
OBFUSCATED_WORD_PATTERN = re.compile(
    rf"(?<!{_GLYPH})(?:{_SPLIT_WORD}|{_GLYPH}*?(?:{_OBFUSCATION_MARKER}){_GLYPH}*)"
)


class CharacterModel:
    """Character n-gram language model with Witten-Bell smoothing and a Viterbi decoder."""

    def __init__(self, ngram_counts: Mapping[str, int]):
        next_char_counts = defaultdict(Counter)
        for ngram, count in ngram_counts.items():
            for start in range(len(ngram)):
                next_char_counts[ngram[start:-1]][ngram[-1]] += count
        self.contexts = {
            context: (dict(counts), counts.total())
            for context, counts in next_char_counts.items()
        }
        self.steps: dict[tuple[str, str], tuple[str, float]] = {}
        self.readings: dict[str, str] = {}

    def restore(self, text: bytes) -> str:
        """Lowercase the UTF-8 ``text`` and decode its obfuscated words."""
        unspaced = SPACED_LETTERS_PATTERN.sub(
            self._reading, text.decode(errors="replace").lower()
        )
        return OBFUSCATED_WORD_PATTERN.sub(self._word_reading, unspaced)

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lowercase text ``span``."""
        paths = {WORD_START: (0.0, "")}
        for arcs in [*_build_lattice(span), [(" ", 0.0)]]:
            next_paths: dict[str, tuple[float, str]] = {}
            max_cost = min(paths.values())[0] + BEAM_THRESHOLD
            for context, (cost, decoded) in paths.items():
                for candidate, channel_cost in arcs if cost <= max_cost else ():
                    state, model_cost = self.steps.get(
                        (context, candidate)
                    ) or self._step(context, candidate)
                    path = (cost + channel_cost + model_cost, decoded + candidate)
                    if state not in next_paths or path < next_paths[state]:
                        next_paths[state] = path
            paths = next_paths
        return min(paths.values())[1][:-1]

    def probability(self, context: str, character: str) -> float:
        """Return the probability of ``character`` given ``context``. A space marks the end of a word."""
        probability = 1 / 256
        for start in reversed(range(NGRAM_ORDER)):
            if context_stats := self.contexts.get(context[start:]):
                counts, total = context_stats
                probability = (counts.get(character, 0) + len(counts) * probability) / (
                    total + len(counts)
                )
        return probability

    def _step(self, context: str, candidate: str) -> tuple[str, float]:
        state, cost = context, 0.0
        for character in candidate:
            if character.isalpha():
                state, cost = state[1:] + character, cost - math.log(
                    self.probability(state, character)
                )
            elif state != WORD_START:
                state, cost = WORD_START, cost - math.log(self.probability(state, " "))
        return _cache_put(self.steps, (context, candidate), (state, cost))

    def _reading(self, match: re.Match) -> str:
        span = match[0]
        return self.readings.get(span) or _cache_put(
            self.readings, span, self.decode(span)
        )

    def _word_reading(self, match: re.Match) -> str:
        """Decode a match only if it contains a letter, since numbers such as 3.5 also match as split words."""
        return self._reading(match) if LETTER.search(match[0]) else match[0]


def _cache_put(cache: dict, key: object, value: object):
    if len(cache) >= MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, cost) arcs for each run of identical characters or of separators."""
    separator_runs = GAP.findall(span)
    space_deletion_cost = (
        IRREGULAR_SPACE_DELETION_COST
        if 2 * separator_runs.count(" ") <= len(separator_runs)
        else 0.0
    )
    for character, repeats in groupby(
        span, lambda char: " " if char in SEPARATORS else char
    ):
        run = "".join(repeats)
        lengths = range(1, min(len(run), 2) + 1)
        if character in SEPARATORS:
            yield [
                ("", space_deletion_cost if run == " " else 0.0),
                (run, KEPT_SEPARATOR),
            ]
        elif character in LEET_SUBSTITUTIONS:
            letters = [
                (letter * length, SUBSTITUTED)
                for letter in LEET_SUBSTITUTIONS[character]
                for length in lengths
            ]
            yield [*letters, (run, KEPT_SYMBOL), ("", DROPPED_SYMBOL)]
        elif character.isalpha() and len(run) > 1:
            yield [
                (character, UNDOUBLED if len(run) == 2 else 0.0),
                (character * 2, 0.0),
            ]
        else:
            yield [(run, 0.0)]


def fit_character_model(docs: DataFrame, max_ngrams: int = 1 << 18) -> CharacterModel:
    """Fit a model on the character n-grams of the words in ``docs``, counting every occurrence.

    At most ``max_ngrams`` of the most frequent n-grams are retained for each order above one. The rest
    back off to the next lower order by dropping their first character. All unigrams are retained.
    """
    texts = docs.select(encode_utf8("text").alias("text"))
    remaining = map_batches(texts, _count_ngrams, "ngram long, count long")
    ngram_counts = {}
    for order in range(NGRAM_ORDER, 0, -1):
        counts = checkpoint(
            remaining.groupBy("ngram").agg(F.sum("count").alias("count"))
        )
        top_ngrams = most_frequent(counts, "count", max_ngrams) if order > 1 else counts
        ngram_counts |= _decode_ngram_counts(top_ngrams.toArrow(), order)
        if top_ngrams is counts:
            break
        remaining = counts.join(top_ngrams, "ngram", "left_anti").withColumn(
            "ngram", F.shiftrightunsigned("ngram", 16)
        )
    return CharacterModel(ngram_counts)


def _decode_ngram_counts(counts: pa.Table, order: int) -> dict[str, int]:
    letters = counts["ngram"].to_numpy().astype("<i8").tobytes().decode("utf-16-le")
    ngrams = (
        letters[start : start + order] for start in range(0, len(letters), NGRAM_ORDER)
    )
    return dict(zip(ngrams, counts["count"].to_pylist()))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams, packing the four UTF-16 code units of each into a 64-bit integer."""
    space = np.uint16(ord(" "))
    letter_or_space = np.array(
        [unit if chr(unit).isalpha() else space for unit in range(1 << 16)], "<u2"
    )
    for (texts,) in chunk_text_rows(iter_batch_rows(batches), COUNT_BATCH_BYTES):
        joined = WORD_START + b" ".join(texts).decode(errors="replace").lower() + " "
        code_units = letter_or_space[np.frombuffer(joined.encode("utf-16-le"), "<u2")]
        columns = [code_units[NGRAM_ORDER - 1 :], code_units[NGRAM_ORDER - 2 : -1]]
        for lag in range(2, NGRAM_ORDER):
            columns.append(
                np.where(
                    columns[-1] == space,
                    space,
                    code_units[NGRAM_ORDER - 1 - lag : -lag],
                )
            )
        ngrams = np.column_stack(columns[::-1]).view("<i8").ravel()
        in_word = (columns[0] != space) | (columns[1] != space)
        yield pa.record_batch(
            list(np.unique(ngrams[in_word], return_counts=True)),
            names=["ngram", "count"],
        )
