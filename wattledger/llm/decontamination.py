"""Find and remove passages of evaluation benchmarks in training documents.

Texts are compared by their words: runs of anything but ASCII punctuation, controls and spaces, with A
to Z in lower case. The benchmark becomes a suffix automaton that documents stream through where they
lie, so the corpus is never shuffled.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.storage import materialize
from wattledger.llm.suffix_automaton import WindowAutomaton
from wattledger.llm.workers import make_udf, broadcast_model, encode_utf8

WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMALISATION_TABLE = bytes(
    code if WORD_PATTERN.match(bytes([code])) else ord(" ") for code in range(256)
).lower()

# Benchmark text per automaton. A larger benchmark is matched part after part.
AUTOMATON_BYTES = 1 << 20

MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)
REMOVAL_SCHEMA = "text binary, n_words long, n_removed long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``doc_id``, ``n_words``, the hit ``spans`` of words, their ``n_hit`` words, and the ``item_ids``.

    A word is hit if it lies in a match of at least ``window`` words of an item, or in one that covers
    a whole shorter item. Spans are merged and exclude their ``end``; ids are sorted as strings.

    Every row gives one row, and other columns are ignored. Null texts have no words, in either table.
    Items with the same id count as one, and an item without an id goes by the empty string.
    """
    unmatched = F.lit(None).cast(f"struct<{MATCH_SCHEMA}>")
    rows = docs.select(
        "doc_id", encode_utf8("text").alias("text"), unmatched.alias("match")
    )
    for part, automaton in enumerate(
        _broadcast_automata(benchmark, window, automaton_bytes)
    ):
        rows = materialize(rows, "matches") if part else rows
        rows = rows.withColumn(
            "match",
            make_udf(partial(_find_matches, automaton), MATCH_SCHEMA)("text", "match"),
        )
    lengths = F.transform("match.spans", lambda span: span["end"] - span["start"])
    n_hit = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    return rows.select(
        "doc_id", "match.n_words", "match.spans", n_hit.alias("n_hit"), "match.item_ids"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_coverage: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``docs`` with each span of :func:`find_contamination` replaced by a line break.

    The spans of the whole benchmark are cut at once, and again until none is left, since a match can
    form where the ends of a cut meet. So the result does not depend on ``automaton_bytes``. A
    document that loses more than ``max_coverage`` of its words is dropped. Clean rows stay as they are,
    also null, empty and repeated ones, and so do all columns but ``text`` and its length in ``n_chars``.
    """
    unread = F.struct(F.col("text").cast("binary"), F.lit(None), F.lit(0)).cast(
        f"struct<{REMOVAL_SCHEMA}>"
    )
    rows = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("given"), unread.alias("cut")
    )
    automata = list(_broadcast_automata(benchmark, window, automaton_bytes))
    if len(automata) == 1:
        # Were it known to be deterministic, the filter below would get an evaluation of its own.
        cut = make_udf(
            partial(_remove_until_clean, automata[0]), REMOVAL_SCHEMA
        ).asNondeterministic()
        rows = rows.withColumn("cut", cut("cut.text"))
    else:
        rows = _remove_in_passes(rows, automata)
    kept = rows.filter(F.col("cut.n_removed") <= max_coverage * F.col("cut.n_words"))
    text = F.col("cut.text").cast("string")
    cleaned = F.col("given").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("cut.n_removed") > 0, F.length(text)).otherwise(
            F.col("given.n_chars")
        )
        cleaned = cleaned.withField("n_chars", n_chars)
    return kept.select(cleaned.alias("given")).select("given.*")


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISATION_TABLE).split()


def _broadcast_automata(
    benchmark: DataFrame, window: int, automaton_bytes: int
) -> Iterator[Broadcast]:
    """The benchmark is measured, and only a part of about ``automaton_bytes`` is collected at a time."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    parts = math.ceil((total_bytes or 1) / automaton_bytes)
    for part in range(parts):
        chosen = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        ).collect()
        automaton = WindowAutomaton(
            [(name, tokenize_words(bytes(text))) for name, text in chosen], window
        )
        yield broadcast_model(benchmark.sparkSession, automaton)


def _find_matches(automaton: Broadcast, text: bytes, earlier: dict | None) -> tuple:
    words = tokenize_words(text)
    spans = (
        [(span["start"], span["end"]) for span in earlier["spans"]] if earlier else []
    )
    item_ids = set(earlier["item_ids"]) if earlier else set()
    for start, end, owners in automaton.value.find(words):
        spans.append((start, end))
        item_ids |= owners
    return len(words), _merge_spans(spans), sorted(item_ids)


def _remove_until_clean(automaton: Broadcast, text: bytes | None) -> tuple:
    words = tokenize_words(text or b"")
    total = len(words)
    while spans := _merge_spans(
        (start, end) for start, end, _ in automaton.value.find(words)
    ):
        text = _remove_spans(text, spans)
        words = tokenize_words(text)
    return text, total, total - len(words)


def _remove_in_passes(rows: DataFrame, automata: Sequence[Broadcast]) -> DataFrame:
    """:func:`_cut_until_clean` for automata of which a worker holds only one at a time.

    In a sweep all of them read the same text. Only the documents that it cuts enter the next one.
    """
    text = F.coalesce("cut.text", F.lit(b""))
    is_hit = F.size("match.spans") > 0
    counted = F.col("cut").withField(
        "n_words", F.col("match.n_words") + F.col("cut.n_removed")
    )
    clean = []
    while True:
        rows = rows.withColumn("match", F.lit(None).cast(f"struct<{MATCH_SCHEMA}>"))
        for automaton in automata:
            match = make_udf(partial(_find_matches, automaton), MATCH_SCHEMA)
            rows = materialize(rows.withColumn("match", match(text, "match")), "cuts")
        clean.append(rows.filter(~is_hit).select("given", counted.alias("cut")))
        rows = rows.filter(is_hit)
        if rows.isEmpty():
            return reduce(DataFrame.union, clean)
        rows = rows.withColumn(
            "cut",
            make_udf(_remove_matches_once, REMOVAL_SCHEMA)(counted, "match.spans"),
        )


def _remove_matches_once(earlier: dict, found: Sequence[dict]) -> tuple:
    spans = [(span["start"], span["end"]) for span in found]
    removed = earlier["n_removed"] + sum(end - start for start, end in spans)
    return _remove_spans(earlier["text"], spans), earlier["n_words"], removed


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    starts = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
    bounds = [0, *(starts[place] for span in spans for place in span), len(text)]
    parts = (text[start:end].strip() for start, end in zip(bounds[::2], bounds[1::2]))
    return b"\n".join(filter(None, parts))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
