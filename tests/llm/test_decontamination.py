import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_equals_sql,
    make_documents_df,
    make_edge_case_rows,
    find_plan_nodes,
    prose,
    table,
    sort_rows,
    write_corpus,
)
from wattledger.llm import queries
from wattledger.llm.decontamination import find_contamination, remove_contamination
from wattledger.llm.suffix_automaton import WindowAutomaton

WORDS = [f"w{n}" for n in range(30)]
BENCHMARK_ITEMS = [
    (2, " ".join(WORDS)),
    (10, " ".join(WORDS[5:16])),
    (3, "Short, Ítem!"),
    (4, None),
    (5, "?!"),
    (2, "again x"),
]
DOCS = [
    (100, f"{prose(1, 20)}\n{', '.join(WORDS[3:18]).upper()}. {prose(2, 20)}"),
    (101, " ".join(WORDS[:9])),
    (102, "a short Ítem here but not a short ítem"),
    (103, " ".join(WORDS)),
    (104, f"{prose(3, 30)} {' '.join(WORDS[:5])} again x {' '.join(WORDS[5:10])}"),
]
SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=500)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 5))
def test_automaton_finds_every_matching_window(items, words, window_size):
    expected = set()
    for item_id, item_words in enumerate(items):
        width = min(window_size, len(item_words))
        windows = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        expected |= {
            (i, i + width, item_id)
            for i in range(len(words))
            if words[i : i + width] in windows
        }
    matches = WindowAutomaton(list(enumerate(items)), window_size).find(words)
    assert {
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    } == expected


@pytest.mark.parametrize("automaton_bytes", [10**6, 70])
def test_spans_and_item_ids_are_independent_of_benchmark_sharding(
    spark, automaton_bytes
):
    benchmark = table(
        spark, "benchmark", [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (None, "here but")]
    )
    docs = make_documents_df(spark, [*DOCS, DOCS[1], (None, None)])
    actual = find_contamination(
        docs, benchmark, automaton_bytes=automaton_bytes
    ).collect()
    assert sort_rows(
        (r.doc_id, r.n_words, list(map(tuple, r.spans)), r.item_ids) for r in actual
    ) == [
        (100, 55, [(20, 35)], ["10", "2"]),
        (101, 9, [], []),
        (101, 9, [], []),
        (102, 9, [(1, 5)], ["", "3"]),
        (103, 30, [(0, 30)], ["10", "2"]),
        (104, 42, [(35, 37)], ["2"]),
        (None, 0, [], []),
    ]


def test_removes_contaminated_spans_and_preserves_clean_rows(spark):
    def make_docs_with_lengths(rows):
        return make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    cleaned = remove_contamination(
        make_docs_with_lengths(DOCS + make_edge_case_rows()),
        table(spark, "benchmark", BENCHMARK_ITEMS),
    )
    expected = [
        (100, f"{prose(1, 20)}\n{prose(2, 20)}"),
        DOCS[1],
        (102, "a\nhere but not a short ítem"),
        (104, prose(3, 30)),
    ]
    assert find_plan_nodes(cleaned, "Exchange|Python") == ["ArrowEvalPython"]
    assert cleaned.dtypes == make_docs_with_lengths([]).dtypes
    assert sort_rows(cleaned.collect()) == sort_rows(
        make_docs_with_lengths(expected + make_edge_case_rows()).collect()
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 100, 60])
def test_removal_is_independent_of_benchmark_sharding(spark, automaton_bytes):
    prefix = " ".join(WORDS[:10])
    question = " ".join(WORDS[:19])
    items = [
        (1, prefix),
        (2, question),
        (3, "w4 w5"),
        (4, "a b"),
        (5, "c d"),
        (6, "e f"),
        (7, "w13 w14"),
    ]
    clean_rows = [(4, prose(4, 20)), (4, prose(4, 20)), (5, None), (None, "")]
    contaminated_rows = [
        (1, f"{question} {prose(1, 11)}"),
        (2, f"{question} {prose(2, 30)}"),
    ]
    docs = make_documents_df(
        spark,
        [
            *contaminated_rows,
            (3, f"{prose(3, 9)} e c a b d f"),
            (6, "c a b d and so on"),
            *clean_rows,
        ],
    )
    cleaned = remove_contamination(
        docs, table(spark, "benchmark", items), automaton_bytes=automaton_bytes
    )
    expected = make_documents_df(
        spark, [(2, prose(2, 30)), (3, prose(3, 9)), *clean_rows]
    )
    assert sort_rows(cleaned.collect()) == sort_rows(expected.collect())


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        (DOCS + make_edge_case_rows()[:-2], BENCHMARK_ITEMS),
        (DOCS, []),
        ([], BENCHMARK_ITEMS),
    ],
)
def test_benchmark_overlap_matches_sql_on_edge_case_tables(
    spark, tmp_path, docs, items
):
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert_equals_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries.BENCHMARK_OVERLAP_SQL,
        data_dir,
    )


def test_benchmark_overlap_matches_sql(spark, medium_dir):
    assert_equals_sql(
        queries.benchmark_overlap(spark, medium_dir),
        queries.BENCHMARK_OVERLAP_SQL,
        medium_dir,
    )
