import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_equals_sql,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    prose,
    find_component_roots,
    sort_rows,
)
from wattledger.llm import linking, minhash, queries
from wattledger.llm.components import connected_components
from wattledger.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = find_component_roots(
        (x, y) for (x, a), (y, b) in pairs if 100 * len(a & b) >= 75 * len(a | b)
    )
    return sort_rows(
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in doc_shingles
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_connected_components_handles_paths_hubs_and_loops(spark, as_if_large):
    path = random.Random(1).sample(range(-30, 30), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, n) for n in range(100, 200)],
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 7)], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in find_component_roots(edges).items() if n != root
    )


def test_signature_agreement_approximates_jaccard_similarity():
    texts = [
        (
            n,
            make_numbered_words(
                f"w{n // 2}x", 10 * (n % 2), 74 + 10 * (n % 2)
            ).encode(),
        )
        for n in range(400)
    ]
    signatures = np.array(
        [
            np.frombuffer(row[3], "<u4")
            for row in minhash._compute_signatures(MinHashConfig(), texts)
        ]
    )
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() / 128 == pytest.approx(0.75, abs=0.01)
    assert agreement.min() > MinHashConfig().required_agreement() > 64


def test_handles_edge_case_rows_threshold_boundary_and_transitive_matches(spark):
    at_threshold = [
        (100, make_numbered_words("a", 0, 74)),
        (101, make_numbered_words("a", 10, 84)),
    ]
    below_threshold = [
        (102, make_numbered_words("b", 0, 74)),
        (103, make_numbered_words("b", 10, 85)),
    ]
    chain = [(220 - n, make_numbered_words("c", 8 * n, 8 * n + 100)) for n in range(12)]
    short_docs = [
        (300, "One TWO"),
        (301, " one\ntwo "),
        (302, "one two three"),
        (303, "É"),
        (304, "é"),
        (305, ""),
    ]
    rows = [
        *make_edge_case_rows(),
        *at_threshold,
        *below_threshold,
        *chain,
        *short_docs,
    ]
    result = sort_rows(find_near_duplicates(make_documents_df(spark, rows)).collect())
    assert result == brute_force_near_duplicates(rows)
    assert {(101, 70, 100, False), (103, 71, 103, True), (220, 96, 209, False)} <= set(
        result
    )


def test_small_blocks_match_brute_force_on_large_clusters_and_shared_passages(
    spark, as_if_large
):
    cluster = [(n, replace_random_words(prose(1, 150), n, n % 6)) for n in range(120)]
    variants = [
        (200 + n, replace_random_words(cluster[6 * n + 5][1], 200 + n, 1))
        for n in range(8)
    ]
    shared_passage_docs = [
        (300 + n, f"{prose(2, 100)} {prose(300 + n // 2, 22)} {n}") for n in range(60)
    ]
    rows = [
        *cluster,
        *variants,
        *shared_passage_docs,
        *[(1000 + n, prose(5, 30)) for n in range(100)],
    ]
    result = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(block_places=5)
    )
    assert sort_rows(result.collect()) == brute_force_near_duplicates(rows)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tiles_per_member = []
    original_map_rows = linking.map_rows

    def map_rows_spy(tiled_df, *args):
        assignments = tiled_df.select("group", "node").collect()
        tiles_per_member.append(len(assignments) / len(set(assignments)))
        return original_map_rows(tiled_df, *args)

    monkeypatch.setattr(linking, "map_rows", map_rows_spy)
    passage = make_numbered_words("p", 0, 100)
    unrelated = [
        (n, f"{passage} {make_numbered_words(f'u{n}x', 0, 33)}") for n in range(1, 150)
    ]
    near_duplicates = [(200 + n, f"{text} again") for n, text in unrelated[:4]]
    at_threshold = [
        (n, f"{passage} {make_numbered_words(f'u{n}x', 0, 32)}")
        for n in range(300, 304)
    ]
    rows = [(0, passage), *unrelated, *near_duplicates, *at_threshold]
    result = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(block_places=8)
    )
    assert sort_rows(result.collect()) == brute_force_near_duplicates(rows)
    assert max(tiles_per_member) < 3


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (3, prose(1, 80)),
        (3, prose(1, 80)),
        (4, replace_random_words(prose(1, 80), 1, 1)),
        (5, None),
        (6, None),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows))
    assert (
        sorted(deduplicated.collect())
        == make_documents_df(spark, [rows[0], *rows[3:]]).collect()
    )


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_duplicate_components_matches_sql(spark, medium_dir):
    assert_equals_sql(
        queries.duplicate_components(spark, medium_dir),
        queries.DUPLICATE_COMPONENTS_SQL,
        medium_dir,
    )
