from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    find_plan_nodes,
    prose,
    find_component_roots,
    sort_rows,
)
from wattledger.llm import spot_signatures as matching
from wattledger.llm.spot_signatures import (
    ANCHORS,
    likeness,
    find_similar_documents,
    find_duplicate_groups,
    spot_signatures,
)

NEAR_DUPLICATE_DOCS = [
    (100 * f + n, replace_random_words(prose(f, 60 + 25 * f + 3 * n), n, n))
    for f in range(1, 5)
    for n in range(14)
]


def reference_spot_signatures(
    text: str | None, chain_length: int = 2, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchor_positions = [i for i, word in enumerate(words) if word in ANCHORS] or range(
        len(words)
    )
    following_words = (
        [word for word in words[i + 1 : i + 60] if word not in ANCHORS]
        for i in anchor_positions
    )
    return frozenset(
        (words[i], *rest[distance - 1 :: distance][:chain_length])
        for i, rest in zip(anchor_positions, following_words)
    )


def brute_force_classes_and_edges(
    rows: list[tuple], threshold: float
) -> tuple[list[tuple], list[tuple]]:
    """Return each row's equivalence class and the edges between classes that meet the Jaccard threshold."""
    classes = {}
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and reference_spot_signatures(row[1])
    ):
        classes.setdefault(reference_spot_signatures(text), doc_id)
    pairs = [
        (x, y, len(a & b) / len(a | b))
        for (a, x), (b, y) in combinations(classes.items(), 2)
    ]
    return [(n, classes.get(reference_spot_signatures(text), n)) for n, text in rows], [
        p for p in pairs if p[2] >= threshold
    ]


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signatures_match_reference_implementation(spark, chain, distance):
    rows = [
        *make_edge_case_rows(),
        *NEAR_DUPLICATE_DOCS[:6],
        (900, "The RALLY, to kick off a weeklong campaign"),
        (901, "the of"),
    ]
    result = make_documents_df(spark, rows).select(
        "text", spot_signatures("text", chain=chain, distance=distance)
    )
    signature_sets = [
        (reference_spot_signatures(text, chain, distance), set(hashes))
        for text, hashes in result.collect()
    ]
    assert all(len(expected) == len(actual) for expected, actual in signature_sets)
    assert all(
        len(a & b) == len(x & y) for (a, x), (b, y) in combinations(signature_sets, 2)
    )


def test_similarity_is_jaccard_unless_pruned_by_size_filter(spark):
    pairs = [([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1], [1, 2, 3, 4])]
    pairs_df = spark.createDataFrame(pairs, "a array<int>, b array<int>")
    actual = pairs_df.select(
        likeness("a", "b"), likeness(F.col("a"), F.col("b"), at_least=0.5)
    ).collect()
    assert list(map(tuple, actual)) == [(0.5, 0.5), (1, 1), (0, 0), (0.25, 0)]


@pytest.mark.parametrize(("threshold", "block"), [(0.5, 512), (0.75, 512), (0.5, 2)])
def test_similar_pairs_match_brute_force(spark, as_if_large, threshold, block):
    rows = [
        *make_edge_case_rows(),
        *NEAR_DUPLICATE_DOCS,
        *[(1000 + n, NEAR_DUPLICATE_DOCS[3][1]) for n in range(40)],
    ]
    expected_members, expected_edges = brute_force_classes_and_edges(rows, threshold)
    members, edges = find_similar_documents(
        make_documents_df(spark, rows), threshold, block
    )
    assert not find_plan_nodes(edges, "Python|Arrow|Pandas|Cartesian|NestedLoop")
    assert sort_rows(members.collect()) == sort_rows(expected_members)
    assert sort_rows(edges.collect()) == sort_rows(expected_edges) != []


def test_duplicate_groups_are_connected_components_of_all_matches(spark, as_if_large):
    words = prose(9, 700).split()
    chain = [
        (2000 + 7 * n % 30, " ".join(words[15 * n : 15 * n + 200])) for n in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *NEAR_DUPLICATE_DOCS,
        *chain,
        *[(1000 + n, NEAR_DUPLICATE_DOCS[3][1]) for n in range(40)],
    ]
    members, edges = brute_force_classes_and_edges(rows, 0.75)
    roots = find_component_roots(edge[:2] for edge in edges)
    actual = find_duplicate_groups(make_documents_df(spark, rows), block=2).collect()
    assert sort_rows(actual) == sort_rows(
        (n, roots.get(class_id, class_id)) for n, class_id in members
    )


def test_groups_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_verify = matching._verified

    def verify_spy(pairs, *args):
        comparison_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(matching, "_verified", verify_spy)
    cluster = [(n, f"{prose(1, 200)} the copy {n}") for n in range(300)]
    assert {
        row.group_id
        for row in find_duplicate_groups(make_documents_df(spark, cluster)).collect()
    } == {0}
    assert sum(comparison_counts) < 2 * len(cluster)


def test_empty_table_has_no_matches(spark):
    assert [
        result.count()
        for result in find_similar_documents(make_documents_df(spark, []))
    ] == [0, 0]
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()
