"""End-to-end tests for the corpus pipeline. The insults are synthetic test data."""

import pytest

import corpus_pipeline
from tests.helpers import read_latest_report
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    prose,
    write_corpus,
)

CLEAN_DOCS = [(n, prose(n, 80)) for n in range(200)]
TOXIC_DOCS = [(n, f"{prose(n, 80)} idiot") for n in range(200, 230)]
LOW_QUALITY_DOCS = [
    (n, "### ".join(prose(n, 80).upper().split())) for n in range(230, 260)
]
BENCHMARK_ITEM = prose(999, 25)


def test_each_stage_removes_expected_documents_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    injected_docs = [
        (300, f"{prose(300, 500)} 1 d 1 0 t"),
        (301, "### ".join(prose(301, 50).upper().split())),
        (302, CLEAN_DOCS[0][1]),
        (303, replace_random_words(CLEAN_DOCS[1][1], 1, 1)),
        (304, f"{prose(304, 60)} {BENCHMARK_ITEM}"),
        (305, BENCHMARK_ITEM),
    ]
    labels = [(n, int(n < 230), int(200 <= n < 230)) for n in range(260)]
    data_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS + injected_docs,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    remaining_ids = {
        n for n, _ in CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS + injected_docs
    }
    removed_ids_by_stage = [
        {*range(200, 230), 300},
        {*range(230, 260), 301},
        {302, 303},
        {305},
        set(),
    ]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        remaining_ids -= removed_ids
        assert (
            set(read_latest_report(f"{tmp_path}/out/{name}").doc_id) == remaining_ids
        ), name
    cleaned = read_latest_report(f"{tmp_path}/out/decontamination")
    assert dict(zip(cleaned.doc_id, cleaned.text)) == dict(
        [*CLEAN_DOCS, (304, prose(304, 60))]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    ) == sorted(packed.collect())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(make_edge_case_rows(), [16, 12, 15, 16]), ([], [0] * 4)],
    ids=["odd", "empty"],
)
def test_every_stage_handles_edge_case_and_empty_tables(
    spark, tmp_path, rows, expected
):
    data_dir = write_corpus(tmp_path, labels=[(8, 1, 0), (9, None, None)])
    docs = make_documents_df(spark, rows)
    *filtered, packed = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [result.count() for result in filtered] == expected
    assert packed.filter("piece = 0").count() == len(rows)
