from tests.llm.corpora import make_documents_df
from wattledger.llm.labelled import training_sample


def test_orphaned_and_duplicate_labels_do_not_count_toward_sample_size(spark):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(20)])
    labels = spark.createDataFrame(
        [(n // 2, n % 2) for n in range(4000)], "doc_id long, label int"
    )
    full_sample = training_sample(docs, labels, 20).select("doc_id", "label").collect()
    assert sorted(full_sample) == [(n, 1) for n in range(20)]
    assert training_sample(docs, labels, 8).count() == 8
