"""Tests for the toxicity cues learned in training. The insults and all other words are synthetic test data."""

import itertools

from tests.llm.corpora import make_documents_df, prose
from tests.llm.test_classifiers import (
    CLEAN_DOCS,
    INSULTS,
    TOXIC_DOCS,
    evaluate_column,
    make_labels_df,
)
from wattledger.llm.toxicity import fit_toxicity

RARE_WORDS = list(
    map("".join, itertools.product("bcghjqwxyz", "aeiou", "bcghjqwxyz", "aeiou", "kp"))
)


def test_duplicates_of_long_toxic_document_do_not_change_model(spark):
    def fit_with_copies(num_copies: int):
        toxic_docs = TOXIC_DOCS + [
            (1000 + n, " ".join([*RARE_WORDS, "idiot"])) for n in range(num_copies)
        ]
        return fit_toxicity(
            make_documents_df(spark, toxic_docs + CLEAN_DOCS),
            make_labels_df(spark, CLEAN_DOCS, toxic_docs),
        )

    model = fit_with_copies(200)
    scores = evaluate_column(spark, model.score("text"), [*INSULTS, RARE_WORDS[0]])
    assert min(scores[:-1]) > 0.9 and scores[-1] == 0
    baseline_model = fit_with_copies(1)
    assert model.lexicon.weights == baseline_model.lexicon.weights
    assert (model.intercept, model.slope) == (
        baseline_model.intercept,
        baseline_model.slope,
    )


def test_learns_all_significant_cues_without_truncation(spark):
    strides = [1, 3, 7, 9, 11, 13, 17, 19, 21, 23, 27, 29, 31, 33, 37, 39]
    toxic_docs = [
        (stride, " ".join(RARE_WORDS[i * stride % 5000] for i in range(5000)))
        for stride in strides
    ]
    clean_docs = [(n, prose(n, 3000)) for n in range(100, 200)]
    model = fit_toxicity(
        make_documents_df(spark, toxic_docs + clean_docs),
        make_labels_df(spark, clean_docs, toxic_docs),
    )
    assert len(model.lexicon.weights.keys() & RARE_WORDS) == 5000
