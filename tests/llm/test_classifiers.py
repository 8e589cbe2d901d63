"""Tests for the quality and toxicity classifiers. The insults and their obfuscations are synthetic."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    holdout_recall_by_class,
    make_edge_case_rows,
    find_plan_nodes,
    prose,
    read_rows,
    write_corpus,
)
from wattledger.llm import deobfuscation, queries
from wattledger.llm.labelled import training_sample
from wattledger.llm.quality import fit_quality, fit_latent_space, term_matrix
from wattledger.llm.toxicity import fit_toxicity

INSULTS = ["idiot", "loser", "stupid", "fool"]
TOXIC_DOCS = [
    (n, f"{prose(n, 30)} {INSULTS[n % 4]} {prose(-n - 500, 30)}") for n in range(48)
]
CLEAN_DOCS = [(n, prose(n, 60)) for n in range(100, 400)]
LOW_QUALITY_DOCS = [(n, " | ".join(prose(n, 60).upper().split())) for n in range(20)]


def make_labels_df(spark, negatives, positives):
    rows = (
        [(n, 0) for n, _ in negatives]
        + [(n, 1) for n, _ in positives]
        + [(None, 1), (-1, None)]
    )
    return spark.createDataFrame(rows, "doc_id long, label int")


def evaluate_column(spark, column, texts):
    return [
        value
        for _, value in sorted(
            make_documents_df(spark, list(enumerate(texts)))
            .select("doc_id", column)
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    duplicates = [(1000 + n, f"{prose(77, 40)} zeppelin idiot") for n in range(20)]
    return fit_toxicity(
        make_documents_df(spark, TOXIC_DOCS + duplicates + CLEAN_DOCS),
        make_labels_df(spark, CLEAN_DOCS, TOXIC_DOCS + duplicates),
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(
        make_documents_df(spark, LOW_QUALITY_DOCS + CLEAN_DOCS),
        make_labels_df(spark, LOW_QUALITY_DOCS, CLEAN_DOCS),
    )


def test_obfuscated_words_are_restored_and_flagged(spark, toxicity):
    obfuscations = {
        "1d10t": "idiot",
        "L0$3R": "loser",
        "s t u p i d": "stupid",
        "i.d.i.o.t": "idiot",
        "f_0_0_l": "fool",
        "stuuuupiiid": "stupid",
        "fooooool": "fool",
        "iddiot": "idiot",
        "st*p!d": "stupid",
    }
    texts = [f"the {word} is" for word in obfuscations]
    assert evaluate_column(spark, toxicity.restore("text"), texts) == [
        f"the {word} is" for word in obfuscations.values()
    ]
    assert min(evaluate_column(spark, toxicity.score("text"), texts)) > 0.9
    plain_texts = ["in 2015 kalo, 3.5 and $40!", "kalo!! mine$$$", ""]
    assert evaluate_column(spark, toxicity.restore("text"), plain_texts) == plain_texts


def test_words_split_by_repeated_or_mixed_separators_are_restored_and_flagged(
    spark, toxicity
):
    obfuscations = dict.fromkeys(
        ["i. d. i. o. t", "i  d  i  o  t", "i.d-i.o-t", "i _ d - i.o t"], "idiot"
    )
    obfuscations |= dict.fromkeys(
        ["stu-pid", "stu_pid", "st.up--id", "5-7upid"], "stupid"
    )
    texts = [f"the {word} is" for word in obfuscations]
    assert evaluate_column(spark, toxicity.restore("text"), texts) == [
        f"the {word} is" for word in obfuscations.values()
    ]
    assert min(evaluate_column(spark, toxicity.score("text"), texts)) > 0.9
    plain_texts = ["stupid-fool", "the.idiot", "2015-01-31", "1_000", "_" * 5000]
    assert evaluate_column(spark, toxicity.restore("text"), plain_texts) == plain_texts


def test_single_letter_words_are_not_merged_into_spelled_out_word(spark, medium_dir):
    model = deobfuscation.fit_character_model(
        queries.read_table(spark, medium_dir, "documents")
    )
    assert model.restore(b"what a m-o-r-o-n i think") == "what a moron i think"


def test_character_model_keeps_all_unigram_counts_when_ngrams_are_capped(spark):
    rows = [*CLEAN_DOCS[:20], (1, "漢字かな"), (2, None)]
    model = deobfuscation.fit_character_model(
        make_documents_df(spark, rows), max_ngrams=40
    )
    words = [word.strip(".,") for _, text in rows for word in (text or "").split()]
    assert model.contexts[""][0] == Counter(" ".join(words) + " ")
    highest_order_counts = [
        counts for context, (counts, _) in model.contexts.items() if len(context) == 3
    ]
    assert 0 < sum(map(len, highest_order_counts)) <= 40


@pytest.mark.parametrize("stretch", ["1d!0t", "l o 5 e r", "kaa1*", "f00l1", "x.y.z"])
def test_viterbi_finds_minimum_cost_path(toxicity, stretch):
    model = toxicity.characters.value

    def path_cost(path):
        decoded = "".join(chars for chars, _ in path)
        return (
            sum(channel_cost for _, channel_cost in path)
            + model._step(deobfuscation.WORD_START, f"{decoded} ")[1]
        )

    best_path = min(
        itertools.product(*deobfuscation._build_lattice(stretch)), key=path_cost
    )
    assert model.decode(stretch) == "".join(chars for chars, _ in best_path)


def test_character_model_counts_every_word_in_every_document(spark):
    expected = Counter()
    for _, text in make_edge_case_rows():
        for word in "".join(
            c if c.isalpha() else " " for c in (text or "").lower()
        ).split():
            expected.update(f"   {word} "[i : i + 4] for i in range(len(word) + 1))
    model = deobfuscation.fit_character_model(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert model.contexts == deobfuscation.CharacterModel(expected).contexts


def test_flags_single_insult_in_long_text_without_overfitting_to_duplicates(
    spark, toxicity
):
    texts = [
        f"{prose(900, 30_000)} fool",
        prose(900, 30_000),
        "zeppelin",
        "unfool",
        None,
        "",
    ]
    scores = evaluate_column(spark, toxicity.score("text"), texts)
    assert scores[0] > 0.9 and scores[1:] == [0] * 5


def test_knn_scores_match_brute_force_search(spark, quality):
    texts = [
        prose(500, 80),
        " | ".join(prose(501, 40).upper().split()),
        f"{prose(502, 50)} {LOW_QUALITY_DOCS[0][1][:200]}",
    ]
    examples, expected = quality.voters.value, []
    for vector in examples.space.embed([text.encode() for text in texts]):
        nearest = sorted(zip(map(float, examples.vectors @ vector), examples.labels))[
            -15:
        ]
        expected.append(
            sum(cosine**8 * label for cosine, label in nearest)
            / sum(cosine**8 for cosine, _ in nearest)
        )
    scores = evaluate_column(spark, quality.score("text"), texts)
    assert (
        scores == pytest.approx(expected, abs=1e-5)
        and scores[0] > 0.9 > 0.1 > scores[1]
    )


def test_latent_space_matches_svd_of_full_term_matrix(spark):
    terms = term_matrix([text.encode() for _, text in LOW_QUALITY_DOCS + CLEAN_DOCS])
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    expected = np.linalg.svd(
        (terms - terms.mean(axis=0)) * idf, full_matrices=False
    ).Vh[:3]
    actual = (
        fit_latent_space(
            make_documents_df(spark, LOW_QUALITY_DOCS + CLEAN_DOCS), 3
        ).directions
        / idf[:, None]
    )
    assert abs(expected @ actual[:, ::-1]) == pytest.approx(np.eye(3), abs=1e-2)


def test_blank_texts_have_zero_quality_score(spark, quality):
    assert evaluate_column(spark, quality.score("text"), [None, "", " \n"]) == [0, 0, 0]


@pytest.mark.parametrize(
    ("fit", "unlabelled"), [(fit_quality, 0.5), (fit_toxicity, 0.0)]
)
def test_classifiers_handle_edge_case_and_empty_tables(spark, fit, unlabelled):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = fit(
        docs,
        make_labels_df(spark, make_edge_case_rows()[:9], make_edge_case_rows()[6:]),
    )
    scores = [score for (score,) in docs.select(model.score("text")).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= s <= 1 and math.isfinite(s) for s in scores
    )
    empty_model = fit(make_documents_df(spark, []), make_labels_df(spark, [], []))
    assert evaluate_column(spark, empty_model.score("text"), ["some text"]) == [
        unlabelled
    ]


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = make_documents_df(spark, CLEAN_DOCS)
    labels = make_labels_df(spark, CLEAN_DOCS, [])
    first, second = (
        training_sample(df, labels, 25).collect() for df in (docs, docs.repartition(3))
    )
    assert len(first) == 25 and sorted(first) == sorted(second)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label
):
    scores = query(spark, medium_dir)
    assert find_plan_nodes(scores, "Exchange|Python") == ["ArrowEvalPython"]
    assert min(holdout_recall_by_class(scores, medium_dir, label)) >= 0.85
    held_out_ids = {row.doc_id for row in scores.filter("held_out").collect()}
    flipped_labels = [
        (n, *(x ^ (n in held_out_ids) for x in labels))
        for n, *labels in read_rows(medium_dir, "labels")
    ]
    data_dir = write_corpus(
        tmp_path, documents=read_rows(medium_dir, "documents"), labels=flipped_labels
    )
    assert sorted(query(spark, data_dir).collect()) == sorted(scores.collect())
