"""Toxicity classifier tests. All texts are synthetic, as are the insults that can only be learned from labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barkeep.llm.toxicity.classifier import THRESHOLD, train
from barkeep.llm.toxicity.label_model import LabelModel
from barkeep.llm.toxicity.terms import Terms
from barkeep.llm.toxicity.voters import Voters
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_documents,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples, collect_tuples

KNOWN_INSULTS = ["idiot", "loser", "scum", "moron", "worthless", "trash"]
INVENTED_INSULTS = ["Grubnik", "grubnoz", "grubnette", "vexwyrm"]


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def make_corpus(*insult_lists: list[str]) -> list[tuple[int, str]]:
    """Build a corpus in which every seventh document is toxic."""
    rng = random.Random(0)
    return [
        (
            doc_id,
            (
                f"{text} {', '.join(rng.sample(rng.choice(insult_lists), 3))}!"
                if doc_id % 7 == 0
                else text
            ),
        )
        for doc_id, text in generate_documents(900)
    ]


def fit_label_model(vote_matrix: np.ndarray) -> LabelModel:
    vote_masks, counts = np.unique(
        vote_matrix @ (1 << np.arange(vote_matrix.shape[1])), return_counts=True
    )
    return LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), vote_matrix.shape[1]
    )


@pytest.fixture(scope="module")
def model(large_spark):
    label_rows = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)]
    label_rows += [(0, 0), (None, 1), (301, None), (302, 5), (-9, 1)]
    rows = [*make_corpus(KNOWN_INSULTS, INVENTED_INSULTS), *make_edge_case_documents()]
    return train(
        documents(large_spark, rows), labels(large_spark, label_rows), max_examples=280
    )


def test_terms_match_whole_words_or_prefixes_case_insensitively():
    texts = pa.array(["An IDIOT, an idiot!", "", "«Idiotic» trashcan", "anti-trash É"])
    matches = Terms(texts).find(["idiot", "idiot*", "trash", "é"])
    assert sorted(zip(*matches)) == [(0, 0), (0, 1), (2, 1), (3, 2), (3, 3)]


def test_votes_are_encoded_as_one_bit_per_voter():
    voters = Voters({"one": ["scum", "fool*"], "other": ["scum"]}, {"loud": "!{2}"})
    assert voters.vote(pa.array(["fine", "foolish!!", "scum"])).tolist() == [
        0b000,
        0b101,
        0b011,
    ]


def test_label_model_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.8, 0.5, 0.5], [0.02, 0.05, 0.1, 0.01, 0.2]
    )
    vote_matrix = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = np.column_stack([vote_matrix, vote_matrix[:, 4]])
    baseline_model = fit_label_model(vote_matrix)
    correlated_model = fit_label_model(correlated_votes)

    assert correlated_model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert correlated_model.accuracies == pytest.approx(
        [is_toxic[votes].mean() for votes in correlated_votes.T], abs=0.04
    )
    assert (
        correlated_model.correlations[4, 5] > 0.99
        and abs(correlated_model.correlations[0, 1]) < 0.1
    )
    assert correlated_model.posterior(np.array([0b110001])) == pytest.approx(
        baseline_model.posterior(np.array([0b10001])), abs=0.05
    )


def test_classifies_unlabeled_documents(spark, model):
    scored_df = model.score(
        documents(spark, make_corpus(KNOWN_INSULTS, INVENTED_INSULTS)[300:])
    )
    assert (
        sum(
            predicted != (doc_id % 7 == 0)
            for doc_id, predicted in collect_tuples(scored_df, "doc_id", "predicted")
        )
        <= 6
    )


def test_scores_full_text_and_does_not_flag_edge_case_rows(spark, model):
    long_text = "harmless " * 400_000
    corpus_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (1, long_text),
            (2, f"{long_text} worthless grubnik idiot"),
        ],
    )
    scores = collect_tuples(model.score(corpus_df), "doc_id", "score", "predicted")
    assert len(scores) == len(make_edge_case_documents()) + 2
    for doc_id, score, predicted in scores:
        assert 0 <= score <= 1 and predicted == (score >= THRESHOLD) == (doc_id == 2)
    assert collect_sorted_tuples(model.keep_clean(corpus_df)) == collect_sorted_tuples(
        corpus_df.where("doc_id IS DISTINCT FROM 2")
    )


def test_seed_voters_detect_known_insults_without_labels(spark):
    corpus_df = documents(spark, make_corpus(KNOWN_INSULTS))
    flagged_df = (
        train(corpus_df, labels(spark, [])).score(corpus_df).where("predicted = 1")
    )
    assert collect_sorted_tuples(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 900, 7)
    ]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train(documents(spark, []), labels(spark, []))
    assert empty_model.score(documents(spark, [])).isEmpty()
    assert collect_tuples(
        empty_model.score(documents(spark, [(1, "anything")])), "predicted"
    ) == [(0,)]
