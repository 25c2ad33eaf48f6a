import random

import numpy as np
import pytest

from cabstand.llm.cotraining import (
    CoTrainingConfig,
    QualityModel,
    cotrain,
    score_quality,
)
from cabstand.llm.logistic import fit_calibration
from cabstand.operators.frames import create_local_df
from cabstand.sources.tables import read_table
from tests.comparing import assert_rows, rows
from tests.llm.corpus import Doc, make_docs_df, edge_case_docs, random_text

TWO_ROUNDS = CoTrainingConfig(rounds=2, confidence=0.8)


def make_labels_df(spark, labels: list[tuple]):
    return create_local_df(spark, labels, {"doc_id": "bigint", "quality": "int"})


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    """Build synthetic documents. Every third is low quality, detectable by both text and source."""
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(30, 200)) for _ in range(450)]
    return [
        (
            Doc(n, text, source="library")
            if n % 3
            else Doc(n, text.replace(" ", " $ "), source="farm")
        )
        for n, text in enumerate(texts)
    ] + edge_case_docs()


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (None, 1),
        (100, None),
        (101, 0),
        (101, 1),
        (1, 1),
        (10_000, 1),
        (999_999, 0),
    ]
    return make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(90)] + edge_cases)


@pytest.fixture(scope="module")
def trained(spark, docs, labels):
    model, scores_df = cotrain(make_docs_df(spark, docs), labels, TWO_ROUNDS)
    return model, rows(scores_df)


def test_both_views_add_pseudo_labels_and_unlabelled_docs_are_classified_correctly(
    trained,
):
    model, scores = trained
    assert min(model.taught.values()) > 100
    assert all(is_kept == (n % 3 > 0) for n, *_, is_kept in scores if n in range(450))


def test_all_edge_cases_are_scored_and_blank_docs_score_zero(trained, docs):
    _, scores = trained
    assert_rows([row[:1] for row in scores], [doc[:1] for doc in docs])
    assert all(0 <= prob <= 1 for row in scores for prob in row[1:4])
    assert [row[3:] for row in scores if row[0] in (10_000, 10_001, 10_002)] == [
        (0, False)
    ] * 3


def test_scores_are_independent_of_row_order_and_partitioning(
    spark, docs, labels, trained
):
    _, scores_df = cotrain(make_docs_df(spark, docs[::-1], 1), labels, TWO_ROUNDS)
    assert_rows(scores_df, trained[1])


def test_reloaded_model_produces_same_scores(spark, docs, trained, tmp_path):
    model, scores = trained
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model.json"))
    assert_rows(score_quality(make_docs_df(spark, docs), loaded_model), scores)


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_tables):
    docs_df, labels_df = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    config = CoTrainingConfig(max_labelled=400, rounds=2)
    _, scores_df = cotrain(docs_df, labels_df.filter("doc_id % 2 = 0"), config)
    holdout_df = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
        "quality", "score"
    )
    y_true, y_prob = np.array(rows(holdout_df)).T
    assert (y_prob[y_true == 1] >= 0.5).mean() > 0.99 and (
        y_prob[y_true == 0] < 0.5
    ).mean() > 0.95
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.03)


def test_handles_empty_labels_and_empty_corpus(spark):
    empty_labels_df = make_labels_df(spark, [])
    _, scores_df = cotrain(make_docs_df(spark, [Doc(1, "some words")]), empty_labels_df)
    assert_rows(scores_df, [(1, 0.5, 0.5, 0.5, True)])
    assert rows(cotrain(make_docs_df(spark, []), empty_labels_df)[1]) == []


def test_calibration_shrinks_uninformative_scores_to_base_rate():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(0, 10, (4000, 1))
    labels = rng.random(4000) < 0.8
    probs = 1 / (1 + np.exp(-fit_calibration(raw_scores, labels).log_odds(raw_scores)))
    assert 0.7 < probs.min() and probs.max() < 0.9
    assert (
        fit_calibration(raw_scores, np.ones(4000, bool)).log_odds(raw_scores).min() > 0
    )
