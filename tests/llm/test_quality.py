"""Tests for k-nearest-neighbour quality scoring against a reference computation and on held-out documents."""

import numpy as np
import pytest

from mainsight.llm import queries
from mainsight.llm.quality import QualityModel, fit_quality_model, with_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_vote_weights_nearest_labels_by_cosine_similarity():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(70, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    model = QualityModel(
        np.eye(6), points[:50], rng.integers(0, 2, 50), n_neighbours=5, sharpness=2
    )
    for point, score in zip(points[50:], model.vote(points[50:]), strict=True):
        similarities, labels = np.array(
            sorted(zip(model.examples @ point, model.labels, strict=True))[-5:]
        ).T
        assert score == pytest.approx(
            np.average(labels, weights=similarities**2), abs=1e-8
        )


def test_vote_includes_all_ties_with_kth_neighbour():
    model = QualityModel(
        np.eye(2),
        np.array([[1.0, 0.0]] * 4),
        np.array([1, 0, 0, 0]),
        n_neighbours=1,
        sharpness=1,
    )
    assert model.vote(np.array([[1.0, 0.0]])).tolist() == [0.25]


def test_scores_unseen_and_edge_case_texts(spark):
    train_rows = [
        (
            n,
            (
                generate_prose(n, 60 + n)
                if n % 3
                else generate_low_quality_text(n, 60 + n)
            ),
        )
        for n in range(150)
    ] + [(150, None), (1, generate_prose(1, 61))]
    label_rows = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (150, 0),
        (1, 1),
        (2, None),
        (999, 1),
        (None, 1),
    ]
    docs = with_conflicting_columns(documents(spark, train_rows))
    labels_df = with_conflicting_columns(make_labels_df(spark, label_rows))
    model = fit_quality_model(docs, labels_df, max_examples=100)
    assert len(model.labels) == 100

    high_quality_texts = [generate_prose(seed, 90) for seed in range(500, 520)] + [
        generate_prose(9, 200_000),
        generate_prose(500, 90),
    ]
    texts = [
        *high_quality_texts,
        *(generate_low_quality_text(seed, 90) for seed in range(500, 520)),
        *EDGE_CASE_TEXTS,
    ]
    rows = with_quality(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    ).collect()
    scores = [row.score for row in sorted(rows)]
    assert (
        min(scores[:22]) > 0.9 and max(scores[22:42]) < 0.1 and scores[0] == scores[21]
    )
    assert scores[42:45] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, [(1, 1)]))
    scored_df = with_quality(documents(spark, [(1, "a"), (None, None)]), model)
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]
    assert with_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "labels")
    rows = (
        queries.quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
