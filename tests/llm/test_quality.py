"""Test quality scoring on held-out texts. The low-quality samples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    read_rows,
)
from tests.rows import frame, values
from tickerloom.llm.quality import (
    fit_quality_model,
    score_quality,
    vectorize_texts,
    predict_weighted_knn,
)
from tickerloom.llm.queries import quality_scores


def make_sample_text(seed, n_words=80):
    """Return prose for an even seed, or one of three kinds of low-quality text for an odd seed."""
    text = random_text(seed, n_words)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:2]} " * n_words,
    ]
    return low_quality_texts[seed % 3] if seed % 2 else text


def labels(spark, rows):
    return frame(spark, rows, "doc_id long, quality int")


def test_knn_weights_votes_by_similarity_and_includes_ties():
    cosines = np.array(
        [[0.9, 0.3, 0.1, 0.2], [0.5, 0.5, 0.5, 0], [0.4, -1, -1, 0], [0, 0, -1, 0]]
    )
    scores = predict_weighted_knn(
        cosines, np.array([1.0, 0, 0, 0]), neighbours=2, power=2
    )
    assert scores == pytest.approx([75 / 76, 1 / 3, 1, 0.25])


def test_quality_is_classified_from_full_text(spark):
    rows = [*((n, make_sample_text(n)) for n in range(300)), *make_edge_case_rows()]
    rows += [
        (301, f"{make_sample_text(0, 3000)} {make_sample_text(3, 100_000)}"),
        (302, make_sample_text(2, 2000)),
    ]
    label_rows = [(n, 1 - n % 2) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 0),
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, labels(spark, [*label_rows, (9003, 1)]), max_examples=200
    )
    assert model.vectors.shape == (200, 32)

    scored_df = score_quality(docs_df, model)
    actual = values(scored_df, "doc_id", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert all(round(score) == 1 - n % 2 for n, score in actual if n in range(240, 303))
    assert_extra_columns_preserved(scored_df)


def test_default_scores_for_empty_texts_and_missing_labels(spark):
    docs_df = documents(
        spark, [(1, ""), (2, None), (3, "Some words."), (3, "Some words.")]
    )
    model = fit_quality_model(docs_df, labels(spark, [(1, 0), (3, 1)]))
    assert len(model.labels) == 2
    assert values(score_quality(docs_df, model), "score") == [(0,), (0,), (1,), (1,)]
    untrained_model = fit_quality_model(docs_df, labels(spark, []))
    assert values(score_quality(docs_df, untrained_model), "score") == [
        (0,),
        (0,),
        (0.5,),
        (0.5,),
    ]
    for label_rows, expected in (
        ([(3, 1)], [0, 0, 1, 1]),
        ([(2, 1), (3, 1)], [1, 1, 1, 1]),
    ):
        scored_df = score_quality(
            docs_df, fit_quality_model(docs_df, labels(spark, label_rows))
        )
        assert [score for (score,) in values(scored_df, "score")] == expected


def test_scores_match_brute_force_weighted_knn(spark):
    texts = [
        f"{make_sample_text(n, 5 + n % 40)} {make_sample_text(n + 1, n % 23)}"
        for n in range(400)
    ]
    train_labels = [int(n % 7 in (0, 2, 3, 4)) for n in range(90)]
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(docs_df, labels(spark, [*enumerate(train_labels)]))
    latent_vectors = [
        vectorize_texts(pa.array([text]))[0].astype(float) @ model.projection
        for text in texts
    ]
    unit_vectors = [vector / np.linalg.norm(vector) for vector in latent_vectors]

    def predict_score(n, train_ids, power):
        nearest = sorted(
            ((unit_vectors[n] @ unit_vectors[m], train_labels[m]) for m in train_ids),
            reverse=True,
        )[:15]
        weighted = [
            (cosine / (1.05 - cosine) ** power, label) for cosine, label in nearest
        ]
        return sum(w * label for w, label in weighted) / sum(w for w, _ in weighted)

    def leave_one_out_error(power):
        return sum(
            (predict_score(n, {*range(90)} - {n}, power) - train_labels[n]) ** 2
            for n in range(90)
        )

    assert model.distance_power == min(range(4), key=leave_one_out_error)
    expected = {
        n: predict_score(n, range(90), model.distance_power) for n in range(400)
    }
    actual = dict(values(score_quality(docs_df, model), "doc_id", "score"))
    assert actual == pytest.approx(expected, abs=1e-4)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, data_root, make_corpus
):
    rows, label_rows = (
        read_rows(data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    holdout_labels = {
        r["doc_id"]: r["quality"]
        for r in label_rows
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    flipped_labels = [
        (r["doc_id"], r["quality"] ^ (r["doc_id"] in holdout_labels))
        for r in label_rows
    ]
    actual = values(
        quality_scores(spark, make_corpus(documents=rows, labels=flipped_labels))
    )
    assert actual == values(quality_scores(spark, str(data_root / "sf0.1")))
    assert len(actual) == len(rows)
    outcomes = [
        (holdout_labels[n], predicted)
        for n, held_out, _, predicted in actual
        if n in holdout_labels
    ]
    assert outcomes.count((0, 0)) > 0.95 * list(holdout_labels.values()).count(0)
    assert outcomes.count((1, 1)) > 0.98 * list(holdout_labels.values()).count(1)
