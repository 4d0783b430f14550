import random

import numpy as np

from erawise.llm.quality_labels import estimate_accuracies, posterior, rate_texts, train_model


def made_texts(count):
    """Made-up texts: plain ones, and poor ones of three kinds."""
    draw, rows = random.Random(6), []
    for i in range(count):
        words = ["".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randrange(3, 10)))
                 for _ in range(draw.randrange(20, 300))]
        kind = i % 10
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w + draw.choice(["***", "$$$", "%%%"]) for w in words]
        elif kind == 2:
            words = [w for w in words[:20] for _ in range(15)]
        rows.append((i, " ".join(words), kind > 2))
    return rows


def test_texts_are_rated_without_labels(spark):
    rows = made_texts(1500)
    frame = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    kept = {r.doc_id: r.kept for r in rate_texts(frame, train_model(frame.where("doc_id < 1000"))).collect()}
    unseen = [(kept[i], good) for i, _, good in rows if i >= 1000]
    assert sum(k == good for k, good in unseen) >= 0.95 * len(unseen)
    assert sum(k for k, good in unseen if good) >= 0.99 * sum(good for _, good in unseen)


def test_odd_texts(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (3, "a"), (4, "b c " * 200_000)], schema)
    assert rate_texts(empty, train_model(empty)).count() == 0
    assert all(0 <= r.score <= 1 for r in rate_texts(rows, train_model(rows)).collect())


def test_accuracies_are_recovered_from_agreement():
    draw = np.random.default_rng(1)
    good = draw.random(40_000) < 0.75
    rights = [0.95, 0.9, 0.8, 0.7]
    votes = np.array([np.where(draw.random(len(good)) < right, good, ~good) + 1 for right in rights]).T
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, accuracy = estimate_accuracies(patterns, counts.astype(float))
    assert abs(prior - 0.75) < 0.02
    assert np.allclose(accuracy[:, 1, 2], rights, atol=0.03)
    assert posterior(np.array([[2, 2, 2, 2]]), prior, accuracy)[0] > 0.99
