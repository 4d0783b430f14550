import math
import random
from collections import Counter

import numpy as np
import pytest

import erawise.llm.class_model as class_model
from erawise.llm.class_model import exchange_clusters, score_texts, transition_logs


def made_texts():
    """Sentences of two made-up languages, in which word kinds follow each other."""
    draw, texts = random.Random(4), []
    for i in range(400):
        language = "xy"[i % 2]
        kinds = [[f"{language}{kind}{draw.randrange(40)}" for kind in "abc"] for _ in range(30)]
        texts.append(" ".join(word for kind in kinds for word in kind).capitalize())
    return [*texts, None, "", " \n", "NEW words\x0b here", "\xa0 \x85", "xa1 " * 3000]


@pytest.mark.parametrize("broadcast", [1 << 18, 16])
def test_counts_match_and_the_model_beats_word_counts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", broadcast)
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 8 if broadcast == 16 else 1024)
    texts = made_texts()
    rows = [(i, text, i % 5 > 0, 3) for i, text in enumerate(texts)]
    rows.append(rows[-1])
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learned boolean, row int")).collect()
    words = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, _, learned, _ in rows if learned for w in words[i])
    total, size = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for row in found:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words[row.doc_id]), sum(counts[w] > 0 for w in words[row.doc_id]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    unseen = [r for r in found if not r.learned and r.doc_id < 400]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("broadcast", [1 << 18, 16])
def test_words_get_classes_from_where_they_stand(spark, monkeypatch, broadcast):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", broadcast)
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 8)
    draw = random.Random(5)
    # Two kinds of made-up words take turns; all end alike, and four of each kind are frequent.
    word = lambda kind: f"{kind}{draw.randrange(4) if draw.random() < 0.4 else draw.randrange(4, 60)}ing"
    rows = [(i, " ".join(word("ab"[j % 2]) for j in range(i % 2, 60 + i % 2)), i % 5 > 0) for i in range(400)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learned boolean")).collect()
    unseen = [r for r in found if not r.learned]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.9 * math.log10(2)  # the kind of each word is known beforehand


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string, learned boolean"
    assert score_texts(spark.createDataFrame([], schema)).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def likelihood(pairs, classes):
    member = np.eye(classes.max() + 1)[classes]
    grid = member.T @ pairs @ member
    gain = lambda n: (n * np.log(np.maximum(n, 1))).sum()
    return gain(grid) - gain(grid.sum(0)) - gain(grid.sum(1))


def test_no_single_exchange_improves_the_clusters():
    for seed in range(5):
        pairs = np.random.default_rng(seed).integers(0, 40, (15, 15)).astype(float)
        classes = exchange_clusters(pairs, 4, sweeps=100)
        best = likelihood(pairs, classes)
        assert (classes[:-1] < 3).all() and classes[-1] == 3
        assert best > likelihood(pairs, np.array([*(np.arange(14) % 3), 3]))
        for place in range(14):
            for other in range(3):
                moved = classes.copy()
                moved[place] = other
                assert likelihood(pairs, moved) <= best + 1e-6


def test_transitions_are_probabilities():
    runs = np.random.default_rng(0).integers(0, 5, (6, 6, 6)).astype(float)
    assert np.allclose((10 ** transition_logs(runs)).sum(2), 1)
