import numpy as np
import pytest

import erawise.llm.linking as linking
import erawise.llm.vector_links as vector_links
from erawise.llm.vector_links import close_embeddings, hadamard


def expected(rows, cosine=0.95):
    """Links and classes by comparing all pairs."""
    sound = lambda v: v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, float) / np.linalg.norm(v) if sound(v) else None for _, v in rows]
    near = [[j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in range(len(rows))]
    label = [i for i, _ in rows]
    for _ in range(30):
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((rows[i][0], len(near[i]), label[i]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [1024, 20])
def test_links_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    draw = np.random.default_rng(block)
    centres = draw.normal(size=(40, 24))
    vectors = [c + draw.normal(size=24) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.15)]
    vectors += [centres[0] * 3 + draw.normal(size=24) * 0.1 for _ in range(60)]
    rows = [(i * 13 % 997, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [None] + [1.0] * 23), (2004, [float("nan")] * 24),
             (2005, [float("inf")] + [1.0] * 23), (2006, [1.0]), (2007, [2.0]), (2008, [1.0, 0.0]), (2006, [1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, row int")
    found = close_embeddings(frame).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_lone_pairs_near_the_limit_are_found_in_wide_vectors(spark):
    draw = np.random.default_rng(6)
    one, other = draw.normal(size=(2, 2000, 512))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other *= np.sqrt(1 - 0.9501 ** 2) / np.linalg.norm(other, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([one, 0.9501 * one + other]).tolist()))
    found = close_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1").count() >= 2 * 1994  # of 2 * 2000, at a recall of 0.999


def test_vectors_that_all_lean_one_way_rarely_meet(spark, monkeypatch):
    draw, largest = np.random.default_rng(8), []
    candidate_groups = linking.candidate_groups

    def counted(*given):
        groups = candidate_groups(*given)
        largest.append(groups.groupBy("component").count().agg({"count": "max"}).first()[0])
        return groups

    monkeypatch.setattr(linking, "candidate_groups", counted)
    monkeypatch.setattr(linking, "LARGE", 50)
    for count in (2000, 8000):
        vectors = draw.normal(size=(count, 64)) + draw.normal(size=64) * 0.65  # an average cosine of 0.3
        vectors[1] = vectors[0] * 2
        vectors[2] = vectors[0] + draw.normal(size=64) * 0.1
        frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
        found = close_embeddings(frame).where("n_links > 0").collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(0, 2, 0), (1, 2, 0), (2, 2, 0)]
    assert max(largest) <= 50


def test_no_vectors(spark):
    assert close_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_the_transform_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)
