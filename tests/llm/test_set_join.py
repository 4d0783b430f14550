import random

import pytest

import erawise.llm.linking as linking
import erawise.llm.set_join as set_join
from erawise.llm.set_join import runs_for, similar_texts


def made_texts(seed):
    """Random texts, each with copies in which a growing share of words is replaced."""
    draw = random.Random(seed)
    word = lambda: "w%d" % draw.randrange(5000)
    texts = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 6, 40, 200, 900]))]
        texts.append(base)
        for changes in (0, 1, 2, 5, 12):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = word()
            texts.append(copy)
    hot = [word() for _ in range(300)]
    for _ in range(60):
        copy = list(hot)
        copy[draw.randrange(300)] = word()
        texts.append(copy)
    return [" ".join(t) for t in texts]


def compared(rows):
    """Classes and links by comparing every text with every other."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9
    near = [[j for j in range(len(rows)) if j != i and linked(sets[i], sets[j])] for i in range(len(rows))]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(rows))]
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[label[i]] = min(doc_id, lowest.get(label[i], doc_id))
    return sorted((rows[i][0], lowest[label[i]], len(near[i])) for i in range(len(rows)))


@pytest.mark.parametrize("block", [1024, 20])
def test_links_and_classes_match_comparing_all_texts(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block)
    texts = made_texts(block)
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2003, "one")]
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in rows],
                                  "doc_id long, text string, size int, row string")
    found = similar_texts(frame).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == compared(rows)
    assert all(r.doc_id == r.class_id for r in found if r.kept)
    classes = [r.class_id for r in found if r.kept]
    assert sorted(classes) == sorted({r.class_id for r in found} | {2003})


def test_a_common_passage_brings_few_texts_together(spark, monkeypatch):
    draw, largest = random.Random(9), []
    candidate_groups = linking.candidate_groups

    def counted(*given):
        groups = candidate_groups(*given)
        largest.append(groups.groupBy("component").count().agg({"count": "max"}).first()[0])
        return groups

    monkeypatch.setattr(linking, "candidate_groups", counted)
    monkeypatch.setattr(linking, "LARGE", 50)
    passage = [f"p{i}" for i in range(80)]
    for count in (1000, 4000):
        rows = [(i, " ".join([f"w{draw.randrange(10**6)}" for _ in range(120)] + passage)) for i in range(count)]
        rows.append((count, rows[0][1] + " more"))
        found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(r.doc_id for r in found if r.n_links) == [0, count]
    assert max(largest) <= 50


def test_a_group_of_near_copies_is_not_hashed_again(spark, monkeypatch):
    draw, hashed_again = random.Random(4), []
    longer_paths = set_join.longer_paths
    monkeypatch.setattr(set_join, "longer_paths", lambda sets, *rest: hashed_again.append(sets.count()) or longer_paths(sets, *rest))
    monkeypatch.setattr(linking, "LARGE", 50)
    hot = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(120):
        copy = list(hot)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(200)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == compared(rows)
    assert not hashed_again


def test_extra_columns_are_kept_and_copies_without_ids_go(spark):
    frame = spark.createDataFrame([(None, "a b c", 1), (None, "a b c", 2), (4, "d e f", 3), (4, "d e f", 4), (4, "g", 5)],
                                  "doc_id long, text string, place long")
    found = similar_texts(frame, keys=["place"]).collect()
    assert sorted(r.place for r in found) == [1, 2, 3, 4, 5]
    assert sorted(r.place > 2 for r in found if r.kept) == [False, True, True]


def test_no_texts(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_grow_with_recall_and_depth():
    assert runs_for(0.5, 1) == 1 < runs_for(0.99, 1) < runs_for(0.99, 3) < runs_for(0.999, 3)
