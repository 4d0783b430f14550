import random
from collections import defaultdict

from erawise.llm.source_mix import apportion, mix_sources


def shared_targets(sizes, weights, most):
    """Share by weight, stop sources at their limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while excess > 1e-6:
        below = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        step = excess / sum(weight[s] for s in below)
        for s in below:
            target[s] += step * weight[s]
        excess = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
    return target


def test_sources_come_near_their_targets(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "b", "b", "b", "b", "b", None, "Z", "é"]),
             draw.choice([None, "", " \n"]) if i % 50 == 0 else "w " * draw.randrange(1, 300), "x")
            for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    result = mix_sources(frame, shard_documents=100, block_words=16).collect()
    again = mix_sources(frame.repartition(7), shard_documents=100, block_words=16).collect()
    assert sorted(map(tuple, result), key=str) == sorted(map(tuple, again), key=str)
    assert len(result) == len(rows)
    size, taken, whole, stated = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for row in result:
        size[row.source] += row["size"]
        taken[row.source] += row.taken
        whole[row.source] += row.copies * row["size"]
        stated[row.source] = row.target
        assert 0 <= row.taken <= 3 * row["size"] and row.copies <= 3
    for source, target in shared_targets(size, [5, 2, 1], 3).items():
        assert abs(stated[source] - target) < 1e-3
        assert abs(taken[source] - target) <= 16 * 10
        assert abs(whole[source] - target) <= 300 * 10


def test_tiny_sources_beside_a_large_one(spark):
    rows = [(i, "big", "w " * 214) for i in range(200)] + [(1000 + i, f"s{i:03}", "w " * 12) for i in range(200)]
    taken, targets = defaultdict(int), {}
    for row in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        taken[row.source] += row.taken
        targets[row.source] = row.target
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 2), source


def test_apportionment_matches_dealing_seats_one_by_one(spark):
    draw = random.Random(3)
    rows = [(g, p, draw.choice([0, 1, 5, draw.randrange(10_000)]), seats)
            for g, seats in enumerate([0, 1, 3, 50, 1000]) for p in range(12)]
    frame = spark.createDataFrame(rows, "g int, p int, share long, seats long")
    found = {(r.g, r.p): r.won for r in apportion(frame, ["g"], "p", "share", "seats", "won").collect()}
    for g in range(5):
        own = [r for r in rows if r[0] == g]
        won = dict.fromkeys(range(12), 0)
        for _ in range(own[0][3]):
            best = max(own, key=lambda r: (r[2] / (2 * won[r[1]] + 1), -r[1]))
            won[best[1]] += 1
        assert {p: found[g, p] for p in won} == won


def test_nothing_to_mix(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    empty = mix_sources(spark.createDataFrame([(1, None, None), (2, "a", "")], schema)).collect()
    assert [(r.taken, r.copies) for r in empty] == [(0, 0), (0, 0)]
