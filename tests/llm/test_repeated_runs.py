import hashlib
import random
import re

import numpy as np
import pytest

from erawise.llm.repeated_runs import find_runs, repeated_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(words, least):
    """Every stretch of matches at each distance, kept if no smaller period covers it."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def as_rows(runs):
    return list(zip(*(column.tolist() for column in runs)))


def fibonacci(length):
    one, two = [0], [0, 1]
    while len(two) < length:
        one, two = two, two + one
    return two[:length]


def thue_morse(length):
    return [bin(i).count("1") % 2 for i in range(length)]


@pytest.mark.parametrize("least", [2, 3, 5, 12, 20])
def test_runs_equal_a_search_of_every_period(least):
    draw = random.Random(least)
    texts = [[draw.randrange(letters) for _ in range(draw.randrange(90))] for letters in (1, 2, 2, 3, 5) for _ in range(40)]
    for _ in range(60):  # periodic parts between other words
        text = []
        while len(text) < 120:
            part = [draw.randrange(4) for _ in range(draw.randrange(1, 25))]
            text += (part * draw.randrange(1, 6))[:draw.randrange(1, 80)]
        texts.append(text)
    texts += [fibonacci(300), thue_morse(300), [0] * 200, ([0] * 20 + [1]) * 9]
    for text in texts:
        assert as_rows(find_runs(np.array(text, np.int64), least)) == by_hand(text, least), text


def test_long_texts():
    assert as_rows(find_runs(np.zeros(1_000_000, np.int64))) == [(0, 1_000_000, 1)]
    assert as_rows(find_runs(np.arange(300_000) % 100_000)) == [(0, 300_000, 100_000)]
    # This sequence holds no stretch that is longer than two of its periods.
    runs = find_runs(np.array(thue_morse(1 << 14), np.int64))
    assert (runs.length == 2 * runs.period).all() and len(runs.start)


def test_each_text_by_itself(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b " * 40, "a b " * 40, "x " * 11, "x " * 12, "x\x0b" * 13 + "y\x1cz \x85 é",
             "A a " * 9 + "a a", "w " * 40_000]
    for _ in range(300):
        line = " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 9)))
        texts.append(" ".join(draw.choice("abc") for _ in range(draw.randrange(30))) + "  " + (line + "\n") * draw.randrange(6))
    rows = [(None if i % 40 == 3 else i // 2, text, "x") for i, text in enumerate(texts)]
    found = repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    expected = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else by_hand(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    digests = []
    for doc_id, _, runs, collapsed in expected:
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests.append((doc_id, len(runs), start, length, period, length and 1000 * length // period,
                        hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest()))
    assert sorted(map(tuple, run_digests(found).collect()), key=str) == sorted(digests, key=str)


def test_no_texts(spark):
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
