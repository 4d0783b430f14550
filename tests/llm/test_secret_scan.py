import random
import re

import numpy as np
import pytest

from erawise.llm.secret_scan import (
    encoded, find_secrets, labelled_findings, pattern_spans, surroundings, candidates, train_network)

# All credentials here are made up for these tests.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 3


def plain_spans(text):
    """The patterns applied literally, one by one."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.A | re.I) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


@pytest.mark.parametrize("text", [
    "", "Password: hunter2", "é🙂 PASSWD = 'correcthorse'", "token: secret: abcdefghij", "ſecret=abcdefghij",
    f"api_key={HEX} apikey: {KEY}", "AKIAAKIA1234 AKIA" + "A" * 12, HEX[:31], HEX[:32] + "g" + HEX, "secret=token=abcdefgh",
])
def test_patterns_hold_literally(text):
    assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text)


def test_patterns_on_random_texts():
    draw = random.Random(8)
    parts = ["token", "secret", "=", ":", " ", '"', "abcdefgh", "AKIA", "0" * 16, "f" * 17, "Z9" * 6, "\n", "é"]
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(14))
        assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text)


def made_text(draw, secret):
    """Filler around a made-up credential or a harmless long number."""
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    value = ("".join(draw.choice("0123456789abcdef") for _ in range(40)) if secret
             else "".join(draw.choice("0123456789") for _ in range(16)))
    return f"{word()} {word()} {'token = ' if secret else ''}{value} {word()}"


def test_the_network_learns_and_adds_what_patterns_miss(spark):
    draw = random.Random(9)
    rows = [(i, made_text(draw, i % 2 == 0), 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    network = train_network(labelled_findings(frame))
    fresh = [(made_text(draw, i % 2 == 0), i % 2 == 0) for i in range(200)]
    codes = encoded([surroundings(t, candidates(t)[0]) for t, _ in fresh])
    found = network.scores(codes) >= network.threshold
    truth = np.array([s for _, s in fresh])
    assert found[truth].mean() >= 0.9 and found[~truth].mean() <= 0.05
    half = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(20))
    short = made_text(draw, False).replace("1", "2") + f" abcdef ghijab {half()}-{half()} cdefgh"  # in no pattern
    odd = [(1, None), (2, ""), (3, short), (3, "x" * 300_000)]
    result = find_secrets(spark.createDataFrame(odd, "doc_id long, text string"), network).collect()
    assert [len(r.spans) for r in result if r.doc_id < 3] == [0, 0]
    assert any(s.kind == "network" for r in result for s in r.spans)


def test_every_part_of_a_long_token_is_read(spark):
    class Counting:
        """Stands in for the network: sure of 20 letters Z in one piece."""
        threshold = 0.5

        def scores(self, codes):
            return ((codes == ord("Z")).sum(1) >= 20).astype(float)

    tokens = ["x1" * 100, *("x1" * (n // 2) + "Z" * 20 + "x1" * (90 - n // 2) for n in range(0, 181, 6))]
    rows = list(enumerate(f"{token} end" for token in tokens))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), Counting()).collect()
    assert [len(r.spans) for r in sorted(found)] == [0] + [1] * (len(rows) - 1)


def test_a_secret_without_digits_is_found(spark):
    draw = random.Random(11)
    letters = "BCDFGHJKLMNPQRSTVWXZbcdfghjkmnpqrstvwxz"
    key = lambda: "".join(draw.choice(letters) for _ in range(24))  # made-up credentials
    long_word = lambda: "".join(draw.choice(["ta", "ri", "no", "me", "lu"]) for _ in range(10))
    rows = [(i, f"abc {'token: ' + key() if i % 2 else long_word()} def") for i in range(600)]
    network = train_network(labelled_findings(spark.createDataFrame(rows, "doc_id long, text string")))
    fresh = [(i, f"abc {key() if i % 2 else long_word()} def") for i in range(100)]
    found = find_secrets(spark.createDataFrame(fresh, "doc_id long, text string"), network).collect()
    assert sum(len(r.spans) for r in found if r.doc_id % 2) >= 40
    assert sum(len(r.spans) for r in found if r.doc_id % 2 == 0) <= 5


def test_rare_secrets_are_learned_from_all_texts(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", """case when id % 3000 = 0
        then concat('token=', sha2(string(id), 256)) else concat('number ', 1000000000000000 + id) end as text""")
    found = labelled_findings(rows, most_findings=200)
    assert sum(secret for _, secret in found) >= 20 and sum(not secret for _, secret in found) == 100
    assert train_network(found) is not None


def test_without_findings_only_patterns_are_used(spark):
    frame = spark.createDataFrame([(1, f"token={HEX}")], "doc_id long, text string")
    assert train_network(labelled_findings(frame)) is None
    assert [s.kind for s in find_secrets(frame, None).first().spans] == ["assign", "hex"]
    assert find_secrets(frame.limit(0), None).count() == 0
