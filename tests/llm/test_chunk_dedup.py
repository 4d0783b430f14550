from collections import defaultdict
from hashlib import sha256

import pytest

from erawise.llm.chunk_dedup import chunks, exact_duplicates, misleading_identifiers

SCHEMA = "doc_id long, text string, keep_id string, recipe int"
LONG = "".join(f"Sentence number {i} of a long text. " for i in range(2000))


@pytest.mark.parametrize("rows", [
    [],
    [(1, None), (2, ""), (3, " "), (4, "a"), (5, "a"), (6, "A"), (7, "a ")],
    [(1, LONG), (2, LONG), (3, LONG + "x"), (4, "x" + LONG), (5, "y" * 20000), (6, "y" * 20000)],
    [(i, "same text") for i in range(300)] + [(1000, "other"), (1000, "other")],
])
def test_groups_match_a_plain_grouping(spark, rows):
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                       sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, exact_duplicates(frame).collect())) == expected


def test_chunks_join_to_the_text_and_follow_the_content(spark):
    frame = spark.createDataFrame([(1, LONG), (2, "Put before. " + LONG)], "id int, text string")
    one, two = (row[0] for row in frame.orderBy("id").select(chunks(frame.text)).collect())
    assert "".join(one) == LONG
    assert max(map(len, one)) <= 4098
    assert len(set(one) & set(two)) > len(one) / 2


def test_an_identifier_of_two_chunks_is_noticed(spark):
    recipes = spark.createDataFrame(
        [([(1, b"a"), (2, b"b")],), ([(1, b"a"), (2, b"c")],)],
        "parts array<struct<chunk_id:long,digest:binary>>")
    assert [row[0] for row in misleading_identifiers(recipes).collect()] == [2]
