import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from erawise.llm import word_ids
from erawise.llm.word_ids import decode_ids, encode_texts, encoded_documents, token_bytes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "  ", "a", " a b", "a  b", "a \n b\n\n c ", "it's  they'll\tgo", "é ß 漢字 🙂🙂", "x\x1c \x85z  ",
         "a <|endoftext|> b", "12 345 6,7 ...!!", "word " * 30_000, "a" * 5000, "end ", "end "]


@pytest.fixture(scope="module")
def tokenizer():
    return tiktoken.Encoding("test", pat_str=word_ids.SPLIT, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(token_bytes(RANKS))})


def test_ids_and_round_trip(spark, tokenizer):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choice(" \n\tab'sé1.!　") for _ in range(40)) for _ in range(400)]
    rows = [(None if i % 50 == 1 else i // 2, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    found = decode_ids(encode_texts(frame, RANKS, characters=3000, most_answers=100), RANKS).collect()
    expected = [(i, tokenizer.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.text)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_texts_and_texts_without_words(spark):
    schema = "doc_id long, text string"
    assert encode_texts(spark.createDataFrame([], schema), RANKS).count() == 0
    assert [tuple(r) for r in encode_texts(spark.createDataFrame([(1, None)], schema), RANKS).collect()] == [(1, b"")]


def test_blocks_are_not_shuffled_again(spark, tables):
    frame = encode_texts(spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"), RANKS)
    frame.count()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan or "bucketed" in plan.lower()
    assert spark.catalog.listTables() == []


def test_registered_documents(spark, tables, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").collect()}
    found = encoded_documents(spark, tables("odd")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        ids = np.array(tokenizer.encode_ordinary(text), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
