import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erawise.llm.byte_tokens import ByteTokenizer
from erawise.llm.packing import Limits, loss_tokens, pack, packed_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = ["", " ", "  ", "a", " a b", "a  b", "a \n b\n\n c ", "it's  they'll\tgo", "x  y", "é ß 漢字 🙂🙂",
         "a <|endoftext|> b", "12 345 6,7 ...!!", "word " * 3000, "a" * 5000, "\x1c \x85 z", "end "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_are_those_of_the_vocabulary(tokenizer):
    own, draw = ByteTokenizer(RANKS), random.Random(2)
    odd = ["".join(draw.choice(" \n\tab'sé1.!　") for _ in range(40)) for _ in range(500)]
    for text in TEXTS + odd:
        ids = np.frombuffer(own.encode(text), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:40])


@pytest.mark.parametrize("limits", [Limits(64, 5, 64), Limits(64, 8, 20), Limits(100, 1, 100)])
def test_limits_hold_and_every_token_is_placed_once(limits):
    draw = random.Random(limits.segments)
    lengths = [draw.choice([1, 2, 30, 64, 65, draw.randrange(1, 400)]) for _ in range(600)]
    prompts = [draw.randrange(0, n + 1) for n in lengths]
    seen, padding, count = defaultdict(list), 0, 0
    for pieces in pack(((i, n, p) for i, (n, p) in enumerate(zip(lengths, prompts))), limits, 50):
        size = sum(p.end - p.start for p in pieces)
        assert 0 < size <= limits.tokens and len(pieces) <= limits.segments
        assert sum(loss_tokens(p.start, p.end, prompts[p.example]) for p in pieces) <= limits.loss_tokens
        for piece in pieces:
            seen[piece.example].append((piece.start, piece.end))
        padding += 0 if size & (size - 1) == 0 else limits.tokens - size
        count += 1
    for example, length in enumerate(lengths):
        ends = sorted(seen[example])
        assert ends[0][0] == 0 and ends[-1][1] == length
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    if limits.segments > 1 and limits.loss_tokens == limits.tokens:
        assert padding <= 0.2 * count * limits.tokens


@pytest.mark.parametrize("lengths", [[1, 2], [1, 5, 8, 18], [1, 30, 700]])
def test_short_documents_leave_little_padding(lengths):
    draw = random.Random(len(lengths))
    sizes = [sum(p.end - p.start for p in pieces) for pieces in pack((i, draw.choice(lengths), 0) for i in range(30_000))]
    padding = sum(2048 - size for size in sizes if size & (size - 1))
    assert padding < 0.02 * sum(sizes)


def test_documents_come_back_whole(spark, tokenizer):
    texts = dict(enumerate([*TEXTS, None], 10))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()],
                                  "doc_id long, text string, start int, ids string").repartition(3)
    pieces = packed_documents(frame, RANKS).collect()
    found, room = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        found[p.doc_id][p.start] = np.frombuffer(p.ids, np.uint32).tolist()
        room[p.sequence_id][p.offset] = p.length
        assert len(found[p.doc_id][p.start]) == p.length
    for i, text in texts.items():
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in room.values():
        assert [o for o in sorted(parts)] == [sum(parts[x] for x in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(parts.values()) <= 2048


def test_prompts_of_documents_bear_no_loss(spark):
    rows = [(i, "some words of text " * 5, None if i % 3 == 0 else 8) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, asked int")
    limits, held = Limits(64, 8, 20), defaultdict(int)
    pieces = packed_documents(frame, RANKS, limits, prompt_lengths="asked").collect()
    for p in pieces:
        held[p.sequence_id] += loss_tokens(p.start, p.start + p.length, rows[p.doc_id][2] or 0)
    assert max(held.values()) <= 20
    totals = defaultdict(int)
    for p in pieces:
        totals[p.sequence_id] += p.length
    assert max(totals.values()) > 20  # prompts take room beside the loss-bearing tokens


def test_no_documents(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
