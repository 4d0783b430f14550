"""Find secrets in texts by patterns and by a small character convolutional network.

The patterns find assignments to secret-like names, access keys and long hex strings.  The
network judges every other long token, together with its surroundings, so that
secrets in forms that no pattern knows are found too.  It reads a longer token in overlapping
parts, of which the likeliest counts.  It learns from labelled findings.
Its scores are calibrated on findings that it wasn't trained on, and the threshold is the
highest that keeps the wanted recall there.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "network")

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
KERNEL = 5


class Span(NamedTuple):
    """A finding from ``start`` to ``end``, in code points."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        # A short value uses up its text all the same, so the length is tested afterwards.
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> list[Span]:
    """Every long token."""
    return [Span("network", *m.span()) for m in CANDIDATE.finditer(text)]


def overlapping(spans: Sequence[Span], others: Sequence[Span]) -> list[bool]:
    """Whether each span shares text with any of the others, in one pass over both.

    Both are ordered by start, and ``spans`` by end too.
    """
    marks, reach, place = [], 0, 0
    for span in spans:
        while place < len(others) and others[place].start < span.end:
            reach = max(reach, others[place].end)
            place += 1
        marks.append(reach > span.start)
    return marks


def parts(span: Span) -> list[Span]:
    """A candidate in parts that the network can read; each overlaps half of the next."""
    last = max(span.start, span.end - INSIDE)
    return [span._replace(start=start, end=min(span.end, start + INSIDE))
            for start in [*range(span.start, last, INSIDE // 2), last]]


def surroundings(text: str, span: Span) -> str:
    """A part of a candidate with the text around it, at fixed places."""
    inside = text[span.start:span.end]
    return (text[max(0, span.start - BEFORE):span.start].rjust(BEFORE, "\0")
            + inside[:INSIDE].ljust(INSIDE, "\0") + text[span.end:span.end + AFTER].ljust(AFTER, "\0"))


def encoded(contexts: Sequence[str]) -> np.ndarray:
    """Characters as numbers from 0 to 127; all beyond ASCII are one."""
    codes = np.array([[ord(c) for c in context] for context in contexts], np.int64).reshape(-1, WIDTH)
    return np.where(codes < 127, codes, 127)


class Network:
    """Embedded characters, one convolution, the strongest response of each filter, a sum."""

    def __init__(self, letters: int = 8, filters: int = 24, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.parts = {"letters": draw.normal(0, 0.3, (128, letters)),
                      "filters": draw.normal(0, 0.2, (KERNEL * letters, filters)), "shift": np.zeros(filters),
                      "weights": draw.normal(0, 0.1, filters), "bias": np.zeros(1)}
        self.slope, self.offset, self.threshold = 1.0, 0.0, 0.5

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.parts
        letters = p["letters"][codes]
        windows = np.lib.stride_tricks.sliding_window_view(letters, KERNEL, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(len(codes), WIDTH - KERNEL + 1, -1)
        response = windows @ p["filters"] + p["shift"]
        place = response.argmax(1)
        top = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        return top @ p["weights"] + p["bias"], top, place, windows

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chances of being a secret."""
        parts = [self.respond(codes[i:i + 512])[0] for i in range(0, len(codes), 512)]
        logit = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.offset, -50, 50)))

    def learn(self, codes: np.ndarray, secret: np.ndarray, epochs: int, seed: int) -> None:
        draw, p = np.random.default_rng(seed), self.parts
        mean = {k: np.zeros_like(v) for k, v in p.items()}
        square = {k: np.zeros_like(v) for k, v in p.items()}
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(draw.permutation(len(codes)), len(codes) // 64 + 1):
                total, top, place, windows = self.respond(codes[batch])
                error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - secret[batch]) / len(batch)
                back = error[:, None] * p["weights"] * (top > 0)  # to each filter's strongest window
                rows = np.arange(len(batch))[:, None]
                used = windows[rows, place]
                to_letters = (back[:, :, None] * p["filters"].T[None]).reshape(len(batch), -1, KERNEL, p["letters"].shape[1])
                letters = np.zeros_like(p["letters"])
                np.add.at(letters, codes[batch][rows[:, :, None], place[:, :, None] + np.arange(KERNEL)], to_letters)
                slopes = {"letters": letters, "filters": np.einsum("bf,bfk->kf", back, used), "shift": back.sum(0),
                          "weights": top.T @ error, "bias": error.sum(keepdims=True)}
                step += 1
                for k, slope in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                    p[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, secret: np.ndarray, recall: float) -> None:
        """Fit chances to held-out findings; keep the highest threshold with the recall."""
        logit = np.concatenate([self.respond(codes[i:i + 512])[0] for i in range(0, len(codes), 512)])
        slope, offset = 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(slope * logit + offset, -50, 50))) - secret
            slope -= 0.05 * ((error * logit).mean() + 0.01 * (slope - 1))
            offset -= 0.05 * error.mean()
        self.slope, self.offset = slope, offset
        known = np.sort(self.scores(codes[secret == 1]))
        self.threshold = float(known[int((1 - recall) * len(known))])


def best_scores(network: Network, tokens: Sequence[tuple[str, Span]]) -> np.ndarray:
    """The highest score among the parts of each candidate, given with its text."""
    best = np.zeros(len(tokens))
    contexts = ((place, surroundings(text, part)) for place, (text, span) in enumerate(tokens) for part in parts(span))
    while some := list(islice(contexts, 4096)):
        places, read = zip(*some)
        np.maximum.at(best, list(places), network.scores(encoded(read)))
    return best


def train_network(findings: Sequence[tuple[str, bool]], recall: float = 0.95, epochs: int = 25,
                  seed: int = 3) -> Network | None:
    """Train on (surroundings, is a secret) pairs, a fifth of which only calibrate.

    Each secret is also shown after what stands before a harmless token, so that the value
    itself counts too.  Warns and returns None if there are fewer than ten findings of either kind.
    """
    secret = np.array([s for _, s in findings], float)
    if min(secret.sum(), len(secret) - secret.sum()) < 10:
        warnings.warn("too few findings to train the network on; only patterns will be used")
        return None
    codes = encoded([context for context, _ in findings])
    order = np.random.default_rng(seed).permutation(len(codes))
    order = np.concatenate([order[secret[order] == kind] for kind in (0, 1)])
    held = np.arange(len(order)) % 5 == 0
    train, rest = order[~held], order[held]
    moved, harmless = codes.copy(), codes[secret == 0]
    moved[secret == 1, :BEFORE] = np.resize(harmless, codes.shape)[secret == 1, :BEFORE]
    both = lambda rows: (np.concatenate([codes[rows], moved[rows]]), np.tile(secret[rows], 2))
    network = Network(seed=seed)
    network.learn(*both(train), epochs, seed)
    network.calibrate(*both(rest), recall)
    return network


def labelled_findings(documents: DataFrame, most_findings: int = 4000) -> list[tuple[str, bool]]:
    """Long tokens of all texts, labelled by whether a pattern finds them.

    Of each kind, only the ``most_findings // 2`` with the smallest checksums are kept.
    """
    most = most_findings // 2

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, dict[str, int]] = {False: {}, True: {}}
        for batch in batches:
            for value in batch.column("text"):
                text = value.as_py() or ""
                if spans := [part for span in candidates(text) for part in parts(span)]:
                    for span, secret in zip(spans, overlapping(spans, pattern_spans(text))):
                        context = surroundings(text, span)
                        kept[secret][context] = checksum(context)
                        if len(kept[secret]) > 4 * most:
                            kept[secret] = smallest(kept[secret], most)
        for secret, found in kept.items():
            found = smallest(found, most)
            yield pa.record_batch({"context": pa.array(found, pa.string()), "place": pa.array(found.values(), pa.int64()),
                                   "secret": pa.array([secret] * len(found), pa.bool_())})

    found = stored(documents.select("text").mapInArrow(label, "context string, place long, secret boolean"), "findings")
    rows = []
    for kind in (True, False):
        part = found.where(F.col("secret") == kind).distinct().orderBy("place", "context").limit(most)
        rows += [(row.context, row.secret) for row in part.collect()]
    return rows


def checksum(context: str) -> int:
    return int.from_bytes(blake2b(context.encode("utf-8", "replace"), digest_size=7).digest())


def smallest(found: dict[str, int], most: int) -> dict[str, int]:
    """The contexts with the smallest checksums."""
    return dict(sorted(found.items(), key=lambda item: (item[1], item[0]))[:most])


def find_secrets(documents: DataFrame, network: Network | None) -> DataFrame:
    """All findings of every text, one row per input row: doc_id and spans (kind, start, end).

    Positions count code points.  The network adds long tokens that no pattern has found;
    without one, only patterns are used.  Null and empty texts have no findings.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, tokens = [], [], []
            for number, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                found.append(pattern_spans(text))
                spans = candidates(text) if network else []
                for span, known in zip(spans, overlapping(spans, found[-1])):
                    if not known:
                        waiting.append((number, span))
                        tokens.append((text, span))
            if tokens:
                added: dict[int, list[Span]] = {}
                for (number, span), score in zip(waiting, best_scores(network, tokens)):
                    if score >= network.threshold:
                        added.setdefault(number, []).append(span)
                for number, spans in added.items():
                    found[number] = sorted(found[number] + spans, key=lambda s: (s.start, KINDS.index(s.kind)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(
                [[span._asdict() for span in spans] for spans in found], SPANS)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, and spans as text."""
    documents = table(spark, tables_dir, "documents")
    found = find_secrets(documents, train_network(labelled_findings(documents)))
    known = F.filter("spans", lambda span: span.kind != "network")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
