"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

Arrow holds the texts of a batch as one run of UTF-8 bytes.  Prefix sums of a polynomial
over these bytes give the hash of any word, or of its first letters, without a Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for way, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[way] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Block(NamedTuple):
    """Some consecutive texts: their rows in the batch, and their words."""

    first: int  # row of the first text
    count: int
    bounds: np.ndarray  # where each text starts in raw and data, and the end
    raw: np.ndarray  # bytes of all texts
    data: np.ndarray  # the same in lower case
    sums: np.ndarray  # prefix sums of the polynomial
    starts: np.ndarray  # of each word, in data
    ends: np.ndarray
    owner: np.ndarray  # text of each word, counted from first

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, or of its bytes up to ``ends``."""
        ends = self.ends if ends is None else ends
        down = powers(len(self.data) + 1)[1]
        return mixed((self.sums[ends] - self.sums[self.starts]) * down[self.starts])

    def words_each(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.count)


def text_blocks(texts: pa.Array, gap: np.ndarray = SPACE,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split texts into lower-case words at the bytes marked in ``gap``, a few MB at a time.

    Only A to Z are lowered.  A null text has no words.  A text longer than a block gets a
    block of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        own = LOWER[everything[offsets[first]:offsets[last]]]
        inside = np.zeros(len(own) + 1, bool)
        inside[:-1] = ~gap[own]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[bounds] = inside[bounds]
        starts = np.flatnonzero(begins)
        ends_at = ~inside
        ends_at[bounds] = True
        stops = np.flatnonzero(ends_at)
        ends = stops[np.searchsorted(stops, starts, "right")]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((own.astype(np.uint64) + np.uint64(1)) * powers(len(own) + 1)[0][:-1], out=sums[1:])
        owner = np.searchsorted(bounds, starts, "right") - 1
        yield Block(first, last - first, bounds, everything[offsets[first]:offsets[last]], own, sums, starts, ends, owner)
        first = last
