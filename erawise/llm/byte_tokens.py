"""Token ids of a byte-level BPE vocabulary given as a rank file."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteTokenizer:
    """Encodes whole texts."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers; the end-of-text mark has an id of its own."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False).tobytes()
