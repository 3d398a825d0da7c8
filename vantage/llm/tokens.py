"""Byte-level BPE tokenization inside Python workers."""

from __future__ import annotations

import base64
import os

import numpy as np

END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file's bytes (under 1 MB), read on the driver and sent to the workers."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Token ids of whole texts; the end-of-text string in a text is its special token."""

    _shared: Encoder | None = None

    def __init__(self, ranks: bytes):
        import tiktoken

        self.source = ranks
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
        )

    @classmethod
    def shared(cls, ranks: bytes) -> Encoder:
        """The worker's encoder, built once and kept between tasks."""
        if cls._shared is None or cls._shared.source != ranks:
            cls._shared = cls(ranks)
        return cls._shared

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids; a null text has none."""
        return self._bpe.encode_to_numpy(text, allowed_special="all") if text else np.zeros(0, np.uint32)
