"""Exact ids of a byte-level BPE tokenizer, one whitespace-led word at a time.

The tokenizer's split pattern never joins a non-blank character with a blank
that follows it.  A text can therefore be cut wherever a space or line feed
follows a non-blank character, and the parts encoded on their own.  Words
repeat, so a worker encodes each of them once and joins the stored bytes.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A blank run with the word after it; blanks other than space and line feed don't end it.
WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a tokenizer file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ordinary tokens by their bytes, and special tokens by their text."""
    data = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i
             for token, i in data["model"]["vocab"].items() if token not in special}
    return ranks, special


class WordCache(dict):
    """Packed ids of the words seen so far; emptied when it holds ``limit`` words."""

    def __init__(self, encode, dtype, limit: int):
        super().__init__()
        self.encode, self.dtype, self.limit = encode, dtype, limit

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), self.dtype).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to packed little-endian ids (``dtype`` ``<u2`` or ``<u4``).

    With ``allow_special``, special tokens written out in a text become their
    own id, as the tokenizers library does by default; otherwise they are
    ordinary text.
    """

    def __init__(self, tokenizer_json: str, dtype: str = "<u4", allow_special: bool = True,
                 cached_words: int = 300_000):
        ranks, self.special = vocabulary(tokenizer_json)
        self.dtype = np.dtype(dtype)
        core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
        self.words = WordCache(core.encode_ordinary, self.dtype, cached_words)
        self.cut = (re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
                    if allow_special and self.special else None)
        self.token_bytes = {i: t for t, i in ranks.items()} | {
            i: t.encode() for t, i in self.special.items()}

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def segments(self, text: str) -> list[str]:
        """Alternating ordinary text and special tokens; special tokens at odd places."""
        return self.cut.split(text) if self.cut else [text]

    def encode(self, text: str | None) -> bytes:
        parts = self.segments(text or "")
        if len(parts) == 1:
            return self.encode_plain(parts[0])
        return b"".join(np.array([self.special[p]], self.dtype).tobytes() if k % 2
                        else self.encode_plain(p) for k, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        tokens = map(self.token_bytes.__getitem__, np.frombuffer(ids, self.dtype).tolist())
        return b"".join(tokens).decode("utf-8", "replace")
