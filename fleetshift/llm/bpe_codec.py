"""BPE encoding and decoding that reuses content-defined chunks across documents.

A rolling hash over the last bytes cuts texts where their content says so, so
copies and near copies fall into the same chunks wherever a shared passage
begins.  Each chunk is encoded once and remembered.  A cut may split a word, so
the words around each cut are encoded again, from the last place before it to
the first place after it where the tokenizer always starts a new piece.  From
such places on, the encodings of the parts and of the whole text agree.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetshift.llm.batches import id_and_text, map_texts, prepare, texts_of
from fleetshift.llm.byte_bpe import Encoder

CUT_MASK = np.uint32(0x1FF << 16)  # one cut in 512 bytes on average
MAX_CHUNK = 1 << 14                # longer chunks (no cut or no agreeing place) are not kept

# A blank after a visible ASCII character: the tokenizer starts a piece here in any context.
AGREEING = re.compile(rb"(?<=[!-~])[ \n]")


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes that end at each position."""
    h = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761)
    for width in (1, 2, 4, 8):
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint32(width)
        h = longer
    return h


def cuts(data: bytes) -> list[int]:
    """Positions where the content ends a chunk."""
    if len(data) < 17:
        return []
    h = rolling_hash(np.frombuffer(data, np.uint8))
    return (np.flatnonzero((h[15:-1] & CUT_MASK) == CUT_MASK) + 16).tolist()


class ChunkCodec:
    """Encodes texts chunk by chunk; chunks seen before cost one lookup."""

    def __init__(self, tokenizer_json: str, cached_bytes: int = 48 << 20):
        self.encoder = Encoder(tokenizer_json, cached_words=250_000)
        self.limit, self.held = cached_bytes, 0
        self.chunks: dict[bytes, bytes] = {}

    def encode_part(self, part: bytes) -> bytes:
        return self.encoder.encode_plain(part.decode("utf-8", "surrogatepass"))

    def encode_chunk(self, chunk: bytes) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            ids = self.encode_part(chunk)
            if len(chunk) <= MAX_CHUNK:
                self.held += len(chunk) + len(ids) + 200
                if self.held > self.limit:
                    self.chunks.clear()
                    self.held = len(chunk) + len(ids) + 200
                self.chunks[chunk] = ids
        return ids

    def encode_segment(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        data = text.encode("utf-8", "surrogatepass")
        out, done = [], 0
        for cut in cuts(data):
            if cut <= done:
                continue
            before = max(data.rfind(b" ", done, cut), data.rfind(b"\n", done, cut))
            while before > done and not AGREEING.match(data, before):
                before = max(data.rfind(b" ", done, before), data.rfind(b"\n", done, before))
            after = AGREEING.search(data, cut)
            if after is None:
                break
            if before > done:
                out.append(self.encode_chunk(data[done:before]))
                done = before
            out.append(self.encode_part(data[done:after.start()]))  # the join
            done = after.start()
        out.append(self.encode_chunk(data[done:]))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        special = self.encoder.special
        return b"".join(np.array([special[p]], "<u4").tobytes() if k % 2 else self.encode_segment(p)
                        for k, p in enumerate(self.encoder.segments(text)))

    def decode(self, ids: bytes) -> str:
        return self.encoder.decode(ids)


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> ChunkCodec:
    return ChunkCodec(tokenizer_json)


def encode_and_decode(df: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, packed little-endian 32-bit ``ids`` and the ``decoded`` text.

    Null and empty texts have no ids.  Repeated rows and rows with a null key
    each give a row; an empty table gives none.
    """
    spec = prepare(df.sparkSession).broadcast(tokenizer_json)

    def work():
        both = codec(spec.value)

        def step(batch: pa.RecordBatch) -> list:
            ids = [both.encode(t) for t in texts_of(batch)]
            return [batch.column("doc_id"), ids, [both.decode(i) for i in ids]]
        return step

    return map_texts(id_and_text(df, id_col, text_col), work, "doc_id long, ids binary, decoded string")


def encoding_digests(df: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids and the decoded text of each document.

    The digests are taken where the ids are made, so neither ids nor texts leave the task.
    """
    spec = prepare(df.sparkSession).broadcast(tokenizer_json)

    def work():
        both = codec(spec.value)

        def step(batch: pa.RecordBatch) -> list:
            ids = [both.encode(t) for t in texts_of(batch)]
            return [batch.column("doc_id"), [len(i) // 4 for i in ids],
                    [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(both.decode(i).encode()).hexdigest() for i in ids]]
        return step

    return map_texts(id_and_text(df, id_col, text_col), work,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
