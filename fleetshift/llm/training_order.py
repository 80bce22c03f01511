"""Token sequences in training order, as shards of fixed stride.

Documents are tokenized, ended by an end-of-text token and laid end to end; the
stream is cut into sequences of equal length.  A keyed Feistel permutation, which
walks its cycles until it lands inside the number of sequences, gives every
sequence a slot.  A shard is a range of slots.  Each sequence takes the same
number of bytes, so a reader finds slot n by multiplication, reads shards front
to back, and can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.llm.batches import ROWS, id_and_text, prepare, stored, texts_of
from fleetshift.llm.byte_bpe import Encoder

END_OF_TEXT = "<|endoftext|>"
ROUNDS = 6


def feistel_slots(sequences: np.ndarray, total: int, key: int, inverse: bool = False) -> np.ndarray:
    """Slot of each sequence number below ``total``, or the sequence of each slot."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)

    def scramble(side: np.ndarray, round_key: np.uint64) -> np.ndarray:
        h = (side + round_key) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (h ^ (h >> np.uint64(32))) & mask

    def permute(numbers: np.ndarray) -> np.ndarray:
        left, right = numbers >> half, numbers & mask
        if inverse:
            for round_key in keys[::-1]:
                left, right = right ^ scramble(left, round_key), left
        else:
            for round_key in keys:
                left, right = right, left ^ scramble(right, round_key)
        return (left << half) | right

    slots = permute(sequences.astype(np.uint64))
    while (outside := slots >= np.uint64(total)).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json, "<u2", allow_special=False, cached_words=600_000)


def training_shards(df: DataFrame, tokenizer_json: str, length: int = 1024, per_shard: int = 4096,
                    key: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard: ``shard``, ``first_slot``, ``sequences``, ``stride`` (bytes) and ``payload``.

    The payload holds the shard's sequences in slot order, each ``length``
    little-endian 16-bit token ids; the stream's last sequence is filled up with
    end-of-text tokens.  Special tokens written out in texts are ordinary text.
    Null and empty texts add nothing.  Repeated rows are repeated; keys aren't
    used.  A table without any text gives no shards.
    """
    spark = df.sparkSession
    spec = prepare(spark).broadcast(tokenizer_json)
    folder = session.work_path(spark, "training_order")
    texts = id_and_text(df, id_col, text_col)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        end = np.array([encode.special[END_OF_TEXT]], "<u2").tobytes()
        pack = zstandard.ZstdCompressor(level=1).compress
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                # A slice of documents is one stretch of the stream.
                stretch = b"".join(encode.encode(t) + end for t in texts_of(batch.slice(at, ROWS)) if t)
                if stretch:
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "start": [start], "tokens": [len(stretch) // 2],
                        "ids": [pack(stretch)]})
                    start += len(stretch) // 2

    stream = stored(texts.mapInArrow(tokenize, "part int, start long, tokens long, ids binary"), f"{folder}/stream")
    offsets, total = {}, 0
    for row in stream.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect():  # one per task
        offsets[row["part"]] = total
        total += row["n"]
    sequences = -(-total // length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                ids, first = unpack(row["ids"]), offsets[row["part"]] + row["start"]
                last = first + row["tokens"]
                numbers = np.arange(first // length, -(-last // length))
                slots = feistel_slots(numbers, sequences, key)
                begins = np.maximum(numbers * length, first)
                ends = np.minimum((numbers + 1) * length, last)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array((slots // per_shard).astype("int32")),
                    "place": pa.array(slots % per_shard * length + begins - numbers * length),
                    "ids": [ids[2 * (a - first):2 * (b - first)] for a, b in zip(begins.tolist(), ends.tolist())]})

    def fill(pieces: pa.Table) -> pa.Table:
        shard = pieces.column("shard")[0].as_py()
        count = min(per_shard, sequences - shard * per_shard)
        payload = np.full(count * length, end_id, "<u2")
        for place, ids in zip(pieces.column("place").to_pylist(), pieces.column("ids")):
            tokens = np.frombuffer(ids.as_buffer(), "<u2")
            payload[place:place + len(tokens)] = tokens
        return pa.table({"shard": pa.array([shard], pa.int32()), "first_slot": [shard * per_shard],
                         "sequences": pa.array([count], pa.int32()), "stride": pa.array([2 * length], pa.int32()),
                         "payload": [payload.tobytes()]})

    end_id = encoder(tokenizer_json).special[END_OF_TEXT]
    pieces = stream.mapInArrow(cut, "shard int, place long, ids binary")
    return pieces.groupBy("shard").applyInArrow(
        fill, "shard int, first_slot long, sequences int, stride int, payload binary")


def write_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Write every shard to its own file below a shared ``folder``; returns ``shard``, ``path``, ``sequences``.

    A file appears under its name only when it is complete, so a repeated task
    does no harm.
    """
    prepare(shards.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{root}/shard-{row['shard']:06d}.bin"
                draft = f"{name}.{TaskContext.get().taskAttemptId()}"
                with files.open_output_stream(draft) as out:
                    out.write(row["payload"])
                files.move(draft, name)
                yield pa.RecordBatch.from_pydict({"shard": pa.array([row["shard"]], pa.int32()), "path": [name],
                                                  "sequences": pa.array([row["sequences"]], pa.int32())})

    return shards.mapInArrow(write, "shard int, path string, sequences int")


def read_slots(folder: str, first: int, count: int, length: int = 1024, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Sequences from slot ``first`` on, as a training job resumes; ends with the last shard."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    for slot in range(first, first + count):
        name = f"{root}/shard-{slot // per_shard:06d}.bin"
        if files.get_file_info(name).type == pyarrow.fs.FileType.NotFound:
            return
        with files.open_input_file(name) as shard:
            data = shard.read_at(2 * length, slot % per_shard * 2 * length)
        if not data:
            return
        yield np.frombuffer(data, "<u2")
