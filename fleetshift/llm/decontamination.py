"""Benchmark items inside documents, found by greedy string tiling.

Documents and items are read as sequences of words without case and
punctuation.  Runs of a few words that both share (seeds) are joined by their
rolling Karp-Rabin hash.  For each pair with a seed, the longest match is marked
again and again, never overlapping an earlier one, until no match of the least
length is left.  The marked share of the item counts, so a passage whose parts
were reordered is still caught.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift.llm.batches import ROWS, id_and_text, map_texts, prepare, texts_of
from fleetshift.llm.near_duplicates import mix

LEAST_MATCH = 5            # words in the shortest tile
BLOCK_BYTES = 64 << 20     # benchmark text that a task holds at a time
PRIME = np.uint64(0x100000001B3)
MARKS = " \t.,;:!?\"'()[]{}<>*_-/\\|`~#&%$@+=^"


class WordNumbers(dict):
    """Number of each written word; words that no item has are 0, bare punctuation is -1."""

    def __init__(self, numbers: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.numbers, self.limit = numbers, limit

    def __missing__(self, written: str) -> int:
        word = written.strip(MARKS).lower()
        number = self.numbers.get(word, 0) if word else -1
        if len(self) >= self.limit:
            self.clear()
        self[written] = number
        return number


def running_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words.

    Scrambled first, since small numbers would often add up to equal hashes.
    """
    total = np.zeros(max(0, len(numbers) - length + 1), np.uint64)
    scrambled = mix(numbers.astype(np.uint64))
    for k in range(length):
        total = total * PRIME + scrambled[k:k + len(total)]
    return total


def tile(seeds: list[tuple[int, int]], length: int, item_size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the document, place in the item, words) from shared runs.

    ``seeds`` are the places at which runs of ``length`` words agree.  Runs that
    follow each other in both texts are one longer match.  The longest match is
    marked first; ties go to the earlier place in the document, then the item.
    """
    matches, open_runs = [], {}
    for at, place in sorted(seeds):
        start = open_runs.pop((at, place), (at, place))
        open_runs[at + 1, place + 1] = start
    for (end, _), (at, place) in open_runs.items():
        matches.append((-(end - at + length - 1), at, place))
    heapq.heapify(matches)
    marked, taken, tiles = set(), bytearray(item_size), []
    while matches:
        size, at, place = heapq.heappop(matches)
        free = [k for k in range(-size) if not taken[place + k] and at + k not in marked]
        if len(free) == -size:
            tiles.append((at, place, -size))
            marked.update(range(at, at - size))
            taken[place:place - size] = b"\1" * -size
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what earlier tiles left of this match
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= length:
                    heapq.heappush(matches, (start - k, at + free[start], place + free[start]))
                start = k
    return tiles


class BenchmarkIndex:
    """Seeds of benchmark items by their length; items shorter than a seed are one seed."""

    def __init__(self, items: list[tuple[int, str]], least: int = LEAST_MATCH):
        split = [(key, [w for x in (text or "").split() if (w := x.strip(MARKS).lower())]) for key, text in items]
        self.numbers = {w: k + 1 for k, w in enumerate(sorted({w for _, words in split for w in words}))}
        self.keys = [key for key, _ in split]
        self.sizes = [len(words) for _, words in split]
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, words) in enumerate(split):
            if words:
                length = min(least, len(words))
                hashes = running_hashes(np.array([self.numbers[w] for w in words]), length)
                for place, h in enumerate(hashes.tolist()):
                    places[length][h].append((k, place))
        self.seeds = {length: (np.array(sorted(by), np.uint64), dict(by)) for length, by in places.items()}
        self.words = WordNumbers(self.numbers)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": WordNumbers(self.numbers)}

    def covered(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """Text, item, words covered and number of tiles of every pair with a tile."""
        split = [t.split() for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter((self.words[w] for words in split for w in words), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)[numbers >= 0]
        numbers = numbers[numbers >= 0]
        out = []
        for length, (hashes, places) in self.seeds.items():
            if len(numbers) < length:
                continue
            known = np.concatenate([[0], np.cumsum(numbers > 0)])
            at = np.flatnonzero((known[length:] - known[:-length] == length)
                                & (owner[length - 1:] == owner[:len(owner) - length + 1]))
            runs = running_hashes(numbers, length)[at]
            hit = hashes[np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)] == runs
            pairs = defaultdict(list)
            for place, h in zip(at[hit].tolist(), runs[hit].tolist()):
                for item, in_item in places[h]:
                    pairs[owner[place], item].append((place, in_item))
            for (text, item), seeds in pairs.items():
                tiles = tile(seeds, length, self.sizes[item])
                out.append((int(text), item, sum(t[2] for t in tiles), len(tiles)))
        return out


def benchmark_indexes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast[BenchmarkIndex]]:
    """The benchmark in blocks of bounded size, each shared with all tasks."""
    context = prepare(benchmark.sparkSession)
    items = benchmark.select(benchmark[item_col].cast("long").alias("item_id"), benchmark[text_col].alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(2 * size / BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield context.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()]))


def benchmark_overlap(df: DataFrame, benchmark: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item whose tiles cover at least ``threshold`` of the item.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.  Null and empty
    texts and items without words match nothing.  Repeated rows on either side
    give repeated pairs.  Tasks hold the benchmark in blocks of bounded size;
    a larger one takes more passes over the documents.
    """
    texts = id_and_text(df, id_col, text_col)
    found = None
    for shared in benchmark_indexes(benchmark, item_col, item_text_col):
        def work(shared=shared):
            index = shared.value

            def step(batch: pa.RecordBatch) -> list:
                keys = batch.column("doc_id").to_pylist()
                pairs = [(keys[text], index.keys[item], words / index.sizes[item], tiles)
                         for text, item, words, tiles in index.covered(texts_of(batch))
                         if words >= threshold * index.sizes[item]]
                return [list(c) for c in zip(*pairs)] or [[], [], [], []]
            return step

        one = map_texts(texts, work, "doc_id long, item_id long, coverage double, tiles int")
        found = one if found is None else found.unionByName(one)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are.

    Every row is judged by its own text, so rows without a key or with a repeated
    one are treated like all others.  Null and empty texts stay, and so does
    everything if the benchmark is empty.
    """
    schema = docs.schema
    for shared in benchmark_indexes(benchmark, "item_id", "text"):
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    keep = np.ones(part.num_rows, bool)
                    keep[[text for text, item, words, _ in index.covered(texts_of(part))
                          if words >= threshold * index.sizes[item]]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(run, schema)
    return docs
