"""Phrases whose words occur together much more often than apart.

Texts are read once.  Each task packs them into blocks of word numbers, and a
block is told only the ids of its words that are frequent enough for a phrase.
From every place in a block starts one run of up to four such words.  The runs
of all blocks are dealt out once, by their first words, so that a single task
counts every phrase that a run begins with.  What is shuffled thus grows with
the number of words, however many phrases are frequent.

Ids follow falling frequency, so many pairs lie in few square tiles of the table
of all pairs.  A block counts such dense tiles by direct address and the rest as
sorted coordinates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.functions.joins import sequence_number
from fleetshift.llm.batches import prepare, stored

BREAK = b"."                                         # stands for every mark between pieces
MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
BLOCK_WORDS = 2_000_000  # words that a task packs into a block
PART_RUNS = 2_000_000    # runs that a task counts at a time, about
READ_BYTES = 4_000_000   # bytes of text that a task splits at a time
TILE = 1024              # ids on a side of a tile
HEAD = 4                 # tiles on a side that can be dense
SCALE = 2_000_000
SPREAD = 64              # parts in which a language's best phrases are found first


def word_lists(texts: list[str | None]) -> Iterator[pa.DictionaryArray]:
    """The words of texts in order, with a break wherever a phrase must end."""
    data = BREAK.join((t or "").encode("utf-8", "surrogatepass") for t in texts).lower().translate(MARKS)
    start = 0
    while start < len(data):
        end = data.find(BREAK, start + READ_BYTES) + 1 or len(data)
        words = data[start:end].replace(BREAK, b" " + BREAK + b" ").split()
        yield pa.array(words + [BREAK], pa.binary()).dictionary_encode()
        start = end


def word_blocks(docs: DataFrame) -> DataFrame:
    """The documents' words in blocks of one language: distinct ``words``, their ``counts``, and ``codes``.

    ``codes`` holds the place in ``words`` of every word in turn.
    """
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        made, held = 0, defaultdict(list)

        def packed(lang: str) -> pa.RecordBatch:
            nonlocal made
            made += 1
            chunks = pa.chunked_array(held.pop(lang)).unify_dictionaries().chunks
            codes = np.concatenate([c.indices.to_numpy() for c in chunks]).astype(np.int32)
            words = chunks[-1].dictionary.cast(pa.string())
            return pa.RecordBatch.from_arrays([
                pa.array([first + made]), pa.array([lang]), pa.ListArray.from_arrays([0, len(words)], words),
                pa.array([np.bincount(codes, minlength=len(words))]), pa.array([codes.tobytes()])], schema=schema)

        def add(lang: str, texts: list) -> Iterator[pa.RecordBatch]:
            for words in word_lists(texts):
                held[lang].append(words)
                if sum(map(len, held[lang])) >= BLOCK_WORDS:
                    yield packed(lang)
                elif sum(len(w) for words in held.values() for w in words) >= 2 * BLOCK_WORDS:
                    yield packed(max(held, key=lambda k: sum(map(len, held[k]))))

        for batch in batches:
            waiting, size = defaultdict(list), 0
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting[lang].append(text)
                size += len(text or "")
                if size >= READ_BYTES:
                    for key, texts in waiting.items():
                        yield from add(key, texts)
                    waiting, size = defaultdict(list), 0
            for key, texts in waiting.items():
                yield from add(key, texts)
        for lang in list(held):
            yield packed(lang)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "block long, lang string, words array<string>, counts array<long>, codes binary")


def word_columns(words: int, first: int = 1) -> list[str]:
    return [f"w{k}" for k in range(first, first + words)]


def pair_counts(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``left * width + right``, and how often each occurs."""
    left, right = np.divmod(codes, max(width, 1))
    tile = np.where((left < HEAD * TILE) & (right < HEAD * TILE), left // TILE * HEAD + right // TILE, HEAD * HEAD)
    pairs, counts = [], []
    for dense in np.flatnonzero(np.bincount(tile, minlength=HEAD * HEAD + 1)[:-1] >= TILE * TILE // 16):
        inside = tile == dense
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        used = np.flatnonzero(cells)
        pairs.append((dense // HEAD * TILE + used // TILE) * width + dense % HEAD * TILE + used % TILE)
        counts.append(cells[used])
        tile[inside] = -1
    found = np.unique(codes[tile >= 0], return_counts=True)
    return np.concatenate([*pairs, found[0]]), np.concatenate([*counts, found[1]])


def runs(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of two to ``longest`` words, one from each place in ``ids``, and how often each occurs.

    A 0 in ``ids`` ends a run.  Shorter runs are filled up with zeros.
    """
    width = int(ids.max(initial=0)) + 1
    ids = np.concatenate([ids, np.zeros(longest, ids.dtype)])
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    found, codes = np.arange(width, dtype=np.int32)[:, None], ids[at].astype(np.int64)
    following, counts = codes, np.zeros(0, np.int64)
    for k in range(1, longest):
        following = ids[at + k] * (following > 0)
        pairs = codes * width + following
        if k < longest - 1:
            distinct, codes = np.unique(pairs, return_inverse=True)
        else:
            distinct, counts = pair_counts(pairs, width)
        found = np.column_stack([found[distinct // width], (distinct % width).astype(np.int32)])
    return found, counts


def deal_runs(longest: int, parts: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Deal the runs of a block out to ``parts``; ``known`` has ``place``, ``id`` and number ``a`` of its frequent words.

    Runs with the same first two words go to one part.  If those words are so
    frequent that this could exceed ``size`` runs, the third word has a say too,
    and so on.  ``part`` then also tells how many more words had a say, times ``parts``.
    """
    def deal(block: pa.Table, known: pa.Table) -> pa.Table:
        codes = np.frombuffer(block["codes"][0].as_py(), np.int32)
        order = np.argsort(known["id"].to_numpy())
        words, often = (np.append(0, known[c].to_numpy()[order]) for c in ("id", "a"))
        numbers = np.zeros(codes.max() + 1, np.int64)
        numbers[known["place"].to_numpy()[order]] = np.arange(1, len(words))
        found, counts = runs(numbers[codes], longest)

        part, shared, least = np.zeros(len(found), np.uint64), np.zeros(len(found), np.int64), None
        for k in range(longest):
            say = words[found[:, k]]
            if k > 1:
                shares = 1 + least // size
                shared += shares > 1
                say = say % shares
            part = (part ^ say.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            least = often[found[:, k]] if k == 0 else np.minimum(least, often[found[:, k]])
        part = (part >> np.uint64(32)).astype(np.int64) % parts + parts * shared

        order = np.argsort(part, kind="stable")
        columns = np.vstack([words[found[order]].T, counts[order]]).astype(np.int32)
        used, starts = np.unique(part[order], return_index=True)
        pieces = [columns[:, i:j] for i, j in zip(starts, [*starts[1:], len(order)])]
        return pa.table({"part": used, "n": pa.array([p.shape[1] for p in pieces], pa.int64()),
                         "runs": pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True) for p in pieces], pa.binary())})
    return deal


def count_phrases(longest: int, parts: int, least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Phrases at the start of a part's runs that occur ``least`` times, or whose runs other parts have too."""
    names = word_columns(longest)

    def count(key: tuple, dealt: pa.Table) -> pa.Table:
        shared = key[0].as_py() // parts
        pieces = [np.frombuffer(pa.decompress(r.as_py(), 4 * n * (longest + 1), "zstd"), np.int32).reshape(-1, n)
                  for r, n in zip(dealt["runs"], dealt["n"].to_pylist())]
        left = pa.table([np.concatenate(c) for c in zip(*pieces)], [*names, "a"])
        found = []
        for words in range(longest, 1, -1):
            left = left.group_by(names[:words], use_threads=False).aggregate([("a", "sum")]).rename_columns([*names[:words], "a"])
            frequent = pc.greater(left[names[words - 1]], 0)
            if words > shared + 1:
                frequent = pc.and_(frequent, pc.greater_equal(left["a"], least))
            some = left.filter(frequent)
            none = pa.array(np.zeros(len(some), np.int64))
            found.append(pa.table({"words": np.full(len(some), words, np.int32), **{
                c: some[c].cast(pa.int64()) if c in names[:words] else none for c in names}, "a": some["a"].cast(pa.int64())}))
        return pa.concat_tables(found)
    return count


def best_cut() -> F.Column:
    """Lowest score over all places to cut a phrase in two, with the frequencies of both parts."""
    return F.expr(f"""array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', (CAST({SCALE} AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(20, 0)))
                 div CAST(heads[k - 1] + tails[size(heads) - k - 1] AS DECIMAL(20, 0)),
        'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))""")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` holds ``lang`` (null: ``und``) and ``text`` (null: empty).  Words are
    separated by blanks and tabs, phrases end at punctuation and line ends, and
    A-Z count as a-z.  A phrase of two to ``longest`` words counts if it occurs
    ``least`` times; ``a`` is that number.  ``score`` compares it with the
    frequencies ``l`` and ``r`` of its two parts, at the cut where it is lowest.
    A phrase is left out if a longer one around it occurs ``covered`` percent as
    often.  Ties are broken by ``a`` and then by the phrase.  ``n`` is the number
    of words in the language.  No documents give no rows.
    """
    prepare(docs.sparkSession)
    folder = session.work_path(docs.sparkSession, "collocations")
    blocks = stored(word_blocks(docs), f"{folder}/blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "of"))
    listed = listed.select("block", "lang", "place", F.col("of.words").alias("word"), F.col("of.counts").alias("n"))
    totals = stored(listed.where(F.col("word") != BREAK.decode()).groupBy("lang", "word").agg(F.sum("n").alias("a")),
                    f"{folder}/totals")
    sizes = totals.groupBy("lang").agg(F.sum("a").alias("n"))
    common = totals.where(F.col("a") >= least).withColumn("falling", -F.col("a"))
    words = stored(sequence_number(common, ["falling", "lang", "word"], "id").drop("falling"), f"{folder}/words")

    counters = (totals.agg(F.sum("a")).first()[0] or 0) // PART_RUNS + 1
    places = listed.join(words.select("lang", "word", "id", "a"), ["lang", "word"]).select("block", "place", "id", "a")
    places = places.toDF(*places.columns)  # stems from the blocks too, whose columns would be ambiguous
    dealt = (blocks.select("block", "codes").groupBy("block").cogroup(places.groupBy("block"))
             .applyInArrow(deal_runs(longest, counters, PART_RUNS), "part long, n long, runs binary"))
    every = word_columns(longest)
    counted = dealt.groupBy("part").applyInArrow(
        count_phrases(longest, counters, least), f"words int, {', '.join(f'{c} long' for c in every)}, a long")
    frequent = stored(counted.groupBy("words", *every).agg(F.sum("a").alias("a")).where(F.col("a") >= least),
                      f"{folder}/phrases")
    units = words.select(F.col("id").alias("w1"), "lang", F.col("word").alias("first"), F.col("word").alias("phrase"),
                         "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
    candidates = []
    for length in range(2, longest + 1):
        names, shorter = word_columns(length), word_columns(length - 1)
        phrases = frequent.where(F.col("words") == length).select(*names, "a")
        if length > 2:
            parts = [phrases.select(*(F.col(c).alias(k) for c, k in zip(word_columns(length - 1, at), shorter)), "a")
                     for at in (1, 2)]
            around = parts[0].unionByName(parts[1]).groupBy(*shorter).agg(F.max("a").alias("longer"))
            candidates.append(units.join(around, shorter, "left")
                              .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))))
        start = units.select(*shorter, "lang", "first", "heads")
        end = units.select(*(F.col(c).alias(k) for c, k in zip(shorter, word_columns(length - 1, 2))),
                           F.col("phrase").alias("rest"), "tails")
        units = stored(phrases.join(start, shorter).join(end, word_columns(length - 1, 2)).select(
            *names, "lang", "first", F.concat_ws(" ", "first", "rest").alias("phrase"), "a",
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")),
            f"{folder}/units{length}")
    candidates.append(units)

    scored = reduce(DataFrame.unionByName, (c.select("lang", "phrase", "a", best_cut().alias("cut")) for c in candidates))
    scored = scored.select("lang", "phrase", "a", "cut.*")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*best)
    return (scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
