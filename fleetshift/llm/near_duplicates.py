"""Near-duplicate documents by MinHash with one permutation.

Every document becomes the set of its word shingles.  One hash function deals
the shingles into bins, and each bin keeps its smallest hash; empty bins borrow
from others by a fixed random order (optimal densification).  Documents that
agree in all bins of a band fall into one bucket.

Within a bucket, only edges from the smallest member to the others are tested
on full shingle sets, so a bucket of n documents costs n - 1 tests.  Members
that turn out to belong to another component than their bucket's centre are
then compared with the rest of the bucket, so that no link is lost.  Bitmaps of
the sets and sketches of their bins rule out pairs that can't be similar before
anything is emitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.functions.components import connected_components
from fleetshift.functions.joins import sequence_number
from fleetshift.llm.batches import id_and_text, map_texts, prepare, stored

BINS = 128
BAND_ROWS = 5            # 25 bands: at similarity 0.8 one pair in 20,000 shares no bucket
BANDS = BINS // BAND_ROWS
OUTLINE = [f"outline_{k}" for k in range(16)]
PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are separated by ASCII blanks; A-Z count as a-z.  A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    total = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * PRIME + hashes[k:k + len(total)]
    return np.unique(mix(total))


def densified_bins(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hash per bin of each non-empty set; empty bins borrow from filled ones."""
    shift = np.uint64(64 - int(math.log2(BINS)))
    bins = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for row, hashes in enumerate(sets):
        of = (hashes >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(of, prepend=-1))  # hashes are sorted
        bins[row, of[first]] = hashes[first]
        filled[row, of[first]] = True
    rows, cols = np.nonzero(~filled)
    attempt = 0
    while len(rows):
        attempt += 1
        lender = (mix(cols.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt))
                  % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, lender]
        bins[rows[found], cols[found]] = bins[rows[found], lender[found]]
        rows, cols = rows[~found], cols[~found]
    return bins


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """Set size, set digest, bucket keys and sketch of each document."""
    def work():
        def step(batch: pa.RecordBatch) -> list:
            sets = [shingle_hashes(t, words) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            bins = np.zeros((len(sets), BINS), np.uint64)
            bins[sizes > 0] = densified_bins([s for s in sets if len(s)])
            keys = np.empty((len(sets), BANDS), np.uint64)
            for band in range(BANDS):
                key = np.full(len(sets), band + 1, np.uint64)
                for column in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                    key = mix(key * PRIME + bins[:, column])
                keys[:, band] = key
            bits = np.packbits((mix(bins) & np.uint64(1)).astype(np.uint8), axis=1).view("<i8")
            digest = [np.fromiter((s.sum(dtype=np.uint64) if k else np.bitwise_xor.reduce(mix(s + PRIME), initial=np.uint64(0))
                                   for s in sets), np.uint64, len(sets)).view(np.int64) for k in (0, 1)]
            offsets = np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32)
            return [batch.column("doc_id"), pa.array(sizes), pa.array(digest[0]), pa.array(digest[1]),
                    pa.array(np.ascontiguousarray(bits[:, 0])), pa.array(np.ascontiguousarray(bits[:, 1])),
                    pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))]
        return step

    return map_texts(texts, work, "doc_id long, n_shingles long, digest_a long, digest_b long, "
                                  "bits_a long, bits_b long, buckets array<long>")


def shingle_sets(texts: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Full shingle set of each document whose ``doc_id`` is in ``keys``, once, with its outline.

    The outline is a bitmap with one bit for every shingle hash modulo its size.
    """
    def work():
        def step(batch: pa.RecordBatch) -> list:
            sets = [shingle_hashes(t, words) for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            bits = np.zeros((len(sets), 64 * len(OUTLINE)), np.uint8)
            for row, hashes in zip(bits, sets):
                row[(hashes % np.uint64(bits.shape[1])).astype(np.int64)] = 1
            packed = np.packbits(bits, axis=1).view("<i8")
            return [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values),
                    *(pa.array(np.ascontiguousarray(c)) for c in packed.T)]
        return step

    # The keys grow with the documents, so they are hashed by partition and never broadcast.
    needed = texts.join(keys.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return map_texts(needed, work, "doc_id long, shingles array<long>, " + ", ".join(f"{c} long" for c in OUTLINE))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
            .join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u"))
    shared = F.size(F.array_intersect("a", "b"))
    return (both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared))
            .select("u", "v"))


def could_be_similar(percent: int) -> F.Column:
    """Whether what is known of two sets (``x``, ``y``) allows the similarity.

    Every bit in which the outlines differ stands for a shingle that only one
    set has, and similar sets have few of those.  Outlines of large sets are
    full; for these, the share of differing sketch bits is half the distance of
    the sets, and its bound lies six standard deviations off.
    """
    def differing(columns: Sequence[str]) -> F.Column:
        return reduce(add, (F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in columns))

    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    apart = (1 - percent / 100) / 2
    bound = math.ceil(BINS * apart + 6 * math.sqrt(BINS * apart * (1 - apart)))
    return (((100 + percent) * differing(OUTLINE) <= (100 - percent) * sizes)
            & ((F.least("x.n_shingles", "y.n_shingles") < 2 * BINS) | (differing(["bits_a", "bits_b"]) <= bound)))


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if their sets share ``percent`` of their union or
    more; ``component_id`` is the smallest key reachable over links, and the
    document with that key is ``kept``.  Null and blank texts have no shingles
    and no links.  Rows that repeat a key share its fate.  Rows with a null key
    are kept, on their own, without a component.  An empty table gives no rows.
    """
    spark = df.sparkSession
    prepare(spark)
    folder = session.work_path(spark, "near_duplicates")
    texts = id_and_text(df, id_col, text_col)
    signed = stored(signatures(texts, words), f"{folder}/signatures")
    # Documents with equal sets are one node: the smallest of their keys.
    digest = ["n_shingles", "digest_a", "digest_b"]
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*digest)
                   .agg(F.min("doc_id").alias("node"), F.any_value("bits_a").alias("bits_a"),
                        F.any_value("bits_b").alias("bits_b"), F.any_value("buckets").alias("buckets")),
                   f"{folder}/nodes")
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = stored(members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), f"{folder}/centres")
    shared = stored(members.join(centres, "bucket"), f"{folder}/shared")
    stars = shared.where("node <> centre").select(F.col("centre").alias("u"), F.col("node").alias("v")).distinct()
    # Every node of a shared bucket is in a star: the texts are read once for all tests.
    compared = shared.select(F.explode(F.array("centre", "node")).alias("doc_id")).distinct()
    sets = stored(shingle_sets(texts, compared, words), f"{folder}/sets")
    links = stored(similar_pairs(stars, sets, percent), f"{folder}/links")
    found = stored(connected_components(links, f"{folder}/first"), f"{folder}/found")

    # Members outside their centre's component may still be linked to other members.
    component = F.coalesce("component", "node")
    traits = nodes.select("node", "n_shingles", "bits_a", "bits_b")
    placed = (shared.join(found, "node", "left").withColumn("component", component)
              .join(found.select(F.col("node").alias("centre"), F.col("component").alias("of_centre")), "centre", "left")
              .withColumn("of_centre", F.coalesce("of_centre", "centre")))
    strays = stored(placed.where("component <> of_centre").select("bucket", "node", "component"), f"{folder}/strays")
    if not strays.isEmpty():
        around = stored(placed.join(strays.select("bucket").distinct(), "bucket", "left_semi")
                        .select("bucket", "node", "component"), f"{folder}/around")
        outlines = sets.select(F.col("doc_id").alias("node"), *OUTLINE)
        traits = stored(traits.join(around.select("node").distinct(), "node", "left_semi").join(outlines, "node"),
                        f"{folder}/traits")
        x = strays.join(traits, "node").alias("x")
        y = around.join(traits.toDF(*traits.columns), "node").alias("y")
        others = (x.join(y, (F.col("x.bucket") == F.col("y.bucket"))
                         & (F.col("x.component") != F.col("y.component")) & could_be_similar(percent))
                  .select(F.least("x.node", "y.node").alias("u"), F.greatest("x.node", "y.node").alias("v")).distinct())
        more = similar_pairs(stored(others, f"{folder}/others"), sets, percent)
        found = stored(connected_components(links.unionByName(more), f"{folder}/second"), f"{folder}/all")

    classes = (nodes.join(found, "node", "left")
               .select(*digest, component.alias("component")))
    return (signed.select("doc_id", *digest).join(classes, digest, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that another one stands for; columns stay as they are.

    Rows that share a key but not a text are different documents, and so are rows
    without a key; they are judged by their texts under keys of their own.  Rows
    that repeat both key and text are reduced to one.  Texts without words stay.
    """
    spark = docs.sparkSession
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    folder = session.work_path(spark, "drop_near_duplicates")
    shared = stored(shared.withColumnRenamed("doc_id", "_of"), f"{folder}/shared")
    if shared.isEmpty():
        dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    marked = docs.withColumn("_text", F.sha2("text", 256))
    odd = marked.join(shared, F.col("doc_id").eqNullSafe(F.col("_of")), "left_semi")
    apart = stored(sequence_number(odd.select("doc_id", "_text").distinct(), ["doc_id", "_text"], "_n"), f"{folder}/apart")
    apart = apart.toDF("_of", "_digest", "_n")
    highest = docs.agg(F.max("doc_id")).first()[0] or 0
    # One text of each key goes on under it.
    first = apart.where("_of IS NOT NULL").groupBy("_of").agg(F.min("_n").alias("_n")).withColumnRenamed("_of", "_old")
    apart = apart.join(first, "_n", "left").withColumn("_key", F.coalesce("_old", F.col("_n") + F.lit(highest))).drop("_old", "_n")
    same = F.col("doc_id").eqNullSafe(F.col("_of")) & F.col("_text").eqNullSafe(F.col("_digest"))
    renamed = odd.join(apart, same).select(*docs.columns, "_key").dropDuplicates(["_key"])
    rest = marked.join(shared, F.col("doc_id").eqNullSafe(F.col("_of")), "left_anti").withColumn("_key", F.col("doc_id"))
    keyed = stored(rest.select(*docs.columns, "_key").unionByName(renamed), f"{folder}/keyed")
    dropped = near_duplicates(keyed, words, percent, id_col="_key").where("not kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(dropped, "_key", "left_anti").select(docs.columns)
