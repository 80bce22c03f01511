"""Trie of the turns that conversations begin with, to see what they share.

Every conversation becomes a path of turn digests.  Equal paths are counted
together, then sorted and dealt to shards by range.  A shard writes its trie as
balanced parentheses, one pair a node in preorder.  The running excess of
opening over closing parentheses, with the minimum of each block and of ever
larger runs of blocks, gives the closing parenthesis of a node and thereby its
subtree.  Counts over a subtree are then differences of cumulative sums.

Only nodes on the border paths of a shard can continue in the next one.  Each
shard counts just what it adds to these, so that their counts can be summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.llm.batches import prepare, stored

DIGEST = 16              # bytes of a turn's digest
SHARD_TURNS = 500_000    # turns of distinct conversations that a shard holds
ID_BLOCK = 12            # conversation ids are joined in blocks of 2 ** 12
BLOCK = 64               # parentheses in a block of the excess index
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' digests in order) and ``sizes`` (code points of each text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
            .withColumn("n", F.row_number().over(order))
            .select("conv_id", "n", F.substring(F.sha2(turn, 256), 1, 2 * DIGEST).alias("digest"),
                    F.length("text").alias("size")))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("n"), F.lit("").alias("digest"),
            F.lit(None).cast("int").alias("size")).distinct())
    ordered = F.array_sort(F.collect_list(F.struct("n", "digest", "size")))
    return (rows.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.array_compact("turns.size").alias("sizes")))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once: its conversations' number, smallest id and digest of all ids.

    The ids of a path are joined in blocks first, so a path that very many
    conversations share arrives as few rows, which are digested in a stream.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = (paths.groupBy("path", F.shiftright("conv_id", ID_BLOCK).alias("block"))
              .agg(F.any_value("sizes").alias("sizes"), F.count("*").alias("n_convs"),
                   F.min("conv_id").alias("conv_id"), F.array_join(ids, ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path, found, sha = None, [], None
        for batch in batches:
            done = []
            for path, sizes, n, first, ids in zip(*(batch.column(c).to_pylist() for c in
                                                    ("path", "sizes", "n_convs", "conv_id", "ids"))):
                if path == open_path:
                    found[2] += n
                    sha.update(b"," + ids.encode())
                else:
                    if open_path is not None:
                        done.append((*found, sha.hexdigest()))
                    open_path, found, sha = path, [path, sizes, n, first], hashlib.sha256(ids.encode())
            yield rows(done)
        if open_path is not None:
            yield rows([(*found, sha.hexdigest())])

    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n_convs", pa.int64()),
                        ("conv_id", pa.int64()), ("ends_sha256", pa.string())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return (blocks.repartition("path").sortWithinPartitions("path", "block")
            .mapInArrow(digest, "path binary, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"))


def shared_depth(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST] == b[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def find_close(is_open: np.ndarray) -> np.ndarray:
    """Position of the closing parenthesis of every opening one, in order."""
    excess = np.cumsum(np.where(is_open, 1, -1))
    high = len(is_open) + 1
    blocks = np.pad(excess, (0, -len(excess) % BLOCK), constant_values=high).reshape(-1, BLOCK)
    lowest = [blocks.min(axis=1)]
    while len(lowest[-1]) > 1:
        lowest[-1] = np.pad(lowest[-1], (0, len(lowest[-1]) % 2), constant_values=high)
        lowest.append(lowest[-1].reshape(-1, 2).min(axis=1))

    at = np.flatnonzero(is_open)
    below = excess[at] - 1           # the excess falls to this at the closing one, and not before
    close = np.full(len(at), -1)

    def search(which: np.ndarray, block: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Look for the closing ones in one block each; returns which were found there."""
        hit = np.zeros(len(which), bool)
        for start in range(0, len(which), 1 << 16):
            part = slice(start, start + (1 << 16))
            fits = (blocks[block[part]] <= below[which[part], None]) & (np.arange(BLOCK) > after[part, None])
            hit[part] = fits.any(axis=1)
            found = which[part][hit[part]]
            close[found] = block[part][hit[part]] * BLOCK + fits.argmax(axis=1)[hit[part]]
        return hit

    everyone = np.arange(len(at))
    rest = everyone[~search(everyone, at // BLOCK, at % BLOCK)]
    node, level = at[rest] // BLOCK, np.full(len(rest), -1)
    for height, low in enumerate(lowest[:-1]):  # up, until the run to the right goes low enough
        moving = level < 0
        right = moving & (node % 2 == 0)
        right[right] = low[node[right] + 1] <= below[rest[right]]
        node[right] += 1
        level[right] = height
        node[moving & ~right] //= 2
    for height in range(len(lowest) - 1, 0, -1):  # down to the first block that does
        inside = level >= height
        node[inside] *= 2
        node[inside] += lowest[height - 1][node[inside]] > below[rest[inside]]
    search(rest, node, np.full(len(rest), -1))
    return close


def smallest_in_ranges(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Minimum of ``values[i:i + sizes[i]]`` for every ``i``."""
    out = np.empty_like(values)
    log = np.frexp(sizes)[1] - 1
    runs = values
    for power in range(int(log.max()) + 1):
        i = np.flatnonzero(log == power)
        out[i] = np.minimum(runs[i], runs[i + sizes[i] - (1 << power)])
        runs = np.minimum(runs[:-(1 << power)], runs[1 << power:])
    return out


def border_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the path's first ``depth + 1`` nodes, the same in every shard."""
    sha, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        keys.append(sha.digest())
        sha.update(path[d * DIGEST:(d + 1) * DIGEST])
    return keys


def shard_nodes(shard: pa.Table, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """All nodes of a shard's paths; ``before`` and ``after`` are the paths next to it."""
    shard = shard.take(pc.sort_indices(shard["path"])).combine_chunks()
    paths = shard["path"].to_pylist()
    ends = np.array([len(p) // DIGEST for p in paths])
    common = np.array([-1] + [shared_depth(a, b) for a, b in zip(paths, paths[1:])])
    came, goes_on = shared_depth(before, paths[0]), shared_depth(paths[-1], after)

    # Between two paths, close the nodes that only the first has and open those of the second.
    opened = ends - common
    closed = np.concatenate([[0], ends[:-1] - common[1:]])
    is_open = np.repeat(np.tile([False, True], len(paths)), np.stack([closed, opened], 1).ravel())
    is_open = np.concatenate([is_open, np.zeros(ends[-1] + 1, bool)])
    n = int(opened.sum())
    last = np.cumsum(opened) - 1                     # the node where each path ends
    depth = np.arange(n) - np.repeat(last - ends, opened)
    parent, spine = np.arange(n) - 1, []             # spine: the nodes of the current path
    for end, start, to in zip((last + 1).tolist(), (last + 1 - opened).tolist(), (common + 1).tolist()):
        if to:
            parent[start] = spine[to - 1]
        spine[to:] = range(start, end)

    at = np.flatnonzero(is_open)
    size = (find_close(is_open) - at + 1) // 2
    new = np.arange(n) > came                        # the others were counted in an earlier shard
    leaf = ~is_open[at + 1]
    leaf[last[-1]] &= ends[-1] != goes_on

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[np.arange(n) + size] - sums[:n]

    ending = np.zeros(n, np.int64)
    ending[last] = shard["n_convs"].to_numpy()
    members = subtree(ending)
    text = np.concatenate([np.zeros(1, np.int64), *(s[max(c, 0):] for s, c in zip(shard["sizes"].to_pylist(), common))]).astype(np.int64)
    smallest = np.full(n, np.iinfo(np.int64).max)
    smallest[last] = shard["conv_id"].to_numpy()
    smallest = smallest_in_ranges(smallest, size)

    keys = np.full(n, None, object)
    keys[:came + 1] = border_keys(paths[0], came)
    keys[spine[:goes_on + 1]] = border_keys(paths[-1], goes_on)
    parent_keys = np.where(np.arange(n) > 0, keys[parent], None)
    known = (np.arange(n) > 0) & np.equal(parent_keys, None)
    digests = np.full(n, None, object)
    digests[last] = shard["ends_sha256"].to_pylist()
    columns = {
        "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parent_keys, pa.binary()),
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=~known),
        "n_convs": members, "n_children": np.bincount(parent[1:][new[1:]], minlength=n), "n_leaves": subtree(leaf),
        "saved_tokens": subtree((members - new) * text), "ends_sha256": pa.array(digests, pa.string())}
    return pa.RecordBatch.from_pydict(columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of turns that some conversation starts with.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, null first, and then by role and
    text; a repeated row is another turn.  A null role or text is empty, and
    turns without a ``conv_id`` are left out.  ``conversations`` may name further
    ``conv_id``s: those without turns belong to the root alone.  Without any
    conversation there are no nodes.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start so,
    and ``parent_conv_id`` that of the sequence without its last turn.
    ``n_leaves`` and ``saved_tokens`` cover the whole subtree: the latter are the
    code points that needn't be processed again if each node is processed once.
    ``ends_sha256`` digests the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    prepare(spark)
    folder = session.work_path(spark, "prefix_trie")
    paths = stored(distinct_paths(conversation_paths(turns, conversations)), f"{folder}/paths")
    total = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS + 1)
    dealt = stored(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()),
                   f"{folder}/shards")
    along = Window.orderBy("shard")  # one row for each shard
    borders = (dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("shard", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after")))

    def nodes_of(shard: pa.Table, border: pa.Table) -> pa.Table:
        return pa.Table.from_batches([shard_nodes(shard, border["before"][0].as_py(), border["after"][0].as_py())])

    nodes = stored(dealt.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(nodes_of, NODE),
                   f"{folder}/nodes")
    merged = stored(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in COUNTS), F.max("ends_sha256").alias("ends_sha256")), f"{folder}/merged")
    below = (nodes.where("key is null and parent_key is not null").drop("key", "parent_conv_id")
             .unionByName(merged.drop("key"))
             .join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")),
                   "parent_key", "left"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS,
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return (nodes.where("key is null and parent_key is null").select(*columns)
            .unionByName(below.select(*columns)))
