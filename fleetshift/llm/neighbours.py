"""Nearest neighbours by cosine, through low-dimensional stable projections.

Vectors of length one are projected to a few dimensions with a Gaussian matrix,
whose projections keep distances in distribution: the squared projected
distance over the squared true distance follows a chi-square law.  A kd-tree
over the projected space deals the vectors into cells, and inside a cell
another one orders them.  A query looks at projected neighbours in increasing
distance and computes their exact cosines, until the chi-square test says that
a vector closer than the ones in hand would have been met with the probability
asked for.

A query first searches its own cell.  The distance found there bounds which
other cells the test still allows, and only those are searched.  Many queries
can reach one cell, so a task gets a part of a cell and a block of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.llm.batches import prepare, stored

DIMENSIONS = 8        # even, which gives the chi-square law a closed form
CELL_VECTORS = 20_000
BLOCK_QUERIES = 20_000  # queries that a task searches a cell part for at a time
SAMPLE = 20_000       # projected vectors that place the cells
LEAF = 64
SLACK = 1e-5          # rounding of projected distances


def chi_square(x: float) -> float:
    """Chi-square distribution function with ``DIMENSIONS`` degrees of freedom."""
    half, term, total = x / 2, 1.0, 0.0
    for k in range(DIMENSIONS // 2):
        total += term
        term *= half / (k + 1)
    return 1 - math.exp(-half) * total


def stop_ratio(confidence: float) -> float:
    """Projected over true distance beyond which the stopping test holds."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle * middle) < confidence else (low, middle)
    return high


def projection(width: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((width, DIMENSIONS))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def kd_order(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows of ``points`` in the leaves of a kd-tree that halves the widest side."""
    open_parts, leaves = [np.arange(len(points))], []
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        part = points[rows]
        axis = int(np.argmax(part.max(0) - part.min(0)))
        order = np.argpartition(part[:, axis], len(rows) // 2)
        open_parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class Cells:
    """A kd-tree fitted to a bounded sample; every point of the space lies in one cell."""

    def __init__(self, points: np.ndarray, cells: int):
        self.low, self.high, self.splits = [], [], []
        bound = np.full(DIMENSIONS, np.inf)
        self.root = self.grow(points, max(1, cells), -bound, bound)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def grow(self, points: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> int:
        """Number of a new cell, or minus one minus the number of a new split."""
        widest = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        if cells == 1 or len(points) < 2 or not np.ptp(points[:, widest]):
            self.low.append(low)
            self.high.append(high)
            return len(self.low) - 1
        at = float(np.median(points[:, widest]))
        below = points[:, widest] < at
        if not below.any():  # over half of the sample is equal here: split above it
            at = float(points[points[:, widest] > at, widest].min())
            below = points[:, widest] < at
        number = len(self.splits)
        self.splits.append(None)
        left_high, right_low = high.copy(), low.copy()
        left_high[widest] = right_low[widest] = at
        self.splits[number] = (widest, at, self.grow(points[below], cells // 2, low, left_high),
                               self.grow(points[~below], cells - cells // 2, right_low, high))
        return -1 - number

    def of(self, points: np.ndarray) -> np.ndarray:
        """Cell of each point."""
        node = np.full(len(points), self.root)
        while (node < 0).any():
            for number in np.unique(node[node < 0]):
                rows = np.flatnonzero(node == number)
                axis, at, left, right = self.splits[-1 - number]
                node[rows] = np.where(points[rows, axis] < at, left, right)
        return node

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Cells that come within ``radius`` of a point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((gap * gap).sum(1)) <= radius + SLACK)


def search(cell: pd.DataFrame, queries: pd.DataFrame, k: int, ratio: float) -> pd.DataFrame:
    """The ``k`` likeliest nearest vectors of one cell part for each query.

    ``bound`` of a query is the cosine that a vector must reach to matter.
    """
    columns = ["query", "node", "score"]
    if cell.empty or queries.empty:
        return pd.DataFrame({"query": pd.Series(dtype="int64"), "node": pd.Series(dtype="int64"),
                             "score": pd.Series(dtype="float64")})
    vectors, keys = unit(np.stack(cell["vector"]).astype(np.float64)), cell["node"].to_numpy()
    matrix = projection(vectors.shape[1])
    points = vectors @ matrix
    leaves = kd_order(points, LEAF)
    low, high = (np.array([f(points[rows], 0) for rows in leaves]) for f in (np.min, np.max))
    out = []
    asked = unit(np.stack(queries["vector"]).astype(np.float64))
    for query, bound, vector, point in zip(queries["node"], queries["bound"], asked, asked @ matrix):
        gap = np.maximum(np.maximum(low - point, point - high), 0)
        far = np.sqrt((gap * gap).sum(1))
        best_keys, best = np.zeros(0, np.int64), np.zeros(0)
        order, at = np.argsort(far, kind="stable"), 0
        while at < len(order):
            worst = max(bound, best[-1] if len(best) == k else -1.0)
            if far[order[at]] > ratio * math.sqrt(max(0.0, 2 - 2 * worst)) + SLACK:
                break
            rows = np.concatenate([leaves[i] for i in order[at:at + 8]])
            at += 8
            best_keys = np.concatenate([best_keys, keys[rows]])
            best = np.concatenate([best, (vectors[rows] * vector).sum(1)])
            first = np.lexsort((best_keys, -best))[:k]
            best_keys, best = best_keys[first], best[first]
        out += [(query, node, score) for node, score in zip(best_keys, best)]
    return pd.DataFrame(out, columns=columns).astype({"query": "int64", "node": "int64", "score": "float64"})


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")


def nearest_neighbours(df: DataFrame, every: int = 50, k: int = 5, confidence: float = 0.98,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    Queries are the rows whose key is divisible by ``every``; all other rows and
    all other queries are candidates.  ``score`` is the cosine in double
    precision; ties go to the smaller key.  Vectors that are null, of another
    width than most, zero, or that hold null or non-finite components take no
    part; nor do rows with a null key.  A row that repeats both key and vector
    counts once.  An empty table gives no rows.

    Equal vectors are searched as one: of each, the ``k + 1`` smallest keys are
    enough to answer any query.
    """
    spark = df.sparkSession
    prepare(spark)
    folder = session.work_path(spark, "neighbours")
    vector = df[vector_col].cast("array<double>")
    valid = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(df[id_col].cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(valid & F.exists("vector", lambda x: x != 0)))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(rows.where(F.size("vector") == width["width"])
                  .withColumn("same", F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)),
                  f"{folder}/rows")
    smallest = Window.partitionBy("same").orderBy("vec_id")
    few = (rows.select("same", "vec_id").distinct()
           .withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1))
    few = stored(few.groupBy("same").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("keys")),
                 f"{folder}/keys")
    nodes = stored(rows.join(few.select("same", "node", F.col("node").alias("vec_id")), ["same", "vec_id"])
                   .select("node", "vector", "same").dropDuplicates(["node"]), f"{folder}/nodes")

    # Place the cells from a bounded sample, then deal out every vector.
    total = nodes.count()
    matrix = projection(width["width"])
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()
    cells = Cells(unit(np.stack(sample["vector"]).astype(np.float64)) @ matrix, math.ceil(total / CELL_VECTORS))
    shared = spark.sparkContext.broadcast(cells)
    ratio = stop_ratio(confidence)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector")
                points = unit(vectors.flatten().to_numpy().reshape(batch.num_rows, -1)) @ matrix
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), vectors, pa.array(shared.value.of(points).astype("int32"))],
                    ["node", "vector", "cell"])

    placed = nodes.select("node", "vector").mapInArrow(place, "node long, vector array<double>, cell int")
    placed = stored(placed, f"{folder}/placed")
    # A cell far over its planned size is searched in parts.
    parts = (placed.groupBy("cell").count()
             .select("cell", F.ceil(F.col("count") / (2 * CELL_VECTORS)).cast("int").alias("parts")))
    stock = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    asking = (rows.where(F.col("vec_id") % every == 0).select("same").distinct()
              .join(few.select("same", "node"), "same").select("node"))
    asking = stored(placed.join(asking, "node", "left_semi"), f"{folder}/queries")

    def run(queries: DataFrame) -> DataFrame:
        """Search for each ``node`` with its ``bound`` in the ``cell`` beside it."""
        blocks = F.broadcast(queries.groupBy("cell")  # a row per cell
                             .agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks")))
        spread = (queries.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                  .join(asking.select("node", "vector"), "node").join(parts.toDF("cell", "parts"), "cell")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        copies = (stock.join(blocks.toDF("cell", "blocks"), "cell")
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        key = ["cell", "part", "block"]
        return (copies.groupBy(*key).cogroup(spread.groupBy(*key))
                .applyInPandas(lambda a, b: search(a, b, k + 1, ratio), "query long, node long, score double"))

    home = stored(best_of(run(asking.select("node", F.lit(-1.0).alias("bound"), "cell")), k + 1), f"{folder}/home")
    bounds = home.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-1.0).alias("bound"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = unit(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)) @ matrix
                reach = ratio * np.sqrt(np.maximum(0, 2 - 2 * batch.column("bound").to_numpy()))
                seen = [shared.value.within(p, r).astype("int32") for p, r in zip(points, reach)]
                row = np.repeat(np.arange(batch.num_rows), [len(s) for s in seen])
                near = np.concatenate(seen)
                keep = near != batch.column("cell").to_numpy()[row]
                moved = batch.select(["node", "bound"]).take(pa.array(row[keep]))
                yield pa.RecordBatch.from_arrays([*moved.columns, pa.array(near[keep])], ["node", "bound", "cell"])

    others = (asking.join(bounds.withColumnRenamed("query", "node"), "node")
              .select("node", "vector", "bound", "cell")
              .mapInArrow(visits, "node long, bound double, cell int"))
    found = best_of(home.unionByName(run(stored(others, f"{folder}/others"))), k + 1)

    # Back from distinct vectors to rows; a query never finds itself.
    keys = few.select("node", "keys")
    answers = (found.join(keys, "node").select("query", "score", F.explode("keys").alias("vec_id")))
    asked = (rows.where(F.col("vec_id") % every == 0).select("same", F.col("vec_id").alias("query_id")).distinct()
             .join(few.select("same", F.col("node").alias("query")), "same").drop("same"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(answers, "query").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
