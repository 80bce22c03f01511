"""Join helpers: distributed numbering, interval lookups, independent steps side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetshift import session

def sequence_number(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` (a total order) without one-task windows.

    The rows are range-partitioned on the order, numbered inside each
    partition, and shifted by the row counts of the earlier partitions; only
    one count per partition reaches the driver.
    """
    session.ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) for c in order]
    ranged = (df.repartitionByRange(*order_cols)
              .withColumn("_seq_part", F.spark_partition_id())
              .checkpoint())
    counts = sorted((r["_seq_part"], r["count"])
                    for r in ranged.groupBy("_seq_part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_seq_part INT, _seq_offset LONG")
    local = Window.partitionBy("_seq_part").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offset_df), "_seq_part")
            .withColumn(out, F.row_number().over(local) + F.col("_seq_offset"))
            .drop("_seq_part", "_seq_offset"))


def exists_in_interval(left: DataFrame, right: DataFrame, left_id: str, left_key: str,
                       right_key: str, start: Column, end: Column, ts: str,
                       bucket_seconds: int, out: str) -> DataFrame:
    """Add ``out``: whether ``right`` has a row of the same key with ``start <= ts <= end``.

    ``left_id`` must identify a left row.  Both sides are keyed by (key, time
    bucket); each left row visits only the buckets its interval covers, so no
    key ever pairs all its rows.
    """
    lb = (left.withColumn("_iv_id", F.col(left_id))
          .withColumn("_iv_start", start).withColumn("_iv_end", end))
    first = F.floor(F.unix_seconds("_iv_start") / bucket_seconds)
    last = F.floor(F.unix_seconds("_iv_end") / bucket_seconds)
    probes = (lb.select("_iv_id", F.col(left_key).alias("_iv_key"), "_iv_start", "_iv_end",
                        F.explode(F.sequence(first, last)).alias("_iv_bucket")))
    rb = right.select(F.col(right_key).alias("_iv_key"), F.col(ts).alias("_iv_ts"),
                      F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).alias("_iv_bucket"))
    hits = (probes.join(rb, ["_iv_key", "_iv_bucket"])
            .where((F.col("_iv_ts") >= F.col("_iv_start")) & (F.col("_iv_ts") <= F.col("_iv_end")))
            .select("_iv_id").distinct().withColumn(out, F.lit(True)))
    return (lb.join(hits, "_iv_id", "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False)))
            .drop("_iv_id", "_iv_start", "_iv_end"))


def in_parallel(fn, items, max_workers: int = 8) -> list:
    """Run ``fn`` over independent items from a driver thread pool, keeping order.

    Each call submits its own Spark jobs; the scheduler runs jobs from
    different threads side by side, so per-table steps of a job overlap.
    """
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
