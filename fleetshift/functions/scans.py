"""Running scans over ordered groups that stay fast when one group is huge.

A plain ``Window.partitionBy(host).orderBy(ts)`` puts every row of a host into
one task.  When a single host, tenant or file holds a large share of the rows
that task dominates the job.  ``carry_last`` computes the same running value in
three steps that each stay parallel:

1. rows are split into (key, bucket) groups, where the bucket is a coarse,
   order-preserving function of the ordering columns (a day, a block of line
   numbers); a window inside each bucket gives the running value there;
2. one summary row per (key, bucket) holds the bucket's last value, and a
   window over these summaries (a few rows per key) carries it forward;
3. the carried value fills rows whose own bucket had none so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               out: str, bucket: Column, inclusive: bool = True,
               descending: bool = False, before_out: str | None = None) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the earlier rows of each key group.

    ``order`` names the columns that order a group; they must give a total
    order.  ``inclusive`` counts the current row as earlier.  With
    ``descending`` the scan runs from the end, so ``out`` is the first non-NULL
    value among the later rows.  ``bucket`` must not decrease along ``order``.
    ``before_out`` also adds the value from strictly earlier rows, in the
    same pass (one window, one carry).
    """
    keys = list(keys)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*keys, "_scan_bucket").orderBy(*sort)
    local_w = local.rowsBetween(Window.unboundedPreceding, frame_end)
    staged = (df.withColumn("_scan_bucket", bucket)
              .withColumn("_scan_value", value)
              .withColumn("_scan_local", F.last("_scan_value", ignorenulls=True).over(local_w)))
    if before_out:
        staged = staged.withColumn("_scan_before", F.last("_scan_value", ignorenulls=True).over(
            local.rowsBetween(Window.unboundedPreceding, -1)))

    position = F.when(F.col("_scan_value").isNotNull(), F.struct(*[F.col(c) for c in order]))
    pick = F.min_by if descending else F.max_by
    summary = staged.groupBy(*keys, "_scan_bucket").agg(
        pick("_scan_value", position).alias("_scan_last"))
    bucket_sort = F.col("_scan_bucket").desc() if descending else F.col("_scan_bucket").asc()
    carry_w = (Window.partitionBy(*keys).orderBy(bucket_sort)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (summary
               .withColumn("_scan_carry", F.last("_scan_last", ignorenulls=True).over(carry_w))
               .drop("_scan_last"))
    joined = (staged.join(carried, on=[*keys, "_scan_bucket"], how="left")
              .withColumn(out, F.coalesce("_scan_local", "_scan_carry")))
    if before_out:
        joined = joined.withColumn(before_out, F.coalesce("_scan_before", "_scan_carry")).drop("_scan_before")
    return joined.drop("_scan_bucket", "_scan_value", "_scan_local", "_scan_carry")


def sessions(df: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str], gap_minutes: int) -> DataFrame:
    """Add ``session_start``: rows at most ``gap_minutes`` after the previous one of their group share it.

    ``time`` and ``ties`` order a group.  It is split by day, so a busy one is not one task.
    """
    order = [time, *ties]
    prev = carry_last(df, keys, order, F.col(time), "_upto", day_bucket(time), before_out="_prev").drop("_upto")
    opens = F.col("_prev").isNull() | (F.col(time) > F.col("_prev") + F.make_interval(mins=F.lit(gap_minutes)))
    return carry_last(prev.withColumn("_open", opens), keys, order, F.when(F.col("_open"), F.col(time)),
                      "session_start", day_bucket(time)).drop("_prev", "_open")


def day_bucket(ts: str) -> Column:
    """Bucket of a timestamp ordering: its UTC day as a number."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400))


def block_bucket(c: str, size: int = 100_000) -> Column:
    """Bucket of an integer ordering: blocks of ``size`` consecutive values."""
    return F.floor(F.col(c) / F.lit(size))
