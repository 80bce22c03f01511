"""The bucketed running scan equals a brute-force scan on random made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetshift.functions.joins import sequence_number
from fleetshift.functions.scans import carry_last


def brute(rows, inclusive, descending):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r[1], reverse=descending)
        last = None
        for r in rs:
            if inclusive and r[2] is not None:
                last = r[2]
            out[r[1]] = last
            if not inclusive and r[2] is not None:
                last = r[2]
    return out


@pytest.mark.parametrize("inclusive,descending", [(True, False), (False, False), (True, True), (False, True)])
def test_carry_last_matches_brute_force(spark, inclusive, descending):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), i, rng.choice([None, None, rng.randint(0, 99)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k STRING, pos BIGINT, v BIGINT")
    got = carry_last(df, ["k"], ["pos"], F.col("v"), "out", F.floor(F.col("pos") / 37),
                     inclusive=inclusive, descending=descending)
    assert {r["pos"]: r["out"] for r in got.collect()} == brute(rows, inclusive, descending)


def test_sequence_number_counts_across_partitions(spark):
    df = spark.range(0, 500).withColumn("key", (F.col("id") * 7919) % 500)
    out = sequence_number(df, ["key"], "n")
    got = sorted((r["key"], r["n"]) for r in out.collect())
    assert got == [(k, k + 1) for k in range(500)]


def test_carry_last_gives_both_frames_in_one_pass(spark):
    rng = random.Random(11)
    rows = [(rng.choice("ab"), i, rng.choice([None, rng.randint(0, 9)])) for i in range(200)]
    df = spark.createDataFrame(rows, "k STRING, pos BIGINT, v BIGINT")
    got = carry_last(df, ["k"], ["pos"], F.col("v"), "upto", F.floor(F.col("pos") / 13), before_out="before")
    upto, before = brute(rows, True, False), brute(rows, False, False)
    assert {r["pos"]: (r["upto"], r["before"]) for r in got.collect()} == {
        p: (upto[p], before[p]) for p in upto}
