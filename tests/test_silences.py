"""Silent monitors, judged while their log lines land; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.operators import health
from fleetshift.sources.tables import SCHEMAS, Tables
from fleetshift.streaming import jobs

DAY = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, lines):
    """Let (host, 'HH:MM', message) lines arrive as one file."""
    rows = [(hash((host, at, text)) % 10**9, host, "monitor", "monitor.log", k, f"2026-11-02 {at}:00 {text}", DAY)
            for k, (host, at, text) in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["log_lines"]).coalesce(1).write.mode("append").parquet(folder)


def found(df):
    return {(r.host, r.silent_since.strftime("%H:%M")): (r.resumed_at and r.resumed_at.strftime("%H:%M"), r.silent_s)
            for r in df.collect()}


def test_late_lines_correct_silences_that_were_reported(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    start = "Monitor run started"
    land(spark, landing, [("a", "01:00", start), ("a", "01:45", start), ("b", "01:00", start), ("b", "03:00", start),
                          ("quiet", "01:00", "[INFO] no run here"), ("c", "03:30", start), ("c", "03:30", start)])
    first = found(jobs.silent_monitors_stream(spark, landing, out))
    assert first == {("a", "01:45"): (None, None), ("b", "01:00"): ("03:00", 7200)}  # 45 minutes aren't a silence
    land(spark, landing, [("b", "02:00", start), ("a", "02:10", start), ("a", "02:55", start), ("a", "03:30", start)])
    second = found(jobs.silent_monitors_stream(spark, landing, out))
    assert second == {("b", "01:00"): ("02:00", 3600), ("b", "02:00"): ("03:00", 3600)}
    reports = spark.read.parquet(f"{out}/reports")
    assert found(jobs.silent_monitors_stream(spark, landing, out)) == second
    assert spark.read.parquet(f"{out}/reports").count() == reports.count() == 5  # the two first, two changes, one withdrawn
    land(spark, landing, [("quiet", "09:00", "[INFO] still here")])
    assert set(found(jobs.silent_monitors_stream(spark, landing, out))) == set(second) | {("a", "03:30"), ("b", "03:00"), ("c", "03:30")}


def test_what_no_late_line_can_change_is_forgotten(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    start = "Monitor run started"
    land(spark, landing, [("a", f"{hour:02}:00", start) for hour in range(12)])
    result = found(jobs.silent_monitors_stream(spark, landing, out, lateness_s=2 * 3600))
    land(spark, landing, [("a", "11:30", start)])
    assert found(jobs.silent_monitors_stream(spark, landing, out, lateness_s=2 * 3600)) == {
        k: v for k, v in result.items() if k[1] != "11:00"}
    assert len(result) == 11 and spark.read.parquet(f"{out}/running/1").count() == 3


def test_stretches_merge_in_any_order(spark):
    def at(minute):
        return DAY + dt.timedelta(minutes=minute)
    points = spark.createDataFrame([("a", at(m), at(m)) for m in (90, 0, 45, 200, 136)], jobs.RUNNING)
    whole = health.merged_runs(points)
    in_steps = health.merged_runs(health.merged_runs(points.limit(3)).unionByName(points))
    assert sorted(whole.collect()) == sorted(in_steps.collect())
    assert whole.count() == 3


def test_a_landed_file_is_dealt_to_several_tasks(spark, sf01):
    landing, parts = session.work_path(spark, "one_file"), []
    Tables(spark, sf01)["host_probes"].limit(1000).coalesce(1).write.parquet(landing)
    jobs.run_batches(jobs.read_stream(spark, landing, "host_probes"),
                     lambda df, _: parts.append(df.select(F.spark_partition_id()).distinct().count()),
                     session.work_path(spark, "one_file_checkpoint"))
    assert len(parts) == 1 and parts[0] > 1
