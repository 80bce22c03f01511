"""Fleet-health rules on small hand-built probes and log lines (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetshift.operators import health
from fleetshift.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 10, 0, 0, tzinfo=dt.timezone.utc)


def status(io="Yes", sql="Yes", lag="0"):
    return ("*************************** 1. row ***************************\n"
            "                  Master_Host: db-1.fleet.test\n"
            f"             Slave_IO_Running: {io}\n"
            f"            Slave_SQL_Running: {sql}\n"
            f"        Seconds_Behind_Master: {lag}\n")


def probe(pid, minutes, host="db-2.fleet.test", role="replica", port=3306, open_=True, slaves=0,
          text=None, cluster="c1"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (pid, ts, ts, "US", cluster, host, role, port, open_, slaves, text)


def test_replica_alert_thresholds(spark):
    rows = [probe(1, 0, text=status(lag="3600")), probe(2, 30, text=status(lag="3601")),
            probe(3, 60, text=status(io="No")), probe(4, 90, open_=False, role="primary"),
            probe(5, 120, role="primary", slaves=2), probe(6, 150, text=status(lag="NULL")),
            probe(6, 150, text=status(lag="NULL"))]
    got = {r["probe_id"]: (r["kind"], r["level"], r["notify"]) for r in
           health.replica_alerts(spark.createDataFrame(rows, SCHEMAS["host_probes"])).collect()}
    assert got == {1: ("OK", "INFO", False), 2: ("LAG", "WARNING", False),
                   3: ("THREADS", "WARNING", True), 4: ("PORT_DOWN", "ERROR", True),
                   6: ("OK", "INFO", False)}


def test_shortfall_only_for_some_but_too_few_replicas(spark):
    rows = [probe(1, 0, role="primary", slaves=3), probe(2, 30, role="primary", slaves=2),
            probe(3, 60, role="primary", slaves=0), probe(4, 90, role="primary", slaves=None)]
    got = [r["probe_id"] for r in
           health.replica_shortfall(spark.createDataFrame(rows, SCHEMAS["host_probes"])).collect()]
    assert got == [2]


def test_hysteresis_changes_only_at_thresholds(spark):
    lags = ["5", "50", "100", "50", "11", "10"]
    rows = [probe(i + 1, 30 * i, text=status(lag=v)) for i, v in enumerate(lags)]
    out = health.lag_hysteresis(spark.createDataFrame(rows, SCHEMAS["host_probes"])).orderBy("ts")
    assert [(r["probe_id"], r["previous_mode"], r["mode"]) for r in out.collect()] == [(3, 1, 2), (6, 2, 1)]


def test_hysteresis_across_days_and_hosts(spark):
    # Two days apart so the scan has to carry the mode over a bucket boundary.
    rows = [probe(1, 0, text=status(lag="500")), probe(2, 3 * 24 * 60, text=status(lag="50")),
            probe(3, 3 * 24 * 60 + 30, text=status(lag="5")),
            probe(4, 0, host="db-3.fleet.test", text=status(lag="7"))]
    out = health.lag_hysteresis(spark.createDataFrame(rows, SCHEMAS["host_probes"]))
    assert sorted((r["probe_id"], r["previous_mode"], r["mode"]) for r in out.collect()) == [
        (1, 1, 2), (3, 2, 1)]


def test_outage_episodes_close_at_next_open_probe(spark):
    pattern = [True, False, False, True, False]
    rows = [probe(i + 1, 30 * i, open_=o) for i, o in enumerate(pattern)]
    out = sorted((r["started_at"], r["ended_at"], r["closed_probes"], r["duration_s"]) for r in
                 health.outage_episodes(spark.createDataFrame(rows, SCHEMAS["host_probes"])).collect())
    base = T0.replace(tzinfo=None)
    assert out == [(base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=90), 2, 3600),
                   (base + dt.timedelta(minutes=120), None, 1, None)]


def line(lid, no, text, host="mon-1", source="monitor"):
    return (lid, host, source, "/var/log/x.log", no, text, T0)


def test_run_durations_pair_latest_start(spark):
    rows = [line(1, 1, "2026-11-10 00:00:00 Monitor run started"),
            line(2, 2, "2026-11-10 00:01:00 Monitor run started"),
            line(3, 3, "2026-11-10 00:01:30 [INFO] Probing db"),
            line(4, 4, "2026-11-10 00:01:45 Monitor run finished"),
            line(5, 5, "2026-11-10 00:02:00 Monitor run finished"),
            line(6, 6, "not a time"), line(7, 7, "")]
    lines = spark.createDataFrame(rows, SCHEMAS["log_lines"])
    parsed, bad = health.parse_monitor_log(lines)
    assert sorted(r["line_id"] for r in bad.collect()) == [6, 7]
    got = {r["line_id"]: r["duration_s"] for r in health.run_durations(parsed).collect()}
    assert got == {1: None, 2: 45}


def test_monitor_line_parsing_rules(spark):
    rows = [line(1, 1, "2026-11-10 00:00:00 [WARNING]   lag high  \r"),
            line(2, 2, "2026-11-10 00:00:00  [INFO] doubled space"),
            line(3, 3, "2026-02-30 00:00:00 [INFO] bad date"),
            line(4, 4, "2026-11-10 00:00:00 [DEBUG] other level")]
    parsed, bad = health.parse_monitor_log(spark.createDataFrame(rows, SCHEMAS["log_lines"]))
    got = {r["line_id"]: (r["level"], r["message"]) for r in parsed.collect()}
    assert got == {1: ("WARNING", "lag high"), 2: (None, "[INFO] doubled space"),
                   4: (None, "[DEBUG] other level")}
    assert [r["line_id"] for r in bad.collect()] == [3]


def test_failover_promotes_the_other_host_of_the_pair(spark):
    hook = "2026-11-10T00:00:00.000000Z initiator=[{h}]:3306 event={e} live_nodes= slave_list="
    rows = [line(1, 1, hook.format(h="db-1.fleet.test", e="master_down"), source="failover_hook"),
            line(2, 2, hook.format(h="db-2.fleet.test", e="master_down"), source="failover_hook"),
            line(3, 3, hook.format(h="db-3.fleet.test", e="slave_down"), source="failover_hook")]
    events, _ = health.parse_failover_events(spark.createDataFrame(rows, SCHEMAS["log_lines"]))
    pairs = spark.createDataFrame([(h, "db-1.fleet.test", "db-2.fleet.test") for h in
                                   ("db-1.fleet.test", "db-2.fleet.test", "db-3.fleet.test")],
                                  "host STRING, first_host STRING, second_host STRING")
    probes = spark.createDataFrame([probe(9, 0, host="db-2.fleet.test")], SCHEMAS["host_probes"])
    got = {r["line_id"]: (r["promote_host"], r["cancelled"]) for r in
           health.failover_decisions(events, pairs, probes, 0).collect()}
    assert got == {1: ("db-2.fleet.test", False), 2: ("db-1.fleet.test", True)}


def test_replication_chains_find_roots_and_cycles(spark):
    def st(master):
        return f"Master_Host: {master}\nSlave_IO_Running: Yes\nSlave_SQL_Running: Yes\n"
    rows = [probe(1, 0, host="a", text=None), probe(2, 0, host="b", text=st("a")),
            probe(3, 0, host="c", text=st("b")), probe(4, 0, host="x", text=st("y")),
            probe(5, 0, host="y", text=st("x")), probe(6, 0, host="z", text=st("outside"))]
    out = {r["host"]: (r["root_host"], r["depth"], r["cycle"]) for r in
           health.replication_chains(spark.createDataFrame(rows, SCHEMAS["host_probes"])).collect()}
    assert out == {"a": ("a", 0, False), "b": ("a", 1, False), "c": ("a", 2, False),
                   "x": (None, None, True), "y": (None, None, True), "z": ("outside", 1, False)}


def test_incidents_join_alerts_of_a_cluster_across_hosts(spark):
    """Touching, nested and late alerts, and failovers at the edges of an incident; all made up for the test."""
    def at(minutes):
        return dt.datetime(2026, 11, 5, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)

    def probe(i, minutes, host, cluster="c1", role="replica", is_open=False, attached=None, arrives=0):
        return (i, at(minutes), at(minutes + arrives), "US", cluster, host, role, 3306, is_open, attached, None)

    probes = spark.createDataFrame([
        probe(7, 0, "b"), probe(1, 0, "a", role="primary"),      # two hosts at once: the smaller probe is first
        probe(2, 60, "a"), probe(2, 60, "a"),                    # touches, and is delivered twice
        probe(3, 30, "c", arrives=4000),                         # inside, but arrives days later
        probe(4, 121, "a"),                                      # a minute too late to belong
        probe(5, 10, "z", cluster="c2", is_open=True, attached=1),
        probe(6, 11, "y", cluster=None), probe(8, 12, "z", cluster="c2", is_open=True, attached=3),
    ], SCHEMAS["host_probes"])
    events = spark.createDataFrame([
        ("a", at(-30), "master_down"), ("a", at(-31), "master_down"), ("b", at(60), "master_down"),
        ("c", at(61), "master_down"), ("z", at(5), "master_down"), ("a", at(5), "slave_down"), ("q", at(5), "master_down"),
    ], "initiator_host STRING, event_at TIMESTAMP, event STRING")
    found = {(r.cluster, r.started_at.replace(tzinfo=dt.timezone.utc) if r.started_at.tzinfo is None else r.started_at): r
             for r in health.cluster_incidents(probes, events).collect()}
    assert {k: tuple(v)[3:] for k, v in found.items()} == {
        ("c1", at(0)): (4, 3, "a", "PORT_DOWN", True, 2),
        ("c1", at(121)): (1, 1, "a", "PORT_DOWN", False, 0),
        ("c2", at(10)): (1, 1, "z", "SHORTFALL", False, 1)}


def test_archives_grow_over_runs_until_they_expire(spark, tmp_path):
    """Weekly log shipments, made up for the test: each run sees only the newest lines."""
    from fleetshift.plans import fleet
    from fleetshift.sources.store import VersionedStore

    def ship(name, *lines):
        rows = [(i, host, "monitor", "m.log", i, f"{day} 10:00:00 [INFO] ok", T0) for i, host, day in lines]
        spark.createDataFrame(rows, SCHEMAS["log_lines"]).write.parquet(str(tmp_path / name / "log_lines.parquet"))
        return str(tmp_path / name)

    def run(root, day):
        found = fleet.archive_logs(spark, root, dt.datetime(2026, 11, day, tzinfo=dt.timezone.utc), out=out).collect()
        held = fleet.archived_lines(VersionedStore(spark, root, out)).select("line_id").collect()
        return {(r.host, r.week_start.day): (r.lines, r.expired) for r in found}, sorted(r.line_id for r in held)

    out = str(tmp_path / "out")
    first = ship("first", (1, "a", "2026-11-02"), (2, "a", "2026-11-03"), (3, "b", "2026-11-09"))
    later = ship("later", (2, "a", "2026-11-03"), (4, "a", "2026-11-04"), (5, "b", "2026-11-16"))
    assert run(first, 10) == ({("a", 2): (2, False), ("b", 9): (1, False)}, [1, 2, 3])
    assert run(later, 17) == ({("a", 2): (3, False), ("b", 9): (1, False), ("b", 16): (1, False)}, [1, 2, 3, 4, 5])
    assert run(later, 24) == ({("a", 2): (3, True), ("b", 9): (1, False), ("b", 16): (1, False)}, [3, 5])


def test_each_status_line_is_searched_once(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["host_probes"]).write.parquet(f"{tmp_path}/probes")
    alerts = health.replica_alerts(spark.read.parquet(f"{tmp_path}/probes"))
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(key) for key in ("Slave_IO_Running", "Slave_SQL_Running", "Seconds_Behind_Master")] == [1, 1, 1]


def test_status_lines_are_found_by_their_key(spark):
    from fleetshift.functions import parsing
    texts = ["x Slave_IO_Running: No\n\tSlave_IO_Running:  Yes \r\nSeconds_Behind_Master: 7", "Slave_IO_Running: \nMaster_Host: a: b",
             "Seconds_Behind_Master: 7", None]
    rows = parsing.with_replica_status(spark.createDataFrame([(t,) for t in texts], "status_text STRING"))
    assert [tuple(r) for r in rows.select("parsed", "io_running", "lag_s", "master_host").collect()] == [
        (True, "Yes", 7, None), (True, "", None, "a: b"), (False, None, None, None), (False, None, None, None)]
