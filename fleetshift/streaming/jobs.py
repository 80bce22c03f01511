"""Structured Streaming jobs over landing folders of probes, log lines and changes.

Every job reads a folder that receives Parquet files in arrival order, under
the table's declared schema, and runs with ``trigger(availableNow=True)``:
it processes what has arrived, then stops; the checkpoint lets the next run
resume where this one ended.  Sinks are exactly-once, either Spark's file
sink or ``foreachBatch`` writes that are idempotent per batch.

Results that late rows can still change (episodes, runs, sessions, proxy
runs) are recomputed per micro-batch for the hosts the batch touches only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DateType, StructType

from fleetshift import session
from fleetshift.functions import parsing
from fleetshift.functions.text import utc_day
from fleetshift.operators import health
from fleetshift.operators.tenants import latest_per_key
from fleetshift.sources import fs
from fleetshift.sources.tables import SCHEMAS, schema_of
from fleetshift.streaming.sinks import BucketedTable, append_new

LATENESS_S = 5 * 86_400


def read_stream(spark: SparkSession, landing: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of a table's files as they land, under the table's declared schema.

    A batch is often a single file, which one task reads.  Its rows are dealt to all
    cores by the table's id, so that parsing them isn't left to that task.
    """
    session.prepare(spark)
    rows = (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    return rows.repartition(spark.sparkContext.defaultParallelism, rows.columns[0])


def run_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``fn`` on every micro-batch of what has arrived, then stop."""
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _paths(spark: SparkSession, out: str | None, job: str) -> tuple[str, str]:
    out = out or session.work_path(spark, job)
    return out, f"{out}/_checkpoint"


# ---------------------------------------------------------------- probe ingest

def probe_problems(probes: DataFrame, valid_from: dt.datetime, valid_until: dt.datetime) -> DataFrame:
    """Add ``reason``: why a probe row is invalid, or NULL when it is valid.

    A probe's time must lie from ``valid_from`` up to but not at ``valid_until``.
    """
    role = F.col("role")
    reason = (F.when(~F.col("port").isin(health.DB_PORT, health.PROXY_PORT), "BAD_PORT")
              .when(~role.isin("primary", "replica", "proxy"), "BAD_ROLE")
              .when((F.col("ts") < F.lit(valid_from)) | (F.col("ts") >= F.lit(valid_until)), "TS_OUT_OF_RANGE")
              .when(F.col("collected_at") < F.col("ts"), "COLLECTED_BEFORE_PROBE")
              .when(F.col("cluster").isNull() != (role == "proxy"), "CLUSTER_ROLE_MISMATCH"))
    return probes.withColumn("reason", reason)


def ingest_batch(batch: DataFrame, out: str, valid_from: dt.datetime, valid_until: dt.datetime) -> None:
    """Validate one batch of probes and append it once: clean by day, bad to quarantine."""
    checked = probe_problems(batch.dropDuplicates(["probe_id"]), valid_from, valid_until).cache()
    clean = checked.where(F.col("reason").isNull()).drop("reason").withColumn("probe_day", utc_day("ts"))
    append_new(clean, f"{out}/probes", ["probe_id"], partition_by=["probe_day"])
    append_new(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine", ["probe_id"])
    checked.unpersist()


def read_probe_table(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType(schema_of("host_probes").fields).add("probe_day", DateType())
    return spark.read.schema(schema).parquet(f"{out}/probes").select(*schema.names)


def ingest_probes_stream(spark: SparkSession, landing: str, valid_from: dt.datetime,
                         valid_until: dt.datetime, out: str | None = None) -> DataFrame:
    """Validate probes as they land; append clean rows by day, quarantine the rest."""
    out, ckpt = _paths(spark, out, "ingest_probes_stream")
    run_batches(read_stream(spark, landing, "host_probes"),
                lambda df, _: ingest_batch(df, out, valid_from, valid_until), ckpt)
    return read_probe_table(spark, out)


# ---------------------------------------------------------------- alerts

def replica_alerts_stream(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Judge database probes as they land; each alert is appended exactly once."""
    out, ckpt = _paths(spark, out, "replica_alerts_stream")

    def batch(df: DataFrame, _: int) -> None:
        append_new(health.replica_alerts(df), f"{out}/alerts", ["probe_id"])

    run_batches(read_stream(spark, landing, "host_probes"), batch, ckpt)
    return spark.read.parquet(f"{out}/alerts")


ALERT_COUNTS = "region STRING, window_start TIMESTAMP, level STRING, alerts BIGINT, notifying BIGINT"


def alert_counts_stream(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Alerts per region, level and UTC hour, kept current as probes land.

    Alerts are stored once each, by day.  A batch counts the hours it touches
    again from the stored alerts of those days, so a probe counts however late
    it arrives.
    """
    out, ckpt = _paths(spark, out, "alert_counts_stream")
    keys = ["region", "window_start", "level"]
    table = BucketedTable(spark, f"{out}/counts", StructType.fromDDL(ALERT_COUNTS), keys, 16)
    alerts_at = f"{out}/alerts"

    def batch(df: DataFrame, batch_id: int) -> None:
        alerts = (health.replica_alerts(df)
                  .select("probe_id", "region", F.date_trunc("hour", "ts").alias("window_start"), "level",
                          "notify", utc_day("ts").alias("day")).cache())
        days = [r["day"] for r in alerts.select("day").distinct().collect()]
        if days:
            append_new(alerts, alerts_at, ["probe_id"], partition_by=["day"])
            touched = alerts.select(*keys).distinct()
            counts = (spark.read.schema(alerts.schema).parquet(alerts_at).where(F.col("day").isin(days))
                      .join(touched, keys, "left_semi").groupBy(*keys)
                      .agg(F.count(F.lit(1)).alias("alerts"), F.count(F.when(F.col("notify"), 1)).alias("notifying")))
            table.replace_keys(batch_id, counts, touched)
        alerts.unpersist()

    run_batches(read_stream(spark, landing, "host_probes"), batch, ckpt)
    return table.read()


# ---------------------------------------------------------------- flush mode

HYSTERESIS_OUT = "host STRING, probe_id BIGINT, ts TIMESTAMP, lag_s BIGINT, previous_mode INT, mode INT"
HYSTERESIS_STATE = "mode INT, last_ts LONG"


def _hysteresis_step(relax_s: int, restore_s: int):
    def step(key, batches, state):
        mode, last = (state.get if state.exists else (1, None))
        rows = []
        for pdf in batches:
            rows.append(pdf)
        if not rows:
            return
        pdf = pd.concat(rows).sort_values(["collected_at", "probe_id"])
        out = []
        for r in pdf.itertuples():
            ts = pd.Timestamp(r.ts).value // 1000
            if last is not None and ts <= last:
                continue
            last = ts
            new = mode
            if r.healthy and r.lag_s is not None and not pd.isna(r.lag_s):
                if r.lag_s >= relax_s:
                    new = 2
                elif r.lag_s <= restore_s:
                    new = 1
            if new != mode:
                out.append((key[0], r.probe_id, r.ts, None if pd.isna(r.lag_s) else int(r.lag_s), mode, new))
            mode = new
        state.update((mode, last))
        if out:
            yield pd.DataFrame(out, columns=["host", "probe_id", "ts", "lag_s", "previous_mode", "mode"])
    return step


def lag_hysteresis_stream(spark: SparkSession, landing: str, out: str | None = None,
                          relax_s: int = health.LAG_RELAX_S,
                          restore_s: int = health.LAG_RESTORE_S) -> DataFrame:
    """Per-replica flush mode kept in the state store; one row per mode change.

    Probes are applied per host in arrival order; one whose time is not after
    the last applied probe of its host (a redelivery or a late probe) is
    ignored, so the state is a mode and a time per host.
    """
    session.ship_code(spark)
    out, ckpt = _paths(spark, out, "lag_hysteresis_stream")
    probes = health.with_replica_status(
        read_stream(spark, landing, "host_probes")
        .where((F.col("role") == "replica") & (F.col("port") == health.DB_PORT)))
    healthy = (F.col("port_open") & F.col("io_running").eqNullSafe("Yes")
               & F.col("sql_running").eqNullSafe("Yes") & F.col("lag_s").isNotNull())
    changes = (probes.select("host", "probe_id", "ts", "collected_at", "lag_s", healthy.alias("healthy"))
               .groupBy("host")
               .applyInPandasWithState(_hysteresis_step(relax_s, restore_s), HYSTERESIS_OUT,
                                       HYSTERESIS_STATE, "append", GroupStateTimeout.NoTimeout))
    q = (changes.writeStream.format("parquet").option("path", f"{out}/changes")
         .option("checkpointLocation", ckpt).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(HYSTERESIS_OUT).parquet(f"{out}/changes")


# ---------------------------------------------------------------- per-host recompute
#
# Late rows can reshape results that were already written (an outage episode
# splits, a run gets its finish, two incident sessions merge).  Each job below
# keeps only the columns it needs in a store, and per batch recomputes each
# touched host only from the last boundary the new rows cannot affect: the end
# of an earlier episode, an earlier run start, or the start of the oldest
# session that ended less than one gap before the new lines.  Reads of the
# store filter on that boundary, so Parquet statistics skip older files.

EPISODES = "host STRING, port INT, started_at TIMESTAMP, ended_at TIMESTAMP, closed_probes BIGINT, duration_s BIGINT"
RUNS = "host STRING, line_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, duration_s BIGINT"
SESSIONS = "host STRING, session_start TIMESTAMP, session_end TIMESTAMP, lines BIGINT, errors BIGINT"


def _kept(current: DataFrame, cuts: DataFrame, keys: list[str], start: str,
          inclusive: bool = True) -> DataFrame:
    """Stored results a batch does not recompute: other keys, or starts before the cut
    (at the cut too when ``inclusive``)."""
    marked = cuts.withColumn("_touched", F.lit(True))
    before = F.col(start) <= F.col("_cut") if inclusive else F.col(start) < F.col("_cut")
    return (current.join(F.broadcast(marked), keys, "left")
            .where(F.col("_touched").isNull() | (F.col("_cut").isNotNull() & before))
            .select(*current.columns))


def outage_episodes_stream(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Outage episodes kept current as probes land; late probes reshape only recent episodes."""
    out, ckpt = _paths(spark, out, "outage_episodes_stream")
    keys = ["host", "port"]
    results = BucketedTable(spark, f"{out}/result", StructType.fromDDL(EPISODES), keys, 16)
    store, store_schema = f"{out}/probes", "probe_id BIGINT, host STRING, port INT, ts TIMESTAMP, port_open BOOLEAN"

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.select("probe_id", "host", "port", "ts", "port_open")
        append_new(fresh, store, ["probe_id"])
        first = fresh.groupBy(*keys).agg(F.min("ts").alias("_from")).cache()
        if not first.limit(1).count():
            return

        def change(current: DataFrame) -> DataFrame:
            # An episode that ended before the first new probe ended at an open
            # probe no new probe precedes; everything after it is recomputed.
            cuts = (first.join(current, keys, "left").groupBy(*keys)
                    .agg(F.max(F.when(F.col("ended_at") < F.col("_from"), F.col("ended_at"))).alias("_cut")))
            rows = (spark.read.schema(store_schema).parquet(store).join(F.broadcast(cuts), keys)
                    .where(F.col("_cut").isNull() | (F.col("ts") >= F.col("_cut"))).drop("_cut"))
            redone = (health.outage_episodes(rows).join(F.broadcast(cuts), keys)
                      .where(F.col("_cut").isNull() | (F.col("started_at") > F.col("_cut"))).drop("_cut"))
            return _kept(current, cuts, keys, "started_at").unionByName(redone)

        results.apply(batch_id, first, change)
        first.unpersist()

    run_batches(read_stream(spark, landing, "host_probes"), batch, ckpt)
    return results.read()


def run_durations_stream(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Monitor runs timed as log lines land; lines are placed by host and line number.

    Only start and finish lines are stored.  A start's result depends on the
    next marker of its host, so a batch recomputes from the latest stored
    start before its first new line.
    """
    out, ckpt = _paths(spark, out, "run_durations_stream")
    stored_runs = StructType.fromDDL(RUNS + ", line_no BIGINT")
    results = BucketedTable(spark, f"{out}/result", stored_runs, ["host"], 16)
    store = f"{out}/markers"
    store_schema = "line_id BIGINT, host STRING, line_no BIGINT, logged_at TIMESTAMP, message STRING"

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed, _ = health.parse_monitor_log(df)
        markers = (parsed.where(F.col("message").contains("started") | F.col("message").contains("finished"))
                   .select("line_id", "host", "line_no", "logged_at", "message"))
        append_new(markers, store, ["line_id"])
        first = markers.groupBy("host").agg(F.min("line_no").alias("_from")).cache()
        if not first.limit(1).count():
            return

        def change(current: DataFrame) -> DataFrame:
            cuts = (first.join(current, "host", "left").groupBy("host")
                    .agg(F.max(F.when(F.col("line_no") < F.col("_from"), F.col("line_no"))).alias("_cut")))
            rows = (spark.read.schema(store_schema).parquet(store).join(F.broadcast(cuts), "host")
                    .where(F.col("_cut").isNull() | (F.col("line_no") >= F.col("_cut"))))
            numbered = rows.select("line_id", "line_no")
            redone = (health.run_durations(rows.drop("_cut")).join(numbered, "line_id")
                      .select(*stored_runs.names))
            return _kept(current, cuts, ["host"], "line_no", inclusive=False).unionByName(
                redone.join(F.broadcast(cuts), "host")
                .where(F.col("_cut").isNull() | (F.col("line_no") >= F.col("_cut"))).drop("_cut"))

        results.apply(batch_id, first, change)
        first.unpersist()

    run_batches(read_stream(spark, landing, "log_lines"), batch, ckpt)
    return results.read().drop("line_no")


def error_sessions_stream(spark: SparkSession, landing: str, out: str | None = None,
                          gap_minutes: int = 60) -> DataFrame:
    """WARNING/ERROR incident sessions per monitor host, kept current as lines land.

    Only warning and error lines are stored.  New lines can only join or
    merge sessions that ended less than one gap before the earliest of them,
    so a batch recomputes from the start of the oldest such session.
    """
    out, ckpt = _paths(spark, out, "error_sessions_stream")
    results = BucketedTable(spark, f"{out}/result", StructType.fromDDL(SESSIONS), ["host"], 16)
    store = f"{out}/lines"
    store_schema = "line_id BIGINT, host STRING, logged_at TIMESTAMP, level STRING"
    gap = F.make_interval(mins=F.lit(gap_minutes))

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed, _ = health.parse_monitor_log(df)
        lines = (parsed.where(F.col("level").isin("WARNING", "ERROR"))
                 .select("line_id", "host", "logged_at", "level"))
        append_new(lines, store, ["line_id"])
        first = lines.groupBy("host").agg(F.min("logged_at").alias("_from")).cache()
        if not first.limit(1).count():
            return

        def change(current: DataFrame) -> DataFrame:
            cuts = (first.join(current, "host", "left").groupBy("host")
                    .agg(F.least(F.min(F.when(F.col("session_end") >= F.col("_from") - gap,
                                              F.col("session_start"))), F.min("_from")).alias("_cut")))
            rows = (spark.read.schema(store_schema).parquet(store).join(F.broadcast(cuts), "host")
                    .where(F.col("logged_at") >= F.col("_cut")).drop("_cut"))
            redone = health.error_sessions(rows, gap_minutes)
            kept = (current.join(F.broadcast(cuts.withColumn("_touched", F.lit(True))), "host", "left")
                    .where(F.col("_touched").isNull() | (F.col("session_start") < F.col("_cut")))
                    .select(*current.columns))
            return kept.unionByName(redone)

        results.apply(batch_id, first, change)
        first.unpersist()

    run_batches(read_stream(spark, landing, "log_lines"), batch, ckpt)
    return results.read()


# ---------------------------------------------------------------- silent monitors

RUNNING = "host STRING, runs_from TIMESTAMP, runs_until TIMESTAMP"
SILENCE = "host STRING, silent_since TIMESTAMP, resumed_at TIMESTAMP, silent_s BIGINT"


def silent_monitors_stream(spark: SparkSession, landing: str, out: str | None = None, gap_minutes: int = 45,
                           lateness_s: int = LATENESS_S) -> DataFrame:
    """Monitors that stopped starting runs, noticed from the lines of all other hosts.

    A monitor is silent if more than ``gap_minutes`` pass after a start.  What each
    batch learns is added to ``reports``: new silences, those that a late line has
    shortened, and withdrawn ones.  Readers get the latest report of each.  Between
    batches only the stretches of regular runs are kept that a late line can still
    change, so neither state nor work grows with the history.  Every batch writes
    folders of its own from those of the batch before, and a replay writes the same.
    """
    out, ckpt = _paths(spark, out, "silent_monitors_stream")
    reports = f"{out}/reports"

    def state(batch_id: int) -> tuple[DataFrame, dt.datetime | None]:
        """Stretches of runs and the newest time any monitor had logged after a batch."""
        if not fs.exists(spark, f"{out}/newest/{batch_id}/_SUCCESS"):
            return spark.createDataFrame([], RUNNING), None
        return (spark.read.schema(RUNNING).parquet(f"{out}/running/{batch_id}"),
                spark.read.parquet(f"{out}/newest/{batch_id}").first()[0])

    def batch(df: DataFrame, batch_id: int) -> None:
        before, seen = state(batch_id - 1)
        # Redelivered lines change nothing here, so they needn't be found.
        lines = (df.where(F.col("source") == "monitor").withColumns(parsing.monitor_line_columns(F.col("line")))
                 .where(F.col("logged_at").isNotNull()))
        latest = lines.agg(F.max("logged_at")).first()[0]
        newest = max((t for t in (seen, latest) if t is not None), default=None)
        started = lines.where(F.col("message").contains("started"))
        if seen is not None:  # what is older has been settled
            started = started.where(F.col("logged_at") >= F.lit(seen - dt.timedelta(seconds=lateness_s)))
        fresh = started.select("host", F.col("logged_at").alias("runs_from"), F.col("logged_at").alias("runs_until")).distinct()
        after = health.merged_runs(before.unionByName(fresh), gap_minutes).cache()
        old, new = (health.silences(runs, t, gap_minutes) for runs, t in ((before, seen), (after, newest)))
        known = old.select("host", "silent_since", F.col("resumed_at").alias("_resumed"), F.lit(True).alias("_known"))
        changed = (new.withColumn("_new", F.lit(True)).join(known, ["host", "silent_since"], "full")
                   .where(F.col("_new").isNull() | F.col("_known").isNull() | ~F.col("resumed_at").eqNullSafe(F.col("_resumed"))))
        (changed.select("host", "silent_since", "resumed_at", "silent_s", F.col("_new").isNull().alias("withdrawn"))
         .write.mode("overwrite").parquet(f"{reports}/batch={batch_id}"))
        following = F.lead("runs_from").over(Window.partitionBy("host").orderBy("runs_from"))
        open_from = F.lit(newest).cast("timestamp") - F.make_interval(secs=F.lit(lateness_s))
        (after.withColumn("_next", following).where(F.col("_next").isNull() | (F.col("_next") >= open_from))
         .drop("_next").write.mode("overwrite").parquet(f"{out}/running/{batch_id}"))
        spark.createDataFrame([(newest,)], "newest TIMESTAMP").write.mode("overwrite").parquet(f"{out}/newest/{batch_id}")
        after.unpersist()

    run_batches(read_stream(spark, landing, "log_lines"), batch, ckpt)
    if not fs.exists(spark, reports):
        return spark.createDataFrame([], SILENCE)
    latest = F.max_by(F.struct("resumed_at", "silent_s", "withdrawn"), "batch").alias("report")
    return (spark.read.schema(f"{SILENCE}, withdrawn BOOLEAN, batch BIGINT").parquet(reports)
            .groupBy("host", "silent_since").agg(latest).where("NOT report.withdrawn")
            .select("host", "silent_since", "report.resumed_at", "report.silent_s"))


# ---------------------------------------------------------------- outbox

OUTBOX = "channel STRING, host STRING, ts TIMESTAMP, kind STRING, level STRING, payload STRING"


def route_alerts_stream(spark: SparkSession, landing: str, channels, out: str | None = None,
                        lateness_s: int = LATENESS_S, end_of_input: bool = False) -> DataFrame:
    """Notifications appended to the outbox exactly once as probes land.

    Database and shortfall alerts depend on one probe and go out with its
    batch.  A proxy run depends on both of its ports, so it goes out once
    both probes are in, or once no probe of its slot can still arrive.  The
    runs that still wait go out only when the caller says with
    ``end_of_input`` that nothing more will land.
    """
    out, ckpt = _paths(spark, out, "route_alerts_stream")
    outbox, proxies, sent = f"{out}/outbox", f"{out}/proxy_probes", f"{out}/proxy_runs_sent"
    keys = ["channel", "host", "ts", "kind"]

    def flush_proxies(horizon) -> None:
        stored = spark.read.schema(SCHEMAS["host_probes"]).parquet(proxies)
        runs = health.proxy_alerts(stored).withColumnRenamed("slot_start", "ts")
        ports = (stored.withColumn("ts", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 1800) * 1800))
                 .groupBy("host", "ts").agg(F.count_distinct("port").alias("_ports")))
        ready = runs.join(ports, ["host", "ts"], "left")
        if horizon is not None:
            ready = ready.where((F.col("_ports") >= 2)
                                | (F.col("ts") + F.expr("INTERVAL 30 MINUTES") < F.lit(horizon)))
        if fs.exists(spark, sent):
            ready = ready.join(spark.read.parquet(sent).select("host", "ts"), ["host", "ts"], "left_anti")
        ready = ready.select("host", "ts", "region", "level", "kind", F.lit(True).alias("notify")).cache()
        append_new(health.route_alerts(ready, channels), outbox, keys)
        append_new(ready.select("host", "ts"), sent, ["host", "ts"])
        ready.unpersist()

    def batch(df: DataFrame, _: int) -> None:
        p = df.dropDuplicates(["probe_id"]).cache()
        db = health.replica_alerts(p).select("host", "ts", "region", "level", "kind", "notify")
        short = (health.replica_shortfall(p).withColumn("kind", F.lit("SHORTFALL"))
                 .select("host", "ts", "region", "level", "kind", "notify"))
        append_new(health.route_alerts(db.unionByName(short), channels), outbox, keys)
        proxy = p.where(F.col("role") == "proxy")
        if proxy.limit(1).count():
            append_new(proxy, proxies, ["probe_id"])
            newest = spark.read.schema(SCHEMAS["host_probes"]).parquet(proxies).agg(F.max("ts")).first()[0]
            flush_proxies(newest - dt.timedelta(seconds=lateness_s))
        p.unpersist()

    run_batches(read_stream(spark, landing, "host_probes"), batch, ckpt)
    if end_of_input and fs.exists(spark, proxies):
        flush_proxies(None)
    return spark.read.schema(OUTBOX).parquet(outbox)


# ---------------------------------------------------------------- failover

DECISIONS = "line_id BIGINT, event_at TIMESTAMP, failed_host STRING, promote_host STRING, cancelled BOOLEAN"


def failover_decisions_stream(spark: SparkSession, log_landing: str, probe_landing: str,
                              pairs: DataFrame, out: str | None = None, grace_s: int = 0,
                              lateness_s: int = LATENESS_S, end_of_input: bool = False) -> DataFrame:
    """Failover decisions from the hook and probe streams, each emitted once.

    The streams are joined on the failed host's answers within the grace period.
    A host that answers cancels its failover at once.  One that doesn't is
    decided when both streams have passed the period by the allowed lateness;
    Spark then forgets the event, and every probe that no event can need.  The
    remaining events are decided only when the caller says with
    ``end_of_input`` that nothing more will land.
    """
    out, ckpt = _paths(spark, out, "failover_decisions_stream")
    decided, closing = f"{out}/decisions", f"{out}/closing"
    if not fs.exists(spark, closing):
        spark.createDataFrame([], "t TIMESTAMP").write.parquet(closing)
    lateness = f"{lateness_s} seconds"

    def run() -> None:
        # A row in ``closing`` moves the time of both streams past all that waits.
        ends = spark.readStream.schema("t TIMESTAMP").parquet(closing)
        hooks = (read_stream(spark, log_landing, "log_lines").where(F.col("source") == "failover_hook")
                 .withColumns(parsing.hook_line_columns(F.col("line"))).where(F.col("event") == "master_down")
                 .select("line_id", "event_at", F.col("initiator_host").alias("host")))
        events = (hooks.unionByName(ends.select(F.col("t").alias("event_at")), allowMissingColumns=True)
                  .withWatermark("event_at", lateness))
        answers = (read_stream(spark, probe_landing, "host_probes")
                   .select("ts", F.when((F.col("port") == health.DB_PORT) & F.col("port_open"), F.col("host")).alias("answered"))
                   .unionByName(ends.select(F.col("t").alias("ts")), allowMissingColumns=True)
                   .withWatermark("ts", lateness))
        within = (F.col("ts") >= F.col("event_at")) & (F.col("ts") <= F.col("event_at") + F.expr(f"INTERVAL {int(grace_s)} SECONDS"))
        joined = events.join(answers, (F.col("host") == F.col("answered")) & within, "left_outer")

        def batch(df: DataFrame, _: int) -> None:
            pair = pairs.select("host", "first_host", "second_host")
            promote = F.when(F.col("host") == F.col("first_host"), F.col("second_host")).otherwise(F.col("first_host"))
            rows = (df.where("line_id IS NOT NULL").join(pair, "host", "left")
                    .select("line_id", "event_at", F.col("host").alias("failed_host"), promote.alias("promote_host"),
                            F.col("answered").isNotNull().alias("cancelled"), utc_day("event_at").alias("day")))
            append_new(rows, decided, ["line_id"], ["day"])

        run_batches(joined, batch, ckpt)

    run()
    if end_of_input:
        spark.createDataFrame([(dt.datetime(9000, 1, 1),)], "t TIMESTAMP").write.mode("append").parquet(closing)
        run()
    if not fs.list_dirs(spark, decided):
        return spark.createDataFrame([], DECISIONS)
    return spark.read.schema(DECISIONS).parquet(decided)


# ---------------------------------------------------------------- change feed

def apply_changes_stream(spark: SparkSession, snapshot: DataFrame, landing: str,
                         out: str | None = None) -> DataFrame:
    """Keep a copied table current with its change feed.

    Each batch adds its latest change per row to the table's changes, in a folder
    of its own, so a replay writes the same again.  Readers get the snapshot with
    the latest change of every row folded in.  A late change with a smaller
    sequence number thus can't bring a deleted row back, and the snapshot may be
    taken anew at any time.
    """
    from fleetshift.plans.migrations import fold_line_changes
    out, ckpt = _paths(spark, out, "apply_changes_stream")

    def batch(df: DataFrame, batch_id: int) -> None:
        latest_per_key(df, ["uvli_id"], ["change_seq"]).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    run_batches(read_stream(spark, landing, "line_changes"), batch, ckpt)
    if not fs.exists(spark, f"{out}/changes"):
        return snapshot
    return fold_line_changes(snapshot, spark.read.schema(SCHEMAS["line_changes"]).parquet(f"{out}/changes"))
