"""Fleet-health jobs over a folder of collected probes and shipped logs.

Each job reads ``host_probes`` and/or ``log_lines`` from ``root`` and returns
its findings as a DataFrame.  Jobs that the monitor runs for effect (alert
table, outbox, quarantine, archives) also write below the session's
checkpoint folder, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.operators import health
from fleetshift.plans.runs import Run
from fleetshift.sources.store import VersionedStore
from fleetshift.sources.tables import read_table
from fleetshift.streaming.sinks import append_new


# The notification channels of a default monitor configuration.
DEFAULT_CHANNELS = (("chat", True), ("messenger", False))


def _probes(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "host_probes")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "log_lines")


def ingest_host_probes(spark: SparkSession, root: str, valid_from: dt.datetime, valid_until: dt.datetime,
                       out: str | None = None) -> DataFrame:
    """Validate collected probes, quarantine bad rows and write clean ones by day.

    Rows already in the clean table (same probe_id) are not added again, so
    rerunning over the same input adds nothing.
    """
    from fleetshift.streaming.jobs import ingest_batch, read_probe_table
    out = out or session.work_path(spark, "ingest_host_probes")
    ingest_batch(_probes(spark, root), out, valid_from, valid_until)
    return read_probe_table(spark, out)


def parse_replica_status(spark: SparkSession, root: str) -> DataFrame:
    """Primary host, thread states, lag and position from raw replica status text."""
    return health.parse_replica_status(_probes(spark, root))


def replica_alerts(spark: SparkSession, root: str, lag_warning_s: int = health.LAG_WARNING_S) -> DataFrame:
    """Judge every database probe: PORT_DOWN, THREADS, LAG or OK."""
    return health.replica_alerts(_probes(spark, root), lag_warning_s)


def replica_shortfall(spark: SparkSession, root: str,
                      expected: int = health.EXPECTED_REPLICAS) -> DataFrame:
    """Primaries with some but fewer than the expected replicas attached."""
    return health.replica_shortfall(_probes(spark, root), expected)


def proxy_alerts(spark: SparkSession, root: str, first_only: bool = False) -> DataFrame:
    """ERROR per monitor run of a proxy whose router, else proxy, port is down."""
    return health.proxy_alerts(_probes(spark, root), first_only=first_only)


def discover_topology(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Acting primary and a replica of each cluster from the latest probes."""
    return health.discover_topology(_probes(spark, root), as_of or dt.datetime.now(dt.timezone.utc))


def lag_hysteresis(spark: SparkSession, root: str) -> DataFrame:
    """Flush-mode changes per replica with hysteresis between lag thresholds."""
    return health.lag_hysteresis(_probes(spark, root))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive failed port checks per host and port."""
    return health.outage_episodes(_probes(spark, root))


def host_availability(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of probes that found each host port open."""
    return health.host_availability(_probes(spark, root))


def probe_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """How late probes reach the collector, per region and day."""
    return health.probe_lateness(_probes(spark, root))


def lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily p50/p95/p99 replication lag per host."""
    return health.lag_quantiles(_probes(spark, root))


def replication_chains(spark: SparkSession, root: str) -> DataFrame:
    """Root primary and depth of every database host; cycles flagged."""
    session.ensure_checkpoint_dir(spark)
    return health.replication_chains(_probes(spark, root))


def health_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts of one monitor pass (database, shortfall, proxy) in one shape."""
    return health.health_alerts(_probes(spark, root))


def health_check_run(spark: SparkSession, root: str, out: str | None = None,
                     channels=DEFAULT_CHANNELS) -> DataFrame:
    """The monitor's whole pass: alert table, outbox and flush-mode changes.

    Notifications are appended to the outbox only when their key is not there
    yet, so a pass resumed after a stop repeats none.  Returns the alert table.
    """
    out = out or session.work_path(spark, "health_check_run")
    probes = _probes(spark, root)
    alerts = health.health_alerts(probes)
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    stored = spark.read.parquet(f"{out}/alerts")
    append_new(health.route_alerts(stored, channels), f"{out}/outbox",
               ["channel", "host", "ts", "kind"])
    health.lag_hysteresis(probes).write.mode("overwrite").parquet(f"{out}/flush_mode_changes")
    return stored


def route_alerts(spark: SparkSession, root: str, channels=DEFAULT_CHANNELS,
                 out: str | None = None) -> DataFrame:
    """Fan notifying alerts out to channels; appended to an outbox exactly once."""
    out = out or session.work_path(spark, "route_alerts")
    routed = health.route_alerts(health.health_alerts(_probes(spark, root)), channels)
    append_new(routed, f"{out}/outbox", ["channel", "host", "ts", "kind"])
    return spark.read.parquet(f"{out}/outbox")


# ---------------------------------------------------------------- log jobs

def parse_monitor_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monitor lines as time, level and message; non-parsing lines quarantined."""
    ok, bad = health.parse_monitor_log(_lines(spark, root))
    out = out or session.work_path(spark, "parse_monitor_log")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return ok


def parse_failover_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failover hook invocations as typed events; non-parsing lines quarantined."""
    ok, bad = health.parse_failover_events(_lines(spark, root))
    out = out or session.work_path(spark, "parse_failover_events")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return ok


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per source, host, day and level."""
    return health.log_level_counts(_lines(spark, root))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start-to-finish time of every monitor run; unfinished runs listed."""
    ok, _ = health.parse_monitor_log(_lines(spark, root))
    return health.run_durations(ok)


ARCHIVE = "host STRING, line_id BIGINT, line_no BIGINT, line_at TIMESTAMP, line STRING, week_start DATE, run INT"
WEEKS = "archived_weeks"  # what each live archive holds


def archived_lines(store: VersionedStore) -> DataFrame:
    """Lines of all live archives; filters on week_start and host skip other folders."""
    if WEEKS not in store.current:
        return store.spark.createDataFrame([], ARCHIVE)
    lines = store.spark.read.schema(ARCHIVE).parquet(f"{store.work}/archive")
    return (lines.where(F.col("run") <= int(store.notes["archived_run"]))
            .join(store[WEEKS].select("host", "week_start"), ["host", "week_start"], "left_semi"))


def archive_logs(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                 retention_days: int = 16, out: str | None = None) -> DataFrame:
    """Add monitor log lines to weekly archives (Monday 00:00 UTC), and end those that have expired.

    Only lines that an archive doesn't hold yet are written, in folders by week
    and host.  Runs with the same ``out`` add to the same archives, however few
    lines each brings.  An expired archive is taken off the list of live ones and
    is never read again; its files are left to the storage's own clean-up.
    Returns every archive that was live or has new lines, and whether it has expired.
    """
    store = VersionedStore(spark, root, out or session.work_path(spark, "archive_logs"))
    run = Run(store, "archive")
    week = ["host", "week_start"]
    lines = health.archive_weeks(_lines(spark, root)).select(*week, "line_id", "line_no", "line_at", "line")
    held = archived_lines(store).select(lines.columns)
    touched = held.join(lines.select(*week).distinct(), week, "left_semi")
    new = lines.join(touched.select(*week, "line_id"), [*week, "line_id"], "left_anti").select(lines.columns)
    summary = run.decided("summary", lambda: health.archive_summary(
        held.unionByName(new), as_of or dt.datetime.now(dt.timezone.utc), retention_days))
    if not run.published("lines"):
        live = summary.where("not expired").select(*week, "lines", "last_line_at")
        (new.join(live.select(*week), week, "left_semi").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("week_start", "host")
         .parquet(f"{store.work}/archive/run={run.number}"))
        run.publish("lines", {WEEKS: store.stage(WEEKS, live)}, {"archived_run": str(run.number)})
    run.end()
    return summary


def schema_change_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the day in which an online schema change need not wait for replicas."""
    return health.schema_change_windows(_probes(spark, root))


def recovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Where replication stopped and whether a restart there could succeed."""
    return health.recovery_report(_lines(spark, root), _probes(spark, root))


def failover_decisions(spark: SparkSession, root: str, pairs: DataFrame,
                       grace_s: int = 0) -> DataFrame:
    """Promotion decision for every primary-down event, given the cluster pairs."""
    events, _ = health.parse_failover_events(_lines(spark, root))
    return health.failover_decisions(events, pairs, _probes(spark, root), grace_s)


def cluster_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of each cluster: where they began, how far they spread, and failovers they led to."""
    events, _ = health.parse_failover_events(_lines(spark, root))
    return health.cluster_incidents(_probes(spark, root), events)


def proxy_failover_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For every host-down event, the host to promote by the cluster's stored pair."""
    events, _ = health.parse_failover_events(_lines(spark, root))
    return health.promotion_plan(events, read_table(spark, root, "cluster_hosts"))


def flush_mode_state(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bring every replica's stored flush mode up to date and publish it for the next run.

    Replicas that no stored row names are added with the region and cluster of their probes.
    """
    probes = _probes(spark, root)
    store = VersionedStore(spark, root, work or session.work_path(spark, "flush_mode_state"))
    hosts = store.read("cluster_hosts")
    state = spark.read.parquet(store.stage("flush_modes", health.flush_mode_state(hosts, probes)))
    probed = probes.groupBy("host").agg(F.max("region").alias("_region"), F.max("cluster").alias("_cluster"))
    current = (hosts.join(state.select("host", F.col("flush_mode").alias("_mode"), F.col("set_at").alias("_set_at")),
                          "host", "full").join(probed, "host", "left")
               .select("host", F.coalesce("region", "_region").alias("region"),
                       F.coalesce("cluster", "_cluster").alias("cluster"), "pair_position",
                       F.coalesce("_mode", "flush_mode").alias("flush_mode"),
                       F.when(F.col("_mode").isNull(), F.col("set_at")).otherwise(F.col("_set_at")).alias("set_at")))
    store.publish({"cluster_hosts": store.stage("cluster_hosts", current)})
    return state


def promotion_readiness(spark: SparkSession, root: str) -> DataFrame:
    """For every monitor run, the replica furthest ahead and the rank of the stored pair's standby."""
    return health.promotion_readiness(_probes(spark, root), read_table(spark, root, "cluster_hosts"))
