"""Fleet health: judge collected probes and logs, produce alerts and decisions.

Inputs are already collected probes (``host_probes``) and shipped log lines
(``log_lines``); no operator contacts a host.  Probes and lines can be
redelivered (same id, same content) and can arrive late, so every operator
drops redeliveries by id and orders by event time, never by arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetshift.functions import parsing
from fleetshift.functions.joins import exists_in_interval
from fleetshift.functions.scans import block_bucket, carry_last, day_bucket, sessions
from fleetshift.functions.text import utc_day, whole_seconds_between

# Monitor thresholds (the monitor's configuration defaults).
LAG_WARNING_S = 3600      # lag above this is a log-only warning
LAG_RELAX_S = 100         # lag at or above this relaxes durable flushing (mode 2)
LAG_RESTORE_S = 10        # lag at or below this restores it (mode 1)
EXPECTED_REPLICAS = 3
DB_PORT = 3306
PROXY_PORT = 8989

NOTIFYING_KINDS = ("PORT_DOWN", "THREADS", "SHORTFALL", "ROUTER_DOWN", "PROXY_DOWN")


def distinct_probes(probes: DataFrame) -> DataFrame:
    """Probes with redeliveries (same ``probe_id``) kept once.

    Redeliveries are exact copies, so this comes after filters and parsing:
    only the rows and columns that are needed get shuffled.
    """
    return probes.dropDuplicates(["probe_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"])


def with_replica_status(probes: DataFrame) -> DataFrame:
    """Add the parsed status fields to each probe."""
    return parsing.with_replica_status(probes)


def parse_replica_status(probes: DataFrame) -> DataFrame:
    """One row per distinct probe with status text: the replica status fields."""
    return distinct_probes(
        with_replica_status(probes.where(F.col("status_text").isNotNull()))
        .select("probe_id", "host", "ts", "master_host", "io_running", "sql_running",
                "lag_s", "log_file", "exec_pos", "parsed"))


def replica_alerts(probes: DataFrame, lag_warning_s: int = LAG_WARNING_S,
                   deduplicate: bool = True) -> DataFrame:
    """Judge every database probe (port 3306, in a cluster); first matching rule wins.

    Port closed: PORT_DOWN, ERROR on a primary else WARNING, notify.  A host
    with replicas attached is judged by ``replica_shortfall`` instead.  A
    thread not running: THREADS, WARNING, notify.  Lag above the warning
    threshold: LAG, WARNING, log only.  Otherwise OK, INFO.
    """
    closed = ~F.col("port_open")
    attached = F.coalesce(F.col("slave_hosts") > 0, F.lit(False))
    p = with_replica_status(probes.where((F.col("port") == DB_PORT) & F.col("cluster").isNotNull()
                                         & (F.coalesce(closed, F.lit(False)) | ~attached)))
    threads_bad = (~F.col("io_running").eqNullSafe("Yes")) | (~F.col("sql_running").eqNullSafe("Yes"))
    kind = (F.when(closed, "PORT_DOWN")
            .when(threads_bad, "THREADS")
            .when(F.col("lag_s") > lag_warning_s, "LAG")
            .otherwise("OK"))
    level = (F.when(F.col("kind") == "PORT_DOWN",
                    F.when(F.col("role") == "primary", "ERROR").otherwise("WARNING"))
             .when(F.col("kind").isin("THREADS", "LAG"), "WARNING")
             .otherwise("INFO"))
    judged = (p.withColumn("kind", kind)
              .withColumn("level", level)
              .withColumn("notify", F.col("kind").isin("PORT_DOWN", "THREADS"))
              .select("probe_id", "ts", "region", "cluster", "host", "level", "kind", "notify", "lag_s"))
    return distinct_probes(judged) if deduplicate else judged


def replica_shortfall(probes: DataFrame, expected: int = EXPECTED_REPLICAS) -> DataFrame:
    """WARNING for an open database port whose host has some but too few replicas."""
    return distinct_probes(
        probes.where((F.col("port") == DB_PORT) & F.col("port_open")
                     & (F.col("slave_hosts") >= 1) & (F.col("slave_hosts") < expected))
        .select("probe_id", "ts", "region", "cluster", "host", "slave_hosts",
                F.lit("WARNING").alias("level"), F.lit(True).alias("notify")))


def proxy_alerts(probes: DataFrame, slot_minutes: int = 30, check_router: bool = True,
                 check_proxy: bool = True, first_only: bool = False) -> DataFrame:
    """ERROR per monitor run of a proxy host whose router, else proxy, port is down.

    A run is a host and the probe time truncated to the monitor's slot.  A
    missing probe counts as open.  ``first_only`` keeps, per slot, only the
    first failing host in host order, as a scan that stops at the first
    failure would report.
    """
    slot = F.timestamp_seconds(
        F.floor(F.unix_seconds("ts") / (slot_minutes * 60)) * (slot_minutes * 60))
    p = probes.where(F.col("role") == "proxy").withColumn("slot_start", slot)
    runs = p.groupBy("host", "slot_start").agg(
        F.first("region").alias("region"),
        F.bool_or((F.col("port") == DB_PORT) & ~F.col("port_open")).alias("router_down"),
        F.bool_or((F.col("port") == PROXY_PORT) & ~F.col("port_open")).alias("proxy_down"))
    kind = F.lit(None).cast("string")
    if check_proxy:
        kind = F.when(F.col("proxy_down"), "PROXY_DOWN")
    if check_router:
        kind = F.when(F.col("router_down"), "ROUTER_DOWN").otherwise(kind)
    out = (runs.withColumn("kind", kind).where(F.col("kind").isNotNull())
           .select("host", "region", "slot_start", F.lit("ERROR").alias("level"), "kind"))
    if first_only:
        w = Window.partitionBy("slot_start").orderBy("host")
        out = out.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    return out


def health_alerts(probes: DataFrame) -> DataFrame:
    """Every alert of one monitor pass, in one shape: database, shortfall and proxy."""
    p = probes
    shape = ["host", "ts", "region", "level", "kind", "notify"]
    db = replica_alerts(p).select(*shape)
    short = (replica_shortfall(p).withColumn("kind", F.lit("SHORTFALL")).select(*shape))
    proxy = (proxy_alerts(p).withColumnRenamed("slot_start", "ts")
             .withColumn("notify", F.lit(True)).select(*shape))
    return db.unionByName(short).unionByName(proxy)


def route_alerts(alerts: DataFrame, channels: Sequence[tuple[str, bool]]) -> DataFrame:
    """Fan notifying alerts out to channels with a JSON payload.

    ``channels`` is the notification configuration, ``(name, enabled)`` pairs.
    A notifying alert goes to every enabled channel; an ERROR PORT_DOWN (an
    unreachable primary) goes to every channel, enabled or not.
    """
    every = F.array(*[F.lit(name) for name, _ in channels]).cast("array<string>")
    enabled = F.array(*[F.lit(name) for name, on in channels if on]).cast("array<string>")
    primary_down = (F.col("level") == "ERROR") & (F.col("kind") == "PORT_DOWN")
    targets = F.when(primary_down, every).when(F.col("notify"), enabled)
    text = F.concat_ws(" ", "level", "kind", "host",
                       F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return (alerts.where(F.col("notify") | primary_down)
            .withColumn("channel", F.explode(targets))
            .select("channel", "host", "ts", "kind", "level",
                    F.to_json(F.struct(text.alias("text"))).alias("payload")))


def discover_topology(probes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each cluster's acting primary and a replica from the latest probes before ``as_of``."""
    p = probes.where((F.col("port") == DB_PORT) & F.col("cluster").isNotNull()
                     & (F.col("ts") < F.lit(as_of)))
    latest = p.groupBy("region", "cluster", "host").agg(
        F.max_by(F.struct("port_open", "slave_hosts", "role"),
                 F.struct("ts", "probe_id")).alias("last"),
        F.bool_or(F.col("role") == "primary").alias("declared"))
    is_primary = F.col("last.port_open") & (F.col("last.slave_hosts") > 0)
    is_replica = F.col("last.port_open") & (F.col("last.slave_hosts") == 0)
    return (latest.groupBy("region", "cluster").agg(
                F.min(F.when(is_primary, F.col("host"))).alias("primary_host"),
                F.min(F.when(is_replica, F.col("host"))).alias("replica_host"),
                F.min(F.when(F.col("declared"), F.col("host"))).alias("declared_primary"))
            .withColumn("agrees", F.coalesce(
                F.col("primary_host") == F.col("declared_primary"), F.lit(False))))


def flush_signals(probes: DataFrame, relax_s: int = LAG_RELAX_S, restore_s: int = LAG_RESTORE_S) -> DataFrame:
    """The flush mode that each replica probe asks for (``_signal``), NULL where it holds the mode."""
    p = with_replica_status(probes.where((F.col("role") == "replica") & (F.col("port") == DB_PORT)))
    healthy = (F.col("port_open") & F.col("io_running").eqNullSafe("Yes")
               & F.col("sql_running").eqNullSafe("Yes") & F.col("lag_s").isNotNull())
    signal = (F.when(healthy & (F.col("lag_s") >= relax_s), F.lit(2))
              .when(healthy & (F.col("lag_s") <= restore_s), F.lit(1)))
    return distinct_probes(p.select("host", "probe_id", "ts", "lag_s", signal.alias("_signal")))


def lag_hysteresis(probes: DataFrame, relax_s: int = LAG_RELAX_S,
                   restore_s: int = LAG_RESTORE_S) -> DataFrame:
    """Flush-mode changes per replica: mode 2 at high lag, mode 1 at low lag.

    Only probes with the port open, both threads running and a known lag give
    a signal; any other probe holds the mode.  Each host starts in mode 1.
    The running mode is a last-non-NULL scan over (ts, probe_id).
    """
    base = flush_signals(probes, relax_s, restore_s)
    scanned = carry_last(base, ["host"], ["ts", "probe_id"], F.col("_signal"), "_mode",
                         day_bucket("ts"), before_out="_before")
    return (scanned
            .withColumn("mode", F.coalesce("_mode", F.lit(1)))
            .withColumn("previous_mode", F.coalesce("_before", F.lit(1)))
            .where(F.col("mode") != F.col("previous_mode"))
            .select("host", "probe_id", "ts", "lag_s", "previous_mode", "mode"))


def flush_mode_state(hosts: DataFrame, probes: DataFrame) -> DataFrame:
    """Each replica's flush mode after all probes since its stored mode was set.

    ``hosts`` holds ``host``, ``flush_mode`` and ``set_at``; a host without a
    stored mode starts in mode 1 and looks at all of its probes.  Applied to
    its own result, with the same probes, it changes nothing.
    """
    start = hosts.where("flush_mode is not null").select(
        "host", F.col("flush_mode").alias("_start"), F.col("set_at").alias("_start_at"))
    signals = flush_signals(probes)
    since = (signals.where("_signal is not null").join(start, "host", "left")
             .where(F.col("_start_at").isNull() | (F.col("ts") > F.col("_start_at"))))
    scanned = carry_last(since, ["host"], ["ts", "probe_id"], F.col("_signal"), "_before",
                         day_bucket("ts"), inclusive=False)
    changed = F.col("_signal") != F.coalesce("_before", "_start", F.lit(1))
    after = scanned.groupBy("host").agg(
        F.max_by("_signal", F.struct("ts", "probe_id")).alias("_last"),
        F.count(F.when(changed, 1)).alias("_changes"), F.max(F.when(changed, F.col("ts"))).alias("_changed_at"))
    return (signals.select("host").unionByName(start.select("host")).distinct()
            .join(start, "host", "left").join(after, "host", "left")
            .select("host", F.coalesce("_start", F.lit(1)).alias("start_mode"),
                    F.coalesce("_last", "_start", F.lit(1)).alias("flush_mode"),
                    F.coalesce("_changes", F.lit(0).cast("long")).alias("changes"),
                    F.coalesce("_changed_at", "_start_at").alias("set_at")))


def outage_episodes(probes: DataFrame) -> DataFrame:
    """Maximal runs of closed probes per host and port, with the probe that ended each."""
    p = distinct_probes(probes.select("host", "port", "ts", "probe_id", "port_open"))
    open_at = F.when(F.col("port_open"), F.struct("ts", "probe_id"))
    keys = ["host", "port"]
    scanned = carry_last(p, keys, ["ts", "probe_id"], open_at, "_opened_before",
                         day_bucket("ts"))
    scanned = carry_last(scanned, keys, ["ts", "probe_id"], open_at, "_opened_after",
                         day_bucket("ts"), descending=True)
    closed = scanned.where(~F.col("port_open"))
    return (closed.groupBy("host", "port", "_opened_before").agg(
                F.min("ts").alias("started_at"),
                F.max(F.col("_opened_after.ts")).alias("ended_at"),
                F.count(F.lit(1)).alias("closed_probes"))
            .withColumn("duration_s", whole_seconds_between("started_at", "ended_at"))
            .select("host", "port", "started_at", "ended_at", "closed_probes", "duration_s"))


def host_availability(probes: DataFrame) -> DataFrame:
    """Share of probes per host, port and UTC day that found the port open."""
    return (distinct_probes(probes.select("probe_id", "host", "port", "ts", "port_open"))
            .groupBy("host", "port", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("probes"),
                 F.count(F.when(F.col("port_open"), 1)).alias("open_probes"))
            .withColumn("availability", F.col("open_probes") / F.col("probes")))


def probe_lateness(probes: DataFrame, late_after_s: int = 1800) -> DataFrame:
    """How late probes reach the collector, per region and UTC day of the probe."""
    delay = whole_seconds_between("ts", "collected_at")
    return (distinct_probes(probes.select("probe_id", "region", "ts", delay.alias("_delay")))
            .groupBy("region", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("probes"),
                 F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late_probes"),
                 F.max("_delay").alias("max_delay_s")))


def lag_quantiles(probes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50, p95 and p99 lag per host (each one of the group's values).

    ``percentile_approx`` keeps a bounded sketch per group, so a host with a
    huge number of probes costs no more memory than a small one; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    p = distinct_probes(with_replica_status(probes.where(F.col("status_text").isNotNull()))
                        .where(F.col("lag_s").isNotNull()).select("probe_id", "host", "ts", "lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (p.groupBy("host", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("host", "day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def replication_links(probes: DataFrame) -> DataFrame:
    """Each database host's replication source from its latest port-3306 probe."""
    p = with_replica_status(probes.where(F.col("port") == DB_PORT))
    return p.groupBy("host").agg(
        F.max_by("master_host", F.struct("ts", "probe_id")).alias("source"))


def replication_chains(probes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Root primary of every database host, following source links; cycles flagged.

    Pointer jumping: each round replaces a host's pointer by its pointer's
    pointer, doubling the distance covered, so ``log2(hosts)`` rounds reach
    every root.  A host whose pointer still is not a root after that many
    rounds sits on, or leads into, a cycle.  Each round is a join of
    host-sized tables; the state is checkpointed to cut lineage.
    """
    links = replication_links(probes)
    # Sources that never probed are roots of their own.
    outside = (links.where(F.col("source").isNotNull()).select(F.col("source").alias("host"))
               .distinct().join(links.select("host"), "host", "left_anti")
               .withColumn("source", F.lit(None).cast("string")))
    nodes = links.unionByName(outside)
    state = nodes.select(
        "host",
        F.coalesce("source", "host").alias("ptr"),
        F.when(F.col("source").isNotNull(), 1).otherwise(0).alias("dist"))
    roots = nodes.where(F.col("source").isNull()).select(F.col("host").alias("ptr"))
    n = nodes.count()
    rounds = max_rounds if max_rounds is not None else max(1, (n - 1).bit_length()) + 1
    spark = probes.sparkSession
    for _ in range(rounds):
        nxt = state.select(F.col("host").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("dist").alias("dist2"))
        state = (state.join(nxt, "ptr", "left")
                 .select("host", F.coalesce("ptr2", "ptr").alias("ptr"),
                         (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist")))
        state = state.checkpoint() if spark.sparkContext.getCheckpointDir() else state.cache()
    resolved = state.join(roots.withColumn("_root", F.lit(True)), "ptr", "left")
    cycle = F.col("_root").isNull()
    return (resolved.join(links.select("host"), "host")
            .select("host",
                    F.when(~cycle, F.col("ptr")).alias("root_host"),
                    F.when(~cycle, F.col("dist")).cast("int").alias("depth"),
                    cycle.alias("cycle")))


# ---------------------------------------------------------------- log lines

def parse_monitor_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monitor lines as (parsed rows, quarantined rows with their line_id)."""
    m = distinct_lines(lines.where(F.col("source") == "monitor"))
    m = m.withColumns(parsing.monitor_line_columns(F.col("line")))
    ok = m.where(F.col("logged_at").isNotNull()).select(
        "line_id", "host", "line_no", "logged_at", "level", "message")
    bad = m.where(F.col("logged_at").isNull()).select(
        "line_id", "host", "file_name", "line_no", "line",
        F.lit("NO_LEADING_TIME").alias("reason"))
    return ok, bad


def parse_failover_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failover hook lines as (typed events, quarantined lines)."""
    h = distinct_lines(lines.where(F.col("source") == "failover_hook"))
    h = h.withColumns(parsing.hook_line_columns(F.col("line")))
    ok = h.where(F.col("event_at").isNotNull()).select(
        "line_id", F.col("host").alias("proxy_host"), "event_at", "initiator_host",
        "initiator_port", "event", "live_nodes", "slave_list")
    bad = h.where(F.col("event_at").isNull()).select(
        "line_id", "host", "line_no", "line", F.lit("NOT_A_HOOK_LINE").alias("reason"))
    return ok, bad


def merged_runs(runs: DataFrame, gap_minutes: int = 45) -> DataFrame:
    """Stretches of time in which a monitor kept starting runs: ``host``, ``runs_from``, ``runs_until``.

    ``runs`` has the same columns; a single start is a stretch of no length.
    Stretches at most ``gap_minutes`` apart become one.  The order in which starts
    come, and how often, makes no difference.
    """
    length = F.unix_micros("runs_until") - F.unix_micros("runs_from")
    # A session ends just before its gap has passed, so the gap is one microsecond longer.
    gap = F.make_interval(secs=((length + F.lit(gap_minutes * 60_000_000 + 1)) / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (runs.groupBy("host", F.session_window("runs_from", gap))
            .agg(F.min("runs_from").alias("runs_from"), F.max("runs_until").alias("runs_until"))
            .select("host", "runs_from", "runs_until"))


def silences(runs: DataFrame, newest: dt.datetime | None, gap_minutes: int = 45) -> DataFrame:
    """Times without a run: between the stretches of ``merged_runs``, and from the last one if ``newest`` is past its gap."""
    following = F.lead("runs_from").over(Window.partitionBy("host").orderBy("runs_from"))
    late = F.lit(newest).cast("timestamp") > F.col("runs_until") + F.make_interval(mins=F.lit(gap_minutes))
    return (runs.withColumn("resumed_at", following).where(F.col("resumed_at").isNotNull() | late)
            .select("host", F.col("runs_until").alias("silent_since"), "resumed_at",
                    whole_seconds_between("runs_until", "resumed_at").alias("silent_s")))


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per source, host, UTC day and bracketed level; lines without a time skipped."""
    t = distinct_lines(lines).withColumn("_at", parsing.any_log_time(F.col("line")))
    return (t.where(F.col("_at").isNotNull())
            .groupBy("source", "host", utc_day("_at").alias("day"),
                     parsing.bracketed_level(F.col("line")).alias("level"))
            .agg(F.count(F.lit(1)).alias("lines")))


def run_durations(parsed: DataFrame, block: int = 100_000) -> DataFrame:
    """Pair each monitor run's start line with its finish line.

    Only start and finish lines matter: a finish closes the run whose start is
    the marker just before it, so each start looks at the next marker of its
    host in line order (a later-scan that needs no per-host task).
    """
    markers = (parsed.withColumn(
        "_kind", F.when(F.col("message").contains("started"), "S")
        .when(F.col("message").contains("finished"), "F"))
        .where(F.col("_kind").isNotNull())
        .select("host", "line_id", "line_no", "logged_at", "_kind"))
    nxt = carry_last(markers, ["host"], ["line_no", "line_id"],
                     F.struct("_kind", "logged_at"), "_next", block_bucket("line_no", block),
                     inclusive=False, descending=True)
    finished = F.when(F.col("_next._kind") == "F", F.col("_next.logged_at"))
    return (nxt.where(F.col("_kind") == "S")
            .select("host", "line_id", F.col("logged_at").alias("started_at"),
                    finished.alias("finished_at"))
            .withColumn("duration_s", whole_seconds_between("started_at", "finished_at")))


def archive_weeks(lines: DataFrame, block: int = 100_000) -> DataFrame:
    """Monitor lines with the time used for archiving and the Monday of its week.

    A line without a valid leading time takes the time of the nearest earlier
    line of its host that has one, else its ``collected_at``.
    """
    m = distinct_lines(lines.where(F.col("source") == "monitor"))
    m = m.withColumn("_own", parsing.monitor_time(parsing.without_trailing_cr(F.col("line"))))
    m = carry_last(m, ["host"], ["line_no", "line_id"], F.col("_own"), "_earlier",
                   block_bucket("line_no", block))
    return (m.withColumn("line_at", F.coalesce("_own", "_earlier", "collected_at"))
            .withColumn("week_start", F.to_date(F.date_trunc("week", "line_at")))
            .drop("_own", "_earlier"))


def archive_summary(weeks: DataFrame, as_of: dt.datetime, retention_days: int = 16) -> DataFrame:
    """One row per host and week: line count, latest line and whether it has expired."""
    cutoff = F.lit(as_of) - F.make_interval(days=F.lit(retention_days))
    return (weeks.groupBy("host", "week_start")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("line_at").alias("last_line_at"))
            .withColumn("expired", F.col("last_line_at") <= cutoff))


def recovery_report(lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Where replication stopped on each replica, and whether a restart there could work.

    The as-of match to the host's next probe at or after the stop is a
    later-scan over the union of stop lines and probes, ordered by time with
    stop lines first on ties.
    """
    stops = (distinct_lines(lines.where((F.col("source") == "mysqld_error")
                                        & F.col("line").contains("replication stopped")))
             .withColumn("_fields", F.split(F.col("line"), " ")))
    last_field = F.element_at("_fields", -1)
    stops = stops.select(
        "line_id", "host",
        parsing.iso_time(F.col("line")).alias("stopped_at"),
        F.try_element_at("_fields", F.lit(15)).alias("log_file"),
        F.when(last_field.rlike(r"^[0-9]+$"), last_field.try_cast("bigint")).alias("position"))
    status = with_replica_status(distinct_probes(probes).where(F.col("port") == DB_PORT))
    events = (stops.select("host", F.col("stopped_at").alias("_t"), F.lit(0).alias("_side"),
                           F.col("line_id").alias("_id"),
                           F.lit(None).cast("struct<master_host:string,io:string,sql:string>")
                           .alias("_probe"))
              .unionByName(status.select(
                  "host", F.col("ts").alias("_t"), F.lit(1).alias("_side"),
                  F.col("probe_id").alias("_id"),
                  F.struct(F.col("master_host"), F.col("io_running").alias("io"),
                           F.col("sql_running").alias("sql")).alias("_probe"))))
    matched = carry_last(events.where(F.col("_t").isNotNull()), ["host"], ["_t", "_side", "_id"],
                         F.col("_probe"), "_next", day_bucket("_t"), descending=True)
    nxt = matched.where(F.col("_side") == 0).select(F.col("_id").alias("line_id"), "_next")
    fixed = (F.col("log_file").isNotNull() & F.col("position").isNotNull()
             & F.col("_next.master_host").isNotNull()
             & F.col("_next.io").eqNullSafe("Yes") & F.col("_next.sql").eqNullSafe("Yes"))
    return (stops.join(nxt, "line_id", "left")
            .select("line_id", "host", "stopped_at", "log_file", "position",
                    F.col("_next.master_host").alias("master_host"),
                    F.coalesce(fixed, F.lit(False)).alias("fixed")))


def promotion_plan(events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Whom to promote, and which replicas to point there, for every host that went down.

    ``hosts`` holds each ``host`` with its ``cluster`` and ``pair_position`` (1
    or 2 in the cluster's promotion pair, else NULL); of several hosts at one
    position the smallest name counts.  ``in_pair`` tells whether the failed
    host was one of the pair.  Only a lost primary has the columns after it: the
    pair's other host, whether that was among the live nodes, and the cluster's
    remaining hosts.  An unknown failed host has no cluster and nothing after it.
    """
    down = (events.where(F.col("event").isin("master_down", "slave_down"))
            .select("line_id", "event_at", "event", F.col("initiator_host").alias("failed_host"), "live_nodes"))
    # A cluster is a handful of machines, so its list of hosts stays short.
    clusters = hosts.groupBy("cluster").agg(
        F.min(F.when(F.col("pair_position") == 1, F.col("host"))).alias("_first"),
        F.min(F.when(F.col("pair_position") == 2, F.col("host"))).alias("_second"),
        F.array_sort(F.collect_set("host")).alias("_hosts"))
    failed = F.col("failed_host")
    promote = F.when(failed.eqNullSafe(F.col("_first")), F.col("_second")).otherwise(F.col("_first"))
    involved = F.array_compact(F.array("_first", "_second", "failed_host"))
    chosen = F.col("promote_host").isNotNull()
    return (down.join(hosts.select(F.col("host").alias("failed_host"), "cluster"), "failed_host", "left")
            .join(clusters, "cluster", "left")
            .withColumn("promote_host", F.when((F.col("event") == "master_down") & F.col("cluster").isNotNull(), promote))
            .select("line_id", "event_at", "event", "failed_host", "cluster",
                    F.when(F.col("cluster").isNotNull(), failed.eqNullSafe(F.col("_first"))
                           | failed.eqNullSafe(F.col("_second"))).alias("in_pair"),
                    "promote_host",
                    F.when(chosen, F.coalesce(F.array_contains("live_nodes", F.col("promote_host")), F.lit(False)))
                    .alias("promote_alive"),
                    F.when(chosen, F.array_except("_hosts", involved)).alias("repoint_hosts")))


def promotion_readiness(probes: DataFrame, hosts: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Which replica to promote if a primary failed during a monitor run, and how the pair's standby compares.

    Replicas of one primary compare by the binary log they have applied: its
    number, then the position.  A host's latest answer of the slot counts.
    ``standby_rank`` is 1 if no replica is ahead of the standby; otherwise
    promoting it would lose changes.  It is NULL if the standby didn't answer as a
    replica of that primary.
    """
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / (slot_minutes * 60)) * slot_minutes * 60)
    number = F.regexp_extract("log_file", r"\.([0-9]+)$", 1).try_cast("decimal(38,0)")
    answers = (with_replica_status(probes.where((F.col("port") == DB_PORT) & F.col("port_open") & F.col("cluster").isNotNull()))
               .select("host", slot.alias("slot_start"), F.struct("ts", "probe_id").alias("at"), F.struct(
                   "cluster", "master_host", number.alias("log_number"), "exec_pos").alias("answer"))
               .where("answer.master_host IS NOT NULL AND answer.log_number IS NOT NULL AND answer.exec_pos IS NOT NULL"))
    # The latest answer also settles redeliveries, which are exact copies.
    latest = (answers.groupBy("host", "slot_start").agg(F.max_by("answer", "at").alias("answer"))
              .select("host", "slot_start", "answer.cluster", "answer.master_host",
                      F.struct("answer.log_number", "answer.exec_pos").alias("position")))
    primaries = latest.select("master_host").distinct().select(
        F.lit(0).alias("line_id"), F.lit(None).cast("timestamp").alias("event_at"), F.lit("master_down").alias("event"),
        F.col("master_host").alias("initiator_host"), F.array().cast("array<string>").alias("live_nodes"))
    standbys = (promotion_plan(primaries, hosts).groupBy(F.col("failed_host").alias("master_host"))
                .agg(F.min("promote_host").alias("standby_host")))
    group = ["cluster", "slot_start", "master_host"]
    placed = latest.join(standbys, "master_host", "left").withColumn("_standby", F.max(
        F.when(F.col("host") == F.col("standby_host"), F.col("position"))).over(Window.partitionBy(*group)))
    backwards = F.struct(-F.col("position.log_number"), -F.col("position.exec_pos"), "host")
    ahead = F.count(F.when(F.col("position") > F.col("_standby"), 1))
    return placed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("replicas"), F.min_by("host", backwards).alias("best_host"),
        F.first("standby_host").alias("standby_host"),
        F.when(F.first("_standby").isNotNull(), ahead + 1).alias("standby_rank"))


def failover_decisions(events: DataFrame, pairs: DataFrame, probes: DataFrame,
                       grace_s: int = 0) -> DataFrame:
    """Which host of the fixed pair to promote for every ``master_down`` event.

    ``pairs`` maps a host to its cluster's pair ``(host, first_host,
    second_host)``.  The second is promoted when the failed host is the first,
    otherwise the first.  A successful port-3306 probe of the failed host
    within ``[event_at, event_at + grace]`` cancels the decision.
    """
    down = (events.where(F.col("event") == "master_down")
            .select("line_id", "event_at", F.col("initiator_host").alias("failed_host")))
    pair = pairs.select(F.col("host").alias("failed_host"), "first_host", "second_host")
    decided = (down.join(pair, "failed_host", "left")
               .withColumn("promote_host",
                           F.when(F.col("failed_host") == F.col("first_host"), F.col("second_host"))
                           .otherwise(F.col("first_host"))))
    answered = probes.where((F.col("port") == DB_PORT) & F.col("port_open"))
    grace = F.make_interval(secs=F.lit(grace_s))
    checked = exists_in_interval(decided, answered, "line_id", "failed_host", "host",
                                 F.col("event_at"), F.col("event_at") + grace, "ts",
                                 bucket_seconds=max(3600, grace_s), out="cancelled")
    return checked.select("line_id", "event_at", "failed_host", "promote_host", "cancelled")


def alert_kinds() -> Column:
    """Notification flag of an alert kind in the combined alert table."""
    return F.col("kind").isin(*NOTIFYING_KINDS)


def error_sessions(parsed: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Incident sessions of each host's WARNING and ERROR monitor lines.

    Lines in ``logged_at`` order (ties by line_id) join the session of the
    previous line when at most ``gap_minutes`` later; a longer gap opens a new
    session.
    """
    lines = (parsed.where(F.col("level").isin("WARNING", "ERROR"))
             .select("host", "line_id", "logged_at", "level"))
    return (sessions(lines, ["host"], "logged_at", ["line_id"], gap_minutes)
            .groupBy("host", "session_start")
            .agg(F.max("logged_at").alias("session_end"), F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors")))


def cluster_incidents(probes: DataFrame, events: DataFrame, gap_minutes: int = 60, lead_minutes: int = 30,
                      bucket_s: int = 21_600) -> DataFrame:
    """Alerts of all hosts of a cluster joined into incidents, with the failovers they led to.

    A notifying alert belongs to the incident of the cluster's previous one if
    it comes at most ``gap_minutes`` later.  ``events`` are parsed failover hook
    lines; a host that went down counts for each incident it has alerts in, from
    ``lead_minutes`` before its start to its end.  Incidents and events meet in
    buckets of time, so a host's whole history is never paired.
    """
    shape = ["probe_id", "ts", "cluster", "host", "level", "kind"]
    alerts = (replica_alerts(probes).where("notify").select(*shape)
              .unionByName(replica_shortfall(probes).where("notify AND cluster IS NOT NULL")
                           .withColumn("kind", F.lit("SHORTFALL")).select(*shape)))
    # One row per host of an incident; few even where a host sends most alerts.
    first = F.struct("ts", "probe_id", "host", "kind")
    by_host = (sessions(alerts, ["cluster"], "ts", ["probe_id"], gap_minutes)
               .groupBy("cluster", F.col("session_start").alias("started_at"), "host")
               .agg(F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("alerts"), F.min(first).alias("first"),
                    F.bool_or(F.col("level") == "ERROR").alias("down")))
    incidents = by_host.groupBy("cluster", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("hosts"),
        F.min("first").alias("first"), F.bool_or("down").alias("primary_down"))

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / bucket_s)

    begins = F.col("started_at") - F.make_interval(mins=F.lit(lead_minutes))
    watched = (by_host.select("cluster", "started_at", "host")
               .join(incidents.select("cluster", "started_at", "ended_at"), ["cluster", "started_at"])
               .withColumn("bucket", F.explode(F.sequence(bucket(begins), bucket(F.col("ended_at"))))))
    downs = events.where(F.col("event") == "master_down").select(
        F.col("initiator_host").alias("host"), "event_at", bucket(F.col("event_at")).alias("bucket"))
    failovers = (watched.join(downs, ["host", "bucket"])
                 .where((F.col("event_at") >= begins) & (F.col("event_at") <= F.col("ended_at")))
                 .groupBy("cluster", "started_at").agg(F.count(F.lit(1)).alias("failovers")))
    return (incidents.join(failovers, ["cluster", "started_at"], "left")
            .select("cluster", "started_at", "ended_at", "alerts", "hosts", F.col("first.host").alias("first_host"),
                    F.col("first.kind").alias("first_kind"), "primary_down",
                    F.coalesce("failovers", F.lit(0)).cast("bigint").alias("failovers")))


def schema_change_windows(probes: DataFrame, max_lag_s: int = 60, slot_minutes: int = 30) -> DataFrame:
    """Per cluster and UTC hour of the day, how often all probed replicas kept up.

    An online schema change copies rows only while replicas follow.  A slot is
    clear if every replica probe in it has its port open, both threads running
    and a known lag of at most ``max_lag_s``.  Redelivered probes can't change
    that, so they need no removal.
    """
    p = with_replica_status(probes.where(
        (F.col("role") == "replica") & (F.col("port") == DB_PORT) & F.col("cluster").isNotNull() & F.col("ts").isNotNull()))
    follows = (F.col("port_open") & (F.col("io_running") == "Yes") & (F.col("sql_running") == "Yes")
               & (F.col("lag_s") <= max_lag_s))
    slot = F.floor(F.unix_seconds("ts") / (60 * slot_minutes))
    slots = (p.groupBy("cluster", slot.alias("slot"))
             .agg(F.bool_and(F.coalesce(follows, F.lit(False))).alias("clear")))
    hour = F.floor(F.col("slot") * slot_minutes / 60) % 24
    return (slots.groupBy("cluster", hour.cast("int").alias("hour_of_day"))
            .agg(F.count("*").alias("slots"), F.count_if("clear").alias("clear_slots"))
            .withColumn("clear_share", F.col("clear_slots") / F.col("slots")))
