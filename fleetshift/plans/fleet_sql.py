"""Reference SQL (DuckDB dialect) stating what the fleet-health jobs return.

Each constant is a whole query over the tables registered under their own
names; tests run it and compare its rows with the Spark job's.  Timestamps
stay instants; UTC dates and truncations go through ``timezone('UTC', ...)``.
"""

from __future__ import annotations


def _field(key: str) -> str:
    pattern = f"(?m)^[ \\t]*{key}: (.*)$"
    return (f"CASE WHEN parsed AND regexp_matches(status_text, '(?m)^[ \\t]*{key}: ') "
            f"THEN regexp_replace(regexp_extract(status_text, '{pattern}', 1), '^\\s+|\\s+$', '', 'g') END")


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^-?[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


def status_columns(src: str) -> str:
    """A SELECT adding the parsed replica-status fields to every row of ``src``."""
    return f"""
SELECT *,
  {_field('Master_Host')} AS master_host,
  {_field('Slave_IO_Running')} AS io_running,
  {_field('Slave_SQL_Running')} AS sql_running,
  {_number(_field('Seconds_Behind_Master'))} AS lag_s,
  {_field('Master_Log_File')} AS log_file,
  {_number(_field('Exec_Master_Log_Pos'))} AS exec_pos
FROM (SELECT *, coalesce(regexp_matches(status_text, '(?m)^[ \\t]*Slave_IO_Running: '), false) AS parsed
      FROM {src})"""


DISTINCT_PROBES = "(SELECT DISTINCT ON (probe_id) * FROM host_probes ORDER BY probe_id)"

PARSE_REPLICA_STATUS = f"""
SELECT probe_id, host, ts, master_host, io_running, sql_running, lag_s, log_file, exec_pos, parsed
FROM ({status_columns(DISTINCT_PROBES)}) WHERE status_text IS NOT NULL
"""

REPLICA_ALERT_ROWS = f"""
SELECT probe_id, ts, region, cluster, host,
  CASE kind WHEN 'PORT_DOWN' THEN CASE WHEN role = 'primary' THEN 'ERROR' ELSE 'WARNING' END
            WHEN 'THREADS' THEN 'WARNING' WHEN 'LAG' THEN 'WARNING' ELSE 'INFO' END AS level,
  kind, kind IN ('PORT_DOWN', 'THREADS') AS notify, lag_s
FROM (
  SELECT *, CASE WHEN NOT port_open THEN 'PORT_DOWN'
                 WHEN slave_hosts > 0 THEN NULL
                 WHEN io_running IS DISTINCT FROM 'Yes' OR sql_running IS DISTINCT FROM 'Yes' THEN 'THREADS'
                 WHEN lag_s > 3600 THEN 'LAG' ELSE 'OK' END AS kind
  FROM ({status_columns(DISTINCT_PROBES)}) WHERE port = 3306 AND cluster IS NOT NULL)
WHERE kind IS NOT NULL
"""
REPLICA_ALERTS = REPLICA_ALERT_ROWS

REPLICA_SHORTFALL = f"""
SELECT probe_id, ts, region, cluster, host, slave_hosts, 'WARNING' AS level, true AS notify
FROM {DISTINCT_PROBES}
WHERE port = 3306 AND port_open AND slave_hosts >= 1 AND slave_hosts < 3
"""

PROXY_ALERTS = f"""
SELECT host, region, slot_start, 'ERROR' AS level,
       CASE WHEN router_down THEN 'ROUTER_DOWN' ELSE 'PROXY_DOWN' END AS kind
FROM (
  SELECT host, to_timestamp(CAST(floor(epoch(ts) / 1800) * 1800 AS BIGINT)) AS slot_start,
         min(region) AS region,
         bool_or(port = 3306 AND NOT port_open) AS router_down,
         bool_or(port = 8989 AND NOT port_open) AS proxy_down
  FROM {DISTINCT_PROBES} WHERE role = 'proxy'
  GROUP BY 1, 2)
WHERE router_down OR proxy_down
"""

HEALTH_CHECK_RUN = f"""
SELECT host, ts, region, level, kind, notify FROM ({REPLICA_ALERT_ROWS})
UNION ALL
SELECT host, ts, region, level, 'SHORTFALL', notify FROM ({REPLICA_SHORTFALL})
UNION ALL
SELECT host, slot_start, region, level, kind, true FROM ({PROXY_ALERTS})
"""

ROUTE_ALERTS = f"""
SELECT c.channel, a.host, a.ts, a.kind, a.level,
  '{{"text":"' || a.level || ' ' || a.kind || ' ' || a.host || ' '
    || strftime(timezone('UTC', a.ts), '%Y-%m-%dT%H:%M:%SZ') || '"}}' AS payload
FROM ({HEALTH_CHECK_RUN}) a, (VALUES ('chat', true), ('messenger', false)) c(channel, enabled)
WHERE (a.level = 'ERROR' AND a.kind = 'PORT_DOWN') OR (a.notify AND c.enabled)
"""

DISCOVER_TOPOLOGY = f"""
WITH p AS (SELECT * FROM {DISTINCT_PROBES}
           WHERE port = 3306 AND cluster IS NOT NULL AND ts < TIMESTAMPTZ '2026-12-07 00:00:00+00'),
latest AS (SELECT *, row_number() OVER (PARTITION BY region, cluster, host ORDER BY ts DESC, probe_id DESC) AS rn FROM p),
declared AS (SELECT region, cluster, host, bool_or(role = 'primary') AS is_declared FROM p GROUP BY ALL),
per_cluster AS (
  SELECT l.region, l.cluster,
         min(l.host) FILTER (WHERE l.port_open AND l.slave_hosts > 0) AS primary_host,
         min(l.host) FILTER (WHERE l.port_open AND l.slave_hosts = 0) AS replica_host,
         min(d.host) FILTER (WHERE d.is_declared) AS declared_primary
  FROM latest l JOIN declared d USING (region, cluster, host) WHERE l.rn = 1 GROUP BY ALL)
SELECT region, cluster, primary_host, replica_host, declared_primary,
       coalesce(primary_host = declared_primary, false) AS agrees
FROM per_cluster
"""

LAG_HYSTERESIS = f"""
WITH s AS ({status_columns(DISTINCT_PROBES)}),
g AS (SELECT host, probe_id, ts, lag_s,
        CASE WHEN port_open AND io_running = 'Yes' AND sql_running = 'Yes' AND lag_s IS NOT NULL THEN
             CASE WHEN lag_s >= 100 THEN 2 WHEN lag_s <= 10 THEN 1 END END AS sig
      FROM s WHERE role = 'replica' AND port = 3306),
m AS (SELECT *, coalesce(last_value(sig IGNORE NULLS) OVER (PARTITION BY host ORDER BY ts, probe_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS mode FROM g),
c AS (SELECT *, coalesce(lag(mode) OVER (PARTITION BY host ORDER BY ts, probe_id), 1) AS previous_mode FROM m)
SELECT host, probe_id, ts, lag_s, previous_mode, mode FROM c WHERE mode <> previous_mode
"""

FLUSH_MODE_STATE = f"""
WITH start AS (SELECT host, flush_mode AS mode, set_at FROM cluster_hosts WHERE flush_mode IS NOT NULL),
s AS (SELECT * FROM ({status_columns(DISTINCT_PROBES)}) WHERE role = 'replica' AND port = 3306),
d AS (SELECT s.host, ts, probe_id, coalesce(start.mode, 1) AS mode,
        CASE WHEN lag_s >= 100 THEN 2 ELSE 1 END AS sig
      FROM s LEFT JOIN start USING (host)
      WHERE port_open AND io_running = 'Yes' AND sql_running = 'Yes' AND (lag_s >= 100 OR lag_s <= 10)
        AND (set_at IS NULL OR ts > set_at)),
c AS (SELECT *, sig <> coalesce(lag(sig) OVER (PARTITION BY host ORDER BY ts, probe_id), mode) AS changed FROM d),
a AS (SELECT host, arg_max(sig, (ts, probe_id)) AS last_mode, count(*) FILTER (WHERE changed) AS changes,
             max(ts) FILTER (WHERE changed) AS changed_at FROM c GROUP BY host)
SELECT host, coalesce(start.mode, 1) AS start_mode, coalesce(last_mode, start.mode, 1) AS flush_mode,
       coalesce(changes, 0) AS changes, coalesce(changed_at, set_at) AS set_at
FROM (SELECT host FROM s UNION SELECT host FROM start) LEFT JOIN start USING (host) LEFT JOIN a USING (host)
"""

OUTAGE_EPISODES = f"""
WITH o AS (SELECT host, port, ts, probe_id, port_open,
             sum(CASE WHEN port_open THEN 1 ELSE 0 END) OVER (PARTITION BY host, port ORDER BY ts, probe_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
           FROM {DISTINCT_PROBES}),
e AS (SELECT host, port, grp, min(ts) AS started_at, count(*) AS closed_probes
      FROM o WHERE NOT port_open GROUP BY ALL),
n AS (SELECT host, port, grp, ts AS ended_at FROM o WHERE port_open)
SELECT e.host, e.port, e.started_at, n.ended_at, e.closed_probes,
       CAST(floor((epoch_us(n.ended_at) - epoch_us(e.started_at)) / 1000000) AS BIGINT) AS duration_s
FROM e LEFT JOIN n ON n.host = e.host AND n.port = e.port AND n.grp = e.grp + 1
"""

HOST_AVAILABILITY = f"""
SELECT host, port, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS probes,
       count(*) FILTER (WHERE port_open) AS open_probes,
       CAST(count(*) FILTER (WHERE port_open) AS DOUBLE) / count(*) AS availability
FROM {DISTINCT_PROBES} GROUP BY 1, 2, 3
"""

PROBE_LATENESS_REPORT = f"""
SELECT region, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS probes,
       count(*) FILTER (WHERE d > 1800) AS late_probes, max(d) AS max_delay_s
FROM (SELECT *, CAST(floor((epoch_us(collected_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS d
      FROM {DISTINCT_PROBES})
GROUP BY 1, 2
"""

REPLICATION_CHAINS = f"""
WITH RECURSIVE s AS ({status_columns(DISTINCT_PROBES)}),
l AS (SELECT host, master_host AS src FROM (
        SELECT host, master_host, row_number() OVER (PARTITION BY host ORDER BY ts DESC, probe_id DESC) AS rn
        FROM s WHERE port = 3306) WHERE rn = 1),
walk(start, cur, depth, path, cyc) AS (
  SELECT host, host, 0, [host], false FROM l
  UNION ALL
  SELECT w.start, x.src, w.depth + 1, list_append(w.path, x.src), list_contains(w.path, x.src)
  FROM walk w JOIN l x ON x.host = w.cur
  WHERE x.src IS NOT NULL AND NOT w.cyc)
SELECT start AS host, CASE WHEN cyc THEN NULL ELSE cur END AS root_host,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth, cyc AS cycle
FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk)
WHERE rn = 1
"""

DISTINCT_LINES = "(SELECT DISTINCT ON (line_id) * FROM log_lines ORDER BY line_id)"

MONITOR_PARSED = f"""
SELECT line_id, host, line_no, logged_at,
       NULLIF(regexp_extract(rest, '^\\[(INFO|WARNING|ERROR)\\] ', 1), '') AS level,
       regexp_replace(regexp_replace(rest, '^\\[(INFO|WARNING|ERROR)\\] ', ''), '^\\s+|\\s+$', '', 'g') AS message
FROM (
  SELECT *, timezone('UTC', try_strptime(head, '%Y-%m-%d %H:%M:%S')) AS logged_at, substr(t, 21) AS rest
  FROM (SELECT line_id, host, line_no, t,
               regexp_extract(t, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) ', 1) AS head
        FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM {DISTINCT_LINES} WHERE source = 'monitor'))
  WHERE head <> '')
WHERE logged_at IS NOT NULL
"""
PARSE_MONITOR_LOG = MONITOR_PARSED

HOOK = ("^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}Z) "
        "initiator=\\[([^\\]\\s]+)\\]:([0-9]+) event=(\\S+) live_nodes=(\\S*) slave_list=(\\S*)$")


def _nodes(group: int) -> str:
    v = f"regexp_extract(t, '{HOOK}', {group})"
    return (f"CASE WHEN {v} = '' THEN CAST([] AS VARCHAR[]) ELSE "
            f"list_transform(string_split({v}, ','), lambda x: regexp_extract(x, '^\\[([^\\]]*)\\]', 1)) END")


PARSE_FAILOVER_EVENTS = f"""
SELECT line_id, host AS proxy_host,
       timezone('UTC', strptime(regexp_extract(t, '{HOOK}', 1), '%Y-%m-%dT%H:%M:%S.%fZ')) AS event_at,
       regexp_extract(t, '{HOOK}', 2) AS initiator_host,
       CAST(regexp_extract(t, '{HOOK}', 3) AS INTEGER) AS initiator_port,
       regexp_extract(t, '{HOOK}', 4) AS event,
       {_nodes(5)} AS live_nodes, {_nodes(6)} AS slave_list
FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM {DISTINCT_LINES} WHERE source = 'failover_hook')
WHERE regexp_matches(t, '{HOOK}')
"""

PROXY_FAILOVER_PAIRS = f"""
WITH pairs AS (
  SELECT cluster, min(host) FILTER (WHERE pair_position = 1) AS a,
         min(host) FILTER (WHERE pair_position = 2) AS b
  FROM cluster_hosts GROUP BY cluster),
events AS (
  SELECT e.line_id, e.event_at, e.event, e.initiator_host AS failed_host, e.live_nodes, h.cluster, p.a, p.b,
         CASE WHEN e.event = 'master_down' AND e.initiator_host IS NOT DISTINCT FROM p.a THEN p.b
              WHEN e.event = 'master_down' THEN p.a END AS promote_host
  FROM ({PARSE_FAILOVER_EVENTS}) e
  LEFT JOIN cluster_hosts h ON h.host = e.initiator_host LEFT JOIN pairs p ON p.cluster = h.cluster
  WHERE e.event IN ('master_down', 'slave_down'))
SELECT line_id, event_at, event, failed_host, cluster,
       CASE WHEN cluster IS NOT NULL THEN coalesce(failed_host = a, false) OR coalesce(failed_host = b, false) END AS in_pair,
       promote_host,
       CASE WHEN promote_host IS NOT NULL THEN coalesce(list_contains(live_nodes, promote_host), false) END AS promote_alive,
       CASE WHEN promote_host IS NOT NULL THEN coalesce((
         SELECT list(o.host ORDER BY o.host) FROM cluster_hosts o
         WHERE o.cluster = events.cluster AND o.host <> failed_host
           AND o.host IS DISTINCT FROM events.a AND o.host IS DISTINCT FROM events.b), []) END AS repoint_hosts
FROM events
"""

LOG_LEVEL_COUNTS = f"""
SELECT source, host, CAST(timezone('UTC', line_at) AS DATE) AS day, level, count(*) AS lines
FROM (
  SELECT source, host,
    coalesce(timezone('UTC', try_strptime(NULLIF(regexp_extract(line, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1), ''), '%Y-%m-%d %H:%M:%S')),
             timezone('UTC', try_strptime(NULLIF(regexp_extract(line, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{6}}Z)', 1), ''), '%Y-%m-%dT%H:%M:%S.%fZ'))) AS line_at,
    coalesce(upper(NULLIF(regexp_extract(line, '\\[(\\pL+)\\]', 1), '')), 'NONE') AS level
  FROM {DISTINCT_LINES})
WHERE line_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

RUN_DURATIONS = f"""
WITH m AS (SELECT *, CASE WHEN contains(message, 'started') THEN 'S'
                          WHEN contains(message, 'finished') THEN 'F' END AS kind
           FROM ({MONITOR_PARSED})),
k AS (SELECT *, lead(kind) OVER (PARTITION BY host ORDER BY line_no, line_id) AS next_kind,
             lead(logged_at) OVER (PARTITION BY host ORDER BY line_no, line_id) AS next_at
      FROM m WHERE kind IS NOT NULL)
SELECT host, line_id, logged_at AS started_at,
       CASE WHEN next_kind = 'F' THEN next_at END AS finished_at,
       CAST(floor((epoch_us(CASE WHEN next_kind = 'F' THEN next_at END) - epoch_us(logged_at)) / 1000000) AS BIGINT) AS duration_s
FROM k WHERE kind = 'S'
"""

ARCHIVE_LOGS = f"""
WITH l AS (SELECT *, timezone('UTC', try_strptime(NULLIF(regexp_extract(regexp_replace(line, '\\r$', ''),
              '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1), ''), '%Y-%m-%d %H:%M:%S')) AS own
           FROM {DISTINCT_LINES} WHERE source = 'monitor'),
t AS (SELECT *, coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY host ORDER BY line_no, line_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), collected_at) AS line_at FROM l)
SELECT host, CAST(date_trunc('week', timezone('UTC', line_at)) AS DATE) AS week_start, count(*) AS lines,
       max(line_at) AS last_line_at,
       max(line_at) <= TIMESTAMPTZ '2026-12-07 00:00:00+00' - INTERVAL 16 DAY AS expired
FROM t GROUP BY 1, 2
"""

RECOVERY_REPORT = f"""
WITH stops AS (
  SELECT line_id, host,
         timezone('UTC', try_strptime(NULLIF(regexp_extract(line, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{6}}Z)', 1), ''), '%Y-%m-%dT%H:%M:%S.%fZ')) AS stopped_at,
         string_split(line, ' ') AS f
  FROM {DISTINCT_LINES} WHERE source = 'mysqld_error' AND contains(line, 'replication stopped')),
parsed AS (SELECT line_id, host, stopped_at,
                  CASE WHEN len(f) >= 15 THEN f[15] END AS log_file,
                  CASE WHEN regexp_matches(f[len(f)], '^[0-9]+$') THEN TRY_CAST(f[len(f)] AS BIGINT) END AS position
           FROM stops),
probes AS (SELECT * FROM ({status_columns(DISTINCT_PROBES)}) WHERE port = 3306),
nxt AS (SELECT p.line_id, q.master_host, q.io_running, q.sql_running,
               row_number() OVER (PARTITION BY p.line_id ORDER BY q.ts, q.probe_id) AS rn
        FROM parsed p JOIN probes q ON q.host = p.host AND q.ts >= p.stopped_at)
SELECT p.line_id, p.host, p.stopped_at, p.log_file, p.position, n.master_host,
       coalesce(p.log_file IS NOT NULL AND p.position IS NOT NULL AND n.master_host IS NOT NULL
                AND n.io_running = 'Yes' AND n.sql_running = 'Yes', false) AS fixed
FROM parsed p LEFT JOIN (SELECT * FROM nxt WHERE rn = 1) n USING (line_id)
"""

INGEST_HOST_PROBES = f"""
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS probe_day FROM {DISTINCT_PROBES}
WHERE port IN (3306, 8989) AND role IN ('primary', 'replica', 'proxy')
  AND ts >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-07 00:00:00+00'
  AND collected_at >= ts AND ((cluster IS NULL) = (role = 'proxy'))
"""

ALERT_COUNTS = f"""
SELECT region, to_timestamp(CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT)) AS window_start, level,
       count(*) AS alerts, count(*) FILTER (WHERE notify) AS notifying
FROM ({REPLICA_ALERT_ROWS}) GROUP BY 1, 2, 3
"""

LAG_HYSTERESIS_ARRIVAL = f"""
WITH s AS (SELECT * FROM ({status_columns('host_probes')}) WHERE role = 'replica' AND port = 3306),
a AS (SELECT *, max(ts) OVER (PARTITION BY host ORDER BY collected_at, probe_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max FROM s),
g AS (SELECT host, probe_id, ts, lag_s, collected_at,
        CASE WHEN port_open AND io_running = 'Yes' AND sql_running = 'Yes' AND lag_s IS NOT NULL THEN
             CASE WHEN lag_s >= 100 THEN 2 WHEN lag_s <= 10 THEN 1 END END AS sig
      FROM a WHERE before_max IS NULL OR ts > before_max),
m AS (SELECT *, coalesce(last_value(sig IGNORE NULLS) OVER (PARTITION BY host ORDER BY collected_at, probe_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS mode FROM g),
c AS (SELECT *, coalesce(lag(mode) OVER (PARTITION BY host ORDER BY collected_at, probe_id), 1) AS previous_mode FROM m)
SELECT host, probe_id, ts, lag_s, previous_mode, mode FROM c WHERE mode <> previous_mode
"""

ERROR_SESSIONS = f"""
WITH m AS (SELECT * FROM ({MONITOR_PARSED}) WHERE level IN ('WARNING', 'ERROR')),
g AS (SELECT *, lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at, line_id) AS prev FROM m),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR logged_at > prev + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY host ORDER BY logged_at, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT host, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS lines,
       count(*) FILTER (WHERE level = 'ERROR') AS errors
FROM s GROUP BY host, sid
"""

FLEET_SQL = {
    "ingest_host_probes": INGEST_HOST_PROBES,
    "parse_replica_status": PARSE_REPLICA_STATUS,
    "replica_alerts": REPLICA_ALERTS,
    "replica_shortfall": REPLICA_SHORTFALL,
    "proxy_alerts": PROXY_ALERTS,
    "health_check_run": HEALTH_CHECK_RUN,
    "route_alerts": ROUTE_ALERTS,
    "discover_topology": DISCOVER_TOPOLOGY,
    "lag_hysteresis": LAG_HYSTERESIS,
    "outage_episodes": OUTAGE_EPISODES,
    "host_availability": HOST_AVAILABILITY,
    "probe_lateness_report": PROBE_LATENESS_REPORT,
    "replication_chains": REPLICATION_CHAINS,
    "parse_monitor_log": PARSE_MONITOR_LOG,
    "parse_failover_events": PARSE_FAILOVER_EVENTS,
    "proxy_failover_pairs": PROXY_FAILOVER_PAIRS,
    "flush_mode_state": FLUSH_MODE_STATE,
    "log_level_counts": LOG_LEVEL_COUNTS,
    "run_durations": RUN_DURATIONS,
    "archive_logs": ARCHIVE_LOGS,
    "recovery_report": RECOVERY_REPORT,
}

SCHEMA_CHANGE_WINDOWS = f"""
WITH slots AS (
  SELECT p.cluster, time_bucket(INTERVAL 30 MINUTE, timezone('UTC', p.ts)) AS slot,
         bool_and(coalesce(p.port_open AND s.io_running = 'Yes' AND s.sql_running = 'Yes' AND s.lag_s <= 60, false)) AS clear
  FROM {DISTINCT_PROBES} p LEFT JOIN ({PARSE_REPLICA_STATUS}) s USING (probe_id)
  WHERE p.role = 'replica' AND p.port = 3306 AND p.cluster IS NOT NULL AND p.ts IS NOT NULL
  GROUP BY 1, 2)
SELECT cluster, CAST(hour(slot) AS INTEGER) AS hour_of_day, count(*) AS slots,
       count(*) FILTER (WHERE clear) AS clear_slots, count(*) FILTER (WHERE clear) / count(*) AS clear_share
FROM slots GROUP BY 1, 2
"""

FLEET_SQL["schema_change_windows"] = SCHEMA_CHANGE_WINDOWS

CLUSTER_INCIDENTS = f"""
WITH a AS (
  SELECT cluster, ts, probe_id, host, kind, level FROM ({REPLICA_ALERTS}) WHERE notify AND cluster IS NOT NULL
  UNION ALL
  SELECT cluster, ts, probe_id, host, 'SHORTFALL', level FROM ({REPLICA_SHORTFALL}) WHERE cluster IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY cluster ORDER BY ts, probe_id) AS prev FROM a),
s AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR ts > prev + INTERVAL 60 MINUTE)
                OVER (PARTITION BY cluster ORDER BY ts, probe_id ROWS UNBOUNDED PRECEDING) AS incident FROM g),
i AS (SELECT cluster, incident, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts,
             count(DISTINCT host) AS hosts, arg_min(host, (ts, probe_id)) AS first_host,
             arg_min(kind, (ts, probe_id)) AS first_kind, bool_or(level = 'ERROR') AS primary_down, list(host) AS names
      FROM s GROUP BY cluster, incident)
SELECT cluster, started_at, ended_at, alerts, hosts, first_host, first_kind, primary_down,
       (SELECT count(*) FROM ({PARSE_FAILOVER_EVENTS}) e
        WHERE e.event = 'master_down' AND list_contains(names, e.initiator_host)
          AND e.event_at BETWEEN started_at - INTERVAL 30 MINUTE AND ended_at) AS failovers
FROM i
"""

FLEET_SQL["cluster_incidents"] = CLUSTER_INCIDENTS

PROMOTION_READINESS = f"""
WITH pairs AS (
  SELECT cluster, min(host) FILTER (WHERE pair_position = 1) AS a, min(host) FILTER (WHERE pair_position = 2) AS b
  FROM cluster_hosts GROUP BY cluster),
standbys AS (
  SELECT h.host AS master_host, CASE WHEN h.host = a THEN b ELSE a END AS standby_host
  FROM cluster_hosts h JOIN pairs USING (cluster)),
latest AS (
  SELECT DISTINCT ON (p.host, slot_start) p.host, p.cluster, s.master_host, s.exec_pos,
         time_bucket(INTERVAL 30 MINUTE, timezone('UTC', p.ts)) AS slot_start,
         CAST(regexp_extract(s.log_file, '\\.([0-9]+)$', 1) AS HUGEINT) AS number
  FROM {DISTINCT_PROBES} p JOIN ({PARSE_REPLICA_STATUS}) s USING (probe_id)
  WHERE p.port = 3306 AND p.port_open AND p.cluster IS NOT NULL AND s.master_host IS NOT NULL AND s.exec_pos IS NOT NULL
    AND regexp_matches(s.log_file, '\\.[0-9]+$')
  ORDER BY p.host, slot_start, p.ts DESC, p.probe_id DESC),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY cluster, slot_start, master_host ORDER BY number DESC, exec_pos DESC) AS place FROM latest)
SELECT cluster, timezone('UTC', slot_start) AS slot_start, master_host, count(*) AS replicas,
       min(host) FILTER (WHERE place = 1) AS best_host, any_value(standby_host) AS standby_host,
       min(place) FILTER (WHERE host = standby_host) AS standby_rank
FROM ranked LEFT JOIN standbys USING (master_host) GROUP BY ALL
"""

FLEET_SQL["promotion_readiness"] = PROMOTION_READINESS

SILENT_MONITORS = f"""
WITH starts AS (SELECT DISTINCT host, logged_at FROM ({PARSE_MONITOR_LOG}) WHERE contains(message, 'started')),
following AS (SELECT *, lead(logged_at) OVER (PARTITION BY host ORDER BY logged_at) AS resumed_at FROM starts)
SELECT host, logged_at AS silent_since, resumed_at,
       CAST(floor((epoch_us(resumed_at) - epoch_us(logged_at)) / 1000000) AS BIGINT) AS silent_s
FROM following
WHERE coalesce(resumed_at, (SELECT max(logged_at) FROM ({PARSE_MONITOR_LOG}))) > logged_at + INTERVAL 45 MINUTE
"""
