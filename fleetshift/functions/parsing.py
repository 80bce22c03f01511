"""Parsers for replica status text and shipped log lines, as column expressions.

Everything here is a built-in regular-expression or date function, so parsing
stays inside whole-stage code generation and works the same on a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetshift.functions.text import digits_to_long

_TRIM = r"^\s+|\s+$"

MONITOR_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"
ISO_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z)"
MONITOR_LEVELS = ("INFO", "WARNING", "ERROR")


def trimmed(c: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(c, _TRIM, "")


def status_line(text: Column, key: str) -> Column:
    """The first ``Key: value`` line for ``key`` in replica status text, or empty text.

    The key is the text before the first ': ' of a line, without leading spaces.
    """
    return F.regexp_extract(text, r"(?m)^[ \t]*(" + re.escape(key) + r": .*)$", 1)


def with_replica_status(df: DataFrame, text: str = "status_text") -> DataFrame:
    """Add the fields the monitor reads from ``SHOW SLAVE STATUS`` output.

    Lines, values and numbers are columns that build on one another.  In a single
    expression, the text would be searched anew wherever a field is used.
    """
    keys = {"master_host": "Master_Host", "io_running": "Slave_IO_Running", "sql_running": "Slave_SQL_Running",
            "lag_s": "Seconds_Behind_Master", "log_file": "Master_Log_File", "exec_pos": "Exec_Master_Log_Pos"}
    lines = df.withColumns({f"_{name}": status_line(F.col(text), key) for name, key in keys.items()})
    parsed = F.coalesce(F.col("_io_running") != "", F.lit(False))
    values = lines.withColumns({
        name: F.when(parsed & (F.col(f"_{name}") != ""), trimmed(F.substring(f"_{name}", len(key) + 3, 1 << 30)))
        for name, key in keys.items()} | {"parsed": parsed})
    return (values.withColumns({name: digits_to_long(name) for name in ("lag_s", "exec_pos")})
            .drop(*[f"_{name}" for name in keys]))


def without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r$", "")


def monitor_time(line: Column) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss`` time of a line when it is a valid time."""
    text = F.regexp_extract(line, MONITOR_TIME, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def iso_time(line: Column) -> Column:
    """Leading ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` time of a line when it is valid."""
    text = F.regexp_extract(line, ISO_TIME, 1)
    return F.when(text != "",
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))


def monitor_line_columns(line: Column) -> dict[str, Column]:
    """``logged_at``, ``level`` and ``message`` of a monitor line.

    A line parses when it starts with a valid time and a space; an optional
    ``[INFO]``, ``[WARNING]`` or ``[ERROR]`` and a space may follow.
    """
    clean = without_trailing_cr(line)
    head = F.regexp_extract(clean, MONITOR_TIME + " ", 1)
    logged_at = F.when(head != "", F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")))
    rest = F.substring(clean, 21, 1 << 30)
    level_re = r"^\[(" + "|".join(MONITOR_LEVELS) + r")\] "
    level = F.regexp_extract(rest, level_re, 1)
    message = F.when(level != "", F.regexp_replace(rest, level_re, "")).otherwise(rest)
    parses = logged_at.isNotNull()
    return {
        "logged_at": logged_at,
        "level": F.when(parses & (level != ""), level),
        "message": F.when(parses, trimmed(message)),
    }


def any_log_time(line: Column) -> Column:
    """Leading monitor-style or ISO time of any shipped line."""
    return F.coalesce(monitor_time(line), iso_time(line))


def bracketed_level(line: Column) -> Column:
    """First ``[Letters]`` token of a line, upper-cased, or ``NONE``."""
    token = F.regexp_extract(line, r"\[(\p{L}+)\]", 1)
    return F.when(token != "", F.upper(token)).otherwise(F.lit("NONE"))


HOOK_LINE = (ISO_TIME + r" initiator=\[([^\]\s]+)\]:(\d+) event=(\S+) "
             r"live_nodes=(\S*) slave_list=(\S*)$")


def node_list(value: Column) -> Column:
    """Host names of a comma-separated ``[host]:port`` list, in the given order."""
    return F.when(value == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(value, ","),
                    lambda item: F.regexp_extract(item, r"^\[([^\]]*)\]", 1)))


def hook_line_columns(line: Column) -> dict[str, Column]:
    """Typed fields of a failover hook invocation line."""
    clean = without_trailing_cr(line)
    ok = clean.rlike(HOOK_LINE)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(clean, HOOK_LINE, i))

    return {
        "event_at": F.when(ok, iso_time(clean)),
        "initiator_host": group(2),
        "initiator_port": group(3).try_cast("int"),
        "event": group(4),
        "live_nodes": F.when(ok, node_list(group(5))),
        "slave_list": F.when(ok, node_list(group(6))),
    }
