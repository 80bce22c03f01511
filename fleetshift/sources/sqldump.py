"""SQL dumps: rows as ``REPLACE INTO`` statements and back, with MySQL literal rules.

Rendering and parsing are built-in string and regular-expression functions:
no Python runs per row.  Patterns use possessive quantifiers so that long
literals (thousands of characters) never exhaust the regex engine's stack.

Literal rules: NULL is ``NULL``; integers are plain decimals; booleans 1 or 0;
timestamps ``'YYYY-MM-DD HH:MM:SS.ffffff'`` in UTC; strings in single quotes
with backslash, quote, double quote, newline, carriage return, tab, NUL and
Ctrl-Z escaped as ``\\\\ \\' \\" \\n \\r \\t \\0 \\Z``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, StructType, TimestampType,
                               StringType)

from fleetshift.functions.scans import carry_last

# Escapes of a string literal, in the order they are applied when rendering.
ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"),
           ("\t", "\\t"), ("\x00", "\\0"), ("\x1a", "\\Z"))
# What an escape sequence stands for when parsing; any other "\x" is "x".
UNESCAPES = (("\\0", "\x00"), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\Z", "\x1a"))

QUOTED = r"'(?:[^'\\]++|\\.)*+'"
TUPLE = r"(?s)\((?:[^()'\"]++|" + QUOTED + r"|\"(?:[^\"\\]++|\\.)*+\")*+\)"
VALUE = r"(?s)" + QUOTED + r"|[^,']++"
STATEMENT_HEAD = r"^REPLACE INTO (\S+) \(([^)]*)\) VALUES "


def sql_literal(c: Column, dtype: DataType) -> Column:
    """The MySQL literal text of a value."""
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, TimestampType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    elif isinstance(dtype, DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(dtype, StringType):
        s = c
        for raw, escaped in ESCAPES:
            s = F.replace(s, F.lit(raw), F.lit(escaped))
        text = F.concat(F.lit("'"), s, F.lit("'"))
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)


def value_tuple(df: DataFrame, columns: Sequence[str]) -> Column:
    """``(v1,...,vn)`` for the given columns of a row."""
    return F.concat(F.lit("("), F.concat_ws(",", *[sql_literal(F.col(c), df.schema[c].dataType)
                                                   for c in columns]), F.lit(")"))


def statement_head(schema_name: str, table_name: str, columns: Sequence[str]) -> str:
    cols = ",".join(f"`{c}`" for c in columns)
    return f"REPLACE INTO `{schema_name}`.`{table_name}` ({cols}) VALUES "


def replace_statements(df: DataFrame, schema_name: str, table_name: str,
                       columns: Sequence[str]) -> Column:
    """One full ``REPLACE`` statement per row."""
    return F.concat(F.lit(statement_head(schema_name, table_name, columns)),
                    value_tuple(df, columns), F.lit(";"))


def write_sql_dump(df: DataFrame, schema_name: str, table_name: str, columns: Sequence[str],
                   path: str) -> None:
    """Write one statement per row as gzip-compressed text (one dataset per table)."""
    (df.select(replace_statements(df, schema_name, table_name, columns).alias("value"))
     .write.mode("overwrite").option("compression", "gzip").text(path))


def _unescape(body: Column) -> Column:
    tokens = F.regexp_extract_all(body, F.lit(r"(?s)\\.|[^\\]++"), 0)

    def decode(t: Column) -> Column:
        out = F.when(~t.startswith("\\"), t)
        for seq, ch in UNESCAPES:
            out = out.when(t == seq, F.lit(ch))
        return out.otherwise(F.substring(t, 2, 1))

    # Few texts hold an escape, and only those are taken apart.
    return F.when(body.contains("\\"), F.array_join(F.transform(tokens, decode), "")).otherwise(body)


def _typed(raw: Column, dtype: DataType) -> Column:
    quoted = raw.startswith("'")
    body = F.when(quoted, _unescape(F.substring(raw, F.lit(2), F.length(raw) - 2))).otherwise(raw)
    if isinstance(dtype, BooleanType):
        value = body.try_cast("int") != 0
    elif isinstance(dtype, TimestampType):
        value = F.try_to_timestamp(body, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    elif isinstance(dtype, StringType):
        value = body
    else:
        value = body.try_cast(dtype)
    return F.when(raw.isNull() | (~quoted & (raw == "NULL")), F.lit(None).cast(dtype)).otherwise(value)


def named_values(rows: DataFrame, values: str, columns: str, schema: StructType) -> DataFrame:
    """Typed values by the names in ``columns``; by ``schema``'s order where a statement names none.

    A column that the statement leaves out is null.
    """
    names, found = F.col(columns), F.col(values)

    def value(i: int, name: str) -> Column:
        place = F.when(F.size(names) > 0, F.array_position(names, F.lit(name)).cast("int")).otherwise(F.lit(i + 1))
        return F.get(found, F.when(place > 0, place - 1))

    # Every value is looked up once, then typed.
    raw = rows.select(*[value(i, f.name).alias(f.name) for i, f in enumerate(schema.fields)])
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def column_names(listed: Column) -> Column:
    """The names of a comma-separated list, without quotes and blanks."""
    return F.filter(F.split(F.regexp_replace(listed, r"[`\s]", ""), ","), lambda c: c != "")


def parse_dump_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``REPLACE ... VALUES (...),(...);`` lines, typed by ``schema``.

    Quotes and escapes are respected, so commas, parentheses, ``),(`` and
    semicolons inside strings stay data.  A value belongs to the column that the
    statement names at its place.
    """
    head = F.regexp_extract(F.col("value"), STATEMENT_HEAD, 0)
    values = F.substring(F.col("value"), F.length(head) + 1, F.lit(1 << 30))
    # The names are read before the rows are dealt out, so no row carries its statement's text.
    statements = lines.where(F.col("value").rlike(STATEMENT_HEAD)).select(
        column_names(F.regexp_extract("value", STATEMENT_HEAD, 2)).alias("_c"),
        F.regexp_extract_all(values, F.lit(TUPLE), 0).alias("_ts"))
    tuples = statements.select("_c", F.explode("_ts").alias("_t"))
    inner = F.expr("substring(_t, 2, length(_t) - 2)")
    split = tuples.select("_c", F.regexp_extract_all(inner, F.lit(VALUE), 0).alias("_v"))
    return named_values(split, "_v", "_c", schema)


def string_homes(pieces: DataFrame) -> DataFrame:
    """For each file block, up to which piece (``_until``) it continues a string, and that string's block (``_home``).

    ``odd`` is 1 for a piece with an odd number of quotes, else 0.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.min(F.when(F.col("odd") == 1, F.col("piece")))  # the first piece in which a string ends or begins
    blocks = pieces.groupBy("file", "block").agg(closing.alias("_closing"), F.max("piece").alias("_last"),
                                                 F.sum("odd").alias("_odd"))
    inside = F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2 == 1
    begins = ~F.col("_inside") | F.coalesce(F.col("_last") > F.col("_closing"), F.lit(False))
    return (blocks.withColumn("_inside", inside).withColumn("_begins", F.when(begins, F.col("block")))
            .select("file", "block", F.when(F.col("_inside"), F.coalesce("_closing", "_last")).alias("_until"),
                    F.last("_begins", ignorenulls=True).over(earlier).alias("_home")))


def read_dump_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed rows of dump files whose statements may be of any size.

    A file is cut at every opening parenthesis, so large statements are read by
    many tasks and none holds more than some rows.  Whether a piece begins inside
    a string follows from the number of quotes before it in the file.  Pieces
    inside strings are joined again; what is left are lists of column names and
    rows, and each row belongs to the last list before it.

    The quotes of each file block are counted first.  That tells which pieces at a
    block's start belong to a string of an earlier block, so the text is dealt out
    once, by block, and everything else happens where it lies.
    """
    place = ["block", "piece"]
    pieces = (spark.read.option("lineSep", "(").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("piece"), "value"))
    quotes = F.length(F.regexp_replace(F.regexp_replace("value", r"(?s)\\.", ""), "[^']++", ""))
    homes = F.broadcast(string_homes(pieces.select("file", *place, (quotes % 2).alias("odd"))))  # a row a block
    dealt = (pieces.join(homes, ["file", "block"])
             .withColumn("home", F.when(F.col("piece") <= F.col("_until"), F.col("_home")).otherwise(F.col("block")))
             .select("file", "home", *place, "value").repartition("file", "home"))
    upto = Window.partitionBy("file", "home").orderBy(*place)
    before = F.coalesce(F.sum("_odd").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = (dealt.withColumn("_odd", quotes % 2).withColumn("_outside", (before % 2 == 0).cast("int"))
             .withColumn("_start", F.sum("_outside").over(upto))
             .groupBy("file", "home", "_start")
             .agg(F.array_sort(F.collect_list(F.struct(*place, "value"))).alias("_parts"))
             .select("file", "home", "_start", F.array_join("_parts.value", "(").alias("value")))
    # After a list of names comes VALUES; a statement without names ends the earlier list.
    names = (F.when(F.col("value").rlike(r"(?i)^[^')]*+\)\s*VALUES\s*$"), column_names(F.substring_index("value", ")", 1)))
             .when(F.col("value").rlike(r"(?i)INTO\s+\S+\s+VALUES\s*$"), F.array().cast("array<string>")))
    whole = whole.withColumn("_names", names)
    whole = carry_last(whole, ["file"], ["home", "_start"], F.col("_names"), "_columns", F.col("home"), inclusive=False)
    rows = whole.where(F.col("_columns").isNotNull() & (F.col("_names").isNull() | (F.size("_names") == 0)))
    inner = F.regexp_extract("value", r"(?s)^((?:[^')]++|" + QUOTED + r")*+)\)", 1)
    split = (rows.select("_columns", inner.alias("_row")).where("_row <> ''")
             .select("_columns", F.regexp_extract_all("_row", F.lit(VALUE), 0).alias("_v")))
    return named_values(split, "_v", "_columns", schema)


def read_sql_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read dump text files (gzip or plain) back into typed rows."""
    return parse_dump_lines(spark.read.text(path), schema)
