"""Dumps and bundles round-trip exactly (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetshift.sources import bundle, sqldump

SCHEMA = "id BIGINT, flag BOOLEAN, txt STRING, at TIMESTAMP"


def awkward_rows():
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    texts = ["plain", "it's", "back\\slash", "),(", "semi;colon", "line\nbreak", "tab\there",
             "cr\rhere", "nul\x00byte", "ctrl\x1az", "NULL", "", None, "quote\"double", "ünïcödé ✓",
             "x" * 12000 + "'),(" + "\\" * 3]
    return [(i, [True, False, None][i % 3], s, t if i % 4 else None) for i, s in enumerate(texts)]


def test_dump_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(awkward_rows(), SCHEMA).repartition(3)
    path = str(tmp_path / "dump")
    sqldump.write_sql_dump(df, "s", "t", df.columns, path)
    back = sqldump.read_sql_dump(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_dump_multi_row_statements_parse(spark):
    df = spark.createDataFrame(awkward_rows(), SCHEMA)
    tuples = [r[0] for r in df.orderBy("id").select(sqldump.value_tuple(df, df.columns)).collect()]
    line = sqldump.statement_head("s", "t", df.columns) + ",".join(tuples) + ";"
    back = sqldump.parse_dump_lines(spark.createDataFrame([(line,)], "value STRING"), df.schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_literal_rendering(spark):
    df = spark.createDataFrame([(1, True, "a'b\\c", None)], SCHEMA)
    stmt = df.select(sqldump.replace_statements(df, "s", "t", df.columns)).first()[0]
    assert stmt == "REPLACE INTO `s`.`t` (`id`,`flag`,`txt`,`at`) VALUES (1,1,'a\\'b\\\\c',NULL);"


def test_bundle_validation_reports_missing_and_mismatched(spark, tmp_path):
    path = str(tmp_path / "bundle")
    a = spark.range(5).withColumn("region", F.lit("R"))
    b = spark.range(3).withColumn("region", F.lit("R"))
    bundle.export_bundle(spark, [bundle.BundleTable("s", "a", "da", a), bundle.BundleTable("s", "b", "db", b)], path)
    routes = {"s.a": "da", "s.b": "db"}
    ok = bundle.validate_bundle(spark, path, routes)
    assert {r["status"] for r in ok.collect()} == {"OK"} and bundle.is_valid(ok)
    spark.range(2).write.mode("overwrite").parquet(os.path.join(path, "s.b"))
    bad = {r["dataset"]: r["status"] for r in bundle.validate_bundle(spark, path, routes).collect()}
    assert bad == {"da": "OK", "db": "COUNT_MISMATCH"}
    b.withColumn("id", F.when(F.col("id") > 0, F.col("id"))).write.mode("overwrite").parquet(os.path.join(path, "s.b"))
    bad = {r["dataset"]: r["status"] for r in bundle.validate_bundle(spark, path, routes).collect()}
    assert bad == {"da": "OK", "db": "CHECKSUM_MISMATCH"}


def test_a_new_store_sees_what_was_published(spark, tmp_path):
    from fleetshift.sources.store import VersionedStore
    base = str(tmp_path / "base")
    spark.createDataFrame([("US", 1), ("EU", 2)], "region STRING, cfac_id BIGINT") \
        .write.parquet(f"{base}/tenant_accounts.parquet")
    work = str(tmp_path / "work")
    first = VersionedStore(spark, base, work)
    path = first.stage_region("tenant_accounts", "EU", spark.createDataFrame([("EU", 3)], "region STRING, cfac_id BIGINT"))
    assert VersionedStore(spark, base, work).read("tenant_accounts").count() == 2
    first.publish({}, {("tenant_accounts", "EU"): path})
    again = VersionedStore(spark, base, work)
    assert sorted(tuple(r) for r in again.read("tenant_accounts").select("region", "cfac_id").collect()) == [
        ("EU", 3), ("US", 1)]


def test_importing_a_region_rewrites_only_that_region_and_the_latest_row_wins(spark, tmp_path):
    import datetime as dt
    from fleetshift.plans import tenancy
    from fleetshift.sources.store import VersionedStore
    from fleetshift.sources.tables import schema_of
    root, path, work = (str(tmp_path / name) for name in ("root", "bundle", "work"))
    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    accounts = schema_of("tenant_accounts")
    spark.createDataFrame([(1, "EU", "old", day[0]), (2, "EU", "kept", day[0]), (1, "US", "us", day[0]),
                           (3, None, "nowhere", day[0])], accounts).write.parquet(f"{root}/tenant_accounts.parquet")
    spark.createDataFrame([("EU", "c", "accounts", False, "tenant_accounts")], schema_of("table_catalog")) \
        .write.parquet(f"{root}/table_catalog.parquet")
    incoming = spark.createDataFrame([(1, "EU", "late", day[2]), (1, "EU", "early", day[1])], accounts)
    bundle.export_bundle(spark, [bundle.BundleTable("c", "accounts", "tenant_accounts", incoming)], path)
    report = tenancy.import_bundle(spark, root, path, work).collect()
    assert [(r["rows_loaded"], r["rows_after"]) for r in report] == [(2, 4)]
    store = VersionedStore(spark, root, work)
    assert not store.current and set(store.slices["tenant_accounts"]) == {"EU"}
    assert sorted(r["cfac_guid"] for r in store.read("tenant_accounts").collect()) == ["kept", "late", "nowhere", "us"]


def test_statements_of_any_shape_load_by_column_name(spark, tmp_path):
    """Dump text made up for the test: strings full of syntax, other column orders, and none."""
    from pyspark.sql.types import StructType
    text = ("-- made by hand\nREPLACE INTO `t` (`b`, `a`) VALUES ('x),(\\'(y', 1),\n(NULL,2),('NULL',3),('',4);\n"
            "REPLACE INTO `t` (`a`,`b`) VALUES (5,'(`b`) VALUES ('),(6,'\\\\');\nREPLACE INTO t VALUES (7,'in order');\n"
            "REPLACE INTO `t` (`a`) VALUES (8);\n")
    path = tmp_path / "s.t"
    path.write_text(text)
    expected = [(1, "x),('(y"), (2, None), (3, "NULL"), (4, ""), (5, "(`b`) VALUES ("), (6, "\\"), (7, "in order"), (8, None)]
    schema = StructType.fromDDL("a INT, b STRING")
    read = lambda: sorted(map(tuple, sqldump.read_dump_files(spark, str(path), schema).collect()))
    assert read() == expected
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")  # pieces of one string in several tasks
    try:
        assert read() == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_dump_text_is_dealt_out_once(spark, tmp_path, capsys):
    import re
    path = tmp_path / "s.t"
    path.write_text("REPLACE INTO `t` (`a`) VALUES (1),(2);\n")
    rows = sqldump.read_dump_files(spark, str(path), StructType.fromDDL("a INT"))
    rows.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    # The rows and the names before them are both read from what is dealt out here.
    assert sum("value#" in columns for columns in moved) == 2
    assert sorted(r["a"] for r in rows.collect()) == [1, 2]


def test_rows_of_a_statement_dont_carry_its_text(spark):
    lines = spark.createDataFrame([("REPLACE INTO `t` (`b`,`a`) VALUES (1,'x\\\'y'),(2,'');",)], "value STRING")
    rows = sqldump.parse_dump_lines(lines, StructType.fromDDL("a STRING, b INT"))
    assert sorted(map(tuple, rows.collect())) == [("", 2), ("x'y", 1)]
    above = rows._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]
    assert "value#" not in above
