"""Bundles: one dataset per ``schema.table`` in a folder, with markers and a manifest.

Layout of a bundle folder::

    _START                       written before any data, holds the export's id
    <schema_name>.<table_name>/  one Parquet dataset per table (data only)
    _manifest/                   (schema_name, table_name, dataset, rows, checksum)
    _END                         written last, with the same id; else the bundle is incomplete

Row counts and checksums come from ``DataFrame.observe`` during the write, so
exporting a dataset reads it once.  A checksum is a sum over row hashes: it
doesn't depend on the order of rows or files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetshift.functions.joins import in_parallel
from fleetshift.sources import fs

MANIFEST_SCHEMA = "schema_name STRING, table_name STRING, dataset STRING, rows BIGINT, checksum STRING"


@dataclass(frozen=True)
class BundleTable:
    schema_name: str
    table_name: str
    dataset: str
    rows: DataFrame

    @property
    def file_name(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


def checksum(df: DataFrame) -> Column:
    """Aggregate of ``df``'s rows that any changed, missing or added value alters."""
    columns = [df[f"`{c}`"] for c in df.columns]
    # Hashing skips nulls, so their places are hashed as well.
    row = F.xxhash64(*columns, F.concat(*[c.isNull().cast("int").cast("string") for c in columns]))
    return F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("string")


def export_bundle(spark: SparkSession, tables: list[BundleTable], path: str,
                  max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write each table's rows as its own dataset, replacing earlier exports.

    The start marker goes first and the manifest and end marker last, so a
    reader can tell a finished bundle from one still being written.
    """
    path = path.rstrip("/")
    export_id = uuid.uuid4().hex
    fs.write_text(spark, f"{path}/_START", export_id)

    def export(t: BundleTable):
        obs = Observation(f"export_{t.dataset}_{id(t)}")
        (t.rows.observe(obs, F.count(F.lit(1)).alias("rows"), checksum(t.rows).alias("checksum"))
         .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
         .parquet(f"{path}/{t.file_name}"))
        return (t.schema_name, t.table_name, t.dataset, int(obs.get["rows"]), obs.get["checksum"])

    manifest = in_parallel(export, tables)
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/_manifest")
    fs.write_text(spark, f"{path}/_END", export_id)
    return read_manifest(spark, path).drop("checksum")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path.rstrip('/')}/_manifest")


def bundle_datasets(spark: SparkSession, path: str) -> dict[str, str]:
    """Dataset folders present in a bundle, by file name."""
    return {name: f"{path.rstrip('/')}/{name}" for name in fs.list_dirs(spark, path)}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the export that began last has also ended."""
    markers = [f"{path.rstrip('/')}/{name}" for name in ("_START", "_END")]
    return (all(fs.exists(spark, m) for m in markers)
            and fs.read_text(spark, markers[0]) == fs.read_text(spark, markers[1]))


def validate_bundle(spark: SparkSession, path: str, file_to_dataset: Mapping[str, str]) -> DataFrame:
    """Check every dataset of a bundle against its manifest.

    One row per dataset named in the manifest or present in the bundle:
    manifest_rows, found_rows and a status of MISSING, UNLISTED,
    COUNT_MISMATCH, CHECKSUM_MISMATCH or OK.  ``valid`` is true on every row only when all are OK
    and the end marker exists.
    """
    present = {name: folder for name, folder in bundle_datasets(spark, path).items()
               if any(f.endswith(".parquet") for f in fs.list_files(spark, folder))}

    def measure(item: tuple[str, str]) -> tuple:
        rows = spark.read.parquet(item[1])
        return file_to_dataset.get(item[0], item[0]), *rows.agg(F.count("*"), checksum(rows)).first()

    found_df = spark.createDataFrame(in_parallel(measure, present.items()),
                                     "dataset STRING, found_rows BIGINT, found_checksum STRING")
    manifest = (read_manifest(spark, path).select("dataset", F.col("rows").alias("manifest_rows"), "checksum")
                if fs.exists(spark, f"{path.rstrip('/')}/_manifest")
                else spark.createDataFrame([], "dataset STRING, manifest_rows BIGINT, checksum STRING"))
    complete = is_complete(spark, path)
    status = (F.when(F.col("found_rows").isNull(), "MISSING")
              .when(F.col("manifest_rows").isNull(), "UNLISTED")
              .when(F.col("found_rows") != F.col("manifest_rows"), "COUNT_MISMATCH")
              .when(F.col("found_checksum") != F.col("checksum"), "CHECKSUM_MISMATCH")
              .otherwise("OK"))
    checked = manifest.join(found_df, "dataset", "full_outer").withColumn("status", status).cache()
    all_ok = (checked.where(F.col("status") != "OK").limit(1).count() == 0
              and checked.limit(1).count() > 0)
    return (checked.withColumn("valid", F.lit(bool(all_ok and complete)))
            .select("dataset", "manifest_rows", "found_rows", "status", "valid"))


def is_valid(report: DataFrame) -> bool:
    return report.where(~F.col("valid")).limit(1).count() == 0 and report.limit(1).count() > 0
