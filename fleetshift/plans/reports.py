"""Planning reports over the tenant datasets: size, skew, orphans, duplicates.

Reports aggregate each dataset once (partial aggregation before the shuffle)
and join only the small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.functions.text import email_key, name_key
from fleetshift.operators import tenants
from fleetshift.sources.tables import TENANT_COLUMNS, Tables

COMPARED_DATASETS = ("tenant_accounts", "account_settings", "tenant_users", "quote_lines",
                     "shared_quotes")


def _tables(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def tenant_rows(t: Tables, datasets=COMPARED_DATASETS) -> DataFrame:
    """Rows per (dataset, region, tenant id), each dataset aggregated on its own."""
    parts = [t[ds].groupBy("region", F.col(TENANT_COLUMNS[ds]).alias("tenant_id"))
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(ds))
             for ds in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tenant_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Every tenant's rows and line-item cents across the tenant datasets.

    Each dataset is aggregated on its own (partial aggregation before the
    shuffle), then the per-dataset rows are unioned and combined by one
    group-by on (region, tenant_id): a single shuffle of tenant-sized rows.
    """
    t = _tables(spark, root)
    zero = F.lit(0).cast("bigint")

    def part(df: DataFrame, col: str, **measures) -> DataFrame:
        per = df.groupBy("region", F.col(col).alias("tenant_id")).agg(*[
            m.alias(name) for name, m in measures.items()])
        for name in ("has_account", "users", "line_rows", "line_cents", "shared_quotes"):
            if name not in measures:
                per = per.withColumn(name, F.lit(False) if name == "has_account" else zero)
        return per.select("region", "tenant_id", "has_account", "users", "line_rows", "line_cents",
                          "shared_quotes")

    parts = (part(t["tenant_accounts"], "cfac_id", has_account=F.lit(True))
             .unionByName(part(t["tenant_users"], "cfus_cfac_id", users=F.count(F.lit(1))))
             .unionByName(part(t["quote_lines"], "uvli_cfac_id", line_rows=F.count(F.lit(1)),
                               line_cents=F.coalesce(F.sum("uvli_cents"), zero).cast("bigint")))
             .unionByName(part(t["shared_quotes"], "uvsq_guid", shared_quotes=F.count(F.lit(1)))))
    return parts.groupBy("region", "tenant_id").agg(
        F.bool_or("has_account").alias("has_account"), F.sum("users").alias("users"),
        F.sum("line_rows").alias("line_rows"), F.sum("line_cents").cast("bigint").alias("line_cents"),
        F.sum("shared_quotes").alias("shared_quotes"))


def tenant_skew_report(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The largest tenants of each region by line items and their share of it."""
    lines = _tables(spark, root)["quote_lines"]
    per = lines.groupBy("region", F.col("uvli_cfac_id").alias("tenant_id")) \
        .agg(F.count(F.lit(1)).alias("line_rows"))
    w = Window.partitionBy("region").orderBy(F.col("line_rows").desc(), "tenant_id")
    total = Window.partitionBy("region")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("share", F.col("line_rows") / F.sum("line_rows").over(total))
            .where(F.col("rank") <= top)
            .select("region", "rank", "tenant_id", "line_rows", "share"))


ORPHAN_DATASETS = {"tenant_directory": "partition_id", "account_settings": "cfas_cfac_id",
                   "tenant_users": "cfus_cfac_id", "quote_lines": "uvli_cfac_id",
                   "shared_quotes": "uvsq_guid"}


def orphan_tenant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose tenant has no account in their region, per dataset and id."""
    t = _tables(spark, root)
    accounts = t["tenant_accounts"].select("region", F.col("cfac_id").alias("tenant_id")).distinct()
    acc = accounts
    parts = []
    for ds, col in ORPHAN_DATASETS.items():
        per = (t[ds].groupBy("region", F.col(col).alias("tenant_id"))
               .agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(ds)))
        parts.append(per.join(acc, ["region", "tenant_id"], "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    tomb = accounts.select("region", (F.col("tenant_id") * tenants.TOMBSTONE_FACTOR)
                           .alias("tenant_id")).withColumn("tombstone", F.lit(True))
    return (out.join(tomb, ["region", "tenant_id"], "left")
            .select("dataset", "region", "tenant_id", "rows",
                    (F.coalesce("tombstone", F.lit(False)) & (F.col("tenant_id") > 0))
                    .alias("tombstone")))


def duplicate_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Quote lines stored more than once under different row ids."""
    lines = _tables(spark, root)["quote_lines"]
    compared = [c for c in lines.columns
                if c not in ("uvli_id", "uvli_updated_at", "uvli_quote_id", "uvli_line")]
    # Rows agree when the smallest and largest of their values are equal (a
    # total order with NULLs equal), which partial aggregation can compute.
    tenant = F.struct("region", "uvli_cfac_id")
    values = F.struct(*compared)
    return (lines.groupBy("uvli_quote_id", "uvli_line")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_list("uvli_id")).alias("uvli_ids"),
                 F.min(tenant).alias("_t0"), F.max(tenant).alias("_t1"),
                 F.min(values).alias("_v0"), F.max(values).alias("_v1"))
            .where(F.col("rows") >= 2)
            .select("uvli_quote_id", "uvli_line", "rows", "uvli_ids",
                    F.col("_t0").eqNullSafe(F.col("_t1")).alias("same_tenant"),
                    F.col("_v0").eqNullSafe(F.col("_v1")).alias("same_values")))


def cross_region_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows whose normalised name appears in two or more regions."""
    d = _tables(spark, root)["tenant_directory"].withColumn("name_key", name_key("account_name"))
    counts = d.groupBy("name_key").agg(F.count_distinct("region").alias("regions"))
    return (d.join(counts.where(F.col("regions") >= 2), "name_key")
            .select("name_key", "region", "partition_id", "account_name", "transferred", "regions"))


def tombstone_audit(spark: SparkSession, root: str) -> DataFrame:
    """Settings rows disabled by id multiplication and what remains of the tenant."""
    t = _tables(spark, root)
    settings, accounts, directory = t["account_settings"], t["tenant_accounts"], t["tenant_directory"]
    acc = accounts.select("region", F.col("cfac_id").alias("_id")).distinct()
    f = tenants.TOMBSTONE_FACTOR
    tomb = (settings.where((F.col("cfas_cfac_id") > 0) & (F.col("cfas_cfac_id") % f == 0))
            .select("region", "cfas_cfac_id").distinct()
            .join(acc.withColumnRenamed("_id", "cfas_cfac_id"), ["region", "cfas_cfac_id"], "left_anti")
            .withColumn("original_id", F.expr(f"cfas_cfac_id div {f}")))
    live = settings.select("region", F.col("cfas_cfac_id").alias("original_id")).distinct() \
        .withColumn("has_live_settings", F.lit(True))
    names = directory.groupBy("region", F.col("partition_id").alias("original_id")) \
        .agg(F.min("account_name").alias("account_name"))
    return (tomb.join(acc.withColumnRenamed("_id", "original_id").withColumn("has_account", F.lit(True)),
                      ["region", "original_id"], "left")
            .join(live, ["region", "original_id"], "left")
            .join(names, ["region", "original_id"], "left")
            .select("region", "cfas_cfac_id", "original_id",
                    F.coalesce("has_account", F.lit(False)).alias("has_account"),
                    F.coalesce("has_live_settings", F.lit(False)).alias("has_live_settings"),
                    "account_name"))


def duplicate_emails_report(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses used by users of more than one tenant."""
    users = _tables(spark, root)["tenant_users"].withColumn("email_key", email_key("cfus_email"))
    return (users.where(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.count_distinct(F.struct("region", "cfus_cfac_id")).alias("tenant_count"),
                 F.count(F.lit(1)).alias("user_count"),
                 F.array_sort(F.collect_set("region")).alias("regions"))
            .where(F.col("tenant_count") >= 2))


def distinct_emails_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct email keys per region (bounded memory)."""
    users = _tables(spark, root)["tenant_users"]
    return (users.groupBy("region")
            .agg(F.approx_count_distinct(email_key("cfus_email"), rsd).cast("double")
                 .alias("approx_emails")))


def compare_tenant_copies(spark: SparkSession, root: str, source: str = "US",
                          targets=("EU", "STAGE")) -> DataFrame:
    """Row counts per dataset of tenants named in two regions, side by side."""
    t = _tables(spark, root)
    pairs = tenants.name_pairs(t["tenant_directory"], source, targets)
    counts = tenant_rows(t)
    src = counts.select("dataset", F.col("region").alias("_sr"), F.col("tenant_id").alias("source_id"),
                        F.col("rows").alias("_srows"))
    dst = counts.select("dataset", F.col("region").alias("target_region"),
                        F.col("tenant_id").alias("target_id"), F.col("rows").alias("_trows"))
    per = (pairs.select("name_key", F.col("left_id").alias("source_id"),
                        F.col("right_region").alias("target_region"),
                        F.col("right_id").alias("target_id"))
           .withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in COMPARED_DATASETS])))
           .withColumn("_sr", F.lit(source)))
    joined = (per.join(src, ["dataset", "_sr", "source_id"], "left")
              .join(dst, ["dataset", "target_region", "target_id"], "left"))
    return joined.select(
        "name_key", "source_id", "target_region", "target_id", "dataset",
        F.coalesce("_srows", F.lit(0)).alias("source_rows"),
        F.coalesce("_trows", F.lit(0)).alias("target_rows"),
    ).withColumn("equal", F.col("source_rows") == F.col("target_rows"))


def stale_instance_urls(spark: SparkSession, root: str, key: str = "instance.url") -> DataFrame:
    """Tenant settings whose instance URL is missing or not their region's instance.

    A region's instance is its ``instance.url`` server setting.  Moved tenants
    whose URL still names the old region keep sending users there.
    """
    t = _tables(spark, root)
    instance = (t["server_settings"].where(F.col("cfss_key") == key)
                .groupBy("region").agg(F.min("cfss_value").alias("region_url")))
    settings = t["account_settings"].join(instance, "region", "left")
    stale = F.col("cfas_instance_url").isNull() | ~F.col("cfas_instance_url").eqNullSafe(F.col("region_url"))
    return (settings.where(stale)
            .select("region", "cfas_cfac_id", "cfas_instance_url", "region_url",
                    F.when(F.col("cfas_instance_url").isNull(), "MISSING").otherwise("OTHER_INSTANCE")
                    .alias("problem")))


def change_feed_lateness(spark: SparkSession, root: str, late_after_s: int = 300) -> DataFrame:
    """How late changes reach the capture, per region and UTC day of the change.

    Exact redeliveries count once; delay is whole seconds from changed_at to
    captured_at.  The maximum bounds how long a streaming merge must keep
    waiting for a key's changes.  A delete names no region: it counts for the
    one that the row's newest other change names, or else the stored row.
    """
    from fleetshift.functions.text import utc_day, whole_seconds_between
    t = _tables(spark, root)
    changes = (t["line_changes"].select("change_seq", "uvli_id", "region", "changed_at", "captured_at")
               .dropDuplicates(["change_seq"]))
    nameless = changes.where("region is null").select("uvli_id").distinct()
    regions = (changes.where("region is not null").select("uvli_id", "region", "change_seq")
               .unionByName(t["quote_lines"].select("uvli_id", "region", F.lit(None).cast("long").alias("change_seq")))
               .join(nameless, "uvli_id", "left_semi")
               .groupBy("uvli_id").agg(F.max_by("region", F.struct("change_seq")).alias("_region")))
    changes = (changes.join(regions, "uvli_id", "left")
               .withColumn("region", F.coalesce("region", "_region")))
    delay = whole_seconds_between("changed_at", "captured_at")
    return (changes.withColumn("_delay", delay)
            .groupBy("region", utc_day("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late_changes"),
                 F.max("_delay").alias("max_delay_s")))


# Where each tenant dataset's rows live in the fleet's databases.
TENANT_TABLES = {
    "tenant_accounts": ("configuration", "cfac_accounts"),
    "account_settings": ("configuration", "cfas_account_settings"),
    "tenant_users": ("configuration", "cfus_users"),
    "quote_lines": ("quoting", "uvli_line_items"),
    "shared_quotes": ("quoting", "uvsq_shared_quotes"),
}


def range_bounds_table(spark: SparkSession, root: str) -> DataFrame:
    """The range-partition layout of every region and tenant table, with what each partition holds."""
    t = _tables(spark, root)
    names = spark.createDataFrame([(d, *n) for d, n in TENANT_TABLES.items()],
                                  "dataset STRING, schema_name STRING, table_name STRING")
    return tenants.range_layout(t["range_partitions"], tenant_rows(t).join(names, "dataset"))


def move_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tenants that share users, directly or through others, with the size of their group.

    Moving only some tenants of a group would split people's logins.
    """
    t = _tables(spark, root)
    found = tenants.move_groups(t["tenant_users"], session.work_path(spark, "move_groups"))
    lines = t["quote_lines"].groupBy("region", F.col("uvli_cfac_id").alias("tenant_id")).agg(F.count(F.lit(1)).alias("lines"))
    sizes = (found.join(lines, ["region", "tenant_id"], "left").groupBy("region", "group_id")
             .agg(F.count(F.lit(1)).alias("group_tenants"), F.coalesce(F.sum("lines"), F.lit(0)).alias("group_lines")))
    return found.join(sizes, ["region", "group_id"]).select("region", "tenant_id", "group_id", "group_tenants", "group_lines")
