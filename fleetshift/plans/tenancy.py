"""Tenant-movement jobs: check, extract, re-key, load, audit and disable.

A transfer reads every dataset of the fleet folder once, filtered to one
tenant (a pushed-down Parquet predicate), and writes each changed destination
dataset as a new version; the versions are published together only after all
of them are written, so a failed run leaves nothing half-moved.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.functions.joins import in_parallel, sequence_number
from fleetshift.functions.text import name_key
from fleetshift.operators import masking, tenants
from fleetshift.plans.staging import MASKED_EMAIL, MASKED_PASSWORD
from fleetshift.sources import bundle
from fleetshift.sources.store import VersionedStore
from fleetshift.sources.tables import ROW_KEYS, ROW_TIMES, SCHEMAS, TENANT_COLUMNS, Tables

TRANSFER_SUMMARY = "dataset STRING, source_rows BIGINT, destination_rows BIGINT, new_cfac_id BIGINT"
CHECKS_SCHEMA = "check_name STRING, passed BOOLEAN, source_only ARRAY<STRING>"


def _tables(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def tenant_key_columns(spark: SparkSession, root: str) -> DataFrame:
    """The tenant column of every catalog table a tenant copy includes."""
    return tenants.tenant_key_columns(_tables(spark, root)["table_catalog"])


def extract_tenant_rows(spark: SparkSession, root: str, region: str = "US",
                        tenant_id: int = 7) -> DataFrame:
    """One tenant's rows of the line-item table, every column unchanged."""
    return tenants.extract_tenant(_tables(spark, root)["quote_lines"], "uvli_cfac_id",
                                  region, [tenant_id])


def diff_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Copied-table catalogs of every ordered pair of regions compared."""
    return tenants.diff_catalogs(_tables(spark, root)["table_catalog"])


def name_of(spark: SparkSession, root: str, region: str, tenant_id: int) -> str | None:
    """The directory name of a tenant id (the smallest, if several)."""
    row = (_tables(spark, root)["tenant_directory"]
           .where((F.col("region") == region) & (F.col("partition_id") == tenant_id))
           .agg(F.min("account_name")).first())
    return row[0] if row else None


def moved_datasets(catalog: DataFrame, region: str) -> list[tuple[str, str, str]]:
    """(schema_name, table_name, dataset) of the region's copied tables held here."""
    rows = (tenants.copied_tables(catalog)
            .where((F.col("region") == region) & F.col("dataset").isNotNull())
            .select("schema_name", "table_name", "dataset").distinct()
            .orderBy("dataset").collect())
    return [(r[0], r[1], r[2]) for r in rows]


@dataclass
class TransferPlan:
    checks: list[tuple[str, bool, list[str]]]
    source_id: int | None
    new_id: int | None

    @property
    def passed(self) -> bool:
        return all(ok for _, ok, _ in self.checks)


def plan_transfer(t: Tables | VersionedStore, account_name: str, source: str, destination: str,
                  rewrite: bool) -> TransferPlan:
    """Run every check of a transfer; nothing is written."""
    directory, accounts, catalog = t["tenant_directory"], t["tenant_accounts"], t["table_catalog"]
    known = {r[0] for r in catalog.select("region").distinct().collect()}
    regions_differ = source != destination and source in known and destination in known
    source_id = tenants.resolve_one(directory, accounts, source, account_name)
    on_dest = (directory.where((F.col("region") == destination)
                               & (name_key("account_name") == name_key(F.lit(account_name))))
               .select("partition_id").orderBy("partition_id").limit(1).collect())
    dest_free = (not on_dest) if not rewrite else bool(on_dest)
    diff = (tenants.diff_catalogs(catalog).where(
        (F.col("source_region") == source) & (F.col("destination_region") == destination))
        .select("source_only").collect())
    source_only = sorted(diff[0][0]) if diff else []
    checks = [("regions_differ", regions_differ, []),
              ("on_source", source_id is not None, []),
              ("destination_free", dest_free, []),
              ("catalogs_match", not source_only, source_only)]
    new_id = None
    if all(ok for _, ok, _ in checks):
        new_id = (on_dest[0][0] if rewrite
                  else tenants.highest_id(directory, accounts, destination) + 1)
    return TransferPlan(checks, source_id, new_id)


def dry_run_transfer(spark: SparkSession, root: str, account_name: str, source: str = "US",
                     destination: str = "EU", rewrite: bool = False) -> DataFrame:
    """Outcome of each transfer check, without writing anything."""
    plan = plan_transfer(_tables(spark, root), account_name, source, destination, rewrite)
    return spark.createDataFrame(plan.checks, CHECKS_SCHEMA)


def transfer_tenant(spark: SparkSession, root: str, account_name: str, source: str = "US",
                    destination: str = "STAGE", rewrite: bool = False, disable: bool = True,
                    sanitize: bool = False, now: dt.datetime | None = None,
                    work: str | None = None) -> DataFrame:
    """Move one tenant to another region under a new id, audit it, disable the source.

    Refused transfers return no rows and write nothing.  Every destination
    dataset is replaced by key within the destination region; the source
    settings row is tombstoned (id x 1,000,000); the destination's directory
    gets the tenant's name.  All new versions are published together, and only
    then do both regions get an audit message.  With ``sanitize``, emails,
    passwords and integrations are masked before any row is written.  If the
    disabled id is in use on the source or doesn't fit in 64 bits, the tenant
    keeps its settings there and is listed in the work folder under ``not_disabled``.

    Moves that share a ``work`` folder see each other's published results.
    """
    session.prepare(spark)
    work = work or session.work_path(spark, "transfer_tenant")
    t = store = VersionedStore(spark, root, f"{work}/store")
    plan = plan_transfer(t, account_name, source, destination, rewrite)
    if not plan.passed:
        return spark.createDataFrame([], TRANSFER_SUMMARY)
    url = (t["server_settings"].where((F.col("region") == destination)
                                      & (F.col("cfss_key") == "instance.url"))
           .select("cfss_value").limit(1).collect())
    ids = spark.createDataFrame([(source, plan.source_id)], "region STRING, tenant_id BIGINT")
    taken = disable and not tenants.tombstone_collisions(t["account_settings"], ids).isEmpty()

    def move(entry):
        _schema, _table, ds = entry
        tcol = TENANT_COLUMNS[ds]
        staged = {}
        rows = tenants.extract_tenant(t[ds], tcol, source, [plan.source_id])
        moved = tenants.rekey(rows, tcol, plan.new_id, destination)
        if ds == "account_settings" and url and url[0][0] is not None:
            moved = moved.withColumn("cfas_instance_url", F.lit(url[0][0]))
        if sanitize and ds == "tenant_users":
            moved = masking.mask_constant(
                moved, {"cfus_email": MASKED_EMAIL, "cfus_password": MASKED_PASSWORD}, F.lit(True))
        if sanitize and ds == "account_settings":
            moved = masking.set_constant(moved, "cfas_integration_type", "NONE", F.lit(True))
        source_rows = rows.count()
        # Only the destination region's rows of the dataset are rewritten.
        result = tenants.replace_rows(store.read_region(ds, destination), moved, ["region", *ROW_KEYS[ds]])
        path = store.stage_region(ds, destination, result)
        staged[(ds, destination)] = path
        if ds == "account_settings" and disable and not taken:
            staged[(ds, source)] = store.stage_region(
                ds, source, tenants.tombstone_tenants(store.read_region(ds, source), ids))
        landed = spark.read.parquet(path).where(F.col(tcol) == plan.new_id).count()
        return staged, (ds, source_rows, landed, plan.new_id)

    results = in_parallel(move, moved_datasets(t["table_catalog"], source))
    staged = {k: v for part, _ in results for k, v in part.items()}
    summary = [row for _, row in results]
    if not rewrite:
        named = spark.createDataFrame([(account_name, destination, plan.new_id, None)], SCHEMAS["tenant_directory"])
        staged["tenant_directory", destination] = store.stage_region(
            "tenant_directory", destination, store.read_region("tenant_directory", destination).unionByName(named))
    store.publish({}, staged)
    if taken:
        ids.write.mode("append").parquet(f"{work}/not_disabled")
    audit = tenants.audit_messages(spark.createDataFrame(
        [(account_name, source, destination, plan.source_id, plan.new_id)],
        "account_name STRING, source_region STRING, destination_region STRING, "
        "old_cfac_id BIGINT, new_cfac_id BIGINT"), now or dt.datetime.now(dt.timezone.utc))
    audit.write.mode("append").parquet(f"{work}/log_messages")
    return spark.createDataFrame(summary, TRANSFER_SUMMARY)


def export_tenant_bundle(spark: SparkSession, root: str, account_name: str, source: str = "US",
                         target_id: int = 9000, path: str | None = None) -> DataFrame:
    """Write one tenant's rows of every moved dataset, re-keyed to ``target_id``.

    The name must match exactly one source directory row whose id is an
    account; otherwise nothing is written.  Only the tenant column changes.
    """
    t = _tables(spark, root)
    matches = (t["tenant_directory"]
               .where((F.col("region") == source)
                      & (name_key("account_name") == name_key(F.lit(account_name))))
               .select("partition_id").limit(2).collect())
    if len(matches) != 1:
        return spark.createDataFrame([], bundle.MANIFEST_SCHEMA)
    tenant_id = matches[0][0]
    has_account = (t["tenant_accounts"].where((F.col("region") == source)
                                              & (F.col("cfac_id") == tenant_id)).limit(1).count())
    if not has_account:
        return spark.createDataFrame([], bundle.MANIFEST_SCHEMA)
    path = path or session.work_path(spark, "export_tenant_bundle") + f"/{source}-{tenant_id}"
    parts = [bundle.BundleTable(s, tb, ds, tenants.rekey(
                 tenants.extract_tenant(t[ds], TENANT_COLUMNS[ds], source, [tenant_id]),
                 TENANT_COLUMNS[ds], target_id))
             for s, tb, ds in moved_datasets(t["table_catalog"], source)]
    return bundle.export_bundle(spark, parts, path)


def region_bundle_tables(t: Tables, region: str) -> list[bundle.BundleTable]:
    """Every copied dataset's rows of one region, unchanged."""
    rows = (t["table_catalog"].where((F.col("region") == region) & ~F.col("skip_table")
                                     & F.col("dataset").isNotNull())
            .select("schema_name", "table_name", "dataset").distinct().orderBy("dataset").collect())
    return [bundle.BundleTable(s, tb, ds, t[ds].where(F.col("region") == region))
            for s, tb, ds in rows]


def export_region_bundle(spark: SparkSession, root: str, region: str = "STAGE",
                         path: str | None = None) -> DataFrame:
    """Export all of one region's rows of every copied dataset, with a manifest."""
    t = _tables(spark, root)
    path = path or session.work_path(spark, "export_region_bundle") + f"/{region}"
    return bundle.export_bundle(spark, region_bundle_tables(t, region), path)


def file_routes(catalog: DataFrame) -> dict[str, str]:
    """Bundle file name (``schema.table``) to the dataset holding that table."""
    rows = (catalog.where(F.col("dataset").isNotNull())
            .select("schema_name", "table_name", "dataset").distinct().collect())
    return {f"{r[0]}.{r[1]}": r[2] for r in rows}


def stage_loaded(store: VersionedStore, dataset: str, incoming: DataFrame) -> dict[tuple[str, str], str]:
    """Stage a dataset's rows with ``incoming`` loaded over them, for the regions it names alone."""
    staged = {}
    for (region,) in incoming.select("region").distinct().collect():
        if region is None:
            raise tenants.TransferRefused(f"{dataset}: rows without a region")
        result = tenants.replace_rows(store.read_region(dataset, region), incoming.where(F.col("region") == region),
                                      ["region", *ROW_KEYS[dataset]], [ROW_TIMES[dataset]])
        staged[dataset, region] = store.stage_region(dataset, region, result)
    return staged


def import_bundle(spark: SparkSession, root: str, path: str, work: str | None = None) -> DataFrame:
    """Load every dataset of a valid bundle with replace semantics.

    A file is routed by the text before its first dot to the schema and by the
    rest to the table; the catalog names the dataset.  Of rows with one key the
    latest counts.  An invalid bundle is refused before anything is written.
    """
    t = _tables(spark, root)
    routes = file_routes(t["table_catalog"])
    report = bundle.validate_bundle(spark, path, routes)
    if not bundle.is_valid(report):
        raise tenants.TransferRefused(f"bundle at {path} is missing or incomplete")
    store = VersionedStore(spark, root, work or session.work_path(spark, "import_bundle"))
    staged, out = {}, []
    for file_name, file_path in bundle.bundle_datasets(spark, path).items():
        schema_name, _, table_name = file_name.partition(".")
        ds = routes.get(file_name)
        if ds is None:
            continue
        incoming = spark.read.parquet(file_path)
        staged |= stage_loaded(store, ds, incoming)
        out.append((schema_name, table_name, ds, incoming.count()))
    store.publish({}, staged)
    return spark.createDataFrame(
        [(*row, store.read(row[2]).count()) for row in out], "schema_name STRING, table_name STRING, dataset STRING, rows_loaded BIGINT, "
             "rows_after BIGINT")


def import_tenant_bundle(spark: SparkSession, root: str, path: str, region: str,
                         tenant_id: int, work: str | None = None) -> DataFrame:
    """Check that a tenant bundle is complete and unchanged, then load it with replace semantics.

    Reports, per manifest table, the bundle's rows and the destination rows of
    the tenant before and after.  An invalid bundle loads nothing.
    """
    session.prepare(spark)
    listed = bundle.read_manifest(spark, path).collect()
    manifest = {r["dataset"]: r["rows"] for r in listed}
    folders = bundle.bundle_datasets(spark, path)
    present = {r["dataset"]: folders[f"{r['schema_name']}.{r['table_name']}"] for r in listed
               if f"{r['schema_name']}.{r['table_name']}" in folders}
    valid = bundle.is_valid(bundle.validate_bundle(
        spark, path, {f"{r['schema_name']}.{r['table_name']}": r["dataset"] for r in listed}))
    store = VersionedStore(spark, root, work or session.work_path(spark, "import_tenant_bundle"))
    out, staged = [], {}
    for ds, n in sorted(manifest.items()):
        tcol = TENANT_COLUMNS[ds]

        def tenant_rows(df: DataFrame) -> int:
            return df.where(F.col(tcol) == tenant_id).count()

        before = after = tenant_rows(store.read_region(ds, region))
        if valid:
            staged |= stage_loaded(store, ds, spark.read.parquet(present[ds]))
            if (ds, region) in staged:
                after = tenant_rows(spark.read.parquet(staged[ds, region]))
        out.append((ds, n, before, after, valid))
    if valid:
        store.publish({}, staged)
    return spark.createDataFrame(
        out, "dataset STRING, bundle_rows BIGINT, rows_before BIGINT, rows_after BIGINT, "
             "loaded BOOLEAN")


DUMP_COLUMNS = ("uvli_id", "uvli_cfac_id", "uvli_quote_id", "uvli_line", "uvli_product_sku",
                "uvli_qty", "uvli_cents", "uvli_mdpi_disable_rounding", "uvli_description",
                "uvli_updated_at")


def write_sql_dump(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Line items as REPLACE statements, written as gzip text; returns (uvli_id, statement)."""
    from fleetshift.sources import sqldump
    lines = _tables(spark, root)["quote_lines"]
    statements = lines.select(
        "uvli_id", sqldump.replace_statements(lines, "quoting", "uvli_line_items", DUMP_COLUMNS)
        .alias("statement"))
    out = out or session.work_path(spark, "write_sql_dump")
    statements.select(F.col("statement").alias("value")).write.mode("overwrite") \
        .option("compression", "gzip").text(f"{out}/quoting.uvli_line_items")
    return statements


def read_sql_dump(spark: SparkSession, path: str) -> DataFrame:
    """Line-item rows read back from REPLACE statement dump files."""
    from fleetshift.sources import sqldump
    from fleetshift.sources.tables import schema_of
    session.prepare(spark)
    full = schema_of("quote_lines")
    from pyspark.sql.types import StructType
    typed = StructType([full[c] for c in DUMP_COLUMNS])
    return sqldump.read_sql_dump(spark, path, typed)


#: What the report on loaded dumps shows of each dataset: row id, a text and an amount.
LOADED = {"tenant_accounts": ("cfac_id", "cfac_guid", None), "account_settings": ("cfas_cfac_id", "cfas_instance_url", None),
          "tenant_users": ("cfus_id", "cfus_email", None), "quote_lines": ("uvli_id", "uvli_description", "uvli_cents"),
          "shared_quotes": ("uvsq_id", "uvsq_shared_with", "uvsq_cents")}


def load_dump_files(spark: SparkSession, root: str, dumps: dict[str, str], work: str | None = None) -> DataFrame:
    """Load dump files over the stored tables of their regions; returns the loaded rows in one shape.

    ``dumps`` names each region's folder.  A file or folder in it is called
    ``<schema>.<table>``, and the text before the first dot is the schema.  Rows
    replace stored ones with their key, and all tables are published together.
    """
    from fleetshift.sources import fs, sqldump
    from fleetshift.sources.tables import schema_of
    session.prepare(spark)
    store = VersionedStore(spark, root, work or session.work_path(spark, "load_dump_files"))
    routes = {tuple(name.split(".", 1)): ds for name, ds in file_routes(store["table_catalog"]).items()}
    files = [(region, f"{folder}/{name}", routes[tuple(name.split(".", 1))]) for region, folder in dumps.items()
             for name in [*fs.list_dirs(spark, folder), *fs.list_files(spark, folder)]
             if tuple(name.split(".", 1)) in routes]

    def load(item: tuple[str, str, str]) -> tuple[dict, DataFrame]:
        region, path, ds = item
        rows = sqldump.read_dump_files(spark, path, schema_of(ds)).withColumn("region", F.lit(region))
        loaded = spark.read.parquet(store.stage(f"loaded/{ds}/{region}", rows))
        key, text, cents = LOADED[ds]
        report = loaded.select("region", F.lit(ds).alias("dataset"), F.col(key).alias("row_id"),
                               F.col(TENANT_COLUMNS[ds]).alias("tenant_id"), F.col(text).alias("text_value"),
                               (F.col(cents) if cents else F.lit(None)).cast("bigint").alias("cents"),
                               F.col(ROW_TIMES[ds]).alias("row_time"))
        return stage_loaded(store, ds, loaded), report

    done = in_parallel(load, files)
    store.publish({}, {k: v for staged, _ in done for k, v in staged.items()})
    return reduce(DataFrame.unionByName, [report for _, report in done])


def transfer_tenant_v1(spark: SparkSession, root: str, account_name: str, bounds: DataFrame,
                       source: str = "US", destination: str = "EU", now: dt.datetime | None = None,
                       work: str | None = None) -> DataFrame:
    """Older move: keep the tenant id, split the destination's range partition, drop the source's.

    ``bounds`` holds each region's range partitions (region, partition_name,
    upper_bound).  The move is refused when a check fails or the id is
    already used in the destination.  On the destination the covering
    partition is split at id + 1 and the tenant's rows are loaded with their
    own id; on the source the tenant's partition is dropped from the accounts
    table and its directory row is flagged as transferred.  Both regions get
    an audit message ("to" on the source, "from" on the destination).
    """
    t = _tables(spark, root)
    plan = plan_transfer(t, account_name, source, destination, rewrite=False)
    summary_schema = "dataset STRING, source_rows BIGINT, destination_rows BIGINT, cfac_id BIGINT"
    if not plan.passed:
        return spark.createDataFrame([], summary_schema)
    tenant_id = plan.source_id
    used = (t["tenant_directory"].where((F.col("region") == destination) & (F.col("partition_id") == tenant_id))
            .limit(1).count()
            + t["tenant_accounts"].where((F.col("region") == destination) & (F.col("cfac_id") == tenant_id))
            .limit(1).count())
    if used:
        return spark.createDataFrame([], summary_schema)
    work = work or session.work_path(spark, "transfer_tenant_v1")
    store = VersionedStore(spark, root, f"{work}/store")
    new_bounds = tenants.split_range_partitions(
        bounds.where(F.col("region") == destination),
        spark.createDataFrame([(destination, tenant_id)], "region STRING, tenant_id BIGINT"))
    source_partition = tenants.range_labels(
        spark.createDataFrame([(source, tenant_id)], "region STRING, id BIGINT"), bounds).first()["partition_name"]

    def move(entry):
        _schema, _table, ds = entry
        tcol = TENANT_COLUMNS[ds]
        staged = {}
        rows = tenants.extract_tenant(t[ds], tcol, source, [tenant_id])
        source_rows = rows.count()
        # Only the destination region's rows are rewritten; the id is kept.
        result = tenants.replace_rows(store.read_region(ds, destination),
                                      rows.withColumn("region", F.lit(destination)), ["region", *ROW_KEYS[ds]])
        path = store.stage_region(ds, destination, result)
        staged[(ds, destination)] = path
        if ds == "tenant_accounts":
            staged[(ds, source)] = store.stage_region(ds, source, tenants.drop_range_partition(
                store.read_region(ds, source), "cfac_id", bounds, source, source_partition))
        landed = spark.read.parquet(path).where(F.col(tcol) == tenant_id).count()
        return staged, (ds, source_rows, landed, tenant_id)

    results = in_parallel(move, moved_datasets(t["table_catalog"], source))
    staged = {k: v for part, _ in results for k, v in part.items()}
    summary = [row for _, row in results]
    directory = tenants.update_rows(
        store.read_region("tenant_directory", source),
        spark.createDataFrame([(source, tenant_id, True)], "region STRING, partition_id BIGINT, transferred BOOLEAN"),
        ["region", "partition_id"], ["transferred"])
    staged[("tenant_directory", source)] = store.stage_region("tenant_directory", source, directory)
    new_bounds.write.mode("overwrite").parquet(f"{work}/range_bounds/{destination}")
    msgs = spark.createDataFrame(
        [(source, f"Account {account_name}, cfac_id={tenant_id} transferred to {destination}"),
         (destination, f"Account {account_name}, cfac_id={tenant_id} transferred from {source}")],
        "region STRING, log_msg STRING")
    (msgs.select("region", F.lit("ACCOUNT TRANSFER").alias("logger"),
                 F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("msg_date"), "log_msg")
     .write.mode("append").parquet(f"{work}/log_messages"))
    store.publish({}, staged)
    return spark.createDataFrame(summary, summary_schema)


def import_settings(spark: SparkSession, root: str, decided: DataFrame, region: str,
                    out: str | None = None) -> DataFrame:
    """Write the import settings with the provisioned tenants' rows replaced; returns every row's change."""
    out = out or session.work_path(spark, "import_settings")
    stored = (_tables(spark, root)["service_rows"].where(F.col("dataset") == "cfim_import_settings")
              .withColumnRenamed("id", "cfim_cfac_id"))
    path = f"{out}/cfim_import_settings"
    tenants.provision_import_settings(stored, decided, region).write.parquet(path)
    return spark.read.parquet(path)


def support_user_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all requests for support users, write the user table, and report each named user.

    Created users belong to no tenant and have no password yet; their ids follow the highest.
    """
    t = _tables(spark, root)
    users = t["tenant_users"]
    out = out or session.work_path(spark, "support_user_lists")
    tenants.support_user_states(users, tenants.requested_support_users(t["support_user_requests"])) \
        .write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    wishes = report.where("stored_users > 0").select("region", F.col("email").alias("_email"), F.col("active").alias("_wish"))
    support = F.when(F.col("cfus_role") == "support", F.lower(F.trim("cfus_email")))
    changed = (users.withColumn("_email", support).join(wishes, ["region", "_email"], "left")
               .withColumn("cfus_active", F.when(F.col("_wish").isNotNull(), F.col("_wish")).otherwise(F.col("cfus_active")))
               .select(users.columns))
    top = users.agg(F.max("cfus_id")).first()[0] or 0
    created = sequence_number(report.where("created"), ["region", "email"], "_n").select(
        (F.col("_n") + top).alias("cfus_id"), "region", F.col("email").alias("cfus_email"),
        F.lit("support").alias("cfus_role"), F.col("active").alias("cfus_active"))
    changed.unionByName(created, allowMissingColumns=True).write.parquet(f"{out}/tenant_users")
    return report
