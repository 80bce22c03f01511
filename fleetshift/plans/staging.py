"""Staging-region jobs: sanitise a copy so it can be used safely, and audit it.

Masking is scoped to one region (optionally to incoming tenants); each table
is sanitised in one projection and written once.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.functions.text import email_key
from fleetshift.operators import masking
from fleetshift.sources import fs
from fleetshift.plans.runs import stacked
from fleetshift.sources.store import VersionedStore
from fleetshift.sources.tables import SCHEMAS, Tables

MASKED_EMAIL = "masked@example.test"
MASKED_PASSWORD = "MASKED"
SECRET_KEYS = ("webhook.auth.key",)
WEBHOOK_TABLES = ("openapi.webhooks", "openapi.webhook_events")


def _tables(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def mask_constant(spark: SparkSession, root: str, region: str = "STAGE",
                  email: str = MASKED_EMAIL, password: str = MASKED_PASSWORD) -> DataFrame:
    """Overwrite user emails and passwords of one region with constants."""
    users = _tables(spark, root)["tenant_users"]
    return masking.mask_constant(users, {"cfus_email": email, "cfus_password": password},
                                 masking.in_scope(region))


def suffix_emails(spark: SparkSession, root: str, region: str = "STAGE") -> DataFrame:
    """Append ``_stage`` to present emails of one region that lack it."""
    users = _tables(spark, root)["tenant_users"]
    return masking.suffix_emails(users, "cfus_email", masking.in_scope(region)) \
        .select("cfus_id", "region", "cfus_email")


def blank_secrets(spark: SparkSession, root: str, region: str = "STAGE",
                  keys=SECRET_KEYS) -> DataFrame:
    """Set secret server settings of one region to the empty string."""
    settings = _tables(spark, root)["server_settings"]
    return masking.blank_secrets(settings, "cfss_key", "cfss_value", keys,
                                 masking.in_scope(region)).select("region", "cfss_key", "cfss_value")


def sanitize_changes(t: Tables, region: str, email: str, password: str) -> DataFrame:
    """Every cell a sanitise pass changes, with old and new value as text."""
    scope = masking.in_scope(region)
    users = t["tenant_users"].where(scope)
    settings = t["server_settings"].where(scope)
    accounts = t["account_settings"].where(scope)
    return (masking.cell_changes(users, "tenant_users", "cfus_id",
                                 {"cfus_email": F.lit(email), "cfus_password": F.lit(password)})
            .unionByName(masking.cell_changes(
                settings, "server_settings", "cfss_key",
                {"cfss_value": F.when(F.col("cfss_key").isin(*SECRET_KEYS), F.lit(""))
                 .otherwise(F.col("cfss_value"))}))
            .unionByName(masking.cell_changes(
                accounts, "account_settings", "cfas_cfac_id",
                {"cfas_integration_type": F.lit("NONE")})))


def sanitize_staging_region(spark: SparkSession, root: str, region: str = "STAGE",
                            email: str = MASKED_EMAIL, password: str = MASKED_PASSWORD,
                            out: str | None = None) -> DataFrame:
    """Sanitise a whole staging region and report every changed cell.

    Writes the sanitised datasets of the region (users masked, secrets
    blanked, integrations off) and empty webhook tables for it.
    """
    t = _tables(spark, root)
    out = out or session.work_path(spark, "sanitize_staging_region")
    scope = masking.in_scope(region)
    users = masking.mask_constant(t["tenant_users"], {"cfus_email": email, "cfus_password": password},
                                  scope)
    settings = masking.blank_secrets(t["server_settings"], "cfss_key", "cfss_value", SECRET_KEYS, scope)
    accounts = masking.set_constant(t["account_settings"], "cfas_integration_type", "NONE", scope)
    for name, df in (("tenant_users", users), ("server_settings", settings),
                     ("account_settings", accounts)):
        df.where(scope).write.mode("overwrite").parquet(f"{out}/{region}/{name}")
    empty = spark.createDataFrame([], SCHEMAS["service_rows"])
    for table in WEBHOOK_TABLES:
        empty.write.mode("overwrite").parquet(f"{out}/{region}/{table}")
    return sanitize_changes(t, region, email, password)


def unsanitized_rows_check(spark: SparkSession, root: str, region: str = "STAGE",
                           email: str = MASKED_EMAIL, password: str = MASKED_PASSWORD) -> DataFrame:
    """Offending rows per sanitising check in a staging region; all four reported."""
    t = _tables(spark, root)
    scope = masking.in_scope(region)
    users, settings, accounts = t["tenant_users"], t["server_settings"], t["account_settings"]
    return masking.unsanitized_counts({
        "live_email": (users, scope & F.col("cfus_email").isNotNull() & (F.col("cfus_email") != email)),
        "live_password": (users, scope & F.col("cfus_password").isNotNull()
                          & (F.col("cfus_password") != password)),
        "webhook_secret": (settings, scope & F.col("cfss_key").isin(*SECRET_KEYS)
                           & F.col("cfss_value").isNotNull() & (F.col("cfss_value") != "")),
        "live_integration": (accounts, scope & F.col("cfas_integration_type").isNotNull()
                             & (F.col("cfas_integration_type") != "NONE")),
    })


def webhook_tables(spark: SparkSession, root: str, region: str = "STAGE", work: str | None = None) -> DataFrame:
    """Empty a region's webhook tables, so that copied webhooks can't call real systems.

    Only the region's own slice of the stored service rows is written anew; it
    keeps every column, even without rows.  Reports the rows of each table and
    region before, removed and after.  With the same ``work`` folder, a second
    run removes nothing.
    """
    session.prepare(spark)
    store = VersionedStore(spark, root, work or session.work_path(spark, "webhook_tables"))
    rows = store.read("service_rows")
    webhooks = F.col("dataset").isin("webhooks", "webhook_events")
    before = rows.where(webhooks).groupBy("dataset", "region").agg(F.count("*").alias("rows_before"))
    cleared = spark.createDataFrame([(d, region, 0) for d in ("webhooks", "webhook_events")],
                                    "dataset STRING, region STRING, rows_before BIGINT")
    staged = store.stage_region("service_rows", region,
                                store.read_region("service_rows", region).where(~F.coalesce(webhooks, F.lit(False))))
    store.publish({}, {("service_rows", region): staged})
    removed = F.when(F.col("region") == region, F.col("rows_before")).otherwise(F.lit(0))
    return (before.unionByName(cleared).groupBy("dataset", "region").agg(F.sum("rows_before").alias("rows_before"))
            .select("dataset", "region", "rows_before", removed.cast("long").alias("rows_removed"),
                    (F.col("rows_before") - removed).alias("rows_after")))


#: Email columns that pseudonymise_staging replaces, with the row ids of their datasets.
EMAIL_COLUMNS = {"tenant_users": ("cfus_id", "cfus_email"), "shared_quotes": ("uvsq_id", "uvsq_shared_with")}


def pseudonym_secret(spark: SparkSession, key_file: str) -> bytes:
    """The secret in ``key_file``, which the first run makes up."""
    fs.write_new_text(spark, key_file, secrets.token_hex(32))
    secret = fs.read_text(spark, key_file).strip()
    if len(secret) < 32:
        raise ValueError(f"{key_file} holds no secret of at least 32 characters")
    return secret.encode()


def pseudonymise_staging(spark: SparkSession, root: str, region: str = "STAGE", key_file: str | None = None,
                         work: str | None = None) -> DataFrame:
    """Give a staging region's email addresses pseudonyms, so logins and shared quotes still fit together.

    Both datasets are written masked and then published together.  Pseudonyms stay
    the same in all runs with the same ``key_file``; by default it lies in the shared
    checkpoint folder, apart from all data.  Only those who run this job should be
    able to read it.  Returns the dataset, row id and pseudonym of every replaced value.
    """
    session.prepare(spark)
    session.ship_code(spark)
    secret = pseudonym_secret(spark, key_file or f"{session.checkpoint_root(spark)}/fleetshift/keys/pseudonyms")
    store = VersionedStore(spark, root, work or session.work_path(spark, "pseudonymise_staging"))
    staged = {(ds, region): store.stage_region(ds, region, masking.pseudonymise_emails(store.read_region(ds, region), col, secret))
              for ds, (_, col) in EMAIL_COLUMNS.items()}
    store.publish({}, staged)
    return stacked([spark.read.parquet(path).where(email_key(EMAIL_COLUMNS[ds][1]).isNotNull())
                    .select(F.lit(ds).alias("dataset"), F.col(EMAIL_COLUMNS[ds][0]).alias("row_id"),
                            F.col(EMAIL_COLUMNS[ds][1]).alias("pseudonym"))
                    for (ds, _), path in staged.items()])
