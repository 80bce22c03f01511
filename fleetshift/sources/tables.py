"""Declared schemas of the fleet's tables and a reader for a folder of them.

A folder ("root") holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Each region's rows carry a ``region`` column, so one dataset holds a table of
every region.  Reading under a declared schema keeps types stable (a BIGINT
never comes back as INT) and lets the same schema drive streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "tenant_directory": "account_name STRING, region STRING, partition_id BIGINT, transferred BOOLEAN",
    "tenant_accounts": "cfac_id BIGINT, region STRING, cfac_guid STRING, cfac_created_at TIMESTAMP",
    "account_settings": (
        "cfas_cfac_id BIGINT, region STRING, cfas_instance_url STRING, "
        "cfas_integration_type STRING, cfas_import_folder STRING, cfas_updated_at TIMESTAMP"),
    "tenant_users": (
        "cfus_id BIGINT, cfus_cfac_id BIGINT, region STRING, cfus_email STRING, "
        "cfus_password STRING, cfus_role STRING, cfus_active BOOLEAN, cfus_updated_at TIMESTAMP"),
    "quote_lines": (
        "uvli_id BIGINT, uvli_cfac_id BIGINT, region STRING, uvli_quote_id BIGINT, uvli_line INT, "
        "uvli_product_sku STRING, uvli_qty INT, uvli_cents BIGINT, "
        "uvli_mdpi_disable_rounding BOOLEAN, uvli_description STRING, uvli_updated_at TIMESTAMP"),
    "shared_quotes": (
        "uvsq_id BIGINT, uvsq_guid BIGINT, region STRING, uvsq_quote_id BIGINT, uvsq_status STRING, "
        "uvsq_shared_with STRING, uvsq_cents BIGINT, uvsq_created_at TIMESTAMP"),
    "line_changes": (
        "change_seq BIGINT, uvli_id BIGINT, op STRING, changed_at TIMESTAMP, captured_at TIMESTAMP, "
        "uvli_cfac_id BIGINT, region STRING, uvli_quote_id BIGINT, uvli_line INT, uvli_qty INT, "
        "uvli_cents BIGINT, uvli_description STRING"),
    "table_catalog": "region STRING, schema_name STRING, table_name STRING, skip_table BOOLEAN, dataset STRING",
    "server_settings": "region STRING, cfss_key STRING, cfss_value STRING",
    "migration_scripts": "script_name STRING, committed_at TIMESTAMP, script_text STRING",
    "service_rows": (
        "dataset STRING, region STRING, id BIGINT, parent_id BIGINT, cfim_import_dir STRING, "
        "cfim_default_product_assignment STRING, cfim_default_pricing_rule STRING, cfim_in_process INT, "
        "event_type STRING, target_url STRING, auth_key STRING, active BOOLEAN, payload STRING, "
        "http_status INT, created_at TIMESTAMP"),
    "support_user_requests": (
        "request_id BIGINT, region STRING, requested_at TIMESTAMP, new_users ARRAY<STRING>, "
        "inactivate_users ARRAY<STRING>"),
    "range_partitions": (
        "region STRING, schema_name STRING, table_name STRING, partition_name STRING, upper_bound BIGINT"),
    "cluster_hosts": (
        "host STRING, region STRING, cluster STRING, pair_position INT, flush_mode INT, set_at TIMESTAMP"),
    "host_probes": (
        "probe_id BIGINT, ts TIMESTAMP, collected_at TIMESTAMP, region STRING, cluster STRING, "
        "host STRING, role STRING, port INT, port_open BOOLEAN, slave_hosts INT, status_text STRING"),
    "log_lines": (
        "line_id BIGINT, host STRING, source STRING, file_name STRING, line_no BIGINT, "
        "line STRING, collected_at TIMESTAMP"),
}

# Tenant column of each tenant dataset, and the key that identifies a row of it
# within one region (REPLACE semantics act on this key).
TENANT_COLUMNS: dict[str, str] = {
    "tenant_accounts": "cfac_id",
    "account_settings": "cfas_cfac_id",
    "tenant_users": "cfus_cfac_id",
    "quote_lines": "uvli_cfac_id",
    "shared_quotes": "uvsq_guid",
}
ROW_KEYS: dict[str, list[str]] = {
    "tenant_accounts": ["cfac_id"],
    "account_settings": ["cfas_cfac_id"],
    "tenant_users": ["cfus_id"],
    "quote_lines": ["uvli_id"],
    "shared_quotes": ["uvsq_id"],
    "server_settings": ["cfss_key"],
}
# When a row was last written: of several incoming rows with one key the latest counts.
ROW_TIMES: dict[str, str] = {
    "tenant_accounts": "cfac_created_at",
    "account_settings": "cfas_updated_at",
    "tenant_users": "cfus_updated_at",
    "quote_lines": "uvli_updated_at",
    "shared_quotes": "uvsq_created_at",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema when there is one.

    ``root`` may also be the folder of a versioned store; then what it has
    published is read.
    """
    from fleetshift.sources.store import VersionedStore
    if store := VersionedStore.published(spark, root):
        return store.read(name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root)['quote_lines']``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
