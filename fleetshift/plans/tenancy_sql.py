"""Reference SQL (DuckDB dialect) stating what the tenant-movement jobs return."""

from __future__ import annotations

GUID_TABLES = ("'iams_in_app_messages', 'ifdq_deleted_quotes', 'pbch_playbook_changes', "
               "'pbms_multi_system_attributes', 'qcns_quote_changes_notifications', "
               "'uvrn_release_notes', 'uvsq_shared_quotes'")

TENANT_KEY_COLUMNS = f"""
SELECT region, schema_name, table_name,
  CASE WHEN table_name = 'dhht_html_template_backup' THEN 'dhht_cfht_cfac_id'
       WHEN table_name = 'cfac_accounts' THEN 'cfac_id'
       WHEN table_name IN ({GUID_TABLES}) THEN substr(table_name, 1, 5) || 'guid'
       ELSE substr(table_name, 1, 5) || 'cfac_id' END AS tenant_column,
  table_name NOT IN ('dhht_html_template_backup', 'cfac_accounts')
    AND table_name IN ({GUID_TABLES}) AS by_guid
FROM table_catalog WHERE NOT skip_table AND schema_name <> 'openapi'
"""

EXTRACT_TENANT_ROWS = "SELECT * FROM quote_lines WHERE region = 'US' AND uvli_cfac_id = 7"

DIFF_CATALOGS = """
WITH r AS (SELECT DISTINCT region FROM table_catalog),
t AS (SELECT DISTINCT region, schema_name || '.' || table_name AS name FROM table_catalog WHERE NOT skip_table),
p AS (SELECT a.region AS s, b.region AS d FROM r a, r b WHERE a.region <> b.region),
x AS (
  SELECT s, d,
    (SELECT count(*) FROM t WHERE t.region = p.s) AS source_count,
    (SELECT count(*) FROM t WHERE t.region = p.d) AS destination_count,
    coalesce((SELECT list_sort(list(name)) FROM t WHERE t.region = p.s
              AND name NOT IN (SELECT name FROM t t2 WHERE t2.region = p.d)), CAST([] AS VARCHAR[])) AS source_only,
    coalesce((SELECT list_sort(list(name)) FROM t WHERE t.region = p.d
              AND name NOT IN (SELECT name FROM t t2 WHERE t2.region = p.s)), CAST([] AS VARCHAR[])) AS destination_only
  FROM p)
SELECT s AS source_region, d AS destination_region, source_count, destination_count,
       source_only, destination_only, len(source_only) > 0 AS blocks
FROM x
"""


def _dataset_count(region_filter: str) -> str:
    return ("CASE c.dataset "
            + " ".join(f"WHEN '{d}' THEN (SELECT count(*) FROM {d} WHERE {region_filter})"
                       for d in ("tenant_accounts", "account_settings", "tenant_users",
                                 "quote_lines", "shared_quotes", "server_settings"))
            + " END")


EXPORT_REGION_BUNDLE = f"""
SELECT c.schema_name, c.table_name, c.dataset, {_dataset_count("region = 'STAGE'")} AS rows
FROM (SELECT DISTINCT schema_name, table_name, dataset FROM table_catalog
      WHERE region = 'STAGE' AND NOT skip_table AND dataset IS NOT NULL) c
"""


def _literal_text(col: str) -> str:
    s = col
    # DuckDB literals keep backslashes as they are: '\' is one backslash.
    for raw, esc in (("'\\'", "'\\\\'"), ("''''", "'\\'''"), ("'\"'", "'\\\"'"),
                     ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'"), ("chr(9)", "'\\t'"),
                     ("chr(0)", "'\\0'"), ("chr(26)", "'\\Z'")):
        s = f"replace({s}, {raw}, {esc})"
    return f"CASE WHEN {col} IS NULL THEN 'NULL' ELSE '''' || {s} || '''' END"


def _literal_num(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'NULL')"


WRITE_SQL_DUMP = f"""
SELECT uvli_id,
  'REPLACE INTO `quoting`.`uvli_line_items` (`uvli_id`,`uvli_cfac_id`,`uvli_quote_id`,`uvli_line`,'
  || '`uvli_product_sku`,`uvli_qty`,`uvli_cents`,`uvli_mdpi_disable_rounding`,`uvli_description`,'
  || '`uvli_updated_at`) VALUES ('
  || {_literal_num('uvli_id')} || ',' || {_literal_num('uvli_cfac_id')} || ','
  || {_literal_num('uvli_quote_id')} || ',' || {_literal_num('uvli_line')} || ','
  || {_literal_text('uvli_product_sku')} || ',' || {_literal_num('uvli_qty')} || ','
  || {_literal_num('uvli_cents')} || ','
  || CASE WHEN uvli_mdpi_disable_rounding IS NULL THEN 'NULL' WHEN uvli_mdpi_disable_rounding THEN '1' ELSE '0' END || ','
  || {_literal_text('uvli_description')} || ','
  || CASE WHEN uvli_updated_at IS NULL THEN 'NULL'
          ELSE '''' || strftime(timezone('UTC', uvli_updated_at), '%Y-%m-%d %H:%M:%S.%f') || '''' END
  || ');' AS statement
FROM quote_lines
"""

TENANCY_SQL = {
    "tenant_key_columns": TENANT_KEY_COLUMNS,
    "extract_tenant_rows": EXTRACT_TENANT_ROWS,
    "diff_catalogs": DIFF_CATALOGS,
    "export_region_bundle": EXPORT_REGION_BUNDLE,
    "write_sql_dump": WRITE_SQL_DUMP,
}

SUPPORT_USER_LISTS = """
WITH named AS (
  SELECT region, requested_at, request_id, lower(trim(unnest(new_users))) AS email, true AS wish FROM support_user_requests
  UNION ALL
  SELECT region, requested_at, request_id, lower(trim(unnest(inactivate_users))), false FROM support_user_requests),
steps AS (SELECT region, email, requested_at, request_id, bool_and(wish) AS wish
          FROM named WHERE email <> '' GROUP BY ALL),
last AS (SELECT region, email, wish, bool_or(wish) OVER p AS wanted,
                row_number() OVER (p ORDER BY requested_at DESC, request_id DESC) AS n
         FROM steps WINDOW p AS (PARTITION BY region, email)),
users AS (SELECT region, lower(trim(cfus_email)) AS email, cfus_id, cfus_active FROM tenant_users WHERE cfus_role = 'support')
SELECT region, email, count(cfus_id) AS stored_users, count(cfus_id) = 0 AND wanted AS created,
       CASE WHEN count(cfus_id) > 0 OR wanted THEN wish END AS active,
       count(cfus_id) FILTER (WHERE cfus_active IS DISTINCT FROM wish) AS changed_users
FROM last LEFT JOIN users USING (region, email) WHERE n = 1
GROUP BY region, email, wish, wanted
"""

TENANCY_SQL["support_user_lists"] = SUPPORT_USER_LISTS

LOAD_DUMP_FILES = """
SELECT region, 'tenant_accounts' AS dataset, cfac_id AS row_id, cfac_id AS tenant_id, cfac_guid AS text_value,
       CAST(NULL AS BIGINT) AS cents, cfac_created_at AS row_time FROM tenant_accounts
UNION ALL SELECT region, 'account_settings', cfas_cfac_id, cfas_cfac_id, cfas_instance_url, NULL, cfas_updated_at FROM account_settings
UNION ALL SELECT region, 'tenant_users', cfus_id, cfus_cfac_id, cfus_email, NULL, cfus_updated_at FROM tenant_users
UNION ALL SELECT region, 'quote_lines', uvli_id, uvli_cfac_id, uvli_description, uvli_cents, uvli_updated_at FROM quote_lines
UNION ALL SELECT region, 'shared_quotes', uvsq_id, uvsq_guid, uvsq_shared_with, uvsq_cents, uvsq_created_at FROM shared_quotes
"""
