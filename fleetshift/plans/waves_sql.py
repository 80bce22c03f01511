"""Reference SQL of the jobs in ``waves`` and ``partitions``, for DuckDB over the same tables."""

from fleetshift.plans.migrations_sql import APPLY_CHANGES

NAME_KEY = "lower(rtrim(account_name, ' '))"

DATASETS = {"tenant_accounts": "cfac_id", "account_settings": "cfas_cfac_id", "tenant_users": "cfus_cfac_id",
            "quote_lines": "uvli_cfac_id", "shared_quotes": "uvsq_guid"}

TENANT_ROWS = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, region, {column} AS id, count(*) AS n FROM {ds} GROUP BY ALL"
    for ds, column in DATASETS.items())

MOVE_TENANT_WAVE = f"""
WITH asked AS (
  SELECT account_name, partition_id AS source_id, {NAME_KEY} AS k,
         partition_id IN (SELECT cfac_id FROM tenant_accounts WHERE region = 'US') AS known
  FROM tenant_directory WHERE region = 'US'),
judged AS (
  SELECT *, CASE WHEN NOT known THEN 'NO_ACCOUNT'
                 WHEN k IN (SELECT {NAME_KEY} FROM tenant_directory WHERE region = 'STAGE')
                   OR row_number() OVER (PARTITION BY k, known ORDER BY source_id, account_name) > 1 THEN 'NAME_TAKEN'
                 ELSE 'MOVED' END AS status FROM asked),
highest AS (
  SELECT max(id) AS id FROM (SELECT partition_id AS id FROM tenant_directory WHERE region = 'STAGE'
                             UNION ALL SELECT cfac_id FROM tenant_accounts WHERE region = 'STAGE'))
SELECT account_name, source_id, status,
       CASE WHEN status = 'MOVED' THEN coalesce(highest.id, 0) + row_number() OVER (PARTITION BY status ORDER BY k) END AS new_id,
       CASE WHEN status = 'MOVED' THEN (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM ({TENANT_ROWS}) t
                                        WHERE t.region = 'US' AND t.id = source_id) END AS copied_rows
FROM judged, highest
WHERE NOT EXISTS (
  SELECT schema_name, table_name FROM table_catalog WHERE region = 'US' AND NOT skip_table
  EXCEPT SELECT schema_name, table_name FROM table_catalog WHERE region = 'STAGE' AND NOT skip_table)
"""

MOVE_LIVE_TENANTS = f"""
SELECT uvli_id, new_id AS uvli_cfac_id, 'STAGE' AS region, l.* EXCLUDE (uvli_id, uvli_cfac_id, region)
FROM ({APPLY_CHANGES}) l JOIN ({MOVE_TENANT_WAVE}) m
  ON l.region = 'US' AND l.uvli_cfac_id = m.source_id AND m.status = 'MOVED'
"""

REFRESH_STAGING_COPIES = f"""
WITH once AS (
  SELECT region, {NAME_KEY} AS k, min(account_name) AS account_name, min(partition_id) AS id
  FROM tenant_directory GROUP BY 1, 2 HAVING count(*) = 1),
held AS (SELECT * FROM once SEMI JOIN tenant_accounts a ON a.region = once.region AND a.cfac_id = once.id),
pairs AS (SELECT u.account_name, u.id AS source_id, s.id AS stage_id
          FROM held u JOIN held s ON u.k = s.k AND u.region = 'US' AND s.region = 'STAGE'),
masked AS (
  SELECT 'account_settings' AS dataset, cfas_cfac_id AS id, count(*) AS n
  FROM account_settings WHERE region = 'US' AND cfas_integration_type IS DISTINCT FROM 'NONE' GROUP BY 2
  UNION ALL
  SELECT 'tenant_users', cfus_cfac_id, count(*) FILTER (WHERE cfus_email IS DISTINCT FROM 'masked@example.test')
         + count(*) FILTER (WHERE cfus_password IS DISTINCT FROM 'MASKED')
  FROM tenant_users WHERE region = 'US' GROUP BY 2)
SELECT account_name, source_id, stage_id, d.dataset, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       coalesce(m.n, 0) AS masked_values
FROM pairs CROSS JOIN (VALUES ('account_settings'), ('tenant_users'), ('quote_lines'), ('shared_quotes')) d(dataset)
LEFT JOIN ({TENANT_ROWS}) b ON b.dataset = d.dataset AND b.region = 'STAGE' AND b.id = stage_id
LEFT JOIN ({TENANT_ROWS}) a ON a.dataset = d.dataset AND a.region = 'US' AND a.id = source_id
LEFT JOIN masked m ON m.dataset = d.dataset AND m.id = source_id
"""

PURGE_MOVED_TENANTS = f"""
WITH listed AS (SELECT region, account_name, partition_id AS cfac_id, {NAME_KEY} AS k
                FROM tenant_directory WHERE region IN ('US', 'EU')),
moved AS (
  SELECT DISTINCT region, account_name, cfac_id FROM listed l
  WHERE EXISTS (FROM account_settings s WHERE s.region = l.region AND s.cfas_cfac_id = l.cfac_id * 1000000)
    AND NOT EXISTS (FROM tenant_accounts a WHERE a.region = l.region AND a.cfac_id = l.cfac_id * 1000000)
    AND NOT EXISTS (FROM account_settings s WHERE s.region = l.region AND s.cfas_cfac_id = l.cfac_id)
    AND EXISTS (FROM listed o JOIN tenant_accounts a ON a.region = o.region AND a.cfac_id = o.cfac_id
                WHERE o.k = l.k AND o.region <> l.region))
SELECT m.region, account_name, cfac_id, d.dataset, coalesce(t.n, 0) AS deleted_rows
FROM moved m CROSS JOIN (VALUES {', '.join(f"('{ds}')" for ds in DATASETS)}) d(dataset)
LEFT JOIN ({TENANT_ROWS}) t ON t.dataset = d.dataset AND t.region = m.region
  AND t.id = CASE WHEN d.dataset = 'account_settings' THEN cfac_id * 1000000 ELSE cfac_id END
"""

ISOLATE_TENANTS = f"""
WITH tables(dataset, schema_name, table_name) AS (VALUES
  ('tenant_accounts', 'configuration', 'cfac_accounts'), ('account_settings', 'configuration', 'cfas_account_settings'),
  ('tenant_users', 'configuration', 'cfus_users'), ('quote_lines', 'quoting', 'uvli_line_items'),
  ('shared_quotes', 'quoting', 'uvsq_shared_quotes')),
named AS (
  SELECT d.region, partition_id AS id, min(account_name) AS account_name
  FROM tenant_directory d SEMI JOIN tenant_accounts a ON a.region = d.region AND a.cfac_id = d.partition_id GROUP BY ALL),
parts AS (
  SELECT region, schema_name, table_name, partition_name, upper_bound, false AS added FROM range_partitions
  UNION ALL
  SELECT region, schema_name, table_name, account_name || '_' || id, id + 1, true FROM named, tables t
  WHERE NOT EXISTS (FROM range_partitions p WHERE p.region = named.region AND p.schema_name = t.schema_name
                    AND p.table_name = t.table_name AND p.upper_bound = id + 1)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY region, schema_name, table_name ORDER BY upper_bound NULLS LAST, partition_name) AS ordinal
  FROM parts),
placed AS (
  SELECT region, schema_name, table_name, id, n, min(ordinal) AS ordinal
  FROM ({TENANT_ROWS}) t JOIN tables USING (dataset) JOIN ordered USING (region, schema_name, table_name)
  WHERE upper_bound > id OR upper_bound IS NULL GROUP BY ALL)
SELECT region, schema_name, table_name, partition_name, upper_bound, added, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM ordered LEFT JOIN placed USING (region, schema_name, table_name, ordinal) GROUP BY ALL
"""

RETURN_MOVED_TENANTS = f"""
WITH named AS (
  SELECT region, {NAME_KEY} AS k, min(account_name) AS account_name, min(partition_id) AS id
  FROM tenant_directory GROUP BY 1, 2 HAVING count(*) = 1),
numbered AS (SELECT region, partition_id AS id FROM tenant_directory GROUP BY 1, 2 HAVING count(*) = 1),
held AS (SELECT n.* FROM named n SEMI JOIN numbered i ON i.region = n.region AND i.id = n.id
         WHERE EXISTS (FROM tenant_accounts a WHERE a.region = n.region AND a.cfac_id = n.id)),
back AS (
  SELECT u.account_name, u.id AS us_id, e.id AS eu_id FROM held u JOIN held e ON u.k = e.k AND u.region = 'US' AND e.region = 'EU'
  WHERE e.id IN (SELECT cfas_cfac_id FROM account_settings WHERE region = 'EU')
    AND u.id NOT IN (SELECT cfas_cfac_id FROM account_settings WHERE region = 'US')
    AND u.id * 1000000 IN (SELECT cfas_cfac_id FROM account_settings WHERE region = 'US')
    AND u.id * 1000000 NOT IN (SELECT cfac_id FROM tenant_accounts WHERE region = 'US'))
SELECT account_name, us_id, eu_id, d.dataset, coalesce(o.n, 0) AS replaced_rows, coalesce(r.n, 0) AS returned_rows
FROM back CROSS JOIN (VALUES ('account_settings'), ('tenant_users'), ('quote_lines'), ('shared_quotes')) d(dataset)
LEFT JOIN ({TENANT_ROWS}) o ON o.dataset = d.dataset AND o.region = 'US'
  AND o.id = CASE WHEN d.dataset = 'account_settings' THEN us_id * 1000000 ELSE us_id END
LEFT JOIN ({TENANT_ROWS}) r ON r.dataset = d.dataset AND r.region = 'EU' AND r.id = eu_id
"""

WAVES_SQL = {
}
