"""Reference SQL (DuckDB dialect) stating what the planning reports return."""

from __future__ import annotations

NAME_KEY = "lower(rtrim({c}, ' '))"

TENANT_SIZE_REPORT = """
WITH a AS (SELECT DISTINCT region, cfac_id AS tenant_id, true AS has_account FROM tenant_accounts),
u AS (SELECT region, cfus_cfac_id AS tenant_id, count(*) AS users FROM tenant_users GROUP BY 1, 2),
l AS (SELECT region, uvli_cfac_id AS tenant_id, count(*) AS line_rows,
             CAST(coalesce(sum(uvli_cents), 0) AS BIGINT) AS line_cents FROM quote_lines GROUP BY 1, 2),
s AS (SELECT region, uvsq_guid AS tenant_id, count(*) AS shared_quotes FROM shared_quotes GROUP BY 1, 2),
k AS (SELECT region, tenant_id FROM a UNION SELECT region, tenant_id FROM u
      UNION SELECT region, tenant_id FROM l UNION SELECT region, tenant_id FROM s)
SELECT k.region, k.tenant_id, coalesce(a.has_account, false) AS has_account,
       coalesce(u.users, 0) AS users, coalesce(l.line_rows, 0) AS line_rows,
       CAST(coalesce(l.line_cents, 0) AS BIGINT) AS line_cents, coalesce(s.shared_quotes, 0) AS shared_quotes
FROM k LEFT JOIN a USING (region, tenant_id) LEFT JOIN u USING (region, tenant_id)
       LEFT JOIN l USING (region, tenant_id) LEFT JOIN s USING (region, tenant_id)
"""

TENANT_SKEW_REPORT = """
SELECT region, CAST(rank AS INTEGER) AS rank, tenant_id, line_rows, share FROM (
  SELECT region, uvli_cfac_id AS tenant_id, count(*) AS line_rows,
         row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, uvli_cfac_id) AS rank,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY region) AS share
  FROM quote_lines GROUP BY region, uvli_cfac_id)
WHERE rank <= 5
"""

ORPHAN_TENANT_ROWS = """
WITH acc AS (SELECT DISTINCT region, cfac_id FROM tenant_accounts),
r AS (
  SELECT 'tenant_directory' AS dataset, region, partition_id AS tenant_id FROM tenant_directory
  UNION ALL SELECT 'account_settings', region, cfas_cfac_id FROM account_settings
  UNION ALL SELECT 'tenant_users', region, cfus_cfac_id FROM tenant_users
  UNION ALL SELECT 'quote_lines', region, uvli_cfac_id FROM quote_lines
  UNION ALL SELECT 'shared_quotes', region, uvsq_guid FROM shared_quotes)
SELECT dataset, region, tenant_id, count(*) AS rows,
  tenant_id > 0 AND tenant_id % 1000000 = 0
    AND EXISTS (SELECT 1 FROM acc a WHERE a.region = r.region AND a.cfac_id = r.tenant_id // 1000000) AS tombstone
FROM r WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.region = r.region AND a.cfac_id = r.tenant_id)
GROUP BY dataset, region, tenant_id
"""

DUPLICATE_LINE_KEYS = """
SELECT uvli_quote_id, uvli_line, count(*) AS rows, list_sort(list(uvli_id)) AS uvli_ids,
  count(DISTINCT (region, uvli_cfac_id)) = 1 AS same_tenant,
  count(DISTINCT to_json(struct_pack(r := region, t := uvli_cfac_id, s := uvli_product_sku, q := uvli_qty,
        c := uvli_cents, f := uvli_mdpi_disable_rounding, d := uvli_description))) = 1 AS same_values
FROM quote_lines GROUP BY uvli_quote_id, uvli_line HAVING count(*) >= 2
"""

CROSS_REGION_TENANTS = f"""
WITH d AS (SELECT *, {NAME_KEY.format(c='account_name')} AS name_key FROM tenant_directory),
k AS (SELECT name_key, count(DISTINCT region) AS regions FROM d GROUP BY 1 HAVING count(DISTINCT region) >= 2)
SELECT d.name_key, d.region, d.partition_id, d.account_name, d.transferred, k.regions
FROM d JOIN k USING (name_key)
"""

TOMBSTONE_AUDIT = """
WITH acc AS (SELECT DISTINCT region, cfac_id FROM tenant_accounts),
t AS (SELECT DISTINCT region, cfas_cfac_id FROM account_settings s
      WHERE cfas_cfac_id > 0 AND cfas_cfac_id % 1000000 = 0
        AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.region = s.region AND acc.cfac_id = s.cfas_cfac_id))
SELECT region, cfas_cfac_id, cfas_cfac_id // 1000000 AS original_id,
  EXISTS (SELECT 1 FROM acc WHERE acc.region = t.region AND acc.cfac_id = t.cfas_cfac_id // 1000000) AS has_account,
  EXISTS (SELECT 1 FROM account_settings s2 WHERE s2.region = t.region
          AND s2.cfas_cfac_id = t.cfas_cfac_id // 1000000) AS has_live_settings,
  (SELECT min(account_name) FROM tenant_directory d WHERE d.region = t.region
     AND d.partition_id = t.cfas_cfac_id // 1000000) AS account_name
FROM t
"""

EMAIL_KEY = "NULLIF(lower(regexp_replace(cfus_email, '^\\s+|\\s+$', '', 'g')), '')"

DUPLICATE_EMAILS_REPORT = f"""
SELECT email_key, count(DISTINCT (region, cfus_cfac_id)) AS tenant_count, count(*) AS user_count,
       list_sort(list(DISTINCT region)) AS regions
FROM (SELECT *, {EMAIL_KEY} AS email_key FROM tenant_users) WHERE email_key IS NOT NULL
GROUP BY email_key HAVING count(DISTINCT (region, cfus_cfac_id)) >= 2
"""

COMPARE_TENANT_COPIES = f"""
WITH d AS (SELECT *, {NAME_KEY.format(c='account_name')} AS name_key FROM tenant_directory),
p AS (SELECT s.name_key, s.partition_id AS source_id, t.region AS target_region, t.partition_id AS target_id
      FROM d s JOIN d t ON s.name_key = t.name_key WHERE s.region = 'US' AND t.region IN ('EU', 'STAGE')),
c AS (
  SELECT 'tenant_accounts' AS dataset, region, cfac_id AS tenant_id, count(*) AS n FROM tenant_accounts GROUP BY 1, 2, 3
  UNION ALL SELECT 'account_settings', region, cfas_cfac_id, count(*) FROM account_settings GROUP BY 1, 2, 3
  UNION ALL SELECT 'tenant_users', region, cfus_cfac_id, count(*) FROM tenant_users GROUP BY 1, 2, 3
  UNION ALL SELECT 'quote_lines', region, uvli_cfac_id, count(*) FROM quote_lines GROUP BY 1, 2, 3
  UNION ALL SELECT 'shared_quotes', region, uvsq_guid, count(*) FROM shared_quotes GROUP BY 1, 2, 3),
ds AS (SELECT * FROM (VALUES ('tenant_accounts'), ('account_settings'), ('tenant_users'), ('quote_lines'),
                             ('shared_quotes')) v(dataset))
SELECT p.name_key, p.source_id, p.target_region, p.target_id, ds.dataset,
       coalesce(cs.n, 0) AS source_rows, coalesce(ct.n, 0) AS target_rows,
       coalesce(cs.n, 0) = coalesce(ct.n, 0) AS equal
FROM p CROSS JOIN ds
LEFT JOIN c cs ON cs.dataset = ds.dataset AND cs.region = 'US' AND cs.tenant_id = p.source_id
LEFT JOIN c ct ON ct.dataset = ds.dataset AND ct.region = p.target_region AND ct.tenant_id = p.target_id
"""

REPORTS_SQL = {
    "tenant_size_report": TENANT_SIZE_REPORT,
    "tenant_skew_report": TENANT_SKEW_REPORT,
    "orphan_tenant_rows": ORPHAN_TENANT_ROWS,
    "duplicate_line_keys": DUPLICATE_LINE_KEYS,
    "cross_region_tenants": CROSS_REGION_TENANTS,
    "tombstone_audit": TOMBSTONE_AUDIT,
    "duplicate_emails_report": DUPLICATE_EMAILS_REPORT,
    "compare_tenant_copies": COMPARE_TENANT_COPIES,
}

STALE_INSTANCE_URLS = """
WITH i AS (SELECT region, min(cfss_value) AS region_url FROM server_settings
           WHERE cfss_key = 'instance.url' GROUP BY region)
SELECT s.region, s.cfas_cfac_id, s.cfas_instance_url, i.region_url,
       CASE WHEN s.cfas_instance_url IS NULL THEN 'MISSING' ELSE 'OTHER_INSTANCE' END AS problem
FROM account_settings s LEFT JOIN i USING (region)
WHERE s.cfas_instance_url IS NULL OR s.cfas_instance_url IS DISTINCT FROM i.region_url
"""

CHANGE_FEED_LATENESS = """
WITH named AS (
  SELECT uvli_id, region, change_seq FROM line_changes WHERE region IS NOT NULL
  UNION ALL SELECT uvli_id, region, -1 FROM quote_lines),
last_named AS (SELECT uvli_id, arg_max(region, change_seq) AS last_region FROM named GROUP BY 1)
SELECT coalesce(region, last_region) AS region, CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE d > 300) AS late_changes, max(d) AS max_delay_s
FROM (SELECT *, CAST(floor((epoch_us(captured_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS d
      FROM (SELECT DISTINCT * FROM line_changes)) LEFT JOIN last_named USING (uvli_id)
GROUP BY 1, 2
"""

REPORTS_SQL.update({
    "stale_instance_urls": STALE_INSTANCE_URLS,
    "change_feed_lateness": CHANGE_FEED_LATENESS,
})

RANGE_BOUNDS_TABLE = """
WITH parts AS (
  SELECT *, lag(upper_bound) OVER w AS lower_bound, CAST(row_number() OVER w AS INTEGER) AS ordinal
  FROM range_partitions
  WINDOW w AS (PARTITION BY region, schema_name, table_name ORDER BY upper_bound NULLS LAST, partition_name)),
ids AS (
  SELECT region, 'configuration' AS schema_name, 'cfac_accounts' AS table_name, cfac_id AS id FROM tenant_accounts
  UNION ALL SELECT region, 'configuration', 'cfas_account_settings', cfas_cfac_id FROM account_settings
  UNION ALL SELECT region, 'configuration', 'cfus_users', cfus_cfac_id FROM tenant_users
  UNION ALL SELECT region, 'quoting', 'uvli_line_items', uvli_cfac_id FROM quote_lines
  UNION ALL SELECT region, 'quoting', 'uvsq_shared_quotes', uvsq_guid FROM shared_quotes),
sized AS (SELECT region, schema_name, table_name, id, count(*) AS n FROM ids GROUP BY ALL),
placed AS (
  SELECT region, schema_name, table_name, id, n, min(ordinal) AS ordinal
  FROM sized JOIN parts USING (region, schema_name, table_name)
  WHERE upper_bound > id OR upper_bound IS NULL GROUP BY ALL)
SELECT region, schema_name, table_name, partition_name, lower_bound, upper_bound, ordinal,
       count(id) AS tenants, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM parts LEFT JOIN placed USING (region, schema_name, table_name, ordinal)
GROUP BY ALL
"""

REPORTS_SQL["range_bounds_table"] = RANGE_BOUNDS_TABLE

MOVE_GROUPS = f"""
WITH RECURSIVE people AS (
  SELECT DISTINCT region, cfus_cfac_id AS t, {EMAIL_KEY} AS k FROM tenant_users WHERE cfus_role IS DISTINCT FROM 'support'),
links AS (SELECT DISTINCT a.region, a.t, b.t AS other FROM people a JOIN people b ON a.region = b.region AND (a.k = b.k OR a.t = b.t)),
reached AS (
  SELECT region, t, other FROM links
  UNION
  SELECT r.region, r.t, l.other FROM reached r JOIN links l ON l.region = r.region AND l.t = r.other),
grouped AS (SELECT region, t AS tenant_id, min(other) AS group_id FROM reached GROUP BY ALL),
lines AS (SELECT region, uvli_cfac_id AS tenant_id, count(*) AS n FROM quote_lines GROUP BY ALL),
sizes AS (SELECT region, group_id, count(*) AS group_tenants, CAST(coalesce(sum(n), 0) AS BIGINT) AS group_lines
          FROM grouped LEFT JOIN lines USING (region, tenant_id) GROUP BY ALL)
SELECT region, tenant_id, group_id, group_tenants, group_lines FROM grouped JOIN sizes USING (region, group_id)
"""

REPORTS_SQL["move_groups"] = MOVE_GROUPS
