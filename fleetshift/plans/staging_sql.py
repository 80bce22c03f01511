"""Reference SQL (DuckDB dialect) stating what the staging jobs return."""

from __future__ import annotations

MASK_CONSTANT = """
SELECT cfus_id, cfus_cfac_id, region,
  CASE WHEN region = 'STAGE' THEN 'masked@example.test' ELSE cfus_email END AS cfus_email,
  CASE WHEN region = 'STAGE' THEN 'MASKED' ELSE cfus_password END AS cfus_password,
  cfus_role, cfus_active, cfus_updated_at
FROM tenant_users
"""

SUFFIX_EMAILS = """
SELECT cfus_id, region,
  CASE WHEN region = 'STAGE' AND cfus_email IS NOT NULL AND cfus_email <> ''
            AND NOT suffix(cfus_email, '_stage') THEN cfus_email || '_stage'
       ELSE cfus_email END AS cfus_email
FROM tenant_users
"""

BLANK_SECRETS = """
SELECT region, cfss_key,
  CASE WHEN region = 'STAGE' AND cfss_key = 'webhook.auth.key' THEN '' ELSE cfss_value END AS cfss_value
FROM server_settings
"""

SANITIZE_STAGING_REGION = """
WITH cells AS (
  SELECT 'tenant_users' AS dataset, CAST(cfus_id AS VARCHAR) AS row_key, 'cfus_email' AS column_name,
         cfus_email AS old_value, 'masked@example.test' AS new_value FROM tenant_users WHERE region = 'STAGE'
  UNION ALL
  SELECT 'tenant_users', CAST(cfus_id AS VARCHAR), 'cfus_password', cfus_password, 'MASKED'
  FROM tenant_users WHERE region = 'STAGE'
  UNION ALL
  SELECT 'server_settings', cfss_key, 'cfss_value', cfss_value,
         CASE WHEN cfss_key = 'webhook.auth.key' THEN '' ELSE cfss_value END
  FROM server_settings WHERE region = 'STAGE'
  UNION ALL
  SELECT 'account_settings', CAST(cfas_cfac_id AS VARCHAR), 'cfas_integration_type',
         cfas_integration_type, 'NONE'
  FROM account_settings WHERE region = 'STAGE')
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
"""

UNSANITIZED_ROWS_CHECK = """
SELECT check_name, offending_rows, offending_rows = 0 AS passed FROM (
  SELECT 'live_email' AS check_name, count(*) FILTER (WHERE region = 'STAGE' AND cfus_email IS NOT NULL
         AND cfus_email <> 'masked@example.test') AS offending_rows FROM tenant_users
  UNION ALL
  SELECT 'live_password', count(*) FILTER (WHERE region = 'STAGE' AND cfus_password IS NOT NULL
         AND cfus_password <> 'MASKED') FROM tenant_users
  UNION ALL
  SELECT 'webhook_secret', count(*) FILTER (WHERE region = 'STAGE' AND cfss_key = 'webhook.auth.key'
         AND cfss_value IS NOT NULL AND cfss_value <> '') FROM server_settings
  UNION ALL
  SELECT 'live_integration', count(*) FILTER (WHERE region = 'STAGE' AND cfas_integration_type IS NOT NULL
         AND cfas_integration_type <> 'NONE') FROM account_settings)
"""

WEBHOOK_TABLES = """
SELECT dataset, region, count(id) AS rows_before,
       CASE WHEN region = 'STAGE' THEN count(id) ELSE 0 END AS rows_removed,
       CASE WHEN region = 'STAGE' THEN 0 ELSE count(id) END AS rows_after
FROM (SELECT dataset, region, id FROM service_rows WHERE dataset IN ('webhooks', 'webhook_events')
      UNION ALL VALUES ('webhooks', 'STAGE', NULL), ('webhook_events', 'STAGE', NULL))
GROUP BY dataset, region
"""

STAGING_SQL = {
    "mask_constant": MASK_CONSTANT,
    "suffix_emails": SUFFIX_EMAILS,
    "blank_secrets": BLANK_SECRETS,
    "sanitize_staging_region": SANITIZE_STAGING_REGION,
    "webhook_tables": WEBHOOK_TABLES,
    "unsanitized_rows_check": UNSANITIZED_ROWS_CHECK,
}
