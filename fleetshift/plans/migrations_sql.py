"""Reference SQL (DuckDB dialect) stating what the schema-change jobs return."""

from __future__ import annotations

_NAME = "`?([A-Za-z0-9_$]+)`?(?:\\.`?([A-Za-z0-9_$]+)`?)?"
_TARGETS = (
    "(?i)^(?:ALTER|CREATE|DROP)\\s+TABLE\\s+(?:IF\\s+(?:NOT\\s+)?EXISTS\\s+)?" + _NAME,
    "(?i)^CREATE\\s+INDEX\\s+\\S+\\s+ON\\s+" + _NAME,
    "(?i)^INSERT\\s+(?:IGNORE\\s+)?INTO\\s+" + _NAME,
    "(?i)^UPDATE\\s+" + _NAME,
)


def _target(group: int) -> str:
    return ("CASE " + " ".join(f"WHEN regexp_matches(statement, '{p}') THEN regexp_extract(statement, '{p}', {group})"
                               for p in _TARGETS) + " END")


SCRIPT_PIECES = """
  SELECT script_name, committed_at,
    list_filter(list_transform(
      regexp_extract_all(regexp_replace(replace(script_text, chr(13) || chr(10), chr(10)),
                                        '(?m)^[ \\t]*(--|#|/\\*).*$', '', 'g'),
                         '(?s)(?:[^;''"]|''(?:[^''\\\\]|\\\\.)*''|"(?:[^"\\\\]|\\\\.)*")+'),
      lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> '') AS pieces
  FROM migration_scripts
"""

STATEMENTS = f"""
SELECT script_name, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS statement
FROM ({SCRIPT_PIECES})
"""

INDEX_SQL_SCRIPTS = f"""
SELECT script_name, CAST(position AS INTEGER) AS position,
  CASE WHEN regexp_matches(statement, '(?i)^ALTER\\s+TABLE\\b') THEN 'ALTER'
       WHEN regexp_matches(statement, '(?i)^CREATE\\s+TABLE\\b') THEN 'CREATE_TABLE'
       WHEN regexp_matches(statement, '(?i)^CREATE\\s+INDEX\\b') THEN 'ADD_KEY'
       WHEN regexp_matches(statement, '(?i)^DROP\\s+TABLE\\b') THEN 'DROP_TABLE'
       WHEN regexp_matches(statement, '(?i)^INSERT\\b') THEN 'INSERT'
       WHEN regexp_matches(statement, '(?i)^UPDATE\\b') THEN 'UPDATE' ELSE 'OTHER' END AS kind,
  CASE WHEN {_target(2)} <> '' THEN {_target(1)} END AS schema_name,
  CASE WHEN {_target(2)} <> '' THEN {_target(2)} ELSE NULLIF({_target(1)}, '') END AS table_name,
  statement
FROM ({STATEMENTS})
"""

ADD_COLUMNS = """
SELECT uvli_id, uvli_cfac_id, region, uvli_quote_id, uvli_line, uvli_product_sku, uvli_qty, uvli_cents,
       uvli_mdpi_disable_rounding, false AS uvli_include_positive_price, uvli_description,
       CAST(NULL AS VARCHAR) AS uvli_note, uvli_updated_at
FROM quote_lines
"""

REWRITE_TABLE = """
SELECT uvli_id, uvli_cfac_id, region, uvli_quote_id, CAST(uvli_line AS BIGINT) AS uvli_line, uvli_product_sku,
       uvli_qty AS uvli_quantity, uvli_cents, uvli_mdpi_disable_rounding, false AS uvli_include_positive_price,
       uvli_updated_at
FROM quote_lines
"""

APPLY_CHANGES = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uvli_id ORDER BY change_seq DESC) AS rn
                          FROM (SELECT DISTINCT * FROM line_changes)) WHERE rn = 1)
SELECT coalesce(q.uvli_id, w.uvli_id) AS uvli_id,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_cfac_id ELSE q.uvli_cfac_id END AS uvli_cfac_id,
  CASE WHEN w.op IS NOT NULL THEN w.region ELSE q.region END AS region,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_quote_id ELSE q.uvli_quote_id END AS uvli_quote_id,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_line ELSE q.uvli_line END AS uvli_line,
  q.uvli_product_sku,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_qty ELSE q.uvli_qty END AS uvli_qty,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_cents ELSE q.uvli_cents END AS uvli_cents,
  q.uvli_mdpi_disable_rounding,
  CASE WHEN w.op IS NOT NULL THEN w.uvli_description ELSE q.uvli_description END AS uvli_description,
  CASE WHEN w.op IS NOT NULL THEN w.changed_at ELSE q.uvli_updated_at END AS uvli_updated_at
FROM quote_lines q FULL OUTER JOIN w ON q.uvli_id = w.uvli_id
WHERE w.op IS NULL OR w.op <> 'D'
"""

ONLINE_TABLE_REWRITE = f"""
SELECT uvli_id, uvli_cfac_id, region, uvli_quote_id, uvli_line, uvli_product_sku, uvli_qty, uvli_cents,
       uvli_mdpi_disable_rounding, false AS uvli_include_positive_price, uvli_description, uvli_updated_at
FROM ({APPLY_CHANGES})
"""

CLUSTER_TABLE = "SELECT * FROM quote_lines"

MIGRATIONS_SQL = {
}

LINE_VERSIONS = """
WITH steps AS (
  SELECT uvli_id, NULL AS seq, NULL AS changed, 'S' AS op, uvli_cfac_id, region, uvli_qty, uvli_cents, uvli_description FROM quote_lines
  UNION ALL
  SELECT DISTINCT ON (change_seq) uvli_id, change_seq, changed_at, op, uvli_cfac_id, region, uvli_qty, uvli_cents, uvli_description
  FROM line_changes),
ended AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(changed) OVER w AS valid_to,
         count(*) FILTER (WHERE op <> 'D') OVER (w ROWS UNBOUNDED PRECEDING) AS version
  FROM steps WINDOW w AS (PARTITION BY uvli_id ORDER BY seq NULLS FIRST))
SELECT uvli_id, version, seq AS from_seq, to_seq, changed AS valid_from, valid_to, uvli_cfac_id, region, uvli_qty, uvli_cents, uvli_description
FROM ended WHERE op <> 'D'
"""
