"""Sanitising a staging copy: mask credentials, mark emails, blank secrets.

Every operator takes a scope (a region, optionally tenants) and leaves rows
outside it untouched.  All of them are single projections, so a whole
sanitise pass over a table is one scan and one write.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetshift.functions.text import email_key

STAGE_SUFFIX = "_stage"


def in_scope(region: str | None, tenant_col: str | None = None,
             tenant_ids: Sequence[int] | None = None) -> Column:
    """Predicate for the rows a sanitising step may change."""
    cond = F.lit(True) if region is None else (F.col("region") == region)
    if tenant_col is not None and tenant_ids is not None:
        cond = cond & F.col(tenant_col).isin(*tenant_ids)
    return cond


def mask_constant(df: DataFrame, values: Mapping[str, str], scope: Column) -> DataFrame:
    """Overwrite columns with caller-supplied constants in scope, NULLs included."""
    return df.withColumns({c: F.when(scope, F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, v in values.items()})


def suffix_emails(df: DataFrame, col: str, scope: Column, suffix: str = STAGE_SUFFIX) -> DataFrame:
    """Append ``suffix`` to present emails that do not end with it yet; idempotent."""
    e = F.col(col)
    change = scope & e.isNotNull() & (e != "") & ~e.endswith(suffix)
    return df.withColumn(col, F.when(change, F.concat(e, F.lit(suffix))).otherwise(e))


def blank_secrets(df: DataFrame, key_col: str, value_col: str, keys: Sequence[str],
                  scope: Column) -> DataFrame:
    """Set the value of secret settings to the empty string (also when it was NULL)."""
    hit = scope & F.col(key_col).isin(*keys)
    return df.withColumn(value_col, F.when(hit, F.lit("")).otherwise(F.col(value_col)))


def set_constant(df: DataFrame, col: str, value: str, scope: Column) -> DataFrame:
    """Assign one constant in scope, for example to switch integrations off."""
    return df.withColumn(col, F.when(scope, F.lit(value)).otherwise(F.col(col)))


def truncate(df: DataFrame, scope: Column) -> DataFrame:
    """Remove every row in scope (an emptied table for that region)."""
    return df.where(~scope)


def cell_changes(df: DataFrame, dataset: str, key: str,
                 new_values: Mapping[str, Column]) -> DataFrame:
    """Rows (dataset, row_key, column_name, old_value, new_value) where a value changes.

    ``new_values`` gives each column's new value as an expression of the old
    row; NULL differs from every value.
    """
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c).cast("string").alias("old_value"),
                      expr.cast("string").alias("new_value"))
             for c, expr in new_values.items()]
    return (df.select(F.col(key).cast("string").alias("row_key"),
                      F.explode(F.array(*cells)).alias("_cell"))
            .select(F.lit(dataset).alias("dataset"), "row_key", "_cell.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def unsanitized_counts(checks: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Offending rows per check; every check is reported, passing ones with 0.

    ``checks`` maps a check name to (table, offending-row predicate).
    """
    parts = [df.where(pred).agg(F.count(F.lit(1)).alias("offending_rows"))
             .select(F.lit(name).alias("check_name"), "offending_rows")
             for name, (df, pred) in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("offending_rows") == 0)


def pseudonymise_emails(df: DataFrame, col: str, secret: bytes) -> DataFrame:
    """Replace every email by a pseudonym that is the same wherever its address occurs.

    White space around an address and its case don't matter.  NULL and blank values
    stay.  A pseudonym is a keyed hash (HMAC-SHA256, 160 bits), so nobody can work
    it out without the secret.  The secret travels inside the function that the
    tasks run, never as a value of the plan, which Spark writes to its logs.
    """
    @F.pandas_udf("string")
    def pseudonym(addresses: pd.Series) -> pd.Series:
        return addresses.map(lambda a: None if a is None else
                             hmac.new(secret, a.encode(), hashlib.sha256).hexdigest()[:40] + "@example.test")
    return df.withColumn(col, F.coalesce(pseudonym(email_key(col)), F.col(col)))
