"""Tenant movement: find, extract, re-key and load one tenant's rows across regions.

A region is an independent copy of every schema; here each dataset holds the
rows of all regions with a ``region`` column, and tenant ids are local to a
region.  Operators are pure DataFrame functions; the jobs in
``fleetshift.plans`` compose them and write.

Names compare the way the database's collation does: case and trailing spaces
are ignored (``name_key``).  Small metadata sides (directory, accounts,
catalog, mappings) are broadcast only after their size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetshift.functions.components import connected_components
from fleetshift.functions.joins import sequence_number
from fleetshift.functions.scans import carry_last
from fleetshift.functions.text import email_key, name_key

TOMBSTONE_FACTOR = 1_000_000
SKIPPED_SCHEMAS = ("openapi",)

# Tenant column rule for copied tables, first match wins:
#   1. explicit per-table overrides;
#   2. tables whose tenant column is named <prefix>guid although it holds the
#      numeric tenant id;
#   3. every other table uses <prefix>cfac_id, <prefix> being the first five
#      characters of the table name.
KEY_OVERRIDES = {
    "dhht_html_template_backup": "dhht_cfht_cfac_id",
    "cfac_accounts": "cfac_id",
}
GUID_KEYED_TABLES = (
    "iams_in_app_messages", "ifdq_deleted_quotes", "pbch_playbook_changes",
    "pbms_multi_system_attributes", "qcns_quote_changes_notifications",
    "uvrn_release_notes", "uvsq_shared_quotes",
)


class TransferRefused(RuntimeError):
    """A check failed, so nothing was written."""


# ------------------------------------------------------------ catalog rules

def copied_tables(catalog: DataFrame) -> DataFrame:
    """Catalog rows a tenant copy includes: not skipped, not in an excluded schema."""
    return catalog.where(~F.col("skip_table") & ~F.col("schema_name").isin(*SKIPPED_SCHEMAS))


def tenant_key_columns(catalog: DataFrame, overrides: dict[str, str] | None = None,
                       guid_tables: Sequence[str] = GUID_KEYED_TABLES) -> DataFrame:
    """Name the tenant column of every table a tenant copy includes."""
    overrides = KEY_OVERRIDES if overrides is None else overrides
    t = F.col("table_name")
    prefix = F.substring(t, 1, 5)
    rule = None
    for table, column in overrides.items():
        rule = (F.when(t == table, F.lit(column)) if rule is None
                else rule.when(t == table, F.lit(column)))
    by_guid = t.isin(*guid_tables)
    guid_col = F.concat(prefix, F.lit("guid"))
    cfac_col = F.concat(prefix, F.lit("cfac_id"))
    if rule is None:
        rule = F.when(by_guid, guid_col).otherwise(cfac_col)
    else:
        rule = rule.when(by_guid, guid_col).otherwise(cfac_col)
    overridden = t.isin(*overrides.keys()) if overrides else F.lit(False)
    return copied_tables(catalog).select(
        "region", "schema_name", "table_name", rule.alias("tenant_column"),
        (~overridden & by_guid).alias("by_guid"))


# ------------------------------------------------------------ resolution

def accounts_with_ids(directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Directory rows whose id is an account of the same region."""
    ids = accounts.select("region", F.col("cfac_id").alias("partition_id")).distinct()
    return directory.join(ids, ["region", "partition_id"], "left_semi")


def resolve_tenants(requests: DataFrame, directory: DataFrame, accounts: DataFrame,
                    regions: Sequence[str]) -> DataFrame:
    """One account per region and requested name, or why no single account matches.

    ``requests`` has a ``requested_name`` column.  Status: EMPTY for an empty
    or blank name, NOT_FOUND, AMBIGUOUS with several candidates, else OK with
    the account's id, guid and stored name.
    """
    asked = (requests.select("requested_name").distinct()
             .withColumn("region", F.explode(F.array(*[F.lit(r) for r in regions])))
             .withColumn("_key", name_key("requested_name")))
    guid = accounts.groupBy("region", "cfac_id").agg(F.min("cfac_guid").alias("cfac_guid"))
    candidates = (accounts_with_ids(directory, accounts)
                  .select("region", F.col("partition_id").alias("cfac_id"), "account_name",
                          name_key("account_name").alias("_key"))
                  .join(guid, ["region", "cfac_id"], "left"))
    per = (asked.join(candidates, ["region", "_key"], "left")
           .groupBy("region", "requested_name")
           .agg(F.count("cfac_id").alias("_n"),
                F.min(F.struct("cfac_id", "cfac_guid", "account_name")).alias("_c")))
    blank = F.trim(F.col("requested_name")) == ""
    status = (F.when(blank, "EMPTY").when(F.col("_n") == 0, "NOT_FOUND")
              .when(F.col("_n") > 1, "AMBIGUOUS").otherwise("OK"))
    ok = F.col("status") == "OK"
    return (per.withColumn("status", status)
            .select("region", "requested_name", "status",
                    F.when(ok, F.col("_c.cfac_id")).alias("cfac_id"),
                    F.when(ok, F.col("_c.cfac_guid")).alias("cfac_guid"),
                    F.when(ok, F.col("_c.account_name")).alias("account_name")))


def resolve_one(directory: DataFrame, accounts: DataFrame, region: str, name: str) -> int | None:
    """The id of the single account named ``name`` in ``region``, else None."""
    if not name or not name.strip():
        return None
    rows = (accounts_with_ids(directory.where(F.col("region") == region), accounts)
            .where(name_key("account_name") == name_key(F.lit(name)))
            .select("partition_id").distinct().limit(2).collect())
    return rows[0][0] if len(rows) == 1 else None


# ------------------------------------------------------------ row movement

def extract_tenant(df: DataFrame, tenant_col: str, region: str, ids: Sequence[int]) -> DataFrame:
    """Rows of the given tenants of one region, every column unchanged.

    A short literal id list becomes a pushed-down Parquet filter.
    """
    return df.where((F.col("region") == region) & F.col(tenant_col).isin(*ids))


def extract_tenants(df: DataFrame, tenant_col: str, tenants: DataFrame) -> DataFrame:
    """Rows of many tenants, given as (region, tenant_id) rows: a semi join."""
    keys = tenants.select("region", F.col("tenant_id").alias(tenant_col)).distinct()
    return df.join(keys, ["region", tenant_col], "left_semi")


def remap_tenant_id(df: DataFrame, mapping: DataFrame, tenant_col: str) -> DataFrame:
    """Replace source ids by destination ids in the declared tenant column only.

    ``mapping`` has (region, old_id, new_id).  The map is applied once; it is
    never chained, so a swap 1->2, 2->1 swaps.
    """
    m = (mapping.groupBy("region", "old_id").agg(F.min("new_id").alias("_new"))
         .withColumnRenamed("old_id", "_old"))
    cols = df.columns
    joined = df.join(m,
                     (df["region"] == m["region"]) & (df[tenant_col] == m["_old"]), "left")
    return joined.select(*[
        F.coalesce(F.col("_new"), df[c]).cast(df.schema[c].dataType).alias(c) if c == tenant_col
        else df[c] for c in cols])


def rekey(df: DataFrame, tenant_col: str, new_id: int, region: str | None = None) -> DataFrame:
    """Set the tenant column (and optionally the region) of extracted rows."""
    out = df.withColumn(tenant_col, F.lit(new_id).cast(df.schema[tenant_col].dataType))
    return out.withColumn("region", F.lit(region)) if region is not None else out


def latest_per_key(incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (exact copies collapse).

    A hash aggregate with ``max_by`` combines map-side, so a key repeated many
    times never gathers all its rows in one place.
    """
    cols = incoming.columns
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    ranked = incoming.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_row"))
    return ranked.select(*[F.col(c if c in keys else "_row." + c).alias(c) for c in cols])


def replace_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None = None) -> DataFrame:
    """REPLACE upsert: an incoming row wholly replaces the stored row with its key.

    Among incoming rows of one key the last in ``order`` wins (any copy when
    no order is given).  Stored rows without an incoming key stay.  Columns the
    incoming rows lack are NULL, not kept from the old row.
    """
    keys = list(keys)
    inc = incoming
    for c in target.columns:
        if c not in inc.columns:
            inc = inc.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    inc = inc.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns]
                     + [c for c in (order or []) if c not in target.columns])
    winners = latest_per_key(inc, keys, order or keys).select(*target.columns)
    kept = target.join(winners.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(winners)


def update_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                assignments: Sequence[str]) -> DataFrame:
    """Keyed UPDATE: matched rows take the update's value of each assigned column.

    A matched-flag drives the assignment, so NULL can be assigned; updates with
    no matching row create nothing.  Other columns stay as they are.
    """
    keys = list(keys)
    u = (latest_per_key(updates.select(*keys, *assignments), keys, keys)
         .select(*keys, *[F.col(c).alias("_set_" + c) for c in assignments])
         .withColumn("_matched", F.lit(True)))
    joined = target.join(u, keys, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(*[
        F.when(matched, F.col("_set_" + c)).otherwise(F.col(c))
        .cast(target.schema[c].dataType).alias(c) if c in assignments else F.col(c)
        for c in target.columns])


def tombstone_tenants(settings: DataFrame, ids: DataFrame, id_col: str = "cfas_cfac_id",
                      factor: int = TOMBSTONE_FACTOR) -> DataFrame:
    """Disable tenants by multiplying their settings id, in 64 bits; nothing is deleted.

    ``ids`` has (region, tenant_id).  Rows of other tenants are unchanged.
    """
    marked = ids.select("region", F.col("tenant_id").alias(id_col)).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = settings.join(marked, ["region", id_col], "left")
    new_id = F.when(F.col("_hit"), F.col(id_col).cast("bigint") * F.lit(factor)) \
        .otherwise(F.col(id_col).cast("bigint"))
    return joined.select(*[new_id.alias(c) if c == id_col else F.col(c) for c in settings.columns])


def tombstone_id(tenant_id: Column, factor: int = TOMBSTONE_FACTOR) -> Column:
    """The settings id of a disabled tenant; null if it doesn't fit in 64 bits."""
    return F.try_multiply(tenant_id.cast("bigint"), F.lit(factor).cast("bigint"))


def tombstone_collisions(settings: DataFrame, ids: DataFrame, id_col: str = "cfas_cfac_id",
                         factor: int = TOMBSTONE_FACTOR) -> DataFrame:
    """Tenants that can't be disabled, with the new id as ``id_col``.

    It equals an id already stored in the same region, or is null because it
    doesn't fit in 64 bits.
    """
    hit = (settings.join(ids.select("region", F.col("tenant_id").alias(id_col)).distinct(),
                         ["region", id_col], "left_semi")
           .select("region", F.col(id_col).alias("tenant_id"), tombstone_id(F.col(id_col), factor).alias(id_col)))
    stored = settings.select("region", id_col).distinct().withColumn("_stored", F.lit(True))
    return (hit.join(stored, ["region", id_col], "left").where(F.col("_stored") | F.col(id_col).isNull())
            .select("region", "tenant_id", id_col))


# ------------------------------------------------------------ planning checks

def allocate_tenant_ids(requests: DataFrame, directory: DataFrame, accounts: DataFrame,
                        destination: str) -> DataFrame:
    """Each moving tenant's id in the destination region.

    ``requests`` has (account_name, source_id).  A name already in the
    destination directory reuses its smallest id.  Otherwise the tenant gets
    ``M + rank``, where M is the largest id in use in the destination and
    ranks follow the normalised name, then the source id.
    """
    dest_dir = directory.where(F.col("region") == destination)
    reuse = dest_dir.groupBy(name_key("account_name").alias("_key")).agg(
        F.min("partition_id").alias("_reuse"))
    highest = highest_id(directory, accounts, destination)
    r = (requests.withColumn("_key", name_key("account_name"))
         .join(reuse, "_key", "left"))
    fresh = sequence_number(r.where(F.col("_reuse").isNull()), ["_key", "source_id"], "_rank")
    new_ids = fresh.select("source_id", (F.lit(highest) + F.col("_rank")).alias("_new"))
    return (r.join(new_ids, "source_id", "left")
            .select("account_name", "source_id",
                    F.coalesce("_reuse", "_new").cast("bigint").alias("dest_id"),
                    F.col("_reuse").isNotNull().alias("reused")))


def claim_moves(requests: DataFrame, directory: DataFrame, accounts: DataFrame, source: str,
                destination: str) -> DataFrame:
    """Status and new id of many moves, as if made one after the other by name and id.

    ``requests`` has (account_name, source_id).  NO_ACCOUNT: the id is no account of
    the source.  NAME_TAKEN: the destination has the name, or an earlier move takes
    it.  All others are MOVED and get the ids above the highest in use.
    """
    known = accounts.where(F.col("region") == source).select(F.col("cfac_id").alias("source_id")).distinct()
    taken = (directory.where(F.col("region") == destination).select(name_key("account_name").alias("_key")).distinct()
             .withColumn("_taken", F.lit(True)))
    asked = requests.select("account_name", "source_id").withColumn("_key", name_key("account_name"))
    movable = asked.join(known, "source_id", "left_semi")
    movers = (movable.join(taken, "_key", "left_anti").groupBy("_key")
              .agg(F.min(F.struct("source_id", "account_name")).alias("_first")).select("_key", "_first.*"))
    highest = highest_id(directory, accounts, destination)
    numbered = sequence_number(movers, ["_key"], "_rank").select(
        "account_name", "source_id", (F.col("_rank") + highest).cast("bigint").alias("new_id"))
    status = (F.when(F.col("new_id").isNotNull(), "MOVED").when(F.col("_known"), "NAME_TAKEN").otherwise("NO_ACCOUNT"))
    return (asked.join(numbered, ["account_name", "source_id"], "left")
            .join(known.withColumn("_known", F.lit(True)), "source_id", "left")
            .select("account_name", "source_id", status.alias("status"), "new_id"))


def named_once(listed: DataFrame, out: str) -> DataFrame:
    """Tenants of one region's directory whose name occurs once: ``_key``, ``account_name`` and the id as ``out``."""
    return (listed.groupBy(name_key("account_name").alias("_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("account_name").alias("account_name"),
                 F.min("partition_id").alias(out)).where("_n = 1").drop("_n"))


def copied_tenants(directory: DataFrame, accounts: DataFrame, source: str, destination: str) -> DataFrame:
    """``account_name``, ``source_id`` and ``stage_id`` of tenants named once in both regions, with accounts."""
    def once(region: str, out: str) -> DataFrame:
        named = named_once(directory.where(F.col("region") == region), out)
        held = accounts.where(F.col("region") == region).select(F.col("cfac_id").alias(out)).distinct()
        return named.join(held, out, "left_semi")
    return (once(source, "source_id").join(once(destination, "stage_id").drop("account_name"), "_key")
            .select("account_name", "source_id", "stage_id"))


def returnable_tenants(directory: DataFrame, accounts: DataFrame, settings: DataFrame, home: str, away: str) -> DataFrame:
    """``account_name``, ``home_id`` and ``away_id`` of tenants that moved away and can come back to their old id.

    Their name and ids occur once in each directory, both ids have accounts, and
    they are enabled in ``away`` and disabled in ``home``.
    """
    def once(region: str, out: str) -> DataFrame:
        listed = directory.where(F.col("region") == region)
        single = listed.groupBy(F.col("partition_id").alias(out)).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select(out)
        return named_once(listed, out).join(single, out, "left_semi").join(
            accounts.where(F.col("region") == region).select(F.col("cfac_id").alias(out)), out, "left_semi")

    def ids(df: DataFrame, column: str, region: str, out: str) -> DataFrame:
        return df.where(F.col("region") == region).select(F.col(column).alias(out))

    both = once(home, "home_id").join(once(away, "away_id").drop("account_name"), "_key")
    marked = both.withColumn("_marked", tombstone_id(F.col("home_id")))
    return (marked.join(ids(settings, "cfas_cfac_id", away, "away_id"), "away_id", "left_semi")
            .join(ids(settings, "cfas_cfac_id", home, "home_id"), "home_id", "left_anti")
            .join(ids(settings, "cfas_cfac_id", home, "_marked"), "_marked", "left_semi")
            .join(ids(accounts, "cfac_id", home, "_marked"), "_marked", "left_anti")
            .select("account_name", "home_id", "away_id"))


def moved_away(directory: DataFrame, accounts: DataFrame, settings: DataFrame, regions: Sequence[str]) -> DataFrame:
    """``region``, ``account_name`` and ``cfac_id`` of tenants disabled there whose name lives in another region.

    A tenant is disabled if its settings carry its multiplied id, which is no
    account's, and not its own.
    """
    listed = directory.where(F.col("region").isin(*regions)).select(
        "region", "account_name", F.col("partition_id").alias("cfac_id"), name_key("account_name").alias("_key"))
    live = (accounts_with_ids(directory, accounts).where(F.col("region").isin(*regions))
            .select(F.col("region").alias("_other"), name_key("account_name").alias("_key")).distinct())
    marked = tombstone_id(F.col("cfac_id"))
    ids = settings.select("region", F.col("cfas_cfac_id").alias("_id")).distinct()
    used = accounts.select("region", F.col("cfac_id").alias("_id")).distinct()
    disabled = (listed.withColumn("_id", marked).join(ids, ["region", "_id"], "left_semi")
                .join(used, ["region", "_id"], "left_anti").drop("_id")
                .join(ids.withColumnRenamed("_id", "cfac_id"), ["region", "cfac_id"], "left_anti"))
    return (disabled.join(live, "_key").where(F.col("region") != F.col("_other"))
            .select("region", "account_name", "cfac_id").distinct())


def highest_id(directory: DataFrame, accounts: DataFrame, region: str) -> int:
    """Largest tenant id in use in a region's directory and accounts (0 when none)."""
    used = (directory.where(F.col("region") == region).select(F.col("partition_id").alias("_id"))
            .unionByName(accounts.where(F.col("region") == region)
                         .select(F.col("cfac_id").alias("_id")))
            .agg(F.max("_id")).first()[0])
    return int(used or 0)


def catalog_sets(catalog: DataFrame) -> DataFrame:
    """Per region: the sorted names of tables a copy compares, and their count."""
    regions = catalog.select("region").distinct()
    names = (catalog.where(~F.col("skip_table"))
             .groupBy("region")
             .agg(F.array_sort(F.collect_set(F.concat_ws(".", "schema_name", "table_name")))
                  .alias("names")))
    return (regions.join(names, "region", "left")
            .withColumn("names", F.coalesce("names", F.array().cast("array<string>"))))


def diff_catalogs(catalog: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Compare the copied-table catalogs of region pairs (every ordered pair by default).

    Catalogs are metadata-sized: the per-region name sets are one row per
    region, and pairs of regions are enumerated from that list.
    """
    sets = catalog_sets(catalog)
    if pairs is None:
        pairs = (sets.agg(F.collect_list("region").alias("_r"))
                 .select(F.explode("_r").alias("source_region"), "_r")
                 .select("source_region", F.explode("_r").alias("destination_region"))
                 .where(F.col("source_region") != F.col("destination_region")))
    src = sets.select(F.col("region").alias("source_region"), F.col("names").alias("_s"))
    dst = sets.select(F.col("region").alias("destination_region"), F.col("names").alias("_d"))
    joined = pairs.join(F.broadcast(src), "source_region").join(F.broadcast(dst), "destination_region")
    return joined.select(
        "source_region", "destination_region",
        F.size("_s").cast("bigint").alias("source_count"),
        F.size("_d").cast("bigint").alias("destination_count"),
        F.array_sort(F.array_except("_s", "_d")).alias("source_only"),
        F.array_sort(F.array_except("_d", "_s")).alias("destination_only"),
    ).withColumn("blocks", F.size("source_only") > 0)


def preflight_transfers(requests: DataFrame, directory: DataFrame, accounts: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """A verdict for every requested transfer: ACCEPT or the first reason to refuse.

    ``requests`` has (account_name, source_region, destination_region, rewrite).
    """
    known = catalog.select(F.col("region").alias("destination_region")).distinct() \
        .withColumn("_known", F.lit(True))
    on_source = (accounts_with_ids(directory, accounts)
                 .select(F.col("region").alias("source_region"),
                         name_key("account_name").alias("_key")).distinct()
                 .withColumn("_on_source", F.lit(True)))
    on_dest = (directory.select(F.col("region").alias("destination_region"),
                                name_key("account_name").alias("_key")).distinct()
               .withColumn("_on_dest", F.lit(True)))
    blocks = diff_catalogs(catalog).select("source_region", "destination_region", "blocks")
    r = (requests.withColumn("_key", name_key("account_name"))
         .join(known, "destination_region", "left")
         .join(on_source, ["source_region", "_key"], "left")
         .join(on_dest, ["destination_region", "_key"], "left")
         .join(F.broadcast(blocks), ["source_region", "destination_region"], "left"))
    rewrite = F.col("rewrite")
    verdict = (F.when(F.col("source_region") == F.col("destination_region"), "SAME_REGION")
               .when(F.col("_known").isNull(), "UNKNOWN_REGION")
               .when(F.col("_on_source").isNull(), "NOT_ON_SOURCE")
               .when(F.col("_on_dest").isNotNull() & ~rewrite, "EXISTS_ON_DESTINATION")
               .when(F.col("_on_dest").isNull() & rewrite, "ABSENT_ON_DESTINATION")
               .when(F.coalesce("blocks", F.lit(False)), "CATALOG_MISMATCH")
               .otherwise("ACCEPT"))
    return r.select("account_name", "source_region", "destination_region", "rewrite",
                    verdict.alias("verdict"))


def audit_messages(transfers: DataFrame, now, logger: str = "ACCOUNT TRANSFER") -> DataFrame:
    """Audit rows of completed transfers, one per region on both sides.

    ``transfers`` has (account_name, source_region, destination_region,
    old_cfac_id, new_cfac_id); both sides get the same message.
    """
    msg = F.format_string("Account %s, old_cfac_id=%d transferred from %s to %s as new_cfac_id=%d",
                          "account_name", "old_cfac_id", "source_region",
                          "destination_region", "new_cfac_id")
    return (transfers.withColumn("log_msg", msg)
            .withColumn("region", F.explode(F.array("source_region", "destination_region")))
            .select("region", "old_cfac_id", "new_cfac_id", F.lit(logger).alias("logger"),
                    F.lit(now).cast("timestamp").alias("msg_date"), "log_msg"))


# ------------------------------------------------------------ range partitions

def range_labels(ids: DataFrame, bounds: DataFrame, default: str = "pmax") -> DataFrame:
    """Label each (region, id) with the partition whose exclusive bound is the smallest above it.

    ``bounds`` has (region, partition_name, upper_bound); a NULL bound is the
    catch-all.  Ids and bounds are interleaved on one axis and each id takes
    the first bound after it, a later-scan per region that is split into
    blocks of ids, so neither side is ever paired with the other.
    """
    finite = bounds.where(F.col("upper_bound").isNotNull())
    axis = (ids.select("region", F.col("id").alias("_v"), F.lit(1).alias("_side"),
                       F.lit(None).cast("string").alias("_name"))
            .unionByName(finite.select("region", F.col("upper_bound").alias("_v"),
                                       F.lit(0).alias("_side"), F.col("partition_name").alias("_name"))))
    # A bound equal to an id is not above it, so on ties bounds sort first and
    # the scan towards larger values starts after them.
    scanned = carry_last(axis, ["region"], ["_v", "_side", "_name"], F.col("_name"), "_label",
                         F.floor(F.col("_v") / F.lit(1 << 20)), inclusive=False, descending=True)
    catch_all = (bounds.where(F.col("upper_bound").isNull())
                 .groupBy("region").agg(F.min("partition_name").alias("_all")))
    return (scanned.where(F.col("_side") == 1)
            .join(F.broadcast(catch_all), "region", "left")
            .select("region", F.col("_v").alias("id"),
                    F.coalesce("_label", "_all", F.lit(default)).alias("partition_name")))


def assign_range_partitions(df: DataFrame, id_col: str, bounds: DataFrame) -> DataFrame:
    """Label each row with the range partition holding its tenant id.

    Distinct tenant ids are labelled first (few), then joined back by id.
    """
    ids = df.select("region", F.col(id_col).alias("id")).distinct()
    labels = range_labels(ids, bounds).withColumnRenamed("id", id_col)
    return df.join(labels, ["region", id_col], "left")


def partition_ranges(bounds: DataFrame) -> DataFrame:
    """Bounds with the lower end of each range (the next lower bound, NULL for the first)."""
    w = Window.partitionBy("region").orderBy(F.col("upper_bound").asc_nulls_last())
    return bounds.withColumn("lower_bound", F.lag("upper_bound").over(w))


def split_range_partitions(bounds: DataFrame, new_ids: DataFrame, prefix: str = "p_") -> DataFrame:
    """Give every new tenant its own partition by splitting the one covering it at id + 1.

    A bound that already exists is left alone, so a rerun changes nothing.
    Returns (region, partition_name, upper_bound, ordinal) with the catch-all last.
    """
    cand = (new_ids.select("region", (F.col("tenant_id") + 1).alias("upper_bound"),
                           F.concat(F.lit(prefix), F.col("tenant_id").cast("string"))
                           .alias("partition_name"))
            .join(bounds.where(F.col("upper_bound").isNotNull()).select("region", "upper_bound"),
                  ["region", "upper_bound"], "left_anti")
            .groupBy("region", "upper_bound").agg(F.min("partition_name").alias("partition_name")))
    merged = bounds.select("region", "partition_name", "upper_bound").unionByName(cand)
    w = Window.partitionBy("region").orderBy(F.col("upper_bound").asc_nulls_last(),
                                             "partition_name")
    return merged.withColumn("ordinal", F.row_number().over(w))


def relabelled_rows(df: DataFrame, id_col: str, old_bounds: DataFrame, new_bounds: DataFrame) -> DataFrame:
    """Rows whose range partition changes when ``old_bounds`` become ``new_bounds``.

    Adds ``old_partition`` and ``partition_name``; only rows of split
    partitions come back, so only those are rewritten.
    """
    ids = df.select("region", F.col(id_col).alias("id")).distinct()
    old = range_labels(ids, old_bounds).withColumnRenamed("partition_name", "old_partition")
    new = range_labels(ids, new_bounds)
    moved = old.join(new, ["region", "id"]).where(F.col("old_partition") != F.col("partition_name"))
    return df.join(moved.withColumnRenamed("id", id_col), ["region", id_col])


def drop_range_partition(df: DataFrame, id_col: str, bounds: DataFrame, region: str,
                         partition: str) -> DataFrame:
    """Remove every row of ``region`` whose id falls in ``partition``'s range."""
    ranges = partition_ranges(bounds.where(F.col("region") == region)) \
        .where(F.col("partition_name") == partition).collect()
    if not ranges:
        return df
    lo, hi = ranges[0]["lower_bound"], ranges[0]["upper_bound"]
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col(id_col) >= lo)
    if hi is not None:
        inside = inside & (F.col(id_col) < hi)
    return df.where(~((F.col("region") == region) & inside))


def name_pairs(directory: DataFrame, left_region: str, right_regions: Sequence[str]) -> DataFrame:
    """Directory rows of two regions whose names match ignoring case and trailing spaces."""
    left = directory.where(F.col("region") == left_region).select(
        F.col("account_name").alias("left_name"), F.col("partition_id").alias("left_id"),
        name_key("account_name").alias("name_key"))
    right = directory.where(F.col("region").isin(*right_regions)).select(
        F.col("region").alias("right_region"), F.col("account_name").alias("right_name"),
        F.col("partition_id").alias("right_id"), name_key("account_name").alias("name_key"))
    return left.join(right, "name_key")


# ------------------------------------------------------------ provisioning

IMPORT_DEFAULTS = ("INSERT_NEVER", "INSERT_SOLID", 0)


def provision_imports(requests: DataFrame, directory: DataFrame, region: str,
                      defaults=IMPORT_DEFAULTS) -> DataFrame:
    """Decide SFTP import provisioning per request (account_name, import_dir).

    A request is provisioned when its name matches exactly one directory row
    of the region (case and trailing spaces ignored), the folder is not empty
    and the id is above 0; rejected requests get NULL settings.
    """
    d = (directory.where(F.col("region") == region)
         .groupBy(name_key("account_name").alias("_key"))
         .agg(F.count(F.lit(1)).alias("_n"), F.min("partition_id").alias("_id")))
    r = requests.withColumn("_key", name_key("account_name")).join(d, "_key", "left")
    ok = ((F.col("_n") == 1) & F.col("import_dir").isNotNull() & (F.col("import_dir") != "")
          & (F.col("_id") > 0))
    ok = F.coalesce(ok, F.lit(False))
    product, pricing, in_process = defaults
    return r.select(
        "account_name", F.col("_id").cast("bigint").alias("cfac_id"), "import_dir",
        F.when(ok, F.lit(product)).alias("default_product_assignment"),
        F.when(ok, F.lit(pricing)).alias("default_pricing_rule"),
        F.when(ok, F.lit(in_process)).cast("int").alias("in_process"),
        ok.alias("provisioned"))


def sync_support_users(users: DataFrame, add: DataFrame, deactivate: DataFrame,
                       key: str = "cfus_id") -> DataFrame:
    """Apply users to add and users to deactivate; deactivation wins over adding.

    ``add`` has rows in the users' shape; ``deactivate`` has the key column.
    Added users replace stored rows with their key; deactivated users keep
    their row with the active flag off.
    """
    upserted = replace_rows(users, add.select(*users.columns), [key])
    off = deactivate.select(key).distinct().withColumn("_off", F.lit(True))
    joined = upserted.join(off, key, "left")
    return joined.select(*[
        F.when(F.col("_off"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "cfus_active"
        else F.col(c) for c in users.columns])


def partition_sharing(tenant_ids: DataFrame, bounds: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Range partitions holding two or more tenants, with their line-item rows.

    ``tenant_ids`` has (region, id); ``line_rows`` has (region, id, rows).
    """
    labels = range_labels(tenant_ids.distinct(), bounds)
    with_rows = labels.join(line_rows, ["region", "id"], "left")
    return (with_rows.groupBy("region", "partition_name")
            .agg(F.array_sort(F.collect_set("id")).alias("tenant_ids"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("line_rows"))
            .where(F.size("tenant_ids") >= 2))


def held_tenants(partitions: DataFrame, tenant_rows: DataFrame) -> DataFrame:
    """The range partition of each table's tenants: ``tenant_rows`` with ``partition_name``, null for none.

    ``partitions`` has region, schema_name, table_name, partition_name and an
    exclusive ``upper_bound`` (NULL: none); ``tenant_rows`` has region,
    schema_name, table_name, tenant_id and rows, one row per tenant.  Tenants
    and bounds share one axis, and each tenant takes the first bound after it;
    those above all bounds, and rows without a tenant, take the first partition
    that has none.
    """
    table = ["region", "schema_name", "table_name"]
    bounds = partitions.where(F.col("upper_bound").isNotNull()).select(
        *table, F.col("upper_bound").alias("_v"), F.lit(0).alias("_side"), F.col("partition_name").alias("_name"))
    known = tenant_rows.where(F.col("tenant_id").isNotNull()).select(
        *table, F.col("tenant_id").alias("_v"), F.lit(1).alias("_side"), "rows")
    scanned = carry_last(bounds.unionByName(known, allowMissingColumns=True), table, ["_v", "_side", "_name"],
                         F.col("_name"), "_label", F.floor(F.col("_v") / F.lit(1 << 20)), inclusive=False,
                         descending=True)
    labelled = (scanned.where(F.col("_side") == 1).select(*table, "_label", F.col("_v").alias("tenant_id"), "rows")
                .unionByName(tenant_rows.where(F.col("tenant_id").isNull())
                             .select(*table, F.lit(None).cast("string").alias("_label"), "tenant_id", "rows")))
    unbounded = (partitions.where(F.col("upper_bound").isNull())
                 .groupBy(*table).agg(F.min("partition_name").alias("_rest")))
    return (labelled.join(unbounded, table, "left")
            .select(*table, "tenant_id", "rows", F.coalesce("_label", "_rest").alias("partition_name")))


def range_layout(partitions: DataFrame, tenant_rows: DataFrame) -> DataFrame:
    """Each range partition's place in its table, with the tenants and rows it holds.

    The inputs are those of ``held_tenants``.  Rows that no partition covers
    aren't counted.
    """
    table = ["region", "schema_name", "table_name"]
    held = held_tenants(partitions, tenant_rows).groupBy(*table, "partition_name").agg(
        F.count("tenant_id").alias("tenants"), F.sum("rows").alias("rows"))
    place = Window.partitionBy(*table).orderBy(F.col("upper_bound").asc_nulls_last(), "partition_name")
    return (partitions.withColumn("lower_bound", F.lag("upper_bound").over(place))
            .withColumn("ordinal", F.row_number().over(place))
            .join(held, [*table, "partition_name"], "left")
            .select(*table, "partition_name", "lower_bound", "upper_bound", "ordinal",
                    F.coalesce("tenants", F.lit(0)).cast("bigint").alias("tenants"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def isolated_partitions(partitions: DataFrame, directory: DataFrame, accounts: DataFrame,
                        tables: Sequence[tuple[str, str]]) -> DataFrame:
    """``partitions`` with one more, marked ``added``, for each tenant and table that lacks a bound at id + 1.

    ``tables`` lists (schema_name, table_name).  Of several names of one id the smallest counts.
    """
    table = ["region", "schema_name", "table_name"]
    named = (accounts_with_ids(directory, accounts).groupBy("region", "partition_id")
             .agg(F.min("account_name").alias("account_name")))
    names = F.array(*(F.struct(F.lit(s).alias("schema_name"), F.lit(t).alias("table_name")) for s, t in tables))
    wanted = named.select("region", F.inline(names), F.concat_ws("_", "account_name", "partition_id").alias("partition_name"),
                          (F.col("partition_id") + 1).alias("upper_bound"))
    new = wanted.join(partitions.select(*table, "upper_bound"), [*table, "upper_bound"], "left_anti")
    columns = [*table, "partition_name", "upper_bound"]
    return (partitions.select(*columns).withColumn("added", F.lit(False))
            .unionByName(new.select(*columns).withColumn("added", F.lit(True))))


def provision_import_settings(settings: DataFrame, decided: DataFrame, region: str) -> DataFrame:
    """All import settings after provisioning, each with its earlier folder and what happened.

    ``decided`` is the result of ``provision_imports``.  A provisioned tenant's
    row in ``region`` is replaced whole, or added; all other rows stay as they are.
    """
    values = {"cfim_import_dir": "import_dir", "cfim_default_product_assignment": "default_product_assignment",
              "cfim_default_pricing_rule": "default_pricing_rule", "cfim_in_process": "in_process"}
    new = (decided.where("provisioned").groupBy(F.lit(region).alias("region"), F.col("cfac_id").alias("cfim_cfac_id"))
           .agg(F.max(F.struct(*values.values())).alias("_new")))
    old = settings.select("region", "cfim_cfac_id", *values, F.lit(True).alias("_stored"))
    replaced = F.col("_new").isNotNull()
    return old.join(new, ["region", "cfim_cfac_id"], "full_outer").select(
        "region", "cfim_cfac_id",
        *[F.when(replaced, F.col(f"_new.{b}")).otherwise(F.col(a)).alias(a) for a, b in values.items()],
        F.col("cfim_import_dir").alias("previous_import_dir"),
        F.when(~replaced, "KEPT").when(F.col("_stored"), "REPLACED").otherwise("ADDED").alias("change"))


def requested_support_users(requests: DataFrame) -> DataFrame:
    """Per region and email of all requests: the last wish, and whether any was to activate.

    Requests count by time, then id.  An email in both lists of one request is
    deactivated.  Null lists and null or blank emails are ignored.
    """
    order = ["requested_at", "request_id"]
    named = reduce(DataFrame.unionByName, [
        requests.select("region", *order, F.explode(emails).alias("email"), F.lit(wish).alias("wish"))
        for emails, wish in (("new_users", True), ("inactivate_users", False))])
    return (named.withColumn("email", F.lower(F.trim("email"))).where("email <> ''")
            .groupBy("region", "email", *order).agg(F.bool_and("wish").alias("wish"))
            .groupBy("region", "email").agg(F.max_by("wish", F.struct(*order)).alias("wish"),
                                            F.bool_or("wish").alias("wanted")))


def support_user_states(users: DataFrame, requested: DataFrame) -> DataFrame:
    """What applying ``requested_support_users`` does to each named support user."""
    stored = (users.where(F.col("cfus_role") == "support")
              .withColumn("email", F.lower(F.trim("cfus_email"))).join(requested, ["region", "email"])
              .groupBy("region", "email")
              .agg(F.count("*").alias("stored_users"),
                   F.count_if(~F.col("cfus_active").eqNullSafe(F.col("wish"))).alias("changed_users")))
    zero = F.lit(0).cast("bigint")
    created = F.col("stored_users").isNull() & F.col("wanted")
    return requested.join(stored, ["region", "email"], "left").select(
        "region", "email", F.coalesce("stored_users", zero).alias("stored_users"), created.alias("created"),
        F.when(F.col("stored_users").isNotNull() | created, F.col("wish")).alias("active"),
        F.coalesce("changed_users", zero).alias("changed_users"))


def move_groups(users: DataFrame, folder: str) -> DataFrame:
    """``region``, ``tenant_id`` and ``group_id`` of tenants that must move together to keep logins whole.

    Tenants of a region belong together if users of theirs share an email address,
    directly or through other tenants; support users don't count.  ``group_id`` is
    the group's smallest tenant.  Each address links its tenants to the smallest of
    them only, so one that many tenants share makes no pairs.  The search for
    groups is written below ``folder``.
    """
    people = users.where(~F.col("cfus_role").eqNullSafe("support")).select(
        F.struct("region", F.col("cfus_cfac_id").alias("tenant_id")).alias("u"), email_key("cfus_email").alias("email"))
    addresses = people.where("email IS NOT NULL").distinct()
    smallest = addresses.groupBy(F.col("u.region").alias("region"), "email").agg(F.min("u").alias("v"))
    links = addresses.withColumn("region", F.col("u.region")).join(smallest, ["region", "email"]).select("u", "v")
    groups = connected_components(links, folder)
    return (people.select(F.col("u").alias("node")).distinct().join(groups, "node", "left")
            .select("node.region", "node.tenant_id", F.coalesce("component", "node")["tenant_id"].alias("group_id")))
