"""Tenant moves one after the other, masking during a move, and bundles that were stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.plans import tenancy
from fleetshift.plans.staging import MASKED_EMAIL, MASKED_PASSWORD
from fleetshift.sources import bundle, fs
from fleetshift.sources.store import VersionedStore
from fleetshift.sources.tables import Tables


@pytest.fixture(scope="module")
def moves(spark, sf01):
    """Two US tenants that can move to STAGE, moved one after the other, and the folder."""
    work = session.work_path(spark, "two_moves")
    names = [r[0] for r in Tables(spark, sf01)["tenant_directory"].where("region = 'US'").orderBy("partition_id")
             .select("account_name").distinct().collect()]
    moved = {}
    for name in names:
        rows = tenancy.transfer_tenant(spark, sf01, name, "US", "STAGE", sanitize=True, work=work).collect()
        if rows:
            moved[name] = rows[0]["new_cfac_id"]
        if len(moved) == 2:
            return moved, work
    raise AssertionError("fewer than two tenants can move")


def test_two_moves_get_two_ids_and_names(spark, sf01, moves):
    ids, work = moves
    assert len(set(ids.values())) == 2
    store = VersionedStore(spark, sf01, f"{work}/store")
    listed = store["tenant_directory"].where(F.col("region") == "STAGE").where(F.col("partition_id").isin(*ids.values()))
    assert {r["account_name"]: r["partition_id"] for r in listed.collect()} == ids


def test_repeating_a_move_is_refused(spark, sf01, moves):
    ids, work = moves
    assert tenancy.transfer_tenant(spark, sf01, next(iter(ids)), "US", "STAGE", work=work).count() == 0


def test_moved_rows_hold_nothing_live(spark, sf01, moves):
    ids, work = moves
    store = VersionedStore(spark, sf01, f"{work}/store")
    users = store["tenant_users"].where((F.col("region") == "STAGE") & F.col("cfus_cfac_id").isin(*ids.values()))
    assert users.where((F.col("cfus_email") != MASKED_EMAIL) | (F.col("cfus_password") != MASKED_PASSWORD)).count() == 0
    settings = store["account_settings"].where((F.col("region") == "STAGE") & F.col("cfas_cfac_id").isin(*ids.values()))
    assert settings.where("cfas_integration_type <> 'NONE'").count() == 0


def test_a_tenant_moves_beside_one_whose_id_is_too_large_to_multiply(spark, sf01, moves):
    name, work = next(iter(moves[0])), session.work_path(spark, "large_id")
    store = VersionedStore(spark, sf01, f"{work}/store")
    settings = store["account_settings"]
    large = settings.where("region = 'US'").limit(1).withColumn("cfas_cfac_id", F.lit(10**13))
    store.publish({"account_settings": store.stage("account_settings", settings.unionByName(large))})
    assert tenancy.transfer_tenant(spark, sf01, name, "US", "STAGE", work=work).count() == 5


def test_a_tenant_moves_although_its_disabled_id_is_in_use(spark, sf01, moves):
    name, work = next(iter(moves[0])), session.work_path(spark, "taken_id")
    store = VersionedStore(spark, sf01, f"{work}/store")
    old = tenancy.plan_transfer(store, name, "US", "STAGE", False).source_id
    settings = store["account_settings"].where(f"region <> 'US' OR cfas_cfac_id NOT IN ({old}, {old * 10**6})")
    both = [(i, "US", f"{i}.test") for i in (old, old * 10**6)]
    rows = spark.createDataFrame(both, "cfas_cfac_id BIGINT, region STRING, cfas_instance_url STRING")
    store.publish({"account_settings": store.stage("account_settings", settings.unionByName(rows, allowMissingColumns=True))})
    assert tenancy.transfer_tenant(spark, sf01, name, "US", "STAGE", work=work).count() == 5
    kept = VersionedStore(spark, sf01, f"{work}/store").read_region("account_settings", "US")
    kept = kept.where(F.col("cfas_cfac_id").isin(old, old * 10**6)).select("cfas_cfac_id", "region", "cfas_instance_url")
    assert sorted(map(tuple, kept.collect())) == both
    assert [tuple(r) for r in spark.read.parquet(f"{work}/not_disabled").collect()] == [("US", old)]


def test_a_stopped_export_and_an_empty_dataset_are_invalid(spark):
    path = session.work_path(spark, "stopped_export")
    tables = [bundle.BundleTable("s", name, name, spark.range(3)) for name in ("a", "b")]
    bundle.export_bundle(spark, tables, path)
    assert bundle.is_valid(bundle.validate_bundle(spark, path, {"s.a": "a", "s.b": "b"}))
    fs.write_text(spark, f"{path}/_START", "a later export that never ended")
    assert not bundle.is_valid(bundle.validate_bundle(spark, path, {"s.a": "a", "s.b": "b"}))
    fs.write_text(spark, f"{path}/s.c/_SUCCESS", "")
    spark.createDataFrame([("s", "c", "c", 1, None)], bundle.MANIFEST_SCHEMA).write.mode("append").parquet(f"{path}/_manifest")
    status = {r["dataset"]: r["status"] for r in bundle.validate_bundle(spark, path, {"s.a": "a", "s.b": "b", "s.c": "c"}).collect()}
    assert status == {"a": "OK", "b": "OK", "c": "MISSING"}


def test_a_tenant_bundle_still_being_written_isnt_loaded(spark, sf01):
    path = session.work_path(spark, "unfinished_tenant")
    rows = Tables(spark, sf01)["tenant_accounts"].where("region = 'US'").limit(2)
    moved = rows.withColumns({"region": F.lit("STAGE"), "cfac_id": F.lit(9000).cast("bigint")})
    bundle.export_bundle(spark, [bundle.BundleTable("configuration", "cfac_accounts", "tenant_accounts", moved)], path)
    fs.write_text(spark, f"{path}/_START", "a later export that hasn't ended")
    load = lambda: tenancy.import_tenant_bundle(spark, sf01, path, "STAGE", 9000).first()
    assert not load().loaded
    fs.write_text(spark, f"{path}/_END", "a later export that hasn't ended")
    assert load().loaded and load().rows_after == 1
