"""Clearing webhooks, pseudonyms, promotions, groups of tenants and flush modes; all rows are made up for the tests."""

from __future__ import annotations

from fleetshift.operators import health
from fleetshift.operators.health import promotion_plan
from fleetshift.operators.tenants import move_groups, replace_rows
from fleetshift.plans import fleet, staging
from fleetshift.sources.store import VersionedStore
from fleetshift.sources.tables import ROW_TIMES, SCHEMAS


def test_a_second_clearing_removes_nothing_and_keeps_other_rows(spark, sf01, tmp_path):
    work = str(tmp_path / "store")
    first = {(r["dataset"], r["region"]): r for r in staging.webhook_tables(spark, sf01, work=work).collect()}
    second = {(r["dataset"], r["region"]): r for r in staging.webhook_tables(spark, sf01, work=work).collect()}
    assert first["webhooks", "STAGE"]["rows_removed"] > 0
    assert all(r["rows_removed"] == 0 for r in second.values())
    assert {k: r["rows_after"] for k, r in first.items()} == {k: r["rows_after"] for k, r in second.items()}
    left = VersionedStore(spark, sf01, work).read("service_rows")
    assert left.where("region = 'STAGE' and dataset = 'cfim_import_settings'").count() > 0
    assert left.columns == spark.createDataFrame([], SCHEMAS["service_rows"]).columns


def test_the_latest_of_repeated_incoming_rows_wins(spark):
    schema = "region STRING, cfas_cfac_id BIGINT, cfas_import_folder STRING, cfas_updated_at STRING"
    stored = spark.createDataFrame([("EU", 1, "stored", "2026-01-01")], schema)
    incoming = spark.createDataFrame([("EU", 1, "late", "2026-03-01"), ("EU", 1, "early", "2026-02-01")], schema)
    rows = replace_rows(stored, incoming, ["region", "cfas_cfac_id"], [ROW_TIMES["account_settings"]]).collect()
    assert [r["cfas_import_folder"] for r in rows] == ["late"]


def test_promotion_of_incomplete_pairs_and_unknown_hosts(spark):
    hosts = spark.createDataFrame([("a", "c", 1), ("b", "c", None), ("d", "c", None), ("x", "e", 1), ("y", "e", 2)],
                                  "host STRING, cluster STRING, pair_position INT")
    events = spark.createDataFrame(
        [(1, "master_down", "a", ["b"]), (2, "master_down", "b", ["a"]), (3, "master_down", "x", None),
         (4, "slave_down", "y", []), (5, "master_down", "unknown", ["a"])],
        "line_id INT, event STRING, initiator_host STRING, live_nodes ARRAY<STRING>").selectExpr(
        "*", "current_timestamp() as event_at")
    found = {r["line_id"]: tuple(r)[4:] for r in promotion_plan(events, hosts).collect()}
    assert found == {1: ("c", True, None, None, None), 2: ("c", False, "a", True, ["d"]),
                     3: ("e", True, "y", False, []), 4: ("e", True, None, None, None), 5: (None,) * 5}


def test_flush_modes_stay_when_the_same_probes_come_again(spark, sf01, tmp_path):
    work = str(tmp_path / "modes")
    first = {r["host"]: r for r in fleet.flush_mode_state(spark, sf01, work).collect()}
    second = {r["host"]: r for r in fleet.flush_mode_state(spark, sf01, work).collect()}
    assert sum(r["changes"] for r in first.values()) > 0
    assert {h: (r["flush_mode"], r["set_at"], 0) for h, r in first.items()} == \
        {h: (r["flush_mode"], r["set_at"], r["changes"]) for h, r in second.items()}


def test_pseudonyms_stay_the_same_wherever_an_address_occurs(spark, tmp_path):
    users = [(1, 1, "STAGE", " Ann@Example.com "), (2, 2, "STAGE", "ann@example.com"), (3, 1, "STAGE", "bob@example.com"),
             (4, 1, "STAGE", "  "), (5, 1, "STAGE", None), (6, 1, "US", "ann@example.com")]
    shared = [(1, 1, "STAGE", "ANN@example.com"), (2, 1, "STAGE", None)]
    root, key = str(tmp_path / "tables"), str(tmp_path / "keys" / "pseudonyms")
    (spark.createDataFrame(users, "cfus_id BIGINT, cfus_cfac_id BIGINT, region STRING, cfus_email STRING")
     .write.parquet(f"{root}/tenant_users.parquet"))
    (spark.createDataFrame(shared, "uvsq_id BIGINT, uvsq_guid BIGINT, region STRING, uvsq_shared_with STRING")
     .write.parquet(f"{root}/shared_quotes.parquet"))

    def run(work, key=key):
        rows = staging.pseudonymise_staging(spark, root, key_file=key, work=str(tmp_path / work)).collect()
        return {(r.dataset, r.row_id): r.pseudonym for r in rows}

    names = run("one")
    ann = names["tenant_users", 1]
    assert ann == names["tenant_users", 2] == names["shared_quotes", 1] != names["tenant_users", 3]
    assert len(names) == 4 and ann.endswith("@example.test") and ann == ann.lower()
    assert run("two") == names
    assert not set(run("three", key=f"{key}2").values()) & set(names.values())
    kept = {r.cfus_id: r.cfus_email for r in VersionedStore(spark, root, str(tmp_path / "one"))["tenant_users"].collect()}
    assert kept == {1: ann, 2: ann, 3: names["tenant_users", 3], 4: "  ", 5: None, 6: "ann@example.com"}
    plan = staging.masking.pseudonymise_emails(spark.range(1).selectExpr("'a' as e"), "e", b"a-made-up-secret")
    assert "a-made-up-secret" not in plan._jdf.queryExecution().toString()


def test_the_replica_furthest_ahead_and_the_standby_s_rank(spark):
    status = "Slave_IO_Running: Yes\nMaster_Host: {}\nMaster_Log_File: {}\nExec_Master_Log_Pos: {}"
    probes = [("r1", "2026-11-02 00:01:00", "bin.9", 900), ("r2", "2026-11-02 00:01:00", "bin.10", 5),
              ("r3", "2026-11-02 00:01:00", "bin.10", 5), ("r1", "2026-11-02 00:29:00", "bin.10", 4),
              ("r2", "2026-11-02 00:31:00", "bin.11", 1), ("r3", "2026-11-02 00:31:00", "bin", 9)]
    rows = spark.createDataFrame([(k, "c", h, 3306, True, t, status.format("p", log, pos)) for k, (h, t, log, pos) in enumerate(probes)],
                                 "probe_id INT, cluster STRING, host STRING, port INT, port_open BOOLEAN, t STRING, status_text STRING")
    hosts = spark.createDataFrame([("p", "c", 1), ("r1", "c", 2), ("r2", "c", None)], "host STRING, cluster STRING, pair_position INT")
    found = health.promotion_readiness(rows.selectExpr("*", "timestamp(t) as ts"), hosts).orderBy("slot_start").collect()
    assert [tuple(r)[2:] for r in found] == [("p", 3, "r2", "r1", 3), ("p", 1, "r2", "r1", None)]


def test_tenants_that_share_users_form_groups(spark, tmp_path):
    users = [("US", 5, "a@x", "user"), ("US", 3, " A@X", "user"), ("US", 3, "b@x", "user"), ("US", 9, "b@x", "admin"),
             ("EU", 9, "b@x", "user"), ("US", 7, None, "user"), ("US", 8, "", "user"), ("US", 7, "a@x", "support"), ("US", 1, "a@x", "support")]
    df = spark.createDataFrame(users, "region STRING, cfus_cfac_id BIGINT, cfus_email STRING, cfus_role STRING")
    groups = {tuple(r) for r in move_groups(df, str(tmp_path / "groups")).collect()}
    assert groups == {("US", 3, 3), ("US", 5, 3), ("US", 9, 3), ("EU", 9, 9), ("US", 7, 7), ("US", 8, 8)}
