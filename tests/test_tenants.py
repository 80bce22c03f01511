"""Tenant movement operators on small hand-built rows (all made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetshift.operators import masking, tenants

DIRECTORY = "account_name STRING, region STRING, partition_id BIGINT, transferred BOOLEAN"
ACCOUNTS = "cfac_id BIGINT, region STRING, cfac_guid STRING"


def _directory(spark):
    rows = [("NATION_3", "US", 4, False), ("Other", "US", 5, None), ("Twin", "US", 6, False),
            ("twin ", "US", 8, False), ("NoAccount", "US", 9, False)]
    return spark.createDataFrame(rows, DIRECTORY)


def _accounts(spark):
    return spark.createDataFrame([(4, "US", "g4"), (5, "US", "g5"), (6, "US", "g6"), (8, "US", "g8")],
                                 ACCOUNTS)


def test_resolve_ignores_case_and_trailing_spaces_and_rejects_empty(spark):
    req = spark.createDataFrame([("NATION_3",), ("nation_3",), ("",), ("  ",), ("twin",), ("NoAccount",)],
                                "requested_name STRING")
    out = {r["requested_name"]: r for r in
           tenants.resolve_tenants(req, _directory(spark), _accounts(spark), ["US"]).collect()}
    assert out["NATION_3"]["cfac_id"] == 4 and out["NATION_3"]["status"] == "OK"
    assert out["nation_3"]["cfac_id"] == 4 and out["nation_3"]["account_name"] == "NATION_3"
    assert out[""]["status"] == "EMPTY" and out["  "]["status"] == "EMPTY"
    assert out["twin"]["status"] == "AMBIGUOUS" and out["twin"]["cfac_id"] is None
    assert out["NoAccount"]["status"] == "NOT_FOUND"


def test_key_columns_follow_overrides_then_guid_then_prefix(spark):
    cat = spark.createDataFrame(
        [("US", "c", t, False, None) for t in ("cfac_accounts", "cfus_users", "uvsq_shared_quotes",
                                                 "dhht_html_template_backup")]
        + [("US", "openapi", "webhooks", False, None), ("US", "c", "cfss_server_settings", True, None)],
        "region STRING, schema_name STRING, table_name STRING, skip_table BOOLEAN, dataset STRING")
    got = {r["table_name"]: (r["tenant_column"], r["by_guid"])
           for r in tenants.tenant_key_columns(cat).collect()}
    assert got == {"cfac_accounts": ("cfac_id", False), "cfus_users": ("cfus_cfac_id", False),
                   "uvsq_shared_quotes": ("uvsq_guid", True),
                   "dhht_html_template_backup": ("dhht_cfht_cfac_id", False)}


def test_remap_touches_only_the_tenant_column_and_never_chains(spark):
    df = spark.createDataFrame([(7, "US", 17, "a7,b"), (1, "US", 1, "x"), (2, "US", 2, "y"),
                                (7, "EU", 17, "a7,b")],
                               "tenant BIGINT, region STRING, qty INT, note STRING")
    mapping = spark.createDataFrame([("US", 7, 42), ("US", 1, 2), ("US", 2, 1)],
                                    "region STRING, old_id BIGINT, new_id BIGINT")
    got = sorted(tuple(r) for r in tenants.remap_tenant_id(df, mapping, "tenant").collect())
    assert got == sorted([(42, "US", 17, "a7,b"), (2, "US", 1, "x"), (1, "US", 2, "y"),
                          (7, "EU", 17, "a7,b")])


def test_replace_rows_last_duplicate_wins_and_other_rows_stay(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING")
    incoming = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 1)], "k BIGINT, v STRING, seq INT")
    out = tenants.replace_rows(target, incoming, ["k"], ["seq"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "d"), (3, "e")]
    again = tenants.replace_rows(out, incoming, ["k"], ["seq"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "d"), (3, "e")]


def test_preflight_verdicts(spark):
    directory = spark.createDataFrame(
        [("A", "US", 1, False), ("B", "US", 2, False), ("B", "EU", 7, False),
         ("C", "US", 3, False), ("D", "US", 4, False), ("D", "EU", 9, False)], DIRECTORY)
    accounts = spark.createDataFrame([(1, "US", "g"), (2, "US", "g"), (3, "US", "g"), (4, "US", "g")],
                                     ACCOUNTS)
    catalog = spark.createDataFrame([("US", "s", "t", False, None), ("EU", "s", "t", False, None)],
                                    "region STRING, schema_name STRING, table_name STRING, "
                                    "skip_table BOOLEAN, dataset STRING")
    req = spark.createDataFrame(
        [("Z", "US", "EU", False), ("B", "US", "EU", False), ("C", "US", "EU", True),
         ("C", "US", "EU", False), ("D", "US", "EU", True), ("A", "US", "US", False),
         ("A", "US", "APAC", False)],
        "account_name STRING, source_region STRING, destination_region STRING, rewrite BOOLEAN")
    got = {(r[0], r[2], r[3]): r[4] for r in
           tenants.preflight_transfers(req, directory, accounts, catalog).collect()}
    assert got[("Z", "EU", False)] == "NOT_ON_SOURCE"
    assert got[("B", "EU", False)] == "EXISTS_ON_DESTINATION"
    assert got[("C", "EU", True)] == "ABSENT_ON_DESTINATION"
    assert got[("C", "EU", False)] == "ACCEPT"
    assert got[("D", "EU", True)] == "ACCEPT"
    assert got[("A", "US", False)] == "SAME_REGION"
    assert got[("A", "APAC", False)] == "UNKNOWN_REGION"


def test_diff_catalogs_source_only_blocks(spark):
    cat = spark.createDataFrame([("S", "x", "a", False, None), ("S", "x", "b", False, None),
                                 ("D", "x", "a", False, None), ("D", "x", "c", False, None)],
                                "region STRING, schema_name STRING, table_name STRING, "
                                "skip_table BOOLEAN, dataset STRING")
    got = {(r[0], r[1]): r for r in tenants.diff_catalogs(cat).collect()}
    sd = got[("S", "D")]
    assert sd["source_only"] == ["x.b"] and sd["destination_only"] == ["x.c"] and sd["blocks"]
    assert got[("D", "S")]["source_only"] == ["x.c"]


BOUNDS = "region STRING, partition_name STRING, upper_bound BIGINT"


def _bounds(spark):
    return spark.createDataFrame([("US", "t_4", 5), ("US", "t_11", 12), ("US", "t_19", 20),
                                  ("US", "pmax", None)], BOUNDS)


def test_range_labels_use_smallest_bound_above_the_id(spark):
    ids = spark.createDataFrame([("US", 4), ("US", 5), ("US", 19), ("US", 20), ("US", 0)],
                                "region STRING, id BIGINT")
    got = {r["id"]: r["partition_name"] for r in tenants.range_labels(ids, _bounds(spark)).collect()}
    assert got == {4: "t_4", 5: "t_11", 19: "t_19", 20: "pmax", 0: "t_4"}


def test_split_creates_missing_bounds_only_and_is_idempotent(spark):
    new = spark.createDataFrame([("US", 8), ("US", 30), ("US", 11)], "region STRING, tenant_id BIGINT")
    out = tenants.split_range_partitions(_bounds(spark), new)
    got = [(r["partition_name"], r["upper_bound"], r["ordinal"]) for r in out.orderBy("ordinal").collect()]
    assert got == [("t_4", 5, 1), ("p_8", 9, 2), ("t_11", 12, 3), ("t_19", 20, 4), ("p_30", 31, 5),
                   ("pmax", None, 6)]
    again = tenants.split_range_partitions(out.drop("ordinal"), new)
    assert again.count() == 6


def test_drop_partition_removes_the_whole_range(spark):
    df = spark.createDataFrame([("US", i) for i in range(1, 15)] + [("EU", 7)], "region STRING, cfac_id BIGINT")
    kept = tenants.drop_range_partition(df, "cfac_id", _bounds(spark), "US", "t_11")
    ids = sorted(r["cfac_id"] for r in kept.where("region = 'US'").collect())
    assert ids == [1, 2, 3, 4, 12, 13, 14]
    assert kept.where("region = 'EU'").count() == 1


def test_tombstone_multiplies_in_64_bits_and_detects_collisions(spark):
    settings = spark.createDataFrame([(2148, "US"), (3, "US"), (2148, "EU"), (3000000, "US")],
                                     "cfas_cfac_id BIGINT, region STRING")
    ids = spark.createDataFrame([("US", 2148)], "region STRING, tenant_id BIGINT")
    got = sorted((r[1], r[0]) for r in tenants.tombstone_tenants(settings, ids).collect())
    assert ("US", 2_148_000_000) in got and ("EU", 2148) in got
    assert tenants.tombstone_collisions(settings, ids).count() == 0
    clash = spark.createDataFrame([("US", 3)], "region STRING, tenant_id BIGINT")
    assert tenants.tombstone_collisions(settings, clash).count() == 1


def test_ids_too_large_to_multiply_cant_be_disabled_and_dont_disturb_others(spark):
    settings = spark.createDataFrame([(7, "US"), (10**13, "US"), (3, "US"), (3_000_000, "US")],
                                     "cfas_cfac_id BIGINT, region STRING")

    def refused(*ids):
        asked = spark.createDataFrame([("US", i) for i in ids], "region STRING, tenant_id BIGINT")
        return {(r.tenant_id, r.cfas_cfac_id) for r in tenants.tombstone_collisions(settings, asked).collect()}

    assert refused(7) == set()
    assert refused(7, 3, 10**13) == {(3, 3_000_000), (10**13, None)}


def test_allocate_reuses_matching_names_and_numbers_new_ones_above_max(spark):
    directory = spark.createDataFrame(
        [("Keep", "EU", 3, False), ("x", "EU", 10, False)], DIRECTORY)
    accounts = spark.createDataFrame([(12, "EU", "g")], ACCOUNTS)
    req = spark.createDataFrame([("keep ", 1), ("b", 5), ("a", 9)], "account_name STRING, source_id BIGINT")
    got = {r["source_id"]: (r["dest_id"], r["reused"]) for r in
           tenants.allocate_tenant_ids(req, directory, accounts, "EU").collect()}
    assert got == {1: (3, True), 9: (13, False), 5: (14, False)}


def test_suffix_is_idempotent_and_skips_null_empty_and_suffixed(spark):
    df = spark.createDataFrame([(1, "STAGE", None), (2, "STAGE", ""), (3, "STAGE", "a@example.test"),
                                (4, "STAGE", "a@example.test_stage"), (5, "US", "b@example.test")],
                               "id INT, region STRING, email STRING")
    scope = masking.in_scope("STAGE")
    once = masking.suffix_emails(df, "email", scope)
    twice = masking.suffix_emails(once, "email", scope)
    got = {r["id"]: r["email"] for r in twice.collect()}
    assert got == {1: None, 2: "", 3: "a@example.test_stage", 4: "a@example.test_stage",
                   5: "b@example.test"}


def test_update_rows_assigns_null_and_creates_nothing(spark):
    target = spark.createDataFrame([("EU", 1, "u", "CRM"), ("EU", 2, "v", "ERP")],
                                   "region STRING, id BIGINT, url STRING, kind STRING")
    upd = spark.createDataFrame([("EU", 1, None, "NONE"), ("EU", 9, "w", "NONE")],
                                "region STRING, id BIGINT, url STRING, kind STRING")
    out = tenants.update_rows(target, upd, ["region", "id"], ["url", "kind"])
    assert sorted([tuple(r) for r in out.collect()], key=str) == sorted(
        [("EU", 1, None, "NONE"), ("EU", 2, "v", "ERP")], key=str)


def test_audit_messages_one_per_side(spark):
    t = spark.createDataFrame([("Acme Ltd", "US", "EU", 7, 42)],
                              "account_name STRING, source_region STRING, destination_region STRING, "
                              "old_cfac_id BIGINT, new_cfac_id BIGINT")
    rows = tenants.audit_messages(t, F.current_timestamp()).collect()
    assert sorted(r["region"] for r in rows) == ["EU", "US"]
    assert {r["log_msg"] for r in rows} == {
        "Account Acme Ltd, old_cfac_id=7 transferred from US to EU as new_cfac_id=42"}


def test_remap_and_its_inverse_cancel_and_leave_other_tenants_alone(spark):
    df = spark.createDataFrame([(i % 7, "US", i, f"note {i}") for i in range(50)] + [(3, "EU", 99, "x")],
                               "tenant BIGINT, region STRING, qty INT, note STRING")
    there = spark.createDataFrame([("US", 3, 103), ("US", 4, 3)], "region STRING, old_id BIGINT, new_id BIGINT")
    back = spark.createDataFrame([("US", 103, 3), ("US", 3, 4)], "region STRING, old_id BIGINT, new_id BIGINT")
    moved = tenants.remap_tenant_id(df, there, "tenant")
    assert sorted(map(tuple, tenants.remap_tenant_id(moved, back, "tenant").collect())) == \
        sorted(map(tuple, df.collect()))
    untouched = moved.where("region = 'EU' OR tenant NOT IN (103, 3)")
    assert sorted(map(tuple, untouched.collect())) == sorted(
        map(tuple, df.where("region = 'EU' OR tenant NOT IN (3, 4)").collect()))


def test_support_user_sync_adds_and_deactivation_wins(spark):
    users = spark.createDataFrame([(1, "STAGE", "support", True), (2, "STAGE", "user", True)],
                                  "cfus_id BIGINT, region STRING, cfus_role STRING, cfus_active BOOLEAN")
    add = spark.createDataFrame([(3, "STAGE", "support", True), (1, "STAGE", "support", True)],
                                "cfus_id BIGINT, region STRING, cfus_role STRING, cfus_active BOOLEAN")
    deactivate = spark.createDataFrame([(1,), (3,)], "cfus_id BIGINT")
    got = {r["cfus_id"]: r["cfus_active"] for r in tenants.sync_support_users(users, add, deactivate).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_range_layout_places_ties_missing_ids_and_uncovered_rows(spark):
    parts = spark.createDataFrame(
        [("R", "s", "t", "b", 5), ("R", "s", "t", "a", 5), ("R", "s", "t", "low", 3), ("R", "s", "t", "rest", None),
         ("R", "s", "u", "only", 3)],
        "region STRING, schema_name STRING, table_name STRING, partition_name STRING, upper_bound BIGINT")
    rows = spark.createDataFrame(
        [("R", "s", "t", 2, 10), ("R", "s", "t", 3, 20), ("R", "s", "t", 4, 1), ("R", "s", "t", 5, 7),
         ("R", "s", "t", None, 2), ("R", "s", "u", 3, 9)],
        "region STRING, schema_name STRING, table_name STRING, tenant_id BIGINT, rows BIGINT")
    got = {(r["table_name"], r["partition_name"]): (r["lower_bound"], r["ordinal"], r["tenants"], r["rows"])
           for r in tenants.range_layout(parts, rows).collect()}
    assert got == {("t", "low"): (None, 1, 1, 10), ("t", "a"): (3, 2, 2, 21), ("t", "b"): (5, 3, 0, 0),
                   ("t", "rest"): (5, 4, 1, 9), ("u", "only"): (None, 1, 0, 0)}


def test_provisioning_import_settings_twice_gives_the_same_table(spark):
    settings = spark.createDataFrame(
        [("EU", 1, "/old", "X", None, 1), ("EU", 2, None, None, None, None), ("US", 1, "/us", "X", "Y", 0)],
        "region STRING, cfim_cfac_id BIGINT, cfim_import_dir STRING, cfim_default_product_assignment STRING, "
        "cfim_default_pricing_rule STRING, cfim_in_process INT")
    directory = spark.createDataFrame([("a", "EU", 1), ("c", "EU", 3), ("d", "EU", 4), ("D ", "EU", 5)],
                                      "account_name STRING, region STRING, partition_id BIGINT")
    requests = spark.createDataFrame([("A", "/n1"), ("c", "/n3"), ("d", "/n4")], "account_name STRING, import_dir STRING")
    decided = tenants.provision_imports(requests, directory, "EU")
    once = tenants.provision_import_settings(settings, decided, "EU")
    got = {(r["region"], r["cfim_cfac_id"]): (r["cfim_import_dir"], r["previous_import_dir"], r["change"])
           for r in once.collect()}
    assert got == {("EU", 1): ("/n1", "/old", "REPLACED"), ("EU", 3): ("/n3", None, "ADDED"),
                   ("EU", 2): (None, None, "KEPT"), ("US", 1): ("/us", "/us", "KEPT")}
    twice = tenants.provision_import_settings(once, decided, "EU")
    assert sorted(map(str, once.select(settings.columns).collect())) == sorted(map(str, twice.select(settings.columns).collect()))


def test_support_user_requests_apply_in_order(spark, tmp_path):
    import datetime as dt
    from fleetshift.plans import tenancy
    from fleetshift.sources.tables import schema_of
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    spark.createDataFrame(  # emails made up for the test
        [(2, "EU", day[0], ["new@x.test", None, " "], None), (1, "EU", day[0], [" A@x.test"], ["new@x.test", "gone@x.test"]),
         (3, "EU", day[1], ["a@x.test"], ["a@x.test"])], schema_of("support_user_requests")) \
        .write.parquet(f"{root}/support_user_requests.parquet")
    spark.createDataFrame(
        [(1, 7, "EU", "a@X.test ", None, "support", None, None), (2, 7, "EU", "a@x.test", None, "admin", True, None),
         (3, 7, "US", "a@x.test", None, "support", True, None)], schema_of("tenant_users")) \
        .write.parquet(f"{root}/tenant_users.parquet")
    report = tenancy.support_user_lists(spark, root, out).collect()
    assert sorted(tuple(r) for r in report if r["email"] != "gone@x.test") == [
        ("EU", "a@x.test", 1, False, False, 1), ("EU", "new@x.test", 0, True, True, 0)]
    assert [tuple(r) for r in report if r["email"] == "gone@x.test"] == [("EU", "gone@x.test", 0, False, None, 0)]
    users = spark.read.parquet(f"{out}/tenant_users").orderBy("cfus_id").collect()
    assert [(r["cfus_id"], r["cfus_active"]) for r in users] == [(1, False), (2, True), (3, True), (4, True)]
