"""Plan shape: filters reach the scan, columns are pruned, batch jobs stay on the JVM."""

from __future__ import annotations

import pytest

from fleetshift.plans import fleet, reports, staging, tenancy


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenant_extract_pushes_region_and_tenant_to_the_scan(spark, sf01):
    plan = plan_text(tenancy.extract_tenant_rows(spark, sf01))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(uvli_cfac_id), EqualTo(region,US), EqualTo(uvli_cfac_id,7)]" in plan


def test_reports_read_only_the_columns_they_use(spark, sf01):
    plan = plan_text(reports.tenant_skew_report(spark, sf01))
    assert "ReadSchema: struct<uvli_cfac_id:bigint,region:string>" in plan


@pytest.mark.parametrize("job", [fleet.replica_alerts, fleet.lag_hysteresis, fleet.outage_episodes,
                                 fleet.run_durations, fleet.recovery_report, reports.tenant_size_report,
                                 reports.compare_tenant_copies, staging.mask_constant,
                                 tenancy.write_sql_dump])
def test_batch_jobs_run_no_python_per_row(spark, sf01, job):
    plan = plan_text(job(spark, sf01))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_small_sides_are_broadcast_not_shuffled(spark, sf01):
    plan = plan_text(reports.compare_tenant_copies(spark, sf01))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
