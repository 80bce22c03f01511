"""Waves of moves, staging refreshes and purges: results, second runs, and runs that were stopped."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.sources import fs
from fleetshift.sources.store import PublishConflict, VersionedStore
from fleetshift.sources.tables import TENANT_COLUMNS


@pytest.fixture(scope="module")
def work(spark):
    return session.work_path(spark, "waves")


class Stopped(Exception):
    """Made up for the test, to end a job at a chosen step."""


def with_large_id(spark, root: str, work: str) -> None:
    """Give a US tenant an id that is too large to be multiplied."""
    store = VersionedStore(spark, root, f"{work}/store")
    columns = {"tenant_directory": "partition_id", "tenant_accounts": "cfac_id", "account_settings": "cfas_cfac_id"}
    added = {}
    for ds, column in columns.items():
        row = store[ds].where("region = 'US'").limit(1).withColumn(column, F.lit(10**13))
        row = row.withColumn("account_name", F.lit("Large")) if ds == "tenant_directory" else row
        added[ds, "US"] = store.stage_region(ds, "US", row)
    store.publish({}, added=added)


def test_jobs_side_by_side_dont_lose_each_others_work(spark, tmp_path):
    base, store = str(tmp_path / "base"), str(tmp_path / "store")
    spark.createDataFrame([("US", 1)], "region STRING, cfac_id BIGINT").write.parquet(f"{base}/tenant_accounts.parquet")
    one, two = (VersionedStore(spark, base, store) for _ in range(2))
    one.publish({"a": one.stage("a", spark.range(1))})
    staged = {"b": two.stage("b", spark.range(2))}
    with pytest.raises(PublishConflict):
        two.publish(staged)
    later = VersionedStore(spark, base, store)
    later.publish(staged)
    assert (later["a"].count(), later["b"].count()) == (1, 2)
