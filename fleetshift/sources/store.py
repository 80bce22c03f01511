"""A fleet folder with versioned writes: stage new versions apart, publish last.

Parquet has no row-level UPDATE, DELETE or MERGE, so a changed dataset is
written whole as a new version directory while the old one stays readable.
Publishing writes a manifest naming the current version of every changed
dataset; readers of the store follow the newest manifest.  A run that fails
before publishing leaves the published state untouched.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.sources import fs
from fleetshift.sources.tables import SCHEMAS, read_table


class PublishConflict(RuntimeError):
    """Another job published first, so this one's versions may rest on old rows; run it again."""


class VersionedStore:
    """Datasets read from ``base`` (read-only) overlaid by versions under ``work``.

    A version can replace a whole dataset or only the slices of some regions:
    a tenant move rewrites the destination region's rows of a dataset and
    leaves every other region's rows where they are.  Rows can also be added to
    a region without rewriting it.  ``notes`` are published with the versions, so
    a job that was stopped can tell what it had published.

    The work folder of a store can be read like a folder of tables.
    """

    def __init__(self, spark: SparkSession, base: str, work: str):
        self.spark = spark
        self.base = base
        self.work = work.rstrip("/")
        self.version = 0
        self.current: dict[str, str] = {}
        self.slices: dict[str, dict[str, str]] = {}
        self.added: dict[str, dict[str, list[str]]] = {}
        self.notes: dict[str, str] = {}
        self._load_latest()

    @classmethod
    def published(cls, spark: SparkSession, work: str) -> VersionedStore | None:
        """The store in a folder, or None if nothing was ever published there."""
        store = cls(spark, "", work)
        return store if store.version else None

    def _load_latest(self) -> None:
        """Start from the newest published manifest, so readers see what was published."""
        names = [n for n in fs.list_files(self.spark, f"{self.work}/_manifests") if n.endswith(".json")]
        if not names:
            return
        state = json.loads(fs.read_text(self.spark, f"{self.work}/_manifests/{max(names)}"))
        self.version = int(max(names).removesuffix(".json"))
        self.base = self.base or state["base"]
        self.current = dict(state["datasets"])
        self.slices = {n: dict(r) for n, r in state["slices"].items()}
        self.added = {n: dict(r) for n, r in state["added"].items()}
        self.notes = dict(state["notes"])

    def _parquet(self, name: str, path: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.current.get(name)
        out = self._parquet(name, path) if path else read_table(self.spark, self.base, name)
        slices = self.slices.get(name, {})
        if slices:
            out = out.where(~F.col("region").isin(*slices) | F.col("region").isNull())
        for region_path in slices.values():
            # A region whose schema has changed may carry other columns.
            out = out.unionByName(self.spark.read.parquet(region_path), allowMissingColumns=True)
        added = [path for paths in self.added.get(name, {}).values() for path in paths]
        return out.unionByName(self.spark.read.parquet(*added), allowMissingColumns=True) if added else out

    __getitem__ = read  # a store can stand in for a folder of tables

    def read_region(self, name: str, region: str) -> DataFrame:
        """One region's rows of a dataset (a pushed-down filter on the base)."""
        path = self.slices.get(name, {}).get(region)
        if path and not self.added.get(name, {}).get(region):
            return self.spark.read.parquet(path)
        return self.read(name).where(F.col("region") == region)

    def stage(self, name: str, df: DataFrame, max_records_per_file: int = 5_000_000) -> str:
        """Write ``df`` as a new, unpublished version of ``name``; returns its path."""
        path = f"{self.work}/{name}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        df.write.option("maxRecordsPerFile", max_records_per_file).parquet(path)
        return path

    def stage_region(self, name: str, region: str, df: DataFrame) -> str:
        """Write a new version of one region's rows of ``name`` (``df`` holds only them)."""
        return self.stage(f"{name}/region={region}", df)

    def publish(self, staged: dict[str, str], regions: dict[tuple[str, str], str] | None = None,
                added: dict[tuple[str, str], str] | None = None, notes: dict[str, str] | None = None) -> str:
        """Make the staged versions current, all together, by writing one manifest.

        ``regions`` replaces and ``added`` extends the rows of a (dataset, region).
        Manifests are numbered and never overwritten: if another job has
        published since this store was opened, nothing is published.
        """
        state = {"base": self.base, "datasets": self.current | staged, "notes": self.notes | (notes or {}),
                 "slices": {n: dict(r) for n, r in self.slices.items() if n not in staged},
                 "added": {n: dict(r) for n, r in self.added.items() if n not in staged}}
        for (name, region), path in (regions or {}).items():
            state["slices"].setdefault(name, {})[region] = path
            state["added"].get(name, {}).pop(region, None)
        for (name, region), path in (added or {}).items():
            of = state["added"].setdefault(name, {})
            of[region] = [*of.get(region, []), path]
        manifest = f"{self.work}/_manifests/{self.version + 1:012d}.json"
        if not fs.write_new_text(self.spark, manifest, json.dumps(state, sort_keys=True)):
            raise PublishConflict(f"{self.work} was published to since version {self.version}")
        self._load_latest()
        return manifest
