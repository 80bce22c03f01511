"""Running Python over texts in tasks, and the other steps the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetshift import session

ROWS = 1000  # texts that a task holds in Python at a time


def prepare(spark: SparkSession) -> SparkContext:
    """Pin session settings and make this package importable in Python workers."""
    session.prepare(spark)
    session.ship_code(spark)
    return spark.sparkContext


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text, so that other columns of any name are harmless."""
    return df.select(df[id_col].cast("long").alias("doc_id"), df[text_col].alias("text"))


def map_texts(df: DataFrame, work: Callable[[], Callable[[pa.RecordBatch], list]],
              schema: str) -> DataFrame:
    """Apply a function of record batches, built once per task by ``work``.

    The function returns one list or array per column of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = work()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                columns = step(batch.slice(at, ROWS))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t)
                     for c, t in zip(columns, types, strict=True)], names)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType
    fields = StructType.fromDDL(schema)
    names, types = fields.names, [to_arrow_type(f.dataType) for f in fields]
    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column("text").to_pylist()]


def labelled_sample(labelled: DataFrame, texts: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` texts of each label, chosen by a hash of their key.

    ``labelled`` holds ``doc_id`` and ``label``; rows without a label are left
    out.  Keys are picked before any text is read, so only the picked texts
    leave the scan.  Returns ``doc_id``, ``label`` and ``text``.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "label").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= per_label).drop("_n"))
    # Bounded by per_label keys for each of a few labels.
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
