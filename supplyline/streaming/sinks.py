"""Stream sources over table folders and restart-safe micro-batch sinks.

A micro-batch sink here writes each batch into its own folder
``batch_id=<n>`` with overwrite. Spark replays a batch with the same id and
the same rows after a failure, so a replay replaces exactly what the failed
attempt wrote: together with the query's checkpoint (offsets and state),
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.sources.tables import SCHEMAS, table_path


def _status(spark: SparkSession, path: str):
    """Hadoop file status of ``path`` (any file system), or None if absent."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        return _LocalStatus(path) if os.path.exists(path) else None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


class _LocalStatus:
    """File status of a local path, for sessions without a JVM gateway."""

    def __init__(self, path: str):
        self.path = path

    def isDirectory(self) -> bool:
        return os.path.isdir(self.path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream with the declared schema.

    A folder is read as files arriving in it; a single file (a finished
    table) becomes a stream of one file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the batches wrote so far (``batch_id`` included)."""
    full = f"{schema}, batch_id bigint"
    if _status(spark, path) is None:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def newest_batch(batches: DataFrame, before: int | None = None) -> int:
    """The highest batch id that has a folder, below ``before`` if given; -1 if there is none."""
    found = {int(re.search(r"batch_id=(\d+)", file)[1]) for file in batches.inputFiles()}
    return max((n for n in found if before is None or n < before), default=-1)


def upsert_writer(path: str, schema: str, key: str, fold_every: int = 50):
    """A ``foreachBatch`` function that keeps a table with one row per ``key``.

    Each batch writes only the rows it changed. Every ``fold_every`` batches the
    table as it then stands is written whole, so that readers need that
    snapshot and the few batches after it, however long the stream has run.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/changed/batch_id={batch_id}")
        if batch_id % fold_every == fold_every - 1:
            upserted_table(batch.sparkSession, path, schema, key, before=batch_id) \
                .write.mode("overwrite").parquet(f"{path}/whole/batch_id={batch_id}")
    return write


def upserted_table(spark: SparkSession, path: str, schema: str, key: str, before: int | None = None) -> DataFrame:
    """The table that :func:`upsert_writer` keeps: per key, the row of its latest batch.

    ``before`` leaves out snapshots from that batch on, which a replay writes anew.
    """
    whole = read_batches(spark, f"{path}/whole", schema)
    last = newest_batch(whole, before)
    changed = read_batches(spark, f"{path}/changed", schema)
    rows = whole.where(F.col("batch_id") == last).unionByName(changed.where(F.col("batch_id") > last))
    w = Window.partitionBy(key).orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def set_writer(path: str, schema: str, fold_every: int = 50):
    """A ``foreachBatch`` function that keeps the distinct rows of a stream.

    Each batch writes its own distinct rows. Every ``fold_every`` batches the set
    as it then stands is written whole, so that rows that come again and again
    take space in the few batches after it only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{path}/new/batch_id={batch_id}")
        if batch_id % fold_every == fold_every - 1:
            stored_set(batch.sparkSession, path, schema, before=batch_id).distinct() \
                .write.mode("overwrite").parquet(f"{path}/whole/batch_id={batch_id}")
    return write


def stored_set(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows that :func:`set_writer` keeps; those of several recent batches may repeat.

    ``before`` leaves out whole sets from that batch on, which a replay writes anew.
    """
    whole = read_batches(spark, f"{path}/whole", schema)
    last = newest_batch(whole, before)
    new = read_batches(spark, f"{path}/new", schema)
    return whole.where(F.col("batch_id") == last).unionByName(new.where(F.col("batch_id") > last)).drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
