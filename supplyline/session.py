"""Session construction and the shared working folder.

Jobs that write (mutations, ingests, streams) put their output in a folder
under ``spark.checkpoint.dir``, which on a cluster names shared storage that
every executor can reach. The folder is read from the session; a new one is
only created when the session names none and runs in local mode.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make the plans in this package behave at scale: adaptive
# execution re-plans joins from runtime sizes (broadcasting only what
# measures small), coalesces small shuffle partitions and splits skewed ones.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # streaming state (latest change per supplier, distinct id pairs) grows
    # with the dimensions: keep it in RocksDB on local disk, not in the heap,
    # and checkpoint only its changes each micro-batch
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "supplyline",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Return a session configured with :data:`SCALE_DEFAULTS` plus ``extra``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_DEFAULTS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update({k.replace("__", "."): str(v) for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local-mode session gets a fresh folder of
    its own (as in tests); any other session is refused, because a folder on
    one machine is invisible to the executors of a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="supplyline-")
    sc.setCheckpointDir(local)
    return local


class Workspace:
    """A fresh folder for one run of one job, under the shared folder."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        base = root or shared_dir(spark)
        self.spark = spark
        self.root = f"{base}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new Parquet table and return it read back."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        # a partitioned table without rows has no file to read a schema from
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read
        return reader.parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that :meth:`write` made here, once nothing will read it again."""
        self._written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
