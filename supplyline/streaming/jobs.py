"""Supply jobs over shipments or supplier changes arriving as streams.

Each job reads its input with the file stream source, keeps its state in
the query checkpoint and writes through a restart-safe micro-batch sink.
``start_*`` functions return the running query so a service can run them
continuously; the ``*_stream`` functions run one query over everything
available now (as a scheduled job would) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyline.functions.columns import strip_id
from supplyline.plans.common import SHIPMENTS_STRIPPED
from supplyline.plans.ingest import APPLY_SUPPLIER_CHANGES_SQL, CHANGE_OPS, merged_suppliers
from supplyline.plans.workloads import small_projects, suppliers_of_only
from supplyline.session import Workspace
from supplyline.sources.tables import SupplyTables, conform_ids
from supplyline.streaming.sinks import (newest_batch, read_batches, run_to_end, set_writer, stored_set,
                                        stream_table, upsert_writer, upserted_table)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


# --- part_totals_stream ------------------------------------------------------

PART_TOTALS_LOG = "part_id string, total_qty bigint, row_count bigint"


def start_part_totals(spark: SparkSession, root: str, out: str, checkpoint: str,
                      once: bool = True, max_files_per_trigger: int | None = None,
                      fold_every: int = 50) -> StreamingQuery:
    """Running per-part qty totals and row counts, upserted per micro-batch."""
    shipments = conform_ids(stream_table(spark, root, "shipments", max_files_per_trigger))
    totals = shipments.groupBy("part_id").agg(F.sum("qty").cast("bigint").alias("total_qty"),
                                              F.count(F.lit(1)).alias("row_count"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(out, PART_TOTALS_LOG, "part_id", fold_every)))
    return _trigger(writer, once).start()


def part_totals_table(spark: SparkSession, out: str) -> DataFrame:
    return upserted_table(spark, out, PART_TOTALS_LOG, "part_id")


def part_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-part totals after consuming every shipment available now."""
    ws = Workspace(spark, "part_totals_stream")
    run_to_end(start_part_totals(spark, root, ws.path("totals"), ws.path("checkpoint")))
    return part_totals_table(spark, ws.path("totals"))


PART_TOTALS_STREAM_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT part_id, CAST(sum(qty) AS BIGINT) AS total_qty, count(*) AS row_count FROM sh GROUP BY part_id
"""


# --- shipments_over_threshold_stream -----------------------------------------

THRESHOLD_LOG = "supplier_id string, shipment_count bigint"


def start_shipments_over_threshold(spark: SparkSession, root: str, out: str, checkpoint: str,
                                   threshold: int = 100, once: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running per-supplier counts of shipments with qty above ``threshold``."""
    threshold = max(int(threshold), 0)
    shipments = stream_table(spark, root, "shipments", max_files_per_trigger)
    counts = (shipments.where(F.col("qty") > threshold)
              .groupBy(strip_id("supplier_id").alias("supplier_id"))
              .agg(F.count(F.lit(1)).alias("shipment_count")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(out, THRESHOLD_LOG, "supplier_id")))
    return _trigger(writer, once).start()


def threshold_counts_table(spark: SparkSession, suppliers: DataFrame, out: str) -> DataFrame:
    """Every supplier with its current count (0 when none arrived yet)."""
    counts = upserted_table(spark, out, THRESHOLD_LOG, "supplier_id")
    return (suppliers.select("supplier_id").join(counts, "supplier_id", "left")
            .select("supplier_id", F.coalesce("shipment_count", F.lit(0)).cast("bigint")
                    .alias("shipment_count")))


def shipments_over_threshold_stream(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Per-supplier counts after consuming every shipment available now."""
    ws = Workspace(spark, "shipments_over_threshold_stream")
    run_to_end(start_shipments_over_threshold(spark, root, ws.path("counts"),
                                              ws.path("checkpoint"), threshold))
    return threshold_counts_table(spark, SupplyTables(spark, root).suppliers, ws.path("counts"))


SHIPMENTS_OVER_THRESHOLD_STREAM_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT su.supplier_id, count(s.supplier_id) AS shipment_count
FROM suppliers su LEFT JOIN sh s ON s.supplier_id = su.supplier_id AND s.qty > 100
GROUP BY su.supplier_id
"""


# --- ingest_shipments_stream -------------------------------------------------

SHIPMENT_LOG = "supplier_id string, part_id string, project_id string, qty smallint"


def start_ingest_shipments(spark: SparkSession, root: str, clean: str, quarantine: str,
                           checkpoint: str, once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate arriving shipment rows against the (static) dimension tables.

    Stream-static left joins mark rows whose id is unknown; each micro-batch
    then writes its valid rows and its quarantined rows (with the first
    failing reason) into batch folders of the two sinks.
    """
    t = SupplyTables(spark, root)
    rows = conform_ids(stream_table(spark, root, "shipments", max_files_per_trigger))
    for col, dim, flag in (("supplier_id", t.suppliers, "_ks"), ("part_id", t.parts, "_kp"),
                           ("project_id", t.projects, "_kj")):
        rows = rows.join(dim.select(col).distinct().withColumn(flag, F.lit(True)), col, "left")
    any_null = (F.col("supplier_id").isNull() | F.col("part_id").isNull()
                | F.col("project_id").isNull())
    reason = (F.when(any_null, F.lit("null_id"))
              .when(F.col("_ks").isNull(), F.lit("orphan_supplier"))
              .when(F.col("_kp").isNull(), F.lit("orphan_part"))
              .when(F.col("_kj").isNull(), F.lit("orphan_project")))
    labelled = rows.select("supplier_id", "part_id", "project_id", "qty", reason.alias("reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).drop("reason") \
                .write.mode("overwrite").parquet(f"{clean}/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()) \
                .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (labelled.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, once).start()


def ingest_shipments_stream(spark: SparkSession, root: str, files_per_batch: int = 200) -> DataFrame:
    """The clean shipments table after ingesting every row available now.

    Waiting files are taken ``files_per_batch`` at a time, until none is left,
    so that a backlog of any length is never held at once.
    """
    ws = Workspace(spark, "ingest_shipments_stream")
    run_to_end(start_ingest_shipments(spark, root, ws.path("shipments"), ws.path("quarantine"),
                                      ws.path("checkpoint"), max_files_per_trigger=files_per_batch))
    return read_batches(spark, ws.path("shipments"), SHIPMENT_LOG).drop("batch_id")


INGEST_SHIPMENTS_STREAM_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT * FROM sh
WHERE supplier_id IN (SELECT supplier_id FROM suppliers) AND part_id IN (SELECT part_id FROM parts)
  AND project_id IN (SELECT project_id FROM projects)
"""


# --- apply_supplier_changes_stream -------------------------------------------

SUPPLIERS = "supplier_id string, name string, rating int, city string"


def start_supplier_changes(spark: SparkSession, root: str, out: str, checkpoint: str,
                           once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the suppliers table anew, in a folder of ``out``, for each micro-batch of changes.

    The latest valid change of each supplier is kept as streaming state.

    The state is a max over (changed_at, change_id, ...): a repeated
    delivery or a change older than the one held leaves it unchanged, so
    late and duplicate rows never override newer ones.
    """
    changes = stream_table(spark, root, "supplier_changes", max_files_per_trigger)
    valid = changes.withColumn("op", F.lower("op")).where(F.col("op").isin(*CHANGE_OPS))
    latest = (valid.groupBy("supplier_id")
              .agg(F.max(F.struct("changed_at", "change_id", "op", "name", "rating", "city"))
                   .alias("_c"))
              .select("supplier_id", "_c.*"))
    start = SupplyTables(spark, root).suppliers

    def write(batch: DataFrame, batch_id: int) -> None:
        merged_suppliers(current_suppliers(batch.sparkSession, start, out, before=batch_id), batch) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, once).start()


def current_suppliers(spark: SparkSession, suppliers: DataFrame, out: str, before: int | None = None) -> DataFrame:
    """The suppliers table of the latest batch (below ``before`` if given), or the starting one."""
    tables = read_batches(spark, out, SUPPLIERS)
    last = newest_batch(tables, before)
    return suppliers if last < 0 else tables.where(F.col("batch_id") == last).drop("batch_id")


def apply_supplier_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers after applying every change available now."""
    ws = Workspace(spark, "apply_supplier_changes_stream")
    run_to_end(start_supplier_changes(spark, root, ws.path("suppliers"), ws.path("checkpoint")))
    return current_suppliers(spark, SupplyTables(spark, root).suppliers, ws.path("suppliers"))


# The stream's final table equals the batch merge of the whole log.
APPLY_SUPPLIER_CHANGES_STREAM_SQL = APPLY_SUPPLIER_CHANGES_SQL


# --- small_project_suppliers_stream ------------------------------------------

PROJECT_PARTS_LOG = "project_id string, part_id string"
SUPPLIER_PROJECTS_LOG = "supplier_id string, project_id string"


def start_small_project_state(spark: SparkSession, root: str, project_parts: str,
                              supplier_projects: str, checkpoint: str, once: bool = True,
                              max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Two streams that keep the distinct (project, part) pairs and the distinct
    (supplier, project) pairs seen so far, each as a set in files."""
    rows = conform_ids(stream_table(spark, root, "shipments", max_files_per_trigger))
    pairs = [
        (rows.where(F.col("project_id").isNotNull()).select("project_id", "part_id"),
         project_parts, PROJECT_PARTS_LOG, "pp"),
        (rows.where(F.col("supplier_id").isNotNull()).select("supplier_id", "project_id"),
         supplier_projects, SUPPLIER_PROJECTS_LOG, "sp"),
    ]
    return [_trigger(df.writeStream.option("checkpointLocation", f"{checkpoint}/{tag}")
                     .foreachBatch(set_writer(path, schema)), once).start()
            for df, path, schema, tag in pairs]


def small_project_suppliers_table(spark: SparkSession, suppliers: DataFrame, project_parts: str,
                                  supplier_projects: str, max_parts: int = 3) -> DataFrame:
    """Active suppliers none of whose projects has more than ``max_parts`` parts."""
    small = small_projects(stored_set(spark, project_parts, PROJECT_PARTS_LOG), max_parts,
                           Workspace(spark, "small_project_suppliers_table"))
    return suppliers_of_only(suppliers, stored_set(spark, supplier_projects, SUPPLIER_PROJECTS_LOG), small)


def small_project_suppliers_stream(spark: SparkSession, root: str, max_parts: int = 3) -> DataFrame:
    """The small-project suppliers after consuming every shipment available now."""
    ws = Workspace(spark, "small_project_suppliers_stream")
    for q in start_small_project_state(spark, root, ws.path("project_parts"),
                                       ws.path("supplier_projects"), ws.path("checkpoint")):
        run_to_end(q)
    return small_project_suppliers_table(spark, SupplyTables(spark, root).suppliers,
                                         ws.path("project_parts"), ws.path("supplier_projects"),
                                         max_parts)


# The stream's final set equals the batch answer over all shipments.
