"""Bringing raw input into the supply tables: shipments, change logs and
form submissions.

Raw shipment rows are checked against the three dimension tables through
their orphan ids: the fact table is reduced to distinct ids, compared with
the keys, and rows are then labelled by a join with the (usually tiny) set
of orphan ids, which adaptive execution broadcasts when it measures small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import div_trunc, name_status
from supplyline.operators.audits import orphan_keys_by_column
from supplyline.operators.keys import keys_with_collisions
from supplyline.plans.common import SHIPMENTS_STRIPPED, observed, report, tables
from supplyline.plans.workloads import validated_requests
from supplyline.session import Workspace
from supplyline.sources.tables import SupplyTables

REASONS = ("null_id", "orphan_supplier", "orphan_part", "orphan_project")
SHIPMENT_COLUMNS = ["supplier_id", "part_id", "project_id", "qty"]


ID_CHECKS = (("supplier_id", "suppliers", "_os"), ("part_id", "parts", "_op"),
             ("project_id", "projects", "_oj"))


def labelled_shipments(shipments: DataFrame, orphans: dict[str, DataFrame]) -> DataFrame:
    """Shipment rows (ids stripped) with ``reason``: the first failed check
    or null when the row is valid. ``orphans`` maps each id column to its
    unknown ids."""
    flagged = shipments
    for col, _, flag in ID_CHECKS:
        flagged = flagged.join(orphans[col].withColumn(flag, F.lit(True)), col, "left")
    any_null = (F.col("supplier_id").isNull() | F.col("part_id").isNull()
                | F.col("project_id").isNull())
    reason = (F.when(any_null, F.lit("null_id"))
              .when(F.col("_os").isNotNull(), F.lit("orphan_supplier"))
              .when(F.col("_op").isNotNull(), F.lit("orphan_part"))
              .when(F.col("_oj").isNotNull(), F.lit("orphan_project")))
    return flagged.select(*SHIPMENT_COLUMNS, reason.alias("reason"))


def written_orphans(t: SupplyTables, ws: Workspace, dims: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The ids per column that are not in ``dims`` (by default the reference
    tables), written first (one folder per column): their real (usually tiny) size is then known when the fact table is
    planned, so each is joined by broadcast without a shuffle when small and
    by sort-merge otherwise."""
    dims = dims or {col: t.read(table).select(col) for col, table, _ in ID_CHECKS}
    orphan_keys_by_column(t.shipments, dims).select("id", "col") \
        .write.mode("errorifexists").partitionBy("col") \
        .parquet(ws.path("orphan_ids"))
    # with no orphans at all the folder holds no files; the schema still reads it
    orphans = t.spark.read.schema("id string, col string").parquet(ws.path("orphan_ids"))
    return {col: orphans.where(F.col("col") == col).select(F.col("id").alias(col))
            for col, _, _ in ID_CHECKS}


def run_ingest_shipments(t: SupplyTables, ws: Workspace) -> dict:
    """Write the clean table and the quarantine straight from the labelling
    plan, and return the row count per reason, counted while writing.

    Labelling is one scan of the fact table joined to the small orphan-id
    sets, so running it once per output costs a scan, while writing a
    labelled copy first would write (and read back) every row twice.
    """
    labelled = labelled_shipments(t.shipments, written_orphans(t, ws))
    clean, valid = observed(labelled.where(F.col("reason").isNull()).drop("reason"),
                            "ingest_valid", F.count(F.lit(1)).alias("valid"))
    clean.write.mode("errorifexists").parquet(ws.path("shipments"))
    rejected, reasons = observed(labelled.where(F.col("reason").isNotNull()), "ingest_rejected",
                                 *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    rejected.write.mode("errorifexists").parquet(ws.path("quarantine"))
    return report("ingest_shipments", **valid.get, **reasons.get)


def ingest_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Every raw shipment row with its reason (null when valid): the clean
    table and the quarantine it was split into."""
    ws = Workspace(spark, "ingest_shipments")
    run_ingest_shipments(tables(spark, root), ws)
    clean = spark.read.parquet(ws.path("shipments")).withColumn(
        "reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(ws.path("quarantine")))


INGEST_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, part_id, project_id, qty,
  CASE WHEN supplier_id IS NULL OR part_id IS NULL OR project_id IS NULL THEN 'null_id'
       WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'orphan_supplier'
       WHEN part_id NOT IN (SELECT part_id FROM parts) THEN 'orphan_part'
       WHEN project_id NOT IN (SELECT project_id FROM projects) THEN 'orphan_project'
  END AS reason
FROM sh
"""


# --- apply_supplier_changes --------------------------------------------------

CHANGE_OPS = ("insert", "update", "delete")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per supplier, the latest valid change by (changed_at, change_id).

    A max over a struct ordered by those two fields: an aggregate with a
    map-side partial step, indifferent to repeated deliveries and to the
    order in which late changes arrive.
    """
    valid = changes.withColumn("op", F.lower("op")).where(F.col("op").isin(*CHANGE_OPS))
    latest = valid.groupBy("supplier_id").agg(F.max(F.struct(
        "changed_at", "change_id", "op", "name", "rating", "city")).alias("_c"))
    return latest.select("supplier_id", "_c.*")


def merged_suppliers(suppliers: DataFrame, latest: DataFrame) -> DataFrame:
    """Suppliers with the latest changes applied: puts replace or add the
    row, deletes remove it, untouched suppliers keep theirs."""
    kept = suppliers.join(latest.select("supplier_id"), "supplier_id", "left_anti")
    puts = latest.where(F.col("op") != "delete").select("supplier_id", "name", "rating", "city")
    return kept.unionByName(puts)


def apply_supplier_changes(spark: SparkSession, root: str) -> DataFrame:
    """The suppliers table after merging the change log."""
    t = tables(spark, root)
    ws = Workspace(spark, "apply_supplier_changes")
    changes = t.supplier_changes.dropDuplicates(["change_id"])
    changes.where(~F.lower("op").isin(*CHANGE_OPS)) \
        .write.mode("errorifexists").parquet(ws.path("quarantine"))
    return ws.write(merged_suppliers(t.suppliers, latest_changes(changes)), "suppliers")


APPLY_SUPPLIER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM supplier_changes WHERE lower(op) IN ('insert', 'update', 'delete')),
e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY supplier_id
                                                 ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM suppliers WHERE supplier_id NOT IN (SELECT supplier_id FROM e)
UNION ALL SELECT supplier_id, name, rating, city FROM e WHERE lower(op) <> 'delete'
"""


# --- validate_supplier_requests ----------------------------------------------

def validate_supplier_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each add-supplier request labelled valid, missing or too_short."""
    return validated_requests(tables(spark, root).supplier_requests)


VALIDATE_SUPPLIER_REQUESTS_SQL = """
WITH r AS (SELECT request_id, name,
                  trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS clean
           FROM supplier_requests)
SELECT request_id,
       CASE WHEN name IS NULL OR name = '' OR name = '0' THEN NULL ELSE clean END AS name_clean,
       CASE WHEN name IS NULL OR name = '' OR name = '0' THEN 'missing'
            WHEN strlen(clean) < 2 THEN 'too_short' ELSE 'valid' END AS status
FROM r
"""


# --- assign_supplier_keys ----------------------------------------------------

def assign_supplier_keys(spark: SparkSession, root: str, digits: int = 4) -> DataFrame:
    """Hash-made supplier ids for every request, flagged when they collide."""
    t = tables(spark, root)
    return keys_with_collisions(t.supplier_requests, t.suppliers, "supplier_id", "S", digits)


ASSIGN_SUPPLIER_KEYS_SQL = """
WITH k AS (SELECT request_id, 'S' || upper(substr(md5(CAST(request_id AS VARCHAR)), 1, 4)) AS supplier_id
           FROM supplier_requests)
SELECT request_id, supplier_id,
       supplier_id IN (SELECT supplier_id FROM suppliers)
       OR count(*) OVER (PARTITION BY supplier_id) > 1 AS collides
FROM k
"""


# --- suppliers_as_of ---------------------------------------------------------

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def suppliers_as_of(spark: SparkSession, root: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The suppliers table with only the changes made up to ``instant`` (by
    ``changed_at``, UTC) merged in: the table as the source had it then,
    however late the changes were loaded."""
    t = tables(spark, root)
    upto = t.supplier_changes.where(F.col("changed_at") <= F.lit(instant))
    return merged_suppliers(t.suppliers, latest_changes(upto))


SUPPLIERS_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM supplier_changes
           WHERE lower(op) IN ('insert', 'update', 'delete')
             AND changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY supplier_id
                                                 ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM suppliers WHERE supplier_id NOT IN (SELECT supplier_id FROM e)
UNION ALL SELECT supplier_id, name, rating, city FROM e WHERE lower(op) <> 'delete'
"""


# --- supplier_change_latency -------------------------------------------------

def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(ts) / 86400).cast("int"))


LATE_AFTER_SECONDS = 3600


def supplier_change_latency(spark: SparkSession, root: str,
                            late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of ``changed_at``: distinct changes, repeated deliveries,
    changes loaded more than ``late_after_seconds`` after they happened, and
    the largest delay in seconds; this sizes the lateness a change stream
    must allow for."""
    changes = tables(spark, root).supplier_changes
    delay = F.unix_micros("loaded_at") - F.unix_micros("changed_at")
    per_change = (changes.groupBy("change_id")
                  .agg(F.count(F.lit(1)).alias("_copies"), F.min("changed_at").alias("changed_at"),
                       F.max(delay).alias("_delay")))
    return (per_change.groupBy(utc_day("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.col("_copies") > 1).alias("repeated"),
                 F.count_if(F.col("_delay") > late_after_seconds * 1_000_000).alias("late"),
                 div_trunc(F.max("_delay"), 1_000_000).alias("max_delay_seconds")))


SUPPLIER_CHANGE_LATENCY_SQL = """
WITH c AS (SELECT change_id, count(*) AS copies, min(changed_at) AS changed_at,
                  max(epoch_us(loaded_at) - epoch_us(changed_at)) AS delay
           FROM supplier_changes GROUP BY change_id)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE copies > 1) AS repeated, count(*) FILTER (WHERE delay > 3600000000) AS late,
       CAST(max(delay) // 1000000 AS BIGINT) AS max_delay_seconds
FROM c GROUP BY 1
"""


# --- request_intake ----------------------------------------------------------

def request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of arrival: add-supplier requests received and how many
    were valid, missing or too short, for watching form-input quality."""
    status = name_status("name")
    return (tables(spark, root).supplier_requests.groupBy(utc_day("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 *[F.count_if(status == s).alias(s) for s in ("valid", "missing", "too_short")]))


REQUEST_INTAKE_SQL = """
WITH r AS (SELECT received_at, name,
                  trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS clean
           FROM supplier_requests),
s AS (SELECT received_at,
             CASE WHEN name IS NULL OR name = '' OR name = '0' THEN 'missing'
                  WHEN strlen(clean) < 2 THEN 'too_short' ELSE 'valid' END AS status FROM r)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'too_short') AS too_short
FROM s GROUP BY 1
"""
