"""Shipments that are set aside, or released again, as more becomes known about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.plans.common import tables
from supplyline.plans.ingest import SHIPMENT_COLUMNS, latest_changes, merged_suppliers, written_orphans
from supplyline.session import Workspace
from supplyline.sources.tables import SupplyTables


# --- revalidate_shipments ----------------------------------------------------

def run_revalidate_shipments(t: SupplyTables, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Merge the supplier changes, judge every shipment before and after, and write those valid afterwards and the rest.

    Nearly all shipments name suppliers that exist before and after. Only the
    ids of the others are looked up, so the fact table is joined with short lists.
    """
    merged = ws.write(merged_suppliers(t.suppliers, latest_changes(t.supplier_changes)), "suppliers")
    steady = t.suppliers.select("supplier_id").join(merged, "supplier_id", "left_semi")
    unusual = written_orphans(t, ws, {"supplier_id": steady, "part_id": t.parts.select("part_id"), "project_id": t.projects.select("project_id")})
    suppliers = unusual["supplier_id"]
    for state, table in (("_before", t.suppliers), ("_after", merged)):
        exists = table.select("supplier_id", F.lit(True).alias(state))
        suppliers = suppliers.join(exists, "supplier_id", "left").withColumn(state, F.coalesce(state, F.lit(False)))
    judged = t.shipments.join(ws.write(suppliers, "changed_suppliers"), "supplier_id", "left")
    for col in ("part_id", "project_id"):
        judged = judged.join(unusual[col].withColumn(f"_no_{col}", F.lit(True)), col, "left")
    named = F.col("supplier_id").isNotNull() & F.col("part_id").isNotNull() & F.col("project_id").isNotNull()
    sound = named & F.col("_no_part_id").isNull() & F.col("_no_project_id").isNull()
    before, after = (sound & F.coalesce(state, F.lit(True)) for state in ("_before", "_after"))
    outcome = F.when(before & after, "kept").when(after, "released").when(before, "withdrawn").otherwise("held")
    judged = judged.select(*SHIPMENT_COLUMNS, outcome.alias("outcome"))
    valid = F.col("outcome").isin("kept", "released")
    return ws.write(judged.where(valid), "shipments"), ws.write(judged.where(~valid), "quarantine")


def revalidate_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment with its outcome once the supplier changes are merged: kept, released, withdrawn or held."""
    clean, quarantine = run_revalidate_shipments(tables(spark, root), Workspace(spark, "revalidate_shipments"))
    return clean.unionByName(quarantine)


# --- quarantine_outsized_shipments -------------------------------------------

FACTOR = 20


def usual_quantities(shipments: DataFrame) -> DataFrame:
    """The lower median of each part's positive quantities.

    Quantities are counted first: a part has at most as many different ones as a
    16-bit number has values, however often it is shipped.
    """
    counts = shipments.where("part_id IS NOT NULL AND qty > 0").groupBy("part_id", "qty").agg(F.count("*").alias("n"))
    part = Window.partitionBy("part_id")
    running = F.sum("n").over(part.orderBy("qty"))
    reached = counts.withColumn("_upto", running).withColumn("_all", F.sum("n").over(part)).where("2 * _upto >= _all")
    return reached.groupBy("part_id").agg(F.min("qty").alias("usual_qty"))


def quarantine_outsized_shipments(spark: SparkSession, root: str, factor: int = FACTOR) -> DataFrame:
    """Shipments of at least ``factor`` times their part's usual quantity; they and all others are written apart."""
    t, ws = tables(spark, root), Workspace(spark, "quarantine_outsized_shipments")
    usual = ws.write(usual_quantities(t.shipments), "usual_quantities")
    judged = t.shipments.join(usual, "part_id", "left").select(*SHIPMENT_COLUMNS, "usual_qty")
    outsized = F.coalesce((F.col("qty") > 0) & (F.col("qty").cast("long") >= factor * F.col("usual_qty").cast("long")), F.lit(False))
    ws.write(judged.where(~outsized).select(SHIPMENT_COLUMNS), "shipments")
    return ws.write(judged.where(outsized), "quarantine")
