"""The shipment ingest (the two written tables and the counts it reports)
and the foreign-key audit, also on tables without any orphan."""

from collections import Counter

from pyspark.sql import functions as F

from supplyline.plans import ingest
from supplyline.plans.common import tables
from supplyline.session import Workspace
from tests.oracle import data_dir


def test_ingest_counts_and_tables_agree(spark):
    t = tables(spark, data_dir("odd"))
    ws = Workspace(spark, "ingest-test")
    counts = ingest.run_ingest_shipments(t, ws)
    clean = spark.read.parquet(ws.path("shipments"))
    quarantine = spark.read.parquet(ws.path("quarantine"))
    assert clean.columns == ingest.SHIPMENT_COLUMNS
    assert counts["valid"] == clean.count()
    by_reason = Counter(r["reason"] for r in quarantine.collect())
    assert {r: counts[r] for r in ingest.REASONS if counts[r]} == dict(by_reason)
    assert counts["valid"] + sum(by_reason.values()) == t.shipments.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def clean_tables(spark) -> str:
    """Made-up tables where every shipment id exists (padding aside)."""
    from supplyline.sources.tables import PARTS, PROJECTS, SHIPMENTS, SUPPLIERS

    root = f"{spark.sparkContext.getCheckpointDir()}/no-orphans-{Workspace(spark, 'x').root[-8:]}"
    spark.createDataFrame([("S1", "a", 1, "x")], SUPPLIERS).write.parquet(f"{root}/suppliers.parquet")
    spark.createDataFrame([("P1", "b", "red", 2, "y")], PARTS).write.parquet(f"{root}/parts.parquet")
    spark.createDataFrame([("J1", "z")], PROJECTS).write.parquet(f"{root}/projects.parquet")
    spark.createDataFrame([("S1    ", "P1", "J1  ", 5), ("S1", "P1", "J1", None)],
                          SHIPMENTS).write.parquet(f"{root}/shipments.parquet")
    return root


def test_ingest_without_orphans(spark):
    from supplyline.sources.tables import SupplyTables

    ws = Workspace(spark, "ingest-clean")
    counts = ingest.run_ingest_shipments(SupplyTables(spark, clean_tables(spark)), ws)
    assert counts["valid"] == 2 and all(counts[r] == 0 for r in ingest.REASONS)
    assert spark.read.parquet(ws.path("quarantine")).count() == 0


def test_foreign_key_audit_without_orphans(spark):
    from supplyline.plans.audits import audit_foreign_keys_shipments

    assert audit_foreign_keys_shipments(spark, clean_tables(spark)).count() == 0
