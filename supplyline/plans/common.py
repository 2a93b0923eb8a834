"""Helpers shared by the job modules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from supplyline.sources.tables import SupplyTables

log = logging.getLogger("supplyline")

# Reference SQL fragment: the shipments table with its id padding removed.
SHIPMENTS_STRIPPED = (
    "sh AS (SELECT rtrim(supplier_id, ' ') AS supplier_id, rtrim(part_id, ' ') AS part_id, "
    "rtrim(project_id, ' ') AS project_id, qty FROM shipments)"
)


def tables(spark: SparkSession, root: str) -> SupplyTables:
    return SupplyTables(spark, root)


def observed(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, Observation]:
    """Attach metrics that are collected while ``df`` is written, in the same pass."""
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def report(job: str, **figures) -> dict:
    """Log a job's figures (rows matched, written, removed ...) and return them."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in figures.items()))
    return figures
