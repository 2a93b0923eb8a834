"""Cheap sizing answers with bounded error, for planning at scale.

Distinct counts use HyperLogLog sketches merged across map tasks
(DataSketches ``hll_sketch_agg``); quantiles use Spark's Greenwald-Khanna summary
(``percentile_approx``), whose answer is always a value from the data.
Heavy hitters are counted exactly: the count per supplier is reduced
map-side, so it costs one pass and a shuffle of one row per supplier per
task, and its error (zero) is inside any stated bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import load
from supplyline.plans.common import SHIPMENTS_STRIPPED, tables

QUANTILE_PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_project_sizes(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct parts per project (relative standard error ``rsd`` at most).

    A DataSketches sketch is as small as the project it counts, and a task keeps
    few at a time: it sorts its rows by project when there are many projects.
    """
    lg_k = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    sh = tables(spark, root).shipments
    return (sh.where(F.col("project_id").isNotNull())
            .groupBy("project_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("part_id", lg_k)).alias("approx_parts")))


def approx_load_quantiles(spark: SparkSession, root: str,
                          probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
                          accuracy: int = 10000) -> DataFrame:
    """One row per probability with a load whose rank is within 1/accuracy
    of it (null when there are no loads)."""
    t = tables(spark, root)
    loads = (t.shipments.join(t.parts.select("part_id", "weight"), "part_id")
             .select(load("weight", "qty").alias("load")).where(F.col("load").isNotNull()))
    summary = loads.agg(F.percentile_approx("load", list(probabilities), accuracy).alias("_q"))
    return (summary.select(F.posexplode(F.array(*[F.lit(p) for p in probabilities])).alias("_i", "p"),
                           "_q")
            .select("p", F.element_at("_q", F.col("_i") + 1).cast("bigint").alias("load")))


def approx_distinct_pairs(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct suppliers, parts, projects and supplier-part pairs.

    Each count is an Apache DataSketches HLL sketch with ``2^lg_k``
    registers (``hll_sketch_agg``): a relative standard error of
    ``1.04 / 2^(lg_k / 2)``, 0.41 % at the default 16, so a 2 % bound holds
    with a wide margin, and small counts are exact. The sketch is one binary
    aggregation buffer per task (merged after the shuffle), so it does not
    widen the generated code the way a register-per-field sketch does.
    Pairs are sketched by a 64-bit hash of the two ids.
    """
    sh = tables(spark, root).shipments
    pair = F.when(F.col("supplier_id").isNotNull() & F.col("part_id").isNotNull(),
                  F.xxhash64("supplier_id", "part_id"))

    def estimate(c, name: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(name)

    return sh.agg(estimate(F.col("supplier_id"), "suppliers"), estimate(F.col("part_id"), "parts"),
                  estimate(F.col("project_id"), "projects"), estimate(pair, "pairs"))


def heavy_hitter_suppliers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Suppliers holding at least ``share`` of all shipment rows."""
    sh = tables(spark, root).shipments
    total = sh.agg(F.count(F.lit(1))).scalar()
    return (sh.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("approx_rows"))
            .where(F.col("approx_rows") >= total * F.lit(share)))


# Exact answers the estimates are judged against.
PROJECT_SIZES_EXACT_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT project_id, count(DISTINCT part_id) AS parts FROM sh
WHERE project_id IS NOT NULL GROUP BY project_id
"""

LOADS_EXACT_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT CAST(p.weight AS BIGINT) * s.qty AS load FROM sh s JOIN parts p ON p.part_id = s.part_id
WHERE p.weight IS NOT NULL AND s.qty IS NOT NULL
"""

DISTINCT_PAIRS_EXACT_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT count(DISTINCT supplier_id) AS suppliers, count(DISTINCT part_id) AS parts,
       count(DISTINCT project_id) AS projects,
       (SELECT count(*) FROM (SELECT DISTINCT supplier_id, part_id FROM sh
                              WHERE supplier_id IS NOT NULL AND part_id IS NOT NULL)) AS pairs
FROM sh
"""

SUPPLIER_ROWS_EXACT_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, count(*) AS n, (SELECT count(*) FROM sh) AS total FROM sh
WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""
