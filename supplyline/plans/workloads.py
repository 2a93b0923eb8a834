"""The eight supply workloads: five reads and three table changes.

Each read returns its answer as a DataFrame. Each change writes its new
table(s) to a fresh folder of the shared workspace, never over an input,
and returns what the contract of that change asks to see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import (div_trunc, form_value_ok, load, name_status,
                                          norm_city, strip_form_text, strip_form_value)
from supplyline.operators.keys import assign_unique_keys
from supplyline.plans.common import SHIPMENTS_STRIPPED, observed, report, tables
from supplyline.session import Workspace


def shipment_loads_of(shipments: DataFrame, parts: DataFrame) -> DataFrame:
    """Shipment rows whose part exists, with ``weight`` and 64-bit ``load``."""
    return (shipments.join(parts.select("part_id", "weight"), "part_id")
            .withColumn("load", load("weight", "qty")))


# --- count_parts_in_load_band ------------------------------------------------

def count_parts_in_load_band(spark: SparkSession, root: str, low: int = 5000,
                             high: int = 6000) -> DataFrame:
    """Distinct parts shipped to projects having one shipment whose load is in
    ``[low, high]``; every part of such a project counts, whatever its load."""
    t = tables(spark, root)
    # The qualifying project ids are written first so that the planner sees
    # their true size: when small they are broadcast and the fact table is
    # filtered where it lies, instead of being shuffled by project id.
    qualifying = Workspace(spark, "count_parts_in_load_band").write(
        shipment_loads_of(t.shipments, t.parts)
        .where(F.col("load").between(low, high) & F.col("project_id").isNotNull())
        .select("project_id").distinct(), "qualifying_projects")
    return (t.shipments.join(qualifying, "project_id", "left_semi")
            .agg(F.count_distinct("part_id").alias("part_count")))


# --- swap_city_min_weights ---------------------------------------------------

@dataclass
class TableChange:
    """Where a change wrote its table(s) and what it counted on the way."""
    paths: dict
    figures: dict


def swapped_min_weights(parts: DataFrame, city_a: str, city_b: str) -> DataFrame:
    """Parts of ``city_a`` get ``city_b``'s minimum weight and vice versa;
    both minima come from the table before the change (one-row summary,
    broadcast)."""
    minima = F.broadcast(parts.agg(
        F.min(F.when(F.col("city") == city_a, F.col("weight"))).alias("_min_a"),
        F.min(F.when(F.col("city") == city_b, F.col("weight"))).alias("_min_b")))
    return (parts.crossJoin(minima)
            .withColumn("weight", F.when(F.col("city") == city_a, F.col("_min_b"))
                        .when(F.col("city") == city_b, F.col("_min_a"))
                        .otherwise(F.col("weight")))
            .select(parts.columns))


def run_swap_city_min_weights(spark: SparkSession, root: str, city_a: str, city_b: str,
                              ws: Workspace) -> TableChange:
    t = tables(spark, root)
    new, obs = observed(swapped_min_weights(t.parts, city_a, city_b), "swap",
                        F.count_if(F.col("city").isin(city_a, city_b)).alias("matched"))
    new.write.mode("errorifexists").parquet(ws.path("parts"))
    return TableChange({"parts": ws.path("parts")},
                       report("swap_city_min_weights", **obs.get))


def swap_city_min_weights(spark: SparkSession, root: str, city_a: str = "Рим",
                          city_b: str = "Париж") -> DataFrame:
    """The parts table after the weight swap, read back from its new location."""
    change = run_swap_city_min_weights(spark, root, city_a, city_b,
                                       Workspace(spark, "swap_city_min_weights"))
    return spark.read.parquet(change.paths["parts"])


SWAP_CITY_MIN_WEIGHTS_SQL = """
WITH m AS (SELECT min(weight) FILTER (WHERE city = 'Рим') AS min_a,
                  min(weight) FILTER (WHERE city = 'Париж') AS min_b FROM parts)
SELECT part_id, name, color,
       CASE WHEN city = 'Рим' THEN min_b WHEN city = 'Париж' THEN min_a ELSE weight END AS weight,
       city
FROM parts, m
"""


# --- parts_below_half_peak ---------------------------------------------------

def part_peaks(spark: SparkSession, root: str, city: str) -> DataFrame:
    """Per part: ``peak`` load over rows from suppliers of ``city`` and
    ``lowest`` load over all its rows.

    Quantities are first reduced per (part, supplier), so the hot supplier
    ships one row per part instead of one per shipment; only then are the
    part's weight and the supplier's city attached.
    """
    t = tables(spark, root)
    ends = [load("weight", "_least"), load("weight", "_most")]  # a negative weight swaps them
    per_pair = (t.shipments.where(F.col("part_id").isNotNull()).groupBy("part_id", "supplier_id")
                .agg(F.min("qty").alias("_least"), F.max("qty").alias("_most"))
                .join(t.parts.select("part_id", "weight"), "part_id")
                .withColumn("_max", F.greatest(*ends)).withColumn("_min", F.least(*ends)))
    in_city = (t.suppliers.where(F.col("city") == city)
               .select("supplier_id", F.lit(True).alias("_in_city")))
    return (per_pair.join(in_city, "supplier_id", "left")
            .groupBy("part_id")
            .agg(F.max(F.when(F.col("_in_city"), F.col("_max"))).alias("peak"),
                 F.min("_min").alias("lowest")))


def parts_below_half_peak(spark: SparkSession, root: str, city: str = "Париж") -> DataFrame:
    """Parts with a shipment whose load is at most half (truncated) of the
    part's peak load from suppliers of ``city``."""
    t = tables(spark, root)
    hits = (part_peaks(spark, root, city)
            .where(F.col("peak").isNotNull() & (F.col("lowest") <= div_trunc("peak", 2))))
    return t.parts.join(hits.select("part_id"), "part_id", "left_semi")


PARTS_BELOW_HALF_PEAK_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
l AS (SELECT s.supplier_id, s.part_id, CAST(p.weight AS BIGINT) * s.qty AS load
      FROM sh s JOIN parts p ON p.part_id = s.part_id),
pk AS (SELECT l.part_id, max(l.load) AS peak FROM l JOIN suppliers su ON su.supplier_id = l.supplier_id
       WHERE su.city = 'Париж' GROUP BY l.part_id)
SELECT p.* FROM parts p
WHERE EXISTS (SELECT 1 FROM pk JOIN l ON l.part_id = pk.part_id
              WHERE pk.part_id = p.part_id AND pk.peak IS NOT NULL
                AND l.load <= CAST(trunc(pk.peak / 2) AS BIGINT))
"""


# --- suppliers_of_city_parts -------------------------------------------------

def suppliers_of_city_parts(spark: SparkSession, root: str, city: str = "Париж") -> DataFrame:
    """Suppliers of any part used by a project whose normalised city matches."""
    t = tables(spark, root)
    projects = t.projects.where(norm_city("city") == norm_city(F.lit(city))).select("project_id")
    # each hop works on distinct id pairs, reduced map-side before its shuffle
    project_parts = (t.shipments.where(F.col("part_id").isNotNull())
                     .select("project_id", "part_id").distinct())
    target_parts = project_parts.join(projects, "project_id", "left_semi").select("part_id").distinct()
    supplier_parts = (t.shipments.where(F.col("supplier_id").isNotNull() & F.col("part_id").isNotNull())
                      .select("supplier_id", "part_id").distinct())
    shippers = supplier_parts.join(target_parts, "part_id", "left_semi").select("supplier_id").distinct()
    return t.suppliers.join(shippers, "supplier_id", "left_semi")


# --- suppliers_of_small_projects ---------------------------------------------

def project_sizes(shipments: DataFrame) -> DataFrame:
    """Distinct non-null parts per non-null project id."""
    return (shipments.where(F.col("project_id").isNotNull())
            .groupBy("project_id").agg(F.count_distinct("part_id").alias("parts")))


def small_projects(project_parts: DataFrame, max_parts: int, ws: Workspace) -> DataFrame:
    """Ids of the projects with at most ``max_parts`` distinct parts.

    Each part sets one of 64 bits by its hash, so more bits than ``max_parts``
    prove a project large, at the price of one number per project. Only the
    parts of the others are compared with each other.
    """
    bit = F.when(F.col("part_id").isNotNull(), F.expr("shiftleft(1L, CAST(pmod(xxhash64(part_id), 64) AS INT))"))
    bits = project_parts.where("project_id IS NOT NULL").groupBy("project_id").agg(F.bit_count(F.bit_or(bit)).alias("bits"))
    few = ws.write(bits.where(F.coalesce("bits", F.lit(0)) <= max_parts).select("project_id"), "few_bits")
    sizes = project_sizes(project_parts.join(few, "project_id", "left_semi"))
    return ws.write(sizes.where(F.col("parts") <= max_parts).select("project_id"), "small_projects")


def suppliers_of_only(suppliers: DataFrame, supplier_projects: DataFrame, projects: DataFrame) -> DataFrame:
    """Suppliers with a row in ``supplier_projects`` and none there for a project outside ``projects``; null is no project."""
    marked = supplier_projects.where("supplier_id IS NOT NULL").join(projects.withColumn("_in", F.lit(True)), "project_id", "left")
    only = marked.groupBy("supplier_id").agg(F.bool_and(F.col("project_id").isNull() | F.col("_in").isNotNull()).alias("_only"))
    return suppliers.join(only.where("_only"), "supplier_id", "left_semi")


def suppliers_of_small_projects(spark: SparkSession, root: str, max_parts: int = 3) -> DataFrame:
    """Active suppliers none of whose shipments goes to a project with more
    than ``max_parts`` distinct parts."""
    t = tables(spark, root)
    small = small_projects(t.shipments, max_parts, Workspace(spark, "suppliers_of_small_projects"))
    return suppliers_of_only(t.suppliers, t.shipments.select("supplier_id", "project_id"), small)


# --- shipments_over_threshold ------------------------------------------------

def shipments_over_threshold(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Per supplier, shipment rows with ``qty > threshold`` (0 when none).

    Counted before the join, so the hot supplier is reduced map-side and the
    join sees one row per supplier.
    """
    threshold = max(int(threshold), 0)
    t = tables(spark, root)
    counts = (t.shipments.where(F.col("qty") > threshold)
              .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n")))
    return (t.suppliers.select("supplier_id").join(counts, "supplier_id", "left")
            .select("supplier_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("shipment_count"))
            .orderBy("supplier_id"))


SHIPMENTS_OVER_THRESHOLD_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT su.supplier_id, count(s.supplier_id) AS shipment_count
FROM suppliers su LEFT JOIN sh s ON s.supplier_id = su.supplier_id AND s.qty > 100
GROUP BY su.supplier_id ORDER BY su.supplier_id
"""


# --- add_suppliers_from_template ---------------------------------------------

def supplier_activity(suppliers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Suppliers with ``activity``: their shipment rows, 0 when none."""
    counts = shipments.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n"))
    return (suppliers.join(counts, "supplier_id", "left")
            .withColumn("activity", F.coalesce("_n", F.lit(0)).cast("bigint")).drop("_n"))


def least_active_template(suppliers: DataFrame, shipments: DataFrame) -> DataFrame:
    """The one supplier with the fewest shipment rows, ties to the lowest id."""
    return (supplier_activity(suppliers, shipments)
            .orderBy(F.col("activity"), F.col("supplier_id")).limit(1)
            .select("supplier_id", "rating", "city"))


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``name_clean`` and ``status`` (valid, missing, too_short)."""
    status = name_status("name")
    return requests.select(
        "request_id",
        F.when(status == "missing", F.lit(None).cast("string"))
        .otherwise(strip_form_text("name")).alias("name_clean"),
        status.alias("status"))


def run_add_suppliers_from_template(spark: SparkSession, root: str, ws: Workspace,
                                    digits: int = 5) -> TableChange:
    t = tables(spark, root)
    template = ws.write(least_active_template(t.suppliers, t.shipments), "template")
    if template.isEmpty():
        raise ValueError("the suppliers table is empty: there is no template to copy")
    labelled = ws.write(validated_requests(t.supplier_requests), "requests_labelled")
    labelled.where(F.col("status") != "valid").write.parquet(ws.path("quarantine"))
    accepted = labelled.where(F.col("status") == "valid")
    keys = assign_unique_keys(spark, accepted.select("request_id"),
                              t.suppliers.select("supplier_id"), ws,
                              prefix="S", digits=digits)
    new_rows = (accepted.join(keys, "request_id")
                .crossJoin(F.broadcast(template.select(F.col("rating").alias("_r"),
                                                       F.col("city").alias("_c"))))
                .select("request_id", "supplier_id", F.col("name_clean").alias("name"),
                        F.coalesce("_r", F.lit(0)).alias("rating"),
                        F.coalesce("_c", F.lit("")).alias("city")))
    new_rows = ws.write(new_rows, "new_suppliers")
    clash = new_rows.join(t.suppliers.select("supplier_id"), "supplier_id", "left_semi")
    if not clash.isEmpty():
        raise RuntimeError("a new supplier id collides with an existing one")
    (t.suppliers.unionByName(new_rows.drop("request_id"))
     .write.mode("errorifexists").parquet(ws.path("suppliers")))
    return TableChange({"new_suppliers": ws.path("new_suppliers"),
                        "suppliers": ws.path("suppliers"),
                        "quarantine": ws.path("quarantine")}, {})


def add_suppliers_from_template(spark: SparkSession, root: str) -> DataFrame:
    """New supplier rows made from valid add-supplier requests."""
    change = run_add_suppliers_from_template(spark, root,
                                             Workspace(spark, "add_suppliers_from_template"))
    return spark.read.parquet(change.paths["new_suppliers"])


# --- delete_lightest_part ----------------------------------------------------

def lightest_part_candidates(parts: DataFrame, shipments: DataFrame, projects: DataFrame,
                             city: str) -> DataFrame:
    """Parts shipped to a project whose stored city equals ``city`` exactly."""
    used = shipments.join(projects.where(F.col("city") == city).select("project_id"),
                          "project_id", "left_semi").select("part_id")
    return parts.join(used, "part_id", "left_semi")


def lightest_first() -> list:
    """Lightest first, unknown weights last, ties to the lowest part id."""
    return [F.asc_nulls_last("weight"), F.asc("part_id")]


def run_delete_lightest_part(spark: SparkSession, root: str, city: str | None,
                             ws: Workspace) -> TableChange:
    t = tables(spark, root)
    arg = strip_form_value(city)
    if not form_value_ok(arg):
        return TableChange({}, report("delete_lightest_part", rejected=True))
    victim = ws.write(lightest_part_candidates(t.parts, t.shipments, t.projects, arg)
                      .orderBy(*lightest_first()).limit(1).select("part_id", "weight"), "victim")
    one = F.broadcast(victim.select(F.col("part_id").alias("_victim")))
    kept, obs = observed(t.shipments.join(one, F.col("part_id") == F.col("_victim"), "left"),
                         "removed", F.count("_victim").alias("shipments_removed"))
    kept.where(F.col("_victim").isNull()).drop("_victim") \
        .write.mode("errorifexists").parquet(ws.path("shipments"))
    removed = obs.get["shipments_removed"]
    t.parts.join(one, F.col("part_id") == F.col("_victim"), "left_anti") \
        .write.mode("errorifexists").parquet(ws.path("parts"))
    victim.withColumn("shipments_removed", F.lit(removed).cast("bigint")) \
        .write.mode("errorifexists").parquet(ws.path("removed"))
    return TableChange({k: ws.path(k) for k in ("shipments", "parts", "removed")},
                       report("delete_lightest_part", shipments_removed=removed))


def delete_lightest_part(spark: SparkSession, root: str, city: str | None = "Рим") -> DataFrame:
    """The removed part (zero or one row) with how many shipments went with it."""
    ws = Workspace(spark, "delete_lightest_part")
    change = run_delete_lightest_part(spark, root, city, ws)
    if "removed" not in change.paths:
        return spark.createDataFrame([], "part_id string, weight int, shipments_removed bigint")
    return spark.read.parquet(change.paths["removed"])
