"""Subquery-shaped supplier questions, set operations and computed columns.

Membership tests become semi and anti joins, ``ANY``/``ALL`` become
comparisons with a one-row summary, division becomes a count per
candidate, and a one-value subquery becomes Spark's scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators.relational import compare_all, compare_any, divide, single_value
from supplyline.plans.common import SHIPMENTS_STRIPPED, tables
from supplyline.session import Workspace


# --- suppliers_shipping_part -------------------------------------------------

def suppliers_shipping_part(spark: SparkSession, root: str, part_id: str = "P1") -> DataFrame:
    """Suppliers with at least one shipment of ``part_id``."""
    t = tables(spark, root)
    shippers = t.shipments_with_id("part_id", part_id).select("supplier_id").distinct()
    return t.suppliers.join(shippers, "supplier_id", "left_semi").select("supplier_id", "name")


# --- suppliers_covering_project_parts ----------------------------------------

def suppliers_covering_project_parts(spark: SparkSession, root: str,
                                     project_id: str = "J3") -> DataFrame:
    """Suppliers who ship every part that ``project_id`` uses (division)."""
    t = tables(spark, root)
    divisor = t.shipments_with_id("project_id", project_id).select("part_id")
    return divide(t.suppliers.select("supplier_id", "name"), t.shipments, divisor,
                  "supplier_id", "part_id")


# --- suppliers_in_city_of ----------------------------------------------------

def suppliers_in_city_of(spark: SparkSession, root: str, supplier_id: str = "S1") -> DataFrame:
    """Suppliers in exactly the same city as ``supplier_id``."""
    sup = tables(spark, root).suppliers
    city = single_value(sup.where(F.col("supplier_id") == supplier_id).select("city"))
    return sup.where(F.col("city") == city).select("supplier_id", "name", "city")


# --- supplier_max_qty --------------------------------------------------------

def supplier_max_qty(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier with the largest qty among its shipments (null if none)."""
    t = tables(spark, root)
    peak = t.shipments.groupBy("supplier_id").agg(F.max("qty").alias("max_qty"))
    return t.suppliers.join(peak, "supplier_id", "left").select("supplier_id", "name", "max_qty")


# --- suppliers_rating_above_any / _all ---------------------------------------

def suppliers_rating_above_any(spark: SparkSession, root: str, city: str = "Париж") -> DataFrame:
    """Suppliers rated above at least one supplier of ``city``."""
    sup = tables(spark, root).suppliers
    return compare_any(sup, "rating", ">", sup.where(F.col("city") == city), "rating") \
        .select("supplier_id", "rating")


SUPPLIERS_RATING_ABOVE_ANY_SQL = """
SELECT supplier_id, rating FROM suppliers s
WHERE EXISTS (SELECT 1 FROM suppliers c WHERE c.city = 'Париж' AND s.rating > c.rating)
"""


def suppliers_rating_above_all(spark: SparkSession, root: str, city: str = "Париж") -> DataFrame:
    """Suppliers rated above every supplier of ``city`` (SQL ``ALL`` rules)."""
    sup = tables(spark, root).suppliers
    return compare_all(sup, "rating", ">", sup.where(F.col("city") == city), "rating") \
        .select("supplier_id", "rating")


SUPPLIERS_RATING_ABOVE_ALL_SQL = """
SELECT supplier_id, rating FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM suppliers c WHERE c.city = 'Париж'
                  AND (s.rating <= c.rating OR s.rating IS NULL OR c.rating IS NULL))
"""


# --- set operations ----------------------------------------------------------

def cities_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cities of parts or suppliers, exactly as stored."""
    t = tables(spark, root)
    return t.parts.select("city").union(t.suppliers.select("city")).distinct()


CITIES_UNION_SQL = "SELECT city FROM parts UNION SELECT city FROM suppliers"


def cities_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cities holding both a project and a stored part."""
    t = tables(spark, root)
    return t.projects.select("city").intersect(t.parts.select("city"))


CITIES_INTERSECT_SQL = "SELECT city FROM projects INTERSECT SELECT city FROM parts"


def cities_except(spark: SparkSession, root: str) -> DataFrame:
    """Distinct part cities where no supplier is located."""
    t = tables(spark, root)
    return t.parts.select("city").subtract(t.suppliers.select("city"))


CITIES_EXCEPT_SQL = "SELECT city FROM parts EXCEPT SELECT city FROM suppliers"


# --- supplier_labels ---------------------------------------------------------

SUPPLIER_KIND = "Поставщик"  # the constant type label ("supplier" in Russian)


def supplier_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels: ``name (id)``, the upper-cased name and a type column."""
    sup = tables(spark, root).suppliers
    return sup.select("supplier_id",
                      F.concat("name", F.lit(" ("), "supplier_id", F.lit(")")).alias("full_name"),
                      F.upper("name").alias("upper_name"),
                      F.lit(SUPPLIER_KIND).alias("kind"))


SUPPLIER_LABELS_SQL = """
SELECT supplier_id, name || ' (' || supplier_id || ')' AS full_name, upper(name) AS upper_name,
       'Поставщик' AS kind FROM suppliers
"""


# --- stamp_shipments_with_date -----------------------------------------------

def dated_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with the run date (session time zone), one value per run."""
    return shipments.withColumn("snapshot_date", F.current_date())


def stamp_shipments_with_date(spark: SparkSession, root: str) -> DataFrame:
    """A dated snapshot of shipments, written under ``snapshot_date=<date>``."""
    ws = Workspace(spark, "stamp_shipments_with_date")
    (dated_shipments(tables(spark, root).shipments)
     .write.mode("errorifexists").partitionBy("snapshot_date").parquet(ws.path("snapshots")))
    return (spark.read.parquet(ws.path("snapshots"))
            .select("supplier_id", "part_id", "project_id", "qty",
                    F.col("snapshot_date").cast("date").alias("snapshot_date")))


STAMP_SHIPMENTS_WITH_DATE_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, part_id, project_id, qty, current_date AS snapshot_date FROM sh
"""
