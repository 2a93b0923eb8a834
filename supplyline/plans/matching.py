"""Records that mean the same thing though they are written differently.

Names and cities are typed by people: with other case, outer blanks, composed
or decomposed letters, a typing error. These jobs give such values one form and
carry the result through the tables that use them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import composed, name_status, strip_form_text, strip_id
from supplyline.plans.common import report, tables
from supplyline.session import Workspace
from supplyline.sources.tables import SupplyTables

CITY_TABLES = {"suppliers": "supplier_id", "parts": "part_id", "projects": "project_id"}


# --- standardize_cities ------------------------------------------------------

def standard_cities(cities: DataFrame, ws: Workspace) -> DataFrame:
    """Each stored spelling in ``cities`` (one column, ``city``) with the ``standard`` one of its city.

    Spellings that differ in case, outer blanks or Unicode form are one city; the
    most frequent tidy spelling is its standard, ties go to the lowest. Spellings
    without any character but blanks are left out. Works on distinct spellings.
    """
    stored = cities.where("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("n"))
    tidy = ws.write(stored.withColumn("tidy", strip_form_text(composed("city"))).where("tidy <> ''"), "spellings")
    votes = tidy.groupBy("tidy").agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("votes"), F.col("tidy").alias("standard")))
    chosen = votes.groupBy(F.lower("tidy").alias("same")).agg(best.alias("best")).select("same", "best.standard")
    return ws.write(tidy.join(chosen, F.lower("tidy") == F.col("same")).select("city", "standard"), "standard_cities")


def run_standardize_cities(t: SupplyTables, ws: Workspace) -> dict[str, DataFrame]:
    """Write the three tables with standard cities; all other columns stay as they are."""
    stored = {name: t.read(name) for name in CITY_TABLES}
    standard = standard_cities(reduce(DataFrame.union, [df.select("city") for df in stored.values()]), ws)
    return {name: ws.write(df.join(standard, "city", "left").withColumn("city", F.col("standard")).select(df.columns), name)
            for name, df in stored.items()}


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    """One spelling for each city across suppliers, parts and projects, so that exact matches find all its rows."""
    written = run_standardize_cities(tables(spark, root), Workspace(spark, "standardize_cities"))
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), F.col(CITY_TABLES[name]).alias("id"), "city")
                                          for name, df in written.items()])


# --- merge_duplicate_suppliers -----------------------------------------------

def same_text(c: str) -> Column:
    """A form in which typed texts agree whatever their case, outer blanks and Unicode form; null if nothing is left."""
    return F.nullif(strip_form_text(F.lower(composed(c))), F.lit(""))


def duplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Suppliers that are registered under a lower id too (equal name and city), with that lowest id as ``survivor_id``."""
    known = suppliers.select(strip_id("supplier_id").alias("supplier_id"), same_text("name").alias("_name"), same_text("city").alias("_city"))
    first = (known.where("_name IS NOT NULL AND _city IS NOT NULL").groupBy("_name", "_city")
             .agg(F.min("supplier_id").alias("survivor_id"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return known.join(first, ["_name", "_city"]).where("supplier_id <> survivor_id").select("supplier_id", "survivor_id")


def run_merge_duplicate_suppliers(t: SupplyTables, ws: Workspace) -> DataFrame:
    """Write suppliers without the merged ones and all shipments under the surviving ids; return the merged ids."""
    merged = ws.write(duplicate_suppliers(t.suppliers), "merged")
    gone = merged.select("supplier_id")
    ws.write(t.suppliers.join(gone, strip_id(t.suppliers["supplier_id"]) == gone["supplier_id"], "left_anti"), "suppliers")
    moved = t.shipments.join(merged, "supplier_id", "left").withColumn("supplier_id", F.coalesce("survivor_id", "supplier_id"))
    ws.write(moved.select(t.shipments.columns), "shipments")
    report("merge_duplicate_suppliers", merged=merged.count())
    return merged


def merge_duplicate_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier with the id that stands for it from now on, and how many shipments moved there."""
    t = tables(spark, root)
    merged = run_merge_duplicate_suppliers(t, Workspace(spark, "merge_duplicate_suppliers"))
    moved = t.shipments.join(merged, "supplier_id", "left_semi").groupBy("supplier_id").agg(F.count("*").alias("moved"))
    suppliers = t.suppliers.select(strip_id("supplier_id").alias("supplier_id"))
    return suppliers.join(merged, "supplier_id", "left").join(moved, "supplier_id", "left").select(
        "supplier_id", F.coalesce("survivor_id", "supplier_id").alias("survivor_id"), F.coalesce("moved", F.lit(0)).alias("shipments_moved"))


# --- screen_supplier_requests ------------------------------------------------

LEAST_SIMILAR = 5  # characters from which a typing error is told from another name


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (``name``, ``other``), both ways, of distinct names that one typing error turns into each other.

    An error inserts, deletes or replaces one character. Two such names are equal
    once a character is left out of one or both, so only names that share such a
    remainder meet. A remainder belongs to few distinct names however many there are.
    Remainders take many times the space of the names: they and the names are hashes
    here, and never sent to all tasks at once. The names that meet are compared in full.
    """
    long, size = names.where(F.char_length("name") >= LEAST_SIMILAR).withColumn("_key", F.xxhash64("name")), F.char_length("name")
    cut = F.transform(F.sequence(F.lit(1), size),
                      lambda i: F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))))
    rests = long.select("_key", F.explode(F.array_distinct(F.array_append(cut, F.col("_key")))).alias("rest"))
    others = rests.withColumnRenamed("_key", "_other")
    met = rests.join(others.hint("merge"), "rest").select("_key", "_other").distinct()
    other = long.select(F.col("_key").alias("_other"), F.col("name").alias("other"))
    return (met.join(long.hint("merge"), "_key").join(other.hint("merge"), "_other")
            .where(F.levenshtein("name", "other", 1) == 1).select("name", "other"))


def screened_requests(requests: DataFrame, suppliers: DataFrame, ws: Workspace) -> DataFrame:
    """``requests`` with ``status`` and the ``supplier_id`` of the supplier that has the same or a similar name."""
    usable = F.when(name_status("name") == "valid", same_text("name"))
    asked = ws.write(requests.withColumn("_status", name_status("name")).withColumn("_same", usable), "readable")
    arrival = F.struct("received_at", "request_id")
    names = ws.write(
        suppliers.select(same_text("name").alias("name"), strip_id("supplier_id").alias("supplier_id"))
        .unionByName(asked.select(F.col("_same").alias("name"), arrival.alias("asked")), allowMissingColumns=True)
        .where("name IS NOT NULL").groupBy("name").agg(F.min("supplier_id").alias("_owner"), F.min("asked").alias("_first")), "names")
    near = (similar_names(names.select("name")).join(names.withColumnRenamed("name", "other"), "other")
            .groupBy("name").agg(F.min("_owner").alias("_near_owner"), F.min("_first").alias("_near_first")))
    judged = asked.join(names.join(near, "name", "left").withColumnRenamed("name", "_same"), "_same", "left")
    status = (F.when(F.col("_status") != "valid", F.col("_status"))
              .when(F.col("_owner").isNotNull(), "known")
              .when(F.col("_first") < arrival, "repeated")
              .when(F.col("_near_owner").isNotNull() | (F.col("_near_first") < arrival), "similar")
              .otherwise("new"))
    owner = F.when(F.col("status") == "known", F.col("_owner")).when(F.col("status") == "similar", F.col("_near_owner"))
    return judged.withColumn("status", status).withColumn("supplier_id", owner).select(*requests.columns, "status", "supplier_id")


def screen_supplier_requests(spark: SparkSession, root: str) -> DataFrame:
    """Sort add-supplier requests before any is added; new and similar ones are written to tables of their own."""
    t, ws = tables(spark, root), Workspace(spark, "screen_supplier_requests")
    screened = ws.write(screened_requests(t.supplier_requests, t.suppliers, ws), "screened")
    ws.write(screened.where("status = 'new'").select(t.supplier_requests.columns), "new_requests")
    ws.write(screened.where("status = 'similar'"), "for_review")
    return screened.select("request_id", "status", "supplier_id")
