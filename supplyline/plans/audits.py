"""Data-quality audits of the supply tables.

Foreign-key checks first reduce the fact table to its distinct ids of all
three reference columns in one scan (a partial aggregate, so a hot id
costs one row per map task), compare those with the dimension keys, and only then touch shipment rows again through
the usually tiny set of orphan ids, which adaptive execution broadcasts
when it measures small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators.audits import (check_violations, not_null_violations,
                                         orphan_keys_by_column, primary_key_violations,
                                         repeated_values)
from supplyline.plans.common import SHIPMENTS_STRIPPED, tables
from supplyline.sources.tables import SupplyTables

SHIPMENT_KEY = ["supplier_id", "part_id", "project_id"]
# (constraint, shipment column, dimension table, dimension key)
FOREIGN_KEYS = [("supplier", "supplier_id", "suppliers", "supplier_id"),
                ("part", "part_id", "parts", "part_id"),
                ("project", "project_id", "projects", "project_id")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- audit_not_null ----------------------------------------------------------

REQUIRED = [("suppliers", "supplier_id", ["name", "city"]),
            ("parts", "part_id", ["weight", "city"]),
            ("projects", "project_id", ["city"])]


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """One row per (row, required column) that is null."""
    t = tables(spark, root)
    return _union([not_null_violations(t.read(name), name, key, cols)
                   for name, key, cols in REQUIRED])


AUDIT_NOT_NULL_SQL = """
SELECT 'suppliers' AS table_name, supplier_id AS row_id, 'name' AS column_name FROM suppliers WHERE name IS NULL
UNION ALL SELECT 'suppliers', supplier_id, 'city' FROM suppliers WHERE city IS NULL
UNION ALL SELECT 'parts', part_id, 'weight' FROM parts WHERE weight IS NULL
UNION ALL SELECT 'parts', part_id, 'city' FROM parts WHERE city IS NULL
UNION ALL SELECT 'projects', project_id, 'city' FROM projects WHERE city IS NULL
"""


# --- audit_unique_shipments --------------------------------------------------

def audit_unique_shipments(spark: SparkSession, root: str, nulls_distinct: bool = True) -> DataFrame:
    """Repeated (supplier, part) combinations with their row counts."""
    sh = tables(spark, root).shipments
    return repeated_values(sh, ["supplier_id", "part_id"], nulls_distinct)


AUDIT_UNIQUE_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, part_id, count(*) AS occurrences FROM sh
WHERE supplier_id IS NOT NULL AND part_id IS NOT NULL
GROUP BY supplier_id, part_id HAVING count(*) > 1
"""


# --- audit_primary_key_shipments ---------------------------------------------

def audit_primary_key_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated (supplier, part, project) combinations."""
    return primary_key_violations(tables(spark, root).shipments, SHIPMENT_KEY)


AUDIT_PRIMARY_KEY_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
g AS (SELECT supplier_id, part_id, project_id, count(*) AS occurrences FROM sh
      GROUP BY supplier_id, part_id, project_id)
SELECT *, CASE WHEN supplier_id IS NULL OR part_id IS NULL OR project_id IS NULL THEN 'null'
               ELSE 'repeated' END AS problem
FROM g WHERE supplier_id IS NULL OR part_id IS NULL OR project_id IS NULL OR occurrences > 1
"""


# --- audit_check_rating ------------------------------------------------------

def audit_check_rating(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers breaking ``rating > 0`` (a null rating passes)."""
    sup = tables(spark, root).suppliers
    return check_violations(sup, F.col("rating") > 0).select("supplier_id", "rating")


AUDIT_CHECK_RATING_SQL = "SELECT supplier_id, rating FROM suppliers WHERE NOT (rating > 0)"


# --- audit_foreign_keys_shipments --------------------------------------------

def shipment_orphans(t: SupplyTables) -> DataFrame:
    """(col, id, rows): shipment ids with no row in their dimension table,
    and how many shipment rows carry each, from one scan of shipments."""
    return orphan_keys_by_column(t.shipments, {col: t.read(table).select(F.col(key).alias(col))
                                               for _, col, table, key in FOREIGN_KEYS})


def audit_foreign_keys_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows whose supplier, part or project points at no row; one
    row per broken reference.

    The orphan ids of all three columns are found in one scan and written
    first (one folder per column), so the shipment rows are then matched in
    one more scan against tables of known (usually tiny) size: broadcast
    joins without a shuffle of the fact table, or sort-merge joins when the
    orphans turn out many.
    """
    from supplyline.session import Workspace

    t = tables(spark, root)
    ws = Workspace(spark, "audit_foreign_keys_shipments")
    shipment_orphans(t).select("id", "col").write.mode("errorifexists").partitionBy("col") \
        .parquet(ws.path("orphan_ids"))
    # with no orphans at all the folder holds no files; the schema still reads it
    orphans = spark.read.schema("id string, col string").parquet(ws.path("orphan_ids"))
    flagged = t.shipments
    for fk, col, _, _ in FOREIGN_KEYS:
        flagged = flagged.join(orphans.where(F.col("col") == col)
                               .select(F.col("id").alias(col), F.lit(True).alias(f"_{fk}")),
                               col, "left")
    broken = F.array_compact(F.array(*[F.when(F.col(f"_{fk}"), F.lit(fk)) for fk, *_ in FOREIGN_KEYS]))
    return (flagged.where(F.greatest(*[F.col(f"_{fk}").isNotNull() for fk, *_ in FOREIGN_KEYS]))
            .select(F.explode(broken).alias("fk_name"), *SHIPMENT_KEY, "qty"))


AUDIT_FOREIGN_KEYS_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT 'supplier' AS fk_name, supplier_id, part_id, project_id, qty FROM sh
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL SELECT 'part', supplier_id, part_id, project_id, qty FROM sh
WHERE part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM parts)
UNION ALL SELECT 'project', supplier_id, part_id, project_id, qty FROM sh
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
"""


# --- audit_supply_tables -----------------------------------------------------

def _pk_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null key part plus all rows of repeated non-null keys."""
    bad = primary_key_violations(df, cols)
    return bad.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("violations"))


def _named(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(name).alias("constraint_name"), "violations")


def _counts(df: DataFrame, **violations: Column) -> DataFrame:
    """One row per named aggregate, all from one pass over ``df``."""
    row = df.agg(*[v.cast("bigint").alias(name) for name, v in violations.items()])
    return row.unpivot([], list(violations), "constraint_name", "violations")


def audit_supply_tables(spark: SparkSession, root: str) -> DataFrame:
    """Violations per named constraint, zero included."""
    t = tables(spark, root)
    frames = [
        _named("suppliers_pk", _pk_violations(t.suppliers, ["supplier_id"])),
        _named("parts_pk", _pk_violations(t.parts, ["part_id"])),
        _named("projects_pk", _pk_violations(t.projects, ["project_id"])),
        _named("shipments_pk", _pk_violations(t.shipments, SHIPMENT_KEY)),
        _counts(t.suppliers, rating_positive=F.count_if(F.col("rating") <= 0),
                supplier_city_not_null=F.count_if(F.col("city").isNull())),
        _counts(shipment_orphans(t), **{
            f"fk_{fk}": F.coalesce(F.sum(F.when(F.col("col") == col, F.col("rows"))), F.lit(0))
            for fk, col, _, _ in FOREIGN_KEYS}),
    ]
    return _union(frames)


AUDIT_SUPPLY_TABLES_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
pk AS (SELECT supplier_id, part_id, project_id, count(*) AS n FROM sh
       GROUP BY supplier_id, part_id, project_id)
SELECT 'suppliers_pk' AS constraint_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
  SELECT supplier_id, count(*) AS n FROM suppliers GROUP BY supplier_id
  HAVING supplier_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'parts_pk', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT part_id, count(*) AS n FROM parts GROUP BY part_id HAVING part_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'projects_pk', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT project_id, count(*) AS n FROM projects GROUP BY project_id
  HAVING project_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'shipments_pk', CAST(coalesce(sum(n), 0) AS BIGINT) FROM pk
  WHERE supplier_id IS NULL OR part_id IS NULL OR project_id IS NULL OR n > 1
UNION ALL SELECT 'rating_positive', count(*) FROM suppliers WHERE rating <= 0
UNION ALL SELECT 'supplier_city_not_null', count(*) FROM suppliers WHERE city IS NULL
UNION ALL SELECT 'fk_supplier', count(*) FROM sh
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL SELECT 'fk_part', count(*) FROM sh
  WHERE part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM parts)
UNION ALL SELECT 'fk_project', count(*) FROM sh
  WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
"""


# --- conform_supply_tables ---------------------------------------------------

SUPPLY_TABLES = ("suppliers", "parts", "projects", "shipments")


def conformed(df: DataFrame, table: str) -> DataFrame:
    """Ids, and every text value of shipments, stripped of trailing blanks."""
    text = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    strip = [c for c in text if c.endswith("_id") or table == "shipments"]
    return df.withColumns({c: F.rtrim(c) for c in strip})


def column_profile(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Per column: rows, nulls and text values wider than declared, from one
    aggregate over the table, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        over = F.count_if(F.length(c) > widths[c]) if c in widths else F.lit(0).cast("bigint")
        aggs.append(over.alias(f"_w_{c}"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_count"),
                 F.col(f"_w_{c}").alias("over_width")) for c in df.columns]))
    return (df.agg(*aggs)
            .select(F.lit(table).alias("table_name"), "_rows", cells.alias("_c"))
            .select("table_name", "_c.column_name", F.col("_rows").alias("row_count"),
                    "_c.null_count", "_c.over_width"))


def conform_supply_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the four tables strictly, write them conformed, and profile them.

    A missing column or a stored type other than the declared one fails
    before anything is written. Over-wide text is reported, never cut.
    """
    from supplyline.session import Workspace
    from supplyline.sources.tables import DECLARED_WIDTHS, read_table_strict

    frames = {name: conformed(read_table_strict(spark, root, name), name) for name in SUPPLY_TABLES}
    target = target or Workspace(spark, "conform_supply_tables").root
    profiles = []
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
        written = spark.read.parquet(f"{target}/{name}.parquet")
        profiles.append(column_profile(written, name, DECLARED_WIDTHS[name]))
    return _union(profiles)


def _conform_profile_sql() -> str:
    widths = {"suppliers": {"supplier_id": 6, "name": 20, "rating": None, "city": 20},
              "parts": {"part_id": 6, "name": 20, "color": 20, "weight": None, "city": 20},
              "projects": {"project_id": 6, "city": 20},
              "shipments": {"supplier_id": 6, "part_id": 6, "project_id": 6, "qty": None}}
    parts = []
    for table, cols in widths.items():
        for col, width in cols.items():
            value = f"rtrim({col}, ' ')" if col.endswith("_id") or table == "shipments" else col
            over = "0" if width is None else f"count(*) FILTER (WHERE length({value}) > {width})"
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
                         f"CAST({over} AS BIGINT) AS over_width FROM {table}")
    return "\nUNION ALL ".join(parts)


# Reference SQL: one profile row per column of the four tables.
CONFORM_SUPPLY_TABLES_SQL = _conform_profile_sql()
