"""Read-only supply reports: summaries, rankings, sweeps and profiles.

Sums of load (weight times quantity) are computed from per-(key, part)
quantity totals joined to the part weight, which is exact because a part
has one weight. The fact table is thus reduced map-side before any join,
and the hot supplier or part never drives a skewed row-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import div_trunc, load, norm_city
from supplyline.operators.relational import find_duplicates, page, top_k, top_k_per_group

from supplyline.plans.common import SHIPMENTS_STRIPPED, tables
from supplyline.plans.workloads import (part_peaks, project_sizes,
                                        shipment_loads_of, supplier_activity)
from supplyline.session import Workspace


def _n() -> F.Column:
    return F.count(F.lit(1))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def loads_by(shipments: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    """Per ``key``: ``rows``, distinct ``parts``, ``qty`` and ``load`` totals.

    ``load`` sums weight times qty over rows whose part exists and both
    values are present; ``qty`` sums non-null quantities.
    """
    per_part = (shipments.where(F.col(key).isNotNull())
                .groupBy(key, "part_id").agg(_n().alias("_rows"), F.sum("qty").alias("_qty")))
    return (per_part.join(parts.select("part_id", "weight"), "part_id", "left")
            .groupBy(key).agg(F.sum("_rows").alias("rows"),
                              F.count("part_id").alias("parts"),
                              F.sum("_qty").alias("qty"),
                              F.sum(load("weight", "_qty")).alias("load")))


# --- qty_summary -------------------------------------------------------------

def qty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, value count, distinct values, sum, mean, min and max of qty."""
    return tables(spark, root).shipments.agg(
        _n().alias("row_count"), F.count("qty").alias("value_count"),
        F.count_distinct("qty").alias("distinct_count"),
        F.sum("qty").cast("bigint").alias("sum_qty"), F.avg("qty").alias("avg_qty"),
        F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty"))


QTY_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(qty) AS value_count, count(DISTINCT qty) AS distinct_count,
       CAST(sum(qty) AS BIGINT) AS sum_qty, avg(qty) AS avg_qty, min(qty) AS min_qty,
       max(qty) AS max_qty
FROM shipments
"""


# --- suppliers_above_mean_qty ------------------------------------------------

def suppliers_above_mean_qty(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers whose mean qty exceeds the mean over all shipment rows."""
    sh = tables(spark, root).shipments
    overall = sh.agg(F.avg("qty")).scalar()
    return (sh.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id").agg(F.avg("qty").alias("mean_qty"))
            .where(F.col("mean_qty") > overall))


SUPPLIERS_ABOVE_MEAN_QTY_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, avg(qty) AS mean_qty FROM sh WHERE supplier_id IS NOT NULL
GROUP BY supplier_id HAVING avg(qty) > (SELECT avg(qty) FROM sh)
"""


# --- find_duplicate_shipments ------------------------------------------------

def find_duplicate_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows sharing (supplier, part, project) with another row."""
    sh = tables(spark, root).shipments
    return find_duplicates(sh, ["supplier_id", "part_id", "project_id"], "dup_count") \
        .select("supplier_id", "part_id", "project_id", "qty", "dup_count")


FIND_DUPLICATE_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
c AS (SELECT supplier_id, part_id, project_id, count(*) AS n FROM sh
      GROUP BY supplier_id, part_id, project_id HAVING count(*) > 1)
SELECT s.supplier_id, s.part_id, s.project_id, s.qty, c.n AS dup_count FROM sh s JOIN c
  ON s.supplier_id IS NOT DISTINCT FROM c.supplier_id AND s.part_id IS NOT DISTINCT FROM c.part_id
 AND s.project_id IS NOT DISTINCT FROM c.project_id
"""


# --- project_size_bands ------------------------------------------------------

def project_size_bands(spark: SparkSession, root: str) -> DataFrame:
    """How many projects use exactly n distinct parts, for each n."""
    sizes = project_sizes(tables(spark, root).shipments)
    return (sizes.groupBy(F.col("parts").alias("part_count"))
            .agg(_n().alias("project_count")))


PROJECT_SIZE_BANDS_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
z AS (SELECT project_id, count(DISTINCT part_id) AS part_count FROM sh
      WHERE project_id IS NOT NULL GROUP BY project_id)
SELECT part_count, count(*) AS project_count FROM z GROUP BY part_count
"""


# --- supplier_page -----------------------------------------------------------

def supplier_page(spark: SparkSession, root: str, page_size: int = 50, offset: int = 100) -> DataFrame:
    """Suppliers at positions offset+1 .. offset+page_size by rating (desc,
    nulls last) then id."""
    sup = tables(spark, root).suppliers
    rows = page(sup, [F.desc_nulls_last("rating"), F.asc("supplier_id")], offset, page_size,
                Workspace(spark, "supplier_page"))
    return rows.select(F.col("position").cast("bigint").alias("position"),
                       "supplier_id", "name", "rating", "city")


SUPPLIER_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST, supplier_id) AS position,
         supplier_id, name, rating, city FROM suppliers)
WHERE position BETWEEN 101 AND 150
"""


# --- top_parts_by_load -------------------------------------------------------

def top_parts_by_load(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` parts with the largest total load, ties to the lower id."""
    t = tables(spark, root)
    qty = (t.shipments.where(F.col("qty").isNotNull())
           .groupBy("part_id").agg(F.sum("qty").alias("_qty")))
    totals = (t.parts.join(qty, "part_id")
              .select("part_id", "name", load("weight", "_qty").alias("total_load"))
              .where(F.col("total_load").isNotNull()))
    ranked = top_k(totals, [F.desc("total_load"), F.asc("part_id")], k)
    return ranked.select("position", "part_id", "name", "total_load")


TOP_PARTS_BY_LOAD_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
t AS (SELECT p.part_id, p.name, sum(CAST(p.weight AS BIGINT) * s.qty) AS total_load
      FROM parts p JOIN sh s ON s.part_id = p.part_id
      WHERE s.qty IS NOT NULL AND p.weight IS NOT NULL GROUP BY p.part_id, p.name)
SELECT CAST(row_number() OVER (ORDER BY total_load DESC, part_id) AS INTEGER) AS position,
       part_id, name, CAST(total_load AS BIGINT) AS total_load
FROM t QUALIFY position <= 10
"""


# --- least_active_suppliers --------------------------------------------------

def least_active_suppliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` suppliers with the fewest shipment rows (zero included)."""
    t = tables(spark, root)
    return (supplier_activity(t.suppliers, t.shipments)
            .orderBy("activity", "supplier_id").limit(k)
            .select("supplier_id", "rating", "city"))


# --- supplier_part_pairs -----------------------------------------------------

def supplier_part_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (supplier, part) pairs with total qty and row count."""
    sh = tables(spark, root).shipments
    return (sh.where(F.col("supplier_id").isNotNull() & F.col("part_id").isNotNull())
            .groupBy("supplier_id", "part_id")
            .agg(F.sum("qty").cast("bigint").alias("total_qty"), _n().alias("row_count")))


SUPPLIER_PART_PAIRS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, part_id, CAST(sum(qty) AS BIGINT) AS total_qty, count(*) AS row_count
FROM sh WHERE supplier_id IS NOT NULL AND part_id IS NOT NULL GROUP BY supplier_id, part_id
"""


# --- part_totals_excluding_supplier ------------------------------------------

def part_totals_excluding_supplier(spark: SparkSession, root: str,
                                   excluded: str = "S1") -> DataFrame:
    """Total qty per part over rows from every supplier but ``excluded``."""
    sh = tables(spark, root).shipments
    return (sh.where(F.col("supplier_id") != excluded.rstrip(" "))
            .groupBy("part_id").agg(F.sum("qty").cast("bigint").alias("total_qty")))


PART_TOTALS_EXCLUDING_SUPPLIER_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT part_id, CAST(sum(qty) AS BIGINT) AS total_qty FROM sh
WHERE supplier_id <> 'S1' GROUP BY part_id
"""


# --- idle_suppliers ----------------------------------------------------------

def idle_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that no shipment row names."""
    t = tables(spark, root)
    return t.suppliers.join(t.shipments.select("supplier_id"), "supplier_id", "left_anti")


IDLE_SUPPLIERS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT * FROM suppliers su WHERE NOT EXISTS (SELECT 1 FROM sh WHERE sh.supplier_id = su.supplier_id)
"""


# --- supplier_scorecard ------------------------------------------------------

def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: rows, distinct parts and projects, total qty and load."""
    t = tables(spark, root)
    totals = loads_by(t.shipments, t.parts, "supplier_id")
    projects = (t.shipments.where(F.col("supplier_id").isNotNull())
                .select("supplier_id", "project_id").distinct()
                .groupBy("supplier_id").agg(F.count("project_id").alias("distinct_projects")))
    return (t.suppliers.select("supplier_id", "city")
            .join(totals, "supplier_id", "left").join(projects, "supplier_id", "left")
            .select("supplier_id", "city",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("shipment_rows"),
                    F.coalesce("parts", F.lit(0)).cast("bigint").alias("distinct_parts"),
                    _zero("distinct_projects"),
                    F.coalesce("qty", F.lit(0)).cast("bigint").alias("total_qty"),
                    F.coalesce("load", F.lit(0)).cast("bigint").alias("total_load")))


SUPPLIER_SCORECARD_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT su.supplier_id, su.city, count(s.supplier_id) AS shipment_rows,
       count(DISTINCT s.part_id) AS distinct_parts, count(DISTINCT s.project_id) AS distinct_projects,
       CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(sum(CAST(p.weight AS BIGINT) * s.qty), 0) AS BIGINT) AS total_load
FROM suppliers su LEFT JOIN sh s ON s.supplier_id = su.supplier_id
LEFT JOIN parts p ON p.part_id = s.part_id
GROUP BY su.supplier_id, su.city
"""


# --- city_flow_matrix --------------------------------------------------------

def city_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows, qty and load from each supplier city to each project city."""
    t = tables(spark, root)
    per_pair = (shipment_loads_of(t.shipments, t.parts)
                .groupBy("supplier_id", "project_id")
                .agg(_n().alias("_rows"), F.sum("qty").alias("_qty"), F.sum("load").alias("_load")))
    return (per_pair
            .join(t.suppliers.select("supplier_id", norm_city("city").alias("from_city")),
                  "supplier_id")
            .join(t.projects.select("project_id", norm_city("city").alias("to_city")), "project_id")
            .groupBy("from_city", "to_city")
            .agg(F.sum("_rows").cast("bigint").alias("shipment_rows"),
                 F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("total_qty"),
                 F.coalesce(F.sum("_load"), F.lit(0)).cast("bigint").alias("total_load")))


CITY_FLOW_MATRIX_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT lower(trim(su.city, ' ')) AS from_city, lower(trim(j.city, ' ')) AS to_city,
       count(*) AS shipment_rows, CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(sum(CAST(p.weight AS BIGINT) * s.qty), 0) AS BIGINT) AS total_load
FROM sh s JOIN suppliers su ON su.supplier_id = s.supplier_id
JOIN parts p ON p.part_id = s.part_id JOIN projects j ON j.project_id = s.project_id
GROUP BY 1, 2
"""


# --- local_supply_share ------------------------------------------------------

def local_supply_share(spark: SparkSession, root: str) -> DataFrame:
    """Per project city: qty shipped there and the share from same-city suppliers."""
    t = tables(spark, root)
    per_pair = (t.shipments.where(F.col("qty").isNotNull())
                .groupBy("supplier_id", "project_id").agg(F.sum("qty").alias("_qty")))
    joined = (per_pair
              .join(t.suppliers.select("supplier_id", norm_city("city").alias("_from")), "supplier_id")
              .join(t.projects.select("project_id", norm_city("city").alias("city")), "project_id")
              .where(F.col("_from").isNotNull() & F.col("city").isNotNull()))
    out = joined.groupBy("city").agg(
        F.sum("_qty").cast("bigint").alias("total_qty"),
        F.coalesce(F.sum(F.when(F.col("_from") == F.col("city"), F.col("_qty"))), F.lit(0))
        .cast("bigint").alias("local_qty"))
    return out.withColumn("local_share", F.when(F.col("total_qty") != 0,
                                                F.col("local_qty") / F.col("total_qty")))


LOCAL_SUPPLY_SHARE_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
r AS (SELECT lower(trim(su.city, ' ')) AS f, lower(trim(j.city, ' ')) AS city, s.qty
      FROM sh s JOIN suppliers su ON su.supplier_id = s.supplier_id
      JOIN projects j ON j.project_id = s.project_id
      WHERE s.qty IS NOT NULL AND su.city IS NOT NULL AND j.city IS NOT NULL),
g AS (SELECT city, CAST(sum(qty) AS BIGINT) AS total_qty,
             CAST(coalesce(sum(qty) FILTER (WHERE f = city), 0) AS BIGINT) AS local_qty
      FROM r GROUP BY city)
SELECT city, total_qty, local_qty,
       CASE WHEN total_qty <> 0 THEN local_qty / total_qty END AS local_share FROM g
"""


# --- top_suppliers_per_city --------------------------------------------------

def top_suppliers_per_city(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per supplier city, the ``k`` suppliers with the largest total load."""
    t = tables(spark, root)
    totals = (loads_by(t.shipments, t.parts, "supplier_id").where(F.col("load").isNotNull())
              .select("supplier_id", F.col("load").cast("bigint").alias("total_load")))
    ranked = top_k_per_group(t.suppliers.select("supplier_id", "city").join(totals, "supplier_id"),
                             ["city"], [F.desc("total_load"), F.asc("supplier_id")], k)
    return ranked.select("city", "position", "supplier_id", "total_load")


TOP_SUPPLIERS_PER_CITY_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
t AS (SELECT s.supplier_id, sum(CAST(p.weight AS BIGINT) * s.qty) AS total_load
      FROM sh s JOIN parts p ON p.part_id = s.part_id
      WHERE p.weight IS NOT NULL AND s.qty IS NOT NULL GROUP BY s.supplier_id)
SELECT su.city,
       CAST(row_number() OVER (PARTITION BY su.city ORDER BY t.total_load DESC, su.supplier_id)
            AS INTEGER) AS position,
       su.supplier_id, CAST(t.total_load AS BIGINT) AS total_load
FROM suppliers su JOIN t ON t.supplier_id = su.supplier_id
QUALIFY position <= 3
"""


# --- threshold_sweep ---------------------------------------------------------

SWEEP_THRESHOLDS = (0, 50, 100, 200, 500, 1000)


def threshold_sweep(spark: SparkSession, root: str,
                    thresholds: tuple[int, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Per supplier and threshold, shipment rows with qty above it.

    One pass counts every threshold at once; the per-supplier counts are
    then unpivoted into one row per threshold.
    """
    t = tables(spark, root)
    counts = t.shipments.groupBy("supplier_id").agg(
        *[F.count_if(F.col("qty") > th).alias(f"_c{i}") for i, th in enumerate(thresholds)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(th).alias("threshold"),
                 F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias("shipment_count"))
        for i, th in enumerate(thresholds)]))
    return (t.suppliers.select("supplier_id").join(counts, "supplier_id", "left")
            .select("supplier_id", cells.alias("_cell"))
            .select("supplier_id", "_cell.threshold", "_cell.shipment_count"))


THRESHOLD_SWEEP_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
t(threshold) AS (VALUES (0), (50), (100), (200), (500), (1000))
SELECT su.supplier_id, t.threshold, count(s.qty) AS shipment_count
FROM suppliers su CROSS JOIN t
LEFT JOIN sh s ON s.supplier_id = su.supplier_id AND s.qty > t.threshold
GROUP BY su.supplier_id, t.threshold
"""


# --- load_band_sweep ---------------------------------------------------------

def load_band_sweep(spark: SparkSession, root: str, width: int = 1000, bands: int = 20) -> DataFrame:
    """The load-band part count for bands [width*i, width*i + width-1], i < bands.

    One flag per band and project, then per band and part, so that each
    (project, part) pair is joined once, whatever the number of bands.
    """
    t = tables(spark, root)
    names = [f"_band{i}" for i in range(bands)]
    loads = (shipment_loads_of(t.shipments, t.parts)
             .where(F.col("project_id").isNotNull() & F.col("load").between(0, width * bands - 1))
             .select("project_id", div_trunc("load", width).alias("band")))
    projects = loads.groupBy("project_id").agg(*[F.bool_or(F.col("band") == i).alias(c) for i, c in enumerate(names)])
    project_parts = (t.shipments.where(F.col("project_id").isNotNull() & F.col("part_id").isNotNull())
                     .select("project_id", "part_id").distinct())
    parts = (project_parts.join(projects, "project_id")
             .groupBy("part_id").agg(*[F.bool_or(c).alias(c) for c in names]))
    per_band = lambda df, name: df.agg(F.array(*[F.count_if(c) for c in names]).alias(name))
    return (per_band(projects, "projects").crossJoin(per_band(parts, "part_count"))
            .select(F.posexplode(F.arrays_zip("projects", "part_count")).alias("i", "_n"))
            .select((F.col("i").cast("bigint") * width).alias("low"),
                    (F.col("i").cast("bigint") * width + (width - 1)).alias("high"),
                    "_n.projects", "_n.part_count"))


LOAD_BAND_SWEEP_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
b AS (SELECT range AS i FROM range(20)),
l AS (SELECT s.project_id, CAST(p.weight AS BIGINT) * s.qty AS load
      FROM sh s JOIN parts p ON p.part_id = s.part_id WHERE s.project_id IS NOT NULL),
q AS (SELECT DISTINCT b.i, l.project_id FROM b JOIN l ON l.load BETWEEN 1000 * b.i AND 1000 * b.i + 999),
pp AS (SELECT DISTINCT project_id, part_id FROM sh WHERE part_id IS NOT NULL AND project_id IS NOT NULL)
SELECT 1000 * b.i AS low, 1000 * b.i + 999 AS high,
       (SELECT count(*) FROM q WHERE q.i = b.i) AS projects,
       (SELECT count(DISTINCT pp.part_id) FROM q JOIN pp ON pp.project_id = q.project_id
        WHERE q.i = b.i) AS part_count
FROM b
"""


# --- lightest_part_per_city --------------------------------------------------

def lightest_part_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per project city, the part the lightest-part removal would pick."""
    t = tables(spark, root)
    city_parts = (t.shipments.where(F.col("part_id").isNotNull())
                  .select("project_id", "part_id").distinct()
                  .join(t.projects.where(F.col("city").isNotNull()), "project_id")
                  .select("city", "part_id").distinct()
                  .join(t.parts.select("part_id", "weight"), "part_id"))
    lightest = F.min(F.struct(F.col("weight").isNull().alias("unweighed"), "weight", "part_id"))
    # One chosen part per city, written first so that the planner sees its
    # true size: the fact table is then filtered in place by a broadcast
    # semi join, and only the chosen parts' rows are counted.
    chosen = Workspace(spark, "lightest_part_per_city").write(
        city_parts.groupBy("city").agg(lightest.alias("_p"), _n().alias("candidates"))
        .select("city", "_p.part_id", "_p.weight", "candidates"), "chosen")
    rows = (t.shipments.join(chosen.select("part_id"), "part_id", "left_semi")
            .groupBy("part_id").agg(_n().alias("shipments_of_part")))
    return (chosen.join(rows, "part_id", "left")
            .select("city", "part_id", "weight", "candidates", _zero("shipments_of_part")))


LIGHTEST_PART_PER_CITY_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
cp AS (SELECT DISTINCT j.city, p.part_id, p.weight FROM sh s
       JOIN projects j ON j.project_id = s.project_id JOIN parts p ON p.part_id = s.part_id
       WHERE j.city IS NOT NULL),
c AS (SELECT city, part_id, weight, count(*) OVER (PARTITION BY city) AS candidates FROM cp
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY weight ASC NULLS LAST, part_id) = 1)
SELECT c.city, c.part_id, c.weight, c.candidates,
       (SELECT count(*) FROM sh WHERE sh.part_id = c.part_id) AS shipments_of_part
FROM c
"""


# --- city_min_weights --------------------------------------------------------

def city_min_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per storage city: parts, weighed parts, min and max weight."""
    return tables(spark, root).parts.groupBy("city").agg(
        _n().alias("parts"), F.count("weight").alias("weighed"),
        F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"))


CITY_MIN_WEIGHTS_SQL = """
SELECT city, count(*) AS parts, count(weight) AS weighed, min(weight) AS min_weight,
       max(weight) AS max_weight FROM parts GROUP BY city
"""


# --- project_profile ---------------------------------------------------------

def project_profile(spark: SparkSession, root: str, max_parts: int = 3) -> DataFrame:
    """Per project: rows, suppliers, parts, qty, load and whether it is small."""
    t = tables(spark, root)
    totals = loads_by(t.shipments, t.parts, "project_id")
    suppliers = (t.shipments.where(F.col("project_id").isNotNull())
                 .select("project_id", "supplier_id").distinct()
                 .groupBy("project_id").agg(F.count("supplier_id").alias("suppliers")))
    out = (t.projects.join(totals, "project_id", "left").join(suppliers, "project_id", "left")
           .select("project_id", "city",
                   F.coalesce("rows", F.lit(0)).cast("bigint").alias("shipment_rows"),
                   _zero("suppliers"),
                   F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
                   F.coalesce("qty", F.lit(0)).cast("bigint").alias("total_qty"),
                   F.coalesce("load", F.lit(0)).cast("bigint").alias("total_load")))
    return out.withColumn("small", F.col("parts") <= max_parts)


PROJECT_PROFILE_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT j.project_id, j.city, count(s.project_id) AS shipment_rows,
       count(DISTINCT s.supplier_id) AS suppliers, count(DISTINCT s.part_id) AS parts,
       CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(sum(CAST(p.weight AS BIGINT) * s.qty), 0) AS BIGINT) AS total_load,
       count(DISTINCT s.part_id) <= 3 AS small
FROM projects j LEFT JOIN sh s ON s.project_id = j.project_id
LEFT JOIN parts p ON p.part_id = s.part_id
GROUP BY j.project_id, j.city
"""


# --- part_demand_by_color ----------------------------------------------------

def part_demand_by_color(spark: SparkSession, root: str) -> DataFrame:
    """Shipped parts, rows, qty and load per normalised colour."""
    t = tables(spark, root)
    per_part = t.shipments.groupBy("part_id").agg(_n().alias("_rows"), F.sum("qty").alias("_qty"))
    return (t.parts.join(per_part, "part_id")
            .groupBy(norm_city("color").alias("color"))
            .agg(_n().alias("parts_shipped"), F.sum("_rows").cast("bigint").alias("shipment_rows"),
                 F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("total_qty"),
                 F.coalesce(F.sum(load("weight", "_qty")), F.lit(0)).cast("bigint")
                 .alias("total_load")))


PART_DEMAND_BY_COLOR_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT lower(trim(p.color, ' ')) AS color, count(DISTINCT p.part_id) AS parts_shipped,
       count(*) AS shipment_rows, CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(sum(CAST(p.weight AS BIGINT) * s.qty), 0) AS BIGINT) AS total_load
FROM sh s JOIN parts p ON p.part_id = s.part_id GROUP BY 1
"""


# --- half_peak_per_part ------------------------------------------------------

def half_peak_per_part(spark: SparkSession, root: str, city: str = "Париж") -> DataFrame:
    """Per part, peak load from suppliers of ``city`` and its truncated half."""
    peaks = part_peaks(spark, root, city).where(F.col("peak").isNotNull())
    return peaks.select("part_id", F.col("peak").alias("peak_load"),
                        div_trunc("peak", 2).alias("half_peak"))


# --- normalized_city_counts --------------------------------------------------

def normalized_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Projects per normalised city and how many raw spellings fold into it."""
    return (tables(spark, root).projects.groupBy(norm_city("city").alias("city_norm"))
            .agg(_n().alias("projects"), F.count_distinct("city").alias("spellings")))


NORMALIZED_CITY_COUNTS_SQL = """
SELECT lower(trim(city, ' ')) AS city_norm, count(*) AS projects,
       count(DISTINCT city) AS spellings FROM projects GROUP BY 1
"""


# --- deduplicate_shipments ---------------------------------------------------

def deduplicate_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct shipment row with the number of copies."""
    return (tables(spark, root).shipments
            .groupBy("supplier_id", "part_id", "project_id", "qty").agg(_n().alias("copies")))


DEDUPLICATE_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT supplier_id, part_id, project_id, qty, count(*) AS copies FROM sh
GROUP BY supplier_id, part_id, project_id, qty
"""


# --- shipment_loads ----------------------------------------------------------

def shipment_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment with all three ids known, enriched with its dimensions
    and load (the fact table joined to its three dimensions).

    These are plain joins: adaptive execution splits the partitions of the
    busiest ids.
    """
    t = tables(spark, root)
    out = t.shipments
    for key, dim in (("supplier_id", t.suppliers.select("supplier_id", F.col("city").alias("supplier_city"))),
                     ("part_id", t.parts.select("part_id", F.col("weight").alias("part_weight"))),
                     ("project_id", t.projects.select("project_id", F.col("city").alias("project_city")))):
        out = out.join(dim, key)
    return out.select("supplier_id", "part_id", "project_id", "qty", "supplier_city", "part_weight",
                      "project_city", load("part_weight", "qty").alias("load"))


SHIPMENT_LOADS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT s.supplier_id, s.part_id, s.project_id, s.qty, su.city AS supplier_city,
       p.weight AS part_weight, j.city AS project_city, CAST(p.weight AS BIGINT) * s.qty AS load
FROM sh s JOIN suppliers su ON su.supplier_id = s.supplier_id
JOIN parts p ON p.part_id = s.part_id JOIN projects j ON j.project_id = s.project_id
"""


# --- projects_with_shipments -------------------------------------------------

def projects_with_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Each project with each of its shipments; projects without any once.

    Written as matched pairs plus unmatched projects: the pairs come from an
    inner join (whose hot partitions adaptive execution splits, which it
    cannot do for an outer join that keeps the project side), the
    unmatched projects from an anti join with the distinct shipment keys.
    """
    t = tables(spark, root)
    pairs = t.shipments.select("project_id", "supplier_id", "part_id", "qty").join(t.projects, "project_id")
    used = t.shipments.where(F.col("project_id").isNotNull()).select("project_id").distinct()
    idle = (t.projects.join(used, "project_id", "left_anti")
            .select("project_id", "city", F.lit(None).cast("string").alias("supplier_id"),
                    F.lit(None).cast("string").alias("part_id"),
                    F.lit(None).cast("smallint").alias("qty")))
    return pairs.select("project_id", "city", "supplier_id", "part_id", "qty").unionByName(idle)


PROJECTS_WITH_SHIPMENTS_SQL = f"""
WITH {SHIPMENTS_STRIPPED}
SELECT j.project_id, j.city, s.supplier_id, s.part_id, s.qty
FROM sh s RIGHT JOIN projects j ON j.project_id = s.project_id
"""


# --- supplier_shipment_reconciliation ----------------------------------------

def supplier_shipment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers against per-supplier shipment counts (full outer join)."""
    t = tables(spark, root)
    counts = t.shipments.groupBy(F.col("supplier_id").alias("_sid")).agg(_n().alias("_rows"))
    known = t.suppliers.select("supplier_id")
    joined = known.join(counts, known["supplier_id"] == counts["_sid"], "full")
    in_sup = F.col("supplier_id").isNotNull()
    return joined.select(
        F.coalesce("supplier_id", "_sid").alias("supplier_id"),
        in_sup.alias("in_suppliers"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("shipment_rows"),
        F.when(in_sup & F.col("_rows").isNotNull(), F.lit("matched"))
        .when(in_sup, F.lit("idle")).otherwise(F.lit("orphan")).alias("status"))


SUPPLIER_SHIPMENT_RECONCILIATION_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
c AS (SELECT supplier_id, count(*) AS n FROM sh GROUP BY supplier_id)
SELECT coalesce(su.supplier_id, c.supplier_id) AS supplier_id, su.supplier_id IS NOT NULL AS in_suppliers,
       coalesce(c.n, 0) AS shipment_rows,
       CASE WHEN su.supplier_id IS NOT NULL AND c.n IS NOT NULL THEN 'matched'
            WHEN su.supplier_id IS NOT NULL THEN 'idle' ELSE 'orphan' END AS status
FROM suppliers su FULL JOIN c ON c.supplier_id = su.supplier_id
"""


# --- color_city_grid ---------------------------------------------------------

def color_city_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (stored colour, stored project city) pair with its shipment rows.

    The grid is the product of two distinct-value lists, which is the
    report's shape; the counts come from one aggregate joined onto it.
    """
    t = tables(spark, root)
    colors = t.parts.where(F.col("color").isNotNull()).select("color").distinct()
    cities = t.projects.where(F.col("city").isNotNull()).select("city").distinct()
    per_pair = t.shipments.groupBy("part_id", "project_id").agg(_n().alias("_rows"))
    counts = (per_pair.join(t.parts.select("part_id", "color"), "part_id")
              .join(t.projects.select("project_id", "city"), "project_id")
              .groupBy("color", "city").agg(F.sum("_rows").alias("_rows")))
    return (colors.crossJoin(cities).join(counts, ["color", "city"], "left")
            .select("color", "city", F.coalesce("_rows", F.lit(0)).cast("bigint")
                    .alias("shipment_rows")))


COLOR_CITY_GRID_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
c AS (SELECT DISTINCT color FROM parts WHERE color IS NOT NULL),
t AS (SELECT DISTINCT city FROM projects WHERE city IS NOT NULL),
n AS (SELECT p.color, j.city, count(*) AS n FROM sh s JOIN parts p ON p.part_id = s.part_id
      JOIN projects j ON j.project_id = s.project_id GROUP BY 1, 2)
SELECT c.color, t.city, coalesce(n.n, 0) AS shipment_rows
FROM c CROSS JOIN t LEFT JOIN n ON n.color = c.color AND n.city = t.city
"""
