"""Request queues whose answers depend on the order of the requests.

Both jobs are exact and distributed; neither loops over requests on the
driver.

*Part removals.* Request ``t`` for city ``c`` removes the lightest part of
``c`` still present. All cities rank parts alike, so the same outcome comes
from walking the parts from lightest to heaviest and giving each to the
earliest waiting request of the cities that list it. The walk is cut into
slices of the part order that run one after another, each in one task. All
that a slice needs to know of earlier ones is how many requests of each city
are served; it reads the next requests of each city, at most as many as the
slice has parts for it. A lost executor repeats one slice.

*Additions one at a time.* Each added supplier has no shipments, so once
one exists it is the least active candidate; the template of request ``i``
is therefore the smallest id among the first template (if it is idle) and
the ids added before ``i``: a running minimum. It is computed over
range partitions of the request order, a window per partition plus the
minima of earlier partitions, so no task sees the whole queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.functions.columns import strip_form_text
from supplyline.operators.keys import assign_unique_keys
from supplyline.operators.relational import cut_by_order
from supplyline.operators.replay import GIVEN_SCHEMA, give_in_order
from supplyline.plans.common import SHIPMENTS_STRIPPED, report, tables
from supplyline.plans.workloads import (lightest_first, supplier_activity,
                                        validated_requests)
from supplyline.session import Workspace

ORDER = ["received_at", "request_id"]
SLICE_PAIRS = 200_000  # (city, part) pairs that one task walks through, about


# --- apply_removal_requests --------------------------------------------------

def city_candidate_parts(parts: DataFrame, shipments: DataFrame, projects: DataFrame,
                         cities: DataFrame) -> DataFrame:
    """(city, part_id, weight): for each city of ``cities``, the existing parts
    shipped to one of its projects (project city matched exactly)."""
    project_parts = (shipments.where(F.col("part_id").isNotNull())
                     .select("project_id", "part_id").distinct())
    city_projects = projects.join(cities, "city", "left_semi").select("project_id", "city")
    return (project_parts.join(city_projects, "project_id").select("city", "part_id").distinct()
            .join(parts.select("part_id", "weight"), "part_id"))


def removal_candidates(parts: DataFrame, shipments: DataFrame, projects: DataFrame,
                       cities: DataFrame, bound: int) -> DataFrame:
    """(city, part_id, weight): the weight groups of each requested city that
    hold its ``bound`` lightest candidate parts.

    They are found from a count per (city, weight), so no city's list is
    sorted in one task.
    """
    pairs = city_candidate_parts(parts, shipments, projects, cities)
    counts = pairs.groupBy("city", "weight").agg(F.count(F.lit(1)).alias("_n"))
    lighter = Window.partitionBy("city").orderBy(F.asc_nulls_last("weight")).rowsBetween(
        Window.unboundedPreceding, -1)
    reached = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(lighter), F.lit(0)))
               .where(F.col("_before") < bound)
               .select(F.col("city").alias("_c"), F.col("weight").alias("_w")))
    return pairs.join(reached, (F.col("city") == F.col("_c"))
                      & F.col("weight").eqNullSafe(F.col("_w")), "left_semi")


def queue_places(requests: DataFrame, ws: Workspace) -> DataFrame:
    """``requests`` with ``place``, from 0, in the queue of their city.

    A long queue is numbered piece by piece, each piece in its own task.
    """
    cut = cut_by_order(requests, ["city", *ORDER], ws, "queue")
    earlier = Window.partitionBy("city").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy("city", "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .select("city", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    here = F.row_number().over(Window.partitionBy("_piece", "city").orderBy(*ORDER))
    return (cut.withColumn("_here", here).join(before, ["city", "_piece"])
            .withColumn("place", F.col("_before") + F.col("_here") - 1).drop("_piece", "_here", "_before"))


def give_parts(spark: SparkSession, requests: DataFrame, pairs: DataFrame, ws: Workspace,
               slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """(request_id, part_id) for each of the valid ``requests``; a null part where none was left."""
    block = lambda place: F.floor(place / slice_pairs)
    queue = ws.write(queue_places(requests, ws).withColumn("block", block(F.col("place"))), "places",
                     partition_by=["block"])
    served = ws.write(queue.groupBy("city").agg(F.count(F.lit(1)).alias("asked"),
                                                F.lit(0).cast("long").alias("served")), "served")
    pairs = ws.write(pairs, "candidates")
    slices = -(-pairs.count() // slice_pairs)
    ordered = cut_by_order(pairs, lightest_first(), ws, "slices", slices) if slices else None
    waiting, paths = queue.count(), []
    for i in range(slices):
        if not waiting:
            break
        listed = ws.write(ordered.where(F.col("_piece") == i).join(served.where("served < asked"), "city")
                          .withColumn("pos", F.dense_rank().over(Window.partitionBy("_piece").orderBy(*lightest_first()))),
                          f"listed_{i}")
        reach = listed.groupBy("city").agg(F.min("served").alias("_from"), (F.min("served") + F.count(F.lit(1))).alias("_to"))
        # only the folders of the queue that hold requests within reach are read
        blocks = [r[0] for r in reach.select(F.explode(F.sequence(block(F.col("_from")), block(F.col("_to") - 1))))
                  .distinct().collect()]
        if not blocks:
            continue
        asking = (queue.where(F.col("block").isin(blocks)).join(reach, "city")
                  .where((F.col("place") >= F.col("_from")) & (F.col("place") < F.col("_to"))))
        no_time = F.lit(-(1 << 63))  # requests without a time come first, as in Spark's order
        events = (asking.select(F.lit(i).alias("slice"), F.lit(0).alias("pos"), "city", F.lit(None).cast("string").alias("part_id"),
                                F.coalesce(F.unix_micros("received_at"), no_time).alias("ts"), F.col("request_id").alias("tid"))
                  .unionByName(listed.select(F.lit(i).alias("slice"), "pos", "city", "part_id",
                                             F.lit(0).cast("long").alias("ts"), F.lit(0).cast("long").alias("tid"))))
        given = ws.write(events.groupBy("slice").applyInPandas(give_in_order, GIVEN_SCHEMA), f"given_{i}")
        paths.append(ws.path(f"given_{i}"))
        waiting -= given.count()
        more = given.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
        served = ws.write(served.join(more, "city", "left").select(
            "city", "asked", (F.col("served") + F.coalesce("_n", F.lit(0))).alias("served")), f"served_{i}")
    unserved = (queue.join(served, "city").where("place >= served")
                .select("request_id", F.lit(None).cast("string").alias("part_id")))
    return unserved.unionByName(spark.read.parquet(*paths).select("request_id", "part_id")) if paths else unserved


def removal_outcomes(spark: SparkSession, requests: DataFrame, parts: DataFrame,
                     shipments: DataFrame, projects: DataFrame, ws: Workspace,
                     slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Per request: status (rejected, no_match, removed), part_id, weight and
    shipments_removed, as if the requests ran one by one in arrival order."""
    cleaned = requests.select("request_id", "received_at",
                              strip_form_text("city").alias("city"))
    ok = F.col("city").isNotNull() & (F.octet_length("city") >= 2)
    valid = ws.write(cleaned.where(ok), "valid_requests")
    bound = valid.count()
    report("apply_removal_requests", requests=bound)
    parts = parts.groupBy("part_id").agg(F.min("weight").alias("weight"))
    pairs = removal_candidates(parts, shipments, projects, valid.select("city").distinct(), bound)
    claims = ws.write(give_parts(spark, valid, pairs, ws, slice_pairs), "claims").join(parts, "part_id", "left")
    removed_rows = (shipments.join(claims.where(F.col("part_id").isNotNull()).select("part_id"),
                                   "part_id", "left_semi")
                    .groupBy("part_id").agg(F.count(F.lit(1)).alias("shipments_removed")))
    outcome = (claims.join(removed_rows, "part_id", "left")
               .select("request_id", F.when(F.col("part_id").isNull(), F.lit("no_match"))
                       .otherwise(F.lit("removed")).alias("status"),
                       "part_id", "weight", "shipments_removed"))
    rejected = cleaned.where(ok.isNull() | ~ok).select(
        "request_id", F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("part_id"),
        F.lit(None).cast("int").alias("weight"), F.lit(None).cast("bigint").alias("shipments_removed"))
    return outcome.unionByName(rejected)


def apply_removal_requests(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Outcome of every part-removal request; writes the final ``shipments``
    and ``parts`` tables to ``ws``."""
    t = tables(spark, root)
    ws = ws or Workspace(spark, "apply_removal_requests")
    outcome = ws.write(removal_outcomes(spark, t.removal_requests, t.parts, t.shipments,
                                        t.projects, ws), "outcome")
    victims = outcome.where(F.col("status") == "removed").select(F.col("part_id").alias("_v"))
    for name, table in (("shipments", t.shipments), ("parts", t.parts)):
        ws.write(table.join(victims, F.col("part_id") == F.col("_v"), "left_anti"), name)
    return outcome


# --- removal_contention ------------------------------------------------------

def valid_removal_cities(requests: DataFrame) -> DataFrame:
    """Requested cities (stripped form input, at least 2 bytes) with the
    number of valid ``requests`` for each."""
    city = strip_form_text("city")
    return (requests.select(city.alias("city"))
            .where(F.col("city").isNotNull() & (F.octet_length("city") >= 2))
            .groupBy("city").agg(F.count(F.lit(1)).alias("requests")))


def removal_contention(spark: SparkSession, root: str) -> DataFrame:
    """Per requested city: its valid requests, its candidate parts, how many
    of those are also candidates of another requested city, and the
    position (lightest first, from 1) of the first shared one.

    Shared candidates are where requests of one city push another's down
    its list.
    Everything is an aggregate or a key join; no city's list is sorted in
    one task: the position is a count of lighter candidates.
    """
    t = tables(spark, root)
    requested = valid_removal_cities(t.removal_requests)
    cp = city_candidate_parts(t.parts, t.shipments, t.projects, requested.select("city"))
    listed_by = cp.groupBy("part_id").agg(F.count(F.lit(1)).alias("_cities"))
    order_key = F.struct(F.col("weight").isNull(), F.coalesce("weight", F.lit(0)), F.col("part_id"))
    marked = (cp.join(listed_by, "part_id")
              .select("city", (F.col("_cities") > 1).alias("_shared"), order_key.alias("_key")))
    first = marked.where("_shared").groupBy("city").agg(F.min("_key").alias("_first"))
    per_city = (marked.join(first, "city", "left").groupBy("city")
                .agg(F.count(F.lit(1)).alias("candidates"),
                     F.count_if("_shared").alias("shared_candidates"),
                     F.count_if(F.col("_key") <= F.col("_first")).alias("_upto")))
    return (requested.join(per_city, "city", "left")
            .select("city", F.col("requests").cast("bigint"),
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("shared_candidates", F.lit(0)).cast("bigint")
                    .alias("shared_candidates"),
                    F.when(F.col("shared_candidates") > 0, F.col("_upto").cast("bigint"))
                    .alias("first_shared_position")))


REMOVAL_CONTENTION_SQL = f"""
WITH {SHIPMENTS_STRIPPED},
r AS (SELECT trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS city
      FROM removal_requests),
rc AS (SELECT city, count(*) AS requests FROM r WHERE city IS NOT NULL AND strlen(city) >= 2
       GROUP BY city),
cp AS (SELECT DISTINCT j.city, p.part_id, p.weight FROM sh s
       JOIN projects j ON j.project_id = s.project_id JOIN parts p ON p.part_id = s.part_id
       WHERE j.city IN (SELECT city FROM rc)),
n AS (SELECT part_id, count(*) AS cities FROM cp GROUP BY part_id),
ranked AS (SELECT cp.city, n.cities, row_number() OVER (PARTITION BY cp.city
                  ORDER BY cp.weight ASC NULLS LAST, cp.part_id) AS pos
           FROM cp JOIN n ON n.part_id = cp.part_id)
SELECT rc.city, rc.requests, count(ranked.pos) AS candidates,
       count(ranked.pos) FILTER (WHERE ranked.cities > 1) AS shared_candidates,
       min(ranked.pos) FILTER (WHERE ranked.cities > 1) AS first_shared_position
FROM rc LEFT JOIN ranked ON ranked.city = rc.city
GROUP BY rc.city, rc.requests
"""


# --- add_suppliers_per_request -----------------------------------------------

def prior_minimum(df: DataFrame, value: str, order: list[str], ws: Workspace,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``_prior_min``: the least ``value`` over rows earlier in
    ``order`` (null for the first row).

    Rows are range-partitioned by ``order``; each partition takes a running
    window minimum, then adds the minimum of all earlier partitions.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = ws.write(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()),
                      "ranged")
    local = ranged.withColumn("_local", F.min(value).over(
        Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
    per_part = ranged.groupBy("_pid").agg(F.min(value).alias("_pmin"))
    before = per_part.withColumn("_before", F.min("_pmin").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).drop("_pmin")
    return (local.join(F.broadcast(before), "_pid")
            .withColumn("_prior_min", F.least("_local", "_before"))
            .drop("_pid", "_local", "_before"))


def add_suppliers_per_request(spark: SparkSession, root: str, digits: int = 5) -> DataFrame:
    """New suppliers made one request at a time, each with the template it
    copied (least active supplier among existing and earlier added ones)."""
    t = tables(spark, root)
    ws = Workspace(spark, "add_suppliers_per_request")
    first = ws.write(supplier_activity(t.suppliers, t.shipments)
                     .orderBy("activity", "supplier_id").limit(1), "first_template")
    if first.isEmpty():
        raise ValueError("the suppliers table is empty: there is no template to copy")
    labelled = validated_requests(t.supplier_requests)
    accepted = (labelled.where(F.col("status") == "valid")
                .join(t.supplier_requests.select("request_id", "received_at"), "request_id"))
    keys = assign_unique_keys(spark, accepted.select("request_id"),
                              t.suppliers.select("supplier_id"), ws, digits=digits)
    rows = prior_minimum(accepted.join(keys, "request_id"), "supplier_id", ORDER, ws)
    tpl = F.broadcast(first.select(F.col("supplier_id").alias("_t_id"), F.col("activity").alias("_t_act"),
                                   F.col("rating").alias("_t_rating"), F.col("city").alias("_t_city")))
    template = F.when(F.col("_t_act") == 0, F.least("_t_id", "_prior_min")) \
        .otherwise(F.coalesce("_prior_min", "_t_id"))
    # A template added earlier copied its own attributes from the first
    # template, so every request ends up with the first template's values.
    out = rows.crossJoin(tpl).select(
        "request_id", "supplier_id", F.col("name_clean").alias("name"),
        F.coalesce("_t_rating", F.lit(0)).alias("rating"),
        F.coalesce("_t_city", F.lit("")).alias("city"),
        template.alias("template_id"))
    out = ws.write(out, "new_suppliers")
    t.suppliers.unionByName(out.select("supplier_id", "name", "rating", "city")) \
        .write.mode("errorifexists").parquet(ws.path("suppliers"))
    return out
