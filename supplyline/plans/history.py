"""The suppliers table through time: its versions, and what was known at given moments.

Both jobs need the rows in one order: by supplier and time, or by time alone.
The order is cut into pieces of about equal size that separate tasks walk. What
a piece has to know about its neighbours is one row a piece, so neither a
supplier with most of the changes nor a busy hour ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.operators.relational import cut_by_order
from supplyline.plans.common import tables
from supplyline.plans.ingest import CHANGE_OPS
from supplyline.session import Workspace

VERSION = ["supplier_id", "name", "rating", "city"]


def effective_changes(changes: DataFrame) -> DataFrame:
    """The valid changes. Of a supplier's changes of one instant only that with the largest change_id counts."""
    valid = changes.withColumn("op", F.lower("op")).where(F.col("op").isin(*CHANGE_OPS))
    last = F.max(F.struct("change_id", "op", "name", "rating", "city")).alias("_last")
    return valid.groupBy("supplier_id", "changed_at").agg(last).select("supplier_id", "changed_at", "_last.*")


def versions(suppliers: DataFrame, changes: DataFrame, ws: Workspace) -> DataFrame:
    """Every version of every supplier with the period ``valid_from`` to ``valid_to`` in which it was in force.

    The first version of a supplier in ``suppliers`` has no start, the version
    in force at the end has no end.
    """
    base = suppliers.select(*VERSION, F.lit("insert").alias("op"), F.lit(None).cast("timestamp").alias("changed_at"))
    rows = base.unionByName(effective_changes(changes).drop("change_id"))
    order = ["supplier_id", "changed_at"]
    pieces = cut_by_order(rows, order, ws, "by_supplier")
    firsts = pieces.groupBy("_piece").agg(F.min(F.struct(*order)).alias("_first"))
    after = F.lead("_first").over(Window.orderBy("_piece")).alias("_after")  # one row per piece
    following = F.coalesce(F.lead(F.struct(*order)).over(Window.partitionBy("_piece").orderBy(*order)), F.col("_after"))
    ended = (pieces.join(F.broadcast(firsts.select("_piece", after)), "_piece")
             .withColumn("_next", following).where(F.col("op") != "delete"))
    valid_to = F.when(F.col("_next.supplier_id") == F.col("supplier_id"), F.col("_next.changed_at"))
    return ended.select(*VERSION, F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"))


def supplier_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the suppliers table, for questions about any moment in the past."""
    t = tables(spark, root)
    return versions(t.suppliers, t.supplier_changes, Workspace(spark, "supplier_history"))


def request_context(spark: SparkSession, root: str) -> DataFrame:
    """For each add-supplier request the number of suppliers at that moment and the latest change before it.

    The number of suppliers moves by one wherever a version starts or ends, so it
    is a running total over time. Changes of a request's own instant come before it.
    """
    t, ws = tables(spark, root), Workspace(spark, "request_context")
    history = ws.write(versions(t.suppliers, t.supplier_changes, ws), "versions")
    steps = history.select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))).alias("_s")).select("_s.*", F.lit(None).cast("long").alias("change_id"))
    changes = t.supplier_changes.where(F.lower("op").isin(*CHANGE_OPS)).select(F.col("changed_at").alias("at"), F.lit(0).alias("step"), "change_id")
    instants = steps.where("at IS NOT NULL").unionByName(changes).groupBy("at").agg(F.sum("step").alias("step"), F.max("change_id").alias("change_id"))
    requests = t.supplier_requests.select(F.col("received_at").alias("at"), "request_id")
    order = ["at", "request_id"]  # changes have no request_id and sort first
    pieces = cut_by_order(instants.unionByName(requests, allowMissingColumns=True), order, ws, "by_time")

    change = F.when(F.col("change_id").isNotNull(), F.struct("at", "change_id"))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)  # over one row per piece
    before = (pieces.groupBy("_piece").agg(F.sum("step").alias("_steps"), F.max(change).alias("_change"))
              .select("_piece", F.coalesce(F.sum("_steps").over(earlier), F.lit(0)).alias("_steps"), F.max("_change").over(earlier).alias("_change")))
    so_far = Window.partitionBy("_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (pieces.join(F.broadcast(before), "_piece")
             .withColumn("_total", F.col("_steps") + F.coalesce(F.sum("step").over(so_far), F.lit(0)))
             .withColumn("_latest", F.coalesce(F.max(change).over(so_far), F.col("_change"))))
    return known.where("request_id IS NOT NULL").select(
        "request_id", (F.col("_total") + t.suppliers.count()).alias("suppliers"),
        F.col("_latest.change_id").alias("last_change_id"), F.col("_latest.at").alias("last_changed_at"))
