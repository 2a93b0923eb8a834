"""Subquery forms, relational division and ordered selection.

Spark's SQL has no ``ANY``/``ALL`` comparisons and cannot correlate across
two query levels, so those forms are rewritten here into aggregates and
semi/anti joins. Anything joined against a one-row summary is broadcast:
its size is bounded by construction. All other joins are left to Catalyst
and adaptive execution, which broadcast only sides measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyline.session import Workspace

_SUMMARY = ("_n_rows", "_n_values", "_min", "_max")


def _summary(values: DataFrame, col: str) -> DataFrame:
    """One row: set size, non-null count, min and max of ``col``."""
    return F.broadcast(values.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.count(col).alias("_n_values"),
        F.min(col).alias("_min"),
        F.max(col).alias("_max"),
    ))


def compare_any(df: DataFrame, col: str, op: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``df`` where ``df[col] op v`` holds for some ``v`` in ``values``.

    SQL rules: nulls in the set never make a row qualify, an empty set
    qualifies nobody. ``=`` is a semi-join; the orderings compare with the
    extreme of the set.
    """
    if op == "=":
        keys = values.select(F.col(value_col).alias(col)).where(F.col(col).isNotNull())
        return df.join(keys.distinct(), col, "left_semi")
    x = F.col(col)
    test = {
        ">": x > F.col("_min"), ">=": x >= F.col("_min"),
        "<": x < F.col("_max"), "<=": x <= F.col("_max"),
        "<>": (x != F.col("_min")) | (x != F.col("_max")),
    }[op]
    return (df.crossJoin(_summary(values, value_col))
            .where(F.coalesce(test, F.lit(False)))
            .drop(*_SUMMARY))


def compare_all(df: DataFrame, col: str, op: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``df`` where ``df[col] op v`` holds for every ``v`` in ``values``.

    SQL rules: an empty set qualifies every row, even one whose value is
    null; otherwise a null on either side makes the comparison unknown,
    which drops the row.
    """
    x = F.col(col)
    test = {
        ">": x > F.col("_max"), ">=": x >= F.col("_max"),
        "<": x < F.col("_min"), "<=": x <= F.col("_min"),
        "=": (x == F.col("_min")) & (x == F.col("_max")),
    }.get(op)
    if op == "<>":
        keys = values.select(F.col(value_col).alias("_v"))
        kept = df.join(keys, x == F.col("_v"), "left_anti")
        summary = _summary(values, value_col)
        return (kept.crossJoin(summary)
                .where((F.col("_n_rows") == 0)
                       | (x.isNotNull() & (F.col("_n_values") == F.col("_n_rows"))))
                .drop(*_SUMMARY))
    if test is None:
        raise ValueError(f"unsupported comparison {op!r}")
    no_nulls = F.col("_n_values") == F.col("_n_rows")
    return (df.crossJoin(_summary(values, value_col))
            .where((F.col("_n_rows") == 0) | (no_nulls & F.coalesce(test, F.lit(False))))
            .drop(*_SUMMARY))


def divide(candidates: DataFrame, pairs: DataFrame, divisor: DataFrame,
           key: str, item: str) -> DataFrame:
    """Relational division: candidates paired with every item of ``divisor``.

    Counts, per candidate, the distinct divisor items among its pairs and
    keeps candidates whose count equals the divisor's size. An empty divisor
    keeps every candidate, as double negation does in SQL.
    """
    required = divisor.select(item).where(F.col(item).isNotNull()).distinct()
    size = F.broadcast(required.agg(F.count(F.lit(1)).alias("_required")))
    matched = (pairs.select(key, item).where(F.col(key).isNotNull())
               .join(required, item, "left_semi")
               .distinct()
               .groupBy(key).agg(F.count(F.lit(1)).alias("_matched")))
    return (candidates.join(matched, key, "left")
            .crossJoin(size)
            .where(F.coalesce(F.col("_matched"), F.lit(0)) == F.col("_required"))
            .drop("_matched", "_required"))


def single_value(sub: DataFrame) -> Column:
    """A one-column subquery as a scalar: null when empty, an error when it
    yields more than one row (Spark's scalar subquery, run once)."""
    return sub.scalar()


def find_duplicates(df: DataFrame, cols: Sequence[str], count_name: str = "dup_count") -> DataFrame:
    """Rows whose ``cols`` occur in two or more rows, each input row once.

    Nulls compare equal. The repeated keys are found by an aggregate (partial
    per map task, so a hot key costs one row per task), then joined back
    null-safely; adaptive execution splits a hot key's join partition.
    """
    counts = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))
    renamed = counts.select(*[F.col(c).alias(f"_k_{c}") for c in cols], count_name)
    cond = [df[c].eqNullSafe(renamed[f"_k_{c}"]) for c in cols]
    return df.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in cols])


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a bounded top-k (no full sort), and the
    numbering runs over the ``k`` survivors only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1.

    Spark plans a rank filter over a window as a partial group limit before
    the shuffle, so a hot group ships at most ``k`` rows per map task. It
    does so for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); the jobs here use small ``k``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def cut_by_order(df: DataFrame, order: Sequence[Column | str], ws: Workspace, name: str,
                 pieces: int | None = None) -> DataFrame:
    """``df`` written in pieces that follow one another in ``order``, numbered by ``_piece``."""
    n = pieces or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ws.write(df.repartitionByRange(n, *order).withColumn("_piece", F.spark_partition_id()),
                    name, partition_by=["_piece"])


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int, ws: Workspace,
         position: str = "position", pieces: int | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of ``df`` by ``order``, with their position.

    The table is cut into pieces by its order, and only the pieces that hold
    the page are sorted, so a deep page costs no more than the first one.
    """
    cut = cut_by_order(df, order, ws, "in_order", pieces)
    starts, at = {}, 0
    for row in cut.groupBy("_piece").count().orderBy("_piece").collect():
        if at < offset + size and at + row["count"] > offset:
            starts[row["_piece"]] = at
        at += row["count"]
    held = cut.where(F.col("_piece").isin(list(starts)))
    before = F.lit(0)
    for piece, start in starts.items():
        before = F.when(F.col("_piece") == piece, start).otherwise(before)
    place = F.row_number().over(Window.partitionBy("_piece").orderBy(*order)) + before
    return held.withColumn(position, place).where(F.col(position).between(offset + 1, offset + size)).drop("_piece")
