"""Integrity constraints as audit jobs that return their violations.

Parquet tables cannot enforce keys or checks, so each constraint is a query
over the filled table: what would a database reject if the constraint were
added now?
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, table_name: str, key: str,
                        required: Sequence[str]) -> DataFrame:
    """One row per (row, required column) that is null: table_name, row_id, column_name."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("string").alias("row_id"),
                      F.explode(F.array_compact(missing)).alias("column_name")))


def repeated_values(df: DataFrame, cols: Sequence[str], nulls_distinct: bool = True,
                    count_name: str = "occurrences") -> DataFrame:
    """Values of ``cols`` held by more than one row, with their row count.

    With ``nulls_distinct`` (SQL's default), a combination containing a null
    never repeats; otherwise nulls group like values.
    """
    if nulls_distinct:
        df = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) \
            if len(cols) > 1 else df.where(F.col(cols[0]).isNotNull())
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def primary_key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: ``null`` if any part is null
    (even once), else ``repeated`` when held by more than one row."""
    any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 \
        else F.col(cols[0]).isNull()
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    return (grouped.withColumn("problem", F.when(any_null, F.lit("null"))
                               .when(F.col("occurrences") > 1, F.lit("repeated")))
            .where(F.col("problem").isNotNull()))


def check_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which ``rule`` is false; unknown passes, as in SQL."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return (child.where(F.col(child_col).isNotNull())
            .join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti"))


def orphan_keys_by_column(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """(col, id, rows): for each reference column of ``child`` named in
    ``parents``, the non-null ids that no parent row holds, with how many
    child rows carry each. Each parent is a one-column DataFrame of its keys
    under the child column's name.

    One scan of ``child``: every row becomes one (col, id) pair per column,
    counted per task before the shuffle, so a hot id costs one row per task.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("id"))
                                for c in parents]))
    ids = (child.select(pairs.alias("_p")).select("_p.*").where(F.col("id").isNotNull())
           .groupBy("col", "id").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(DataFrame.unionByName,
                   [parent.select(F.lit(c).alias("col"), F.col(c).alias("id"))
                    for c, parent in parents.items()])
    return ids.join(known, ["col", "id"], "left_anti")
