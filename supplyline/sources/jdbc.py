"""Relational servers as sources and sinks.

Reads are split into partitions by predicates that together cover every row
exactly once, nulls and out-of-range keys included. Appends go to a fresh
staging table first (one write per Spark partition) and are then moved into
the target by a single ``INSERT ... SELECT`` in one transaction, so the
target gains all rows or none. Server address and credentials are always
arguments or session settings, never literals.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def credentials_from_conf(spark: SparkSession, prefix: str = "spark.supplyline.jdbc") -> dict:
    """``user``, ``password`` and ``driver`` from session settings under ``prefix``."""
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"{prefix}.{key}", None)
        if value:
            props[key] = value
    return props


def range_predicates(column: str, boundaries: Sequence[str | int]) -> list[str]:
    """Predicates splitting ``column`` at sorted ``boundaries``; the first
    range also takes nulls, so every row matches exactly one predicate."""
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    if not boundaries:
        return ["1 = 1"]
    preds = [f"({column} < {lit(boundaries[0])} OR {column} IS NULL)"]
    for lo, hi in zip(boundaries, boundaries[1:]):
        preds.append(f"({column} >= {lit(lo)} AND {column} < {lit(hi)})")
    preds.append(f"({column} >= {lit(boundaries[-1])})")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              predicates: Sequence[str] | None = None, column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in parallel partitions.

    Give ``predicates`` (see :func:`range_predicates`) for any key type, or a
    numeric ``column`` with bounds; Spark then sends values below ``lower``
    (and nulls) to the first partition and values above ``upper`` to the
    last, so bounds only shape the split, never filter.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _execute(spark: SparkSession, url: str, properties: dict, statements: Sequence[str]) -> None:
    """Run ``statements`` in one transaction over a JDBC connection of the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict,
                columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to ``table`` all or nothing.

    A key clash (or any other error) in the final statement rolls the whole
    append back; the staging table is dropped either way.
    """
    spark = df.sparkSession
    cols = list(columns or df.columns)
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    col_list = ", ".join(cols)
    try:
        df.select(cols).write.jdbc(url, staging, mode="errorifexists", properties=properties)
        _execute(spark, url, properties,
                 [f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging}"])
    finally:
        _execute(spark, url, properties, [f"DROP TABLE IF EXISTS {staging}"])
