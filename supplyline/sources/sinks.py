"""Writing results: new tables in the catalog and checked appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.operators.mutations import out_of_range


def save_as_new_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Store ``df`` as a new catalog table; an existing table is an error.

    With ``path`` the table's files live there (shared storage) instead of
    the warehouse folder.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def create_empty_table(spark: SparkSession, name: str, schema: T.StructType,
                       path: str | None = None) -> DataFrame:
    """Create an empty typed catalog table and return it."""
    save_as_new_table(spark.createDataFrame([], schema), name, path)
    return spark.table(name)


class IntegerOverflow(ValueError):
    """A value does not fit the target's integer column; nothing was written."""


def insert_checked(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name, cast to the table's types.

    Narrowing integer casts are checked in one aggregate pass before any file
    is written, so an overflow leaves the table exactly as it was.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    narrow = [f for f in target if f.name in df.columns
              and isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType))
              and df.schema[f.name].dataType != f.dataType]
    if narrow:
        bad = df.agg(*[out_of_range(df, f.name, f.dataType.simpleString()).alias(f.name)
                       for f in narrow]).first()
        over = {k: v for k, v in bad.asDict().items() if v}
        if over:
            raise IntegerOverflow(f"values out of range for {table}: {over}")
    aligned = df.select([F.col(f.name).cast(f.dataType) if f.name in df.columns
                         else F.lit(None).cast(f.dataType) for f in target])
    aligned.write.insertInto(table)
