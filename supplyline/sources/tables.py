"""Declared schemas of the supply tables and how they are read.

The tables live in one folder (a namespace), one Parquet table per name:
``<root>/<name>.parquet``. Shipment ids arrive blank-padded from a
fixed-width export; :attr:`SupplyTables.shipments` strips that padding once,
right after the scan, so every join compares clean ids.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.functions.columns import strip_id

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("city", T.StringType()),
])
PARTS = T.StructType([
    T.StructField("part_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("city", T.StringType()),
])
PROJECTS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("city", T.StringType()),
])
SHIPMENTS = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("part_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("qty", T.ShortType()),
])
SUPPLIER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
SUPPLIER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])
REMOVAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "suppliers": SUPPLIERS,
    "parts": PARTS,
    "projects": PROJECTS,
    "shipments": SHIPMENTS,
    "supplier_requests": SUPPLIER_REQUESTS,
    "supplier_changes": SUPPLIER_CHANGES,
    "removal_requests": REMOVAL_REQUESTS,
}

# Declared text widths: ids are 6 wide; names, colours and cities 20.
DECLARED_WIDTHS = {
    "suppliers": {"supplier_id": 6, "name": 20, "city": 20},
    "parts": {"part_id": 6, "name": 20, "color": 20, "city": 20},
    "projects": {"project_id": 6, "city": 20},
    "shipments": {"supplier_id": 6, "part_id": 6, "project_id": 6},
}

ID_COLUMNS = ("supplier_id", "part_id", "project_id")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema; no inference pass."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_table_strict(spark: SparkSession, root: str, name: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """Scan one table, failing when a declared column is missing or mistyped.

    Only the Parquet footer is read to check; the scan itself stays lazy.
    """
    schema = schema or SCHEMAS[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema}
    for field in schema:
        if field.name not in stored:
            raise ValueError(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise TypeError(f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return read_table(spark, root, name, schema)


def conform_ids(df: DataFrame) -> DataFrame:
    """Strip the fixed-width padding from every id column present."""
    return df.withColumns({c: strip_id(c) for c in ID_COLUMNS if c in df.columns})


class SupplyTables:
    """The supply tables of one namespace, read lazily and once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.read("suppliers")

    @cached_property
    def parts(self) -> DataFrame:
        return self.read("parts")

    @cached_property
    def projects(self) -> DataFrame:
        return self.read("projects")

    @cached_property
    def shipments_raw(self) -> DataFrame:
        return self.read("shipments")

    @cached_property
    def shipments(self) -> DataFrame:
        """Shipments with ids stripped of trailing blanks."""
        return conform_ids(self.shipments_raw)

    def shipments_with_id(self, col: str, value: str) -> DataFrame:
        """Shipments whose ``col`` id, stripped, equals ``value``.

        A stored id is the clean id followed by blanks, so it starts with the
        clean id: that prefix test is pushed into the Parquet scan (row groups
        whose min/max rule it out are skipped), and the exact comparison on
        the stripped id runs after it.
        """
        value = value.rstrip(" ")
        raw = self.shipments_raw.where(F.col(col).startswith(value))
        return conform_ids(raw).where(F.col(col) == value)

    @cached_property
    def supplier_requests(self) -> DataFrame:
        return self.read("supplier_requests")

    @cached_property
    def supplier_changes(self) -> DataFrame:
        return self.read("supplier_changes")

    @cached_property
    def removal_requests(self) -> DataFrame:
        return self.read("removal_requests")
