"""A hand-made supply fixture covering bounds, ties, nulls and repeats.

All rows are made up for the tests. City names are Cyrillic on purpose:
Париж is Paris, Рим Rome, Лондон London, Афины Athens, Осло Oslo.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from supplyline.sources.tables import SCHEMAS

SUPPLIERS = [("S1", "Anna", 20, "Лондон"), ("S2", "Boris", 10, "Париж"),
             ("S3", "Clara", 30, "Париж"), ("S4", "Denis", 20, "Лондон"),
             ("S5", "Elena", None, None), ("S6", "Fedor", 0, "Афины"),
             ("S7", "Galina", 35, "Рим")]
PARTS = [("P1", "nut", "red", 10, "Лондон"), ("P2", "bolt", "green", 17, "Париж"),
         ("P3", "screw", "blue", 20, "Рим"), ("P4", "washer", "red", 25, "Рим"),
         ("P5", "cam", "blue", 10, "Париж"), ("P6", "pin", "grey", 1, "Осло"),
         ("P7", "shim", "grey", None, "Осло")]
PROJECTS = [("J1", "Париж"), ("J2", " ПАРИЖ "), ("J3", "Рим"), ("J4", "Афины"),
            ("J5", "Лондон"), ("J6", "Осло")]
_SHIPMENTS = [("S1", "P1", "J1", 500), ("S1", "P2", "J3", 100), ("S1", "P3", "J3", 50),
              ("S1", "P4", "J3", 10), ("S1", "P5", "J1", 101), ("S1", "P6", "J3", 4),
              ("S1", "P7", "J3", 5), ("S2", "P2", "J3", 200), ("S2", "P3", "J2", 300),
              ("S3", "P6", "J4", 7), ("S4", "P1", "J4", 499), ("S4", "P4", "J4", 241),
              ("S4", "P4", "J4", 241), ("S7", "P7", "J6", None)]
# Shipment ids come blank-padded to six characters, as from a fixed-width export.
SHIPMENTS = [tuple(v.ljust(6) if isinstance(v, str) else v for v in r[:3]) + (r[3],)
             for r in _SHIPMENTS]
_T = dt.datetime(2026, 3, 1, 12, 0, 0)
SUPPLIER_REQUESTS = [(1, "  Ivan ", _T), (2, None, _T), (3, "", _T), (4, " a ", _T),
                     (5, "Я", _T), (6, "0", _T), (7, "Ivan", _T + dt.timedelta(hours=1))]


def write_tables(spark: SparkSession, root: str, **tables) -> str:
    """Write each given table (rows) as ``<root>/<name>.parquet`` with its
    declared schema; tables not given default to the fixture above."""
    defaults = {"suppliers": SUPPLIERS, "parts": PARTS, "projects": PROJECTS,
                "shipments": SHIPMENTS, "supplier_requests": SUPPLIER_REQUESTS}
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
