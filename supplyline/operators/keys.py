"""Making new keys from hashes and keeping them unique."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.columns import hex_key
from supplyline.session import Workspace

FULL_HASH = 32  # hexadecimal digits


def keys_with_collisions(requests: DataFrame, existing: DataFrame, key_col: str = "supplier_id",
                         prefix: str = "S", digits: int = 4) -> DataFrame:
    """Hash keys for ``requests`` with ``collides``: the key is already taken
    by ``existing`` or shared with another request of the batch."""
    keyed = requests.select("request_id", hex_key("request_id", prefix, digits).alias(key_col))
    shared = (keyed.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select(key_col, F.lit(True).alias("_shared")))
    taken = existing.select(key_col).distinct().withColumn("_taken", F.lit(True))
    return (keyed.join(shared, key_col, "left").join(taken, key_col, "left")
            .select("request_id", key_col,
                    (F.coalesce("_shared", F.lit(False)) | F.coalesce("_taken", F.lit(False)))
                    .alias("collides")))


def assign_unique_keys(spark: SparkSession, requests: DataFrame, existing: DataFrame,
                       ws: Workspace, key_col: str = "supplier_id", prefix: str = "S",
                       digits: int = 5) -> DataFrame:
    """A key per request, unique against ``existing`` and within the batch.

    Keys are hashes cut to ``digits``, or to more when the ids in use would
    fill over half of those. Of requests that hash to the same free key, the
    lowest request id gets it; only the others are hashed again and written
    again. Every fourth attempt adds a digit, up to the whole hash, so no
    number of requests runs out of keys.
    """
    in_use = existing.select(key_col).distinct()
    n_keys = in_use.count() + requests.count()
    while n_keys > 16 ** digits // 2 and digits < FULL_HASH:
        digits += 1
    waiting, settled, attempt = requests.select("request_id").distinct(), [], 0
    while True:
        width = min(FULL_HASH, digits + attempt // 4)
        tried = waiting.withColumn(key_col, hex_key("request_id", prefix, width, F.lit(attempt)))
        taken = reduce(DataFrame.union, [in_use, *(s.select(key_col) for s in settled)])
        first = tried.join(taken, key_col, "left_anti").groupBy(key_col).agg(F.min("request_id").alias("request_id"))
        settled.append(ws.write(first.select("request_id", key_col), f"keys_{attempt}"))
        waiting = ws.write(waiting.join(settled[-1], "request_id", "left_anti"), f"waiting_{attempt}")
        if waiting.isEmpty():
            return reduce(DataFrame.union, settled)
        attempt += 1
