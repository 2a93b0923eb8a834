"""Mix the sources of a corpus to target weights, in whole equal blocks of words.

Each source's documents are put in a seeded random order and cut into blocks of
almost equal word counts. The mix has a fixed number of blocks. The Sainte-Laguë
rule gives them to sources by highest quotient, target / (2k - 1) for a source's
k-th block, and every output shard gets a whole quota of each source's blocks. A
source takes its blocks in the random order, and starts over when it needs more
than it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from supplyline.llm.words import small_batches, split_words
from supplyline.session import Workspace

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
SHARE = 1.5  # words taken, as a share of all words
MOST = 2  # times that any text may be taken
BLOCK_WORDS = 1  # so that no source is too small to win its share of blocks
STEPS = 32  # divisors tried in one pass over the sources


def word_counts(df: DataFrame, text: str = "text", into: str = "size") -> DataFrame:
    """``df`` with ``text`` replaced by its number of words (null: 0)."""
    rest = [c for c in df.columns if c not in (text, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            counts = pa.array(split_words(batch.column(text)).counts.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [counts], [*rest, into])

    return df.select(*rest, text).mapInArrow(run, df.select(*rest, F.lit(0).cast("long").alias(into)).schema)


def running_total(df: DataFrame, order: list, value, into: str, work: Workspace, name: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over all rows before each row in ``order``.

    The rows are sorted into ranges, each range is summed on its own, and the
    ranges' totals (one number a partition) are added up before they are joined
    back, so no task sees more than its range.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = work.write(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), name)
    before = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
               .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = W.partitionBy("_range").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (ranged.withColumn(into, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_range").withColumn(into, F.col(into) + F.col("_offset"))
            .drop("_range", "_offset"))


def source_targets(sizes: DataFrame, work: Workspace, weights=WEIGHTS, share=SHARE, most=MOST) -> DataFrame:
    """Per source (source, source_size): its ``target`` in words.

    Sources share ``share`` of all words by weight. A target stops at ``most``
    times the source's size, and what it leaves goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_total(totals, [F.col("source").asc_nulls_last()], F.lit(1), "place", work, "sources")
    ranked = work.write(ranked.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int"))),
                        "weighted_sources")
    limit, rate, capped = F.col("source_size") * float(most), 0.0, -1
    while True:  # each pass caps further sources, so it ends; a few passes are usual
        full = limit <= F.lit(rate) * F.col("weight")
        now = ranked.agg(F.count_if(full).alias("capped"), F.sum("source_size").alias("all"),
                         F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
                         F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if now.capped == capped or not now.weight:
            break
        capped, rate = now.capped, (share * now.all - now.given) / now.weight
    return ranked.select("source", "source_size", F.least(limit, F.lit(rate) * F.col("weight")).alias("target"))


def award_blocks(claims: DataFrame, work: Workspace) -> DataFrame:
    """``claims`` (source, ideal, most) with ``won``: whole blocks, as many in all as the ideals add up to.

    Blocks go by highest quotient ideal / (2k - 1), ties to the first source, and
    a source stops at ``most``. Rounding ideal / d gives every block whose
    quotient is above d / 2; d is narrowed down, many values a pass, until no
    source has more than one block in doubt. Those are ranked.
    """
    def seats(divisor) -> Column:
        return F.least(F.col("most"), F.floor(F.col("ideal") / F.lit(divisor) + 0.5))

    def given(*divisors) -> list[int]:
        return list(claims.agg(*[F.sum(seats(d)) for d in divisors]).first())

    total = claims.agg(F.sum("ideal"), F.sum(F.when(F.col("ideal") > 0, F.col("most")))).first()
    house = min(round(total[0] or 0), total[1] or 0)
    if not house:
        return claims.withColumn("won", F.lit(0).cast("long"))
    low, high = 0.5, 2.0  # d is near 1, unless many sources are tiny or full
    while given(low)[0] < house:
        low /= 2
    while given(high)[0] >= house:
        high *= 2
    while claims.agg(F.max(seats(low) - seats(high))).first()[0] > 1:
        steps = [low + (high - low) * i / STEPS for i in range(STEPS)] + [high]
        last = max(i for i, n in enumerate(given(*steps)) if n >= house)
        if (steps[last], steps[last + 1]) == (low, high):
            break  # no number lies between them
        low, high = steps[last], steps[last + 1]
    won = given(high)[0]
    doubtful = claims.withColumn("won", seats(high)).withColumn("_more", seats(low) - F.col("won"))
    order = [F.desc("_more"), F.desc(F.col("ideal") / (2 * F.col("won") + 1)), F.col("source").asc_nulls_last()]
    ranked = running_total(doubtful, order, F.lit(1), "_rank", work, "quotients")
    return ranked.withColumn("won", (F.col("won") + (F.col("_rank") < house - won).cast("long")).cast("long")).drop("_more", "_rank")


def shard_quotas(awards: DataFrame, shards: int, work: Workspace) -> DataFrame:
    """``awards`` with ``quotas``: how many of the ``won`` blocks each shard gets.

    The blocks of all sources, one source after another, are dealt to the shards
    in turn. So a source's quotas differ by one at most, and so do the shards' totals.
    """
    dealt = running_total(awards, [F.col("source").asc_nulls_last()], F.col("won"), "_dealt", work, "dealt")

    def quota(shard: Column) -> Column:
        turn = F.pmod(shard - F.col("_dealt"), F.lit(shards))  # when the shard has its first turn at this source
        return F.floor((F.col("won") - turn + shards - 1) / shards).cast("long")

    return dealt.withColumn("quotas", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), quota)).drop("_dealt")


def mix_sources(df: DataFrame, work: Workspace, seed: int = 0, block_words: int = BLOCK_WORDS, shards: int = 64,
                most: int = MOST, **targets) -> DataFrame:
    """Per row of ``df`` (doc_id, text, source): size, source_size, target, taken, first_shard.

    ``taken`` counts the words the mix takes from the text, repeats included; it
    is at most ``most`` times its size. Within a source only the text at the
    border of the last block is taken in part. ``first_shard`` says which of the
    ``shards`` output shards the text's first copy goes to (null if not taken):
    the one whose quota its first block falls in. The same rows and
    seed give the same mix. Texts without words, null ones too, take no part; a
    null source is a source of its own, last in order.
    """
    sizes = work.write(word_counts(df.select("doc_id", "source", "text")), "sizes")
    blocks = F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long")
    claims = work.write(source_targets(sizes, work, most=most, **targets).withColumn("blocks", blocks).select(
        "*", F.coalesce(F.col("target") * F.col("blocks") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("ideal"),
        F.when(F.col("source_size") > 0, F.col("blocks") * most).otherwise(0).alias("most")), "claims")
    sources = work.write(shard_quotas(work.write(award_blocks(claims, work), "awards"), shards, work), "quotas")

    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size"]
    placed = running_total(sizes, order, F.col("size"), "before", work, "shuffled")
    starts = placed.groupBy("source").agg(F.min("before").alias("start"))
    plan = sources.alias("a").join(starts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        F.col("a.source").alias("_source"), "source_size", "target", "blocks", "won", "quotas", "start")
    rows = placed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    at = F.col("before") - F.col("start")
    last = F.floor(F.col("won") % F.col("blocks") * (F.col("source_size") / F.col("blocks")))  # words of the last, partial pass
    part = F.greatest(F.lit(0), F.least(F.col("size"), last - at))
    taken = F.floor(F.col("won") / F.col("blocks")) * F.col("size") + part
    block = F.floor(at * (F.col("blocks") / F.greatest("source_size", F.lit(1))))
    # a shard is passed while the quotas up to it end before the block
    passed = F.aggregate("quotas", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")), lambda x, quota: F.struct(
        (x.end + quota).alias("end"), (x.shard + (x.end + quota <= block).cast("int")).alias("shard")))
    return (rows.withColumn("taken", taken.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, F.least(passed.shard, F.lit(shards - 1))).alias("first_shard")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(documents, Workspace(spark, "source_mix")).drop("source")
