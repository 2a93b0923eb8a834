"""Documents drawn so that together they resemble a target collection of texts.

Texts are described by how often runs of one to three words occur in them, each
run counted in one of a fixed number of hashed buckets. A bucket gains what it
is more frequent in the target than in the documents, on a logarithmic scale,
and a document weighs the sum of its runs' gains. Random noise of a Gumbel
distribution on top of the weights turns "the highest scores" into a draw
without replacement in which likelier documents have the better chance.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import mod, mul
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from supplyline.llm.words import small_batches
from supplyline.session import Workspace

BUCKETS = 10_000
RUN = 3  # words in the longest run that is counted
LEAST_WORDS = 20  # in a document that may be drawn
PERCENT = 5  # of those documents that are drawn
SEED = 42
PIECE = 1 << 20  # bytes of a text that are split into words at a time

# Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def run_buckets(text: bytes) -> Iterator[int]:
    """The bucket of every run of 1 to RUN words: the CRC-32 of its words, joined by one blank."""
    text, start, last = text.translate(PLAIN), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        words = last + text[start:end].split()
        more = [b" " + word for word in words]
        sums = list(map(crc32, words))
        for n in range(RUN):  # the checksum of n + 1 words is the seed for that of n + 2
            yield from map(mod, sums[max(0, len(last) - n):], repeat(BUCKETS))
            sums = list(map(crc32, more[n + 1:], sums))
        start, last = end, words[1 - RUN:]


def bucket_counts(texts: DataFrame, text: str = "text") -> list[int]:
    """How many runs of all texts fall into each bucket. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in small_batches(batches, text):
            for value in batch.column(text).cast(pa.binary()).to_pylist():
                counts.update(run_buckets(value or b""))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    totals = texts.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row.bucket: row.n for row in totals.collect()}  # BUCKETS rows at most
    return [found.get(bucket, 0) for bucket in range(BUCKETS)]


def bucket_gains(ours: list[int], wanted: list[int]) -> list[int]:
    """Thousandths of the logarithm by which a bucket's share in ``wanted`` exceeds that in ``ours``."""
    our_size, wanted_size = float(sum(ours) + BUCKETS), float(sum(wanted) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1) * our_size / ((s + 1) * wanted_size))) for s, t in zip(ours, wanted)]


def noise(id: object, seed: int = SEED) -> int:
    """Thousandths of a Gumbel-distributed value that depends on ``id`` and ``seed`` alone."""
    drawn = int(hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def score(documents: DataFrame, gains: list[int], id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """Per document: its id, n_features (runs), weight (sum of their gains) and score (weight and noise)."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)
    shape = documents.select(id, *[F.lit(0).cast("long").alias(c) for c in ("n_features", "weight", "score")]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = sent.value.__getitem__
        for batch in small_batches(batches, text):
            rows = []
            for name, value in zip(batch.column(id).to_pylist(), batch.column(text).cast(pa.binary()).to_pylist()):
                counts = Counter(run_buckets(value or b""))
                weight = sum(map(mul, counts.values(), map(gain_of, counts)))
                rows.append((counts.total(), weight, weight + noise(name, seed)))
            made = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(id), *made], [id, "n_features", "weight", "score"])

    return documents.select(id, text).mapInArrow(run, shape)


def resample(documents: DataFrame, target: DataFrame, work: Workspace, id: str = "doc_id", text: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    Returns every document's id, n_features, weight, score and rank: 1, 2, 3 ...
    for the drawn ones by falling score, ties to the smaller id; null for the
    others. Documents with fewer than ``least_words`` words, null and empty texts
    among them, are never drawn and don't count towards the percentage. An empty
    ``target`` prefers documents of rare runs. Repeated rows are documents of
    their own with equal scores. Other columns play no part; join the ids with
    ``documents`` for the texts drawn.
    """
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, text))
    long_enough = F.col("n_features") >= sum(max(least_words - n, 0) for n in range(RUN))
    scored = work.write(score(documents, gains, id, text, seed).withColumn("may", long_enough), "scores")
    # Only ids and numbers are put in order: each piece is ranked in a task of its own.
    order = [F.desc("may"), F.desc("score"), F.asc(id)]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = work.write(scored.repartitionByRange(parts, *order).withColumn("_piece", F.spark_partition_id()), "in_order")
    sizes = pieces.groupBy("_piece").agg(F.count("*").alias("rows"), F.count_if("may").alias("may")).orderBy("_piece").collect()
    drawn, before, starts = percent * sum(s.may for s in sizes) // 100, 0, []
    for size in sizes:
        starts.append((size["_piece"], before))
        before += size.rows
    first = documents.sparkSession.createDataFrame(starts, "_piece int, _before long")
    place = F.row_number().over(W.partitionBy("_piece").orderBy(*order)) + F.col("_before")
    return (pieces.join(F.broadcast(first), "_piece").withColumn("place", place)
            .select(id, "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw one in twenty documents so that they resemble the benchmark's texts."""
    documents, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark, Workspace(spark, "benchmark_like_documents"))
