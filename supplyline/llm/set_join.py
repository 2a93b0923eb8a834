"""Texts whose sets of word n-grams are alike, by an exact Jaccard join.

An inverted index holds, for each set, only its first n-grams in a common order
with rare ones first: two sets that are alike enough share one of those. An
n-gram that no other set has needs no index list at all. Lists are cut into
blocks by set size, and entries at positions that leave too few n-grams to
share are skipped. Most sets take their answer from a similar set: a set that
is linked with the one that leads its lists belongs to that set's group, and
only sets of different groups are compared further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplyline.llm.components import components
from supplyline.llm.repeats import Repeats, filter_of
from supplyline.llm.words import WORD_BASE, mix, range_hashes, small_batches, split_words
from supplyline.session import Workspace

WORDS = 4  # in an n-gram
PERCENT = 85  # of the union that two linked sets share at least
COMMON = 32  # sets that an n-gram occurs in from which it counts as common
MOST_COMMON = 1 << 20  # common n-grams whose exact counts order the index; others follow their hashes
PART = 32 << 20  # bytes of text whose n-grams are counted together, at most about
SPREAD = 256  # pairs that one copy of a set's n-grams is compared in, about
BITS = 512
LOW = np.uint64((1 << 40) - 1)


def gram_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and where each text's set starts.

    A-Z count as a-z. A text with fewer than n words has its whole sequence as
    its only n-gram; one without words has none.
    """
    words = split_words(column)
    hashes, counts, first = words.hashes(fold_case=True), words.counts, words.first
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes))
    at = at[(at + n <= first[text + 1]) | (at == first[text])] if len(at) else at
    text = text[at]
    grams = range_hashes(hashes, WORD_BASE, at, np.minimum(at + n, first[text + 1]))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def token(grams: np.ndarray, parts: int) -> np.ndarray:
    """What an n-gram is counted by: its part and 40 more bits."""
    return mix((part_of(grams, parts) << np.uint64(40)) | (grams & LOW))


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    return (grams >> np.uint64(40)) % np.uint64(parts)


def repeated_grams(texts: DataFrame, n: int, parts: int) -> DataFrame:
    """(hash, n) of every n-gram that occurs in more than one text, n being in how many.

    Each task counts its own n-grams and sends them in ``parts`` packed pieces,
    so even an n-gram of every text is sent once a slice.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            grams, times = np.unique(gram_sets(batch.column("text"), n)[0], return_counts=True)
            part = part_of(grams, parts)
            order = np.argsort(part, kind="stable")
            grams, times, cuts = grams[order] & LOW, np.minimum(times[order], 65535), np.searchsorted(part[order], np.arange(parts + 1))
            often = times > 1
            rows = [(i, (grams[a:b] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(), (grams[a:b] >> np.uint64(32)).astype(np.uint8).tobytes(),
                     np.flatnonzero(often[a:b]).astype(np.uint32).tobytes(), times[a:b][often[a:b]].astype(np.uint16).tobytes())
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "low", "high", "often", "times"])

    def add_up(key, table):
        grams, times = [], []
        for low, high, often, some in zip(*(table[c].to_pylist() for c in ("low", "high", "often", "times"))):
            grams.append(np.frombuffer(low, np.uint32) | (np.frombuffer(high, np.uint8).astype(np.uint64) << np.uint64(32)))
            times.append(np.ones(len(grams[-1]), np.int64))
            times[-1][np.frombuffer(often, np.uint32)] = np.frombuffer(some, np.uint16)
        grams, times = np.concatenate(grams), np.concatenate(times)
        order = np.argsort(grams)
        grams, times = grams[order], times[order]
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        total = np.add.reduceat(times, starts)
        hashes = mix((np.uint64(key[0].as_py()) << np.uint64(40)) | grams[starts][total > 1])
        return pa.table({"hash": hashes.view(np.int64), "n": total[total > 1]})

    packed = texts.select("text").mapInArrow(count, "part long, low binary, high binary, often binary, times binary")
    return packed.groupBy("part").applyInArrow(add_up, "hash long, n long")


def index_sets(texts: DataFrame, n: int, percent: int, parts: int, known: Repeats, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per text: id, size, same (hash of the whole set), tokens and places to index, grams, odd.

    ``odd`` has a bit for each of BITS classes of n-grams: whether the set holds
    an odd number of them. Each n-gram that only one of two sets has flips one bit.
    A text with nothing to index can't be linked; its grams are left out.
    """
    sent = texts.sparkSession.sparkContext.broadcast((known, *common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            known, often, times = sent.value
            grams, first = gram_sets(batch.column("text"), n)
            tokens = token(grams, parts)
            rank = known.hold(tokens).astype(np.int64)  # 0: nobody else has it, 1: rare, more: common
            if len(often):
                at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
                rank = np.where(often[at] == tokens, times[at], rank)
            rows = []
            for a, b in zip(first[:-1], first[1:]):
                size = int(b - a)
                prefix = size - -(-percent * size // 100) + 1 if size else 0
                alone = int((rank[a:b] == 0).sum())
                same = int(range_hashes(grams[a:b], WORD_BASE, np.array([0]), np.array([size]))[0].view(np.int64)) if size else 0
                if alone >= prefix:
                    rows.append((size, same, [], [], None, None))
                    continue
                order = np.lexsort((tokens[a:b], rank[a:b]))[alone:prefix]
                odd = np.packbits(np.bincount((grams[a:b] % np.uint64(BITS)).astype(np.int64), minlength=BITS) % 2 == 1).view(np.int64)
                rows.append((size, same, tokens[a:b][order].view(np.int64), np.arange(alone, prefix, dtype=np.int32), grams[a:b].tobytes(), odd))
            size, same, index, places, kept, odd = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(same, pa.int64()), pa.array(index, pa.list_(pa.int64())),
                 pa.array(places, pa.list_(pa.int32())), pa.array(kept, pa.binary()), pa.array(odd, pa.list_(pa.int64()))],
                ["id", "size", "same", "tokens", "places", "grams", "odd"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        run, f"id {kind}, size long, same long, tokens array<long>, places array<int>, grams binary, odd array<long>")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share an n-gram can be alike, by its positions and by their odd bits."""
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("size", "place") for x in (a, b))
    most = F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b)  # shared n-grams
    apart = sum(F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in range(BITS // 64))
    return ((100 + percent) * most >= percent * (size_a + size_b)) & ((100 + percent) * apart <= (100 - percent) * (size_a + size_b))


def with_grams(pairs: DataFrame, often: DataFrame, grams: DataFrame, one: str, other: str) -> DataFrame:
    """``pairs`` with the n-grams of ``one`` of their two sets.

    A set that is in many pairs has a number of ``copies`` in ``often``; each
    copy of its n-grams meets a share of its pairs, in a task of its own.
    """
    copies = F.coalesce("copies", F.lit(1))
    dealt = pairs.join(often, one, "left").withColumn("copy", F.pmod(F.xxhash64(other), copies)).drop("copies")
    sets = (grams.select(F.col("id").alias(one), F.col("grams").alias(f"grams_{one}")).join(often, one, "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("copies"))
    return dealt.join(sets, [one, "copy"]).drop("copy")


def linked(pairs: DataFrame, grams: DataFrame, percent: int, work: Workspace, name: str) -> DataFrame:
    """The pairs (a, b) whose sets are alike, by their whole sets; written as ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = both = work.write(pairs, f"{name}_tried")
    for one, other in (("a", "b"), ("b", "a")):
        often = pairs.groupBy(one).agg(F.ceil(F.count("*") / SPREAD).alias("copies")).where("copies > 1")
        both = with_grams(both, work.write(often, f"{name}_often_{one}"), grams, one, other)
    return work.write(both.select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long"), name)


def similar_sets(texts: DataFrame, work: Workspace, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``texts`` (id, text): id, size (of its set), root (the smallest id it is linked with, over any number of links).

    Two texts are linked when ``percent`` of the union of their sets is in both.
    Texts without words, null ones too, are linked with nothing. Equal sets are
    compared once. Rows without an id are never linked and have no root.
    """
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes")).first().bytes or 0
    parts = max(16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART)
    counted = work.write(repeated_grams(texts, n, parts), "repeated")
    often = counted.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "hash").limit(MOST_COMMON).toArrow()
    hashes, times = often["hash"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(hashes)
    sets = work.write(index_sets(texts, n, percent, parts, filter_of(counted), (hashes[order], times[order])), "sets")

    # equal sets: the smallest id stands for all
    classes = work.write(sets.where("size > 0 and id is not null").groupBy("same", "size").agg(F.min("id").alias("first")), "classes")
    first = sets.where("grams is not null").join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent)).alias("band")
    lists = work.write(first.select("id", "size", band, F.col("places")[0].alias("alone"), F.explode(F.arrays_zip("tokens", "places")).alias("x"))
                       .select("id", "size", "band", "alone", F.col("x.tokens").alias("token"), F.col("x.places").alias("place")), "lists")

    # Each set is compared with the set that leads most of its lists. The one with
    # the fewest n-grams of its own leads: of many edited copies, that is the original.
    leaders = (lists.groupBy("token").agg(F.min(F.struct("alone", "id")).alias("best"), F.count("*").alias("sets"))
               .where("sets > 1").select("token", F.col("best.id").alias("leader")))
    chosen = (lists.join(leaders, "token").where("id <> leader").groupBy("id", "leader").count()
              .groupBy("id").agg(F.max(F.struct("count", (-F.col("leader")).alias("minus"))).alias("best")))
    pairs = chosen.select(F.col("id").alias("a"), (-F.col("best.minus")).alias("b"))
    links = linked(pairs, first.select("id", "grams"), percent, work, "leader_links")
    groups = components(links, work, "groups")

    # lists that hold several groups: compare sets of different groups, in blocks of like size
    lists = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = lists.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
    lists = work.write(lists.join(mixed, "token", "left_semi").join(first.select("id", "odd"), "id"), "mixed_lists")
    near = lists.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    more = (lists.alias("x").join(near.alias("y"), ["token", "band"])
            .where((F.col("x.root") != F.col("y.root")) & may_link("x", "y", percent))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = links.union(linked(more, first.select("id", "grams"), percent, work, "other_links"))

    roots = components(links, work, "all_groups").withColumnRenamed("node", "first")
    classes = classes.join(roots, "first", "left").select("same", "size", F.coalesce("root", "first").alias("root"))
    return (sets.select("id", "size", F.when(F.col("id").isNotNull(), F.col("same")).alias("same")).join(classes, ["same", "size"], "left")
            .select("id", "size", F.coalesce("root", "id").alias("root")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the size of its set of word n-grams and the group of near copies it belongs to."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    groups = similar_sets(documents, Workspace(spark, "similar_documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("root").alias("component_id"))
