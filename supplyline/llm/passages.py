"""Remove passages that an earlier text already has.

Windows of words are tested level by level, from a quarter of the full length.
At each shorter length only one window in each neighbourhood is looked at, the
one with the lowest hash, which equal passages choose alike. Those that occur
once are dropped with all that contains them; only what contains one that is
repeated is looked at in twice the length, and at the full length compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyline.llm.repeats import Repeats, repeats
from supplyline.llm.words import WORD_BASE, Words, range_hashes, small_batches, split_words

WINDOW = 20  # words; a multiple of 4


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick.reduce(values[i:i + width]) for each i, where the window fits."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = pick(out[:len(out) - step], out[step:])
        have += step
    return out


def extend(least: np.ndarray, width: int, chosen: np.ndarray) -> np.ndarray:
    """Whether each place holds the lowest value, ``least[i]``, of some chosen range [i, i + width)."""
    limit = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    limit[chosen + width - 1] = least[chosen]
    return sliding(limit, width, np.maximum)


class Windows:
    """Windows of ``length`` words that lie within one text, for many texts at once.

    A window's anchor is the one of half its length with the lowest hash in it;
    that has an anchor of its own, a quarter as long as the window.
    """

    def __init__(self, words: Words, length: int):
        self.words, self.length = words, length
        self.hashes, n = words.hashes(), len(words.starts)
        self.text = np.repeat(np.arange(len(words.counts)), words.counts)
        self.starts = np.flatnonzero(np.arange(n) + length <= words.first[self.text + 1]) if n else np.zeros(0, int)
        if len(self.starts):
            self.halves, self.half_anchors = self.level(length // 2, length)

    def level(self, part: int, whole: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ranges of ``part`` words, and the lowest one in each range of ``whole`` words."""
        at = np.arange(len(self.hashes) - part + 1)
        hashes = range_hashes(self.hashes, WORD_BASE, at, at + part)
        return hashes, sliding(hashes, whole - part + 1, np.minimum)

    def anchors(self) -> np.ndarray:
        """Where the anchors of all windows start."""
        width = self.length - self.length // 2 + 1
        return np.flatnonzero(self.halves <= extend(self.half_anchors, width, self.starts))

    def quarters(self) -> np.ndarray:
        """Hashes of the anchors' own anchors, one per place."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        half, quarter = self.length // 2, self.length // 4
        hashes, least = self.level(quarter, half)
        return hashes[hashes <= extend(least, half - quarter + 1, self.anchors())]

    def extended(self, known: Repeats) -> np.ndarray:
        """Hashes of the anchors whose own anchor occurs more than once."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        at = self.anchors()
        _, least = self.level(self.length // 4, self.length // 2)
        return self.halves[at[known.hold(least[at])]]

    def repeated(self, known: Repeats) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows whose anchor occurs more than once."""
        if not len(self.starts):
            return self.starts, np.zeros(0, np.uint64)
        starts = self.starts[known.hold(self.half_anchors[self.starts])]
        return starts, range_hashes(self.hashes, WORD_BASE, starts, starts + self.length)


def repeated_anchors(texts: DataFrame, length: int) -> Repeats:
    """The anchors of windows of ``length`` words that occur more than once, found in two levels."""
    def count(hashes_of) -> Repeats:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                found, counts = np.unique(hashes_of(Windows(split_words(batch.column("text")), length)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(counts, 2))], ["hash", "n"])

        return repeats(texts.select("text").mapInArrow(run, "hash long, n long"))

    short = texts.sparkSession.sparkContext.broadcast(count(Windows.quarters))
    return count(lambda windows: windows.extended(short.value))


def find_windows(texts: DataFrame, length: int, known: Repeats) -> DataFrame:
    """Candidate windows (hash, id, start, later).

    Of equal windows that one task sees together, only the first goes on to be
    compared; the others are known to come ``later`` than another, and spread
    by their own id, so a passage that is everywhere doesn't gather in one task.
    """
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            windows = Windows(split_words(batch.column("text")), length)
            starts, hashes = windows.repeated(sent.value)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[windows.text[starts]] if len(starts) else starts
            starts = starts - windows.words.first[windows.text[starts]] if len(starts) else starts
            order = np.lexsort((starts, ids, hashes))
            hashes, ids, starts = hashes[order], ids[order].astype(np.int64), starts[order]
            later = np.zeros(len(order), bool)
            later[1:] = hashes[1:] == hashes[:-1]
            later[1:] &= (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1])
            keys = np.where(later, ids + starts, hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(later)],
                                             ["hash", "id", "start", "later"])

    return texts.where("id is not null").select("id", "text").mapInArrow(run, "hash long, id long, start int, later boolean")


def later_ones(windows: DataFrame) -> DataFrame:
    """(id, start) of each window that has an equal one before it, by id, then start."""
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = windows.repartition(parts, "hash").sortWithinPartitions("later", "hash", "id", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in ("hash", "id", "start")], 1)
            before = np.vstack([rows[:1] if last is None else last, rows[:-1]])
            same = (rows[:, 0] == before[:, 0]) & (rows != before).any(1)
            keep = same | batch.column("later").to_numpy(zero_copy_only=False)
            last = rows[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(rows[keep, 1]), pa.array(rows[keep, 2].astype(np.int32))], ["id", "start"])

    return ranked.mapInArrow(run, "id long, start int")


def remove_repeats(texts: DataFrame, length: int = WINDOW) -> DataFrame:
    """Per row of ``texts`` (id, text): id, kept (bytes), n_words, n_removed.

    A word goes if any window of ``length`` words that covers it also starts
    earlier: in a text with a smaller id, or before it in the same text. Windows
    are judged on the texts as given. ``kept`` has the other words, joined by
    one space. Null, empty and shorter texts lose nothing. Ids are a key; rows
    that repeat one must repeat its text and all keep the same words. Texts
    without an id lose nothing and take nothing from others.
    """
    known = repeated_anchors(texts.where("id is not null"), length)
    starts = later_ones(find_windows(texts, length, known)).groupBy("id").agg(F.collect_list("start").alias("starts"))
    schema = texts.select("id", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, kept, removed = split_words(batch.column("text")), [], []
            for i, begins in enumerate(batch.column("starts")):
                a, b = words.first[i], words.first[i + 1]
                chosen = np.arange(a, b)
                if begins.is_valid:
                    begins = begins.values.to_numpy()
                    change = np.zeros(b - a + 1, np.int64)
                    np.add.at(change, begins, 1)
                    np.add.at(change, begins + length, -1)
                    chosen = chosen[np.cumsum(change)[:-1] == 0]
                kept.append(words.text_of(chosen))
                removed.append(b - a - len(chosen))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(words.counts.astype(np.int64)),
                                              pa.array(removed, pa.int64())], ["id", "kept", "n_words", "n_removed"])

    return texts.select("id", "text").join(starts, "id", "left").mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    left = remove_repeats(documents.select(F.col("doc_id").alias("id"), "text"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
