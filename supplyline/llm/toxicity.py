"""How toxic texts are, learned from labelled ones by a factorization machine over hashed terms.

Terms are words and their beginnings, so that inflected and compound forms share
evidence. A linear model can only add up what each term says. A factorization
machine also learns what two terms say together, such as an insult next to the
name of a group, from a short vector for each term whose products are the
weights of the pairs. Only terms that are clearly more or less frequent in toxic
texts take part, so the thousands of ordinary words of a long text don't drown
a few telling ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplyline.llm.words import small_batches, split_words
from supplyline.session import Workspace

BUCKETS = 1 << 20  # that terms are hashed into
STEMS = (4, 6)  # bytes of the beginnings that count as terms
FIT_TEXTS = 30_000  # labelled texts that are learned from, about, if there are more
TERMS = 1 << 14  # most telling buckets that the machine knows, at most
EVIDENCE = 24.0  # log-likelihood ratio from which a bucket is telling; chance reaches it once in a million
FACTORS = 8
STEPS = 200
SLICE = 1 << 20  # bytes of text handled at a time

# ASCII characters other than letters and digits count as blanks.
PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def pieces(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of texts and the index of their first one; a text beyond SLICE bytes comes in several, cut at blanks."""
    i = 0
    for batch in small_batches(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", SLICE):
        texts = batch.column(0)
        text = texts[0].as_py() or "" if len(texts) == 1 else ""
        start = 0
        while len(text) - start > SLICE:
            end = text.find(" ", start + SLICE)
            if end < 0:
                break
            yield i, pa.array([text[start:end]])
            start = end
        yield i, pa.array([text[start:]]) if start else texts
        i += len(texts)


def terms(column: pa.Array, telling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, as pairs of its index and a bucket; only the ``telling`` buckets if given."""
    found = [np.zeros(0, np.int64)]
    for first, texts in pieces(column):
        words = split_words(pc.utf8_lower(texts.cast(pa.large_string())), PLAIN)
        text = np.repeat(np.arange(len(texts)) + first, words.counts) * BUCKETS
        for ends in [words.ends, *(np.minimum(words.starts + n, words.ends) for n in STEMS)]:
            bucket = (replace(words, ends=ends).hashes() % np.uint64(BUCKETS)).astype(np.int64)
            pairs = text + bucket if telling is None else (text + bucket)[telling[bucket]]
            found.append(np.unique(pairs))
    return np.divmod(np.unique(np.concatenate(found)), BUCKETS)


@dataclass
class Machine:
    """The score's logit: bias + the sum of the terms' weights + the products of the factors of all pairs of terms."""

    buckets: np.ndarray  # telling ones, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row per bucket

    def logits(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """``text`` and ``term`` pair texts 0 to n - 1 with places in ``buckets``."""
        return self.bias + np.bincount(text, self.weights[term], n) + self.pairs(text, term, n)[1]

    def pairs(self, text: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's sum of factors, and the sum of the products over its pairs of terms."""
        rows = self.factors[term]
        sums = np.stack([np.bincount(text, column, n) for column in rows.T], 1)
        return sums, ((sums ** 2).sum(1) - np.bincount(text, (rows ** 2).sum(1), n)) / 2


def train(buckets: np.ndarray, text: np.ndarray, term: np.ndarray, toxic: np.ndarray, decay: float = 1e-3) -> Machine:
    """Fit by gradient descent with adapted steps (Adam) on the logistic loss; ``decay`` keeps weights small."""
    n, share = len(toxic), min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    machine = Machine(buckets, float(np.log(share / (1 - share))), np.zeros(len(buckets)),
                      np.random.default_rng(0).normal(0, 0.05, (len(buckets), FACTORS)))
    state = np.concatenate([[machine.bias], machine.weights, machine.factors.ravel()])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        machine.bias, machine.weights, machine.factors = state[0], state[1:len(buckets) + 1], state[len(buckets) + 1:].reshape(-1, FACTORS)
        sums, pairs = machine.pairs(text, term, n)
        logit = machine.bias + np.bincount(text, machine.weights[term], n) + pairs
        miss = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) / n
        pull = miss[text]
        by_factor = [np.bincount(term, pull * column, len(buckets)) for column in (sums[text] - machine.factors[term]).T]
        slope = np.concatenate([[miss.sum()], np.bincount(term, pull, len(buckets)), np.stack(by_factor, 1).ravel()])
        slope[1:] += decay / len(buckets) * state[1:]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        state = state - 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return machine


def log_ratio(toxic: str, n: str, all_toxic: int, all_n: int) -> Column:
    """Log-likelihood ratio of a bucket in ``n`` texts, ``toxic`` of them toxic, against no difference."""
    total = F.lit(0.0)
    for n_class, seen in ((all_toxic, F.col(toxic)), (all_n - all_toxic, F.col(n) - F.col(toxic))):
        for observed, expected in ((seen, F.col(n) * n_class / all_n), (n_class - seen, (all_n - F.col(n)) * n_class / all_n)):
            total += F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)
    return total


def fit(documents: DataFrame, labels: DataFrame, work: Workspace, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Machine | None:
    """Learn from the documents that ``labels`` calls toxic (1) or not (0); None without such.

    Other labels and labels of unknown documents are ignored; of several labels of
    one document, or of equal texts, the highest counts. Beyond FIT_TEXTS labelled
    documents a fixed share of them, drawn by their ids' hashes, is learned from.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).cast("long").alias("_toxic"))
    share = min(1.0, FIT_TEXTS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(id), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = documents.select(id, F.col(text).alias("_text")).join(F.broadcast(chosen), id)  # FIT_TEXTS pairs of numbers, about
    texts = work.write(labelled.groupBy("_text").agg(F.min(id).alias("_id"), F.max("_toxic").alias("_toxic")), "labelled_texts")
    size = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic")).first()
    if not size.n:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, toxic = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            row, bucket = terms(batch.column("_text"))
            n += np.bincount(bucket, minlength=BUCKETS)
            toxic += np.bincount(bucket[batch.column("_toxic").to_numpy()[row] == 1], minlength=BUCKETS)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen]), pa.array(toxic[seen])], ["bucket", "n", "toxic"])

    counts = texts.mapInArrow(count, "bucket long, n long, toxic long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    evidence = log_ratio("toxic", "n", size.toxic, size.n)
    best = counts.where(evidence >= EVIDENCE).orderBy(evidence.desc(), "bucket").limit(TERMS).select("bucket").collect()
    buckets = np.sort(np.array([row.bucket for row in best], np.int64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(BUCKETS, bool)
        telling[buckets] = True
        for batch in batches:
            row, bucket = terms(batch.column("_text"), telling)
            places = np.split(np.searchsorted(buckets, bucket), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_toxic"), pa.array(places[:batch.num_rows], pa.list_(pa.int64()))],
                                             ["_id", "_toxic", "terms"])

    shape = texts.select("_id", "_toxic", F.array(F.lit(0).cast("long")).alias("terms")).schema
    rows = texts.mapInArrow(describe, shape).toArrow().sort_by("_id")  # FIT_TEXTS rows, about, of few terms each
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy())
    return train(buckets, row, pc.list_flatten(rows["terms"]).to_numpy(), rows["_toxic"].to_numpy().astype(float))


def score(documents: DataFrame, machine: Machine | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and a score from 0 to 1: the likelihood that its whole text is toxic.

    Null and empty texts, and texts of unknown words, get the share of toxic texts
    among the labelled ones, about. Without a machine all scores are 0.
    """
    if machine is None:
        return documents.select(id, F.lit(0.0).alias("score"))
    sent = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, telling = sent.value, np.zeros(BUCKETS, bool)
        telling[known.buckets] = True
        for batch in batches:
            row, bucket = terms(batch.column(text), telling)
            logits = known.logits(row, np.searchsorted(known.buckets, bucket), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(id), pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))], [id, "score"])

    return documents.select(id, text).mapInArrow(run, documents.select(id, F.lit(0.0).alias("score")).schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by what four fifths of the labelled ones teach.

    Documents whose id's checksum is divisible by five teach nothing (``held_out``),
    so that the others' scores can be judged by them.
    """
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = fit(documents, labels.where(~held_out), Workspace(spark, "document_toxicity"))
    return score(documents, machine).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
