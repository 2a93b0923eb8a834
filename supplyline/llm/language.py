"""Language of texts by interpolated Kneser-Ney character models.

One model per language is learned from a bounded sample of labelled texts. All
languages share sorted arrays of n-gram hashes, each with one log-probability
per language, so a text is scored for all of them in one search. The language
with the lowest cross-entropy per character wins; a text that even this model
finds far stranger than it finds its own language's texts is rejected.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplyline.llm.words import mix, small_batches

ORDER = 4  # characters an n-gram has at most
SAMPLE_TEXTS = 400  # labelled texts per language that a model learns from, about
SAMPLE_CHARS = 50_000  # longer texts are not sampled, so that the sample has a bound
TRUSTED = 0.95  # share of the labelled texts that set the limit for rejection; the strangest may have wrong labels
UNDETERMINED = "und"
GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def plain(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one blank for whatever lies between them.

    Each text follows ORDER - 1 blanks. Returns the code points, where each
    text's part starts, and how many letters each has.
    """
    lead = " " * (ORDER - 1)
    lowered = [lead + (t or "").lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])
    letter = letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for i in range(ORDER - 1):
        keep[starts[:-1] + i] = True
    kept, seen = np.concatenate([[0], np.cumsum(keep)]), np.concatenate([[0], np.cumsum(letter)])
    return np.where(letter, codes, 32)[keep], kept[starts], np.diff(seen[starts])


def gram_keys(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER, the hash of the n characters that end at each place."""
    single = mix(codes.astype(np.uint64) + np.uint64(1))
    keys = [single]
    for _ in range(1, ORDER):
        longer = single.copy()
        longer[1:] += keys[-1][:-1] * GRAM_BASE
        keys.append(longer)
    return keys


def key_of(gram: str) -> int:
    return int(gram_keys(np.array([ord(c) for c in gram], np.uint32))[len(gram) - 1][-1])


class Lookup:
    """Rows of values (one column per language) under sorted hashes."""

    def __init__(self, rows: dict[str, list[float]], width: int):
        keys = np.array([key_of(g) for g in rows], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.array(list(rows.values()), np.float32).reshape(-1, width)[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), self.values
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return hit, self.values[at[hit]]


def kneser_ney(counts: Counter, size: int):
    """Probability of a gram's last character after the others, and the back-off share of a context.

    ``counts`` holds all ORDER-grams; shorter grams count the distinct
    characters seen before them. ``size`` is the number of known characters.
    """
    levels = [counts]
    for _ in range(ORDER - 1):
        levels.insert(0, Counter(gram[1:] for gram in levels[0]))
    discount, total, kinds = [], [], []
    for level in levels:
        by = Counter(level.values())
        discount.append(by[1] / (by[1] + 2 * by[2]) if by[1] else 0.5)
        sums, types = defaultdict(int), defaultdict(int)
        for gram, n in level.items():
            sums[gram[:-1]] += n
            types[gram[:-1]] += 1
        total.append(sums)
        kinds.append(types)

    @functools.cache
    def left(context: str) -> float:
        n = len(context)
        return discount[n] * kinds[n][context] / total[n][context] if context in total[n] else 1.0

    @functools.cache
    def probability(gram: str) -> float:
        n = len(gram) - 1
        lower = probability(gram[1:]) if n else 1 / size
        count = levels[n].get(gram, 0)
        seen = (count - discount[n]) / total[n][gram[:-1]] if count else 0.0
        return seen + left(gram[:-1]) * lower

    return probability, left, levels


@dataclass
class Model:
    languages: list[str]
    grams: list[Lookup]  # log-probabilities by length of the n-gram
    contexts: list[Lookup]  # log back-off shares by length of the n-gram whose context it is
    unknown: float  # log-probability of a character never seen
    usual: np.ndarray | None = None  # median cross-entropy of each language's own texts
    strange: float = math.inf  # excess over it from which a text is rejected
    sharpness: float = 10.0  # turns differences of cross-entropy into a probability

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and each text's letters."""
        codes, starts, n_letters = plain(texts)
        keys, width = gram_keys(codes), len(self.languages)
        out, todo = np.zeros((len(codes), width), np.float32), np.arange(len(codes))
        for n in range(ORDER, 0, -1):
            hit, values = self.grams[n - 1].find(keys[n - 1][todo])
            out[todo[hit]] += values
            todo = todo[~hit]
            if n > 1:
                hit, values = self.contexts[n - 1].find(keys[n - 2][todo - 1])
                out[todo[hit]] += values
        out[todo] += self.unknown
        for i in range(ORDER - 1):
            out[starts[:-1] + i] = 0
        sums = np.add.reduceat(out.astype(np.float64), starts[:-1]) if len(texts) else np.zeros((0, width))
        return -sums / np.maximum(np.diff(starts) - (ORDER - 1), 1)[:, None], n_letters

    def excess(self, best: np.ndarray, pick: np.ndarray, n_letters: np.ndarray) -> np.ndarray:
        """How much stranger a text is than usual; short texts vary more, so theirs counts less."""
        return (best - self.usual[pick]) * np.sqrt(np.clip(n_letters, 1, 400))


def learn(counts: dict[str, Counter]) -> Model:
    """A model from each language's counts of ORDER-grams."""
    languages = sorted(counts)
    size = len({c for grams in counts.values() for gram in grams for c in gram}) + 1
    parts = [kneser_ney(counts[x], size) for x in languages]
    grams, contexts = [], []
    for n in range(ORDER):
        known = dict.fromkeys(g for _, _, levels in parts for g in levels[n])
        before = dict.fromkeys(g[:-1] for g in known) if n else {}
        grams.append(Lookup({g: [math.log(p(g)) for p, _, _ in parts] for g in known}, len(parts)))
        contexts.append(Lookup({c: [math.log(left(c) or 1e-9) for _, left, _ in parts] for c in before}, len(parts)))
    return Model(languages, grams, contexts, math.log(1 / size))


def calibrate(model: Model, entropies: np.ndarray, n_letters: np.ndarray, truth: np.ndarray) -> None:
    """Set the usual entropies, the limit for rejection and the sharpness from labelled texts."""
    own = entropies[np.arange(len(truth)), truth]
    model.usual = np.array([np.median(own[truth == i] if (truth == i).any() else own) for i in range(len(model.languages))])
    excess = model.excess(own, truth, n_letters)
    model.strange = 2 * max(5.0, float(np.quantile(excess, TRUSTED)) if len(excess) else 0.0)

    def loss(sharpness: float) -> float:
        scaled = -sharpness * (entropies - own[:, None])
        return float(np.log(np.exp(np.minimum(scaled, 500)).sum(1)).mean())

    model.sharpness = min((2.0 ** i for i in range(8)), key=loss)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id") -> Model | None:
    """Learn from about SAMPLE_TEXTS texts per language, chosen by a hash of ``id``.

    Rows without a text or language teach nothing; None if no row is left. The
    sample has at most SAMPLE_CHARS characters a text, so what reaches the
    driver has a bound for each language, whatever the size of ``labelled``.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.length(text) <= SAMPLE_CHARS))
    share = known.groupBy(F.col(lang).alias("_lang")).agg((F.lit(float(SAMPLE_TEXTS)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 30)) / float(1 << 30)
    sample = (known.join(F.broadcast(share), F.col(lang) == F.col("_lang")).where(draw < F.col("_share"))
              .select(F.col(lang).alias("lang"), F.col(text).alias("text")))
    rows = [r for r in sample.collect() if plain([r.text])[2][0]]
    test = rows[::4] if len(rows) > 40 else rows  # these only calibrate, unless there are very few
    counts: dict[str, Counter] = defaultdict(Counter)
    for i, row in enumerate(rows):
        if i % 4 or test is rows:
            clean = "".join(map(chr, plain([row.text])[0]))
            counts[row.lang].update(clean[j:j + ORDER] for j in range(len(clean) - ORDER + 1))
    if not counts:
        return None
    model = learn(counts)
    test = [r for r in test if r.lang in counts]
    entropies, n = model.entropies([r.text for r in test])
    calibrate(model, entropies, n, np.array([model.languages.index(r.lang) for r in test]))
    return model


def predict(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``df`` with lang_pred, score (0 to 1) and accepted.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted; so is every text if there is no model. Ties go to the language
    whose code comes first. Whole texts are scored.
    """
    rest = [c for c in df.columns if c not in ("lang_pred", "score", "accepted")]
    sent = df.sparkSession.sparkContext.broadcast(model)
    shape = df.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, 1 << 20):
            model, n = sent.value, batch.num_rows
            names, score, accepted = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n, bool)
            if model:
                entropies, letters_of = model.entropies(batch.column(text).to_pylist())
                pick = entropies.argmin(1)
                best = entropies[np.arange(n), pick]
                some = letters_of > 0
                names[some] = np.array(model.languages, object)[pick[some]]
                score[some] = (1 / np.exp(-model.sharpness * (entropies - best[:, None])).sum(1))[some]
                accepted = some & (model.excess(best, pick, letters_of) <= model.strange)
            made = [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + made,
                                             [*rest, "lang_pred", "score", "accepted"])

    return df.select(*rest).mapInArrow(run, shape.schema)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from the models, to measure them with."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by models that have seen no held-out one."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out()))
    return predict(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
