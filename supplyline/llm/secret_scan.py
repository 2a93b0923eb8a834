"""Secrets in documents, found once for each distinct content and rule version.

Contents are addressed by their SHA-256. A ledger table records which rule
versions each content has been scanned with and what they found, so a later run
scans only contents or rules that are new. Findings are joined back to every
document that holds the content, in any of its versions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from supplyline.llm.words import small_batches
from supplyline.session import Workspace


class Rule(NamedTuple):
    """A kind of secret. Raise ``version`` whenever a rule changes.

    ``hint`` is a pattern without look-around that each text with a finding
    matches; it is tested on whole columns first. Matches whose ``group`` is
    shorter than ``least`` are dropped, after they have used up their text.
    """

    kind: str
    version: int
    hint: str
    pattern: re.Pattern
    group: int = 0
    least: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


KEYWORD = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
RULES = (
    Rule("assign", 1, f"(?i){KEYWORD}", group=2, least=6, pattern=re.compile(
        KEYWORD + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)),
    Rule("access", 1, "AKIA[A-Z0-9]{16}", re.compile("AKIA[A-Z0-9]+"), least=20),
    Rule("hex", 1, "[0-9a-f]{24}", re.compile("[0-9a-f]{24,}")),
    Rule("pem", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----", re.compile(
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ", re.compile(
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
)
BASE_KINDS = ("assign", "access", "hex")
FOUND = "array<struct<start:int,place:int,kind:string,end:int>>"
LEDGER = f"blob string, rules array<string>, found {FOUND}"


def find(text: str, rule: Rule) -> Iterator[tuple[int, int]]:
    """Start and end (code points, end exclusive) of each finding, left to right."""
    return (m.span() for m in rule.pattern.finditer(text) if len(m[rule.group]) >= rule.least)


def scan(todo: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``todo`` (blob, text, rules: the ids of the rules still to apply)."""
    found_type = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, due = batch.column("text"), batch.column("rules")
            found: list[list[tuple]] = [[] for _ in range(len(texts))]
            for place, rule in enumerate(rules):
                hinted = pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint))
                for i in hinted.to_pylist():
                    if rule.id in due[i].as_py():
                        found[i] += [(a, place, rule.kind, b) for a, b in find(texts[i].as_py(), rule)]
            made = [[dict(zip(("start", "place", "kind", "end"), x)) for x in sorted(row)] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), due, pa.array(made, found_type)],
                                             ["blob", "rules", "found"])

    return todo.select("blob", "text", "rules").mapInArrow(run, LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_ledger(texts: DataFrame, path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` has not seen, append it, and return the whole ledger.

    A null text counts as empty. Each distinct content is scanned once, however
    many rows hold it. A run that breaks off appends nothing, and the next one
    does its work.
    """
    spark, wanted = texts.sparkSession, F.array(*[F.lit(r.id) for r in rules])
    blobs = texts.select(blob_of(text).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
    ledger = read_ledger(spark, path)
    if ledger is None:
        todo = blobs.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        todo = blobs.join(seen, "blob", "left").withColumn("rules", missing).where(F.size("rules") > 0).drop("seen")
    scan(todo.dropDuplicates(["blob"]), rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def blob_of(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def with_findings(df: DataFrame, ledger: DataFrame, blob: Column, into: str = "found",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``into``: what ``rules`` found in the content that ``blob`` addresses.

    Findings are ordered by start, then by the order of the rules. Rows without
    a finding get an empty array. Every row stays, repeated ones too.
    """
    kinds = [r.kind for r in rules]
    hits = (ledger.where(F.size("found") > 0).groupBy(F.col("blob").alias("_blob"))
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("_found")))
    kept = F.filter("_found", lambda x: x["kind"].isin(*kinds))
    return (df.drop(into).withColumn("_blob", blob).join(hits, "_blob", "left")
            .withColumn(into, F.coalesce(kept, F.array().cast(FOUND))).drop("_blob", "_found"))


def hide(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` with asterisks from each start to its end; starts ascend, stretches may overlap."""
    out, at = [], 0
    for start, end in zip(starts, ends):
        start = max(start, at)
        if end > start:
            out += [text[at:start], "*" * (end - start)]
            at = end
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def _hidden(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts, starts, ends)
    return pa.array([hide(t.as_py(), a.as_py(), b.as_py()) if t.is_valid else None for t, a, b in rows], pa.string())


def redact(text: Column, found: Column) -> Column:
    """``text`` with every finding overwritten by as many asterisks."""
    starts, ends = (F.transform(found, lambda x: x[c]) for c in ("start", "end"))
    return F.coalesce(_hidden(F.when(F.size(found) > 0, text), starts, ends), text)


def joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Per document, how many secrets of each base kind it holds, and where all secrets are.

    Pass a ``ledger`` path to carry the work over to later runs; without one,
    everything is scanned.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    book = update_ledger(documents, ledger or Workspace(spark, "secret_ledger").path("ledger"))
    ids = documents.select("doc_id", blob_of("text").alias("blob"))  # the texts stay behind
    found = with_findings(ids, book, F.col("blob"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    found_kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
