"""From raw documents to a mixed, clean, tokenised corpus, one written stage at a time."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyline.llm import language, mixing, secret_scan, set_join, tokens
from supplyline.session import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled ones are in."""
    return language.predict(docs, language.fit(docs)).where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, which share 80 % of their runs of five words, keep the document with the smallest id."""
    groups = set_join.similar_sets(docs.select(F.col("doc_id").alias("id"), "text"), Workspace(spark, "near_copies"), n=5, percent=80)
    return docs.join(groups.where("id <> root").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite secrets with asterisks; every document stays."""
    ledger = secret_scan.update_ledger(docs, Workspace(spark, "secret_ledger").path("ledger"))
    found = secret_scan.with_findings(docs, ledger, secret_scan.blob_of("text"), into="_secrets")
    return found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_secrets"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    taken = mixing.mix_sources(docs, Workspace(spark, "source_mix")).where("taken > 0")
    # A document that is taken in part comes whole or not at all, by a draw with that part as its
    # chance: of many sources with one document each, the right share stays.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(1 << 30)) / float(1 << 30)
    times = taken.select("doc_id", F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("_times")).where("_times > 0").dropDuplicates(["doc_id"])
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokens.encode_texts(docs).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; each is written and read again."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name)
    return docs
