"""Byte-level BPE token ids of texts, and texts from token ids.

The vocabulary is a local rank file (one ``base64 rank`` pair a line), which the
driver reads once and sends to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from supplyline.llm.words import small_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# How a text falls apart before byte pairs are merged: contractions, letters,
# digits, other signs, blanks.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# No match of the split pattern runs from a visible ASCII sign into a blank, so
# a text may be cut between the two without changing its ids.
SAFE_CUT = re.compile(r"[!-~](?=[ \n])")
PIECE_CHARS = 100_000
# The pattern tries every length of a run of blanks, which is too deep for very
# long runs. All of such a run is one match, but for a last blank before a visible sign.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)


def rank_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of little over ``limit`` characters.

    A stretch without a safe boundary stays whole.
    """
    start = 0
    while len(text) - start > limit:
        cut = SAFE_CUT.search(text, start + limit)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def encode(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The token ids of a text of any length."""
    if len(text) <= PIECE_CHARS:
        return bpe.encode_ordinary(text)
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [i for piece in pieces(text[start:run.start()]) for i in bpe.encode_ordinary(piece)]
        ids += bpe._encode_single_piece(text[run.start():end])
        start = end
    return ids + [i for piece in pieces(text[start:]) for i in bpe.encode_ordinary(piece)]


@functools.lru_cache(4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _shipped(spark: SparkSession, path: str | None) -> Broadcast:
    with open(path or rank_file(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _with_column(df: DataFrame, name: str, kind: T.DataType, source: str, arrow_type: pa.DataType, convert) -> DataFrame:
    """``df`` with a column made by ``convert`` from each value of ``source``, in bounded slices."""
    rest = [c for c in df.columns if c != name]
    schema = T.StructType([df.schema[c] for c in rest] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                made = pa.array([convert(x) for x in part.column(source).to_pylist()], arrow_type)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in rest] + [made], [*rest, name])

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    if pa.types.is_list(batch.schema.field(column).type):
        return (batch.slice(i, 500) for i in range(0, batch.num_rows, 500))
    return small_batches(iter([batch]), column)


def encode_texts(df: DataFrame, text: str = "text", into: str = "token_ids", ranks: str | None = None) -> DataFrame:
    """Add ``into``, the token ids of each whole text (array<int>).

    Special tokens are not recognised: their strings are ordinary text. A null
    or empty text has no ids. All other columns stay; an old column ``into`` is
    replaced.
    """
    table = _shipped(df.sparkSession, ranks)

    return _with_column(df, into, T.ArrayType(T.IntegerType()), text, pa.list_(pa.int32()),
                        lambda value: encode(encoding(table.value), value or ""))


def decode_ids(df: DataFrame, ids: str = "token_ids", into: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add ``into``, the raw bytes that each row's ids stand for.

    They are bytes, not a string, because ids may end inside a character. Null
    or no ids give no bytes. An id outside the vocabulary is an error.
    """
    table = _shipped(df.sparkSession, ranks)
    return _with_column(df, into, T.BinaryType(), ids, pa.binary(),
                        lambda value: encoding(table.value).decode_bytes(value or []))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids, digest of the decoded bytes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(documents).drop("text"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
