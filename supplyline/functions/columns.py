"""Column-level building blocks.

Everything here returns a :class:`pyspark.sql.Column`. All but :func:`composed`
are made of built-in functions, so they run inside whole-stage code generation
on the executors.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that form input is stripped of at both ends: space, tab,
# newline, carriage return, NUL and vertical tab.
FORM_BLANKS = " \t\n\r\x00\x0b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id(c: str | Column) -> Column:
    """Remove trailing blanks (U+0020 only) from a fixed-width id."""
    return F.rtrim(_col(c))


def norm_city(c: str | Column) -> Column:
    """Lower-case (Unicode-aware) and strip outer U+0020 spaces; tabs stay."""
    return F.lower(F.trim(_col(c)))


def load(weight: str | Column = "weight", qty: str | Column = "qty") -> Column:
    """Shipment load: weight times quantity as a 64-bit integer."""
    return _col(weight).cast("bigint") * _col(qty).cast("bigint")


def div_trunc(c: str | Column, divisor: int) -> Column:
    """Integer division truncating toward zero (``-7`` by 2 gives ``-3``)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def strip_form_text(c: str | Column) -> Column:
    """Strip typed form input of :data:`FORM_BLANKS` at both ends."""
    return F.btrim(_col(c), F.lit(FORM_BLANKS))


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with its characters composed (Unicode NFC), which Spark has no function for."""
    return pa.array([value if value is None else normalize("NFC", value) for value in text.to_pylist()], pa.string())


def strip_form_value(value: str | None) -> str | None:
    """The same stripping for a single argument handed to a job."""
    return None if value is None else value.strip(FORM_BLANKS)


def form_value_ok(value: str | None, min_bytes: int = 2) -> bool:
    """A stripped argument is usable when it has at least ``min_bytes`` UTF-8 bytes."""
    return value is not None and len(value.encode("utf-8")) >= min_bytes


def name_status(raw: str | Column, min_bytes: int = 2) -> Column:
    """Label typed names ``missing`` (null, '' or '0'), ``too_short`` or ``valid``."""
    raw = _col(raw)
    return (F.when(raw.isNull() | (raw == "") | (raw == "0"), F.lit("missing"))
            .when(F.octet_length(strip_form_text(raw)) < min_bytes, F.lit("too_short"))
            .otherwise(F.lit("valid")))


def hex_key(seed: str | Column, prefix: str = "S", digits: int = 4,
            attempt: str | Column | None = None) -> Column:
    """``prefix`` plus upper-case hex digits of the MD5 of ``seed``.

    The same seed always gives the same key. ``attempt`` (0 for the first)
    re-seeds the hash to move a key off a collision.
    """
    seed = _col(seed).cast("string")
    if attempt is not None:
        seed = F.when(_col(attempt) == 0, seed).otherwise(
            F.concat(seed, F.lit("#"), _col(attempt).cast("string")))
    return F.concat(F.lit(prefix), F.upper(F.substring(F.md5(seed), 1, digits)))
