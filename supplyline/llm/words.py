"""Words of many texts at once, as numpy arrays over an Arrow column's UTF-8 bytes.

A word is a run of bytes other than the blanks 0x20 and 0x09-0x0D. All hashes are
64-bit, depend on nothing but the words, and are equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so invertible modulo 2^64
PIECE = 1 << 15  # bytes hashed at a time, so that the arrays stay in the processor's cache


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
FOLDED_KEYS = BYTE_KEYS.copy()  # A-Z count as a-z
FOLDED_KEYS[ord("A"):ord("Z") + 1] = BYTE_KEYS[ord("a"):ord("z") + 1]


_tables: dict[int, np.ndarray] = {}  # per base, the powers computed so far


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if n > len(_tables.get(base, ())):
        table = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64)
    return _tables[base][:n]


def range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, whatever its place in ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class Words:
    """Words of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # of each word in ``data``
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        keys, out, i = FOLDED_KEYS if fold_case else BYTE_KEYS, np.empty(len(self.starts), np.uint64), 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + PIECE, "right")))
            begin = self.starts[i]
            out[i:j] = range_hashes(keys[self.data[begin:self.ends[j - 1]]], BYTE_BASE,
                                    self.starts[i:j] - begin, self.ends[i:j] - begin)
            i = j
        return out

    def text_of(self, chosen: np.ndarray) -> bytes:
        """The chosen words (sorted indexes), joined by one space."""
        return b" ".join([self.data[a:b].tobytes() for a, b in zip(self.starts[chosen], self.ends[chosen])])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def split_words(column: pa.Array, read_as: np.ndarray | None = None) -> Words:
    """The words of each text; ``read_as`` names the byte that each of the 256 byte values counts as."""
    data, offsets = column_bytes(column)
    data = data if read_as is None else read_as[data]
    word = ~BLANKS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = word & edge[:-1]
    begins[1:] |= word[1:] & ~word[:-1]
    stops = word & edge[1:]
    stops[:-1] |= word[:-1] & ~word[1:]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes, or one longer text."""
    for batch in batches:
        offsets = column_bytes(batch.column(column))[1] if batch.num_rows else np.zeros(1, np.int64)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
