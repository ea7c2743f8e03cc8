"""Text helpers shared by the corpus operators.

Letters are lower-cased only from A to Z, so results never depend on a locale
or a Unicode version, and words are runs of non-space bytes where the ASCII
white space characters (blank, tab to carriage return) separate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
SPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"


def lower_ascii(column: Column) -> Column:
    """``column`` with A-Z lower-cased and every other character as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def text_key(text: Column) -> Column:
    """A 128-bit name for a text's content; equal texts share it, and null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def canonical_bytes(text: str | None) -> bytes:
    """The lower-cased words of a text, one blank apart."""
    return b" ".join((text or "").encode().translate(ASCII_LOWER).split())


def _random_words(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)


# Polynomial hashing modulo 2^64: a random value per byte, times an odd base to the byte's position.
_BYTE_VALUES = _random_words(11, 256)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) at least, kept for the next text."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(16, n.bit_length()), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; equal bytes hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def shingle_hashes(words: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; of the whole sequence when it is shorter; none without words."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(words, dtype=np.uint8)
    blanks = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], blanks + 1))
    ends = np.concatenate((blanks, [len(data)]))
    size = min(size, len(starts))
    return run_hashes(data, starts[: len(starts) - size + 1], ends[size - 1 :])


def rows_of(batches: Iterator, *names: str) -> Iterator[tuple]:
    """The named columns of Arrow batches, row by row."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
