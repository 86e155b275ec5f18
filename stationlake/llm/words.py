"""Words of whole texts and rolling hashes over them, for a slice of a text column at once.

A text column reaches Python as Arrow memory: one byte buffer and an offset
for each text.  Splitting and hashing run as NumPy operations over that
buffer, so no word becomes a Python object.  A hash of a byte or word run is
a difference of two prefix sums of ``code * BASE**position`` modulo 2**64,
divided by ``BASE**start``; this is the Rabin-Karp hash, read off for every
run in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, and 3 modulo 4, so that powers stay invertible and far apart modulo 2**64.
BASE = 0x9E3779B97F4A7C17 | 3
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

#: Separator tables by byte: ASCII white space, and every ASCII byte but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
EXACT_CODES = _codes
FOLDED_CODES = _codes[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """All words of a slice of texts, in order."""

    hashes: np.ndarray  #: 64-bit hash of each word
    rows: np.ndarray  #: index of the text that holds it
    first: np.ndarray  #: index of each text's first word, and the number of words at the end
    starts: np.ndarray  #: byte where the word starts
    ends: np.ndarray  #: byte after its end
    data: np.ndarray  #: bytes of all texts
    offsets: np.ndarray  #: byte where each text starts, and the number of bytes at the end

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of a value given for each of its bytes or words."""
        bounds = self.offsets if len(flags) == len(self.data) else self.first
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE (up) or of its inverse modulo 2**64 (down)."""
    if len(_powers[kind]) < n:
        factors = np.full(1 << n.bit_length(), BASE if kind == "up" else pow(BASE, -1, 2**64), np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into slices of bounded memory.

    A slice holds at most ``rows`` rows and about ``size`` bytes of text; a longer
    text has a slice of its own.  Null texts become empty.
    """
    for batch in batches:
        column = batch.schema.get_field_index("text")
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        batch = batch.set_column(column, "text", texts)
        reach = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = reach[at - 1] if at else 0
            upto = min(max(at + 1, int(np.searchsorted(reach, done + size, "right"))), at + rows)
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large-string array without nulls, and where each text starts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run ``codes[start:end]``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(codes) + 1)[starts])


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, codes: np.ndarray = EXACT_CODES) -> Words:
    """Split every text at separator bytes and hash its words."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(run_hashes(codes[data], starts, ends), rows, first, starts, ends, data, offsets)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(words.rows[size - 1 :] == words.rows[: n - size + 1])
    return starts, run_hashes(words.hashes, starts, starts + size)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words beginning at one of ``starts``."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(depth[:-1]) > 0
