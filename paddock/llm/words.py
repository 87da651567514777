"""Words of whole Arrow text columns, found and hashed without a loop over rows.

Texts are handled as UTF-8 bytes. ``SPACED`` words are runs of anything but
ASCII white space; ``ALNUM`` words are runs of ASCII letters, digits and
non-ASCII characters. Both alphabets hold or drop a byte above 0x7F as a
whole, so a character is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes whose hashes are computed at once; bounds the memory of one step.
PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 5)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, made once per process."""
    if not _POWERS:
        for base in (int(BASE), pow(int(BASE), -1, 1 << 64)):
            steps = np.full(PIECE + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


@dataclass
class Words:
    """Words of consecutive rows: byte ranges in ``data`` and each word's row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    n_rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        power, inverse = _powers()
        i = 0
        while i < len(out):
            low = int(self.start[i])
            j = int(np.searchsorted(self.end, low + PIECE, "right"))
            if j <= i:  # one word longer than a piece
                out[i] = xxhash.xxh64_intdigest(self.data[low:self.end[i]].tobytes())
                i += 1
                continue
            piece = self.data[low:self.end[j - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE[piece] * power[:len(piece)], out=sums[1:])
            start, end = self.start[i:j] - low, self.end[i:j] - low
            out[i:j] = _mix((sums[end] - sums[start]) * inverse[start])
            i = j
        return out


def window_hashes(hashes: np.ndarray, size: int, base: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(base)
        out += hashes[k:k + n]
    return _mix(out)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case and every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offset in them; null is empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` text bytes, whole rows each."""
    _, at = text_bytes(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def words(column: pa.Array, alphabet: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of each row, in order."""
    data, at = text_bytes(column)
    if lower:
        data = lower_ascii(data)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = alphabet[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    return Words(data, start, end, np.searchsorted(at, start, "right") - 1, len(column))
