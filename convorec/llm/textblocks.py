"""Whole texts as NumPy arrays: words, word hashes and shingles of an Arrow batch.

Text operators read documents through `mapInArrow`. The functions here turn the
text column of a batch into flat byte arrays and hash every word in a few array
operations, so no Python code runs per word. Batches are cut into blocks of about
`BLOCK_BYTES` of text (one longer text makes a block of its own), which bounds the
memory of a task whatever the number of rows in a batch.

Hashes are 64-bit. They are equal for equal words in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20250701).integers(1, 2**63, 256, dtype=np.uint64)

# Bytes that separate words: the ASCII white space U+0009 to U+000D and U+0020.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
# Bytes of alphanumeric words: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a one-to-one map)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return _Powers, ()  # each task grows its own

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


_POWERS = _Powers()


class RollingHash:
    """Hashes of any byte range of one block, each found from two prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        _POWERS.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * _POWERS.up[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts])


@dataclass
class Block:
    """Texts `first` to `first + len(self)` of a batch, end to end as UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a block in order; those of text i are `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last


def words(block: Block, kept: np.ndarray = SPACE_SEPARATED) -> Words:
    """Words of a block, hashed with ASCII letters lower-cased.

    `kept` says for each byte value whether it belongs to a word. Words never
    cross from one text into the next.
    """
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = kept[block.data]
    cut = np.zeros(len(block.data) + 1, dtype=bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = RollingHash(block.data, _LOWER_VALUES).ranges(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` neighbouring values; position i covers i to i + size."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `size`-word shingles of a block and the bounds of each text's share.

    A text of fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(found.bounds)
    amount = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(amount)))
    out = np.zeros(bounds[-1], dtype=np.uint64)
    full = windows(found.hashes, size)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], amount) + np.repeat(found.bounds[:-1], amount)
    long = np.repeat(counts >= size, amount)
    out[long] = full[place[long]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        out[bounds[i]] = windows(found.hashes[found.bounds[i] : found.bounds[i + 1]], int(counts[i]))[0]
    return out, bounds
