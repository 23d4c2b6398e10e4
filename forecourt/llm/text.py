"""Words of Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a longest run of bytes other than the six ASCII white-space bytes
(space and 0x09 to 0x0D). A block of texts is treated as one byte array: a
prefix sum of ``byte * BASE ** position`` gives the hash of any span by one
subtraction, so every word, word prefix or window costs a few array
operations. Memory follows the block (about a megabyte of text, or one longer
text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers))
        return self.up, self.down


_powers: list[_Powers] = []


def _shared_powers() -> _Powers:
    if not _powers:
        _powers.append(_Powers())
    return _powers[0]


@dataclass
class Block:
    """Consecutive texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a block in order: byte span, row within the block, and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, equal for equal bytes anywhere."""
        _, down = _shared_powers().upto(len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * down[start])


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words(block: Block, lower: bool = True) -> Words:
    """Find and hash the words of a block; ``lower`` maps A-Z to a-z first."""
    data, bounds = block.data, block.bounds
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    n = len(data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    filled = bounds[1:] > bounds[:-1]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[bounds[:-1][filled]] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[bounds[1:][filled] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, _ = _shared_powers().upto(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    row = np.searchsorted(bounds, start, "right") - 1
    found = Words(start, end, row, np.zeros(0, np.uint64), sums)
    found.hash = found.span_hash(start, end)
    return found


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``size`` words, in order of row and position.

    A text with fewer words gives its whole word sequence as its only
    shingle; a text without words gives none.
    """
    counts = np.bincount(found.row, minlength=rows)
    first = np.cumsum(counts) - counts
    n = len(found.hash)
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * _STEP + found.hash[k:k + len(total)]
    whole = found.row[:len(total)] == found.row[size - 1:] if len(total) else np.zeros(0, bool)
    hashes, owner = mix(total[whole]), found.row[:len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        sums = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            sums[more] = sums[more] * _STEP + found.hash[first[short][more] + k]
        sums = mix(sums + counts[short].astype(np.uint64))
        hashes, owner = np.concatenate([hashes, sums]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
