"""Word hashes of whole text columns, computed on Arrow buffers inside Spark tasks.

A word is a maximal run of bytes that are not separators. Separators are ASCII
white space and, on request, ASCII punctuation; every other character, accented
letters included, belongs to a word. Texts are lower-cased first and null counts
as empty. Work goes in chunks of about a megabyte, so memory does not depend on
the size of an Arrow batch, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_SPACE = b" \t\n\r\x0b\x0c"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit hash of each unsigned number."""
    x = x ^ np.uint64((seed * _ODD + 0x1F83D9ABFB41BD6B) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up: np.ndarray
    down: np.ndarray

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers(np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))
_CODES = mix(np.arange(1, 257, dtype=np.uint64), 7)


def _word_bytes(punctuation: bool) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(_SPACE + (_PUNCTUATION if punctuation else b""))] = False
    return table


_TABLES = {False: _word_bytes(False), True: _word_bytes(True)}


@dataclass
class Chunk:
    """Consecutive texts of a column: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def running_hash(self, codes: np.ndarray) -> np.ndarray:
        """Prefix sums from which `span_hash` gives the hash of any span of bytes."""
        _POWERS.reach(len(codes) + 1)
        out = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _POWERS.up[: len(codes)], out=out[1:])
        return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal bytes give equal hashes anywhere."""
    return (running[ends] - running[starts]) * _POWERS.down[starts]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, lower: bool = True) -> Iterator[Chunk]:
    """The column's texts in order, as chunks of about `limit` bytes; a longer text is a chunk of its own."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    texts = pc.utf8_lower(texts) if lower else texts
    if not len(texts):
        return
    _, where, held = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Hash of every word of a chunk; the words of text i are those from offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def runs(chunk: Chunk, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each maximal run of bytes marked as inside begins and ends; no run spans two texts."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[chunk.bounds] = True
    before = np.concatenate([[False], inside])[:-1] & ~edge[:-1]
    after = np.concatenate([inside, [False]])[1:] & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(chunk: Chunk, punctuation: bool = False) -> Words:
    """Words of each text; with `punctuation`, ASCII punctuation separates words like white space."""
    starts, ends = runs(chunk, _TABLES[punctuation][chunk.data])
    running = chunk.running_hash(_CODES[chunk.data])
    return Words(mix(span_hash(running, starts, ends)), np.searchsorted(starts, chunk.bounds), starts, ends)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the offsets of each text's runs.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(found.offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(found.hashes))
    end = found.offsets[1:][text]
    keep = (place + size <= end) | ((place == found.offsets[:-1][text]) & (counts[text] < size))
    place, end, text = place[keep], end[keep], text[keep]
    padded = np.concatenate([found.hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(place), dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(_ODD) + np.where(place + j < end, padded[place + j], np.uint64(0))
    return mix(total), np.searchsorted(text, np.arange(len(counts) + 1))
