"""Words of many texts at once, as positions and 64-bit keys in numpy arrays.

A batch of texts is one UTF-8 byte buffer. Word borders, lower case and keys come from
whole-array operations on it, so the cost per word is far below that of a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_UPPER = np.arange(ord("A"), ord("Z") + 1)

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words that white space separates."""

PLAIN = np.zeros(256, bool)
PLAIN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *_UPPER, *range(0x80, 0x100)]] = True
"""Bytes of words made of ASCII letters, digits and everything beyond ASCII."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to one other value."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = _CODES.copy()
_FOLDED[_UPPER] = _CODES[_UPPER + 32]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, f)]), dtype=np.uint64) for f in (_STEP, inverse))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    return _powers(max(1 << 21, 1 << int(n).bit_length()))


def running_hash(data: np.ndarray, folded: bool = False) -> np.ndarray:
    """Sums from which :func:`span_keys` has the key of any span of ``data``."""
    codes = (_FOLDED if folded else _CODES)[data]
    codes *= powers(len(data))[0][: len(data)]
    return np.concatenate([[np.uint64(0)], np.cumsum(codes, dtype=np.uint64)])


def span_keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each span's bytes, whatever its place."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64) * _ODD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and each text's offset in them; NULL is empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, values = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``size`` bytes, each with the index of its first text; a longer text is a run of its own."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, texts[start:stop]
        start = stop


@dataclass
class Words:
    """The words of a run of texts. Those of text i are ``first[i]`` to ``first[i + 1]``, exclusive."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, keyed: bool = True) -> Words:
    """Longest runs of bytes that ``kind`` allows, within each text; A-Z count as a-z in keys, which can be left out."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    keys = span_keys(running_hash(data, folded=True), start, end) if keyed else np.empty(0, np.uint64)
    return Words(start, end, np.searchsorted(start, offsets), keys)
