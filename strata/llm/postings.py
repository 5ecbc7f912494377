"""Long lists of (document, key) entries moved between tasks as arrays.

A row holds the entries of one batch for one bucket: for every document its id, its size
and how many keys follow. One row per entry would spend most of a shuffle on row overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MOST = 127
COLUMNS = "bucket long, docs array<long>, sizes array<int>, counts array<tinyint>, keys array<long>"


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values, kind))


def pack(bucket: np.ndarray, doc: np.ndarray, key: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """Rows of ``COLUMNS`` for entries ``key`` of documents ``ids[doc]``; entries of a document must adjoin."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, key = bucket[order], doc[order], key[order]
    fresh = np.ones(len(bucket), bool)
    fresh[1:] = bucket[1:] != bucket[:-1]
    rows = np.flatnonzero(fresh)
    fresh[1:] |= doc[1:] != doc[:-1]
    runs = np.flatnonzero(fresh)
    # A document with more keys than a small number can count is listed again.
    counts = np.diff(np.append(runs, len(doc)))
    times = -(-counts // MOST)
    runs = np.repeat(runs, times) + MOST * (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))
    counts, at = np.diff(np.append(runs, len(doc))), np.searchsorted(runs, rows)
    own = doc[runs]
    return [pa.array(bucket[rows], pa.int64()), _lists(ids[own], at, pa.int64()), _lists(sizes[own], at, pa.int32()), _lists(counts, at, pa.int8()), _lists(key.view(np.int64), rows, pa.int64())]


def narrow(values: np.ndarray, kind: type) -> tuple[bytes, np.ndarray]:
    """Counts as numbers of a small unsigned type, and apart from them those that don't fit, in order.

    Most counts are small, and a shuffle's compression hardly shrinks small numbers in wide types.
    """
    top = np.iinfo(kind).max
    return np.minimum(values, top).astype(kind).tobytes(), values[values >= top].astype(np.int64)


def widen(parts: list[bytes], large: np.ndarray, kind: type) -> np.ndarray:
    """The counts of one or several calls of :func:`narrow` in a row."""
    out = np.frombuffer(b"".join(parts), kind).astype(np.int64)
    out[out == np.iinfo(kind).max] = large
    return out


LINKS = "bucket long, steps binary, jumps array<long>, keys array<long>"
SHORT_LINKS = "bucket long, steps binary, jumps array<long>, keys array<int>"


def pack_links(bucket: np.ndarray, owner: np.ndarray, key: np.ndarray) -> list[pa.Array]:
    """Rows of ``LINKS`` for entries ``key`` of the documents with the ids ``owner``, or of ``SHORT_LINKS`` if keys have 32 bits.

    An entry takes one byte beside its key if its document's id is close to the one before. So it
    doesn't matter how few entries of a document a bucket gets, and with it how many buckets there are.
    """
    order = np.argsort(bucket, kind="stable")
    bucket, owner, key = bucket[order], owner[order], key[order]
    rows = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, int)
    step = np.diff(owner, prepend=0)
    step[rows] = owner[rows]
    far = (step < 0) | (step >= 255)
    ends = np.append(rows, len(key)).astype(np.int32)
    steps = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.where(far, 255, step).astype(np.uint8))])
    jumps = _lists(step[far], np.append(0, np.cumsum(far))[rows], pa.int64())
    return [pa.array(bucket[rows], pa.int64()), steps, jumps, _lists(key.view(f"i{key.itemsize}"), rows, pa.int32() if key.itemsize == 4 else pa.int64())]


def unpack_links(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``owner`` and ``key`` as :func:`pack_links` takes them."""
    steps = table["steps"].to_pylist()
    sums = np.cumsum(widen(steps, flat(table, "jumps"), np.uint8))
    sizes = np.array([len(s) for s in steps], int)
    before = np.append(0, sums)[np.cumsum(sizes) - sizes]
    keys = flat(table, "keys")
    return sums - np.repeat(before, sizes), keys.view(f"u{keys.itemsize}")


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column in a row."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks] or [np.empty(0, np.int64)])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``doc``, ``key``, ``ids`` and ``sizes`` as :func:`pack` takes them."""
    counts = flat(table, "counts")
    return np.repeat(np.arange(len(counts)), counts), flat(table, "keys").view(np.uint64), flat(table, "docs"), flat(table, "sizes")
