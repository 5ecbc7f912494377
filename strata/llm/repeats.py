"""Long byte strings that repeat anywhere in a corpus, found with a family of suffix arrays.

The corpus arrives in batches. A batch gets a suffix array, which is scanned in step with
those of the levels that exist; what both hold is a match. Then the batch becomes a level
itself, and levels of equal size merge, so there are only logarithmically many, and each
suffix is rewritten a logarithmic number of times.

A full suffix array would hold every byte's suffix. Here it holds those at anchors: bytes
whose next 16 have the least hash among ``SPREAD`` neighbours. Any string of ``LENGTH``
bytes has such an anchor among its first ``SPREAD`` bytes, at the same place wherever it
stands, so a repeat can't be missed. Suffixes are ordered by a 64-bit key of their first
``DEPTH`` bytes, which lie within the string whatever the anchor's place in it.

Anchors whose key repeats are then compared byte for byte with their surroundings, which
tells exactly the strings that start earlier elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import postings
from strata.llm.scratch import scratch_table
from strata.llm.words import mix, powers, running_hash, slices, span_keys, text_bytes
from strata.sources.store import scratch_root

LENGTH, SPREAD, GRAM = 100, 64, 16
DEPTH = LENGTH - SPREAD + 1
BEFORE, WIDTH = SPREAD - 1, SPREAD - 1 + LENGTH
SUFFIXES_PER_BUCKET = 1_000_000
BATCHES = 3
LEVEL = "bucket long, docs array<long>, keys array<long>"


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each value and the ``SPREAD`` - 1 after it; the last ones see fewer."""
    out, step = values.copy(), 1
    while step < SPREAD:
        pick(out[:-step], out[step:], out=out[:-step])
        step *= 2
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of all strings of ``LENGTH`` bytes within the texts.

    The strings of an anchor start from ``left`` to ``near`` bytes before it, the other results.
    """
    if len(data) < LENGTH:
        return (np.empty(0, int),) * 3
    at = np.arange(len(data) - GRAM + 1)
    least = (span_keys(sums, at, at + GRAM) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _sliding(least, np.minimum)
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(at)] - at
    lowest[room < LENGTH] = 0
    # A byte is an anchor if it is the least of any of the strings that begin up to SPREAD - 1 before.
    highest = _sliding(lowest[::-1], np.maximum)[::-1]
    found = np.flatnonzero(highest == least)
    own = np.concatenate([np.zeros(BEFORE, np.uint32), lowest])[found[:, None] + np.arange(SPREAD)] == least[found][:, None]
    return found, BEFORE - own.argmax(axis=1), own[:, ::-1].argmax(axis=1)


def _suffixes(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of anchors by key. Keys that repeat within a slice of the texts are settled there:
    one entry without a document stands for them, and their documents' entries are marked."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                ids = batch["id"].to_numpy()[start : start + len(texts)]
                data, offsets = text_bytes(texts)
                sums = running_hash(data)
                at, _, _ = anchors(data, offsets, sums)
                doc, key = np.searchsorted(offsets, at, "right") - 1, span_keys(sums, at, at + DEPTH)
                distinct, place, times = np.unique(key, return_inverse=True, return_counts=True)
                again, told = times[place] > 1, distinct[times > 1]
                for mark, d, k in (("alone", doc[~again], key[~again]), ("shared", doc[again], key[again]), ("told", np.zeros(len(told), int), told)):
                    home = mix(ids[d].astype(np.uint64)) if mark == "shared" else k
                    columns = postings.pack((home % np.uint64(buckets)).astype(np.int64), d, k, ids, np.zeros(len(ids), np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array([mark] * len(columns[0]), pa.string()), *columns], ["mark", "bucket", "docs", "sizes", "counts", "keys"])

    return suffixes


def _row(bucket: int, docs: np.ndarray, keys: np.ndarray) -> pa.Table:
    return pa.table({"bucket": pa.array([bucket], pa.int64()), "docs": pa.array([docs], pa.list_(pa.int64())), "keys": pa.array([keys.view(np.int64)], pa.list_(pa.int64()))})


def _sorted(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return docs[order], keys[order]


NOBODY = np.iinfo(np.int64).min
"""Stands for the documents of a key whose entries are settled already."""


def _array(table: pa.Table) -> pa.Table:
    """A bucket's suffix array, and in a second row the entries that are known to repeat."""
    marks = table["mark"].to_numpy()
    parts = {m: postings.unpack(table.filter(pa.array(marks == m))) for m in ("alone", "told", "shared")}
    docs = np.concatenate([parts["alone"][2][parts["alone"][0]], np.full(len(parts["told"][0]), NOBODY)])
    docs, keys = _sorted(docs, np.concatenate([parts["alone"][1], parts["told"][1]]))
    same = np.append(False, keys[1:] == keys[:-1])[: len(keys)]
    again = same | np.append(same[1:], False)[: len(keys)]
    bucket = table["bucket"][0].as_py()
    settled = again & (docs != NOBODY)
    known = _row(-1 - bucket, np.concatenate([docs[settled], parts["shared"][2][parts["shared"][0]]]), np.concatenate([keys[settled], parts["shared"][1]]))
    docs = np.where(again, NOBODY, docs)
    return pa.concat_tables([_row(bucket, docs[~same], keys[~same]), known])


def _both(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two suffix arrays as one, and which entries have their key in both."""
    docs, keys = _sorted(*(np.concatenate([postings.flat(t, c) for t in (left, right)]) for c in ("docs", "keys")))
    keys = keys.view(np.uint64)
    same = np.append(False, keys[1:] == keys[:-1]) if len(keys) else np.empty(0, bool)
    return docs, keys, same


def _scan(left: pa.Table, right: pa.Table) -> pa.Table:
    """Entries of either array whose key the other has too."""
    docs, keys, same = _both(left, right)
    found = (same | np.append(same[1:], False).astype(bool)) & (docs != NOBODY) if len(keys) else same
    return _row((left if len(left) else right)["bucket"][0].as_py(), docs[found], keys[found])


def _merge(left: pa.Table, right: pa.Table) -> pa.Table:
    """One array for two, each key once."""
    docs, keys, same = _both(left, right)
    docs = np.where(np.append(same[1:], False), NOBODY, docs) if len(keys) else docs
    return _row((left if len(left) else right)["bucket"][0].as_py(), docs[~same], keys[~same])


class SuffixIndex:
    """Levels of suffix arrays, each a table bucketed by key so that scans and merges need no shuffle."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.files = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.levels: list[tuple[int, str]] = []

    def _store(self, rows: DataFrame) -> str:
        name = f"suffixes_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.files, "bucket").saveAsTable(name)
        return name

    def _step(self, one: str, two: str, function: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        left, right = (self.spark.table(t).where("bucket >= 0").groupBy("bucket") for t in (one, two))
        return left.cogroup(right).applyInArrow(function, LEVEL)

    def add(self, texts: DataFrame) -> DataFrame:
        """Index ``id`` and ``text``; gives ``docs`` and ``keys`` of suffixes, old and new, that now repeat."""
        entries = texts.mapInArrow(_suffixes(self.buckets), f"mark string, {postings.COLUMNS}")
        new = self._store(entries.groupBy("bucket").applyInArrow(_array, LEVEL))
        found = self.spark.table(new).where("bucket < 0")
        for _, level in self.levels:
            found = found.union(self._step(level, new, _scan))
        found = found.select("docs", "keys").where(F.size("docs") > 0).checkpoint()
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, two), (_, one) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._store(self._step(one, two, _merge))))
            for table in (one, two):
                self.spark.sql(f"DROP TABLE {table}")
        return found

    def drop(self) -> None:
        """Remove the index's tables."""
        while self.levels:
            self.spark.sql(f"DROP TABLE {self.levels.pop()[1]}")


def _by_document(groups: int, of: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of parallel lists, dealt anew by document."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            docs, values = postings.flat(table, "docs"), postings.flat(table, of)
            order = np.argsort(docs, kind="stable")
            ids, at = np.unique(docs[order], return_inverse=True)
            columns = postings.pack((mix(ids[at].astype(np.uint64)) % np.uint64(groups)).astype(np.int64), at, values[order], ids, np.zeros(len(ids), np.int32))
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "sizes", "counts", "keys"])

    return deal


def _collect(table: pa.Table) -> pa.Table:
    """The distinct values of each document."""
    doc, key, ids, _ = postings.unpack(table)
    owner = ids[doc]
    order = np.lexsort((key.view(np.int64), owner))
    owner, key = owner[order], key[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))
    owner, key = owner[fresh], key[fresh]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)).astype(np.int32)), pa.array(key.view(np.int64)))
    return pa.table({"doc": owner[starts], "found": lists})


def per_document(rows: DataFrame, values: str, groups: int) -> DataFrame:
    """``doc`` and ``found``, all distinct values of each document in ``docs``."""
    return rows.mapInArrow(_by_document(groups, values), postings.COLUMNS).groupBy("bucket").applyInArrow(_collect, "doc long, found array<long>")


def _covers(at: np.ndarray, left: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The stretch of bytes that all strings of each anchor cover, start and end in one number."""
    return (at - left << 32) | (at - near + LENGTH)


SURROUNDINGS = "bucket long, docs array<long>, places array<long>, rooms array<long>, bytes binary, covers array<long>"


def _surroundings(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes around repeating anchors. Of equal surroundings in a slice of the texts only the
    first goes on; the strings of the others are repeats, whose extent goes along as ``covers``."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"], 500_000):
                ids = batch["doc"].to_numpy()[start : start + len(texts)]
                data, offsets = text_bytes(texts)
                sums = running_hash(data)
                at, left, near = anchors(data, offsets, sums)
                key = span_keys(sums, at, at + DEPTH)
                wanted = np.unique(batch["found"][start : start + len(texts)].flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                kept = np.isin(key, wanted)
                at, left, near, key = at[kept], left[kept], near[kept], key[kept]
                if not len(at):
                    continue
                own = np.searchsorted(offsets, at, "right") - 1
                place = at - offsets[own]
                order = np.lexsort((place, ids[own]))
                whole = span_keys(sums, at - left, at - near + LENGTH) ^ mix((left << 8 | near).astype(np.uint64))
                first = np.zeros(len(at), bool)
                first[order[np.unique(whole[order], return_index=True)[1]]] = True
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                bucket = np.where(first, key % np.uint64(buckets), mix(ids[own].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                for b in np.unique(bucket):
                    new, old = np.flatnonzero(first & (bucket == b)), np.flatnonzero(~first & (bucket == b))
                    column = np.arange(-BEFORE, LENGTH)
                    needed = (column >= -left[new][:, None]) & (column < LENGTH - near[new][:, None])
                    yield pa.RecordBatch.from_pylist([{
                        "bucket": int(b), "docs": np.concatenate([ids[own[new]], ids[own[old]]]), "places": place[new], "rooms": left[new] << 8 | near[new],
                        "bytes": (padded[at[new][:, None] + BEFORE + column] * needed).tobytes(), "covers": _covers(place[old], left[old], near[old]),
                    }], schema=_SURROUNDINGS)

    return around


_SURROUNDINGS = pa.schema([("bucket", pa.int64()), ("docs", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("rooms", pa.list_(pa.int64())), ("bytes", pa.binary()), ("covers", pa.list_(pa.int64()))])


def _later(table: pa.Table) -> pa.Table:
    """Stretches covered by strings that start earlier elsewhere."""
    sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["places"].chunks])
    covered = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["covers"].chunks])
    fresh = np.repeat(np.tile([True, False], len(sizes)), np.stack([sizes, covered], axis=1).ravel())
    docs, covers = postings.flat(table, "docs"), postings.flat(table, "covers")
    known, docs = docs[~fresh], docs[fresh]
    places, rooms = postings.flat(table, "places"), postings.flat(table, "rooms")
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, WIDTH)
    order = np.lexsort((places, docs))
    docs, places, left, near, data = docs[order], places[order], rooms[order] >> 8, rooms[order] & 255, data[order]

    keys = np.empty((SPREAD, len(data)), np.uint64)
    for start in range(0, len(data), 10_000):
        part = data[start : start + 10_000]
        sums = np.zeros((len(part), WIDTH + 1), np.uint64)
        np.cumsum(running_codes(part), axis=1, dtype=np.uint64, out=sums[:, 1:])
        for back in range(SPREAD):
            at = BEFORE - back
            keys[back, start : start + len(part)] = (sums[:, at + LENGTH] - sums[:, at]) * powers(WIDTH)[1][at]
    found_docs, found = [known], [covers]
    open_low, live = np.zeros(len(data), int), np.zeros(len(data), bool)
    for back in range(SPREAD + 1):
        repeated = np.zeros(len(data), bool)
        if back < SPREAD:
            fits = np.flatnonzero((left >= back) & (near <= back))
            by_key = fits[np.argsort(keys[back, fits], kind="stable")]
            repeated[by_key[1:]] = keys[back, by_key[1:]] == keys[back, by_key[:-1]]
        ends = np.flatnonzero(live & ~repeated)
        found_docs.append(docs[ends])
        found.append((places[ends] - back + 1 << 32) | (places[ends] - open_low[ends] + LENGTH))
        open_low[repeated & ~live] = back
        live = repeated
    return pa.table({"docs": pa.array([np.concatenate(found_docs)], pa.list_(pa.int64())), "covers": pa.array([np.concatenate(found)], pa.list_(pa.int64()))})


def running_codes(rows: np.ndarray) -> np.ndarray:
    """What :func:`running_hash` sums up, for rows of bytes of equal length."""
    flat_sums = running_hash(np.arange(256, dtype=np.uint8))
    codes = (flat_sums[1:] - flat_sums[:-1]) * powers(256)[1][:256]
    return codes[rows] * powers(rows.shape[1])[0][: rows.shape[1]]


def without(text: str | None, covers: list[int] | np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes of ``text`` outside the stretches, and the stretches joined where they touch."""
    data, spans = (text or "").encode(), []
    for cover in sorted(covers):
        start, end = cover >> 32, cover & 0xFFFFFFFF
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    edges = [0, *(x for s in spans for x in s), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


CUT = "struct<kept:binary,spans:array<struct<start:int,end:int>>>"


def cut(text: Column, covers: Column) -> Column:
    """``struct<kept, spans>``: the bytes that stay, and the removed runs as byte ranges."""

    @F.arrow_udf(CUT)
    def apply(texts: pa.Array, found: pa.Array) -> pa.Array:
        parts = [without(t.as_py(), c.as_py() or []) for t, c in zip(texts, found)]
        return pa.array([{"kept": kept, "spans": [{"start": a, "end": b} for a, b in spans]} for kept, spans in parts], pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return apply(text, covers)


def _once(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of the rows with an id, each id once. Texts move only if their id is repeated."""
    texts = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    repeated = texts.groupBy("id").count().where("count > 1").select(F.col("id").alias("again")).checkpoint()
    if repeated.isEmpty():
        return texts
    again = F.col("id") == F.col("again")
    return texts.join(repeated, again, "left_anti").union(texts.join(repeated, again, "left_semi").groupBy("id").agg(F.min("text").alias("text")))


def cut_repeats(rows: DataFrame, id_col: str, text_col: str, batches: int = BATCHES) -> DataFrame:
    """``doc``, ``kept`` and ``spans`` of documents with strings that start earlier elsewhere.

    A string is ``LENGTH`` bytes of UTF-8 within one text. Earlier means in a document with a smaller
    id, or before in the same one; overlapping strings count, and strings are judged on the texts as
    given. ``kept`` has the bytes that no such string covers and ``spans`` the removed runs, as byte
    ranges. Documents not returned stay whole. NULL texts are empty. Ids are longs. A row given twice
    counts once, and of different texts with one id the first in byte order counts. Rows without an
    id are left out.
    """
    spark = rows.sparkSession
    texts = _once(rows, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = SuffixIndex(spark, max(least, size * 2 // (SPREAD * batches * SUFFIXES_PER_BUCKET)))
    part = F.pmod(F.xxhash64("id"), F.lit(batches))
    try:
        found = [index.add(texts.where(part == i)) for i in range(batches)]
    finally:
        index.drop()
    repeats = found[0]
    for more in found[1:]:
        repeats = repeats.union(more)
    groups = size // 200_000_000 + least
    wanted = per_document(repeats, "keys", groups)
    # Bucketed by document: the texts are shuffled once, and not again to be cut.
    with scratch_table(spark, "repeating") as name:
        texts.join(wanted, F.col("id") == F.col("doc")).select("doc", "text", "found").write.option("compression", "zstd").bucketBy(least, "doc").saveAsTable(name)
        affected = spark.table(name)
        around = affected.mapInArrow(_surroundings(size // 10_000_000 + least), SURROUNDINGS)
        later = around.groupBy("bucket").applyInArrow(_later, "docs array<long>, covers array<long>")
        covers = per_document(later, "covers", groups).select(F.col("doc").alias("of"), F.col("found").alias("covers"))
        path = f"{scratch_root(spark, 'repeats')}/cut"
        affected.join(covers, F.col("doc") == F.col("of")).select("doc", cut(F.col("text"), F.col("covers")).alias("c")).select("doc", "c.*").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def remove_repeats(rows: DataFrame, id_col: str, text_col: str, batches: int = BATCHES) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document once its repeats are cut.

    See :func:`cut_repeats`, which gives the texts themselves, for what repeats.
    """
    text, texts = F.coalesce("text", F.lit("")).cast("binary"), _once(rows, id_col, text_col)
    whole = texts.select("id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    found = cut_repeats(texts, "id", "text", batches)
    short = found.select("doc", F.octet_length("kept").alias("n_kept"), F.size("spans").cast("long").alias("spans"), F.sha2("kept", 256).alias("sha256"))
    return whole.join(short, F.col("id") == F.col("doc"), "left").select(
        "id", "n_bytes", F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("sha256", "whole_sha256").alias("kept_sha256"),
    )
