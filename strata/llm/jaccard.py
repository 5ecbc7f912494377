"""Near-duplicate documents: all pairs whose shingle sets have a Jaccard index above a bound.

Two sets with an index of 3/4 share at least 3/4 of either. A document most of whose
shingles stand nowhere else can therefore have no partner. So:

1. Shingles meet by a part of their key, which tells how many of a document's another one
   has too. Only these numbers go back. Keys that agree in part by chance let a document
   pass that has no partner; they never hold one back.
2. Documents with enough shared shingles are compared only if they have one of their few rarest
   in common, since similar sets can't miss each other there. This cuts the corpus into groups
   that don't depend on each other. Any order of the shingles would do; by rarity, passages
   that many documents quote don't tie these together.
3. The sets of a group are sorted by size and cut into tiles. Tiles with sizes too far
   apart don't meet. In a pair of tiles, hashed bitmaps bound the overlap of two sets from
   above: a bit that only one of them has is an element that the other lacks. Sets that
   pass are intersected exactly.

Equal sets count as one in all steps. Within a pair of tiles, sets that are
already connected aren't compared again; the components stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import postings
from strata.llm.components import connected_components
from strata.llm.words import SPACED, find_words, mix, slices, text_bytes
from strata.operators.joins import broadcast_if_small

WORDS = 5
PERCENT = 75
KEYS_PER_BUCKET = 2_000_000
TILE = 1_000
CELLS = 1 << 24
_FACTORS = mix(np.arange(11, 11 + 64, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted keys of each text's distinct shingles of ``words`` words; a shorter text is one shingle."""
    found = find_words(*text_bytes(texts), SPACED)
    size = np.diff(found.first)
    keys = np.append(found.key, np.zeros(words, np.uint64))
    whole = np.zeros(len(found.key), np.uint64)
    for i in range(words):
        whole += keys[i : i + len(whole)] * _FACTORS[i]
    for own in np.flatnonzero((size > 0) & (size < words)):
        start = found.first[own]
        whole[start] = (found.key[start : found.first[own + 1]] * _FACTORS[: size[own]]).sum(dtype=np.uint64) + _FACTORS[-size[own]]
    whole = mix(whole)
    return [np.unique(whole[a : a + max(n - words + 1, min(n, 1))]) for a, n in zip(found.first, size)]


def set_summary(text: Column, words: int) -> Column:
    """``struct<size, one, two>``: the number of distinct shingles and a 128-bit key of their set."""
    kind = pa.struct([("size", pa.int64()), ("one", pa.int64()), ("two", pa.int64())])

    @F.arrow_udf("struct<size:long,one:long,two:long>")
    def summary(texts: pa.Array) -> pa.Array:
        sets = [s for _, own in slices(texts) for s in shingle_sets(own, words)]
        sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])], fields=list(kind))

    return summary(text)


def _entries(words: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of postings by shingle, with half of its key. A shingle that several texts of a batch
    have is settled there: one entry without a document tells the others, and the texts' own
    entries, marked as shared, need no key and go anywhere. However common a shingle, its
    bucket gets one entry per batch."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                ids, sets = batch["id"].to_numpy()[start : start + len(texts)], shingle_sets(texts, words)
                order = np.argsort(ids, kind="stable")
                ids, sets = ids[order], [sets[i] for i in order]
                key, owner = np.concatenate(sets), np.repeat(ids, [len(s) for s in sets])
                if not len(key):
                    continue
                distinct, at, times = np.unique(key, return_inverse=True, return_counts=True)
                shared = times[at] > 1
                told = distinct[times > 1]
                anywhere = mix(owner[shared].astype(np.uint64) + distinct[0]) % buckets
                for mark, b, o, k in (
                    ("alone", key[~shared] % buckets, owner[~shared], key[~shared]),
                    ("shared", anywhere, owner[shared], np.zeros(len(anywhere), np.uint64)),
                    ("told", told % buckets, np.zeros(len(told), np.int64), told),
                ):
                    columns = postings.pack_links(b.astype(np.int64), o, (k >> np.uint64(32)).astype(np.uint32))
                    yield pa.RecordBatch.from_arrays([pa.array([mark] * len(columns[0]), pa.string()), *columns], ["mark", "bucket", "steps", "jumps", "keys"])

    return entries


def _shared(groups: int) -> Callable[[pa.Table], pa.Table]:
    """How many of each document's entries in a bucket have a shingle that another document has, by group of documents."""

    def count(table: pa.Table) -> pa.Table:
        marks = table["mark"].to_numpy()
        of = lambda mark: postings.unpack_links(table.filter(pa.array(marks == mark)))
        owner, key = of("alone")
        told = np.unique(of("told")[1])
        order = np.argsort(key)
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[order][1:] == key[order][:-1]
        kept = np.zeros(len(key), bool)
        kept[order] = same[1:] | same[:-1]
        if len(told):
            kept |= told[np.minimum(np.searchsorted(told, key), len(told) - 1)] == key
        ids, times = np.unique(np.concatenate([owner[kept], of("shared")[0]]), return_counts=True)
        # Neighbouring ids stay together, which keeps the steps between them small.
        group = mix(ids.view(np.uint64) >> np.uint64(6)) % np.uint64(groups)
        return pa.table(postings.pack_links(group.astype(np.int64), ids, times.astype(np.uint32)), ["bucket", "steps", "jumps", "keys"])

    return count


def _add_up(table: pa.Table) -> pa.Table:
    """The numbers of shared shingles per document, over all buckets."""
    owner, times = postings.unpack_links(table)
    ids, at = np.unique(owner, return_inverse=True)
    return pa.table({"id": ids, "shared": np.bincount(at, times, len(ids)).astype(np.int64)})


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                found = shingle_sets(texts, words)
                keys = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["id"][start : start + len(texts)], pa.array([len(s) for s in found], pa.int64()), keys], ["id", "size", "keys"])

    return sets


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest elements that a set of ``size`` shares with a similar one."""
    return -(-size * percent // 100)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of every shingle, two bytes each, by the stretch of 65,536 cells that it lies in."""
    for batch in batches:
        cells = np.sort(batch["keys"].flatten().to_numpy().view(np.uint64) % np.uint64(CELLS))
        stretches, starts = np.unique(cells >> np.uint64(16), return_index=True)
        found = [part.astype(np.uint16).tobytes() for part in np.split(cells, starts[1:])] if len(cells) else []
        yield pa.RecordBatch.from_arrays([pa.array(stretches.astype(np.int64)), pa.array(found, pa.binary())], ["stretch", "cells"])


def _levels(table: pa.Table) -> pa.Table:
    """How many shingles each cell of a stretch has, on a scale of one byte that rises with the logarithm."""
    counts = sum(np.bincount(np.frombuffer(c.as_py(), np.uint16), minlength=1 << 16) for c in table["cells"])
    levels = np.minimum(8 * np.log2(1 + counts), 255).astype(np.uint8)
    return pa.table({"stretch": table["stretch"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def _rarity(sets: DataFrame) -> np.ndarray:
    """For each of ``CELLS`` cells, how common the shingles in it are: 16 MB, however large the corpus."""
    stretches = sets.select("keys").mapInArrow(_cells, "stretch long, cells binary").groupBy("stretch").applyInArrow(_levels, "stretch long, levels binary")
    levels = np.zeros((CELLS >> 16, 1 << 16), np.uint8)
    for row in stretches.toLocalIterator():
        levels[row.stretch] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def _openings(levels: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest shingles of each set, so many that all of the least overlap can't lie behind them."""

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["id"].to_numpy(), batch["keys"].flatten().to_numpy()
            ends = np.cumsum(batch["keys"].value_lengths().to_numpy())
            common = levels[keys.view(np.uint64) % np.uint64(CELLS)]
            first = np.diff(ends, prepend=0) - _least_overlap(batch["size"].to_numpy(), percent) + 1
            # Keys rise within a set, so equally common ones have the same order everywhere.
            found = [keys[a:b][np.argsort(common[a:b], kind="stable")[:n]] for a, b, n in zip(np.append(0, ends), ends, first)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, first)), pa.array(np.concatenate(found))], ["id", "key"])

    return openings


def _bitmaps(sets: list[np.ndarray], width: int) -> np.ndarray:
    """A bit for every element, at a place its key gives; ``width`` is a multiple of 64."""
    out = np.zeros((len(sets), width), bool)
    for row, own in zip(out, sets):
        row[own % np.uint64(width)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def similar_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int, apart: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected.

    ``apart`` may give each set's tile, of two; sets of one tile are then not compared.
    """
    order = np.argsort(sizes, kind="stable")
    width = 64 * max(1, int(2 * sizes.max(initial=1)) // 64)
    bits = _bitmaps(sets, min(width, 1 << 14))
    root, links = np.arange(len(ids)), []
    lengths = np.array([len(s) for s in sets])
    for place, i in enumerate(order[1:], 1):
        first = np.searchsorted(sizes[order[:place]], _least_overlap(sizes[i], percent))
        near = order[first:place]
        near = near[root[near] != root[i]]
        if apart is not None:
            near = near[apart[near] != apart[i]]
        if not len(near):
            continue
        # Intersection i, union u: 100 i >= percent * u, with i + u = both sizes.
        need = -(-(sizes[i] + sizes[near]) * percent // (100 + percent))
        most = np.minimum(lengths[i] - np.bitwise_count(bits[i] & ~bits[near]).sum(axis=1, dtype=np.int64), lengths[near] - np.bitwise_count(bits[near] & ~bits[i]).sum(axis=1, dtype=np.int64))
        passed = np.flatnonzero(most >= need)
        for at in passed[np.argsort(-most[passed], kind="stable")]:
            j = near[at]
            if root[i] != root[j] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= need[at]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[i]] = root[j]
    return links


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        group, tile = table["component"].to_numpy(), table["tile"].to_numpy()
        ids, sizes = table["id"].to_numpy(), table["size"].to_numpy()
        keys, lengths = postings.flat(table, "keys").view(np.uint64), np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["keys"].chunks])
        sets = np.split(keys, np.cumsum(lengths)[:-1])
        links = []
        order = np.argsort(group, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            tiles = tile[own]
            links += similar_links(ids[own], sizes[own], [sets[i] for i in own], percent, tiles if tiles.min() != tiles.max() else None)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _tile_pairs(sizes: DataFrame, percent: int) -> DataFrame:
    """``id``, ``component``, ``tile`` and ``cell`` of every pair of tiles that a set has to be compared in.

    ``sizes`` has ``id``, ``size`` and ``component``. Groups of up to ``TILE`` sets are one tile each, and
    many of them share a cell. Larger ones are cut by bands of size, and a band by the hash of the id.
    """
    band = F.floor(F.log(F.col("size").cast("double")) * 10)
    banded = sizes.withColumn("band", band)
    bands = banded.groupBy("component", "band").agg(F.count("*").alias("n"))
    whole = F.sum("n").over(Window.partitionBy("component"))
    bands = bands.select(F.col("component").alias("of"), F.col("band").alias("in"), F.when(whole > TILE, F.ceil(F.col("n") / TILE)).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    tile = F.when(F.col("parts").isNull(), 0).otherwise(F.col("band") * (1 << 40) + part + 1)
    tiled = banded.join(bands, (F.col("component") == F.col("of")) & (F.col("band") == F.col("in"))).select("id", "size", "component", tile.alias("tile"))

    tiles = tiled.where("tile > 0").groupBy("component", "tile").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    one, two = tiles.alias("one"), tiles.alias("two")
    near = (F.col("one.component") == F.col("two.component")) & (F.col("one.tile") <= F.col("two.tile")) & (F.col("one.high") * 100 >= F.col("two.low") * percent)
    pairs = one.join(two, near).select(F.col("one.component").alias("of"), F.col("one.tile").alias("i"), F.col("two.tile").alias("j"))
    pairs = pairs.select("of", F.explode(F.array_distinct(F.array("i", "j"))).alias("at"), F.xxhash64("of", "i", "j").alias("cell"))
    large = tiled.where("tile > 0").join(pairs, (F.col("component") == F.col("of")) & (F.col("tile") == F.col("at"))).select("id", "component", "tile", "cell")

    packs = max(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), sizes.count() // TILE) * 2
    small = tiled.where("tile = 0").select("id", "component", "tile", F.pmod(F.xxhash64("component"), F.lit(packs)).alias("cell"))
    return small.union(large)


def near_duplicates(rows: DataFrame, id_col: str, text_col: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Words are separated by ASCII white space, A-Z counts as a-z. A document's set holds its
    distinct shingles of ``words`` words; one with fewer words is a single shingle. Two
    documents are linked if their sets' intersection is at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest id reachable by links, the own included.
    Documents without words have no links. Ids are longs and name one text each: a row given
    twice counts once, and rows without an id are left out.
    """
    if not (1 <= percent <= 100 and 1 <= words < len(_FACTORS)):
        raise ValueError("percent must be from 1 to 100, and words from 1 to 63")
    texts = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summary = texts.select("id", set_summary(F.col("text"), words).alias("s")).select("id", "s.*").dropDuplicates(["id"]).checkpoint()
    equal = summary.where("size > 0").groupBy("size", "one", "two").agg(F.min("id").alias("first"))
    copies = summary.join(equal, ["size", "one", "two"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).checkpoint()
    texts = texts.join(broadcast_if_small(copies.select("a")), F.col("id") == F.col("a"), "left_anti")

    total = summary.agg(F.sum("size")).first()[0] or 0
    buckets = max(total // KEYS_PER_BUCKET, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    entries = texts.mapInArrow(_entries(words, buckets), f"mark string, {postings.SHORT_LINKS}")
    shared = entries.groupBy("bucket").applyInArrow(_shared(buckets), postings.SHORT_LINKS)
    shared = shared.groupBy("bucket").applyInArrow(_add_up, "id long, shared long")
    enough = shared.join(summary, "id").where(F.col("shared") * 100 >= F.col("size") * percent).select(F.col("id").alias("found")).checkpoint()
    # Most documents have no partner. The sets of the others are made again from their texts, which are smaller.
    near = texts.join(broadcast_if_small(enough), F.col("id") == F.col("found"), "left_semi").dropDuplicates(["id"])
    sets = near.mapInArrow(_sets(words), "id long, size long, keys array<long>").checkpoint()

    opening = sets.mapInArrow(_openings(_rarity(sets), percent), "id long, key long")
    leader = opening.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(opening.join(leader, "key").select(F.col("id").alias("a"), "b"))
    grouped = sets.select("id", "size").join(groups, F.col("id") == F.col("node")).drop("node").checkpoint()
    # The sets themselves move once to their documents' cells and once to the tasks that compare them.
    compared = sets.join(_tile_pairs(grouped, percent), "id").groupBy("cell")
    found = compared.applyInArrow(_compare(percent), "a long, b long")

    linked = connected_components(found.union(copies))
    joined = summary.join(linked, F.col("id") == F.col("node"), "left")
    return joined.select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
