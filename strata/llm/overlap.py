"""Benchmark passages inside training documents, found with suffix arrays.

Every run of training texts (a shard) gets a suffix array over its words: the places
where a benchmark passage could begin, sorted by the words that follow. Each suffix of
each benchmark item is looked up by binary search, which gives all places where its next
``window`` words stand verbatim. Overlapping places join into the longest common passages.

The benchmark goes to every task, in blocks of bounded size; the training texts are read
once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import PLAIN, find_words, slices, text_bytes

WINDOW = 10
BLOCK_BYTES = 16_000_000
MATCHES = "struct<n_words:long,passages:array<struct<start:int,end:int>>,items:array<string>>"
_ARROW = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


@dataclass
class TestSuffixes:
    """Suffixes of benchmark items, cut to ``window`` words, as rows of word numbers from 1."""

    __test__ = False

    words: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]
    window: int

    @classmethod
    def of(cls, names: list[str], texts: list[str | None], window: int) -> TestSuffixes:
        found = find_words(*text_bytes(pa.array(texts, pa.string())), PLAIN)
        words, numbers = np.unique(found.key, return_inverse=True)
        numbers = np.append(numbers + 1, np.zeros(window, int))
        sizes = np.diff(found.first)
        length = np.minimum(np.repeat(sizes, sizes), window)
        begins = np.arange(len(found.key))
        fits = begins + length <= np.repeat(found.first[1:], sizes)
        begins, length, item = begins[fits], length[fits], found.text[fits]
        table = numbers[begins[:, None] + np.arange(window)]
        open_end = np.arange(window) >= length[:, None]
        return cls(words, _sortable(np.where(open_end, 0, table)), _sortable(np.where(open_end, 2**32 - 1, table)), length, item, names, window)


def _sortable(table: np.ndarray) -> np.ndarray:
    """Rows of word numbers as strings that sort in the rows' order."""
    table = np.ascontiguousarray(table.astype(">u4"))
    return table.view(f"S{table.shape[1] * 4}")[:, 0] if len(table) else np.empty(0, f"S{table.shape[1] * 4}")


def _covered(at: np.ndarray, length: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """For each place, how many words all places of its pair (a text and an item) cover together."""
    order = np.lexsort((at, pair))
    own, begins = pair[order], at[order]
    words = length[order].copy()
    words[:-1] = np.where(own[1:] == own[:-1], np.minimum(words[:-1], np.diff(begins)), words[:-1])
    _, of = np.unique(pair, return_inverse=True)
    return np.bincount(of[order], weights=words)[of]


def find_passages(texts: pa.Array, suffixes: TestSuffixes, short_share: float = 0.0) -> list[dict]:
    """For each text its number of words, common passages as word ranges, and the items they come from.

    Items shorter than the window only count in texts of which they cover more than ``short_share``.
    """
    found = find_words(*text_bytes(texts), PLAIN)
    n, window = len(found.key), suffixes.window
    known = np.searchsorted(suffixes.words, found.key)
    known[known == len(suffixes.words)] = 0
    numbers = np.where(suffixes.words[known] == found.key, known + 1, 0) if len(suffixes.words) else np.zeros(n, int)

    # Words until the next one that no item has, or the end of the text.
    stops = np.union1d(np.flatnonzero(numbers == 0), found.first)
    ahead = stops[np.minimum(np.searchsorted(stops, np.arange(n), "right"), len(stops) - 1)] - np.arange(n)
    ahead[numbers == 0] = 0
    places = np.flatnonzero(ahead >= suffixes.length.min(initial=window))
    table = np.append(numbers, np.zeros(window, int))[places[:, None] + np.arange(window)]
    array = _sortable(np.where(np.arange(window) < ahead[places][:, None], table, 0))
    order = np.argsort(array, kind="stable")
    array, places = array[order], places[order]

    low, high = np.searchsorted(array, suffixes.low), np.searchsorted(array, suffixes.high, "right")
    hits = high - low
    which = np.repeat(np.arange(len(hits)), hits)
    at = places[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + low[which]]
    text = np.searchsorted(found.first, at, "right") - 1

    if short_share and len(at):
        short = np.flatnonzero(suffixes.length[which] < window)
        covered = _covered(at[short], suffixes.length[which[short]], text[short] * len(suffixes.names) + suffixes.item[which[short]])
        kept = np.ones(len(at), bool)
        kept[short] = covered > short_share * np.diff(found.first)[text[short]]
        which, at, text = which[kept], at[kept], text[kept]

    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + suffixes.length[which], -1)
    hit = np.cumsum(change[:-1]) > 0
    first = np.zeros(n + 1, bool)
    first[found.first] = True
    starts = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | first[:-1]))
    ends = np.flatnonzero(hit & (~np.append(hit[1:], False) | first[1:])) + 1
    owner = np.searchsorted(found.first, starts, "right") - 1
    pairs = np.unique(np.stack([text, suffixes.item[which]], axis=1), axis=0) if len(at) else np.empty((0, 2), int)

    out = [{"n_words": int(size), "passages": [], "items": []} for size in np.diff(found.first)]
    for start, end, own in zip(starts.tolist(), ends.tolist(), owner.tolist()):
        out[own]["passages"].append({"start": start - int(found.first[own]), "end": end - int(found.first[own])})
    for own, item in pairs.tolist():
        out[own]["items"].append(suffixes.names[item])
    for row in out:
        row["items"] = sorted(set(row["items"]))
    return out


def _joined(one: dict | None, two: dict) -> dict:
    """Matches of one text with two blocks of the benchmark."""
    if one is None:
        return two
    passages: list[dict] = []
    for p in sorted(one["passages"] + two["passages"], key=lambda p: p["start"]):
        if passages and p["start"] <= passages[-1]["end"]:
            passages[-1] = {"start": passages[-1]["start"], "end": max(p["end"], passages[-1]["end"])}
        else:
            passages.append(p)
    return {"n_words": two["n_words"], "passages": passages, "items": sorted({*one["items"], *two["items"]})}


def benchmark_passages(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, short_share: float = 0.0) -> Column:
    """``struct<n_words, passages, items>``: what ``text`` has in common with the benchmark.

    Words are runs of ASCII letters (A-Z as a-z), digits and characters beyond ASCII. A
    passage is a range of words, each covered by ``window`` consecutive words of an item
    that stand in the text; an item with fewer words counts as a whole, but only where it covers
    more than ``short_share`` of the text's words. Items without words match nothing, and so do NULL and empty texts. ``items`` holds the ids as strings, sorted,
    each once; an item without an id is the empty string.

    The benchmark is read when this function is called, in blocks of about ``BLOCK_BYTES``
    of text. Each block is sent to the executors and adds one step to the plan.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def step(before: Column, block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        sent = benchmark.sparkSession.sparkContext.broadcast(TestSuffixes.of([r.name for r in rows], [r.text for r in rows], window))

        @F.arrow_udf(MATCHES)
        def match(texts: pa.Array, found: pa.Array) -> pa.Array:
            parts = [pa.array([], _ARROW)]
            for start, own in slices(texts):
                earlier = found[start : start + len(own)].to_pylist()
                parts.append(pa.array([_joined(a, b) for a, b in zip(earlier, find_passages(own, sent.value, short_share))], _ARROW))
            return pa.concat_arrays(parts)

        return match(text, before)

    return reduce(step, range(blocks), F.lit(None).cast(MATCHES))
