"""Tokens of two tokenizers matched over a corpus: where their borders meet, and which ids mean the same.

Both tokenizers start a new token where white space follows a word, so a text is aligned
stretch by stretch, and a stretch that occurs again is looked up. Within stretches, the tokens
of both sides are intervals of bytes. Sorted by their start, a group ends where a token starts
at or behind the largest end so far; the tokens of both sides within a group are linked.

How many documents link two ids is a figure of the whole corpus. Tasks store their texts in
batches, each with a table of its own stretches and links. Only these tables are counted up
over the corpus, and every batch gets its counts back.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import slices
from strata.sources.store import scratch_root

BATCH_BYTES = 32_000_000
BATCH_STRETCHES = 250_000
_AT_ONCE = 5_000
_SLICE = 1_000_000
_CUT = re.compile(r"(?<=\S) ")
_OTHER_SPACE = r"^$|(^|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]) "
_MARK = "▁"
_STORED = "batch string, id {}, n_a long, n_b long, n_groups long, n_links long, groups string, at array<int>, times array<int>, a array<int>, b array<int>, docs array<int>, first array<int>, link array<int>, repeats array<long>"


class TwoTokenizers:
    """Ids and bytes of the tokens that two tokenizers make of the same text.

    ``byte_file`` is a byte-level BPE file of the ``tokenizers`` library, read without special
    tokens; ``piece_file`` a SentencePiece model that puts a space before the text.
    """

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        # Byte-level vocabularies write the bytes that don't print as the characters from 256 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in printed]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(other)}
        names = {i: name for name, i in self.first.get_vocab().items()}
        self.a_bytes = [bytes(byte[c] for c in names[i]) if i in names and all(c in byte for c in names[i]) else b"" for i in range(max(names) + 1)]
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(_MARK, " ").encode() for p, is_byte in pieces]
        self.mark = self.second.piece_to_id(_MARK)
        self.written = Separated(max(len(self.a_bytes), len(self.b_bytes)), ",|;")

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches in a row, each with a space before it."""
        # The first tokenizer sees borders between stretches by itself; one long text is cheaper than many short ones.
        whole = self.first.encode_batch_fast([f" {' '.join(stretches)}"], add_special_tokens=False)[0].ids
        pieces = [ids if s else [self.mark] for s, ids in zip(stretches, self.second.encode(stretches, num_threads=1))]
        return np.array(whole, np.int64), np.fromiter(chain.from_iterable(pieces), np.int64)


def coalesce(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the intervals by group, then side, then start; and the group of each in that order.

    Intervals of each side follow one another without gaps. Groups end where both sides do.
    """
    order = np.lexsort((side, start))
    furthest = np.maximum.accumulate(end[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = start[order][1:] >= furthest[:-1]
    group = np.cumsum(fresh) - 1
    within = np.lexsort((side[order], group))
    return order[within], group[within]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal rows starts."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(fresh) > 1 else fresh[1:]
    return np.flatnonzero(fresh)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` items each: the index of the owner, and the place within the owner's."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Separated:
    """Numbers below ``n`` as text with one of several separators behind them."""

    def __init__(self, n: int, separators: str):
        self.text = [f"{i}{c}" for i in range(n) for c in separators]
        self.length = np.array([len(t) for t in self.text])
        self.kinds = len(separators)

    def join(self, numbers: np.ndarray, separators: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of the numbers up to each of ``ends``, without their last separator."""
        code = numbers * self.kinds + separators
        whole = "".join(map(self.text.__getitem__, code.tolist()))
        stop = np.cumsum(self.length[code])[ends - 1].tolist()
        return [whole[i : j - 1] for i, j in zip([0, *stop], stop)]


def align(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, stretch_end: np.ndarray, written: Separated) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of the stretches that end at ``stretch_end``; ``a`` and ``b`` are the ids of their tokens, which end at ``a_end`` and ``b_end``.

    Per stretch, its groups as text and their number; per link of two ids in a stretch, the
    stretch, both ids as one number, and how many times they are linked there.
    """
    ids, end = np.concatenate([a, b]), np.concatenate([a_end, b_end])
    start = np.concatenate([x for ends in (a_end, b_end) for x in (np.zeros(min(1, len(ends)), np.int64), ends[:-1])])
    order, group = coalesce(start, end, np.repeat(np.array([0, 1], np.int8), [len(a), len(b)]))
    side = (order >= len(a)).astype(np.int8)
    ids, own = ids[order], np.searchsorted(stretch_end, start[order], "right")

    behind = np.full(len(ids), 2)  # what follows a token in the text: , | ;
    same = group[1:] == group[:-1]
    behind[:-1][same] = (side[1:] != side[:-1])[same]
    groups = written.join(ids, behind, np.searchsorted(own, np.arange(len(stretch_end)), "right"))
    n_groups = np.bincount(own[_runs(group)], minlength=len(stretch_end))

    # Equal ids of a side within a group count once, with their number, so a long group stays small.
    again = np.lexsort((ids, side, group))
    ids, side, own, group = ids[again], side[again], own[again], group[again]
    run = _runs(group, side, ids)
    times = np.diff(np.append(run, len(ids)))
    ids, side, own, group = ids[run], side[run], own[run], group[run]
    n = np.bincount(group[side == 1], minlength=group[-1] + 1 if len(group) else 0)
    first_b = np.searchsorted(group * 2 + side, np.arange(len(n)) * 2 + 1)
    left = np.flatnonzero(side == 0)
    owner, place = _spread(n[group[left]])
    i = left[owner]
    j = first_b[group[i]] + place
    return groups, n_groups, own[i], ids[i] << 32 | ids[j], times[i] * times[j]


def cut_stretches(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many stretches each text has, and those of all texts in a row. NULL and empty texts have none."""
    texts = texts.fill_null("")
    lists = pc.split_pattern(texts, " ")
    # Only a space behind a word is a border. In most texts, that's every space.
    other = np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False))
    if len(other):
        cut = [_CUT.split(f" {t}") if t else [] for t in texts.take(pa.array(other)).to_pylist()]
        cut = [[own[0][1:], *own[1:]] if own else [] for own in cut]
        at = np.arange(len(texts))
        at[other] = len(texts) + np.arange(len(other))
        lists = pa.concat_arrays([lists, pa.array(cut, lists.type)]).take(pa.array(at))
    return lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().dictionary_encode()


class Batch:
    """Texts aligned so far, and the stretches and links that they are made of."""

    def __init__(self, tokenizers: TwoTokenizers):
        self.tokenizers, self.written = tokenizers, tokenizers.written
        self.a_size, self.b_size = (np.array([len(x) for x in t]) for t in (tokenizers.a_bytes, tokenizers.b_bytes))
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures: list[np.ndarray] = []  # per stretch: is it usable, tokens a and b, groups, links
        self.links: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.seen: list[np.ndarray] = []
        self.bytes = 0

    def learn(self, stretches: list[str]) -> None:
        """Align stretches not met before."""
        for start in range(0, len(stretches), _AT_ONCE):
            some = stretches[start : start + _AT_ONCE]
            if not self._learn(some):
                # A text that a tokenizer rewrites is somewhere among them.
                for s in some:
                    if not self._learn([s]):
                        self._keep([s], [""], np.zeros((1, 5), np.int64))

    def _learn(self, some: list[str]) -> bool:
        a, b = self.tokenizers.encode(some)
        whole = f" {' '.join(some)}".encode()
        stop = np.cumsum([len(s.encode()) + 1 for s in some])
        ends = [np.cumsum(size[ids]) for size, ids in ((self.a_size, a), (self.b_size, b))]
        for ids, end, token in ((a, ends[0], self.tokenizers.a_bytes), (b, ends[1], self.tokenizers.b_bytes)):
            if b"".join(map(token.__getitem__, ids.tolist())) != whole or not np.isin(stop, end).all():
                return False
        groups, n_groups, own, pair, times = align(a, b, *ends, stop, self.written)
        tokens = [np.diff(np.searchsorted(end, stop, "right"), prepend=0) for end in ends]
        links = np.bincount(own, times, len(some)).astype(np.int64)
        self.links.append((own + len(self.groups), pair, times))
        self._keep(some, groups, np.stack([np.ones(len(some), np.int64), *tokens, n_groups, links], 1))
        return True

    def _keep(self, some: list[str], groups: list[str], figures: np.ndarray) -> None:
        self.index.update(zip(some, range(len(self.groups), len(self.groups) + len(some))))
        self.groups += groups
        self.figures.append(figures)

    def add(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens a and b, groups, links, groups as text, and its stretches with their number."""
        size, stretches = cut_stretches(texts)
        met = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
        self.learn([s for s in met if s not in self.index])
        if len(self.figures) > 1:
            self.figures = [np.concatenate(self.figures)]
        known = np.fromiter(map(self.index.__getitem__, met), np.int64, len(met))
        figures = self.figures[0] if self.figures else np.zeros((0, 5), np.int64)
        flat = known[stretches.indices.to_numpy()]
        own = np.repeat(np.arange(len(texts)), size)
        usable = np.bincount(own[figures[flat, 0] == 0], minlength=len(texts)) == 0
        written = pa.array([self.groups[i] for i in known.tolist()], pa.string()).take(stretches.indices)
        written = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), written)
        groups = pc.if_else(pa.array(usable), pc.binary_join(written, ";"), "")
        keep = usable[own]
        key, times = np.unique(own[keep] << 32 | flat[keep], return_counts=True)
        own, flat = key >> 32, key & 0xFFFFFFFF
        totals = [np.bincount(own, times * figures[flat, k], len(texts)).astype(np.int64) for k in (1, 2, 3, 4)]
        self.seen.append(key)
        offsets = np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x, pa.int32())) for x in (flat, times)]
        return [*[pa.array(x) for x in totals], groups, *lists]

    def table(self) -> dict[str, np.ndarray]:
        """The batch's links with the number of texts that hold each, and every stretch's links."""
        own, pair, times = (np.concatenate([x[k] for x in self.links] or [np.empty(0, np.int64)]) for k in range(3))
        pairs, link = np.unique(pair, return_inverse=True)
        first = np.searchsorted(own, np.arange(len(self.groups) + 1))
        docs = np.zeros(len(pairs), np.int64)
        for key in self.seen:
            stretch = key & 0xFFFFFFFF
            owner, place = _spread(first[stretch + 1] - first[stretch])
            held = np.sort((key[owner] >> 32) * len(pairs) + link[first[stretch[owner]] + place])
            docs += np.bincount(held[_runs(held)] % max(1, len(pairs)), minlength=len(pairs)) if len(held) else 0
        return {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "docs": docs, "first": first, "link": link, "repeats": times}


def _store(docs: DataFrame, kind: str, byte_file: str, piece_file: str, batch_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_a", "n_b", "n_groups", "n_links", "groups", "at", "times"]
        lists = ["a", "b", "docs", "first", "link", "repeats"]
        types = dict(zip(names, [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int32())] * 2])) | {c: pa.list_(pa.int64() if c == "repeats" else pa.int32()) for c in lists}

        def rows(own: str, ids: pa.Array, filled: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(ids)
            return pa.RecordBatch.from_arrays([pa.array([own] * n, pa.string()), ids, *[filled[c] if c in filled else pa.nulls(n, t) for c, t in types.items()]], ["batch", "id", *types])

        def table(own: str, batch: Batch, id_type: pa.DataType) -> pa.RecordBatch:
            return rows(own, pa.nulls(1, id_type), {k: pa.array([v], types[k]) for k, v in batch.table().items()})

        tokenizers = TwoTokenizers(byte_file, piece_file)
        batch, own, id_type = Batch(tokenizers), uuid.uuid4().hex, None
        for found in batches:
            id_type = found["id"].type
            for start, texts in slices(found["text"], _SLICE):
                yield rows(own, found["id"][start : start + len(texts)], dict(zip(names, batch.add(texts))))
                batch.bytes += texts.nbytes
                if batch.bytes >= batch_bytes or len(batch.groups) >= BATCH_STRETCHES:
                    yield table(own, batch, id_type)
                    batch, own = Batch(tokenizers), uuid.uuid4().hex
        if batch.seen:
            yield table(own, batch, id_type)
        del batch
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    return docs.mapInArrow(run, _STORED.format(kind))


def _rate(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide figures of the links of a batch's texts."""
    row = int(np.flatnonzero(~texts["first"].is_null().to_numpy())[0])
    first, link, repeats = (texts[c][row].values.to_numpy().astype(np.int64) for c in ("first", "link", "repeats"))
    order = np.argsort(counts["place"].to_numpy())
    docs, best = counts["n_docs"].to_numpy()[order], counts["best"].to_numpy()[order]
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))
    each = [np.zeros(len(first) - 1, np.int64) for _ in range(2)]
    np.add.at(each[0], own, repeats * best[link])
    np.add.at(each[1], own, repeats * docs[link])
    kept = texts.filter(texts["first"].is_null())
    at, times = (kept[c].combine_chunks() for c in ("at", "times"))
    offsets = np.concatenate([[0], np.cumsum(at.value_lengths().to_numpy())])
    flat, times = at.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = [np.concatenate([[0], np.cumsum(times * x[flat])]) for x in each]
    out = kept.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    for name, total in zip(("n_best", "count_sum"), sums):
        out = out.append_column(name, pa.array(total[offsets[1:]] - total[offsets[:-1]]))
    return out


def align_tokens(docs: DataFrame, doc_id: str, text: str, byte_file: str, piece_file: str, keep: Callable[[Column], Column] = lambda groups: groups, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers split every text, and which of their ids stand for the same text in the corpus.

    The first result has a row per row of ``docs``: ``id``; the tokens ``n_a`` and ``n_b`` of each
    tokenizer; ``n_groups`` and ``groups``, the shortest stretches at whose ends both have a border,
    as ``a1,a2|b1;a3|b2,b3``; ``n_links``, all pairs of tokens that share a group; ``n_best``, those
    whose second id is the one most documents link with the first, ties included; and
    ``count_sum``, over all links, the number of documents that link the two ids. ``keep`` says
    what to store of ``groups``, such as a digest. The second result has each linked pair of ids ``a``
    and ``b`` with ``n_docs`` and ``best``.

    NULL and empty texts have no tokens, nor has a text whose tokens don't give back its bytes
    with a space before them. A row given twice counts as two documents.
    """
    kind = dict(docs.dtypes)[doc_id]
    stored = _store(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), kind, byte_file, piece_file, batch_bytes)
    folder = scratch_root(docs.sparkSession, "alignment")
    stored.withColumn("groups", F.when(F.col("groups").isNotNull(), keep(F.col("groups")))).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)

    held = stored.where("a IS NOT NULL").select("batch", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("place", "l")).select("batch", "place", "l.*")
    totals = held.groupBy("a", "b").agg(F.sum("docs").alias("n_docs"))
    best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))  # at most one row per id of the other tokenizer
    links = totals.select("a", "b", "n_docs", best.alias("best")).checkpoint()
    counts = held.select("batch", "place", "a", "b").join(links, ["a", "b"]).select(F.col("batch").alias("of"), "place", "n_docs", "best")
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    texts = stored.select("batch", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "at", "times", "first", "link", "repeats")
    return texts.groupBy("batch").cogroup(counts.groupBy("of")).applyInArrow(_rate, schema), links
