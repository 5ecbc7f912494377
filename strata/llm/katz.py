"""A Katz backoff language model, learned from a corpus and applied to all of it.

The probability of a word after another comes from the pair's count, discounted after
Good and Turing, if training has the pair. If not, it backs off to the word's own
probability, times a weight that makes each history's probabilities sum up to one; and a
word that training lacks gets the mass that discounts of single words leave.

Texts are held as chunks: word numbers, and a dictionary of the chunk's words. Count tables
are partitioned by key. A chunk sends each of its distinct words or word pairs once, with
how often its training texts have them, and gets back what the whole corpus knows: so the
same shuffle adds up the counts and looks them up. The counts of frequent histories are
spread over several partitions, whose sums the chunks put together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.postings import flat, narrow, widen
from strata.llm.scratch import scratch_table
from strata.llm.words import SPACED, find_words, mix, slices, text_bytes
from strata.sources.store import scratch_root

CHUNK_BYTES = 11_000_000
ENTRIES_PER_BUCKET = 1_000_000
HOT = 500_000
LARGEST = 5
FLATTEST = -1.05  # the discounts need counts that fall off faster than 1 / r
TWIN = 40  # bits of a count; those above tell words apart whose codes are equal
START, END = np.array([0x5354415254, 0x454E44], np.uint64)
CHUNKS = "chunk long, docs array<long>, train array<boolean>, sizes array<int>, tokens array<int>, words array<long>"


def discounts(with_count: np.ndarray) -> np.ndarray:
    """What is left of each occurrence of items seen 0 to ``LARGEST`` times, given how many items have each count.

    ``with_count[r]`` items were seen r times, up to ``LARGEST`` + 1. These are Katz's factors, which free as
    much as Good and Turing give to the unseen. The counts are smoothed by the power law that fits them
    best, weighted by their size, so one rule holds for any corpus; one more item, spread as Zipf's law
    has it, stands in where there are hardly any.
    """
    r = np.arange(1, LARGEST + 2)
    n = with_count[r] + 1 / (r * (r + 1))
    x, y = np.log(r), np.log(n)
    x_mean, y_mean = np.average(x, weights=n), np.average(y, weights=n)
    slope = min(np.sum(n * (x - x_mean) * (y - y_mean)) / np.sum(n * (x - x_mean) ** 2), FLATTEST)
    left, beyond = (1 + 1 / r[:-1]) ** (slope + 1), (LARGEST + 1) ** (slope + 1)
    return np.append(1.0, (left - beyond) / (1 - beyond))


@dataclass
class WordModel:
    """Counts and probabilities of single words. ``with_count[r]`` words occur r times in training."""

    n_tokens: int
    n_words: int
    with_count: np.ndarray

    def __post_init__(self):
        self.factors = discounts(self.with_count)
        r = np.arange(1, LARGEST + 1)
        free = float(((1 - self.factors[1:]) * r * self.with_count[1 : LARGEST + 1]).sum())
        # With no rare words to take from, unknown words get one more token.
        self.total = self.n_tokens + (0 if free else 1)
        self.unknown = (free or 1) / self.total

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, counts * self.factors[np.where(counts > LARGEST, 0, counts)] / self.total, self.unknown)


def _chunks(chunk_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts as word numbers, in chunks with names of their own."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"], chunk_bytes):
                found = [find_words(*text_bytes(own), SPACED) for _, own in slices(texts)]
                sizes = np.concatenate([np.diff(f.first) for f in found])
                keys = np.insert(np.concatenate([f.key for f in found]), np.cumsum(sizes), END)
                words, tokens = np.unique(np.concatenate([[START, END], keys]), return_inverse=True)
                own = slice(start, start + len(texts))
                yield pa.RecordBatch.from_pylist([{
                    "chunk": uuid.uuid4().int >> 65, "docs": batch["id"][own].to_numpy(), "train": batch["train"][own].to_numpy(zero_copy_only=False),
                    "sizes": (sizes + 1).astype(np.int32), "tokens": tokens[2:].astype(np.int32), "words": words.view(np.int64),
                }], schema=_CHUNKS)

    return chunks


_longs, _ints = pa.list_(pa.int64()), pa.list_(pa.int32())
_CHUNKS = pa.schema([("chunk", pa.int64()), ("docs", _longs), ("train", pa.list_(pa.bool_())), ("sizes", _ints), ("tokens", _ints), ("words", _longs)])


class Chunk:
    """One chunk's row as arrays, with every token's history."""

    def __init__(self, row: pa.Table):
        self.id = row["chunk"][0].as_py()
        self.docs, self.sizes, self.tokens = (flat(row, c) for c in ("docs", "sizes", "tokens"))
        self.words = flat(row, "words").view(np.uint64)
        self.train = np.repeat(flat(row, "train").astype(bool), self.sizes)
        self.start, self.end = np.searchsorted(self.words, [START, END])
        self.history = np.append(self.start, self.tokens[:-1])
        self.history[np.cumsum(self.sizes)[:-1]] = self.start

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Histories and words of the distinct pairs, and each token's pair."""
        codes, at = np.unique(self.history.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
        return codes // len(self.words), codes % len(self.words), at


def _home(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys) % np.uint64(buckets)).astype(np.int64)


def _code(words: np.ndarray) -> np.ndarray:
    """The half of a word's key that stands for it among pairs."""
    return words & np.uint64(0xFFFFFFFF)


def _twins(words: np.ndarray) -> np.ndarray:
    """A number for each of the distinct ``words``: how many before it have the same code."""
    code = _code(words)
    order = np.argsort(code, kind="stable")
    run = np.flatnonzero(np.append(True, code[order][1:] != code[order][:-1]))
    out = np.empty(len(words), np.int64)
    out[order] = np.arange(len(words)) - np.repeat(run, np.diff(np.append(run, len(words))))
    return out


def _split(order_of: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct buckets in ``order_of`` and the places of each one's entries."""
    order = np.argsort(order_of, kind="stable")
    distinct, first = np.unique(order_of[order], return_index=True)
    return distinct, np.split(order, first[1:]) if len(distinct) else []


def _ask_words(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = Chunk(pa.Table.from_batches([batch[i : i + 1]]))
                seen = np.bincount(own.tokens[own.train], minlength=len(own.words))
                for bucket, at in zip(*_split(_home(_code(own.words), buckets))):
                    small, large = narrow(seen[at], np.uint8)
                    yield pa.RecordBatch.from_pylist([{"bucket": int(bucket), "chunk": own.id, "words": own.words[at].view(np.int64), "seen": small, "often": large}], schema=_WORDS)

    return ask


_WORDS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("words", _longs), ("seen", pa.binary()), ("often", _longs)])
WORDS = "bucket long, chunk long, words array<long>, seen binary, often array<long>"
COUNTED = "chunk long, bucket long, counts binary, large array<long>, with_count array<long>"


def _count_words(table: pa.Table) -> pa.Table:
    """Corpus-wide counts, back to the chunks; and in a row without a chunk, how many words have each count.

    Words with equal codes are in the same partition. Their counts say which of them each one is.
    """
    words, at = np.unique(flat(table, "words"), return_inverse=True)
    seen = widen(table["seen"].to_pylist(), flat(table, "often"), np.uint8)
    counts = np.bincount(at, weights=seen, minlength=len(words)).astype(np.int64)
    sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["words"].chunks])
    with_count = np.append(np.bincount(np.minimum(counts, LARGEST + 2), minlength=LARGEST + 3), counts.sum())
    told = counts + (_twins(words.view(np.uint64)) << TWIN) if len(words) else counts
    answers = [narrow(own, np.uint16) for own in np.split(told[at], np.cumsum(sizes)[:-1])]
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()), "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int64()),
        "counts": pa.array([*(a for a, _ in answers), None], pa.binary()), "large": pa.array([*(b for _, b in answers), None], _longs),
        "with_count": pa.array([None] * len(answers) + [with_count], _longs),
    })


def _word_counts(counted: pa.Table, own: Chunk, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts in the order of the chunk's dictionary, and the same with what tells words of equal code apart."""
    answers = {row["bucket"].as_py(): row for row in _rows(counted)}
    out = np.zeros(len(own.words), np.int64)
    for bucket, at in zip(*_split(_home(_code(own.words), buckets))):
        row = answers[int(bucket)]
        out[at] = widen([row["counts"].as_py()], row["large"].values.to_numpy(), np.uint16)
    return out & (1 << TWIN) - 1, out


def _pair_buckets(own: Chunk, counts: np.ndarray, buckets: int, hot: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Histories, words (-1: none) and buckets of what a chunk asks for.

    A history goes to as many buckets as its count calls for, its pairs dealt by their word. The chunk
    asks all of them, also those where it has no pair itself, to learn the history's sums.
    """
    history, word, _ = own.pairs
    parts = counts[: len(own.words)] // hot + 1
    parts[own.start] = counts[own.end] // hot + 1
    part = (mix(own.words[word]) >> np.uint64(8)) % parts[history].astype(np.uint64)
    used = np.flatnonzero(np.bincount(history, minlength=len(own.words)) * (parts > 1))
    extra = np.repeat(used, parts[used])
    number = np.concatenate([np.arange(n) for n in parts[used]]) if len(used) else np.empty(0, int)
    history, word = np.append(history, extra), np.append(word, np.full(len(extra), -1))
    part = np.append(part, number).astype(np.uint64)
    return history, word, _home(own.words[history] + part, buckets)


def _ask_pairs(buckets: int, word_buckets: int, hot: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        if not len(chunk):
            return _PAIRS.empty_table()
        own = Chunk(chunk)
        counts, told = _word_counts(counted, own, word_buckets)
        history, word, bucket = _pair_buckets(own, counts, buckets, hot)
        _, _, at = own.pairs
        seen = np.zeros(len(history), np.int64)
        seen[: at.max(initial=-1) + 1] = np.bincount(at[own.train], minlength=at.max(initial=-1) + 1)
        rows = []
        for b, at in zip(*_split(bucket)):
            runs = np.flatnonzero(np.append(True, history[at][1:] != history[at][:-1]))
            real = word[at] >= 0
            known, known_large = narrow(np.where(real, told[word[at]] + 1, 0), np.uint16)
            small, often = narrow(seen[at], np.uint8)
            rows.append({
                "bucket": int(b), "chunk": own.id, "histories": own.words[history[at][runs]].view(np.int64), "runs": np.diff(np.append(runs, len(at))).astype(np.int32),
                "words": np.where(real, own.words[word[at]].view(np.int64), 0).astype(np.int32), "known": known, "known_large": known_large, "seen": small, "often": often,
            })
        return pa.Table.from_pylist(rows, schema=_PAIRS)

    return ask


_PAIRS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("histories", _longs), ("runs", _ints), ("words", _ints), ("known", pa.binary()), ("known_large", _longs), ("seen", pa.binary()), ("often", _longs)])
PAIRS = "bucket long, chunk long, histories array<long>, runs array<int>, words array<int>, known binary, known_large array<long>, seen binary, often array<long>"
FOUND = "chunk long, bucket long, counts binary, large array<long>, rare binary, rare_large array<long>, covered array<double>"


def _pair_sums(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Counts of the distinct pairs in a partition, the first place of each, each place's pair, and the places' histories and words."""
    histories, runs = flat(table, "histories").view(np.uint64), flat(table, "runs")
    history = np.repeat(np.arange(len(runs)), runs)
    word, known = flat(table, "words"), widen(table["known"].to_pylist(), flat(table, "known_large"), np.uint16) - 1
    seen = widen(table["seen"].to_pylist(), flat(table, "often"), np.uint8)
    key = mix(histories)[history] + mix((word.astype(np.uint32).astype(np.uint64) << np.uint64(32)) ^ known.view(np.uint64))
    _, first, at = np.unique(key, return_index=True, return_inverse=True)
    return np.bincount(at, weights=seen, minlength=len(first)).astype(np.int64), first, at, histories, history, np.where(known < 0, known, known & (1 << TWIN) - 1)


def _pairs_with_count(table: pa.Table) -> pa.Table:
    """How many pairs of a partition have each count."""
    return pa.table({"with_count": pa.array([np.bincount(np.minimum(_pair_sums(table)[0], LARGEST + 2), minlength=LARGEST + 3)], _longs)})


def _count_pairs(model: WordModel) -> Callable[[pa.Table], pa.Table]:
    """Counts of pairs, back to the chunks. For each history also how many successors it has with each
    count up to ``LARGEST``, and the probability that its known successors have as words."""

    def count(table: pa.Table) -> pa.Table:
        counts, first, at, histories, history, known = _pair_sums(table)
        distinct, of = np.unique(histories, return_inverse=True)
        owner, real = of[history[first]], counts > 0
        few = real & (counts <= LARGEST)
        rare = np.bincount(owner[few] * LARGEST + counts[few] - 1, minlength=len(distinct) * LARGEST).reshape(-1, LARGEST)[of]
        covered = np.bincount(owner[real], weights=model.probability(known[first][real]), minlength=len(distinct))[of]
        pairs = np.cumsum(np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["words"].chunks]))[:-1]
        owners = np.cumsum(np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["runs"].chunks]))[:-1]
        doubles = pa.list_(pa.float64())
        answers = [narrow(own, np.uint8) for own in np.split(counts[at], pairs)]
        successors = [narrow(own.ravel(), np.uint8) for own in np.split(rare, owners)]
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"], "counts": pa.array([a for a, _ in answers], pa.binary()), "large": pa.array([b for _, b in answers], _longs),
            "rare": pa.array([a for a, _ in successors], pa.binary()), "rare_large": pa.array([b for _, b in successors], _longs), "covered": pa.array(np.split(covered, owners), doubles),
        })

    return count


SCORED = "id long, n_tokens long, n_known long, unigram_score double, score double"


def pair_probabilities(counts: np.ndarray, factors: np.ndarray, total: np.ndarray, freed: np.ndarray, covered: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Katz's probability of words after their history.

    ``total`` is the history's count, ``freed`` what its discounts leave and ``covered`` the probability of its
    known successors as single words. A history whose successors are all frequent frees nothing; it gets
    one more occurrence for the others. ``single`` is the word's own probability, which a new history gives too.
    """
    more = np.where(freed > 1e-9, 0.0, 1.0)
    weight = (freed + more) / (np.maximum(total, 1) + more) / np.maximum(1 - covered, 1e-12)
    return np.where(total == 0, single, np.where(counts > 0, counts * factors / np.maximum(total + more, 1), weight * single))


def _score(model: WordModel, buckets: int, word_buckets: int, hot: int, added: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            return pa.table({n: pa.array([], t) for n, t in (("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("unigram_score", pa.float64()), ("score", pa.float64()))})
        own = Chunk(chunk)
        pair_factors = discounts(answers.filter(pc.is_valid(answers["with_count"]))["with_count"][0].values.to_numpy())
        answers = answers.filter(pc.is_null(answers["with_count"]))
        words = answers.filter(pc.is_null(answers["covered"]))
        counts, _ = _word_counts(words, own, word_buckets)
        history, word, bucket = _pair_buckets(own, counts, buckets, hot)
        found = {row["bucket"].as_py(): row for row in _rows(answers.filter(pc.is_valid(answers["covered"])))}
        times = np.zeros(len(history), np.int64)
        rare, covered = np.zeros((len(own.words), LARGEST), np.int64), np.zeros(len(own.words))
        for b, at in zip(*_split(bucket)):
            row = found[int(b)]
            times[at] = widen([row["counts"].as_py()], row["large"].values.to_numpy(), np.uint8)
            runs = history[at][np.append(True, history[at][1:] != history[at][:-1])]
            once, first = np.unique(runs, return_index=True)
            rare[once] += widen([row["rare"].as_py()], row["rare_large"].values.to_numpy(), np.uint8).reshape(-1, LARGEST)[first]
            covered[once] += row["covered"].values.to_numpy()[first]
        factors = np.where(times > LARGEST, 1.0, pair_factors[np.minimum(times, LARGEST)])
        freed = rare @ ((1 - pair_factors[1:]) * np.arange(1, LARGEST + 1))
        single = model.probability(counts)
        total = counts.copy()
        total[own.start] = counts[own.end]
        pairs = np.flatnonzero(word >= 0)
        h, w = history[pairs], word[pairs]
        logs = np.log10(pair_probabilities(times[pairs], factors[pairs], total[h], freed[h], covered[h], single[w]))
        _, _, pair = own.pairs
        starts = np.cumsum(own.sizes) - own.sizes
        plain = np.log10((counts + added) / (model.n_tokens + added * (model.n_words + 1)))
        per_doc = lambda values: np.add.reduceat(values, starts)
        return pa.table({"id": own.docs, "n_tokens": own.sizes.astype(np.int64), "n_known": per_doc((counts > 0)[own.tokens].astype(np.int64)), "unigram_score": per_doc(plain[own.tokens]), "score": per_doc(logs[pair])})

    return score


def _rows(table: pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    return ({name: table[name][i] for name in table.column_names} for i in range(len(table)))


def score_texts(rows: DataFrame, id_col: str, text_col: str, training: Column, added: float = 0.1, hot: int = HOT, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, WordModel]:
    """``id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` of every text, and the counts of single words.

    The model learns from rows where ``training`` holds. Tokens are words between ASCII white space, A-Z as a-z,
    and one end per text; NULL and empty texts have the end alone. Scores are log10 probabilities: ``score`` by
    the backoff model, ``unigram_score`` by single words with ``added`` put on every count. ``n_known`` tokens
    occur in training. Ids are longs; a row given twice counts twice and is scored twice, and rows without an id
    are left out.
    """
    spark = rows.sparkSession
    texts = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_table(spark, "chunks") as name:
        texts.mapInArrow(_chunks(chunk_bytes), CHUNKS).write.option("compression", "zstd").bucketBy(least * 2, "chunk").saveAsTable(name)
        chunks = spark.table(name)
        n_words, n_tokens = chunks.agg(F.sum(F.size("words")), F.sum(F.size("tokens"))).first()
        word_buckets, buckets = (n_words or 0) // ENTRIES_PER_BUCKET + least, (n_tokens or 0) // ENTRIES_PER_BUCKET + least
        hot = max(hot, (n_tokens or 0) // 5_000)

        path = f"{scratch_root(spark, 'words')}/counts"
        asked = chunks.mapInArrow(_ask_words(word_buckets), WORDS)
        asked.groupBy("bucket").applyInArrow(_count_words, COUNTED).write.option("compression", "zstd").parquet(path)
        counted = spark.read.parquet(path)
        sums = counted.where("chunk IS NULL").select(F.posexplode("with_count")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
        with_count = np.zeros(LARGEST + 4, np.int64)
        for r in sums:
            with_count[r["pos"]] = r["n"]
        model = WordModel(int(with_count[-1]), int(with_count[1:-1].sum()), with_count[:-1])

        counted = counted.where("chunk IS NOT NULL").drop("with_count")
        asked = chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(_ask_pairs(buckets, word_buckets, hot), PAIRS)
        found = asked.groupBy("bucket").applyInArrow(_count_pairs(model), FOUND)
        # Discounts need the pairs of the whole corpus: a second look at the same shuffle, whose sums go to every chunk.
        parts = asked.groupBy("bucket").applyInArrow(_pairs_with_count, "with_count array<long>")
        whole = parts.agg(F.array(*[F.sum(F.col("with_count")[i]) for i in range(LARGEST + 3)]).alias("with_count"))
        sums = chunks.select("chunk").crossJoin(F.broadcast(whole))
        answers = found.unionByName(counted, allowMissingColumns=True).unionByName(sums, allowMissingColumns=True)
        scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_score(model, buckets, word_buckets, hot, added), SCORED).checkpoint()
    return scored, model
