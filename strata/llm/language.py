"""Languages of texts, mixed ones included.

Each word is scored against each known language by its byte trigrams. Before that, the
word's script leaves only the languages that use it, as seen in training. A Viterbi pass
over the words then chooses the likeliest sequence of languages, where every switch costs
a fixed penalty: a foreign name does not end a span, a foreign paragraph does.

Most texts keep to one language. Whether any excursion from the best single language
could be worth its switches is decided for all texts of a batch at once; only the few
others are walked word by word.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, find_words, slices, text_bytes

UNKNOWN = "und"
SAMPLE = 3_000
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 16
BYTES_AT_ONCE = 250_000
WORDS_AT_ONCE = 50_000
IDENTIFIED = "struct<lang:string,score:double,known:double,spans:array<struct<lang:string,start:int,end:int>>>"
_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("known", pa.float64()), ("spans", pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True

# First byte in UTF-8 of the scripts' characters: Latin, Greek, Cyrillic, Armenian and
# Hebrew, Arabic and its neighbours, scripts of India and South-East Asia, kana and other
# East Asian signs, Han, Hangul, and whatever lies beyond.
SCRIPTS = ((0x00, 0xCC), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE2), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED), (0xEE, 0xFF))
_SCRIPT_OF = np.zeros(256, np.int8)
for _number, (_low, _high) in enumerate(SCRIPTS):
    _SCRIPT_OF[max(_low, 0xC0) : _high + 1] = _number
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=1)
def _alphabet() -> np.ndarray:
    """Which code points are letters or marks of letters. Marks that only style symbols are not."""
    out = np.zeros(0x200000, bool)
    out[:0x33500] = [unicodedata.category(chr(i))[0] in "LM" for i in range(0x33500)]
    out[0x20D0:0x2100] &= [chr(i).isalpha() for i in range(0x20D0, 0x2100)]
    out[0xFE00:0xFE10] = False
    return out


def _without_symbols(data: np.ndarray) -> np.ndarray:
    """UTF-8 ``data`` with blanks for all bytes of characters beyond ASCII that are no letters."""
    out, start = data.copy(), 0
    while start < len(data):
        stop = min(start + BYTES_AT_ONCE, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        own, part = data[start:stop], out[start:stop]
        lead = np.flatnonzero(own >= 0xC0)
        first = own[lead]
        more = 1 + (first >= 0xE0).astype(np.int8) + (first >= 0xF0)
        code = first.astype(np.int32) & (0x3F >> more)
        for i in (1, 2, 3):
            longer = np.flatnonzero(more >= i)
            code[longer] = (code[longer] << 6) | (own.take(lead[longer] + i, mode="clip") & 0x3F)
        symbol = ~_alphabet()[code]
        lead, more = lead[symbol], more[symbol]
        part[lead] = 0x20
        for i in (1, 2, 3):
            part[np.minimum(lead[more >= i] + i, len(part) - 1)] = 0x20
        start = stop
    return out


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for every byte with its neighbours; what isn't a letter counts as a border."""
    around = np.zeros(len(data) + 2, np.uint32)
    around[1:-1] = np.where(LETTERS[data], _LOWER[data], 0)
    mixed = (around[:-2] * np.uint32(0x9E3779B1)) ^ (around[1:-1] * np.uint32(0x85EBCA77)) ^ (around[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _scripts(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The script of each word: that of its characters beyond Latin, if it has any."""
    return np.maximum.reduceat(np.where(LETTERS[data], _SCRIPT_OF[data], 0), start) if len(start) else np.empty(0, np.int8)


@dataclass
class LanguageModel:
    """Log probabilities of trigram buckets and the scripts in use, by language in order of frequency."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    penalty: float = SWITCH_PENALTY


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE, penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """A model of the languages in ``lang``, fitted on about ``sample`` distinct texts of each.

    Texts are chosen by their hash, and each counts once however many copies it has. Rows with a NULL text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    found = rows.groupBy("lang", "hash").count().groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).collect()
    sizes = {r["lang"]: r["rows"] for r in found}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, len(SCRIPTS)), bool), penalty)
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    steps = 1_000_000
    chosen = F.pmod("hash", F.lit(steps)) < F.element_at(F.create_map(*[F.lit(x) for r in found for x in (r["lang"], int(steps * sample / r["texts"]) + 1)]), F.col("lang"))
    texts = rows.where(chosen).groupBy("lang", "hash").agg(F.first("text").alias("text")).drop("hash")

    def count(table: pa.Table) -> pa.Table:
        seen, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS), np.int64)
        for texts in table["text"].chunks:
            for _, own in slices(texts):
                data, offsets = text_bytes(own)
                data = _without_symbols(data)
                seen += np.bincount(_trigrams(data)[LETTERS[data]], minlength=BUCKETS)
                scripts += np.bincount(_scripts(data, find_words(data, offsets, LETTERS, keyed=False).start), minlength=len(SCRIPTS))
        return pa.table({"lang": table["lang"][:1], "seen": pa.array([seen]), "scripts": pa.array([scripts])})

    counts = {r["lang"]: r for r in texts.groupBy("lang").applyInArrow(count, "lang string, seen array<long>, scripts array<long>").collect()}
    languages = [x for x in languages if x in counts]
    seen = np.array([counts[x]["seen"] for x in languages], float) + 0.5
    scripts = np.array([counts[x]["scripts"] for x in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=1, keepdims=True)).T.copy(), scripts > 0.001 * scripts.sum(axis=1, keepdims=True), penalty)


def best_sequence(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The languages, one per word, with the highest total score less ``penalty`` per switch."""
    best, back = [0.0] * scores.shape[1], np.empty(scores.shape, np.int32 if scores.shape[1] > 127 else np.int8)
    for start in range(0, len(scores), WORDS_AT_ONCE):
        steps = []
        for own in scores[start : start + WORDS_AT_ONCE].tolist():
            top = max(best)
            switched, leader = top - penalty, best.index(top)
            steps.append([i if b >= switched else leader for i, b in enumerate(best)])
            best = [s + (b if b >= switched else switched) for s, b in zip(own, best)]
        back[start : start + WORDS_AT_ONCE] = steps
    at, path = best.index(max(best)), np.empty(len(scores), int)
    for start in reversed(range(0, len(scores), WORDS_AT_ONCE)):
        steps = back[start : start + WORDS_AT_ONCE].tolist()
        for place in reversed(range(len(steps))):
            path[start + place] = at
            at = steps[place][at]
    return path


def word_languages(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """:func:`best_sequence` of every text; the words of text i are ``first[i]`` to ``first[i + 1]``."""
    filled = np.flatnonzero(np.diff(first))
    totals = np.zeros((len(first) - 1, scores.shape[1]))
    if not len(filled):
        return np.empty(0, int)
    blocks = [slice(i, min(i + WORDS_AT_ONCE, len(scores))) for i in range(0, len(scores), WORDS_AT_ONCE)]
    for block in blocks:
        text = np.searchsorted(first, np.arange(block.start, block.stop), "right") - 1
        runs = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        totals[text[runs]] += np.add.reduceat(scores[block].astype(float), runs)
    out = np.repeat(totals.argmax(axis=1).astype(np.int32), np.diff(first))

    # The most that any stretch of words gains over the main language, by running sums.
    # Each text starts far below the one before, which keeps their sums apart.
    gain = np.empty(len(scores))
    for block in blocks:
        gain[block] = scores[block].max(axis=1) - np.take_along_axis(scores[block], out[block, None], axis=1)[:, 0]
    drop = gain.sum() + 1
    gain[first[filled]] -= drop
    after = np.cumsum(gain)
    before = np.subtract(after, gain, out=gain)
    before[first[filled]] -= drop
    np.minimum.accumulate(before, out=before)
    best = np.maximum.reduceat(np.subtract(after, before, out=after), first[filled])
    del gain, before, after
    for own in filled[best > penalty * (1 - 1e-9)]:
        words = slice(first[own], first[own + 1])
        out[words] = best_sequence(scores[words], penalty)
    return out


def _word_scores(data: np.ndarray, words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The score of every word in every language, and whether a known language uses its script.

    Letters are scored slice by slice, so a very long text takes little more than its words' scores.
    """
    scores, known = np.zeros((len(words.start), len(model.languages)), np.float32), np.zeros(len(words.start), bool)
    for start in range(0, len(data), BYTES_AT_ONCE):
        stop, before = min(start + BYTES_AT_ONCE, len(data)), min(start, 1)
        here = slice(np.searchsorted(words.end, start, "right"), np.searchsorted(words.start, stop))
        buckets = _trigrams(data[start - before : stop + 1])[before : before + stop - start]
        sums = np.zeros((stop - start + 1, len(model.languages)))
        np.cumsum(model.weights[buckets], axis=0, out=sums[1:])
        scores[here] += sums[np.minimum(words.end[here], stop) - start] - sums[np.maximum(words.start[here], start) - start]
    scripts = _scripts(data, words.start)
    for start in range(0, len(scores), WORDS_AT_ONCE):
        own = scores[start : start + WORDS_AT_ONCE]
        allowed = model.scripts[:, scripts[start : start + WORDS_AT_ONCE]].T
        least = np.where(allowed, own, np.inf).min(axis=1) - 2 * model.penalty
        known[start : start + WORDS_AT_ONCE] = allowed.any(axis=1)
        own[:] = np.where(allowed.any(axis=1)[:, None], np.where(allowed, own, least[:, None]), 0)
    return scores, known


def identify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Language, score and spans of each text."""
    none = {"lang": UNKNOWN, "score": 0.0, "known": 0.0, "spans": []}
    if not model.languages:
        return pa.array([none] * len(texts), _ARROW)
    data, offsets = text_bytes(texts)
    place = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=place[1:])
    data = _without_symbols(data)
    words = find_words(data, offsets, LETTERS, keyed=False)
    first, out = words.first, []
    begins, size, edge = place[words.start], place[words.end] - place[words.start], place[offsets]
    del place
    if len(words.start):
        scores, known = _word_scores(data, words, model)
        found = word_languages(scores, first, model.penalty)
    for own in range(len(texts)):
        low, high = offsets[own], offsets[own + 1]
        words_of = slice(first[own], first[own + 1])
        if first[own] == first[own + 1] or (not (LETTERS[data[low:high]] & (data[low:high] < 0x80)).any() and not any(c.isalpha() for c in texts[own].as_py())):
            out.append(none)
            continue
        langs = found[words_of]
        share = np.bincount(langs, weights=size[words_of] * known[words_of], minlength=len(model.languages)) / size[words_of].sum()
        switch = np.flatnonzero(np.diff(langs)) + 1
        edges = np.concatenate([edge[own : own + 1], begins[words_of][switch], edge[own + 1 : own + 2]]) - edge[own]
        spans = [{"lang": model.languages[i], "start": int(a), "end": int(b)} for i, a, b in zip(langs[np.append(0, switch)], edges, edges[1:])]
        out.append({"lang": model.languages[int(share.argmax())], "score": min(1.0, float(share.max())), "known": min(1.0, float(share.sum())), "spans": spans})
    return pa.array(out, _ARROW)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, known, spans>`` of the whole ``text``.

    ``spans`` covers the text, in code points, with the language of each part; ``lang`` has
    the most letters and ``score`` is its share of them, from 0 to 1. Letters of a script
    that no known language uses count for none; ``known`` is the share of all others. Symbols
    are no letters. ``lang`` is ``und``, with score 0 and no spans, for texts that are NULL or have no letters, or if no language is known.
    """

    @F.arrow_udf(IDENTIFIED)
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], _ARROW), *(identify(own, model) for _, own in slices(texts, BYTES_AT_ONCE))])

    # Else a filter on the result would be pushed down and identify every text a second time.
    return find.asNondeterministic()(text)
