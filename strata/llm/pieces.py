"""SentencePiece encoding and decoding through tables of distinct words.

A SentencePiece model marks white space with ``▁``. When no piece holds a marker after
another character, merges never cross the start of a marked word. A text is then the
sequence of its marked words, each word can be segmented once, and the ids of a text are
the ids of its words joined by position. Natural text repeats its words, so most of the
work becomes table lookups.

The table lives in the task that reads the texts and is started afresh once it holds
``TABLE_SIZE`` words, so its memory does not depend on the corpus. A shared table would
need one shuffled row per word of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
TABLE_SIZE = 100_000
TEXTS_AT_ONCE = 500
ENCODED = "struct<ids:array<int>,decoded:string>"

# One marker, then further markers and the characters up to the next marked word.
_WORD = re.compile(f"[ {MARK}]([ {MARK}]*[^ {MARK}]*)")


class WordTable:
    """Ids and decoded text of every distinct marked word met so far."""

    def __init__(self, model_file: str, size: int = TABLE_SIZE):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.size = size
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross white space; its words can't be segmented one by one")
        if self.model.normalize(" a  Ａ ") != f"{MARK}{MARK}a{MARK}{MARK}Ａ{MARK}":
            raise ValueError("the model rewrites its input; only models that keep the text as it is are supported")
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids: list[bytes] = []
        self.decoded: list[str] = []

    def add(self, words: list[str]) -> None:
        encoded = self.model.encode(words, num_threads=1)
        decoded = self.model.decode(encoded, num_threads=1) if words else []
        for word, ids, text in zip(words, encoded, decoded, strict=True):
            if not word:  # a marker that nothing follows
                ids, text = [self.model.piece_to_id(MARK)], ""
            self.index[word] = len(self.ids)
            self.ids.append(np.array(ids, dtype=np.int32).tobytes())
            self.decoded.append(text)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """The ids and the decoded text of each text."""
        if len(self.index) > self.size:
            self.clear()
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        self.add([w for w in dict.fromkeys(w for own in words for w in own) if w not in self.index])
        ids, decoded, find = [], [], self.index.__getitem__
        for own in words:
            at = list(map(find, own))
            ids.append(np.frombuffer(b"".join([self.ids[i] for i in at]), np.int32))
            decoded.append(" ".join([self.decoded[i] for i in at]))
        return ids, decoded


def encode_pieces(text: Column, model_file: str) -> Column:
    """``struct<ids, decoded>``: ``text`` as SentencePiece ids, and those ids as text again.

    The ids equal the library's own for the whole text, without begin or end ids.
    NULL and empty texts have no ids and decode to the empty text. ``model_file`` must be
    readable on every executor.
    """

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model_file)
        for batch in batches:
            parts = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                ids, decoded = table.encode(batch[start : start + TEXTS_AT_ONCE].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                parts.append(pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return encode(text)
