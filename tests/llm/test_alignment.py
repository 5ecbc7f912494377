import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.alignment import align_tokens, coalesce, cut_stretches

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: odd white space, special tokens as text, other scripts, bytes without pieces.
ODD = [None, "", " ", "   ", "a", " a", "a ", "  a   b  ", "▁a▁ b", "tab\tnew\nline\r\n", " \n x", "x   y z", "<|endoftext|> </s> <s>", "日本語 テスト", "😀😀 x", "\x00 \x01\x1c \x1cq", "don't we'll", "12345 67 3.14", "a" * 3001, "été " * 900]


def plain(texts):
    """Every text tokenized as a whole, its links listed one by one."""
    first, second = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    first.encode_special_tokens = True
    split = []
    for text in texts:
        ends, groups = [], []
        if text:
            whole, e = f" {text}", first.encode(f" {text}" if text else "", add_special_tokens=False)
            at = np.cumsum([0] + [len(c.encode()) for c in whole])
            # A character cut in two has no border of its own in characters, so count the token's bytes.
            size = [len(t) for t in e.tokens]
            a = list(zip(np.cumsum(size).tolist(), e.ids))
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            raw = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
            b = list(zip(np.cumsum([len(x) for x in raw]).tolist(), [i for i, _ in pieces]))
            if b"".join(raw) == whole.encode() and sum(size) == at[-1]:
                ends = sorted({x for x, _ in a} & {x for x, _ in b})
                start = 0
                for end in ends:
                    groups.append(([i for x, i in a if start < x <= end], [i for x, i in b if start < x <= end]))
                    start = end
        split.append(groups)
    held = [{(i, j) for one, two in groups for i in one for j in two} for groups in split]
    docs = {}
    for pairs in held:
        for p in pairs:
            docs[p] = docs.get(p, 0) + 1
    most = {}
    for (i, _), n in docs.items():
        most[i] = max(most.get(i, 0), n)
    rows = []
    for groups in split:
        links = [(i, j) for one, two in groups for i in one for j in two]
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, two))}" for one, two in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), text, sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links)))
    return rows, {(i, j, n, n == most[i]) for (i, j), n in docs.items()}


def test_groups_end_where_both_sides_do():
    start, end = np.array([0, 2, 5, 0, 3, 5, 6]), np.array([2, 5, 7, 3, 5, 6, 7])
    order, group = coalesce(start, end, np.array([0, 0, 0, 1, 1, 1, 1]))
    assert order.tolist() == [0, 1, 3, 4, 2, 5, 6] and group.tolist() == [0, 0, 0, 0, 1, 1, 1]


@pytest.mark.parametrize("batch_bytes", [1, 2_000, 10**8])
def test_alignments_equal_those_of_whole_texts(spark, batch_bytes):
    draw = random.Random(11)
    words = ["the", "Thanks", "naïve", "über", "data-base", "x1y2", "\n", "  ", "ça", "“quoted”", "don't", "日本", "internationalization", "!!!", "0.50"]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)] + ["the same text twice"] * 2
    rows, links = plain(texts)
    # A column named like one of the result's, and rows in several partitions.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc long, body string, groups string").repartition(3)
    aligned, pairs = align_tokens(docs, "doc", "body", BYTE_FILE, PIECE_FILE, batch_bytes=batch_bytes)
    assert {r.id: tuple(r)[1:] for r in aligned.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in pairs.collect()} == links


def test_a_long_text_without_white_space_and_an_empty_table(spark):
    long = "".join(random.Random(5).choices("abcdefghij0123456789+/", k=2_000_000))
    docs = spark.createDataFrame([(None, long)], "doc string, body string")
    row = align_tokens(docs, "doc", "body", BYTE_FILE, PIECE_FILE)[0].first()
    assert row.id is None and row.n_links >= max(row.n_a, row.n_b) > row.n_groups > 0 and row.n_best <= row.n_links
    assert align_tokens(docs.limit(0), "doc", "body", BYTE_FILE, PIECE_FILE)[0].count() == 0


def test_stretches_end_at_spaces_behind_words():
    texts = [*ODD, "plain words only", "a  b　 c d", "x\x85 y  z"]
    size, stretches = cut_stretches(pa.array(texts, pa.string()))
    cut = [re.split(r"(?<=\S) ", f" {t}") if t else [] for t in texts]
    assert size.tolist() == [len(own) for own in cut]
    assert stretches.to_pylist() == [s[1:] if i == 0 else s for own in cut for i, s in enumerate(own)]
