import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.pieces import WordTable, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "   ", "a", " a", "a ", "  a   b  ", "▁a▁ b", "tab\tnew\nline\r\n", "日本語 テスト", "😀😀 x", "\x00 \x01", "　wide　space", "x" * 5000, "the " * 3000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_words_joined_by_position_equal_the_library(library):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices(" ▁ab éß.,\n日😀", k=draw.randrange(40))) for _ in range(3000)]
    ids, decoded = WordTable(MODEL).encode(texts)
    for text, own, back in zip(texts, ids, decoded, strict=True):
        expected = library.encode(text or "")
        assert own.tolist() == expected, repr(text)
        assert back == library.decode(expected), repr(text)


def test_a_full_table_starts_afresh():
    table = WordTable(MODEL, size=2)
    first = table.encode(["one two three four"])
    table.encode(["five"])
    assert len(table.index) == 1
    assert [x.tolist() for x in table.encode(["one two three four"])[0]] == [x.tolist() for x in first[0]]


def test_column_keeps_rows_and_other_columns(spark, library):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    found = rows.withColumn("e", encode_pieces(F.col("text"), MODEL)).collect()
    assert len(found) == len(ODD) and {r.ids for r in found} == {"kept"}
    assert all(r.e.ids == library.encode(r.text or "") for r in found)
    assert rows.limit(0).select(encode_pieces(F.col("text"), MODEL)).collect() == []
