from pyspark.sql import functions as F

from strata.llm.chat import format_conversations

# All chat turns here are made up for the tests.
SCHEMA = "conv_id long, turn int, role string, text string"


def talk(conv, *texts):
    return [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]


def brute(rows):
    """Maximal conversations by comparing every pair."""
    by = {}
    for conv, turn, role, text in set(rows):
        by.setdefault(conv, []).append((turn, role, text))
    by = {c: tuple((r, t) for _, r, t in sorted(x)) for c, x in by.items()}
    return {c for c, x in by.items() if not any((len(y) > len(x) and y[: len(x)] == x) or (y == x and o < c) for o, y in by.items())}


def test_snapshots_collapse_into_the_longest(spark):
    rows = talk(1, "hi") + talk(2, "hi", "hello") + talk(3, "hi", "hello", "more") + talk(4, "hi", "hello", "more") + talk(5, "hi", "other") + talk(6, "more") + talk(7, "hi", "hello", "more")[::-1] + talk(5, "hi")
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    assert {r.conv_id for r in found} == brute(rows) == {3, 5, 6}
    assert [(r.n_turns, r.n_copies, r.part) for r in found] == [(3, 3, 0), (2, 1, 0), (1, 1, 0)]
    assert found[1].chat == "<|user|>\nhi\n<|end|>\n<|assistant|>\nother\n<|end|>\n"


def test_odd_rows(spark):
    rows = [(1, 0, "user", None), (2, 0, "user", ""), (3, 0, None, "user"), (4, None, "user", "a"), (4, 0, "user", "b"), (None, 0, "user", "x"), (5, 0, "user", "<|system|>"), (6, 0, "u", "x"), (6, 0, "u", "y")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("extra"))
    found = {r.conv_id: r for r in format_conversations(df).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert found[4].chat.index("\na\n") < found[4].chat.index("\nb\n")
    assert "<|system|>" not in found[5].chat and found[6].n_turns == 2
    assert format_conversations(df.limit(0)).collect() == []


def test_long_conversations_come_in_parts_on_request(spark):
    rows = talk(1, *[str(i) for i in range(2500)])
    found = format_conversations(spark.createDataFrame(rows, SCHEMA), turns_per_part=1000).orderBy("part").collect()
    whole = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.part for r in found] == [0, 1, 2] and "".join(r.chat for r in found) == whole[0].chat and len(whole) == 1
