import re

from pyspark.sql import functions as F

from strata.llm.secrets import find_secrets, find_spans, redact_secrets, redacted, strong_spans

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
VALUE = "q8Zr4TnPw2LkXv9BsYd3"


def plain_spans(text):
    """The three patterns as they are stated: all matches first, the short ones dropped after."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(out + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_strong_spans_equal_the_patterns():
    texts = ["", "é password = hunter2hunter2", f"token:'{HEX}' {KEY}", "API_KEY=short", "token=secret=abcdefgh1", f"AKIAAKIA{KEY}x", "AKIA12345", f"x{HEX}{HEX}g{HEX[:31]}", "ſecret=abcdefgh1", "toKen : \"a=b==cdefgh"]
    for text in texts:
        assert sorted(strong_spans(text)) == plain_spans(text), text


def test_weak_parts_count_only_together():
    alone = [f"see {VALUE} here", "account: marlow", "see https://files.example.com/a", f"https://files.example.com/a and {VALUE}"]
    assert [find_spans(t) for t in alone] == [[]] * 4
    together = f"account: marlow\nkey {VALUE}\nhttps://files.example.com/a"
    assert [s[0] for s in find_spans(together)] == ["identifier", "token", "endpoint"]
    assert find_spans(together.replace("\n", "\n\n")) == []
    assert find_spans(together.replace("\n", " word" * 100 + "\n")) == []
    assert [s[0] for s in find_spans(f"{KEY} then {VALUE}")] == ["access", "token"]


def test_assignments_without_spaces_are_linked(spark):
    texts = [f"AWS_ACCESS_KEY_ID={KEY}\nAWS_SECRET_ACCESS_KEY={VALUE}/x+", f"DB_USER=marlow\nDB_PASS={VALUE}=="]
    assert [[s[0] for s in find_spans(t)] for t in texts] == [["identifier", "access", "token"], ["identifier", "token"]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in rows.orderBy("doc_id").select(redact_secrets(F.col("text")).alias("text")).collect()]
    assert clean == ["AWS_[REDACTED]\nAWS_SECRET_ACCESS_KEY=[REDACTED]", "DB_[REDACTED]\nDB_PASS=[REDACTED]"]


def test_secrets_inside_addresses_are_masked():
    masked = {
        f"postgres://admin:{VALUE}@db/x": "postgres://[REDACTED]:[REDACTED]@db/x",
        f"URL=mongodb+srv://user:a/{VALUE}@db/x": "URL=mongodb+srv://[REDACTED]:[REDACTED]@db/x",
        "redis://:p@ss!word@cache:6379": "redis://:[REDACTED]@cache:6379",
        f"clone https://{VALUE}@host/x": "clone https://[REDACTED]@host/x",
        f"account: marlow\nhttps://host/v1?sig={VALUE}%2Fx/y%3D&v=1": "[REDACTED]\nhttps://host/v1?sig=[REDACTED]&v=1",
        f"account: marlow\nendpoint: https://host/hooks/{VALUE}/x": "[REDACTED]\nendpoint: https://host/hooks/[REDACTED]/x",
    }
    assert {t: redacted(t) for t in masked} == masked
    assert [s[0] for s in find_spans(f"postgres://admin:{VALUE}@db/x")] == ["endpoint", "identifier", "token"]
    clean = [f"https://host/v1?sig={VALUE}", "http://localhost:8080/@me", "ssh://git@host/x", "account: marlow, https://host/wiki/The_Long_Title_Of_Part-2%20Again"]
    assert [find_spans(t) for t in clean] == [[]] * 4


def test_columns_handle_odd_rows(spark):
    long = "word " * 50_000 + f"secret={VALUE}"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, long), (3, long), (4, f"a {HEX} b {KEY}")], "doc_id long, text string").withColumn("kind", F.lit(1))
    found = {r.doc_id: [tuple(s) for s in r.found] for r in rows.withColumn("found", find_secrets(F.col("text"))).collect()}
    assert found == {1: [], 2: [], 3: [("assign", 250_000, 250_027)], 4: [("hex", 2, 34), ("access", 37, 57)]}
    clean = {r.doc_id: r.text for r in rows.withColumn("text", redact_secrets(F.col("text"))).collect()}
    assert clean == {1: None, 2: "", 3: "word " * 50_000 + "[REDACTED]", 4: "a [REDACTED] b [REDACTED]"}
    assert rows.limit(0).select(find_secrets(F.col("text"))).collect() == []
