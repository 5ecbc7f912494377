import gzip
import hashlib
import random

import pytest

from strata.llm.warc import read_archive, read_records, write_pages

# Made up for the test: NULLs, repeats, a short repeat, odd targets, and a page that quotes an archive.
LONG = "<p>" + "é" * 120
PAGES = [
    (5, "https://a.example/5", LONG), (2, "https://a.example/2", LONG), (9, None, LONG), (3, "https://a.example/3", "short"), (4, "https://a.example/4", "short"),
    (6, "https://a.example/\r\nX: y", None), (7, "https://a.example/7", ""), (8, "https://a.example/8", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" + "q" * 90), (10, "https://a.example/10", "x\r\n\r\n" * 40_000),
]


def expected(pages):
    first = {}
    for page, _, html in pages:
        if len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    for page, _, html in pages:
        raw = (html or "").encode()
        again = first.get(html, page) != page
        yield f"urn:page:{page}", len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", f"urn:page:{first[html]}" if again else None


def store(spark, pages, folder, **options):
    frame = spark.createDataFrame(pages, "page long, url string, html string").selectExpr("*", "'x' AS payload", "1 AS size")
    write_pages(frame.repartition(2), "page", "url", "html", folder, **options)
    return read_records(spark, folder)


@pytest.mark.parametrize("options", [{}, {"records_per_file": 1}, {"compression": "gzip"}])
def test_pages_come_back(spark, warehouse_dir, options):
    found = store(spark, PAGES, f"{warehouse_dir}/a", **options).collect()
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest, r.type, r.refers_to) for r in found) == sorted(expected(PAGES))
    assert {r.record_id: r.payload.decode() for r in found if r.type == "response"} == {f"urn:page:{p}": h or "" for p, _, h in PAGES if p not in (5, 9)}
    assert {r.uri for r in found} == {u and u.replace("\r\n", " ") for _, u, _ in PAGES}


def test_no_pages_and_repeated_rows(spark, warehouse_dir):
    assert store(spark, [], f"{warehouse_dir}/a").count() == 0
    found = store(spark, [(1, None, LONG), (1, None, LONG), (None, None, LONG)], f"{warehouse_dir}/b").collect()
    assert sorted((r.type, r.refers_to or "") for r in found) == [("response", ""), ("response", ""), ("revisit", "urn:page:1")]


def record(name, payload):
    digest = hashlib.sha256(payload).hexdigest()
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nWARC-Payload-Digest: sha256:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_records_behind_damage_are_recovered(packed):
    """Archives deliberately damaged for the test: every byte is in a record or in a gap, and whole records are found."""
    draw = random.Random(3)
    parts = [record(f"r{i}", draw.randbytes(draw.randint(0, 3000))) for i in range(40)]
    parts = [gzip.compress(p) for p in parts] if packed else parts
    for kind in ("flip", "cut", "insert", "truncate"):
        broken = list(parts)
        hurt = sorted(draw.sample(range(1, 39), 5))
        for i in hurt:
            at = draw.randrange(20, len(broken[i]) - 8)
            if kind == "flip":
                broken[i] = broken[i][:at] + bytes([broken[i][at] ^ 0x55]) + broken[i][at + 1 :]
            elif kind == "cut":
                broken[i] = broken[i][:at] + broken[i][at + 5 :]
            elif kind == "insert":
                broken[i] = b"noise" + broken[i]
        data = b"".join(broken)
        data = data[:-7] if kind == "truncate" else data
        found = list(read_archive(data))
        names = [int(r["record_id"][1:]) for r in found if "type" in r]
        whole = [i for i in range(40) if kind == "insert" or i not in (hurt if kind != "truncate" else [39])]
        # A flipped byte can lie in a part of a header that no check covers, and a member cut short may hold its whole record.
        assert set(whole) <= set(names) and (kind in ("flip", "truncate") or names == whole)
        spans = sorted((r["offset"], r["length"]) for r in found if r["length"])
        assert [s for s, _ in spans] == [0, *[s + n for s, n in spans][:-1]] and sum(n for _, n in spans) == len(data)
        assert all(r["problem"] for r in found if "type" not in r)


def test_records_before_the_damage_inside_a_packed_archive_are_kept():
    draw = random.Random(4)
    data = bytearray(gzip.compress(b"".join(record(f"r{i}", draw.randbytes(9000)) for i in range(20))))
    data[len(data) // 2] ^= 0xFF
    found = list(read_archive(bytes(data) + gzip.compress(record("after", b"x"))))
    names = [r["record_id"] for r in found if "type" in r]
    assert names[:7] == [f"r{i}" for i in range(7)] and names[-1] == "after" and any("problem" in r for r in found)
