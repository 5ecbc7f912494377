import numpy as np
import pyarrow as pa

from strata.llm import postings


def test_packed_entries_come_back():
    draw = np.random.default_rng(2)
    ids, sizes = np.array([7, -3, 2**40]), np.array([1000, 300, 5], np.int32)
    doc = np.repeat([0, 1, 2], [1000, 300, 5])
    key, bucket = draw.integers(0, 2**63, len(doc)).astype(np.uint64), draw.integers(0, 3, len(doc))
    names = ["bucket", "docs", "sizes", "counts", "keys"]
    table = pa.table(postings.pack(bucket, doc, key, ids, sizes), names)
    assert table["bucket"].to_pylist() == [0, 1, 2]
    back = {(int(i[d]), int(s[d]), int(k)) for d, k, i, s in [postings.unpack(table)] for d, k in zip(d, k)}
    assert back == {(int(ids[d]), int(sizes[d]), int(k)) for d, k in zip(doc, key)}
    empty = pa.table(postings.pack(bucket[:0], doc[:0], key[:0], ids, sizes), names)
    assert len(empty) == 0 and len(postings.unpack(empty)[1]) == 0


def test_narrow_counts_come_back():
    values = np.array([0, 3, 254, 255, 256, 10**12, 1])
    parts = [postings.narrow(v, np.uint8) for v in (values[:4], values[4:])]
    assert postings.widen([p for p, _ in parts], np.concatenate([x for _, x in parts]), np.uint8).tolist() == values.tolist()


def test_links_come_back_and_stay_small_in_many_buckets():
    draw = np.random.default_rng(4)
    owner = np.sort(np.append(draw.integers(1000, 2000, 20_000), [-(2**62), 2**62, 2**62 + 1]))
    key, bucket = draw.integers(0, 2**63, len(owner)).astype(np.uint64), draw.integers(0, 50, len(owner))
    names = ["bucket", "steps", "jumps", "keys"]
    table = pa.table(postings.pack_links(bucket, owner, key), names)
    back = postings.unpack_links(pa.concat_tables([table[30:], table[:30]]))
    assert sorted(zip(*(x.tolist() for x in back))) == sorted(zip(owner.tolist(), key.tolist()))
    assert table.nbytes < 10 * len(owner)
    empty = pa.table(postings.pack_links(bucket[:0], owner[:0], key[:0]), names)
    assert len(empty) == 0 and len(postings.unpack_links(empty)[1]) == 0
