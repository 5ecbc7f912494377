"""Buying sessions kept from a stream of delivered files. All deliveries are made up for the test."""

import datetime as dt
import itertools
import random

from strata.streaming import BuyingSessionStream, SalesLandingStream

LINES = "file_name string, line_no bigint, line string, received_at timestamp"


def _file(number, sales):
    """A delivered file with ``(order, customer, day, amount)`` lines."""
    at = dt.datetime(2025, 6, 1) + dt.timedelta(hours=number)
    lines = ["header", *[f"{o},P1,{c},{d},{d},{d},{a},1,{a}" for o, c, d, a in sales]]
    return [(f"landing/sales_details/{number}.csv", i, line, at) for i, line in enumerate(lines, 1)]


def _plain(files, gap=30):
    sold = {}
    for order, customer, day, amount in itertools.chain(*files):
        if order and customer and len(str(day)) == 8:
            sold.setdefault(customer, []).append((dt.datetime.strptime(str(day), "%Y%m%d").date(), order, amount))
    sessions = set()
    for customer, rows in sold.items():
        rows.sort()
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or (rows[i][0] - rows[i - 1][0]).days > gap:
                own = rows[start:i]
                sessions.add((customer, own[0][0], own[-1][0], len({o for _, o, _ in own}), len(own), sum(a for _, _, a in own)))
                start = i
    return sessions


def _run(spark, folder, files, **options):
    stream = BuyingSessionStream(spark, folder, **options)
    for batch, (number, sales) in enumerate(files):
        stream.process_batch(spark.createDataFrame(_file(number, sales), LINES), batch)
    return {(r.sls_cust_id, r.first_date, r.last_date, r.orders, r.lines, r.revenue) for r in stream.sessions().collect()}


def test_a_late_line_joins_two_sessions(spark, warehouse_dir):
    apart = [("SO1", 1, 20250101, 5), ("SO1", 1, 20250101, 5), ("SO2", 1, 20250301, 7), ("", 1, 20250201, 9), ("SO3", "", 20250201, 9), ("SO4", 1, 0, 9)]
    late = [("SO5", 1, 20250130, 1)]
    assert len(_run(spark, f"{warehouse_dir}/a", [(0, apart)])) == 2
    joined = _run(spark, f"{warehouse_dir}/b", [(0, apart), (1, late), (1, late)])
    assert joined == {(1, dt.date(2025, 1, 1), dt.date(2025, 3, 1), 3, 4, 18)}


def test_the_order_of_files_doesnt_matter(spark, warehouse_dir):
    draw = random.Random(8)
    days = [int((dt.date(2024, 1, 1) + dt.timedelta(n)).strftime("%Y%m%d")) for n in range(400)]
    files = [[(f"SO{draw.randint(1, 60)}", draw.randint(1, 6), draw.choice(days), draw.randint(1, 99)) for _ in range(25)] for _ in range(4)]
    numbered = list(enumerate(files))
    assert _run(spark, f"{warehouse_dir}/a", numbered, compact_every=2) == _run(spark, f"{warehouse_dir}/b", numbered[::-1]) == _plain(files)


def test_a_batch_keeps_one_row_per_file_and_no_lines(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([*_file(1, [("SO1", 7, 20250101, 5)]), *_file(2, [])], LINES)
    kept, persist = [], type(lines).persist
    monkeypatch.setattr(type(lines), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    stream = SalesLandingStream(spark, str(tmp_path / "out"))
    stream.process_batch(lines, 0)
    assert kept == [["file_name", "received_at"]]
    assert [(r.revenue, r.lines) for r in stream.daily_revenue().collect()] == [(5, 1)]
