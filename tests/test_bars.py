"""Worked cases and fold properties of imbalance, volume and time bars."""

import datetime as dt
import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from barsmith.operators.volume import volume_bars

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TRADES = "seq BIGINT, product_id STRING, side STRING, price DOUBLE, volume DOUBLE, trade_ts TIMESTAMP, threshold DOUBLE"


def trades_df(spark, rows, threshold):
    data = [
        (seq, "BTC-USD", side, float(price), float(vol), T0 + dt.timedelta(seconds=sec), float(threshold))
        for seq, sec, side, price, vol in rows
    ]
    return spark.createDataFrame(data, TRADES)


WORKED = [
    (0, 0, "buy", 100, 1), (1, 1, "buy", 101, 2), (2, 2, "sell", 99, 1), (3, 3, "buy", 102, 0.5),
    (4, 4, "buy", 103, 1.5), (5, 10, "sell", 104, 1), (6, 10, "sell", 102, 2), (7, 10, "sell", 101, 1),
    (8, 11, "buy", 100, 1),
]


def fold_imbalance(sides, threshold):
    t, s, bar, out = max(1, math.ceil(threshold)), 0, 0, []
    pending = []
    for i, side in enumerate(sides):
        pending.append(i)
        s += 1 if side == "buy" else -1
        if abs(s) >= t:
            out += [(i2, bar) for i2 in pending]
            pending, s, bar = [], 0, bar + 1
    return out


def test_volume_worked_case(spark):
    rows = [(0, 0, "buy", 100, 4), (1, 1, "buy", 102, 6), (2, 2, "buy", 99, 0), (3, 3, "sell", 101, 25),
            (4, 4, "buy", 98, 5), (5, 5, "buy", 103, 1)]
    bars = volume_bars(trades_df(spark, rows, 10)).orderBy("bar_seq").collect()
    assert [(b.open, b.high, b.low, b.close) for b in bars] == [
        (100, 102, 100, 102), (102, 102, 101, 101), (101, 101, 101, 101), (101, 101, 98, 98)
    ]
    assert [b.volume for b in bars] == [10.0] * 4
    starts = [(b.start_time - T0.replace(tzinfo=None)).seconds for b in bars]
    assert starts == [0, 1, 3, 3]


def fold_volume(vols, size):
    hi, members = Decimal(0), {}
    for i, v in enumerate(vols):
        if v <= 0:
            continue
        lo, hi = hi, hi + Decimal(repr(v))
        for k in range(int(lo // size), int(hi // size) + 1):
            members.setdefault(k, []).append(i)
    n = int(hi // size)
    return {k: (members[k][0], members[k][-1]) for k in range(n)}


@settings(max_examples=12, deadline=None)
@given(
    vols=st.lists(st.sampled_from([0.25, 0.5, 1.0, 2.75, 7.5, 0.0, 31.25]), min_size=1, max_size=60),
    chunk=st.sampled_from([2, 3600]),
)
def test_volume_bars_equal_sequential_fold(spark, vols, chunk):
    rows = [(i, i, "buy", 100.0 + i, v) for i, v in enumerate(vols)]
    got = volume_bars(trades_df(spark, rows, 5), chunk_seconds=chunk).collect()
    expected = fold_volume(vols, Decimal(5))
    assert {b.bar_seq: (b.open - 100, b.close - 100) for b in got} == expected


def test_volume_conserved_and_extremes_ordered(spark):
    rnd = random.Random(7)
    rows = [(i, i, "buy", 100 + rnd.random(), rnd.choice([0.5, 1.5, 4.0])) for i in range(300)]
    got = volume_bars(trades_df(spark, rows, 3), chunk_seconds=17).collect()
    total = sum(r[4] for r in rows)
    assert len(got) == int(total // 3)
    assert all(b.low <= min(b.open, b.close) and max(b.open, b.close) <= b.high for b in got)
