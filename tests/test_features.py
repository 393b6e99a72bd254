"""Indicator warm-up values, chunked evaluation and the no-look-ahead property."""

import datetime as dt

import pytest

from barsmith.operators.features import FEATURE_COLUMNS, add_features

CLOSES = [100, 102, 101, 105, 104, 108, 107, 103, 106, 110, 109, 112, 111, 115, 113, 118]
EXPECTED = {
    0: (0, 0, 50, 0, 0, 100, 100, 0, 3),
    1: (2, 0.019803, 50, 2, 0, 101, 101, 0, 3),
    2: (-0.980392, 0.009950, 50, 1, 2.107456, 101, 101, 0.940578, 3),
    3: (3.960396, 0.048790, 50, 5, 2.487880, 102.666667, 102, 0.449451, -1.823930),
    6: (-0.925926, 0.047856, 50, 7, 2.414860, 106.333333, 103.857143, 0.551589, -1.961857),
    7: (-3.738318, 0.019608, 58.823529, 3, 2.878269, 106, 103.75, 0.070846, -0.717965),
    9: (3.773585, 0.056089, 70.833333, 10, 2.806708, 106.333333, 104.6, -0.395769, -0.976311),
    10: (-0.909091, 0.009217, 68, 9, 2.721355, 108.333333, 105.4, -0.286421, -1.253981),
    13: (3.603604, 0.081493, 72.727273, 15, 2.582395, 112.666667, 108.781818, -0.371706, -1.302471),
    14: (-1.739130, 0.026907, 68.571429, 13, 2.595424, 113, 109.548760, -0.316334, -1.531719),
    15: (4.424779, 0.079337, 72.761905, 16, 2.750199, 115.333333, 111.085349, -0.262169, -1.521573),
}
COLS = ["pct_change", "log_return_5", "rsi_14", "momentum_14", "volatility_14", "moving_avg_3",
        "ema_10", "skewness", "kurtosis"]
BARS = (
    "product_id STRING, bar_seq BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, tick_imbalance BIGINT"
)


def bars_df(spark, closes, product="BTC-USD", start=0):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (product, start + i, t0 + dt.timedelta(hours=start + i), t0 + dt.timedelta(hours=start + i, minutes=30),
         float(c), float(c) + 1, float(c) - 1, float(c), 2.0, 3)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, BARS)


def test_warm_up_table(spark):
    got = add_features(bars_df(spark, CLOSES)).orderBy("bar_seq").collect()
    for i, expected in EXPECTED.items():
        for col, value in zip(COLS, expected):
            assert getattr(got[i], col) == pytest.approx(value, abs=1e-6), (i, col)


def test_short_inputs_and_constant_closes(spark):
    for n in range(1, 15):
        got = add_features(bars_df(spark, [50.0] * n)).collect()
        assert len(got) == n
        for r in got:
            assert r.pct_change == 0 and r.volatility_14 == 0 and r.skewness == 0
            assert r.kurtosis == (3.0 if r.bar_seq < 3 else 0.0)


def test_blocks_with_halo_match_one_block(spark):
    closes = [100 + ((i * 37) % 23) - 0.01 * i for i in range(1500)]
    df = bars_df(spark, closes).unionByName(bars_df(spark, closes[:700], "ETH-USD"))
    one = {(r.product_id, r.bar_seq): r for r in add_features(df).collect()}
    many = {(r.product_id, r.bar_seq): r for r in add_features(df, block_rows=640).collect()}
    assert one.keys() == many.keys()
    for k, r in one.items():
        for c in FEATURE_COLUMNS:
            a, b = getattr(r, c), getattr(many[k], c)
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (k, c)


def test_appending_later_bars_changes_no_earlier_feature(spark):
    early = {r.bar_seq: r for r in add_features(bars_df(spark, CLOSES[:10])).collect()}
    full = {r.bar_seq: r for r in add_features(bars_df(spark, CLOSES)).collect()}
    for k, r in early.items():
        for c in FEATURE_COLUMNS:
            assert getattr(r, c) == pytest.approx(getattr(full[k], c), abs=1e-12), (k, c)
