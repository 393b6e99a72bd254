"""Offline upserts, the online table, labels and models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators import feature_tables as ft
from barsmith.operators.labels import dataset_profile, temporal_split
from barsmith.plans import models
from barsmith.sources.tables import STORED_BAR_COLUMNS, read_table


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "bar_feed").cache()


def rows(df):
    return sorted(tuple(r) for r in df.select(*STORED_BAR_COLUMNS).collect())


def test_upsert_any_batches_any_order_converges(spark, messages, scratch):
    # Three products keep the partitioned writes few; they include re-published keys.
    messages = messages.filter(F.col("product_id").isin("BTC-USD", "ETH-USD", "OBRX-USD"))
    whole = rows(ft.upsert_bars(messages))
    a, b = messages.randomSplit([0.5, 0.5], seed=3)
    for order, name in [((a, b), "ab"), ((b, a), "ba"), ((a, b, a, b), "replayed")]:
        table = f"{scratch}/{name}"
        for batch in order:
            ft.upsert_into_table(spark, batch, table)
        assert rows(ft.read_offline_table(spark, table)) == whole


def test_latest_bars_keep_fourteen_oldest_first(spark, messages):
    offline = ft.upsert_bars(messages)
    online = ft.online_table(offline)
    assert online.groupBy("product_id").count().filter("count > 1").count() == 0
    listed = ft.read_latest_bars(online)
    assert listed.groupBy("product_id").agg(F.max("position").alias("m")).filter("m > 13").count() == 0
    for p in [r.product_id for r in listed.select("product_id").distinct().limit(3).collect()]:
        ends = [r.end_time for r in listed.filter(F.col("product_id") == p).orderBy("position").collect()]
        assert ends == sorted(ends)


def test_split_boundary_row_is_test(spark):
    bars = spark.createDataFrame(
        [("A", 0, "2024-01-01 00:00:00"), ("A", 1, "2024-01-05 00:00:00"), ("B", 0, "2024-01-11 00:00:00")],
        "product_id STRING, bar_seq BIGINT, t STRING",
    ).withColumn("end_time", F.col("t").cast("timestamp"))
    got = {(r.product_id, r.bar_seq): r.split for r in temporal_split(bars, 10).collect()}
    # The cutoff falls exactly on A's first bar, which therefore belongs to the test split.
    assert got == {("A", 0): "test", ("A", 1): "test", ("B", 0): "test"}
    got = {(r.product_id, r.bar_seq): r.split for r in temporal_split(bars, 6).collect()}
    assert got == {("A", 0): "train", ("A", 1): "test", ("B", 0): "test"}


def test_evaluation_example_and_promotion(spark):
    targets = spark.createDataFrame(
        [("A", i, t) for i, t in enumerate([1.0, -2.0, 3.0])], "product_id STRING, start_time INT, target DOUBLE"
    )
    challenger = spark.createDataFrame(
        [("A", i, f) for i, f in enumerate([0.0, -1.0, 1.0])], "product_id STRING, start_time INT, forecast_1 DOUBLE"
    )
    baseline = spark.createDataFrame(
        [("A", i, 0.0) for i in range(3)], "product_id STRING, start_time INT, forecast_1 DOUBLE"
    )
    metrics = models.evaluate_models(
        {"baseline_moving_average": baseline, "baseline_train_mean": baseline, "linear_regression": challenger},
        targets,
    )
    m = {r.model: r for r in metrics.collect()}
    assert m["linear_regression"].mae == pytest.approx(4 / 3)
    assert m["linear_regression"].mape == pytest.approx(66.6667, abs=1e-4)
    assert m["baseline_train_mean"].mape == pytest.approx(100.0)
    best = {r.family: r for r in models.select_best_model(metrics).collect()}
    assert best["baseline"].model == "baseline_moving_average"
    assert best["challenger"].promoted and not best["baseline"].promoted


def test_linear_regression_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    n, inputs = 400, ["x1", "x2", "x3"]
    x = rng.normal(size=(n, 3))
    prod = np.where(rng.random(n) < 0.5, "A", "B")
    y = 0.3 + x @ np.array([1.5, -2.0, 0.25]) + (prod == "B") * 0.7 + rng.normal(scale=0.1, size=n)
    split = np.where(np.arange(n) < 300, "train", "test")
    pdf = [(p, int(i), s, *map(float, xi), float(t)) for i, (p, s, xi, t) in enumerate(zip(prod, split, x, y))]
    df = spark.createDataFrame(pdf, "product_id STRING, start_time INT, split STRING, x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, target DOUBLE")
    model = models.fit_linear_regression(df, 1, inputs)
    got = {r.start_time: r.forecast_1 for r in models.score(model, df.filter("split = 'test'")).collect()}
    design = np.column_stack([np.ones(n), x, (prod == "B").astype(float)])
    coef, *_ = np.linalg.lstsq(design[:300], y[:300], rcond=None)
    expected = design[300:] @ coef
    assert np.allclose([got[i] for i in range(300, n)], expected, atol=1e-6)


def test_dataset_fingerprint_ignores_order_and_partitioning(spark, messages):
    df = ft.upsert_bars(messages).withColumn("split", F.lit("train"))
    cols = STORED_BAR_COLUMNS
    a = dataset_profile(df.repartition(7), cols).first()
    b = dataset_profile(df.orderBy(F.desc("start_time")).coalesce(1), cols).first()
    c = dataset_profile(df.withColumn("close", F.col("close") + F.lit(1e-9)), cols).first()
    assert a.fingerprint == b.fingerprint and a.fingerprint != c.fingerprint and a.columns == len(cols)


def test_online_merge_handles_corrections_that_move_a_bar(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    cols = [c for c in STORED_BAR_COLUMNS]

    def bar(k, end_hours, seq):
        start = t0 + dt.timedelta(hours=k)
        end = t0 + dt.timedelta(hours=end_hours)
        values = {c: 0.0 for c in cols}
        values.update(product_id="BTC-USD", bar_seq=k, start_time=start, end_time=end, tick_imbalance=1,
                      ticks=1, max_buy_run=1, max_sell_run=0, start_timestamp_unix=0, end_timestamp_unix=0)
        return tuple(values[c] for c in cols) + (seq,)

    schema = ", ".join(
        f"{c} {t}" for c, t in zip(cols + ["_seq"], [
            "STRING", "BIGINT", "TIMESTAMP", "TIMESTAMP", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE",
            "BIGINT", "BIGINT", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "BIGINT", "BIGINT", "DOUBLE", "DOUBLE",
            "BIGINT", "BIGINT", "BIGINT"])
    )
    history = spark.createDataFrame([bar(k, k + 0.5, 100 + k) for k in range(20)], schema)
    online = ft.online_table(history)
    # A correction moves the newest bar's end before every other bar's end.
    correction = spark.createDataFrame([bar(19, -1, 500)], schema)
    offline = ft.newest_per_key_stored(history.unionByName(correction))
    merged = ft.read_latest_bars(ft.merge_into_lists(online, correction, offline))
    expected = ft.latest_bars(offline.drop("_seq"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    # Bar 5 was 15th before the correction and re-enters the list.
    assert 5 in [r.bar_seq for r in merged.collect()]
