"""Volumes that need all eight decimals, least squares on stored bars, and trees on small moves."""

import datetime as dt
import os
import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.numeric import add_sums, exact_sum, rounded_sum
from barsmith.operators.timebars import time_bars
from barsmith.operators.volume import volume_bar_members, volume_bars
from barsmith.plans import models, tables, training

START = dt.datetime(2024, 1, 1)


def test_running_volume_keeps_eight_decimals(spark):
    volumes = [0.99999999, 0.5, 0.6]
    rows = [(k, "A", 1.0, START + dt.timedelta(seconds=k), v, 1.0) for k, v in enumerate(volumes)]
    trades = spark.createDataFrame(rows, "seq LONG, product_id STRING, price DOUBLE, trade_ts TIMESTAMP, volume DOUBLE, threshold DOUBLE")
    found = volume_bar_members(trades).orderBy("seq").collect()
    # The first trade stays one unit of the last decimal below the first bar's size.
    assert [(r["_k_lo"], r["_k_hi"]) for r in found] == [(0, 0), (0, 1), (1, 2)]


def test_sums_equal_exact_arithmetic(spark):
    draw = random.Random(12)
    number = lambda: draw.choice([draw.random(), draw.random() * 1e-6, round(draw.random() * 1e5, 3), float(draw.randint(0, 10**11)), 0.00005, -1.5])
    rows = [(k % 40, number(), number()) for k in range(2000)] + [(99, 1e300, 2.0), (98, 5e13, 0.5)]
    table = spark.createDataFrame(rows, "k LONG, a DOUBLE, b DOUBLE").repartition(5)
    parts = table.groupBy("k", F.pmod(F.hash("a"), F.lit(3))).agg(*exact_sum("s", "a"), *exact_sum("p", "a", "b"))
    found = {r.k: (r.x, r.y) for r in parts.groupBy("k").agg(*add_sums("s"), *add_sums("p", product=True)).select("k", rounded_sum("s").alias("x"), rounded_sum("p", product=True).alias("y")).collect()}
    with localcontext() as context:
        context.prec = 400
        for k in found:
            own = [(Decimal(repr(a)), Decimal(repr(b))) for j, a, b in rows if j == k]
            want = [float(sum(x).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)) for x in ([a for a, _ in own], [a * b for a, b in own])]
            assert [x if x < 1e20 else pytest.approx(x, rel=1e-15) for x in want] == list(found[k]), k


@pytest.fixture(scope="module")
def matrix(spark, data_root):
    return models.training_matrix(training.split_bars(spark, os.path.join(data_root, "sf0.01"))).cache()


def least_squares(train, scored):
    """What least squares on the rows ``train`` forecasts for the rows ``scored``."""
    names = models.NUMERIC_INPUTS
    rows = pd.concat([train, scored], ignore_index=True)
    learnt = np.arange(len(rows)) < len(train)
    x = rows[names].to_numpy(float)
    start, end, took = (names.index(c) for c in ("start_timestamp_unix", "end_timestamp_unix", "bar_formation_time_seconds"))
    x[:, end] = x[:, took] * 1000 - (x[:, end] - x[:, start])
    x = (x - x[learnt].mean(axis=0)) / np.maximum(x[learnt].std(axis=0), 1e-12)
    products = sorted(train.product_id.unique())[1:]
    x = np.column_stack([np.ones(len(x)), x, *[(rows.product_id == p).astype(float) for p in products]])
    solution, *_ = np.linalg.lstsq(x[learnt], train.target.to_numpy(float), rcond=None)
    return x[~learnt] @ solution


def numbers(table, *columns):
    inputs = [F.col(c).cast("double").alias(c) for c in models.NUMERIC_INPUTS]
    return table.select("product_id", *columns, *inputs).toPandas().dropna(subset=models.NUMERIC_INPUTS)


def test_forecasts_on_stored_bars_are_least_squares(matrix):
    model = models.fit_linear_regression(matrix)
    got = models.score(model, matrix.where("split = 'test'")).select("product_id", "start_time", "forecast_1").toPandas()
    rows = numbers(matrix, "split", "start_time", "target")
    test = rows[rows.split == "test"].copy()
    test["want"] = least_squares(rows[rows.split == "train"], test)
    both = got.merge(test, on=["product_id", "start_time"])
    assert len(both) == len(got) and np.abs(both.forecast_1 - both.want).max() < 1e-6


def test_newest_served_bars_are_forecast_by_least_squares(spark, matrix, data_root):
    folder = os.path.join(data_root, "sf0.01")
    served = tables.serving_features(spark, folder).where(F.col("product_id").isin(tables.TRAINING_PRODUCTS))
    rows = numbers(served, "end_time")
    rows["want"] = least_squares(numbers(matrix.where("split = 'train'"), "target"), rows)
    got = training.predict_latest(spark, folder).toPandas()
    both = got.merge(rows, on=["product_id", "end_time"])
    assert len(both) == len(got) == len(rows) > 0
    assert np.allclose(both.forecast_1, both.want, rtol=1e-5, atol=1e-6)


def test_backtest_errors_of_baselines(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {(r.fold, r.model): r for r in training.walk_forward_backtest(spark, folder, folds=2).collect()}
    bars = tables.training_bars(spark, folder).select("product_id", "bar_seq", "start_time", "end_time", "close").toPandas()
    days = pd.Timedelta(days=training.TEST_DAYS)
    for fold in range(2):
        own = bars[bars.end_time <= bars.end_time.max() - fold * days].sort_values(["end_time", "bar_seq"])
        own = own.assign(test=own.end_time >= own.end_time.max() - days)
        close = own.groupby(["test", "product_id"]).close
        own = own.assign(
            target=(close.shift(-1) / own.close - 1) * 100, change=((own.close / close.shift(1) - 1) * 100).fillna(0.0),
        ).dropna(subset="target")
        test = own[own.test].sort_values(["start_time", "bar_seq"])
        mean = test.groupby("product_id").close.transform(lambda c: c.rolling(10, min_periods=1).mean())
        forecasts = {"baseline_train_mean": own.change[~own.test].mean(), "baseline_moving_average": (mean / test.close - 1) * 100}
        for name, forecast in forecasts.items():
            error = (test.target - forecast).abs().mean()
            row = found[fold, name]
            assert (row.rows, row.mae) == (len(test), pytest.approx(error))
            assert row.mape == pytest.approx(100 * error / test.target.abs().mean())


def test_boosted_trees_learn_small_moves(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 2))
    y = np.where(x[:, 0] > 0, 0.1, -0.1) + draw.normal(scale=0.02, size=400)
    rows = [("A", k, "train" if k < 300 else "test", *map(float, x[k]), float(y[k])) for k in range(400)]
    table = spark.createDataFrame(rows, "product_id STRING, start_time INT, split STRING, x1 DOUBLE, x2 DOUBLE, target DOUBLE")
    model = models.fit_boosted_trees(table, 1, ["x1", "x2"], rounds=10, rate=0.3)
    found = models.score(model, table.where("split = 'test'")).toPandas().set_index("start_time").forecast_1
    assert np.abs(found.loc[range(300, 400)] - y[300:]).mean() < 0.5 * np.abs(y[300:] - y[:300].mean()).mean()
