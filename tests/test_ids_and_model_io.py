"""Bar ids, held-out accuracy of boosted trees, and saved models scoring like fitted ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators.bar_ids import with_bar_ids
from barsmith.operators.trades import attach_thresholds, split_trades
from barsmith.operators.volume import volume_bars
from barsmith.plans import models
from barsmith.sources.tables import read_table


def test_bar_ids_unique_and_stable(spark, data_root):
    folder = os.path.join(data_root, "odd")
    valid, _ = split_trades(read_table(spark, folder, "trade_events"), read_table(spark, folder, "symbol_map"))
    sized = attach_thresholds(valid, read_table(spark, folder, "bar_settings"), "volume")
    first = {(r.product_id, r.bar_seq): r.unique_id for r in with_bar_ids(volume_bars(sized), "volume").collect()}
    again = {(r.product_id, r.bar_seq): r.unique_id for r in with_bar_ids(volume_bars(sized), "volume").collect()}
    assert first == again
    assert len(set(first.values())) == len(first) and None not in first.values()
    other = {r.unique_id for r in with_bar_ids(volume_bars(sized), "time").collect()}
    assert not other & set(first.values())


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted signal: the target depends on two inputs and the product.
    rng = np.random.default_rng(11)
    n = 600
    x = rng.normal(size=(n, 3))
    prod = np.where(rng.random(n) < 0.5, "A", "B")
    y = 2.0 * x[:, 0] - 1.0 * (x[:, 1] > 0) + (prod == "B") * 0.5 + rng.normal(scale=0.05, size=n)
    split = np.where(np.arange(n) < 450, "train", "test")
    rows = [(p, int(i), s, *map(float, xi), float(t)) for i, (p, s, xi, t) in enumerate(zip(prod, split, x, y))]
    return spark.createDataFrame(
        rows, "product_id STRING, start_time INT, split STRING, x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, target DOUBLE"
    )


def test_boosted_trees_beat_the_mean_on_held_out_rows(spark, planted):
    model = models.fit_boosted_trees(planted, 1, ["x1", "x2", "x3"], rounds=40, rate=0.3, least_gain=0.0)
    scored = models.score(model, planted.filter("split = 'test'")).join(planted, ["product_id", "start_time"])
    mae = scored.agg(F.avg(F.abs(F.col("target") - F.col("forecast_1")))).first()[0]
    mean = planted.filter("split = 'train'").agg(F.avg("target")).first()[0]
    base = planted.filter("split = 'test'").agg(F.avg(F.abs(F.col("target") - F.lit(mean)))).first()[0]
    assert mae < 0.5 * base


def test_saved_model_scores_like_the_fitted_one(spark, planted, scratch):
    model = models.fit_linear_regression(planted, 1, ["x1", "x2", "x3"])
    models.save_model(spark, model, f"{scratch}/m", {"horizon": 1, "inputs": ["x1", "x2", "x3"]})
    loaded, spec = models.load_model(spark, f"{scratch}/m")
    assert spec == {"horizon": 1, "inputs": ["x1", "x2", "x3"]}
    test = planted.filter("split = 'test'")
    a = {r.start_time: r.forecast_1 for r in models.score(model, test).collect()}
    b = {r.start_time: r.forecast_1 for r in models.score(loaded, test).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)
