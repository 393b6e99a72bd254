"""Price gaps between exchanges, threshold sweeps, multi-step forecasts, ablation and serving skew."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators import feature_tables, labels
from barsmith.operators.features import add_features
from barsmith.operators.price_gap import exchange_price_gap
from barsmith.operators.sweep import FACTORS, threshold_sweep
from barsmith.plans import bars as bar_queries
from barsmith.plans import models, tables, training
from barsmith.plans.reference import reference_sql
from barsmith.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_result

START = dt.datetime(2024, 1, 1)
TRADES = "seq LONG, product_id STRING, side STRING, price DOUBLE, volume DOUBLE, trade_ts TIMESTAMP, exchange STRING"


@pytest.fixture(scope="module")
def trades():
    draw = random.Random(5)
    rows = []
    for seq in range(600):
        at = START + dt.timedelta(seconds=draw.randrange(0, 3000, 5))
        exchange = draw.choice(["Kraken", "Coinbase", "kraken"])
        rows.append((seq, draw.choice("AB"), draw.choice(["buy", "sell"]), float(draw.randrange(4)), 1.0, at, exchange))
    # The only reference of C is several chunks old; D has none.
    rows += [(600, "C", "buy", 4.0, 1.0, START, "Kraken"), (601, "C", "buy", 5.0, 1.0, START + dt.timedelta(days=2), "Coinbase")]
    return rows + [(602, "D", "buy", 5.0, 1.0, START, "Coinbase"), rows[7], rows[8]]


def test_price_gap_matches_brute_force(spark, trades):
    once = sorted(set(trades))
    want = {}
    for seq, product, _, price, _, at, exchange in once:
        if exchange == "Coinbase":
            refs = [(r[5], r[0], r[3]) for r in once if r[6] == "Kraken" and r[1] == product and r[5] <= at]
            ts, ref, other = max(refs, default=(None, None, None))
            gap = (price / other - 1) * 100 if other else None
            want[seq] = (ref, other, (at - ts).total_seconds() if ts else None, gap)
    found = exchange_price_gap(spark.createDataFrame(trades, TRADES), chunk_seconds=300).collect()
    assert len(found) == len(want)
    for r in found:
        assert (r.kraken_seq, r.kraken_price, r.age_seconds) == want[r.seq][:3]
        assert r.gap_pct == (None if want[r.seq][3] is None else pytest.approx(want[r.seq][3]))


def test_threshold_sweep_matches_brute_force(spark, trades):
    settings = [("A", 4.5), ("B", 2.0), ("Z", 3.0)]
    found = threshold_sweep(
        spark.createDataFrame(trades, TRADES), spark.createDataFrame(settings, "product_id STRING, threshold DOUBLE"), chunk_seconds=300
    ).collect()
    assert len(found) == len(settings) * len(FACTORS)
    sizes = dict(settings)
    for r in found:
        need = math.ceil(sizes[r.product_id] * r.factor)
        bars, held, total = [], [], 0
        for row in sorted({t for t in trades if t[1] == r.product_id}, key=lambda t: (t[5], t[0])):
            held.append(row[5])
            total += 1 if row[2] == "buy" else -1
            if abs(total) >= need:
                bars.append(held)
                held, total = [], 0
        assert (r.ticks_needed, r.bars) == (need, len(bars))
        if bars:
            assert r.mean_ticks == pytest.approx(sum(map(len, bars)) / len(bars))
            assert r.mean_formation_seconds == pytest.approx(sum((b[-1] - b[0]).total_seconds() for b in bars) / len(bars))
        else:
            assert r.mean_ticks is None and r.mean_formation_seconds is None


def test_every_step_of_the_moving_average(spark):
    rows = [("A", k, START + dt.timedelta(minutes=k), float(k + 1)) for k in range(10)] + [("B", 0, START, 0.0)]
    bars = spark.createDataFrame(rows, "product_id STRING, bar_seq LONG, start_time TIMESTAMP, close DOUBLE")
    found = {(r.product_id, r.start_time): r for r in models.baseline_moving_average(bars, 10, 3).collect()}
    last = found["A", START + dt.timedelta(minutes=9)]
    assert [last[f"close_forecast_{k}"] for k in (1, 2, 3)] == pytest.approx([5.5, 5.95, 6.345])
    assert last.forecast_3 == pytest.approx((6.345 - 10) / 10 * 100)
    assert found["B", START].close_forecast_3 == 0.0 and found["B", START].forecast_3 is None


def test_chosen_calendar_parts(spark, data_root):
    bars = tables.offline_bars(spark, os.path.join(data_root, "sf0.001"))
    found = add_features(bars, spec=[("temporal_features", {"parts": ["hour"]}), ("adi", {})])
    assert found.columns == [*bars.columns, "hour", "adi"]
    assert found.where(F.col("hour") != F.hour("end_time")).count() == 0


def test_ablation_starts_from_the_full_model(spark, data_root):
    matrix = models.training_matrix(training.split_bars(spark, os.path.join(data_root, "sf0.01"))).cache()
    found = {r.left_out: r for r in models.ablate_features(matrix, ["hour", "adi"]).collect()}
    forecast = models.score(models.fit_linear_regression(matrix), matrix.where("split = 'test'"), keep=["target"])
    want = forecast.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("target") - F.col("forecast_1"))).alias("mae")).first()
    assert list(found) == ["none", "hour", "adi"]
    assert {r.rows for r in found.values()} == {want.n}
    assert found["none"].mae == pytest.approx(want.mae) and found["hour"].mae != found["none"].mae


def test_served_features_differ_only_where_history_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = tables.serving_skew(spark, folder).toPandas()
    bars = tables.offline_bars(spark, folder).groupBy("product_id").count().toPandas()
    short = set(bars.product_id[bars["count"] <= 14])
    differing = found[found.differs]
    assert len(found) and len(found) % 19 == 0 and not found.differs.isna().any()
    assert not short & set(differing.product_id)
    assert not set(differing.feature) & {"weekday", "month_day", "hour", "minute", "cumulative_price_change", "high_low_pct", "average_trade_size", "adi"}


def test_row_features_and_targets_do_not_repeat_scans(spark, data_root):
    bars = read_table(spark, os.path.join(data_root, "odd"), "bar_feed").withColumn("split", F.lit("train"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(add_features(bars, ["product_id"], [("adi", {}), ("temporal_features", {})]))
    few, many = (plan(labels.multi_horizon_targets(bars, h)).count("Scan") for h in ([1], [1, 3, 5, 8]))
    assert few == many


def test_upserts_read_touched_folders_only(spark, data_root, scratch):
    bars = read_table(spark, os.path.join(data_root, "odd"), "bar_feed").where("product_id in ('BTC-USD', 'ETH-USD')")
    feature_tables.upsert_into_table(spark, bars, f"{scratch}/offline")
    stored = spark.read.schema(feature_tables.STORED_SCHEMA).parquet(f"{scratch}/offline")
    one = stored.where("product_id = 'BTC-USD'").limit(1).select("product_id", "date")
    files = feature_tables.only_touched(stored, one).select(F.input_file_name()).distinct().collect()
    assert len(files) == 1


def test_volume_bar_features_match_the_feature_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = bar_queries.volume_bar_features(spark, folder).toPandas()
    # The SQL of the feature matrix, over volume bars; measures that they lack are set to 1.
    sql, volume_bars = reference_sql("feature_matrix"), reference_sql("volume_bars")
    missing = ["tick_imbalance", "ticks", "cumulative_trade_amount", "net_buy_ratio", "bar_formation_time_seconds",
               "trade_intensity", "max_buy_run", "max_sell_run", "price_volatility", "inter_bar_gap_seconds"]
    start, end = sql.index("offline AS ("), sql.index("series AS (")
    epochs = ", ".join(f"(epoch_us({e}_time) // 1000)::BIGINT AS {e}_timestamp_unix" for e in ("start", "end"))
    offline = f"offline AS (SELECT *, {epochs}, {', '.join(f'1 AS {c}' for c in missing)} FROM ({volume_bars})),\n"
    sql = sql[:start] + offline + sql[end:]
    spread = "stddev_samp(CASE WHEN i > 0 THEN pct_change END) OVER (w ROWS 13 PRECEDING)"
    assert spread in sql
    want = duckdb_result(sql.replace(spread, f"coalesce({spread}, 0)"), folder)
    assert len(found) > 50 and "average_trade_size" not in found
    assert_same_rows(found, want[list(found.columns)], rel=1e-6)
