"""Feature-table and indicator queries over the published bar messages of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import feature_tables as ft
from barsmith.operators.features import FEATURE_MATRIX_COLUMNS, add_features, feature_matrix as _matrix, feature_skew
from barsmith.session import prepare_session, run_dir
from barsmith.sources.tables import read_table

TRAINING_PRODUCTS = ["BTC-USD", "ETH-USD"]
TRAINING_AS_OF = "2024-04-20 00:00:00"
TRAINING_DAYS = 90
RANGE_PRODUCT = "BTC-USD"
RANGE_FROM = "2024-02-01 00:00:00"
RANGE_TO = "2024-02-08 00:00:00"


def bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "bar_feed")


def offline_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The offline table's rows for every published message (computed, not stored)."""
    return ft.upsert_bars(bar_messages(spark, folder))


def bar_epoch_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ft.bar_epoch_columns(bar_messages(spark, folder))


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    table = run_dir(spark, "offline_bars") + "/table"
    ft.upsert_into_table(spark, bar_messages(spark, folder), table)
    return ft.read_offline_table(spark, table)


def _online(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "online_bars") + "/table"
    ft.online_table(offline_bars(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ft.read_latest_bars(_online(spark, folder))


def read_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ft.read_latest_bars(_online(spark, folder))


def training_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ft.read_training_bars(
        offline_bars(spark, folder), TRAINING_PRODUCTS, TRAINING_AS_OF, TRAINING_DAYS
    )


def read_training_bars(spark: SparkSession, folder: str) -> DataFrame:
    return training_bars(spark, folder)


def read_bar_range(spark: SparkSession, folder: str) -> DataFrame:
    return ft.read_bar_range(offline_bars(spark, folder), RANGE_PRODUCT, RANGE_FROM, RANGE_TO)


def candle_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return ft.candle_geometry(offline_bars(spark, folder)).select(
        "product_id", "start_time", "middle_time", "width_ms", "direction"
    )


def candle_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    bars = ft.read_bar_range(offline_bars(spark, folder), RANGE_PRODUCT, RANGE_FROM, RANGE_TO)
    return (
        ft.candle_geometry(bars)
        .select(
            "product_id", "start_time", "end_time", "open", "high", "low", "close", "volume",
            "middle_time", "width_ms", "direction",
        )
        .orderBy("start_time")
    )


def _feature(spark: SparkSession, folder: str, spec: list, columns: list[str]) -> DataFrame:
    feats = add_features(offline_bars(spark, folder), ["product_id"], spec)
    return feats.select("product_id", "start_time", *columns)


def pct_change(spark, folder):
    return _feature(spark, folder, [("pct_change", {"n_bars": 1})], ["pct_change"])


def log_return(spark, folder):
    spec = [("log_return", {"n_bars": 1}), ("log_return", {"n_bars": 5})]
    return _feature(spark, folder, spec, ["log_return_1", "log_return_5"])


def rsi(spark, folder):
    return _feature(spark, folder, [("rsi", {"period": 14})], ["rsi_14"])


def momentum(spark, folder):
    return _feature(spark, folder, [("momentum", {"period": 14})], ["momentum_14"])


def volatility(spark, folder):
    return _feature(spark, folder, [("volatility", {"period": 14})], ["volatility_14"])


def cumulative_price_change(spark, folder):
    return _feature(spark, folder, [("cumulative_price_change", {})], ["cumulative_price_change"])


def high_low_pct(spark, folder):
    return _feature(spark, folder, [("high_low_pct", {})], ["high_low_pct"])


def vwap(spark, folder):
    return _feature(spark, folder, [("vwap", {})], ["vwap"])


def average_trade_size(spark, folder):
    return _feature(spark, folder, [("average_trade_size", {})], ["average_trade_size"])


def adi(spark, folder):
    return _feature(spark, folder, [("adi", {})], ["adi"])


def moving_average(spark, folder):
    return _feature(spark, folder, [("moving_average", {"window": 3})], ["moving_avg_3"])


def ema(spark, folder):
    return _feature(spark, folder, [("ema", {"window": 10})], ["ema_10"])


def rolling_skewness(spark, folder):
    return _feature(spark, folder, [("rolling_skewness", {"window": 10})], ["skewness"])


def rolling_kurtosis(spark, folder):
    return _feature(spark, folder, [("rolling_kurtosis", {"window": 10})], ["kurtosis"])


def temporal_features(spark, folder):
    return _feature(
        spark, folder, [("temporal_features", {})], ["weekday", "month_day", "hour", "minute"]
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix(offline_bars(spark, folder))


def serving_features_from(online_rows: DataFrame) -> DataFrame:
    """Features of each product's newest listed bar, computed from its listed bars alone."""
    feats = add_features(online_rows.drop("position"), ["product_id"], short_series=True)
    newest = feats.groupBy("product_id").agg(
        F.max_by(F.struct(*FEATURE_MATRIX_COLUMNS), F.struct("end_time", "bar_seq")).alias("_row")
    )
    return newest.select("_row.*").na.drop()


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    online = ft.read_latest_bars(ft.online_table(offline_bars(spark, folder)))
    return serving_features_from(online)


def serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's newest bar: its features as served beside those in the training matrix."""
    return feature_skew(serving_features(spark, folder), feature_matrix(spark, folder))
