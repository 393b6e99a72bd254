"""Bar queries over the stored trade, symbol and settings tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import features, imbalance, price_gap, sweep, timebars, volume
from barsmith.operators.bar_ids import with_bar_ids
from barsmith.plans import bar_jobs
from barsmith.operators.trades import attach_thresholds as _attach
from barsmith.operators.trades import (
    normalize_product as _normalize,
    split_trades,
    validate_trades as _validate,
)
from barsmith.session import prepare_session, run_dir
from barsmith.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    prepare_session(spark)
    trades = read_table(spark, folder, "trade_events")
    symbols = read_table(spark, folder, "symbol_map")
    settings = read_table(spark, folder, "bar_settings")
    return trades, symbols, settings


def valid_with_thresholds(spark: SparkSession, folder: str, bar_type: str) -> DataFrame:
    trades, symbols, settings = _inputs(spark, folder)
    valid, _ = split_trades(trades, symbols)
    return _attach(valid, settings, bar_type)


def validate_trades(spark: SparkSession, folder: str) -> DataFrame:
    trades, symbols, _ = _inputs(spark, folder)
    return _validate(trades, symbols)


def normalize_product(spark: SparkSession, folder: str) -> DataFrame:
    trades, symbols, _ = _inputs(spark, folder)
    return _normalize(trades, symbols)


def attach_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    df = valid_with_thresholds(spark, folder, "tick imbalance")
    return df.select("seq", "product_id", "threshold").dropDuplicates(["seq"])


def assign_imbalance_bars(spark: SparkSession, folder: str) -> DataFrame:
    df = valid_with_thresholds(spark, folder, "tick imbalance")
    return imbalance.assign_imbalance_bars(df).select("seq", "product_id", "bar_seq")


def _imbalance_bars(spark: SparkSession, folder: str) -> DataFrame:
    return imbalance.imbalance_bars(valid_with_thresholds(spark, folder, "tick imbalance"))


def bar_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select(
        "product_id", "bar_seq", "start_time", "end_time", "open", "high", "low", "close",
        "volume", "cumulative_trade_amount", "ticks", "tick_imbalance",
    )


def bar_net_buy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "net_buy_ratio")


def bar_formation_time(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "bar_formation_time_seconds")


def bar_trade_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "trade_intensity")


def bar_max_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "max_buy_run", "max_sell_run")


def bar_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "price_volatility")


def bar_inter_gap(spark: SparkSession, folder: str) -> DataFrame:
    return _imbalance_bars(spark, folder).select("product_id", "bar_seq", "inter_bar_gap_seconds")


def imbalance_bar_job(spark: SparkSession, folder: str) -> DataFrame:
    trades, symbols, settings = _inputs(spark, folder)
    out = run_dir(spark, "imbalance_bar_job")
    return bar_jobs.imbalance_bar_job(
        spark, trades, symbols, settings, f"{out}/bars", f"{out}/quarantine"
    )


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    return volume.volume_bars(valid_with_thresholds(spark, folder, "volume"))


def bar_ids(spark: SparkSession, folder: str) -> DataFrame:
    bars = volume.volume_bars(valid_with_thresholds(spark, folder, "volume"))
    return with_bar_ids(bars, "volume").select("product_id", "bar_seq", "unique_id")


def volume_bar_job(spark: SparkSession, folder: str) -> DataFrame:
    trades, symbols, settings = _inputs(spark, folder)
    out = run_dir(spark, "volume_bar_job")
    return bar_jobs.volume_bar_job(
        spark, trades, symbols, settings, f"{out}/bars", f"{out}/quarantine"
    )


def volume_bar_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model feature table over volume bars."""
    return features.volume_bar_features(volume_bar_job(spark, folder).drop("unique_id"))


def time_bars(spark: SparkSession, folder: str) -> DataFrame:
    return timebars.time_bars(valid_with_thresholds(spark, folder, "time")).select(
        *timebars.TIME_BAR_COLUMNS
    )


def bar_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many imbalance bars each product would get at smaller and larger thresholds."""
    trades, symbols, settings = _inputs(spark, folder)
    valid, _ = split_trades(trades, symbols)
    return sweep.threshold_sweep(valid, settings.filter("bar_type = 'tick imbalance'"))


def exchange_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each Coinbase trade beside the latest Kraken price of the same product."""
    trades, symbols, _ = _inputs(spark, folder)
    valid, _ = split_trades(trades, symbols)
    return price_gap.exchange_price_gap(valid)


def bars_by_type(spark: SparkSession, folder: str) -> DataFrame:
    trades, symbols, settings = _inputs(spark, folder)
    return bar_jobs.bars_by_type(trades, symbols, settings)
