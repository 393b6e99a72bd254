"""Declared schemas of the stored tables and a reader that applies them.

Every table is read with an explicit schema, so that a file written by another tool with a
slightly different physical type fails loudly instead of changing results, and so that column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TRADE_EVENTS = (
    "seq BIGINT, product_id STRING, side STRING, price DOUBLE, volume DOUBLE, "
    "trade_ts TIMESTAMP, exchange STRING"
)
FEED_MESSAGES = (
    "seq BIGINT, exchange STRING, product_id STRING, page BIGINT, received_at TIMESTAMP, "
    "wait_seconds DOUBLE, payload STRING"
)
BAR_MEASURES = (
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, tick_imbalance BIGINT, "
    "ticks BIGINT, cumulative_trade_amount DOUBLE, net_buy_ratio DOUBLE, "
    "bar_formation_time_seconds DOUBLE, trade_intensity DOUBLE, max_buy_run BIGINT, "
    "max_sell_run BIGINT, price_volatility DOUBLE, inter_bar_gap_seconds DOUBLE"
)
BAR_FEED = (
    "seq BIGINT, product_id STRING, bar_seq BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, "
    + BAR_MEASURES
    + ", emitted_at TIMESTAMP"
)
PAGE_ARCHIVE = (
    "url_md5 STRING, exchange STRING, product_id STRING, page BIGINT, cursor BIGINT, "
    "trade_count BIGINT, archived_at TIMESTAMP"
)
SYMBOL_MAP = "symbol STRING, exchange STRING, product_id STRING"
BAR_SETTINGS = "product_id STRING, bar_type STRING, threshold DOUBLE"

SCHEMAS = {
    "trade_events": TRADE_EVENTS,
    "feed_messages": FEED_MESSAGES,
    "bar_feed": BAR_FEED,
    "page_archive": PAGE_ARCHIVE,
    "symbol_map": SYMBOL_MAP,
    "bar_settings": BAR_SETTINGS,
}

STORED_BAR = (
    "product_id STRING, bar_seq BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, "
    + BAR_MEASURES
    + ", start_timestamp_unix BIGINT, end_timestamp_unix BIGINT"
)
VOLUME_BAR = (
    "product_id STRING, bar_seq BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume DOUBLE, unique_id BIGINT"
)

# Column order of a stored bar in the offline table.
STORED_BAR_COLUMNS = [
    "product_id", "bar_seq", "start_time", "end_time", "open", "high", "low", "close", "volume",
    "tick_imbalance", "ticks", "cumulative_trade_amount", "net_buy_ratio",
    "bar_formation_time_seconds", "trade_intensity", "max_buy_run", "max_sell_run",
    "price_volatility", "inter_bar_gap_seconds", "start_timestamp_unix", "end_timestamp_unix",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with a declared schema; empty if nothing was written there."""
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found
