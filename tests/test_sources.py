"""Decoding of landed messages, history page overlap, archive reruns and keyed JSON round trips."""

import datetime as dt
import json

import pytest

from barsmith.operators.trades import split_trades
from barsmith.sources import  keyed_json

MESSAGES = (
    "seq BIGINT, exchange STRING, product_id STRING, page BIGINT, received_at TIMESTAMP, "
    "wait_seconds DOUBLE, payload STRING"
)
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, rows):
    return spark.createDataFrame(
        [(seq, ex, sym, page, T, 0.5, payload) for seq, ex, sym, page, payload in rows], MESSAGES
    )


# Made-up exchange messages covering the shapes and faults of the live feeds.
KRAKEN_TRADE = json.dumps({"channel": "trade", "data": [
    {"symbol": "BTC/USD", "side": "buy", "price": 42000.1, "qty": 0.5, "timestamp": "2024-01-01T00:00:00.123456Z"},
    {"symbol": "BTC/USD", "side": "BUY", "price": "42000.2", "qty": "abc", "timestamp": "not a time"},
]})
LIVE = [
    (1, "Kraken", "BTC/USD", None, KRAKEN_TRADE),
    (2, "Kraken", "BTC/USD", None, '{"channel":"heartbeat"}'),
    (3, "Kraken", "BTC/USD", None, '{"channel":"trade","data":[{"symbol":"BTC/USD"'),
    (4, "Coinbase", "BTC-USD", None, json.dumps({"type": "ticker", "product_id": "BTC-USD", "side": "sell",
                                                  "price": "42000.10", "last_size": "0.5",
                                                  "time": "2024-01-01T00:00:00.123456Z"})),
    (5, "Coinbase", "BTC-USD", None, '{"type":"heartbeat"}'),
    (6, "Coinbase", "BTC-USD", None, '{"type":"ticker","price":"NaN"'),
    (7, "Kraken", "BTC/USD", None, KRAKEN_TRADE),
]


def page(trades, last):
    return json.dumps({"error": [], "result": {"BTC/USD": trades, "last": str(last)}})


# Made-up history pages: page 1 repeats page 0's last trade first; page 0 has two identical trades.
HISTORY = [
    (10, "Kraken", "BTC/USD", 0, page([["1.0", "2.0", 1704067200.1239, "b", "m", ""],
                                       ["1.5", "1.0", 1704067201.5, "s", "l", ""],
                                       ["1.5", "1.0", 1704067201.5, "s", "l", ""]], 1704067201500000000)),
    (11, "Kraken", "BTC/USD", 1, page([["1.5", "1.0", 1704067201.5, "s", "l", ""],
                                       ["2.0", "3.0", 1704067202.0, "b", "m", ""]], 1704067202000000000)),
    (12, "Kraken", "BTC/USD", 2, '{"error":["EGeneral:Too many requests"]}'),
    (13, "Kraken", "BTC/USD", 1, page([["9.9", "9.9", 1704067209.0, "b", "m", ""]], 1)),
]


def test_keyed_json_round_trip(spark, scratch):
    trades = spark.createDataFrame(
        [(1, "BTC/USD", "buy", 42000.1, 0.000123, dt.datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=dt.timezone.utc), "Kraken"),
         (2, "ETH-USD", "sell", 1e-05, 12.5, dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), "Coinbase")],
        "seq BIGINT, product_id STRING, side STRING, price DOUBLE, volume DOUBLE, trade_ts TIMESTAMP, exchange STRING",
    )
    symbols = spark.createDataFrame(
        [("BTC/USD", "Kraken", "BTC-USD"), ("ETH-USD", "Coinbase", "ETH-USD")],
        "symbol STRING, exchange STRING, product_id STRING",
    )
    valid, rejected = split_trades(trades, symbols)
    assert rejected.count() == 0
    records = keyed_json.to_keyed_json(valid)
    values = {r.seq: json.loads(r.value) for r in records.collect()}
    assert values[1]["timestamp"] == "2024-01-01T00:00:00.000001Z"
    assert set(values[2]) == {"product_id", "side", "price", "volume", "timestamp", "exchange"}
    keyed_json.write_records(records, f"{scratch}/records")
    back = keyed_json.replay_records(spark, f"{scratch}/records", f"{scratch}/out", f"{scratch}/ck")
    assert sorted(back.collect()) == sorted(valid.collect())
    again = keyed_json.replay_records(spark, f"{scratch}/records", f"{scratch}/out", f"{scratch}/ck")
    assert again.count() == 2


INDEX = (
    "url_md5 STRING, exchange STRING, product_id STRING, page BIGINT, cursor BIGINT, "
    "trade_count BIGINT, archived_at TIMESTAMP"
)
SYMBOLS = [("BTC/USD", "Kraken", "BTC-USD")]
