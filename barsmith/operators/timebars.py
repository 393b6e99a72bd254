"""Time bars and the bar-type dispatcher.

Time bars group each product's trades into fixed UTC windows ``[k*L, (k+1)*L)`` seconds after
the epoch. Empty windows give no bar and the last, possibly unfinished, window is output too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import exact_sum, rounded_sum

TIME_BAR_COLUMNS = [
    "product_id", "window_start", "window_end", "open", "high", "low", "close", "volume",
    "cumulative_trade_amount", "ticks", "tick_imbalance",
]


def time_bars(trades: DataFrame) -> DataFrame:
    """Time bars from valid trades carrying their product's window length ``threshold`` (s).

    Copies of a trade (same ``seq``) are removed first with a shuffle on ``seq``, which spreads
    evenly whatever the products; the bars are then grouped aggregates that Spark combines
    inside each partition before shuffling on ``(product_id, window)``, so a busy product or a
    busy window moves only partial rows.
    """
    width = (F.col("threshold") * F.lit(1_000_000)).cast("long")
    m = F.unix_micros("trade_ts")
    t = trades.dropDuplicates(["seq"])
    t = t.withColumns({"_w": width, "_k": ((m - F.pmod(m, width)) / width).cast("long")})
    order = F.struct("trade_ts", "seq")
    agg = t.groupBy("product_id", "_k", "_w").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        *exact_sum("_vol", "volume"),
        *exact_sum("_amt", "volume", "price"),
        F.count("*").cast("long").alias("ticks"),
        F.sum(F.when(F.col("side") == "buy", 1).otherwise(-1)).cast("long").alias("tick_imbalance"),
        F.min("trade_ts").alias("start_time"),
        F.max("trade_ts").alias("end_time"),
    )
    return agg.select(
        "product_id",
        F.timestamp_micros(F.col("_k") * F.col("_w")).alias("window_start"),
        F.timestamp_micros((F.col("_k") + 1) * F.col("_w")).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        rounded_sum("_vol").alias("volume"),
        rounded_sum("_amt", product=True).alias("cumulative_trade_amount"),
        "ticks",
        "tick_imbalance",
        F.col("_k").alias("bar_seq"),
        "start_time",
        "end_time",
    )
