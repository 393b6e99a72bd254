"""Volume bars: bars of exactly ``V`` traded volume.

Per product in ``(trade_ts, seq)`` order let ``hi`` be the running volume (exact decimal) and
``lo = hi - volume``. A trade belongs to every bar ``k`` with ``floor(lo/V) <= k <= floor(hi/V)``:
a large trade spans several bars, and a trade that fills a bar exactly also opens the next one.
Bar ``k`` is complete when the product's total volume reaches ``(k+1) * V``. Trades with
``volume <= 0`` take no part.

The running volume is a chunk-parallel prefix scan. Each trade is then emitted for the first and
last bar it touches (grouped into bars), while the bars strictly inside one large trade hold that
trade alone and are produced directly, so a huge trade costs output rows, not a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import EXACT, EXACT_SUM, exact
from barsmith.session import materialize
from barsmith.operators.scan import (
    CHUNK,
    DEFAULT_CHUNK_SECONDS,
    before_chunk,
    chunk_window,
    running,
    with_chunk,
)

ORDER = ["trade_ts", "seq"]
VOLUME_BAR_COLUMNS = [
    "product_id", "bar_seq", "start_time", "end_time", "open", "high", "low", "close", "volume",
]


def volume_bar_members(trades: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Valid trades with ``threshold`` -> trades with ``_k_lo``, ``_k_hi`` and ``_n_complete``."""
    t = trades.filter(F.col("volume") > 0)
    t = with_chunk(t, "trade_ts", chunk_seconds)
    t = t.repartition("product_id", CHUNK).dropDuplicates(["product_id", CHUNK, "seq"])
    t = t.withColumns({"_v": exact("volume"), "_size": F.col("threshold").cast(EXACT)})
    # The deduplicated trades feed both the chunk summary and the local scan: write them once.
    t = materialize(t.select("seq", "product_id", "price", "trade_ts", "threshold", "_v", "_size", CHUNK))
    wc = chunk_window(["product_id"], ORDER)
    t = t.withColumn("_cum", running(F.sum("_v"), wc).cast(EXACT_SUM))
    sums = t.groupBy("product_id", CHUNK).agg(F.sum("_v").cast(EXACT_SUM).alias("_net"))
    wp = before_chunk(["product_id"])
    sums = sums.select(
        "product_id",
        CHUNK,
        F.coalesce(F.sum("_net").over(wp), F.lit(0).cast(EXACT_SUM)).cast(EXACT_SUM).alias("_v0"),
        F.sum("_net").over(Window.partitionBy("product_id")).cast(EXACT_SUM).alias("_total"),
    )
    t = t.join(sums, ["product_id", CHUNK], "inner")
    t = t.withColumn("_hi", (F.col("_v0") + F.col("_cum")).cast(EXACT_SUM))
    t = t.withColumn("_lo", (F.col("_hi") - F.col("_v")).cast(EXACT_SUM))
    return t.withColumns(
        {
            "_k_lo": F.expr("_lo div _size"),
            "_k_hi": F.expr("_hi div _size"),
            "_n_complete": F.expr("_total div _size"),
        }
    )


def volume_bars(trades: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Complete volume bars from valid trades carrying their product's ``threshold`` (V)."""
    m = volume_bar_members(trades, chunk_seconds)
    order = F.struct("trade_ts", "seq")
    ends = m.withColumn(
        "bar_seq", F.explode(F.array_distinct(F.array("_k_lo", "_k_hi")))
    ).filter(F.col("bar_seq") < F.col("_n_complete"))
    grouped = ends.groupBy("product_id", "bar_seq").agg(
        F.min("trade_ts").alias("start_time"),
        F.max("trade_ts").alias("end_time"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.first("threshold").alias("volume"),
    )
    inner = (
        m.filter(F.col("_k_hi") - F.col("_k_lo") >= 2)
        .withColumn(
            "bar_seq",
            F.explode(
                # _k_hi <= _n_complete, so every bar strictly inside one trade is complete.
                F.sequence(F.col("_k_lo") + 1, F.col("_k_hi") - 1)
            ),
        )
        .filter(F.col("bar_seq") < F.col("_n_complete"))
        .select(
            "product_id",
            "bar_seq",
            F.col("trade_ts").alias("start_time"),
            F.col("trade_ts").alias("end_time"),
            F.col("price").alias("open"),
            F.col("price").alias("high"),
            F.col("price").alias("low"),
            F.col("price").alias("close"),
            F.col("threshold").alias("volume"),
        )
    )
    return grouped.select(*VOLUME_BAR_COLUMNS).unionByName(inner.select(*VOLUME_BAR_COLUMNS))
