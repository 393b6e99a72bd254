"""How many imbalance bars each product would get at other thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import seconds_between
from barsmith.operators.imbalance import assign_imbalance_bars
from barsmith.operators.scan import DEFAULT_CHUNK_SECONDS

FACTORS = (0.25, 0.5, 1.0, 2.0, 4.0)


def threshold_sweep(
    trades: DataFrame, settings: DataFrame, factors: tuple[float, ...] = FACTORS, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """One row per setting (``product_id``, ``threshold``) and factor, also where no bar closes.

    ``ticks_needed`` is the scaled threshold, ``bars`` the number of bars that close; the mean
    number of trades and seconds of a bar are null without bars.
    """
    sizes = settings.select("product_id", "threshold", F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    sizes = sizes.withColumn("threshold", F.greatest(F.ceil(F.col("threshold") * F.col("factor")), F.lit(1)).cast("double"))
    # A product at one factor is a series of its own, so one pass builds the bars of all factors.
    series = F.struct("product_id", "factor").alias("product_id")
    scaled = trades.join(sizes, "product_id").select("seq", series, "side", "price", "volume", "trade_ts", "threshold")
    bars = assign_imbalance_bars(scaled, chunk_seconds).groupBy("product_id", "bar_seq").agg(
        F.count("*").alias("ticks"), F.min("trade_ts").alias("start"), F.max("trade_ts").alias("end")
    )
    found = bars.groupBy("product_id").agg(
        F.count("*").alias("bars"),
        F.avg("ticks").alias("mean_ticks"),
        F.avg(seconds_between("start", "end")).alias("mean_formation_seconds"),
    )
    found = found.select("product_id.*", "bars", "mean_ticks", "mean_formation_seconds")
    return sizes.join(found, ["product_id", "factor"], "left").select(
        "product_id",
        "factor",
        F.col("threshold").cast("long").alias("ticks_needed"),
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        "mean_ticks",
        "mean_formation_seconds",
    )
