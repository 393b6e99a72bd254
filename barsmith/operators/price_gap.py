"""Each trade beside the latest price of the same product on another exchange.

An as-of join: the reference of a trade is the last one at or before its time. Trades are cut into
time chunks as in ``barsmith.operators.scan``; a chunk finds the references inside it, and the
last one before the chunk comes from a scan over the chunks' summaries. So no task holds a whole
product, however old a reference may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import seconds_between
from barsmith.operators.scan import CHUNK, DEFAULT_CHUNK_SECONDS, before_chunk, with_chunk
from barsmith.session import materialize


def exchange_price_gap(
    trades: DataFrame, exchange: str = "Coinbase", reference: str = "Kraken", chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Valid trades of ``exchange`` with the latest trade of ``reference`` and the gap in percent.

    Of references at the same time the greatest ``seq`` counts. A trade without one keeps nulls.
    Repeated ``seq`` rows count once.
    """
    name = reference.lower()
    t = with_chunk(trades.filter(F.col("exchange").isin(exchange, reference)), "trade_ts", chunk_seconds)
    t = t.repartition("product_id", CHUNK).dropDuplicates(["product_id", CHUNK, "seq"])
    t = materialize(t.select("seq", "product_id", "trade_ts", "price", "exchange", CHUNK))
    # Structs compare field by field, so the greatest is the latest.
    found = F.when(F.col("exchange") == reference, F.struct("trade_ts", "seq", "price"))
    # The default frame of an ordered window takes in all rows of the same time.
    inside = Window.partitionBy("product_id", CHUNK).orderBy("trade_ts")
    earlier = t.groupBy("product_id", CHUNK).agg(F.max(found).alias("_last"))
    earlier = earlier.select("product_id", CHUNK, F.max("_last").over(before_chunk(["product_id"])).alias("_before"))
    t = t.withColumn("_inside", F.max(found).over(inside)).filter(F.col("exchange") == exchange)
    t = t.join(earlier, ["product_id", CHUNK]).withColumn("_ref", F.coalesce("_inside", "_before"))
    return t.select(
        "seq",
        "product_id",
        "trade_ts",
        "price",
        F.col("_ref.seq").alias(f"{name}_seq"),
        F.col("_ref.price").alias(f"{name}_price"),
        seconds_between("_ref.trade_ts", "trade_ts").alias("age_seconds"),
        ((F.try_divide("price", "_ref.price") - 1) * 100).alias("gap_pct"),
    )
