"""Replay-stable 64-bit bar ids.

``unique_id = (h(bar_type, product_id) << 40) | bar_seq`` where ``h`` is a 23-bit hash. Two bars
of one product and type differ in ``bar_seq``; bars of different products or types differ in the
prefix, which ``check_id_prefixes`` verifies over the (small, fixed) settings table before a job
runs. The id depends only on the bar's identity, so reruns give the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ_BITS = 40


def id_prefix(bar_type: Column, product_id: Column) -> Column:
    return F.xxhash64(bar_type, product_id).bitwiseAND(F.lit((1 << 23) - 1))


def bar_unique_id(bar_type: str, product_id: Column, bar_seq: Column) -> Column:
    return F.shiftleft(id_prefix(F.lit(bar_type), product_id), SEQ_BITS).bitwiseOR(bar_seq)


def check_id_prefixes(settings: DataFrame) -> None:
    """Fail when two configured (bar type, product) pairs would share an id prefix."""
    keys = settings.select("bar_type", "product_id").distinct()
    clash = (
        keys.groupBy(id_prefix(F.col("bar_type"), F.col("product_id")).alias("p"))
        .count()
        .filter("count > 1")
        .limit(1)
        .collect()
    )
    if clash:
        raise ValueError("two configured (bar type, product) pairs share an id prefix; ids would clash")


def with_bar_ids(bars: DataFrame, bar_type: str) -> DataFrame:
    return bars.withColumn("unique_id", bar_unique_id(bar_type, F.col("product_id"), F.col("bar_seq")))
