"""Chunked prefix scans over a product's trades.

A running value per product (a signed trade count, a cumulative volume) is a prefix scan in
trade order. Computing it with one window per product puts a whole product in one task, and a
single hot product can hold a third of all trades. Instead the trades are cut into time chunks,
``(product_id, chunk)`` partitions are scanned locally in parallel, each chunk is reduced to a
summary row, the small summary table is scanned per product, and the carries are joined back.
The chunk key only has to be monotone in time, so chunk order is trade order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Default chunk length. A chunk of one product is the unit of work of the local scans: five
# minutes keep that task near a gigabyte even for a product with a third of 100 TB of trades
# over four months, while the per-product summary stays at 288 rows a day.
DEFAULT_CHUNK_SECONDS = 300

CHUNK = "_chunk"


def with_chunk(df: DataFrame, ts: str = "trade_ts", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the chunk number of column ``ts``: whole ``chunk_seconds`` periods since the epoch
    for a timestamp, or whole multiples of ``chunk_seconds`` for an integer column (floor)."""
    is_time = dict(df.dtypes)[ts] in ("timestamp", "timestamp_ntz")
    width = int(chunk_seconds * 1_000_000) if is_time else int(chunk_seconds)
    m = F.unix_micros(F.col(ts)) if is_time else F.col(ts).cast("long")
    return df.withColumn(CHUNK, ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("long"))


def chunk_window(keys: list[str], order: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def before_chunk(keys: list[str]) -> WindowSpec:
    """Summary rows of the same key in earlier chunks."""
    return Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def running(col: Column, window: WindowSpec) -> Column:
    """Inclusive running aggregate over an ordered window."""
    return col.over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def strictly_before(col: Column, window: WindowSpec) -> Column:
    return col.over(window.rowsBetween(Window.unboundedPreceding, -1))
