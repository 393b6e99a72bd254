"""Row numbers, offsets and sliding frames over ordered series without one task per series.

A series is the rows sharing ``keys`` (for example one product), ordered by a time column and a
tie-break. ``number_series`` gives each row its 0-based position ``_g`` with a chunked prefix
scan; ``shift`` reads the value ``n`` rows later or earlier through an equi-join on ``_g``; and
``blocked`` prepares ``(series, block)`` partitions with a halo of earlier rows for sliding
frames. All three keep every task bounded by a chunk or block, whatever the series length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.operators.scan import CHUNK, before_chunk, chunk_window, with_chunk
from barsmith.session import materialize

SERIES_CHUNK_SECONDS = 86_400
DEFAULT_BLOCK_ROWS = 32_768


def number_series(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    running_sums: dict[str, Column] | None = None,
    chunk_seconds: int = SERIES_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``_g``, the 0-based row number within each series, ordered by ``order``.

    ``order[0]`` (a timestamp, or an integer such as a page number) defines the chunks: periods
    of ``chunk_seconds`` or runs of ``chunk_seconds`` consecutive integers. Each
    ``running_sums`` entry adds an inclusive running sum of that expression over the series,
    under the given name.
    """
    running_sums = running_sums or {}
    t = with_chunk(df, order[0], chunk_seconds)
    # The rows feed both the chunk summary and the local numbering: shuffle and write them once.
    t = materialize(t.repartition(*keys, CHUNK))
    wc = chunk_window(keys, order)
    inclusive = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumns(
        {"_r": F.row_number().over(wc), **{f"_run_{k}": F.sum(v).over(inclusive) for k, v in running_sums.items()}}
    )
    sums = t.groupBy(*keys, CHUNK).agg(
        F.count("*").alias("_n"), *[F.sum(v).alias(f"_tot_{k}") for k, v in running_sums.items()]
    )
    wp = before_chunk(keys)
    sums = sums.select(
        *keys,
        CHUNK,
        F.coalesce(F.sum("_n").over(wp), F.lit(0)).cast("long").alias("_g0"),
        *[F.sum(f"_tot_{k}").over(wp).alias(f"_pre_{k}") for k in running_sums],
    )
    t = t.join(sums, [*keys, CHUNK], "inner")
    out = t.withColumn("_g", F.col("_g0") + F.col("_r") - 1)
    for k in running_sums:
        out = out.withColumn(k, F.coalesce(F.col(f"_pre_{k}"), F.lit(0)) + F.col(f"_run_{k}"))
    drop = ["_r", "_g0", CHUNK] + [f"_run_{k}" for k in running_sums] + [f"_pre_{k}" for k in running_sums]
    return out.drop(*drop)


def shift(numbered: DataFrame, keys: list[str], columns: dict[str, str], n: int) -> DataFrame:
    """Add ``columns`` (new name -> source column) read ``n`` rows later (``n > 0``) or earlier
    (``n < 0``) in the series; NULL where that row does not exist. Needs ``_g``."""
    other = numbered.select(
        *keys, (F.col("_g") - F.lit(n)).alias("_g"), *[F.col(src).alias(dst) for dst, src in columns.items()]
    )
    return numbered.join(other, [*keys, "_g"], "left")


def blocked(
    numbered: DataFrame, keys: list[str], halo: int, block_rows: int = DEFAULT_BLOCK_ROWS, ahead: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Rows with ``_block`` and ``_halo``: every block also holds copies of the ``halo`` rows
    before it and of the ``ahead`` rows after it, flagged ``_halo = true``. Returns the rows and the
    window over ``(series, block)`` ordered by ``_g``; a frame that reaches at most so far back and
    ahead is complete for every non-halo row."""
    if block_rows <= max(halo, ahead):
        raise ValueError(f"block_rows ({block_rows}) must exceed the halo ({max(halo, ahead)})")
    t = numbered.withColumn("_block", F.floor(F.col("_g") / F.lit(block_rows)).cast("long"))
    last_target = F.floor((F.col("_g") + F.lit(halo)) / F.lit(block_rows)).cast("long")
    first_target = F.greatest(F.floor((F.col("_g") - F.lit(ahead)) / F.lit(block_rows)), F.lit(0)).cast("long")
    targets = F.array_remove(F.sequence(first_target, last_target), F.col("_block"))
    copies = (
        t.filter(last_target > first_target)
        .withColumn("_block", F.explode(targets))
        .withColumn("_halo", F.lit(True))
    )
    u = t.withColumn("_halo", F.lit(False)).unionByName(copies)
    return u, Window.partitionBy(*keys, "_block").orderBy("_g")
