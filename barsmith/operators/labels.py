"""Train/test splits, forward targets and summaries of labelled bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.series import DEFAULT_BLOCK_ROWS, blocked, number_series

ORDER = ["end_time", "bar_seq"]


def temporal_split(bars: DataFrame, test_days: int = 10) -> DataFrame:
    """``split`` = 'train' before one cutoff ``max(end_time) - test_days``, else 'test'.

    The cutoff is a one-row aggregate joined to every bar (a broadcast of one row).
    """
    cutoff = bars.agg(
        (F.max("end_time") - F.make_dt_interval(F.lit(test_days))).alias("_cutoff")
    )
    return (
        bars.crossJoin(F.broadcast(cutoff))
        .withColumn("split", F.when(F.col("end_time") < F.col("_cutoff"), F.lit("train")).otherwise(F.lit("test")))
        .drop("_cutoff")
    )


def _numbered(split_bars: DataFrame) -> DataFrame:
    return number_series(split_bars, ["split", "product_id"], ORDER)


def forward_target(split_bars: DataFrame, h: int = 1) -> DataFrame:
    """``target`` = percent change of close ``h`` bars ahead and ``pct_change`` over ``h`` bars
    back, per split and product; each series' last ``h`` rows (no target) are dropped."""
    keys = ["split", "product_id"]
    u, w = blocked(_numbered(split_bars), keys, halo=h, block_rows=max(DEFAULT_BLOCK_ROWS, 4 * h), ahead=h)
    t = u.withColumns({"_c_ahead": F.lead("close", h).over(w), "_c_back": F.lag("close", h).over(w)})
    t = t.filter(~F.col("_halo") & F.col("_c_ahead").isNotNull()).drop("_halo", "_block")
    c = F.col("close")
    return t.withColumns(
        {
            "target": (F.try_divide(F.col("_c_ahead"), c) - F.lit(1.0)) * F.lit(100.0),
            "pct_change": F.when(F.col("_g") < h, F.lit(0.0)).otherwise(
                (F.try_divide(c, F.col("_c_back")) - F.lit(1.0)) * F.lit(100.0)
            ),
        }
    ).drop("_c_ahead", "_c_back", "_g")


def multi_horizon_targets(split_bars: DataFrame, horizons: list[int]) -> DataFrame:
    """``target_<h>`` for each horizon, NULL where the series has no row ``h`` ahead."""
    keys = ["split", "product_id"]
    far = max(horizons)
    u, w = blocked(_numbered(split_bars), keys, halo=0, block_rows=max(DEFAULT_BLOCK_ROWS, 4 * far), ahead=far)
    t = u.withColumns({f"_c_{h}": F.lead("close", h).over(w) for h in horizons}).filter(~F.col("_halo")).drop("_halo", "_block")
    return t.withColumns(
        {
            f"target_{h}": (F.try_divide(F.col(f"_c_{h}"), F.col("close")) - F.lit(1.0)) * F.lit(100.0)
            for h in horizons
        }
    ).drop(*[f"_c_{h}" for h in horizons], "_g")


def target_distribution(labelled: DataFrame, mark: float = 0.1) -> DataFrame:
    """Per split and product: rows, mean target, and counts below, near and above +-mark."""
    t = F.col("target")
    return labelled.groupBy("split", "product_id").agg(
        F.count("*").alias("rows"),
        F.avg(t).alias("mean_target"),
        F.count_if(t < -mark).alias("below"),
        F.count_if((t >= -mark) & (t <= mark)).alias("near"),
        F.count_if(t > mark).alias("above"),
        F.count_if(t == 0).alias("zero"),
    )


def dataset_profile(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """Per split: rows, column count and an order-free fingerprint of the rows.

    The fingerprint is the row count and the exact sum of 64-bit row hashes: equal for the same
    multiset of rows however they are ordered or partitioned.
    """
    h = F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(38,0)")
    return matrix.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.lit(len(columns)).cast("int").alias("columns"),
        F.concat_ws(":", F.count("*").cast("string"), F.sum(h).cast("string")).alias("fingerprint"),
    )
