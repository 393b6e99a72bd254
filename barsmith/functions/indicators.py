"""Indicator column builders over a product's bars in ``(end_time, bar_seq)`` order.

Every builder takes the ordered window ``w`` of the bar's series and the 0-based row number
``i`` within the series, and returns a Column. Warm-up rules at the start of a series follow the
definitions below exactly (they are not the textbook ones in several places):

* ``pct_change``: ``(c[i]/c[i-n] - 1) * 100``, 0 for ``i < n``, NULL when ``c[i-n]`` is 0.
* ``log_return_n``: ``ln(c[i] / c[max(0, i-n)])``, NULL when a close involved is not positive.
* ``momentum_n``: ``c[i] - c[max(0, i-n)]``.
* ``volatility_n``: sample standard deviation of ``pct_change`` over rows ``max(1, i-n+1)..i``
  (row 0 never counts), 0 for ``i < 2`` and with fewer than two known values.
* ``moving_avg_w``: mean close over rows ``max(0, i-w+1)..i``.
* ``skewness`` / ``kurtosis``: bias-corrected sample skewness and excess kurtosis of
  ``log_return_1`` over the last ``w`` rows; skewness is 0 with fewer than 3 rows or no spread;
  kurtosis is 3 with fewer than 4 rows and 0 with no spread.
* ``rsi_n`` and ``ema_w`` are recursive; see ``barsmith.functions.recursive``.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F



def pct_change(w: WindowSpec, i: Column, n: int = 1) -> Column:
    prev = F.lag(F.col("close"), n).over(w)
    return F.when(i < n, F.lit(0.0)).otherwise((F.try_divide(F.col("close"), prev) - F.lit(1.0)) * F.lit(100.0))


def log_return(w: WindowSpec, i: Column, n: int = 1) -> Column:
    base = F.first(F.col("close")).over(w.rowsBetween(-n, 0))
    ok = (F.col("close") > 0) & (base > 0)
    return F.when(ok, F.log(F.col("close") / base))


def momentum(w: WindowSpec, i: Column, n: int = 14) -> Column:
    return F.col("close") - F.first(F.col("close")).over(w.rowsBetween(-n, 0))


def volatility(w: WindowSpec, i: Column, pct: Column, n: int = 14) -> Column:
    sd = F.stddev_samp(F.when(i > 0, pct)).over(w.rowsBetween(1 - n, 0))
    return F.when(i < 2, F.lit(0.0)).otherwise(F.coalesce(sd, F.lit(0.0)))


def moving_average(w: WindowSpec, i: Column, n: int = 3) -> Column:
    return F.avg(F.col("close")).over(w.rowsBetween(1 - n, 0))


def cumulative_price_change() -> Column:
    return F.try_divide(F.col("close") - F.col("open"), F.col("open"))


def high_low_pct() -> Column:
    return F.try_divide(F.col("high") - F.col("low"), F.col("low"))


def average_trade_size() -> Column:
    return F.try_divide(F.col("volume"), F.abs(F.col("tick_imbalance")).cast("double"))


def adi() -> Column:
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    return ((c - lo) - (h - c)) * v / (h - lo + F.lit(0.00001))


def rolling_skewness(w: WindowSpec, x: Column, n: int = 10) -> Column:
    frame = w.rowsBetween(1 - n, 0)
    m = F.count(x).over(frame).cast("double")
    g1 = F.skewness(x).over(frame)
    corrected = g1 * F.sqrt(m * (m - 1)) / (m - 2)
    return F.when(m < 3, F.lit(0.0)).otherwise(F.coalesce(corrected, F.lit(0.0)))


def rolling_kurtosis(w: WindowSpec, x: Column, n: int = 10) -> Column:
    frame = w.rowsBetween(1 - n, 0)
    m = F.count(x).over(frame).cast("double")
    g2 = F.kurtosis(x).over(frame)
    corrected = ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3))
    return F.when(m < 4, F.lit(3.0)).otherwise(F.coalesce(corrected, F.lit(0.0)))


def temporal_columns() -> dict[str, Column]:
    """Calendar parts of ``end_time`` in UTC; weekday is 0 for Monday."""
    t = F.col("end_time")
    return {
        "weekday": F.weekday(t).cast("int"),
        "month_day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
        "minute": F.minute(t).cast("int"),
    }
