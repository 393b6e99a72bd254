"""Recursive indicators (EMA and RSI), evaluated on pandas slices of one series.

These run inside Python workers, so the module depends only on NumPy and pandas and is
pickled by value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from barsmith.session import ship_by_value

ship_by_value(__name__)

def _smoothed(values: np.ndarray, before: float | None, alpha: float) -> np.ndarray:
    """``y = y + (x - y) * alpha`` along ``values``, from ``before`` or else from the first value."""
    known = [] if before is None else [before]
    return pd.Series(np.concatenate((known, values))).ewm(alpha=alpha, adjust=False).mean().to_numpy()[len(known) :]


def ema_values(close: np.ndarray, start_index: int, w: int = 10) -> np.ndarray:
    """EMA of a series slice whose first element has series row number ``start_index``.

    For row numbers below ``w`` the value is the plain mean of the closes so far; afterwards
    ``e = e + (c - e) * 2 / (w + 1)``. A slice that does not start at row 0 starts from its first
    close: the weight of that guess decays as ``(1 - 2/(w+1))**k`` and is below double precision
    after ``halo_rows`` rows, which is how the chunked evaluation uses it.
    """
    warm = min(max(w - start_index, 0), len(close))
    means = np.cumsum(close[:warm]) / np.arange(1, warm + 1)
    return np.concatenate((means, _smoothed(close[warm:], means[-1] if warm else None, 2.0 / (w + 1))))


def rsi_values(close: np.ndarray, start_index: int, n: int = 14) -> np.ndarray:
    """RSI with 50 for row numbers below ``min(7, n)``, simple means of gains and losses up to
    row ``n`` and Wilder smoothing after it; 0 when gains and losses are both zero."""
    change = np.diff(close, prepend=close[:1])
    first = min(n + 1, len(close)) if start_index == 0 else 0
    sides = []
    for side in (np.maximum(change, 0.0), np.maximum(-change, 0.0)):
        means = np.cumsum(side[:first]) / np.maximum(np.arange(first), 1)
        sides.append(np.concatenate((means, _smoothed(side[first:], means[-1] if first else None, 1.0 / n))))
    gain, both = sides[0], sides[0] + sides[1]
    out = 100.0 * np.divide(gain, both, out=np.zeros(len(close)), where=both != 0)
    out[: max(min(7, n) - start_index, 0)] = 50.0
    return out


def halo_rows(ema_windows: list[int], rsi_periods: list[int], lookback: int = 15) -> int:
    """Rows of history a chunk needs so that recursive values match a full-series pass to
    double precision (the starting guess's weight falls below 1e-18) and every sliding frame
    is complete."""
    need = [lookback]
    decays = [1.0 - 2.0 / (w + 1) for w in ema_windows] + [(n - 1) / n for n in rsi_periods]
    for decay in decays:
        if 0 < decay < 1:
            need.append(math.ceil(math.log(1e-18) / math.log(decay)))
    return max(need)


def recursive_indicators(
    pdf: pd.DataFrame, ema_windows: list[int], rsi_periods: list[int]
) -> pd.DataFrame:
    """Add ``ema_<w>`` and ``rsi_<n>`` to one chunk (sorted by ``_g``) and drop halo rows."""
    pdf = pdf.sort_values("_g", kind="stable")
    close = pdf["close"].to_numpy(dtype="float64")
    start = int(pdf["_g"].iloc[0]) if len(pdf) else 0
    for w in ema_windows:
        pdf[f"ema_{w}"] = ema_values(close, start, w)
    for n in rsi_periods:
        pdf[f"rsi_{n}"] = rsi_values(close, start, n)
    return pdf[~pdf["_halo"]]


def recursive_kernel(ema_windows: list[int], rsi_periods: list[int]):
    """A grouped-map function adding the given EMA and RSI columns to one chunk."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return recursive_indicators(pdf, ema_windows, rsi_periods)

    return kernel
