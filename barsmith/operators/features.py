"""The feature matrix: bars plus indicators, computed chunk-parallel per series.

A series is one product's bars (or one product within one split) in ``(end_time, bar_seq)``
order. Running one window per series would put a whole product in one task. Instead:

1. Bars are cut into day chunks; a per-chunk count and prefix scan over the small summary gives
   every bar its 0-based row number ``_g`` in its series, and running sums for ``vwap``.
2. Rows are grouped into blocks of ``block_rows`` consecutive row numbers. Each block also gets
   copies of the ``halo`` rows before it, enough history for every sliding frame and for the
   recursive indicators to forget their starting guess to double precision.
3. Sliding-frame indicators are native window functions over ``(series, block)`` partitions;
   EMA and RSI run in one Arrow-batched pandas pass over the same partitions, which also drops
   the halo copies. No stage holds more than one block of one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import indicators as ind
from barsmith.functions import recursive as rec
from barsmith.operators.series import blocked, number_series
from barsmith.sources.tables import STORED_BAR_COLUMNS

# The default feature spec, in order; a feature listed with several parameter sets is added
# once for each.
DEFAULT_FEATURE_SPEC: list[tuple[str, dict]] = [
    ("temporal_features", {}),
    ("pct_change", {"n_bars": 1}),
    ("log_return", {"n_bars": 1}),
    ("log_return", {"n_bars": 5}),
    ("rsi", {"period": 14}),
    ("momentum", {"period": 14}),
    ("volatility", {"period": 14}),
    ("cumulative_price_change", {}),
    ("high_low_pct", {}),
    ("vwap", {}),
    ("average_trade_size", {}),
    ("adi", {}),
    ("moving_average", {"window": 3}),
    ("ema", {"window": 10}),
    ("rolling_skewness", {"window": 10}),
    ("rolling_kurtosis", {"window": 10}),
]

# Calendar parts, all of which are added unless the spec names some in ``parts``.
CALENDAR_PARTS = ["weekday", "month_day", "hour", "minute"]
FEATURE_COLUMNS = [
    *CALENDAR_PARTS, "pct_change", "log_return_1", "log_return_5",
    "rsi_14", "momentum_14", "volatility_14", "cumulative_price_change", "high_low_pct", "vwap",
    "average_trade_size", "adi", "moving_avg_3", "ema_10", "skewness", "kurtosis",
]
FEATURE_MATRIX_COLUMNS = STORED_BAR_COLUMNS + FEATURE_COLUMNS

KNOWN_FEATURES = {name for name, _ in DEFAULT_FEATURE_SPEC}
BAR_CHUNK_SECONDS = 86_400
DEFAULT_BLOCK_ROWS = 32_768


def feature_names(spec: list[tuple[str, dict]]) -> list[str]:
    """Output column names of a spec, in order."""
    names: list[str] = []
    for name, p in spec:
        if name not in KNOWN_FEATURES:
            raise ValueError(f"unknown feature {name!r}")
        if name == "temporal_features":
            names += p.get("parts", CALENDAR_PARTS)
        elif name == "pct_change":
            names.append("pct_change")
        elif name == "log_return":
            names.append(f"log_return_{p.get('n_bars', 1)}")
        elif name == "rsi":
            names.append(f"rsi_{p.get('period', 14)}")
        elif name == "momentum":
            names.append(f"momentum_{p.get('period', 14)}")
        elif name == "volatility":
            names.append(f"volatility_{p.get('period', 14)}")
        elif name == "moving_average":
            names.append(f"moving_avg_{p.get('window', 3)}")
        elif name == "ema":
            names.append(f"ema_{p.get('window', 10)}")
        elif name == "rolling_skewness":
            names.append("skewness")
        elif name == "rolling_kurtosis":
            names.append("kurtosis")
        else:
            names.append(name)
    return names


def _lookback(spec: list[tuple[str, dict]]) -> int:
    rows = [15]
    for name, p in spec:
        rows.append(int(p.get("n_bars", 0)) + 1)
        rows.append(int(p.get("period", 0)) + 1)
        rows.append(int(p.get("window", 0)) + 1)
    return max(rows)


def number_rows(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_g`` (0-based row number in the series) and the running ``vwap``."""
    t = number_series(
        bars,
        keys,
        ["end_time", "bar_seq"],
        {"_cv": F.col("close") * F.col("volume"), "_sv": F.col("volume")},
        BAR_CHUNK_SECONDS,
    )
    return t.withColumn("vwap", F.try_divide(F.col("_cv"), F.col("_sv"))).drop("_cv", "_sv")


def add_features(
    bars: DataFrame,
    keys: list[str] | None = None,
    spec: list[tuple[str, dict]] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    short_series: bool = False,
) -> DataFrame:
    """``bars`` with the spec's feature columns appended, one output row per input row.

    ``short_series`` declares that every series is small and bounded (such as a product's
    latest bars in the online table); the rows are then numbered with one window per series
    instead of the chunked scan and halo blocks.
    """
    keys = keys or ["product_id"]
    spec = spec if spec is not None else DEFAULT_FEATURE_SPEC
    names = feature_names(spec)
    ema_windows = [int(p.get("window", 10)) for n, p in spec if n == "ema"]
    rsi_periods = [int(p.get("period", 14)) for n, p in spec if n == "rsi"]
    halo = rec.halo_rows(ema_windows, rsi_periods, _lookback(spec))
    # A block must start past the warm-up of every recursive indicator.
    if block_rows <= halo + _lookback(spec):
        raise ValueError(f"block_rows must exceed {halo + _lookback(spec)}")

    base_cols = bars.columns
    by_row = {"cumulative_price_change": ind.cumulative_price_change, "high_low_pct": ind.high_low_pct,
              "average_trade_size": ind.average_trade_size, "adi": ind.adi}
    if all(name in by_row or name == "temporal_features" for name, _ in spec):
        # Each bar's features are its own: no order, no shuffle.
        own = {**{n: by_row[n]() for n, _ in spec if n in by_row}, **ind.temporal_columns()}
        return bars.select(*base_cols, *[own[c].alias(c) for c in names if c not in base_cols])
    if short_series:
        ws = Window.partitionBy(*keys).orderBy("end_time", "bar_seq")
        upto = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cv = F.sum(F.col("close") * F.col("volume")).over(upto)
        u = bars.withColumns(
            {
                "_g": F.row_number().over(ws) - 1,
                "vwap": F.try_divide(cv, F.sum("volume").over(upto)),
                "_block": F.lit(0).cast("long"),
                "_halo": F.lit(False),
            }
        )
        w = Window.partitionBy(*keys, "_block").orderBy("_g")
    else:
        u, w = blocked(number_rows(bars, keys), keys, halo, block_rows)
    i = F.col("_g")
    cols: dict = {}
    for name, p in spec:
        if name == "temporal_features":
            parts = ind.temporal_columns()
            cols.update({c: parts[c] for c in p.get("parts", CALENDAR_PARTS)})
        elif name == "pct_change":
            cols["pct_change"] = ind.pct_change(w, i, int(p.get("n_bars", 1)))
        elif name == "log_return":
            n = int(p.get("n_bars", 1))
            cols[f"log_return_{n}"] = ind.log_return(w, i, n)
        elif name == "momentum":
            n = int(p.get("period", 14))
            cols[f"momentum_{n}"] = ind.momentum(w, i, n)
        elif name == "cumulative_price_change":
            cols[name] = ind.cumulative_price_change()
        elif name == "high_low_pct":
            cols[name] = ind.high_low_pct()
        elif name == "average_trade_size":
            cols[name] = ind.average_trade_size()
        elif name == "adi":
            cols[name] = ind.adi()
        elif name == "moving_average":
            n = int(p.get("window", 3))
            cols[f"moving_avg_{n}"] = ind.moving_average(w, i, n)
    u = u.withColumns(cols)
    # Features defined on other features.
    second: dict = {}
    for name, p in spec:
        if name == "volatility":
            n = int(p.get("period", 14))
            pct = F.col("pct_change") if "pct_change" in u.columns else ind.pct_change(w, i, 1)
            second[f"volatility_{n}"] = ind.volatility(w, i, pct, n)
        elif name in ("rolling_skewness", "rolling_kurtosis"):
            n = int(p.get("window", 10))
            x = F.col("log_return_1") if "log_return_1" in u.columns else ind.log_return(w, i, 1)
            builder = ind.rolling_skewness if name == "rolling_skewness" else ind.rolling_kurtosis
            second["skewness" if name == "rolling_skewness" else "kurtosis"] = builder(w, x, n)
    if second:
        u = u.withColumns(second)

    if not ema_windows and not rsi_periods:
        result = u.filter(~F.col("_halo"))
        if "vwap" not in names:
            result = result.drop("vwap")
        return result.select(*base_cols, *[c for c in names if c not in base_cols])

    out_fields = list(u.schema.fields)
    for n in ema_windows:
        out_fields.append(T.StructField(f"ema_{n}", T.DoubleType(), True))
    for n in rsi_periods:
        out_fields.append(T.StructField(f"rsi_{n}", T.DoubleType(), True))
    schema = T.StructType(out_fields)

    recursive = rec.recursive_kernel(ema_windows, rsi_periods)
    # The grouping keys equal the window partitioning, so this reuses its shuffle.
    result = u.groupBy(*keys, "_block").applyInPandas(recursive, schema)
    if "vwap" not in names:
        result = result.drop("vwap")
    return result.select(*base_cols, *[c for c in names if c not in base_cols])


def feature_skew(
    served: DataFrame, trained: DataFrame, features: list[str] = FEATURE_COLUMNS, tolerance: float = 1e-6
) -> DataFrame:
    """One row per served bar and feature: its value when served and in training data, and
    whether they differ by more than ``tolerance`` of the larger one. Bars that only one side
    has are left out."""
    both = served.alias("s").join(trained.alias("t"), ["product_id", "start_time"])
    values = [
        F.struct(F.lit(c).alias("feature"), F.col(f"s.{c}").cast("double").alias("served"), F.col(f"t.{c}").cast("double").alias("trained"))
        for c in features
    ]
    scale = F.greatest(F.abs("served"), F.abs("trained"))
    return both.select("product_id", F.inline(F.array(*values))).withColumn(
        "differs", F.abs(F.col("served") - F.col("trained")) > tolerance * scale
    )


def feature_matrix(offline: DataFrame, keys: list[str] | None = None, **kw) -> DataFrame:
    """Stored bars with all default features; rows holding any NULL are dropped afterwards."""
    keys = keys or ["product_id"]
    extra = [k for k in keys if k != "product_id"]
    feats = add_features(offline, keys, **kw)
    return feats.select(*extra, *FEATURE_MATRIX_COLUMNS).na.drop()


def volume_bar_features(bars: DataFrame) -> DataFrame:
    """Volume bars with every default feature that they can carry.

    They have no tick imbalance, so no average trade size either. Rows holding any NULL (after a price
    of 0, for example) are dropped at the end, so they still count in their neighbours' windows.
    """
    spec = [(name, p) for name, p in DEFAULT_FEATURE_SPEC if name != "average_trade_size"]
    epochs = {f"{end}_timestamp_unix": F.unix_millis(f"{end}_time") for end in ("start", "end")}
    return add_features(bars.withColumns(epochs), ["product_id"], spec).na.drop()
