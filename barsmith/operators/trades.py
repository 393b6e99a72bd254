"""Trade validation, product normalisation and bar-size lookup.

A trade message is identified by its ``seq``; re-reads of an offset range repeat identical rows,
so one row per ``seq`` is kept. A trade is valid when all six fields are present, the side is
exactly ``buy`` or ``sell`` and the raw symbol is listed in the symbol map (case, spaces and
separators count). Prices and volumes are not sign-checked here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TRADE_FIELDS = ["product_id", "side", "price", "volume", "trade_ts", "exchange"]
BAR_TYPES = ("tick imbalance", "volume", "time")


def reject_reason(symbol_known: Column) -> Column:
    """The first failing rule of a trade row, or NULL when it is valid."""
    missing = F.lit(False)
    for name in TRADE_FIELDS:
        missing = missing | F.col(name).isNull()
    return (
        F.when(missing, F.lit("missing_field"))
        .when(~F.col("side").isin("buy", "sell"), F.lit("invalid_side"))
        .when(~symbol_known, F.lit("unknown_product"))
    )


def label_trades(trades: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Every trade row with ``symbol`` (raw), canonical ``product_id`` and ``reject_reason``.

    Duplicated ``seq`` rows are not removed here; callers that need one row per message
    deduplicate on the partitioning they already shuffle on.
    """
    symbols = (
        symbol_map.select(F.col("symbol").alias("_sym"), F.col("product_id").alias("_canonical"))
    )
    joined = trades.join(symbols, trades["product_id"] == F.col("_sym"), "left")
    return joined.select(
        "seq",
        F.col("product_id").alias("symbol"),
        F.col("_canonical").alias("product_id"),
        "side",
        "price",
        "volume",
        "trade_ts",
        "exchange",
        reject_reason(F.col("_sym").isNotNull()).alias("reject_reason"),
    )


def validate_trades(trades: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with its reject reason (NULL when valid)."""
    return label_trades(trades, symbol_map).select("seq", "reject_reason").dropDuplicates(["seq"])


def split_trades(trades: DataFrame, symbol_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trades with canonical products, quarantine of rejected rows with their reason)."""
    labelled = label_trades(trades, symbol_map)
    valid = labelled.filter(F.col("reject_reason").isNull()).select(
        "seq", "product_id", "side", "price", "volume", "trade_ts", "exchange"
    )
    rejected = labelled.filter(F.col("reject_reason").isNotNull()).select(
        "seq",
        F.col("symbol").alias("product_id"),
        "side",
        "price",
        "volume",
        "trade_ts",
        "exchange",
        "reject_reason",
    )
    return valid, rejected


def normalize_product(trades: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: the raw symbol and its canonical product (NULL if unknown)."""
    return (
        label_trades(trades, symbol_map)
        .select("seq", "symbol", "product_id")
        .dropDuplicates(["seq"])
    )


def check_bar_types(settings: DataFrame) -> None:
    """Reject settings rows whose bar type is not one the library can build."""
    bad = settings.filter(~F.col("bar_type").isin(*BAR_TYPES)).select("bar_type").distinct()
    found = [r.bar_type for r in bad.limit(20).collect()]
    if found:
        raise ValueError(f"unknown bar type(s) in bar settings: {found}")


def require_columns(df: DataFrame, columns: list[str], step: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{step} needs columns {missing}, which the input lacks")


def attach_thresholds(valid: DataFrame, settings: DataFrame, bar_type: str) -> DataFrame:
    """Valid trades of products with a ``bar_type`` setting, with that ``threshold``.

    Trades of products without a setting of that type are dropped (inner join). The settings
    table has one row per product and type, so the join never multiplies trades.
    """
    chosen = (
        settings.filter(F.col("bar_type") == F.lit(bar_type))
        .select("product_id", "threshold")
        .dropDuplicates(["product_id"])
    )
    return valid.join(chosen, "product_id", "inner")
