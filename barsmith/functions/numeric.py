"""Exact arithmetic helpers.

Casting a double to DECIMAL keeps its shortest decimal spelling, so sums and products of decimals are
exact and do not depend on the order in which partitions are combined. Rounding is half to even.

Most prices and volumes have at most eight decimals and ten digits before them, for which Spark
computes with plain integers. The sums below take those as they are, and the few others in wider parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT = "decimal(18,8)"
#: Values from here on are summed as doubles: no decimal of Spark's holds both their digits and small ones.
_LARGEST = 1e12

#: Type of running volumes, and of one volume in them: 18 decimals, and sums up to 10**18. Spark drops a
#: decimal from the sum of two values of 38 digits, so sums leave room for one more digit on each of two additions.
EXACT_SUM = "decimal(36,18)"
EXACT = "decimal(34,18)"


def exact(col: Column | str) -> Column:
    """A double as an exact decimal (its shortest decimal spelling)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def exact_sum(name: str, *factors: str) -> list[Column]:
    """Aggregates whose columns, all named after ``name``, hold the exact sum of a column or of the product of two."""
    short = [F.col(f).try_cast(_SHORT) for f in factors]
    is_short, is_wide = F.lit(True), F.lit(True)
    for f, s in zip(factors, short):
        is_short &= F.coalesce(s.cast("double") == F.col(f), F.lit(False))
        is_wide &= F.abs(f) < _LARGEST
    wide = [F.col(f).try_cast("decimal(31,18)") for f in factors]
    # Whole numbers and fractions apart, products keep all digits.
    whole = [F.when(w < 0, F.ceil(w)).otherwise(F.floor(w)).cast("decimal(13,0)") for w in wide]
    parts = [(n, (w - n).cast("decimal(18,18)")) for w, n in zip(wide, whole)]
    if len(factors) == 1:
        products = {"short": short[0], "whole": parts[0][0], "mixed": parts[0][1]}
        plain = F.col(factors[0])
    else:
        (a, b), (c, d) = parts
        products = {"short": short[0] * short[1], "whole": a * c, "mixed": a * d + b * c, "small": (b * d).cast("decimal(28,26)")}
        plain = F.col(factors[0]) * F.col(factors[1])
    sums = [F.sum(F.when(is_short if part == "short" else ~is_short & is_wide, value)).alias(f"{name}_{part}") for part, value in products.items()]
    return [*sums, F.sum(F.when(~is_short & ~is_wide, plain)).alias(f"{name}_plain")]


def _parts(name: str, product: bool) -> list[str]:
    return [f"{name}_{part}" for part in ("short", "whole", "mixed", *["small"] * product, "plain")]


def add_sums(name: str, product: bool = False) -> list[Column]:
    """Aggregates that add up the columns of ``exact_sum`` over partial results."""
    return [F.sum(part).alias(part) for part in _parts(name, product)]


def rounded_sum(name: str, product: bool = False) -> Column:
    """The sum held by the columns of ``exact_sum``, rounded half to even to four decimals, as a double.

    Beyond 10**20, where doubles have no decimals left, its last digit may differ.
    """
    *exact_parts, plain = _parts(name, product)
    kinds = {"short": "decimal(36,16)", "whole": "decimal(20,0)", "mixed": "decimal(36,18)", "small": "decimal(36,18)"}
    total, rough = F.lit(0).cast("decimal(36,18)"), F.coalesce(plain, F.lit(0.0))
    for part in exact_parts:
        value = F.coalesce(part, F.lit(0))
        total = (total + value.try_cast(kinds[part.rsplit("_", 1)[1]])).try_cast("decimal(36,16)")
        rough = rough + value.cast("double")
    return F.when(F.col(plain).isNull() & total.isNotNull(), round4(total)).otherwise(F.bround(rough, 4))


def round4(col: Column) -> Column:
    """Round half to even to four decimals and return a double."""
    return F.bround(col, 4).cast("double")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two integers as a decimal with 18 fractional digits.

    Rounding that to four places matches rounding the exact fraction for any denominator
    below 10**14, because no fraction with such a denominator lies within 1e-18 of a tie
    without being one.
    """
    return numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")


def micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds as a double, from whole microseconds (not rounded)."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds as an exact decimal."""
    return (micros(end) - micros(start)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
