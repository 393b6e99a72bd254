"""Column builders: exact decimal arithmetic, rounding, epoch conversions and indicators."""
