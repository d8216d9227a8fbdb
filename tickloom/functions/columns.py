"""Helpers for resolving column arguments and for first/last aggregates in tick order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def at_first_tick(value: ColumnLike) -> Column:
    """Aggregate function: return ``value`` at the earliest tick."""
    return F.min_by(value, _tick_order_key())


def at_last_tick(value: ColumnLike, condition: Column | None = None) -> Column:
    """Aggregate function: return ``value`` at the latest tick, optionally among ticks matching ``condition``."""
    return F.max_by(
        value,
        (
            _tick_order_key()
            if condition is None
            else F.when(condition, _tick_order_key())
        ),
    )


def _tick_order_key() -> Column:
    """Encode ``timestamp`` and ``seq`` as one numeric key. This allows hash aggregation; a struct forces a sort."""
    seq = F.coalesce("seq", F.lit(-(2**63))).cast("decimal(19)")
    return F.unix_micros("timestamp").cast("decimal(19)") * F.lit(Decimal(2**64)) + seq
