"""Arithmetic and statistics that tolerate nulls, NaN, infinities and constant input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column

_DECIMAL_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def is_finite(value: ColumnLike) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    value = as_column(value)
    # Spark orders NaN above infinity, so the upper bound rejects it too.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_valid_price(price: ColumnLike) -> Column:
    """Return true if ``price`` is finite and positive, otherwise false."""
    price = as_column(price)
    return price.isNotNull() & (price > 0.0) & (price < math.inf)


def finite_or(value: ColumnLike, default: float | None) -> Column:
    """Return ``value`` if it is finite, otherwise ``default``."""
    return F.when(is_finite(value), as_column(value)).otherwise(default)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if invalid. A plain cast would also accept ``1.5d``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def relative_change(value: ColumnLike, base: ColumnLike) -> Column:
    """Return the change from ``base`` to ``value`` as a fraction: 0.10 means 10%."""
    return F.try_divide(as_column(value) - as_column(base), base)


def percent_of(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is not positive."""
    total = as_column(total)
    return F.when(total > 0, as_column(part) / total * 100).otherwise(0.0)


def has_variation(value: ColumnLike, tolerance: float = 0.0) -> Column:
    """Aggregate function: return whether the range of the values exceeds ``tolerance``.

    Variance is unreliable here: merging partial aggregates of a constant column introduces floating-point error.
    """
    return F.max(value) - F.min(value) > tolerance


def mask_incomplete_pairs(x: ColumnLike, y: ColumnLike) -> tuple[Column, Column]:
    """Return ``x`` and ``y`` with both set to null wherever either is null."""
    x, y = as_column(x), as_column(y)
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def correlation(x: ColumnLike, y: ColumnLike, tolerance: float = 0.0) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    x, y = mask_incomplete_pairs(x, y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x, tolerance) & has_variation(y, tolerance), corr)


def percentiles(value: ColumnLike, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentiles ``p01``, ``p50``, ... from one mergeable sketch, with rank error within 0.01%."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], 10_000
    )
    return [
        estimates[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]


def clamp(value: ColumnLike, bound: float) -> Column:
    """Clamp ``value`` to ``[-bound, bound]``, preserving nulls."""
    value = as_column(value)
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
