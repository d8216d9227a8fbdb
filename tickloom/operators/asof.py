"""As-of join: match each row to the nearest preceding or following row of another table, with no time limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    at: str,
    order: Sequence[str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the last right row at or before its ``at``, added as the struct column ``name``.

    With ``forward``, match the first right row at or after ``at``. ``order`` sorts the right rows within each
    join key, and its first column is compared with ``at``. The struct is null for unmatched rows.

    Both sides are unioned into one series, so the join costs a sort rather than a comparison of all pairs.
    """
    value_columns = [
        column for column in right.columns if column != key and column not in order
    ]
    right_rows = right.where(
        F.col(key).isNotNull() & F.col(order[0]).isNotNull()
    ).select(
        key,
        F.col(order[0]).alias("_at"),
        F.lit(1 if forward else -1).alias("_side"),
        F.xxhash64(*order).alias("_spread"),
        F.struct(*order, *value_columns).alias(name),
    )
    left_rows = left.withColumns(
        {"_at": F.col(at), "_side": F.lit(0), "_spread": F.xxhash64(*left.columns)}
    )
    merged = Series.of(
        left_rows.unionByName(right_rows, allowMissingColumns=True),
        [key],
        ["_at", "_side", "_spread"],
    )
    matched = merged.running(
        {name: (F.min if forward else F.max, F.col(name))}, backwards=forward
    ).result()
    match = F.when(F.col(at).isNotNull(), F.col(name))
    return matched.where(F.col("_side") == 0).select(*left.columns, match.alias(name))
