"""Limit buy and cancellation events. Orders are never filled and do not reserve cash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or
from tickloom.functions.times import format_utc_time
from tickloom.operators.first_passage import first_tick_at_or_below
from tickloom.operators.ledger import EVENT_KEY
from tickloom.operators.series import Series
from tickloom.workspace import materialize

BUY_LIMIT = "BUY_LIMIT"
CANCEL_ALL = "CANCEL_ALL"


def open_orders(order_events: DataFrame) -> DataFrame:
    """Return the limit buys that each account placed after its latest cancel-all, if any."""
    last_cancels = (
        order_events.where(F.col("type") == CANCEL_ALL)
        .groupBy("account_id")
        .agg(F.max("seq").alias("cancel"))
    )
    return (
        order_events.where(F.col("type") == BUY_LIMIT)
        .dropDuplicates(list(EVENT_KEY))
        .join(last_cancels, "account_id", "left")
        .where(F.col("cancel").isNull() | (F.col("seq") > F.col("cancel")))
        .select(
            *EVENT_KEY,
            "timestamp",
            format_utc_time("timestamp").alias("time_text"),
            "coin",
            "limit_price",
            "total_usd",
            F.try_divide(
                finite_or("total_usd", None), finite_or("limit_price", None)
            ).alias("amount"),
            F.lit("PENDING").alias("status"),
        )
    )


def limit_order_first_touch(order_events: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each limit buy, find the first valid tick at or below its limit price between placement and cancellation."""
    events = order_events.where(
        F.col("type").isin(BUY_LIMIT, CANCEL_ALL)
    ).dropDuplicates(list(EVENT_KEY))
    cancel_event = F.when(F.col("type") == CANCEL_ALL, F.struct("seq", "timestamp"))
    orders = materialize(
        Series.of(events, ["account_id"], ["seq"])
        .running({"next_cancel": (F.min, cancel_event)}, backwards=True)
        .result()
        .where(F.col("type") == BUY_LIMIT)
        .select(
            *EVENT_KEY,
            "coin",
            "timestamp",
            "limit_price",
            F.col("next_cancel.timestamp").alias("cancelled_at"),
        )
    )
    is_before_cancel = F.col("cancelled_at").isNull() | (
        F.col("touched_at") < F.col("cancelled_at")
    )
    return first_tick_at_or_below(orders, ticks, "limit_price").select(
        *EVENT_KEY,
        "coin",
        "limit_price",
        "cancelled_at",
        F.when(is_before_cancel, F.col("touched_at")).alias("touched_at"),
        F.when(is_before_cancel, F.col("touch_price")).alias("touch_price"),
    )
