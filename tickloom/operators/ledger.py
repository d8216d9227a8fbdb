"""Accounting over recorded trades. This module does not accept, reject or fill orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or, is_finite
from tickloom.functions.times import format_utc_time, utc_date
from tickloom.operators.series import Series, first_rows
from tickloom.workspace import materialize

DEFAULT_OPENING_BALANCE = 100_000.0

# Deduplication key for trades and order events, which are exported with at-least-once delivery.
EVENT_KEY = ("account_id", "seq")
HOLDING_KEY = ("account_id", "coin")

# Relative tolerance: a trade is flagged only if it exceeds a limit by more than this fraction of the trade size.
_LIMIT_TOLERANCE = 1e-9

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_valid_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated buys and sells with finite ``amount`` and ``total_usd``. Supports batch and streaming."""
    is_valid = (
        F.col("type").isin("BUY", "SELL") & is_finite("amount") & is_finite("total_usd")
    )
    return trades.where(is_valid).dropDuplicates(list(EVENT_KEY))


def opening_balance() -> Column:
    """Return the account's ``initial_balance``, or the default if it is null or non-finite."""
    return finite_or("initial_balance", DEFAULT_OPENING_BALANCE)


def coin_flow() -> Column:
    """Return a trade's signed quantity: positive for buys, negative for sells."""
    return F.when(F.col("type") == "BUY", F.col("amount")).otherwise(-F.col("amount"))


def cash_flow() -> Column:
    """Return a trade's signed cash flow in USD: negative for buys, positive for sells."""
    return F.when(F.col("type") == "BUY", -F.col("total_usd")).otherwise(
        F.col("total_usd")
    )


def positions(trades: DataFrame) -> DataFrame:
    """Compute net ``amount``, ``cash_flow``, ``trade_count`` and ``last_seq`` per account and coin. Streaming-safe."""
    return (
        distinct_valid_trades(trades)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum(coin_flow()).alias("amount"),
            F.sum(cash_flow()).alias("cash_flow"),
            F.count("*").alias("trade_count"),
            F.max("seq").alias("last_seq"),
        )
    )


def cash_balance(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's cash balance as its opening balance plus net cash flow from trades."""
    cash_flows = (
        distinct_valid_trades(trades)
        .groupBy("account_id")
        .agg(F.sum(cash_flow()).alias("cash_flow"))
    )
    balance = opening_balance() + F.coalesce("cash_flow", F.lit(0.0))
    return accounts.join(cash_flows, "account_id", "left").select(
        "account_id", balance.alias("balance")
    )


def trade_count(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count distinct valid trades per account, returning 0 for accounts with none."""
    counts = (
        distinct_valid_trades(trades)
        .groupBy("account_id")
        .agg(F.count("*").alias("trade_count"))
    )
    return (
        accounts.select("account_id")
        .join(counts, "account_id", "left")
        .fillna({"trade_count": 0})
    )


def recent_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return each account's latest ``n`` trades of any type, numbered oldest first in ``position``."""
    latest_trades = first_rows(
        trades.dropDuplicates(list(EVENT_KEY)), ["account_id"], [F.desc("seq")], n
    )
    return latest_trades.select(
        "account_id",
        F.row_number()
        .over(Window.partitionBy("account_id").orderBy("seq"))
        .alias("position"),
        "seq",
        format_utc_time("timestamp").alias("time_text"),
        "coin",
        "type",
        "amount",
        "price",
    )


def audit_ledger(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each trade with its pre-trade cash balance and position, flagging overdrawn buys and oversold sells."""

    def exceeds_limit(trade_type: str, column: str, limit: Column) -> Column:
        return (F.col("type") == trade_type) & (
            F.col(column) - limit > _LIMIT_TOLERANCE * F.abs(column)
        )

    running_totals = (
        Series.of(
            _materialize_trades(distinct_valid_trades(trades)), ["account_id"], ["seq"]
        )
        .running({"earlier_cash": (F.sum, cash_flow())}, include_current=False)
        .running(
            {"earlier_coins": (F.sum, coin_flow())},
            within=["coin"],
            include_current=False,
        )
        .result()
    )
    cash_before = opening_balance() + F.coalesce("earlier_cash", F.lit(0.0))
    position_before = F.coalesce("earlier_coins", F.lit(0.0))
    return running_totals.join(accounts, "account_id", "left").select(
        *EVENT_KEY,
        "coin",
        "type",
        cash_before.alias("cash_before"),
        position_before.alias("position_before"),
        exceeds_limit("BUY", "total_usd", cash_before).alias("overdrawn"),
        exceeds_limit("SELL", "amount", position_before).alias("oversold"),
    )


def realized_pnl(trades: DataFrame) -> DataFrame:
    """Compute realized P&L and remaining cost basis per account and coin using FIFO matching.

    The matched quantity is the smaller of the totals bought and sold. P&L is the proceeds of the earliest sells
    minus the cost of the earliest buys, each up to that quantity, which avoids joining sells to buys.
    """
    amount = F.col("amount")
    is_buy = F.col("type") == "BUY"
    lots = _materialize_trades(
        distinct_valid_trades(trades.where((amount > 0) & F.col("coin").isNotNull()))
    )
    side_amounts = {
        "bought": F.when(is_buy, amount).otherwise(0.0),
        "sold": F.when(is_buy, 0.0).otherwise(amount),
    }
    # The smaller side is fully matched. Set its unmatched amount to exactly 0 to avoid a rounding residual.
    excess = F.least(
        amount, F.greatest(F.col("queue_end") - F.col("matched_amount"), F.lit(0.0))
    )
    unmatched = F.when(is_buy == (F.col("bought") <= F.col("sold")), 0.0).otherwise(
        excess
    )
    return (
        Series.of(lots, HOLDING_KEY, ["seq"])
        .running({"queue_end": (F.sum, amount)}, within=["type"])
        .totals({name: (F.sum, quantity) for name, quantity in side_amounts.items()})
        .result()
        .withColumn("matched_amount", F.least("bought", "sold"))
        .groupBy(*HOLDING_KEY, "matched_amount")
        .agg(
            F.sum(cash_flow() * ((amount - unmatched) / amount)).alias("realized_pnl"),
            F.sum(F.when(is_buy, unmatched).otherwise(0.0)).alias("open_amount"),
            F.sum(
                F.when(is_buy, F.col("total_usd") * (unmatched / amount)).otherwise(0.0)
            ).alias("open_cost"),
        )
    )


def active_traders(trades: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct accounts per coin and date with trades, for that date and the trailing ``days`` days."""
    trailing_window = (
        Window.partitionBy("coin")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        trades.where(F.col("coin").isNotNull())
        .groupBy("coin", utc_date("timestamp").alias("date"))
        .agg(F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("sketch"))
        .select(
            "coin",
            "date",
            F.hll_sketch_estimate("sketch").alias("traders_1d"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ).alias(f"traders_{days}d"),
        )
    )


def _materialize_trades(valid_trades: DataFrame) -> DataFrame:
    """Materialize the trades so that later passes do not repeat the deduplication."""
    return materialize(
        valid_trades.select(*EVENT_KEY, "coin", "type", "amount", "total_usd")
    )
