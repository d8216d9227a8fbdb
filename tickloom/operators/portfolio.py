"""Portfolio valuation from recorded trades and cleaned ticks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import at_last_tick
from tickloom.functions.numbers import finite_or, percent_of, relative_change
from tickloom.functions.text import (
    format_dollars,
    money_text,
    percent_text,
    profit_class,
    quantity_text,
)
from tickloom.functions.times import utc_date
from tickloom.operators.asof import asof_join
from tickloom.operators.frames import union_all
from tickloom.operators.ledger import (
    EVENT_KEY,
    HOLDING_KEY,
    cash_flow,
    coin_flow,
    distinct_valid_trades,
    opening_balance,
    positions,
)
from tickloom.operators.market import latest_price, market_snapshot, latest_ticks
from tickloom.operators.orders import open_orders
from tickloom.operators.series import Series
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import broadcast_if_small, materialize

SUMMARY_COLUMNS = (
    "account_id",
    "balance",
    "holdings_value",
    "total_portfolio_value",
    "total_pnl",
    "total_pnl_pct",
)

# Net amounts below this are rounding residue from closed positions.
_DUST_THRESHOLD = 1e-9


def value_holdings(holdings: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the coin's ``latest_price`` and the market ``value`` to each holding; unpriced holdings are valued at 0."""
    value = F.coalesce(F.col("amount") * F.col("latest_price"), F.lit(0.0))
    priced_holdings = holdings.join(
        broadcast_if_small(latest_price(ticks)), "coin", "left"
    )
    return priced_holdings.select(
        *holdings.columns, "latest_price", value.alias("value")
    )


def price_trades_asof(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each distinct trade to the latest tick at or before it and convert ``total_usd`` to a coin ``quantity``."""
    return _with_market_tick(
        trades.select(*EVENT_KEY, "coin", "timestamp", "total_usd").distinct(), ticks
    ).select(
        *EVENT_KEY,
        "coin",
        "total_usd",
        F.col("tick.timestamp").alias("tick_timestamp"),
        F.col("tick.price").alias("tick_price"),
        (F.col("total_usd") / F.col("tick.price")).alias("quantity"),
    )


def trade_slippage(
    trades: DataFrame, ticks: DataFrame, off_market_threshold: float = 0.05
) -> DataFrame:
    """Summarize each account's slippage between reported trade prices and the market price at trade time.

    Slippage is positive if the account bought above or sold below the market. Reported prices are not validated on
    entry, so trades deviating by more than ``off_market_threshold`` in either direction are counted as off-market.
    Trades with a non-finite reported price are counted only in ``unpriced_trades``.
    """
    valid_trades = distinct_valid_trades(trades).withColumn(
        "price", finite_or("price", None)
    )
    matched_trades = _with_market_tick(valid_trades, ticks).where(
        F.col("tick").isNotNull()
    )
    deviation = relative_change("price", "tick.price")
    return matched_trades.groupBy("account_id").agg(
        F.count("price").alias("priced_trades"),
        F.count_if(F.col("price").isNull()).alias("unpriced_trades"),
        F.count_if(F.abs(deviation) > off_market_threshold).alias("off_market_trades"),
        F.avg(F.when(F.col("type") == "BUY", deviation).otherwise(-deviation)).alias(
            "mean_slippage"
        ),
        F.sum(coin_flow() * (F.col("price") - F.col("tick.price"))).alias(
            "slippage_usd"
        ),
    )


def portfolios(trades: DataFrame, accounts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one row per account with cash, value, PnL, ``trade_count`` and ``holdings`` (one entry per coin)."""
    holding = F.when(
        F.col("coin").isNotNull(), F.struct("coin", "amount", "latest_price", "value")
    )
    account_totals = (
        value_holdings(positions(trades), ticks)
        .groupBy("account_id")
        .agg(
            F.sum("cash_flow").alias("cash_flow"),
            F.sum("value").alias("holdings_value"),
            F.sum("trade_count").alias("trade_count"),
            F.sort_array(F.collect_list(holding)).alias("holdings"),
        )
    )
    balance = opening_balance() + F.col("cash_flow")
    total_value = balance + F.col("holdings_value")
    pnl = F.col("cash_flow") + F.col("holdings_value")

    def with_allocation(entry: Column) -> Column:
        return entry.withField("allocation", percent_of(entry["value"], total_value))

    return (
        accounts.join(account_totals, "account_id", "left")
        .fillna(0, ["cash_flow", "holdings_value", "trade_count"])
        .select(
            "account_id",
            balance.alias("balance"),
            "holdings_value",
            total_value.alias("total_portfolio_value"),
            pnl.alias("total_pnl"),
            percent_of(pnl, opening_balance()).alias("total_pnl_pct"),
            "trade_count",
            F.transform(F.coalesce("holdings", F.array()), with_allocation).alias(
                "holdings"
            ),
        )
    )


def portfolio_summary(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each account's cash balance, holdings value, total value and PnL."""
    return portfolios(trades, accounts, ticks).select(*SUMMARY_COLUMNS)


def allocation(
    trades: DataFrame,
    accounts: DataFrame,
    ticks: DataFrame,
    include_closed: bool = True,
) -> DataFrame:
    """Return each holding as a percentage of its account's total value, including cash.

    If ``include_closed`` is false, holdings with a non-positive amount are omitted but still count toward the total.
    """
    holdings = portfolios(trades, accounts, ticks).select(
        "account_id", F.inline("holdings")
    )
    return holdings if include_closed else holdings.where(F.col("amount") > 0)


def holdings_panel(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Format the coin, quantity, value and allocation of each positive holding for display."""
    return allocation(trades, accounts, ticks, include_closed=False).select(
        *HOLDING_KEY,
        F.upper("coin").alias("coin_text"),
        quantity_text("amount").alias("amount_text"),
        format_dollars("value").alias("value_text"),
        F.format_string("%.1f%%", "allocation").alias("allocation_text"),
    )


def account_panel(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each account's trade count, with its PnL and return formatted for display."""
    return portfolios(trades, accounts, ticks).select(
        "account_id",
        "trade_count",
        profit_class("total_pnl").alias("pnl_class"),
        money_text("total_pnl").alias("pnl_text"),
        percent_text("total_pnl_pct").alias("return_text"),
    )


def dashboard_header(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Format the header metrics: each coin's price, and each account's portfolio value, balance and holdings."""

    def build_metric(name: str, coin: Column, value: Column, delta: Column) -> Column:
        fields = {
            "figure": F.lit(name),
            "coin": coin,
            "value_text": value,
            "delta_text": delta,
        }
        return F.struct(
            *[field.cast("string").alias(label) for label, field in fields.items()]
        )

    def build_holding_metric(holding: Column) -> Column:
        return build_metric(
            "holdings",
            holding["coin"],
            quantity_text(holding["amount"]),
            format_dollars(holding["value"]),
        )

    # The metrics need at most the latest two ticks per coin, so materialize those to scan the full history only once.
    recent_ticks = materialize(
        latest_ticks(ticks.select(*PRICE_POINT_COLUMNS), 2).drop("age")
    )
    null_col = F.lit(None)
    price_metric = build_metric(
        "price",
        F.col("coin"),
        format_dollars("latest_price"),
        percent_text("price_change_pct"),
    )
    summary_metrics = F.array(
        build_metric(
            "portfolio_value",
            null_col,
            format_dollars("total_portfolio_value"),
            percent_text("total_pnl_pct"),
        ),
        build_metric("balance", null_col, format_dollars("balance"), null_col),
    )
    account_metrics = F.inline(
        F.concat(summary_metrics, F.transform("holdings", build_holding_metric))
    )
    metric_dfs = [
        market_snapshot(recent_ticks).select(F.inline(F.array(price_metric))),
        portfolios(trades, accounts, recent_ticks).select(
            "account_id", account_metrics
        ),
    ]
    return union_all(metric_dfs).select(
        "figure", "account_id", "coin", "value_text", "delta_text"
    )


def account_leaderboard(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame, decimals: int = 4
) -> DataFrame:
    """Rank all accounts with trades by return. Returns that are equal when rounded to ``decimals`` share a rank."""
    returns = (
        portfolios(trades, accounts, ticks)
        .where(F.col("trade_count") > 0)
        .select("account_id", F.col("total_pnl_pct").alias("return_pct"))
        .withColumn("shortfall", 0.0 - F.round("return_pct", decimals))
    )
    leaderboard = Series.of(
        materialize(returns), key=[], order=["shortfall", "account_id"]
    )
    rank_key = F.struct("shortfall", (-F.col("position")).alias("lead"))
    ranked = (
        leaderboard.numbered()
        .sized("accounts")
        .pin()
        .running({"tie": (F.max, rank_key)})
        .result()
    )
    rank = -F.col("tie.lead")
    return ranked.select(
        "account_id",
        "return_pct",
        rank.alias("rank"),
        (rank / F.col("accounts")).alias("top_share"),
    )


def coin_exposure(
    trades: DataFrame, order_events: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each coin's total holdings across accounts, the largest holder's share and open limit buy totals."""
    holding_totals = (
        positions(trades.where(F.col("coin").isNotNull()))
        .where(F.col("amount") > _DUST_THRESHOLD)
        .groupBy("coin")
        .agg(
            F.count("*").alias("holders"),
            F.sum("amount").alias("amount"),
            F.max("amount").alias("largest"),
        )
    )
    open_order_totals = (
        open_orders(order_events)
        .where(F.col("coin").isNotNull())
        .groupBy("coin")
        .agg(
            F.count("*").alias("open_orders"),
            F.sum(finite_or("total_usd", 0.0)).alias("open_usd"),
        )
    )
    return (
        value_holdings(holding_totals, ticks)
        .join(open_order_totals, "coin", "full")
        .select(
            "coin",
            "holders",
            F.col("amount").alias("held_amount"),
            F.col("value").alias("held_value"),
            (F.col("largest") / F.col("amount")).alias("top_holder_share"),
            "open_orders",
            "open_usd",
        )
        .fillna(0, ["holders", "held_amount", "held_value", "open_orders", "open_usd"])
    )


def daily_equity(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each account's end-of-day cash, holdings value and PnL from ``start`` to ``end``.

    An account's equity curve begins on the day of its first trade. Holdings are valued at each day's last known price.
    """

    def bucket_by_date(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "date", F.greatest(utc_date("timestamp"), F.lit(start))
        ).where(F.col("date") <= end)

    def forward_fill(changes: DataFrame, key: tuple[str, ...]) -> DataFrame:
        valid_to = F.coalesce(
            F.date_sub(
                F.lead("date").over(Window.partitionBy(*key).orderBy("date")), 1
            ),
            F.lit(end),
        )
        return changes.withColumn("until", valid_to).withColumn(
            "date", F.explode(F.sequence("date", "until"))
        )

    cumulative_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    holdings = (
        bucket_by_date(distinct_valid_trades(trades))
        .groupBy(*HOLDING_KEY, "date")
        .agg(F.sum(coin_flow()).alias("amount"), F.sum(cash_flow()).alias("cash_flow"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("amount", "cash_flow")
            }
        )
    )
    daily_closes = (
        bucket_by_date(ticks)
        .groupBy("coin", "date")
        .agg(at_last_tick("price").alias("close"))
    )
    value = F.col("amount") * F.coalesce("close", F.lit(0.0))
    cash = opening_balance() + F.col("cash_flow")
    return (
        forward_fill(holdings, HOLDING_KEY)
        .join(
            broadcast_if_small(forward_fill(daily_closes, ("coin",))),
            ["coin", "date"],
            "left",
        )
        .groupBy("account_id", "date")
        .agg(
            F.sum("cash_flow").alias("cash_flow"), F.sum(value).alias("holdings_value")
        )
        .join(accounts, "account_id")
        .select(
            "account_id",
            "date",
            cash.alias("cash"),
            "holdings_value",
            (cash + F.col("holdings_value")).alias("total_value"),
            (F.col("cash_flow") + F.col("holdings_value")).alias("total_pnl"),
        )
    )


def _with_market_tick(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    price_points = ticks.select(*PRICE_POINT_COLUMNS)
    return asof_join(
        materialize(trades),
        price_points,
        key="coin",
        at="timestamp",
        order=TICK_ORDER,
        name="tick",
    )
