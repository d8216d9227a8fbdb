"""Queries on accounts, trades and orders."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.exports import export_portfolios
from tickloom.operators import ledger, orders, performance, portfolio, value_at_risk
from tickloom.plans.inputs import LAST_DAY_START, PERIOD_START, read_archived_ticks
from tickloom.sources.tables import read_table, read_tables
from tickloom.workspace import new_workspace_path


def _read_portfolio_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        *read_tables(spark, data_dir, "trades", "accounts"),
        read_archived_ticks(spark, data_dir),
    ]


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity and cash flow per account and coin."""
    return ledger.positions(read_table(spark, data_dir, "trades"))


def cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cash balance after all trades."""
    return ledger.cash_balance(*read_tables(spark, data_dir, "trades", "accounts"))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per account."""
    return ledger.trade_count(*read_tables(spark, data_dir, "trades", "accounts"))


def value_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each holding at its coin's latest price."""
    holdings = positions(spark, data_dir).select(*ledger.HOLDING_KEY, "amount")
    return portfolio.value_holdings(holdings, read_archived_ticks(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cash balance, holdings value, total value and P&L."""
    return portfolio.portfolio_summary(*_read_portfolio_inputs(spark, data_dir))


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON record per account with its holdings, and return the totals read back from the export."""
    trades, accounts, ticks = read_tables(
        spark, data_dir, "trades", "accounts", "ticks"
    )
    exported_df = export_portfolios(
        trades, accounts, ticks, new_workspace_path(spark, "portfolios")
    )
    return exported_df.select(*portfolio.SUMMARY_COLUMNS)


def dashboard_account_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's trade count, with its P&L and return formatted for display."""
    return portfolio.account_panel(*_read_portfolio_inputs(spark, data_dir))


def dashboard_holdings_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's open holdings for display."""
    return portfolio.holdings_panel(*_read_portfolio_inputs(spark, data_dir))


def dashboard_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dashboard header metrics for each coin and account."""
    return portfolio.dashboard_header(*_read_portfolio_inputs(spark, data_dir))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-hour 95% value at risk and expected shortfall."""
    trades = read_table(spark, data_dir, "trades")
    return value_at_risk.portfolio_value_at_risk(
        trades, read_archived_ticks(spark, data_dir)
    )


def allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding as a percentage of its account's total value."""
    return portfolio.allocation(*_read_portfolio_inputs(spark, data_dir))


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts with trades by return."""
    return portfolio.account_leaderboard(*_read_portfolio_inputs(spark, data_dir))


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's equity curve over the reporting period."""
    return portfolio.daily_equity(
        *_read_portfolio_inputs(spark, data_dir),
        PERIOD_START.date(),
        LAST_DAY_START.date()
    )


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trading account's daily volatility, Sharpe ratio and maximum drawdown over the reporting period."""
    return performance.account_risk(daily_equity(spark, data_dir))


def coin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total holdings, holder concentration and open limit buy orders per coin."""
    trades, order_events = read_tables(spark, data_dir, "trades", "order_events")
    return portfolio.coin_exposure(
        trades, order_events, read_archived_ticks(spark, data_dir)
    )


def price_trades_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's USD amount to a quantity at the latest tick price as of the trade time."""
    return portfolio.price_trades_asof(
        read_table(spark, data_dir, "trades"), read_archived_ticks(spark, data_dir)
    )


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's slippage against market prices and the resulting cost or gain."""
    return portfolio.trade_slippage(
        read_table(spark, data_dir, "trades"), read_archived_ticks(spark, data_dir)
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-hour markouts: post-trade price changes, signed by trade direction."""
    return performance.trade_markouts(
        read_table(spark, data_dir, "trades"), read_archived_ticks(spark, data_dir)
    )


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trade against the account's pre-trade cash balance and position."""
    return ledger.audit_ledger(*read_tables(spark, data_dir, "trades", "accounts"))


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO realized P&L and remaining cost basis of each holding."""
    return ledger.realized_pnl(read_table(spark, data_dir, "trades"))


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last ten trades, oldest first."""
    return ledger.recent_trades(read_table(spark, data_dir, "trades"))


def active_traders_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts trading each coin per day and per trailing week."""
    return ledger.active_traders(read_table(spark, data_dir, "trades"))


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending limit buy orders."""
    return orders.open_orders(read_table(spark, data_dir, "order_events"))


def limit_order_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first tick, if any, that reached each buy order's limit price before cancellation."""
    return orders.limit_order_first_touch(
        read_table(spark, data_dir, "order_events"),
        read_archived_ticks(spark, data_dir),
    )
