"""Technical indicator, signal and risk queries over each coin's tick history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.exports import export_market_data
from tickloom.operators import indicators, risk, signals
from tickloom.operators.smoothing import Ema
from tickloom.plans.inputs import read_archived_ticks, read_price_points
from tickloom.sources.tables import read_table
from tickloom.workspace import new_workspace_path

EMA_SPANS = (12, 26)

_HISTORY_COLUMNS = (
    "seq",
    "coin",
    "position",
    "timestamp",
    "price",
    *indicators.indicator_names(),
)


def market_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each coin's history with ten indicators as JSON records, then read the export back."""
    exported_df = export_market_data(
        read_table(spark, data_dir, "ticks"), new_workspace_path(spark, "market-data")
    )
    return exported_df.select(*_HISTORY_COLUMNS)


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's chart series: price, volume, moving averages, Bollinger bands, RSI and adjusted MACD."""
    return indicators.chart_series(read_archived_ticks(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten technical indicators for each tick."""
    return indicators.technical_indicators(read_price_points(spark, data_dir)).select(
        *_HISTORY_COLUMNS
    )


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change between consecutive ticks of each coin."""
    return indicators.price_change(read_price_points(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-, 20- and 50-tick simple moving averages of price for each tick."""
    return indicators.moving_averages(read_price_points(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-tick relative strength index (RSI) for each tick."""
    return indicators.rsi(read_price_points(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-tick Bollinger bands for each tick."""
    return indicators.bollinger_bands(read_price_points(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram for each tick."""
    return indicators.macd(read_price_points(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-tick exponential moving averages, in both recursive and adjusted form."""
    recursive_emas = {f"ema_{span}": Ema(span) for span in EMA_SPANS}
    adjusted_emas = {
        f"ema_adjusted_{span}": Ema(span, adjust=True) for span in EMA_SPANS
    }
    return indicators.exponential_averages(
        read_price_points(spark, data_dir), recursive_emas | adjusted_emas
    )


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 20 returns for each tick."""
    return indicators.volatility(read_price_points(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks priced more than three standard deviations from the mean of the preceding 20 ticks."""
    return signals.price_anomalies(read_price_points(spark, data_dir))


def trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate RSI and price-jump alerts over the full tick history."""
    return signals.trade_alerts(read_price_points(spark, data_dir))


def indicator_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where the moving averages cross or the MACD crosses its signal line."""
    return signals.indicator_crossovers(read_price_points(spark, data_dir))


def crossover_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average crossover strategy against buy-and-hold for each coin."""
    return signals.crossover_returns(read_price_points(spark, data_dir))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks priced outside the Bollinger bands."""
    return signals.bollinger_breakouts(read_price_points(spark, data_dir))


def rsi_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-hour and 24-hour forward returns by coin and RSI signal."""
    return signals.rsi_signal_outcomes(read_price_points(spark, data_dir))


def trailing_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high, low and price change over a trailing 24-hour window for each tick."""
    return risk.trailing_24h_stats(read_archived_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery timestamp."""
    return risk.max_drawdown(read_price_points(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each coin's tick returns, to assess tail risk and set alert thresholds."""
    return risk.return_quantiles(read_price_points(spark, data_dir))
