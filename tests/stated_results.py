"""Mapping from each built-in query to the reference SQL that defines its expected result."""

from tickloom.plans import (
    accounts,
    accounts_sql,
    feeds,
    feeds_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    research,
    research_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    market.market_report: market_sql.MARKET_REPORT,
    market.top_market_cap: market_sql.TOP_MARKET_CAP,
    market.high_change_coins: market_sql.HIGH_CHANGE_COINS,
    market.sentiment_price_corr: market_sql.SENTIMENT_PRICE_CORR,
    market.sentiment_price_by_coin: market_sql.SENTIMENT_PRICE_BY_COIN,
    market.sentiment_scatter: market_sql.SENTIMENT_SCATTER,
    market.list_coins: market_sql.LIST_COINS,
    market.coin_history: market_sql.COIN_HISTORY,
    market.latest_price: market_sql.LATEST_PRICE,
    market.market_snapshot: market_sql.MARKET_SNAPSHOT,
    market.recent_high_low: market_sql.RECENT_HIGH_LOW,
    market.rsi_signal: market_sql.RSI_SIGNAL,
    market.dashboard_market_panel: market_sql.MARKET_PANEL,
    market.market_cap_matrix: market_sql.MARKET_CAP_MATRIX,
    market.daily_market_cap_ranks: market_sql.DAILY_MARKET_CAP_RANKS,
    market.agg_1h: market_sql.HOURLY_ROLLUP,
    market.agg_24h: market_sql.SLIDING_24H_ROLLUP,
    market.refresh_rollup: market_sql.REFRESHED_ROLLUP,
    market.join_rollup: market_sql.TICKS_WITH_HOURLY_MEAN,
    market.lake_sql: market_sql.DAILY_ACTIVITY,
    market.candle_indicators: market_sql.CANDLE_INDICATORS,
    market.market_index: market_sql.MARKET_INDEX,
    market.market_betas: market_sql.MARKET_BETAS,
    market.resample_candles: market_sql.CANDLES,
    market.hourly_price_grid: market_sql.HOURLY_PRICE_GRID,
    market.chart_downsample: market_sql.CHART_POINTS,
    indicators.market_data_export: indicators_sql.TECHNICAL_INDICATORS,
    indicators.dashboard_chart_series: indicators_sql.CHART_SERIES,
    indicators.technical_indicators: indicators_sql.TECHNICAL_INDICATORS,
    indicators.price_change: indicators_sql.PRICE_CHANGE,
    indicators.moving_averages: indicators_sql.MOVING_AVERAGES,
    indicators.rsi: indicators_sql.RSI,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.macd: indicators_sql.MACD,
    indicators.exponential_averages: indicators_sql.EXPONENTIAL_AVERAGES,
    indicators.volatility: indicators_sql.VOLATILITY,
    indicators.price_anomalies: indicators_sql.PRICE_ANOMALIES,
    indicators.trade_alerts: indicators_sql.TRADE_ALERTS,
    indicators.indicator_crossovers: indicators_sql.INDICATOR_CROSSOVERS,
    indicators.crossover_returns: indicators_sql.CROSSOVER_RETURNS,
    indicators.bollinger_breakouts: indicators_sql.BOLLINGER_BREAKOUTS,
    indicators.rsi_signal_outcomes: indicators_sql.RSI_SIGNAL_OUTCOMES,
    indicators.trailing_24h_stats: indicators_sql.TRAILING_24H_STATS,
    indicators.max_drawdown: indicators_sql.MAX_DRAWDOWN,
    feeds.flatten_quotes: feeds_sql.FLAT_QUOTES,
    feeds.flatten_tickers: feeds_sql.FLAT_TICKERS,
    feeds.listed_coins: feeds_sql.LISTED_COINS,
    feeds.consensus_price: feeds_sql.CONSENSUS_PRICE,
    feeds.assemble_ticks: feeds_sql.POLLED_TICKS,
    feeds.source_health: feeds_sql.SOURCE_HEALTH,
    feeds.flatten_posts: feeds_sql.FLAT_POSTS,
    feeds.upsert_post_archive: feeds_sql.POST_ARCHIVE,
    feeds.coin_sentiment: feeds_sql.POLL_SENTIMENT,
    feeds.post_sentiment_feed: feeds_sql.POST_FEED,
    feeds.score_sentiment: feeds_sql.POST_SCORES,
    feeds.newest_posts: feeds_sql.NEWEST_POSTS,
    feeds.sentiment_trend: feeds_sql.SENTIMENT_TREND,
    feeds.restate_tick_sentiment: feeds_sql.RESTATED_TICK_SENTIMENT,
    accounts.positions: accounts_sql.POSITIONS,
    accounts.cash_balance: accounts_sql.CASH_BALANCE,
    accounts.trade_count: accounts_sql.TRADE_COUNT,
    accounts.value_holdings: accounts_sql.VALUED_HOLDINGS,
    accounts.portfolio_summary: accounts_sql.PORTFOLIO_SUMMARY,
    accounts.portfolio_report: accounts_sql.PORTFOLIO_SUMMARY,
    accounts.portfolio_value_at_risk: accounts_sql.VALUE_AT_RISK,
    accounts.allocation: accounts_sql.ALLOCATION,
    accounts.account_leaderboard: accounts_sql.ACCOUNT_LEADERBOARD,
    accounts.daily_equity: accounts_sql.DAILY_EQUITY,
    accounts.coin_exposure: accounts_sql.COIN_EXPOSURE,
    accounts.price_trades_asof: accounts_sql.TRADES_AT_MARKET_PRICE,
    accounts.trade_slippage: accounts_sql.TRADE_SLIPPAGE,
    accounts.trade_markouts: accounts_sql.TRADE_MARKOUTS,
    accounts.account_risk: accounts_sql.ACCOUNT_RISK,
    accounts.audit_ledger: accounts_sql.LEDGER_AUDIT,
    accounts.realized_pnl: accounts_sql.REALIZED_PNL,
    accounts.recent_trades: accounts_sql.RECENT_TRADES,
    accounts.open_orders: accounts_sql.OPEN_ORDERS,
    accounts.limit_order_first_touch: accounts_sql.LIMIT_ORDER_FIRST_TOUCH,
    research.sentiment_lead_lag: research_sql.SENTIMENT_LEAD_LAG,
    research.return_correlations: research_sql.RETURN_CORRELATIONS,
    research.correlated_coin_groups: research_sql.CORRELATED_COIN_GROUPS,
    ingest.parse_ticks: ingest_sql.DECODED_MESSAGES,
    ingest.drop_invalid_prices: ingest_sql.VALID_PRICE_TICKS,
    ingest.fill_defaults: ingest_sql.FILLED_TICKS,
    ingest.with_date: ingest_sql.DATED_TICKS,
    ingest.read_history_csv: ingest_sql.CSV_HISTORY_RECORDS,
    ingest.read_history_jsonl: ingest_sql.JSON_HISTORY_RECORDS,
    ingest.backfill_history: ingest_sql.HISTORY_RECORDS,
    ingest.produce_tick_messages: feeds_sql.POLLED_TICKS,
    ingest.scheduled_ingest_and_report: ingest_sql.SECOND_RUN_REPORT,
    ingest.lake_slice: ingest_sql.LAKE_SLICE,
    ingest.merge_feeds: ingest_sql.MERGED_FEEDS,
    ingest.upsert_history: ingest_sql.TICKS_AFTER_HISTORY_MERGE,
    ingest.compact_lake: ingest_sql.COMPACTED_PARTITIONS,
    ingest.quarantine_messages: ingest_sql.QUARANTINED_MESSAGES,
    ingest.tick_quality_report: ingest_sql.TICK_QUALITY,
    ingest.feed_gaps: ingest_sql.FEED_GAPS,
    streams.stream_ingest: streams_sql.INGESTED_LAKE,
    streams.stream_resume: streams_sql.INGESTED_PARTITIONS,
    streams.lake_dashboard: streams_sql.DASHBOARD_REFRESHES,
    streams.debug_tap: streams_sql.DEBUG_TAP_MESSAGES,
    streams.stream_dedupe: streams_sql.DISTINCT_TICKS,
    streams.stream_indicators: streams_sql.LIVE_INDICATORS,
    streams.stream_trade_alerts: streams_sql.LIVE_ALERTS,
    streams.stream_rollups: streams_sql.LIVE_ROLLUPS,
    streams.stream_candles: streams_sql.CLOSED_CANDLES,
    streams.stream_latest_prices: streams_sql.PRICE_BOARD,
    streams.stream_consensus_price: streams_sql.POLL_PRICES,
    streams.stream_post_sentiment: streams_sql.HOURLY_SENTIMENT,
    streams.stream_positions: accounts_sql.POSITIONS,
}
