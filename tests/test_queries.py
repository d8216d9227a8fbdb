"""Compare each SQL-expressible query with its reference SQL. Series queries also run on chunked series."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_duckdb
from tests.stated_results import REFERENCE_SQL
from tickloom.operators.series import (
    DEFAULT_MAX_CHUNK_ROWS,
    MAX_CHUNK_ROWS_SETTING,
    SAMPLES_PER_CHUNK,
)
from tickloom.plans import accounts, feeds, indicators, ingest, market, streams

SERIES_QUERIES = [
    accounts.account_leaderboard,
    accounts.audit_ledger,
    accounts.limit_order_first_touch,
    accounts.price_trades_asof,
    accounts.realized_pnl,
    accounts.trade_markouts,
    feeds.restate_tick_sentiment,
    feeds.sentiment_trend,
    indicators.bollinger_breakouts,
    indicators.crossover_returns,
    indicators.dashboard_chart_series,
    indicators.exponential_averages,
    indicators.indicator_crossovers,
    indicators.market_data_export,
    indicators.max_drawdown,
    indicators.price_anomalies,
    indicators.price_change,
    indicators.rsi_signal_outcomes,
    indicators.trade_alerts,
    indicators.trailing_24h_stats,
    indicators.volatility,
    ingest.tick_quality_report,
    market.coin_history,
    market.hourly_price_grid,
    streams.stream_indicators,
    streams.stream_trade_alerts,
]

CASES = [
    *[
        pytest.param(query, DEFAULT_MAX_CHUNK_ROWS, id=query.__name__)
        for query in REFERENCE_SQL
    ],
    *[
        pytest.param(query, SAMPLES_PER_CHUNK, id=f"{query.__name__}-cut")
        for query in SERIES_QUERIES
    ],
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected case. Cases run concurrently, as one query on small tables leaves most cores idle."""

    def run_query(query, chunk_rows):
        session = spark.newSession()
        session.conf.set(MAX_CHUNK_ROWS_SETTING, chunk_rows)
        return query(session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["chunk_rows"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "chunk_rows"), CASES)
def test_query_matches_reference_sql(results, data_dir, query, chunk_rows):
    expected = run_duckdb(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_table(results[query, chunk_rows].result(), expected)
