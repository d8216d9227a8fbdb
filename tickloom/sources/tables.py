"""Read Parquet input tables from a data directory, where each is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import MESSAGE_SCHEMA, TICK_SCHEMA

SCHEMAS = {
    "ticks": f"seq bigint, {TICK_SCHEMA}",
    "tick_messages": MESSAGE_SCHEMA,
    "history_files": "path string, modified_at timestamp, content string",
    "price_responses": "response_id bigint, source string, coin string, polled_at timestamp, body string",
    "post_responses": "response_id bigint, coin string, polled_at timestamp, status int, body string",
    "posts": (
        "post_id bigint, coin string, title string, text string, link string, created timestamp, hand_label string"
    ),
    "accounts": "account_id bigint, initial_balance double",
    "trades": (
        "account_id bigint, seq bigint, timestamp timestamp, coin string, type string, "
        "amount double, price double, total_usd double"
    ),
    "order_events": (
        "account_id bigint, seq bigint, timestamp timestamp, coin string, type string, "
        "limit_price double, total_usd double"
    ),
    "coins": "coin string, symbol string",
    "markets": "pair string, base_asset string, quote_asset string",
    "lexicon": "token string, kind string, weight double",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
