"""Conversion of stored price API responses into prices and ticks. A poll is keyed by coin and poll time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or, is_valid_price
from tickloom.functions.times import HOUR, floor_time
from tickloom.operators.cleaning import fill_defaults
from tickloom.operators.messages import with_parsed_json
from tickloom.schemas import TICK_FIELDS
from tickloom.workspace import broadcast_if_small

POLL_KEY = ("coin", "polled_at")
AGGREGATOR, EXCHANGE = SOURCES = ("aggregator", "exchange")

# Maps each tick metric to its field name in the aggregator response.
_AGGREGATOR_METRICS = {
    "market_cap": "usd_market_cap",
    "vol_24h": "usd_24h_vol",
    "change_24h": "usd_24h_change",
}
_ENTRY_SCHEMA = "struct<usd: double, {}>".format(
    ", ".join(f"{name}: double" for name in _AGGREGATOR_METRICS.values())
)


def flatten_quotes(responses: DataFrame) -> DataFrame:
    """Parse each aggregator or exchange response into one row. Supports batch and streaming input.

    ``price`` is null unless the body contains a valid price for the polled coin. Metrics default to 0
    for the aggregator and are null for the exchange.
    """
    is_aggregator, is_exchange = (F.col("source") == source for source in SOURCES)
    df = responses.where(is_aggregator | is_exchange)
    # Parse entries as strings first so that a malformed entry for another coin cannot invalidate the polled coin's.
    df = with_parsed_json(
        df, "entries", F.when(is_aggregator, F.col("body")), "map<string, string>"
    )
    df = with_parsed_json(
        df, "entry", F.try_element_at("entries", "coin"), _ENTRY_SCHEMA
    )
    df = with_parsed_json(
        df, "ticker", F.when(is_exchange, F.col("body")), "struct<last: double>"
    )
    price = F.coalesce("entry.usd", "ticker.last")
    metrics = [
        F.when(is_aggregator, finite_or(f"entry.{field}", 0.0)).alias(metric)
        for metric, field in _AGGREGATOR_METRICS.items()
    ]
    return df.select(
        "response_id",
        "source",
        *POLL_KEY,
        F.when(is_valid_price(price), price).alias("price"),
        *metrics,
    )


def flatten_tickers(responses: DataFrame) -> DataFrame:
    """Extract valid prices from exchange responses."""
    tickers = flatten_quotes(responses.where(F.col("source") == EXCHANGE))
    return tickers.where(F.col("price").isNotNull()).select(
        "response_id", *POLL_KEY, "price"
    )


def with_listing(
    df: DataFrame, coins: DataFrame, markets: DataFrame, quote_asset: str = "USDT"
) -> DataFrame:
    """Add each coin's trading ``pair`` and a ``listed`` flag, falling back to the coin name if it has no symbol."""
    pair = F.concat(F.upper(F.coalesce("symbol", "coin")), F.lit(f"/{quote_asset}"))
    return (
        df.join(broadcast_if_small(coins.select("coin", "symbol")), "coin", "left")
        .withColumn("pair", pair)
        .join(
            broadcast_if_small(markets.select("pair", F.lit(True).alias("listed"))),
            "pair",
            "left",
        )
        .select(*df.columns, "pair", F.col("listed").isNotNull().alias("listed"))
    )


def listed_coins(polls: DataFrame, coins: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the polled coins that the exchange lists against USDT, with their trading pair."""
    return (
        with_listing(polls.select("coin").distinct(), coins, markets)
        .where(F.col("listed"))
        .drop("listed")
    )


def poll_prices(quotes: DataFrame, coins: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per poll with each source's price, their mean and the aggregator metrics.

    Only each source's latest response is used, even if it failed, and exchange prices are used only for listed coins.
    ``price`` is null if no source has an eligible price. Supports batch and streaming input.
    """
    is_eligible = (F.col("source") == AGGREGATOR) | F.col("listed")
    quote = F.struct(
        F.when(is_eligible, F.col("price")).alias("price"), *_AGGREGATOR_METRICS
    )
    latest_quotes = [
        F.max_by(quote, F.when(F.col("source") == s, F.col("response_id"))).alias(s)
        for s in SOURCES
    ]
    aggregator_price, exchange_price = (F.col(f"{source}.price") for source in SOURCES)
    return (
        with_listing(quotes, coins, markets)
        .groupBy(*POLL_KEY)
        .agg(*latest_quotes)
        .select(
            *POLL_KEY,
            aggregator_price.alias("aggregator_price"),
            exchange_price.alias("exchange_price"),
            F.coalesce(
                aggregator_price / 2 + exchange_price / 2,
                aggregator_price,
                exchange_price,
            ).alias("price"),
            *[f"{AGGREGATOR}.{metric}" for metric in _AGGREGATOR_METRICS],
        )
    )


def consensus_price(
    quotes: DataFrame, coins: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each poll's mean price, source count and percentage spread between sources."""
    spread_pct = (
        (F.col("exchange_price") - F.col("aggregator_price")) / F.col("price") * 100
    )
    source_count = F.when(spread_pct.isNull(), 1).otherwise(2)
    priced_polls = poll_prices(quotes, coins, markets).where(F.col("price").isNotNull())
    return priced_polls.select(
        *POLL_KEY,
        "price",
        source_count.alias("sources"),
        spread_pct.alias("spread_pct"),
    )


def assemble_ticks(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Build one tick per poll that has a price. Metrics from a failed service default to 0."""
    priced_polls = prices.where(F.col("price").isNotNull()).join(
        sentiment, list(POLL_KEY), "left"
    )
    return fill_defaults(
        priced_polls.withColumnRenamed("polled_at", "timestamp").select(*TICK_FIELDS)
    )


def source_health(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each service's hourly success rate: the fraction of responses containing a price or a list of posts."""
    price_status = quotes.select(
        F.col("source").alias("service"),
        *POLL_KEY,
        F.col("price").isNotNull().alias("is_good"),
    )
    forum_status = listings.select(
        F.lit("forum").alias("service"),
        *POLL_KEY,
        F.col("children").isNotNull().alias("is_good"),
    )
    return (
        price_status.unionByName(forum_status)
        .groupBy("service", floor_time("polled_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct(*POLL_KEY).alias("polls"),
            F.count_if("is_good").alias("good"),
        )
        .withColumn("success_rate", F.col("good") / F.col("responses"))
    )
