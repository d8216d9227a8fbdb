"""Tick schemas and column lists for topic messages and the lake."""

METRICS = ("market_cap", "vol_24h", "change_24h", "sentiment")
TICK_NUMERIC_FIELDS = ("price", *METRICS)
TICK_FIELDS = ("coin", *TICK_NUMERIC_FIELDS, "timestamp")

# Each coin's ticks are ordered by poll time; the log position ``seq`` breaks ties.
TICK_ORDER = ("timestamp", "seq")

# A tick's identifying columns and price. Most analytics read only these.
PRICE_POINT_COLUMNS = ("seq", "coin", "timestamp", "price")

TICK_SCHEMA = (
    "coin string, price double, market_cap double, vol_24h double, change_24h double, "
    "sentiment double, timestamp timestamp"
)
LAKE_COLUMNS = ("seq", *TICK_FIELDS, "date")
LAKE_SCHEMA = f"seq bigint, {TICK_SCHEMA}, date date"
MESSAGE_SCHEMA = "seq bigint, topic_partition int, received_at timestamp, value binary"
