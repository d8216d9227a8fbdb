"""Builders for small input tables. All coins, accounts and texts in the tests are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import METRICS
from tickloom.sources.tables import SCHEMAS

START = datetime(2024, 3, 9, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

LEXICON = [
    {"token": "good", "kind": "valence", "weight": 2.0},
    {"token": "bad", "kind": "valence", "weight": -1.5},
    {"token": "süß", "kind": "valence", "weight": 1.0},
    {"token": "not", "kind": "negator", "weight": -0.75},
    {"token": "very", "kind": "booster", "weight": 0.25},
]


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``START``, e.g. ``at(hours=2)``."""
    return START + timedelta(**offset)


def table(spark: SparkSession, name_or_ddl: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame using a named input table's schema or a DDL string. Missing fields are null."""
    schema = StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps, sorted by ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def make_tick(
    price: float | None,
    timestamp: datetime | None = START,
    coin: str | None = "alpha",
    **fields
) -> dict:
    """Build a tick record. Metrics default to 0."""
    return {
        "coin": coin,
        "price": price,
        **dict.fromkeys(METRICS, 0.0),
        "timestamp": timestamp,
        **fields,
    }


def make_price_series(
    prices: Iterable[float], coin: str = "alpha", step: timedelta = timedelta(minutes=1)
) -> list[dict]:
    """Build evenly spaced ticks for one coin."""
    return [
        make_tick(float(price), START + index * step, coin)
        for index, price in enumerate(prices)
    ]


def numbered(rows: Iterable[Mapping], first: int = 1) -> list[dict]:
    """Assign ``seq`` in input order, starting at ``first``. Existing ``seq`` values are preserved."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows, first)]


def make_ticks_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a ticks DataFrame with ``seq`` assigned in input order."""
    return table(spark, "ticks", numbered(rows))


def random_walk(
    count: int,
    coin: str = "alpha",
    seed: int = 1,
    gaps: Sequence[int] = (0, 1, 60, 1800),
) -> list[dict]:
    """Generate irregularly spaced ticks with duplicate timestamps, repeated prices and occasional spikes."""
    rng = random.Random(seed)
    price = 100.0
    timestamp = START
    rows = []
    for _ in range(count):
        price = round(price * (1 + rng.choice([0, 1, 1, 1]) * rng.gauss(0, 0.01)), 2)
        timestamp += timedelta(seconds=rng.choice(gaps))
        rows.append(
            make_tick(
                price * rng.choices([1, 1.5, 0.5], [98, 1, 1])[0], timestamp, coin
            )
        )
    return rows


def message(
    value: Mapping | str | bytes | None, received_at: datetime | None = None
) -> dict:
    """Build a topic message from a tick or raw payload. For ticks, ``received_at`` defaults to the event time."""
    if isinstance(value, Mapping):
        received_at = received_at or value["timestamp"]
        value = json.dumps(value, default=datetime.isoformat)
    payload = value.encode() if isinstance(value, str) else value
    return {"topic_partition": 0, "received_at": received_at or START, "value": payload}


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable[Mapping | str | bytes | None],
    first: int = 1,
) -> DataFrame:
    """Create a ``tick_messages`` DataFrame from the given payloads."""
    return table(spark, "tick_messages", numbered(map(message, payloads), first))


def make_trade(
    seq: int,
    trade_type: str,
    amount: float,
    price: float,
    coin: str | None = "alpha",
    **fields
) -> dict:
    """Build a trade record. ``account_id`` defaults to 1."""
    numeric_fields = {
        "amount": float(amount),
        "price": float(price),
        "total_usd": float(amount * price),
    }
    return {
        "account_id": 1,
        "seq": seq,
        "timestamp": START,
        "coin": coin,
        "type": trade_type,
        **numeric_fields,
        **fields,
    }


def make_forum_response(
    response_id: int,
    posts: Sequence,
    polled_at: datetime = START,
    status: int | None = 200,
) -> dict:
    """Build a forum response record whose JSON body contains the given posts."""
    body = json.dumps({"data": {"children": [{"data": post} for post in posts]}})
    return {
        "response_id": response_id,
        "coin": "alpha",
        "polled_at": polled_at,
        "status": status,
        "body": body,
    }
