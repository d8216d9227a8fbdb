"""Decoding, encoding and validation of JSON tick messages."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.numbers import is_valid_price
from tickloom.functions.times import parse_iso_time
from tickloom.operators.frames import optimizer_barrier
from tickloom.schemas import TICK_FIELDS, TICK_NUMERIC_FIELDS

TICK_JSON_SCHEMA = "struct<coin: string, timestamp: string, {}>".format(
    ", ".join(f"{n}: double" for n in TICK_NUMERIC_FIELDS)
)

# Keep null fields and write timestamps as ISO-8601 UTC with microsecond precision.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_QUOTED_NUMBER_PATTERN = rf'"(?:{"|".join(TICK_NUMERIC_FIELDS)})"\s*:\s*"'
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def with_parsed_json(
    df: DataFrame, output_col: str, text: ColumnLike, schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``; null unless it is exactly one complete JSON document.

    A field with the wrong type becomes null without affecting the other fields.
    """
    # from_json ignores trailing content, so wrap the text in a two-entry map that ends with a random sentinel key.
    # Trailing content then fails to parse, adds an entry, or cuts off the sentinel, which the input cannot forge.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":{{"document":'),
        as_column(text),
        F.lit(f',"{_SENTINEL_FIELD}":null}}}}'),
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} map<string, {schema}>",
        {"allowSingleQuotes": "false"},
    )
    is_well_formed = F.map_keys(_SENTINEL_FIELD) == F.lit(["document", _SENTINEL_FIELD])
    # A generator blocks predicate pushdown, so the text is parsed once instead of once per predicate.
    parsed_df = df.select("*", F.inline(F.array(parsed)))
    return parsed_df.withColumn(
        output_col, F.when(is_well_formed, F.map_values(_SENTINEL_FIELD)[0])
    ).drop(_SENTINEL_FIELD)


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Replace each message's ``value`` with the seven parsed tick fields. Supports batch and streaming input.

    Missing fields, mistyped or quoted numbers and unparseable timestamps become null. A malformed message yields all
    nulls, and extra keys are ignored. Unquoted ``NaN`` and ``Infinity`` are parsed as numbers.
    """
    return _decode_messages(messages).drop("value", "_tick")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize each tick as a UTF-8 JSON message in the ``value`` column."""
    return ticks.select(
        F.to_json(F.struct(*TICK_FIELDS), JSON_WRITE_OPTIONS)
        .cast("binary")
        .alias("value")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, unchanged, with the first matching rejection ``reason``."""
    value_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    reason = (
        F.when(value_bytes == 0, "empty")
        .when(F.col("_tick").isNull(), "malformed")
        .when(F.col("price").isNull(), "missing_price")
        .when(~is_valid_price("price"), "invalid_price")
        .when(F.col("coin").isNull() | (F.col("coin") == ""), "missing_coin")
        .when(F.col("timestamp").isNull(), "missing_timestamp")
    )
    classified = _decode_messages(messages).select(
        *messages.columns, reason.alias("reason"), value_bytes.alias("value_bytes")
    )
    return classified.where(F.col("reason").isNotNull())


def _decode_messages(messages: DataFrame) -> DataFrame:
    # from_json rejects quoted numbers except "NaN" and the infinities. Insert "?" after the quote to reject those too.
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("value").cast("string")),
        _QUOTED_NUMBER_PATTERN,
        "$0?",
    )
    tick = F.col("_tick")
    fields = optimizer_barrier(
        *[tick[field].alias(field) for field in ("coin", *TICK_NUMERIC_FIELDS)],
        parse_iso_time(tick["timestamp"]).alias("timestamp"),
    )
    return with_parsed_json(messages, "_tick", text, TICK_JSON_SCHEMA).select(
        "*", fields
    )
