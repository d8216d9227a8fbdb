"""Column expressions for tokenization, labels and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column

SENTIMENT_LABELS = ("Negative", "Neutral", "Positive")

WORD_CHARACTERS = r"\p{L}\p{N}"


def post_text() -> Column:
    """Concatenate a post's ``title`` and ``text``, skipping nulls."""
    return F.concat_ws(" ", "title", "text")


def words(text: ColumnLike) -> Column:
    """Split ``text`` into tokens of Unicode letters and digits, preserving order and case."""
    return F.array_remove(F.split(text, f"[^{WORD_CHARACTERS}]+"), "")


def truncate_text(text: ColumnLike, length: int = 200) -> Column:
    """Truncate ``text`` to ``length`` characters for display, appending ``...`` only if it was truncated."""
    text = as_column(text)
    return F.when(
        F.length(text) > length, F.concat(text.substr(1, length), F.lit("..."))
    ).otherwise(text)


def sentiment_label(score: ColumnLike, threshold: float = 0.2) -> Column:
    """Return ``Positive`` if ``score > threshold``, ``Negative`` if ``score < -threshold``, otherwise ``Neutral``."""
    score = as_column(score)
    return (
        F.when(score > threshold, "Positive")
        .when(score < -threshold, "Negative")
        .otherwise("Neutral")
    )


def rsi_zone(rsi: ColumnLike, high: float = 70, low: float = 30) -> Column:
    """Return ``Overbought`` above ``high``, ``Oversold`` below ``low``, otherwise ``Neutral`` (including for null).

    The RSI is rounded to six decimals first so that floating-point error cannot push it across a threshold.
    """
    rounded = F.rint(as_column(rsi) * 1e6) / 1e6
    return (
        F.when(rounded > high, "Overbought")
        .when(rounded < low, "Oversold")
        .otherwise("Neutral")
    )


def profit_class(amount: ColumnLike) -> Column:
    """Classify ``amount`` by sign as ``profit``, ``loss`` or ``neutral``."""
    amount = as_column(amount)
    return F.when(amount > 0, "profit").when(amount < 0, "loss").otherwise("neutral")


def format_dollars(amount: ColumnLike) -> Column:
    """Format ``amount`` as dollars and cents, e.g. ``$1,234.50`` or ``$-1,234.50``."""
    return F.format_string("$%,.2f", _normalize_negative_zero(as_column(amount)))


def money_text(amount: ColumnLike) -> Column:
    """Format a profit or loss in dollars, e.g. ``+$1,234.50``, ``$-1,234.50`` or ``$0.00``."""
    return F.concat(
        F.when(as_column(amount) > 0, "+").otherwise(""), format_dollars(amount)
    )


def percent_text(percent: ColumnLike) -> Column:
    """Format a percentage with an explicit sign, e.g. ``+0.15%``."""
    return F.format_string("%+.2f%%", _normalize_negative_zero(as_column(percent)))


def quantity_text(amount: ColumnLike) -> Column:
    """Format a coin quantity to six decimal places."""
    return F.format_string("%.6f", _normalize_negative_zero(as_column(amount)))


def _normalize_negative_zero(value: Column) -> Column:
    return F.when(value == 0, 0.0).otherwise(value)
