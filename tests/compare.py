"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.tables import SCHEMAS, get_table_path

# Cash and coin sums keep the rounding error of their terms when those cancel, so they need a larger absolute tolerance.
_CANCELLATION_PRONE_COLUMNS = {
    "amount",
    "cash_flow",
    "expected_shortfall",
    "holdings_value",
    "open_amount",
    "open_cost",
    "position_before",
    "realized_pnl",
    "total_pnl",
    "value_at_risk",
}


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (_normalize(data) for data in (actual, expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        if actual_row != expected_row:
            mismatched_columns = [
                name
                for name in expected_row
                if not _values_match(name, actual_row[name], expected_row)
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ:\n  got    {actual_row}\n  wanted {expected_row}"


def column(df: DataFrame, name: str, order_by: str | Sequence[str] = "seq") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def _normalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(name: str, actual: object, expected_row: dict) -> bool:
    expected = expected_row[name]
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if name.startswith("macd"):
        abs_tol = 1e-12 * next(
            expected_row[col]
            for col in ("price", "close", "latest_price")
            if col in expected_row
        )
    else:
        abs_tol = 1e-6 if name in _CANCELLATION_PRONE_COLUMNS else 1e-12
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol) or (
        math.isnan(actual) and math.isnan(expected)
    )
