"""Exponential moving averages over the full history of a series.

An EMA is a recurrence that no built-in window function can express, so each chunk of a series is
processed by a vectorized kernel. The recurrence is linear: a chunk's final state is a transition matrix
times its initial state, plus an offset. A sequential scan over these small summaries gives every chunk
its exact initial state, after which all chunks are computed in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.frames import apply_per_group, columns_ddl
from tickloom.operators.series import CHUNK, SAMPLES_PER_CHUNK, Series

# Array column holding the processed row count followed by the recurrence's levels. If the input has this column,
# the series resumes from it and the output includes it: set on each chunk's last row, null elsewhere.
STATE = "ema_state"

# After this many spans, the weight of an old value underflows to zero in double precision.
_MEMORY_SPANS = 400

# After this many spans, the adjusted EMA no longer depends on the processed row count, to double precision.
_WARM_UP_SPANS = 20


@dataclass(frozen=True)
class Ema:
    """An exponential moving average with smoothing factor ``2 / (span + 1)``.

    The recursive form is seeded with the first value. The adjusted form is the weighted mean of all values
    so far, so the first value gets no extra weight.
    """

    span: int
    adjust: bool = False

    def __post_init__(self) -> None:
        if self.span < 1:
            raise ValueError(f"An EMA needs a span of at least 1, not {self.span}.")

    def run(
        self, values: np.ndarray, prior_count: int, seed: float, level: float
    ) -> tuple[np.ndarray, float]:
        """Resume after ``prior_count`` values that began with ``seed``; return the averages and the new level."""
        alpha = 2 / (self.span + 1)
        levels = (
            pd.Series(np.append(level, values))
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .to_numpy()[1:]
        )
        if not self.adjust:
            return levels, levels[-1]
        seed_weight = (1 - alpha) ** np.arange(
            prior_count + 1, prior_count + len(values) + 1
        )
        return levels + (levels - seed) * seed_weight / (1 - seed_weight), levels[-1]


@dataclass(frozen=True)
class Averages:
    """Multiple EMAs of one column, keyed by output column name."""

    emas: Mapping[str, Ema]

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the output columns."""
        return tuple(self.emas)

    @property
    def longest_span(self) -> int:
        """The largest EMA span."""
        return max(ema.span for ema in self.emas.values())

    def start(self, seed: float) -> np.ndarray:
        """Return the initial levels for a series whose first value is ``seed``."""
        return np.full(1 + len(self.emas), seed)

    def run(
        self, values: np.ndarray, prior_count: int, levels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the output columns for ``values`` and the updated levels."""
        seed, *ema_levels = levels
        results = [
            ema.run(values, prior_count, seed, level)
            for ema, level in zip(self.emas.values(), ema_levels)
        ]
        return [averages for averages, _ in results], np.array(
            [seed, *[level for _, level in results]]
        )


@dataclass(frozen=True)
class Macd:
    """The MACD line (fast EMA minus slow EMA), signal line (EMA of the MACD) and histogram (MACD minus signal)."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    adjust: bool = False

    columns = ("macd", "macd_signal", "macd_histogram")

    @property
    def longest_span(self) -> int:
        """The largest EMA span."""
        return max(self.fast, self.slow, self.signal)

    def start(self, seed: float) -> np.ndarray:
        """Return the initial levels for a series whose first value is ``seed``."""
        return np.array([seed, seed, seed, 0.0])

    def run(
        self, values: np.ndarray, prior_count: int, levels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the output columns for ``values`` and the updated levels."""
        seed, fast_level, slow_level, signal_level = levels
        fast, fast_level = Ema(self.fast, self.adjust).run(
            values, prior_count, seed, fast_level
        )
        slow, slow_level = Ema(self.slow, self.adjust).run(
            values, prior_count, seed, slow_level
        )
        macd = fast - slow
        signal, signal_level = Ema(self.signal, self.adjust).run(
            macd, prior_count, 0.0, signal_level
        )
        return [macd, signal, macd - signal], np.array(
            [seed, fast_level, slow_level, signal_level]
        )


Recurrence = Averages | Macd


def smooth(series: Series, recurrence: Recurrence, column: str = "price") -> Series:
    """Apply the recurrence to the non-null ``column``, adding its output columns and a 1-based ``position``."""
    has_state = STATE in series.rows.columns
    sort_keys = _sort_keys(series)

    def smooth_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by(sort_keys)
        values = chunk[column].to_numpy()
        prior_count, levels = _initial_state(chunk, recurrence, values[0])
        outputs, levels = recurrence.run(values, prior_count, levels)
        new_columns = {
            "position": np.arange(prior_count + 1, prior_count + len(values) + 1),
            **dict(zip(recurrence.columns, outputs)),
        }
        if has_state:
            final_state = pa.array([np.append(prior_count + len(values), levels)])
            new_columns[STATE] = pa.concat_arrays(
                [pa.nulls(len(values) - 1, final_state.type), final_state]
            )
        return pa.table(
            {
                **{name: chunk[name] for name in chunk.column_names if name != STATE},
                **new_columns,
            }
        )

    new_fields = [
        "position bigint",
        *[f"`{name}` double" for name in recurrence.columns],
    ]
    state_fields = [f"{STATE} array<double>"] if has_state else []
    schema = ", ".join(
        [columns_ddl(series.rows.drop(STATE)), *new_fields, *state_fields]
    )
    if series.is_cut:
        series = _with_initial_states(series, recurrence, column)
    return series.transform(
        lambda df: apply_per_group(
            _fill_null_state(df), series.chunk_key, smooth_chunk, schema
        )
    )


def _fill_null_state(df: DataFrame) -> DataFrame:
    """Replace null states with empty arrays: Spark takes quadratic time to send consecutive null arrays to Python."""
    return (
        df.withColumn(STATE, F.coalesce(STATE, F.array()))
        if STATE in df.columns
        else df
    )


def _sort_keys(series: Series) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in series.order]


def _initial_state(
    chunk: pa.Table, recurrence: Recurrence, seed: float
) -> tuple[int, np.ndarray]:
    state = chunk[STATE][0].as_py() if STATE in chunk.column_names else None
    return (
        (int(state[0]), np.array(state[1:])) if state else (0, recurrence.start(seed))
    )


def _with_initial_states(series: Series, recurrence: Recurrence, column: str) -> Series:
    """Set ``STATE`` to the chunk's initial state on all rows of keys that are split into chunks."""
    chunk_key = series.chunk_key

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(CHUNK)
        prior_count, *levels = summaries["initial"][0].as_py()
        levels, states = np.array(levels), np.empty((len(summaries), 1 + len(levels)))
        rows = (
            row for batch in summaries.to_batches(10_000) for row in batch.to_pylist()
        )
        for state, summary in zip(states, rows):
            state[:] = prior_count, *levels
            if summary["head"]:
                _, levels = recurrence.run(
                    np.array(summary["head"]), int(prior_count), levels
                )
            levels = (
                levels @ np.reshape(summary["matrix"], (len(levels), -1))
                + summary["offset"]
            )
            prior_count += summary["rows"]
        initial_states = pa.FixedSizeListArray.from_arrays(
            states.ravel(), states.shape[1]
        )
        return summaries.select(chunk_key).append_column("_entering", initial_states)

    summaries_df = _summarize_chunks(series, recurrence, column)
    schema = f"{columns_ddl(summaries_df.select(*chunk_key))}, _entering array<double>"
    initial_states_df = series.lookup(
        apply_per_group(summaries_df, series.key, propagate_states, schema)
    )
    state = (
        F.coalesce("_entering", STATE)
        if STATE in series.rows.columns
        else F.col("_entering")
    )
    return series.transform(
        lambda df: df.join(initial_states_df, chunk_key, "left")
        .withColumn(STATE, state)
        .drop("_entering")
    )


def _summarize_chunks(series: Series, recurrence: Recurrence, column: str) -> DataFrame:
    """Return each chunk's row count, transition ``matrix`` and ``offset``, and its initial state if it came first.

    Values that may fall within the series' warm-up period are passed through unsummarized as ``head``, so a
    chunk's summary does not depend on the number of preceding rows.
    """
    chunk_key = series.chunk_key
    sort_keys = _sort_keys(series)
    warm_up_rows = _WARM_UP_SPANS * recurrence.longest_span

    def summarize(chunk: pa.Table) -> pa.Table:
        values = chunk.sort_by(sort_keys)[column].to_numpy()
        prior_count, levels = _initial_state(chunk, recurrence, values[0])
        head, tail = np.split(
            values,
            [
                (
                    warm_up_rows
                    if chunk[CHUNK][0].as_py() * SAMPLES_PER_CHUNK < warm_up_rows
                    else 0
                )
            ],
        )
        matrix, offset = np.eye(len(levels)), np.zeros(len(levels))
        if len(tail):
            zero_input = np.zeros(
                min(len(tail), _MEMORY_SPANS * recurrence.longest_span)
            )
            matrix = np.array(
                [
                    recurrence.run(zero_input, warm_up_rows, basis_vector)[1]
                    for basis_vector in matrix
                ]
            )
            _, offset = recurrence.run(tail, warm_up_rows, offset)
        arrays = {
            "initial": np.append(prior_count, levels),
            "head": head,
            "matrix": matrix.ravel(),
            "offset": offset,
        }
        summary = {
            "rows": [len(values)],
            **{name: [array] for name, array in arrays.items()},
        }
        return pa.table({**{name: chunk[name][:1] for name in chunk_key}, **summary})

    required_columns = {*chunk_key, *series.order, column, STATE}
    input_df = series.cut_source.select(
        [name for name in series.cut_source.columns if name in required_columns]
    )
    arrays_ddl = ", ".join(
        f"{name} array<double>" for name in ("initial", "head", "matrix", "offset")
    )
    schema = f"{columns_ddl(input_df.select(*chunk_key))}, rows bigint, {arrays_ddl}"
    return apply_per_group(_fill_null_state(input_df), chunk_key, summarize, schema)
