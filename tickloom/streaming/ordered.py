"""Indicators and alerts from a stream whose ticks arrive slightly out of order.

Due ticks are appended to a short lookback context for each coin and run through the batch operators, so the full
history is never reread. The context is a single small table that each micro-batch overwrites.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import shift
from tickloom.operators.cleaning import filter_on_time_ticks
from tickloom.operators.frames import empty_frame, union_all
from tickloom.operators.indicators import MA_WINDOWS, with_rolling_indicators
from tickloom.operators.market import latest_ticks
from tickloom.operators.series import Series
from tickloom.operators.signals import ALERT_LOOKBACK, with_alerts
from tickloom.operators.smoothing import STATE, Macd, smooth
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.sources.stored import ParquetTable
from tickloom.streaming.holding import HeldTickJob
from tickloom.workspace import cached

# Each coin's latest ticks, plus one row with its smoothing state, as of the end of micro-batch ``batch``.
_CONTEXT_SCHEMA = f"seq bigint, coin string, timestamp timestamp, price double, {STATE} array<double>, batch bigint"


class OrderedTickJob(HeldTickJob):
    """Base class for jobs that append each tick's results to the ``output`` table exactly once, in order per coin.

    Only ticks whose event time is within ``tolerance`` of their arrival time are processed. A tick that still arrives
    behind the watermark is treated as the next tick for its coin rather than dropped.
    """

    @property
    @abstractmethod
    def reach(self) -> int:
        """The lookback length: the number of preceding ticks per coin that the results depend on."""

    @abstractmethod
    def analyse(self, ticks_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the new ticks with their results and, where applicable, the ``STATE`` updated from ``state_df``."""

    @abstractmethod
    def present(self, results_df: DataFrame) -> DataFrame:
        """Return the output rows to append for the analysed ticks."""

    def read(self) -> DataFrame:
        """Read all results written so far."""
        return ParquetTable(self.spark, self.output).read().drop("batch")

    def admit(self, parsed_df: DataFrame) -> DataFrame:
        due_col = shift("timestamp", self.tolerance).alias("due")
        return filter_on_time_ticks(parsed_df, self.tolerance).select(
            *PRICE_POINT_COLUMNS, "topic_partition", "received_at", due_col
        )

    def store(self, ticks_df: DataFrame, batch_id: int) -> None:
        """Write the output before the context, so that a retried micro-batch completes whichever write is missing."""
        output_table = ParquetTable(self.spark, self.output, ["batch"])
        context_table = ParquetTable(self.spark, f"{self.progress}/context", ["part"])
        context_table.settle()
        context_df = (
            context_table.read()
            if context_table.exists
            else empty_frame(self.spark, _CONTEXT_SCHEMA)
        )
        if context_df.select("batch").first() == (batch_id,):
            return
        has_state = F.col(STATE).isNotNull()
        batch_col = F.lit(batch_id).cast("long").alias("batch")
        state_df = context_df.where(has_state).select("coin", STATE)
        lookback_df = context_df.where(~has_state).select(
            *PRICE_POINT_COLUMNS, F.lit(False).alias("is_new")
        )
        ticks_df = lookback_df.union(ticks_df.select(*PRICE_POINT_COLUMNS, F.lit(True)))
        with cached(self.analyse(ticks_df, state_df)) as results_df:
            output_table.replace_partitions(
                self.present(results_df).select("*", batch_col)
            )
            # The state array starts with the tick count, so the maximum is the latest state.
            all_states_df = union_all([state_df, results_df]).where(has_state)
            latest_state_df = all_states_df.groupBy("coin").agg(
                F.max(STATE).alias(STATE)
            )
            next_context_df = union_all(
                [
                    latest_ticks(ticks_df, self.reach).select(*PRICE_POINT_COLUMNS),
                    latest_state_df,
                ]
            )
            context_table.replace_partitions(
                next_context_df.select("*", batch_col, F.lit("all").alias("part"))
            )


class IndicatorStream(OrderedTickJob):
    """Compute moving averages, RSI, Bollinger bands and MACD for each tick."""

    reach = max(MA_WINDOWS)

    def analyse(self, ticks_df: DataFrame, state_df: DataFrame) -> DataFrame:
        indicator_series = with_rolling_indicators(
            _build_series_with_context(ticks_df.join(state_df, "coin", "left"))
        )
        return smooth(indicator_series.where(F.col("is_new")), Macd()).result()

    def present(self, results_df: DataFrame) -> DataFrame:
        ma_columns = [f"ma_{window_size}" for window_size in MA_WINDOWS]
        return results_df.select(
            *PRICE_POINT_COLUMNS,
            *ma_columns,
            "rsi",
            "bb_upper",
            "bb_lower",
            *Macd.columns,
        )


class AlertStream(OrderedTickJob):
    """Emit an alert when a coin's RSI enters the overbought or oversold zone, or its price jumps."""

    reach = ALERT_LOOKBACK

    def analyse(self, ticks_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return (
            with_alerts(_build_series_with_context(ticks_df))
            .result()
            .where(F.col("is_new"))
        )

    def present(self, results_df: DataFrame) -> DataFrame:
        return results_df.select(*PRICE_POINT_COLUMNS, F.inline("alerts"))


def _build_series_with_context(ticks_df: DataFrame) -> Series:
    return Series.of(ticks_df, order=["is_new", *TICK_ORDER])
