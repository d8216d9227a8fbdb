"""Streaming candles that are final once emitted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time, shift
from tickloom.operators.cleaning import usable_ticks
from tickloom.operators.rollups import candles
from tickloom.schemas import PRICE_POINT_COLUMNS
from tickloom.sources.stored import ParquetTable
from tickloom.streaming.holding import HeldTickJob


class CandleStream(HeldTickJob):
    """Appends each coin's candle to ``output/candles`` once, when it closes ``tolerance`` after its window ends.

    A candle includes every valid tick in its window that arrives by then, regardless of event-time skew. Ticks that
    arrive later are appended to ``output/late`` instead. :meth:`finish` permanently closes all candles.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        length: timedelta = timedelta(minutes=15),
        **options,
    ):
        super().__init__(spark, output, progress, **options)
        self.length = length
        self._candles, self._late = (
            ParquetTable(spark, f"{output}/{name}", ["batch"])
            for name in ("candles", "late")
        )

    def admit(self, decoded: DataFrame) -> DataFrame:
        closes_at = shift(
            floor_time("timestamp", self.length), self.length + self.tolerance
        ).alias("due")
        return usable_ticks(decoded).select(
            *PRICE_POINT_COLUMNS, "vol_24h", "topic_partition", "received_at", closes_at
        )

    def store(self, ticks: DataFrame, batch_id: int) -> None:
        is_late = F.col("is_late") | F.coalesce(
            F.col("received_at") > F.col("due"), F.lit(False)
        )
        batch_column = F.lit(batch_id).cast("long").alias("batch")
        self._candles.replace_partitions(
            candles(ticks.where(~is_late), self.length).select("*", batch_column)
        )
        self._late.replace_partitions(
            ticks.where(is_late).select(
                *PRICE_POINT_COLUMNS, "vol_24h", "received_at", batch_column
            )
        )

    def read(self) -> DataFrame:
        """Read the closed candles."""
        return self._candles.read().drop("batch")

    def read_late(self) -> DataFrame:
        """Read the ticks that arrived after their candle closed."""
        return self._late.read().drop("batch")
