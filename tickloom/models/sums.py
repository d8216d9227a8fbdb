"""Distributed aggregation for iterative fits: tasks compute partial statistics with NumPy, and Spark sums them."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_statistics(
    df: DataFrame, compute_statistics: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_statistics(batch)`` over all batches of ``df`` into a flat array, empty if there are no batches."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            total = (
                compute_statistics(batch)
                if total is None
                else total + compute_statistics(batch)
            )
        if total is not None:
            yield pd.DataFrame({"index": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = df.mapInPandas(sum_partition, "index bigint, value double")
    return (
        partial_sums_df.groupBy("index")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("index")["value"]
        .to_numpy()
    )
