"""One-hour value at risk (VaR) and expected shortfall of current holdings, using historical simulation."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.frames import apply_per_group
from tickloom.operators.ledger import positions
from tickloom.operators.rollups import hourly_bars
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize

# Target size of the accounts-by-hours loss matrix that a task holds in memory for each group.
_LOSSES_PER_GROUP = 4_000_000


def portfolio_value_at_risk(
    trades: DataFrame, ticks: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute VaR and expected shortfall for each account with valid trades. Expects valid ticks.

    Holdings are valued at their latest prices. Every hour in which any coin has a return is a scenario, with missing
    returns treated as zero. The tail is the worst ``1 - confidence`` fraction of hours, rounded up. VaR is the
    minimum tail loss and expected shortfall is the mean. Both are null if there are no scenarios.

    Accounts are hashed into groups, and each group gets one copy of the returns of each coin it holds. This avoids
    materializing a row per account and hour.
    """
    if not 0 <= confidence < 1:
        raise ValueError("The confidence must be at least 0 and below 1.")
    return_struct = F.when(
        F.col("hourly_return").isNotNull(), F.struct("hour", "hourly_return")
    )
    coins = hourly_bars(ticks).groupBy("coin")
    coins = materialize(
        coins.agg(
            F.max_by("close", "hour").alias("price"),
            F.collect_list(return_struct).alias("moves"),
        )
    )
    holdings = materialize(positions(trades).select("account_id", "coin", "amount"))
    num_hours = coins.select(F.explode("moves.hour")).distinct().count()
    tail_size = math.ceil(num_hours * (1 - Fraction(str(confidence))))
    num_groups = max(
        get_shuffle_partitions(trades.sparkSession),
        math.ceil(holdings.count() * num_hours / _LOSSES_PER_GROUP),
    )

    grouped_holdings = (
        holdings.groupBy(
            F.pmod(F.xxhash64("account_id"), F.lit(num_groups)).alias("group"), "coin"
        )
        .agg(F.collect_list(F.struct("account_id", "amount")).alias("holders"))
        .join(coins, "coin", "left")
        .withColumns(
            {
                "price": F.coalesce("price", F.lit(0.0)),
                "moves": F.coalesce("moves", F.array()),
            }
        )
    )
    schema = "account_id bigint, value_at_risk double, expected_shortfall double"
    return apply_per_group(
        grouped_holdings,
        ["group"],
        lambda group: _tail_losses(group, num_hours, tail_size),
        schema,
    )


def _tail_losses(group: pa.Table, num_hours: int, tail_size: int) -> pa.Table:
    """Compute VaR and expected shortfall for one group of accounts.

    Hours with no return for any of the group's coins remain as trailing zero columns in the loss matrix.
    """
    account_ids = np.unique(
        group["holders"].combine_chunks().flatten().field("account_id")
    )
    group_hours = np.unique(group["moves"].combine_chunks().flatten().field("hour"))
    losses = np.zeros((len(account_ids), num_hours))
    for holders, price, return_history in zip(
        group["holders"], group["price"].to_pylist(), group["moves"]
    ):
        holder_ids, amounts = (field.to_numpy() for field in holders.values.flatten())
        return_hours, returns = (
            field.to_numpy() for field in return_history.values.flatten()
        )
        indices = np.ix_(
            np.searchsorted(account_ids, holder_ids),
            np.searchsorted(group_hours, return_hours),
        )
        losses[indices] -= np.outer(amounts * price, returns)
    tail = np.sort(losses, axis=1)[:, num_hours - tail_size :]
    value_at_risk, shortfall = (
        (tail[:, 0], tail.mean(axis=1))
        if tail_size
        else [pa.nulls(len(account_ids))] * 2
    )
    return pa.table(
        {
            "account_id": account_ids,
            "value_at_risk": value_at_risk,
            "expected_shortfall": shortfall,
        }
    )
