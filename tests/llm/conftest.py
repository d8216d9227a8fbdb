"""Spark settings for the corpus tests."""

import pytest

from tickloom.session import override_settings


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Use small Arrow batches so that groups and state span batch boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.shuffle.partitions": "3",
    }
    with override_settings(spark, settings):
        yield
