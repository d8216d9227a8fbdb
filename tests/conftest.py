"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickloom.operators.series import MAX_CHUNK_ROWS_SETTING, SAMPLES_PER_CHUNK
from tickloom.session import get_spark, override_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_chunks(spark: SparkSession) -> Iterator[None]:
    """Force any series longer than about 100 rows to be split into chunks."""
    with override_settings(spark, {MAX_CHUNK_ROWS_SETTING: str(SAMPLES_PER_CHUNK)}):
        yield


@pytest.fixture(params=["whole", "cut"])
def any_chunks(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without series chunking."""
    if request.param == "cut":
        request.getfixturevalue("tiny_chunks")
