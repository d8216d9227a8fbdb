"""Export results as JSON records for services outside Spark."""

from pyspark.sql import DataFrame

from tickloom.operators.messages import JSON_WRITE_OPTIONS

# The fastest level is enough to compress the repeated field names. Gzip is not splittable, so keep the files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def export_records(df: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Write ``df`` as JSON Lines, including null fields, to the new directory ``path`` and return the rows read back.

    If ``compress`` is set, the files are written as ``.json.gz``.
    """
    df.write.options(**JSON_WRITE_OPTIONS, **(_GZIP_OPTIONS if compress else {})).json(
        path
    )
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)
