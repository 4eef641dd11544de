"""Load a table from an operational database over JDBC, with an exported-file fallback."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def read_jdbc(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None, partitions: int = 1,
) -> DataFrame:
    """Read a SQL query's result in parallel ranges of a numeric partition column.

    Resolving the relation contacts the database (to learn the schema), so an
    unreachable database fails here rather than later.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    df = reader.load()
    df.schema  # force resolution so connection errors surface now
    return df


def load_with_fallback(
    primary: Callable[[], DataFrame], fallback: Callable[[], DataFrame], conform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, str]:
    """Resolve the primary source, else the fallback, and conform both to one schema.

    Reads are lazy, so only errors raised while resolving (connection, missing table,
    bad credentials) can trigger the fallback.  Returns the frame and which source was used.
    """
    try:
        df, used = primary(), "database"
    except Exception as err:  # any resolution failure means the database cannot be used
        log.warning("primary source unavailable (%s); using the exported file", type(err).__name__)
        df, used = fallback(), "file"
    return conform(df), used
