"""Named parquet tables in a folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the declared schema is used instead of the file footer's."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def with_row_identity(df: DataFrame, name: str = "__row_key") -> DataFrame:
    """Add a stable 64-bit identity per physical row of a file-backed scan.

    Built from the file path and the row's index inside the file (parquet's hidden
    ``_metadata`` fields), so it does not depend on how files are split into tasks.
    """
    from pyspark.sql import functions as F

    return df.withColumn(name, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
