"""Headed CSV files without a schema: null tokens become nulls and each column gets the type that its values have.

Types come from one aggregate over all rows, so a single field that doesn't fit is found wherever it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.csv import csv_options

#: Fields that stand for a missing value, exactly as written.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan")
# A leading zero is part of a code, such as a postal code, so such fields are text.
WHOLE = r"^[+-]?(0|[1-9][0-9]*)$"
DECIMAL = r"^[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Whole numbers of more digits than a double holds don't read as decimal numbers.
TOO_LONG_FOR_DECIMAL = r"^[+-]?[0-9]{16,}$"
DATE_WITH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
NUMBER_OR_DATE_START = r"^[+-]?\.?[0-9]"
# The types that a field may read as, from the narrowest to text, with a bit each.
WHOLE_BIT, DECIMAL_BIT, TIME_BIT = 1, 2, 4
TYPE_BITS = {"bigint": WHOLE_BIT, "double": DECIMAL_BIT, "timestamp": TIME_BIT}


def read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """All fields of a folder (or file) of headed CSV as text, null tokens as null.  Files whose headers differ are an error."""
    options = {**csv_options(encoding), "mode": "FAILFAST"}
    names = spark.read.options(**options).csv(path).columns
    texts = spark.read.options(**options, enforceSchema="false").schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
    return texts.select(*[F.when(~_field(n).isin(list(null_tokens)), _field(n)).alias(n) for n in names])


def _field(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _as(field: Column, kind: str) -> Column:
    """The field read as a type, null if it can't be; a time without a zone is in UTC."""
    if kind == "timestamp":
        field = F.when(field.rlike(ZONE), field).otherwise(F.concat(field, F.lit("Z")))
    return field.try_cast(kind)


def column_types(texts: DataFrame) -> dict[str, str | None]:
    """Per text column the first of bigint, double, timestamp and string that all its fields read as; None without fields."""
    field = F.col("field")
    reads_as = lambda pattern, kind: field.rlike(pattern) & _as(field, kind).isNotNull()
    # Most texts are told by how they start, and every whole number of a size that a double holds is a decimal number too.
    bits = (F.when(~field.rlike(NUMBER_OR_DATE_START), 0)
            .when(reads_as(WHOLE, "bigint"), F.when(field.rlike(TOO_LONG_FOR_DECIMAL), WHOLE_BIT).otherwise(WHOLE_BIT + DECIMAL_BIT))
            .when(reads_as(DECIMAL, "double") & ~field.rlike(TOO_LONG_FOR_DECIMAL), DECIMAL_BIT)
            .when(reads_as(DATE_WITH_TIME, "timestamp"), TIME_BIT).otherwise(0))
    # Fields of all columns go through one short expression, which stays fast for tables with many columns.
    fields = texts.select(F.posexplode(F.array(*[_field(name) for name in texts.columns])).alias("place", "field")).where(field.isNotNull())
    found = dict(fields.groupBy("place").agg(F.bit_and(bits)).collect())
    return {name: None if place not in found else next((kind for kind, bit in TYPE_BITS.items() if found[place] & bit), "string")
            for place, name in enumerate(texts.columns)}


def settle_types(found: dict[str, str | None], expected: T.StructType) -> dict[str, str]:
    """The expected type of each column where all its fields can be kept in it, else the type found."""
    holds = {"bigint": {"bigint", "double", "string"}, "double": {"double", "string"}, "timestamp": {"timestamp", "string"}, "string": {"string"}}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    return {name: wanted[name] if name in wanted and (kind is None or wanted[name] in holds[kind]) else kind or "string"
            for name, kind in found.items()}


def with_types(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    return texts.select(*[(_field(n) if types[n] == "string" else _as(_field(n), types[n])).alias(n) for n in texts.columns])


def scan_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", expected: T.StructType | None = None) -> tuple[DataFrame, dict[str, str | None]]:
    """Typed rows of a headed CSV folder, and the type found for each column (None if it has only nulls)."""
    texts = read_text_csv(spark, path, encoding)
    found = column_types(texts)
    return with_types(texts, settle_types(found, expected or T.StructType([]))), found
