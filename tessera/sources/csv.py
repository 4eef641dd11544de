"""Headed CSV folders: lossless export and typed reads (declared schema, chosen encoding).

Spark writes a folder of part files.  The options below make the round trip exact:
RFC 4180 quoting (quotes doubled), no whitespace trimming on write, null written as an
empty field and empty text as ``""``, multi-line values, and timestamps with
microseconds and an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A field may hold line breaks, so a file can't be split and is read by one task.
ROWS_PER_FILE = 250_000
NULL_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

# Names a reader may meet for the same single-byte Western European encoding.
_ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
                     "iso8859-1": "ISO-8859-1", "cp1252": "windows-1252", "utf8": "UTF-8", "utf-8": "UTF-8",
                     # Without escapes in it, text in this encoding is Latin-1.
                     "unicode_escape": "ISO-8859-1"}


def charset(name: str) -> str:
    return _ENCODING_ALIASES.get(name.lower(), name)


def csv_options(encoding: str = "UTF-8") -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        "encoding": charset(encoding),
    }


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = "UTF-8") -> None:
    """Write a folder of headed CSV files of bounded length (overwriting by default)."""
    opts = csv_options(encoding)
    opts.update({"nullValue": "", "emptyValue": '""', "quoteAll": "false", "maxRecordsPerFile": str(ROWS_PER_FILE)})
    df.write.mode(mode).options(**opts).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8", drop_undecodable: bool = False
) -> DataFrame:
    """Read a folder (or file) of headed CSV with a declared schema, never inferring types.

    An empty field reads as null and ``""`` as empty text.  With ``drop_undecodable``,
    bytes that are not valid in the encoding (decoded as U+FFFD) are removed from text.
    """
    opts = csv_options(encoding)
    # The parser hands an unquoted empty field over as the null marker and a quoted
    # empty field as empty text; a NUL marker keeps the two apart.
    opts.update({"nullValue": NULL_MARKER, "emptyValue": "", "mode": "FAILFAST", "enforceSchema": "false"})
    df = spark.read.options(**opts).schema(schema).csv(path)
    if drop_undecodable:
        from pyspark.sql import functions as F

        df = df.select(*[
            F.regexp_replace(F.col(f.name), "�", "").alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ])
    return df


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Raw header texts of a CSV folder, as written (spaces and punctuation kept)."""
    first = (
        spark.read.options(header="false", quote='"', escape='"', multiLine="true",
                           ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
        .limit(1)
        .collect()
    )
    return [v for v in first[0]] if first else []
