"""CSV files without a schema: null tokens, types and what turns a column into text."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import types as T

from tessera.sources import csv as csv_io
from tessera.sources import csv_scan

UTC = datetime.timezone.utc


def scan(spark, *files: str, encoding: str = "UTF-8", expected=None):
    folder = tempfile.mkdtemp(prefix="run-scan-", dir="/tmp")
    for i, text in enumerate(files):
        with open(os.path.join(folder, f"{i}.csv"), "wb") as file:
            file.write(text.encode("latin-1" if encoding != "UTF-8" else encoding))
    return csv_scan.scan_csv(spark, folder, encoding, expected)


@pytest.mark.parametrize("token", csv_scan.NULL_TOKENS)
def test_each_null_token(spark, token):
    table, found = scan(spark, f"k,n,t\n1,{token},x\n2,7, {token or 'a'}\n")
    assert found == {"k": "bigint", "n": "bigint", "t": "string"}
    assert [tuple(r) for r in table.orderBy("k").collect()] == [(1, None, "x"), (2, 7, f" {token or 'a'}")]


# A column of usual fields, its type, and a field that turns it into text.
@pytest.mark.parametrize("fields, kind, odd", [
    (["1", "-20", "9223372036854775807"], "bigint", "1a"), (["0", "5"], "bigint", "007"), (["1", "2.5", "1e3", ".5"], "double", "1,5"),
    (["1.5"], "double", "12345678901234567"), (["2024-02-29 10:00:00", "2024-03-01T00:00:00.123456Z"], "timestamp", "2023-02-29 10:00:00"),
    (["2024-03-01 10:00:00"], "timestamp", "5"), (["9223372036854775807"], "bigint", "9223372036854775808"), (["3"], "bigint", "Infinity")])
def test_one_field_turns_a_column_into_text(spark, fields, kind, odd):
    lines = lambda values: "a b\n" + "".join(f'"{v}"\n' for v in values)
    table, found = scan(spark, lines(fields), "a b\nNA\n")
    assert found == {"a b": kind} and table.schema[0].dataType.simpleString() == kind
    assert table.where("`a b` IS NOT NULL").count() == len(fields)
    # The odd field may be in any file.
    table, found = scan(spark, lines(fields), lines([odd]))
    assert found == {"a b": "string"}
    assert sorted(r[0] for r in table.collect()) == sorted([*fields, odd])


def test_values_survive(spark):
    table, _ = scan(spark, 'id,at,"say ""hi"""\n7,2024-07-01 12:00:00.000001," two\nlines, "\n7,2024-07-01T12:00:00+02:00,é\n', encoding="unicode_escape")
    rows = sorted(tuple(r) for r in table.selectExpr("id", "unix_micros(at)", "`say \"hi\"`").collect())
    micros = lambda hour: int(datetime.datetime(2024, 7, 1, hour, tzinfo=UTC).timestamp()) * 1_000_000
    assert rows == [(7, micros(10), "é"), (7, micros(12) + 1, " two\nlines, ")]


def test_expected_types_hold_unless_a_value_would_be_lost(spark):
    expected = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType()),
                             T.StructField("d", T.TimestampType())])
    table, found = scan(spark, "a,b,c,d\n1,1,x,\n2,1.0,1,\n", expected=expected)
    assert found == {"a": "bigint", "b": "double", "c": "string", "d": None}
    assert [f.dataType.simpleString() for f in table.schema] == ["double", "string", "string", "timestamp"]
    assert sorted(tuple(r) for r in table.collect()) == [(1.0, "1", "x", None), (2.0, "1.0", "1", None)]


def test_header_without_rows(spark):
    table, found = scan(spark, "a,b\n")
    assert table.columns == ["a", "b"] and table.count() == 0 and found == {"a": None, "b": None}


def test_long_tables_are_written_as_several_files(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 4)
    folder = tempfile.mkdtemp(prefix="run-files-", dir="/tmp") + "/rows"
    csv_io.write_csv(spark.range(10).coalesce(1), folder)
    assert sum(name.endswith(".csv") for name in os.listdir(folder)) == 3
    table, _ = csv_scan.scan_csv(spark, folder)
    assert sorted(r.id for r in table.collect()) == list(range(10))
