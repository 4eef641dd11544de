"""Row filters shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_in(df: DataFrame, selections: Mapping[str, Sequence | None]) -> DataFrame:
    """Keep rows whose column equals one of the selected values, exactly.

    Each non-empty selection is ANDed; an empty or missing selection filters nothing.
    Null never matches a selection.
    """
    for column, values in selections.items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is greater than zero (null fails)."""
    for c in columns:
        df = df.where(F.col(c) > 0)
    return df


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any of the named) columns."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def presence_flag(column: str):
    """1 where a value is present, else 0."""
    return F.col(column).isNotNull().cast("int")
