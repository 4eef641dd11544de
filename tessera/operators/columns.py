"""Column-level operators: name normalisation, projection by name or type."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalize_name(name: str) -> str:
    """Lower snake case: trim, lower-case, each space to ``_``, delete dots.

    Other characters (brackets, slashes, units) stay as they are.  Applying it twice
    gives the same result.
    """
    return name.strip().lower().replace(" ", "_").replace(".", "")


def collapse_whitespace(name: str) -> str:
    """Trim and collapse runs of whitespace to one space."""
    return _SPACES.sub(" ", name.strip())


def normalize_columns(df: DataFrame, mode: str = "snake") -> DataFrame:
    """Rename every column by ``normalize_name`` (or ``collapse_whitespace``); raise on clashes."""
    rule = normalize_name if mode == "snake" else collapse_whitespace
    names = [rule(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def select_columns(df: DataFrame, names: Sequence[str], lenient: bool = False) -> DataFrame:
    """Project columns in the given order; the lenient form skips absent names."""
    present = set(df.columns)
    if not lenient:
        missing = [n for n in names if n not in present]
        if missing:
            raise ValueError(f"missing columns: {missing}")
    return df.select(*[f"`{n}`" for n in names if n in present])


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Remove columns; the strict form raises on names that are not present."""
    names = list(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*names)


def columns_of_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric, text or date/time columns, in table order."""
    exclude = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        t = f.dataType
        if kind == "numeric" and isinstance(t, T.NumericType):
            out.append(f.name)
        elif kind == "text" and isinstance(t, T.StringType):
            out.append(f.name)
        elif kind == "datetime" and isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append(f.name)
    return out


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep only the numeric, text or date/time columns."""
    return df.select(*[f"`{c}`" for c in columns_of_type(df, kind, exclude)])
