"""Category encodings: sorted label codes and drop-first indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


#: Size of the values of a column, up to which their codes are sent to every task.
BROADCAST_BYTES = 16 << 20


def _q(name: str):
    return F.col(f"`{name}`")


def dense_codes(values: DataFrame, group: Sequence[str], value: str, code: str = "code") -> DataFrame:
    """Number distinct ``value`` rows 0..n-1 in sorted order within each ``group``, spread over tasks.

    A window over the whole group would send every distinct value of a column to one
    task.  Instead the rows are range-partitioned by (group, value) and saved, so each
    value's task is fixed; each task numbers its own rows, and a small table of row
    counts per (task, group) gives each task's starting offset.
    """
    group = list(group)
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.repartitionByRange(n, *group, value).withColumn("__part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = F.row_number().over(Window.partitionBy("__part", *group).orderBy(value))
    counts = ranged.groupBy("__part", *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", *group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = ranged.withColumn("__local", local).join(offsets, ["__part", *group])
    return numbered.select(*values.columns, (F.col("__offset") + F.col("__local") - 1).cast("int").alias(code))


def code_dictionary(df: DataFrame, column: str, null_text: str | None = None) -> DataFrame:
    """Distinct values of a column with codes 0..k-1 in code-point order.

    The dictionary is computed from the data (one row per distinct value) and joined
    back; adaptive execution broadcasts it when its measured size is small and falls
    back to a shuffle join otherwise.
    """
    v = _q(column) if null_text is None else F.coalesce(_q(column), F.lit(null_text))
    values = df.select(v.alias("__value")).where(F.col("__value").isNotNull()).distinct()
    return dense_codes(values, [], "__value", "__code")


def fit_code_dictionaries(df: DataFrame, columns: Sequence[str], null_text: str | None = None) -> DataFrame:
    """(column, value, code) for all columns at once: one pass, numbered in parallel (see ``dense_codes``)."""
    def v(c):
        return F.col(f"`{c}`").cast("string") if null_text is None else F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_text))

    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v(c).alias("value")) for c in columns])).alias("e"))
    values = stacked.select("e.column", "e.value").where(F.col("value").isNotNull()).distinct()
    return dense_codes(values, ["column"], "value")


def fit_dictionaries(df: DataFrame, columns: Sequence[str], null_text: str | None = None) -> dict[str, DataFrame]:
    """The codes of each column as ``label_encode`` takes them, one row per distinct value.

    Adaptive execution broadcasts a column's share when it is measured small.
    """
    fitted = cut_lineage(fit_code_dictionaries(df, columns, null_text))
    return {c: fitted.where(F.col("column") == c).select(F.col("value").alias("__value"), F.col("code").alias("__code")) for c in columns}


def broadcast_small(dictionaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same codes, marked for broadcast where a column's values are few.

    Rows that look up their codes then stay where they are.  In a shuffle, all rows with a frequent value, such as the text
    for null, would meet in one task.
    """
    size = F.coalesce(F.sum(F.octet_length("__value") + 16), F.lit(0))
    return {c: F.broadcast(d) if d.select(size).first()[0] <= BROADCAST_BYTES else d for c, d in dictionaries.items()}


def label_encode(
    df: DataFrame,
    columns: Sequence[str],
    null_text: str | None = None,
    suffix: str | None = None,
    dictionaries: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Replace each text column by its sorted code (or add ``<col><suffix>``).

    ``null_text`` treats null as that ordinary text level (e.g. ``'nan'``); otherwise a
    null stays null.  Pass ``dictionaries`` to apply codes fitted on other data; unseen
    values then get a null code.
    """
    columns = list(columns)
    if not columns:
        return df
    if dictionaries is None:
        dictionaries = fit_dictionaries(df, columns, null_text)
    out = df
    for i, c in enumerate(columns):
        d = dictionaries.get(c)
        key = F.col(f"`{c}`") if null_text is None else F.coalesce(F.col(f"`{c}`"), F.lit(null_text))
        tmp = f"__key_{i}"
        out = out.withColumn(tmp, key.cast("string"))
        out = out.join(d.withColumnRenamed("__value", tmp), on=tmp, how="left")
        target = c if suffix is None else f"{c}{suffix}"
        out = out.withColumn(target, F.col("__code").cast("int")).drop("__code", tmp)
    if suffix is None:
        return out.select(*df.columns)
    return out.select(*df.columns, *[f"{c}{suffix}" for c in columns])


def fit_indicators(df: DataFrame, columns: Sequence[str]) -> tuple[PipelineModel, dict[str, list[str]]]:
    """Fit 0/1 indicators for all levels of each text column but the first sorted one.

    Returns a model that adds them as one sparse vector per column (see ``indicator_vectors``), so a column may have
    any number of levels, and the sorted levels.  Null (and a level unseen in ``df``) is all zeros.
    """
    columns = list(columns)
    found = StringIndexer(inputCols=columns, outputCols=[f"{c}_code" for c in columns], stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(df)
    levels = {c: list(labels) for c, labels in zip(columns, found.labelsArray)}
    coded = [c for c in columns if len(levels[c]) > 1]
    if not coded:
        return PipelineModel([]), levels
    # The first level is left out of the labels, so it shares the last code with null and unseen ones, which the encoder drops.
    codes = PipelineModel([StringIndexerModel.from_labels(levels[c][1:], inputCol=c, outputCol=f"{c}_code", handleInvalid="keep")
                           for c in coded])
    encoder = OneHotEncoder(inputCols=[f"{c}_code" for c in coded], outputCols=indicator_vectors(levels))
    return PipelineModel([*codes.stages, encoder.fit(codes.transform(df))]), levels


def indicator_vectors(levels: dict[str, list[str]]) -> list[str]:
    """Names of the indicator vectors; a column with one level has none."""
    return [f"{c}_indicators" for c, known in levels.items() if len(known) > 1]


def indicator_names(levels: dict[str, list[str]]) -> list[str]:
    """``<column>_<level>`` for each place of the indicator vectors, in order."""
    return [f"{c}_{level}" for c, known in levels.items() for level in known[1:]]
