"""Reproducible random splits that do not depend on partitioning.

Each row's draw is a seeded 64-bit hash of a stable row identity mapped to [0, 1):
the same seed and the same rows always give the same assignment, whatever the
number of tasks, and no sort or shuffle is needed.  Sizes are binomial around the
requested fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Cells of draws that are counted per class in a stratified split.
SPLIT_CELLS = 4096
_TWO_POW_53 = float(2 ** 53)


def uniform_draw(seed: int, *identity: Column) -> Column:
    """A value in [0, 1) from a seeded hash of the identity columns."""
    h = F.xxhash64(F.lit(int(seed)), *identity)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_POW_53)


def assign_split(
    df: DataFrame, identity: Sequence[str], test_fraction: float = 0.2, seed: int = 42,
    column: str = "split", labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add ``column`` = test label for a ``test_fraction`` share of rows, train label otherwise."""
    u = uniform_draw(seed, *[F.col(c) for c in identity])
    return df.withColumn(column, F.when(u < F.lit(test_fraction), F.lit(labels[1])).otherwise(F.lit(labels[0])))


def stratified_split(
    df: DataFrame, identity: Sequence[str], label: str, test_fraction: float = 0.3, seed: int = 42,
    column: str = "split",
) -> DataFrame:
    """Hold out ``test_fraction`` of every class, to within one row.

    Rows are drawn by hash and the smallest draws of each class are held out.  Draws are counted in cells, so only the
    rows of the cell in which a class's share ends are put in order.  Rows with equal identities stay together.
    """
    drawn = df.withColumn("__draw", uniform_draw(seed, *[F.col(c) for c in identity])).withColumn("__class", F.col(label))
    keyed = drawn.select("__class", "__draw", F.floor(F.col("__draw") * SPLIT_CELLS).alias("__cell"))
    cells = keyed.groupBy("__class", "__cell").agg(F.count(F.lit(1)).alias("__n"))
    so_far, whole = Window.partitionBy("__class").orderBy("__cell"), Window.partitionBy("__class")
    ends = (cells.withColumn("__before", F.sum("__n").over(so_far) - F.col("__n"))
            .withColumn("__wanted", F.round(F.sum("__n").over(whole) * F.lit(test_fraction)))
            .where("__before < __wanted AND __wanted <= __before + __n")
            .select(F.col("__class").alias("__its_class"), F.col("__cell").alias("__its_cell"), "__before", "__wanted"))
    last = keyed.join(ends, F.col("__class").eqNullSafe(F.col("__its_class")) & (F.col("__cell") == F.col("__its_cell")))
    place = F.col("__before") + F.row_number().over(Window.partitionBy("__class").orderBy("__draw"))
    cuts = cut_lineage(last.withColumn("__place", place).where("__place = __wanted")
                       .select("__its_class", F.col("__draw").alias("__cut")))
    split = drawn.join(cuts, F.col("__class").eqNullSafe(F.col("__its_class")), "left")
    return split.select(*df.columns, F.when(F.col("__draw") <= F.col("__cut"), "test").otherwise("train").alias(column))
