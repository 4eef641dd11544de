"""Exact k-nearest-neighbour search and voting, without a cross product.

1. Training rows are collapsed to distinct feature vectors, each keeping only its k
   smallest (key, label) entries: no more than k copies of one vector can be among
   anyone's k nearest.  The top-k per vector runs on salted sub-groups first, so a
   vector repeated in a large share of the rows is never sorted by one task.
2. The space is halved again and again, across its widest feature, into blocks of a
   bounded number of training vectors.  A sample of bounded size places the cuts; every
   vector is put into a block.
3. The k-th distance within a query's own block bounds its k-th distance over all blocks.
   The query then visits each block whose box of vectors lies within that bound, so
   no neighbour can be missed.  Ties are broken by training key.

Blocks are narrow in every feature that spreads the vectors, so a query visits few of them.
"""

from __future__ import annotations

import math
from functools import reduce
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SALT_BUCKETS = 16
#: Training vectors for which one block is planned, as a multiple of k.
BOUNDING_ROWS = 100
#: Vectors from which the cuts between blocks are placed; fewer than twice as many are taken.
CUT_ROWS = 50_000
#: Distances that are held at once.
HELD = 1 << 17


def collapse_training(train: DataFrame, features: Sequence[str], key: str, label: str, k: int) -> DataFrame:
    """Distinct training vectors, each with (up to) its k smallest-key entries exploded back to rows."""
    salted = train.select(*features, key, label, F.pmod(F.xxhash64(key), F.lit(SALT_BUCKETS)).alias("__salt"))
    w1 = Window.partitionBy(*features, "__salt").orderBy(key)
    first = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*features).orderBy(key)
    return first.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k).drop("__r")


def plan_cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the points ``depth`` times: feature and value of each cut.  Cut i is followed by 2i (up to the value) and 2i + 1."""
    feature, value = np.zeros(2 ** depth, np.int64), np.full(2 ** depth, np.inf)
    parts = {1: points}
    for i in range(1, 2 ** depth):
        part = parts.pop(i)
        if len(part):
            feature[i] = part.std(axis=0).argmax()
            along = np.sort(part[:, feature[i]])
            below = along[along < along[-1]]
            if len(below):
                value[i] = min(along[len(along) // 2], below[-1])
        above = part[:, feature[i]] > value[i]
        parts[2 * i], parts[2 * i + 1] = part[~above], part[above]
    return feature, value


def block_of(points: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    block, rows = np.ones(len(points), np.int64), np.arange(len(points))
    for _ in range(len(value).bit_length() - 1):
        block = 2 * block + (points[rows, feature[block]] > value[block])
    return block


def blocks_within(points: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray, size: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The (point, block) pairs whose squared distance is within the point's bound.

    The boxes of vectors, ``low`` to ``high``, are numbered as the cuts.  A point without a bound gets that of the
    farthest corner of its nearest boxes that hold k vectors.
    """
    at, box = np.arange(len(points)), np.ones(len(points), np.int64)
    while True:
        far = np.where(size[box] >= k, (np.maximum(np.abs(points[at] - low[box]), np.abs(points[at] - high[box])) ** 2).sum(axis=1) * (1 + 1e-9), np.inf)
        np.minimum.at(bound, at, far)
        gap = np.maximum(np.maximum(low[box] - points[at], points[at] - high[box]), 0)
        near = np.zeros(len(at))
        for f in range(points.shape[1]):
            near += gap[:, f] ** 2
        kept = (size[box] > 0) & (near <= bound[at])
        at, box = at[kept], box[kept]
        if not len(box) or 2 * box[0] >= len(size):
            return at, box
        at, box = np.repeat(at, 2), np.repeat(2 * box, 2) + np.tile([0, 1], len(box))


def _distances(points: np.ndarray, vectors: np.ndarray):
    """Squared distances of some points after others to all vectors, with the place of the first point."""
    step = max(1, HELD // max(1, len(vectors)))
    for first in range(0, len(points), step):
        some = points[first:first + step]
        total = np.zeros((len(some), len(vectors)))
        for f in range(points.shape[1]):
            total += (some[:, f, None] - vectors[:, f]) ** 2
        yield first, total


def nearest_neighbours(
    train: DataFrame, test: DataFrame, features: Sequence[str], k: int, train_key: str, test_key: str, label: str,
) -> DataFrame:
    """The k nearest training rows of every test row: (test_key, rank 1..k, distance, neighbour label).

    ``train_key`` orders ties (smaller first) and must be unique per training row.  Rows
    with a missing feature have no distance: they are neither neighbours nor queries.
    """
    features = list(features)
    present = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    train, test = train.where(present), test.where(present)
    x = [f"x{i}" for i in range(len(features))]
    numbers = [F.col(f).cast("double").alias(c) for f, c in zip(features, x)]
    columns = ", ".join(f"{c} double" for c in x)

    # From here on numbers stand for the keys; those of training rows are in the order of their keys.
    vectors = cut_lineage(collapse_training(train, features, train_key, label, k).orderBy(train_key).select(
        *numbers, F.monotonically_increasing_id().alias("t_no"), F.col(label).cast("int").alias("t_label")))
    queries = test.select(F.col(test_key).alias("q_key"), *numbers, F.monotonically_increasing_id().alias("q_no"))
    queries = cut_lineage(queries.withColumn("q_no", F.min("q_no").over(Window.partitionBy("q_key"))))

    n = vectors.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / (BOUNDING_ROWS * k))))
    some = vectors.where(F.pmod(F.xxhash64("t_no"), F.lit(max(1, n // CUT_ROWS))) == 0).select(*x).toPandas().to_numpy(float)
    feature, value = plan_cuts(some, depth)

    def place(batches):
        for batch in batches:
            yield batch.assign(block=block_of(batch[x].to_numpy(), feature, value))

    # The work of a block is in its distances, not its bytes, so blocks are dealt to a fixed number of tasks.
    n_tasks = 4 * train.sparkSession.sparkContext.defaultParallelism
    by_block = lambda rows: rows.repartition(n_tasks, "block").groupBy("block")
    placed = cut_lineage(vectors.mapInPandas(place, f"{columns}, t_no long, t_label int, block long"))
    low, high, size = np.full((2 << depth, len(x)), np.inf), np.full((2 << depth, len(x)), -np.inf), np.zeros(2 << depth, np.int64)
    for row in placed.groupBy("block").agg(F.count(F.lit(1)), F.array(*[F.min(c) for c in x]), F.array(*[F.max(c) for c in x])).collect():
        size[row[0]], low[row[0]], high[row[0]] = row[1:]
    for i in range((1 << depth) - 1, 0, -1):
        size[i], low[i], high[i] = size[2 * i:2 * i + 2].sum(), low[2 * i:2 * i + 2].min(axis=0), high[2 * i:2 * i + 2].max(axis=0)

    def visit(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        points, bound = asked[x].to_numpy(), np.full(len(asked), np.inf)
        if len(own) >= k:
            for first, found in _distances(points, own[x].to_numpy()):
                bound[first:first + len(found)] = np.partition(found, k - 1, axis=1)[:, k - 1]
        at, block = blocks_within(points, bound, low, high, size, k)
        return asked[[*x, "q_no"]].iloc[at].assign(bound=bound[at], block=block)

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("t_no")
        bound, found = asked.bound.to_numpy(), []
        for first, squares in _distances(asked[x].to_numpy(), block[x].to_numpy()):
            q, t = np.nonzero(squares <= bound[first:first + len(squares), None])
            d2 = squares[q, t]
            order = np.lexsort((t, d2, q))
            q, t, d2 = q[order], t[order], d2[order]
            nearest = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((first + q[nearest], t[nearest], d2[nearest]))
        q, t, d2 = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
        return pd.DataFrame({"q_no": asked.q_no.to_numpy()[q], "t_no": block.t_no.to_numpy()[t], "t_label": block.t_label.to_numpy()[t], "d2": d2})

    asked = queries.select(*x, "q_no").mapInPandas(place, f"{columns}, q_no long, block long")
    visits = by_block(asked).cogroup(by_block(placed)).applyInPandas(visit, f"{columns}, q_no long, bound double, block long")
    near = by_block(visits).cogroup(by_block(placed)).applyInPandas(compare, "q_no long, t_no long, t_label int, d2 double")
    top = near.withColumn("rank", F.row_number().over(Window.partitionBy("q_no").orderBy("d2", "t_no"))).where(F.col("rank") <= k)
    return top.join(queries.select("q_no", "q_key").distinct(), "q_no").select(
        F.col("q_key").alias(test_key), F.col("rank").cast("int"), F.sqrt("d2").alias("distance"), F.col("t_label").alias("neighbour_label"))


def votes(neighbours: DataFrame, test_key: str, k_values: Sequence[int]) -> DataFrame:
    """Majority vote of the first k neighbours for each k (ties to the smaller label 0).

    Running counts of label-1 neighbours by rank give every k from one neighbour list.
    """
    w = Window.partitionBy(test_key).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    running = neighbours.withColumn("ones", F.sum(F.col("neighbour_label").cast("int")).over(w))
    kept = running.where(F.col("rank").isin(list(k_values)))
    pred = F.when(F.col("ones") * 2 > F.col("rank"), F.lit(1)).otherwise(F.lit(0))
    return kept.select(test_key, F.col("rank").alias("k"), pred.alias("prediction"))
