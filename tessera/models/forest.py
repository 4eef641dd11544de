"""Random forests whose trees may be fully grown on tables of any size.

A fully grown tree gains nodes with every row, so neither the driver nor a task can hold a whole forest of them.

1. Features are cut into at most 128 bins, at their quantiles or between their values where these are few.
2. Spark ML grows the trunks: the first levels of all trees, down to branches of a bounded number of rows.
3. Grouped tasks finish one branch of one tree each, on a bootstrap draw of the branch's rows.  The branches are kept as a
   table with one row each.
4. To predict, rows meet their branch of every tree; the trees' answers are averaged.  Rows with equal bins are sent once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Rows for which one branch is planned.  A branch is finished by one task.
BRANCH_ROWS = 400_000
#: Bins of a feature; a bin's number fits a signed byte.
MAX_BINS = 128
#: Features with at most this many values are cut between all of them.
FEW_VALUES = 100
NODE = np.dtype([("feature", "<i2"), ("cut", "i1"), ("left", "<i4"), ("value", "<f8")])


# ----------------------------------------------------------------- bins

def fit_cuts(rows: DataFrame, n_features: int) -> list[list[float]]:
    """The upper bounds of each feature's bins but the last, for an array column ``x``."""
    x = [F.col("x")[i] for i in range(n_features)]
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    found = rows.agg(F.array(*[F.approx_count_distinct(c) for c in x]), F.array(*[F.percentile_approx(c, shares, 10_000) for c in x])).first()
    few = [i for i in range(n_features) if found[0][i] <= FEW_VALUES]
    values = dict(zip(few, rows.agg(*[F.sort_array(F.collect_set(x[i])) for i in few]).first())) if few else {}
    between = lambda v: [(a + b) / 2 for a, b in zip(v, v[1:])][:MAX_BINS - 1]
    return [between(values[i]) if i in values else sorted(set(found[1][i])) for i in range(n_features)]


def binned(features: str, cuts: list[list[float]]):
    """The bin of every feature of a vector column, as an array."""
    @F.pandas_udf("array<tinyint>")
    def bins(x: pd.Series) -> pd.Series:
        table = np.stack(x.to_numpy()) if len(x) else np.empty((0, len(cuts)))
        return pd.Series(list(np.stack([np.searchsorted(c, table[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.int8)))

    return bins(vector_to_array(features))


# ----------------------------------------------------------------- one branch

def _cells(node: np.ndarray, bins: np.ndarray, n_nodes: int, n_bins: int, weight: np.ndarray, total: np.ndarray):
    """The (node, bin) cells that hold rows, in order, with the sums of their weights and labels."""
    cell = node * n_bins + bins
    if n_nodes * n_bins <= 4 * len(cell):
        weights = np.bincount(cell, weight)
        at = np.flatnonzero(weights)
        return at, weights[at], np.bincount(cell, total)[at]
    order = np.argsort(cell)
    cell = cell[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[starts], np.add.reduceat(weight[order], starts), np.add.reduceat(total[order], starts)


def grow_branch(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, tried: int, draw: np.random.Generator):
    """Grow a tree by the largest decrease of the squared error; return its nodes and each feature's share of the decrease.

    ``bins`` has a row per feature.  Every node tries ``tried`` features drawn at random.
    """
    n_features, n_bins = len(bins), bins.max(axis=1).astype(np.int64) + 1
    centre = np.average(label, weights=weight)
    total = (label - centre) * weight
    # Smaller decreases come from rounding.
    least = 1e-9 * float(total @ (label - centre)) / weight.sum() + 1e-20 * centre ** 2
    node, n_nodes, known = np.zeros(len(label), np.int64), 1, 0
    levels, gains = [], np.zeros(n_features)
    for level in range(depth + 1):
        weights, totals = np.bincount(node, weight, n_nodes), np.bincount(node, total, n_nodes)
        nodes = np.zeros(n_nodes, NODE)
        nodes["feature"], nodes["value"] = -1, totals / weights + centre
        best = np.full(n_nodes, least)
        tries = np.argsort(draw.random((n_nodes, n_features)), axis=1)[:, :tried] if tried < n_features else None
        for f in range(n_features if level < depth else 0):
            rows = slice(None) if tries is None else np.flatnonzero((tries == f).any(axis=1)[node])
            if not len(node[rows]):
                continue
            at, left, left_total = _cells(node[rows], bins[f][rows], n_nodes, n_bins[f], weight[rows], total[rows])
            owner = at // n_bins[f]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            cells = np.diff(starts, append=len(at))
            # Sums over the cells of a node up to and with each cell.
            so_far = lambda v: np.cumsum(v) - np.repeat(np.cumsum(v)[starts] - v[starts], cells)
            left, left_total = so_far(left), so_far(left_total)
            right, right_total = weights[owner] - left, totals[owner] - left_total
            gain = np.where(right > 0.5, left_total ** 2 / left + right_total ** 2 / np.maximum(right, 1) - totals[owner] ** 2 / weights[owner], 0)
            top = np.repeat(np.maximum.reduceat(gain, starts), cells)
            # Of equal gains the first cell is written last.
            hits = np.flatnonzero((gain == top) & (gain > best[owner]))[::-1]
            best[owner[hits]] = gain[hits]
            nodes["feature"][owner[hits]], nodes["cut"][owner[hits]] = f, at[hits] % n_bins[f]
        split = nodes["feature"] >= 0
        place = np.cumsum(split) - 1
        known += n_nodes
        nodes["left"] = np.where(split, known + 2 * place, 0)
        gains += np.bincount(nodes["feature"][split], best[split], n_features)
        levels.append(nodes)
        if not split.any():
            break
        on = split[node]
        bins, total, weight, node = bins[:, on], total[on], weight[on], node[on]
        node = 2 * place[node] + (bins[nodes["feature"][node], np.arange(len(node))] > nodes["cut"][node])
        n_nodes = 2 * int(split.sum())
    return np.concatenate(levels), gains


def follow(nodes: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
    """The value that each row (of a row per feature) reaches within ``depth`` levels."""
    at, moving = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    for _ in range(depth):
        moving = moving[nodes["feature"][at[moving]] >= 0]
        if not len(moving):
            break
        here = nodes[at[moving]]
        at[moving] = here["left"] + (bins[here["feature"], moving] > here["cut"])
    return nodes["value"][at]


def _by_leaf(leaf: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The given rows, split by their leaf."""
    rows = rows[np.argsort(leaf[rows], kind="stable")]
    for some in np.split(rows, np.flatnonzero(np.diff(leaf[rows])) + 1):
        if len(some):
            yield int(leaf[some[0]]), some


def _table(pieces: Sequence[bytes], n_features: int) -> np.ndarray:
    """Packed rows of bins as one table with a row per feature."""
    return np.ascontiguousarray(np.frombuffer(b"".join(pieces), np.int8).reshape(-1, n_features).T)


# ----------------------------------------------------------------- the forest

class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most levels below the root", TypeConverters.toInt)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy", "features tried at a split: all or sqrt", TypeConverters.toString)
    classify = Param(Params._dummy(), "classify", "whether labels are the classes 0 and 1", TypeConverters.toBoolean)

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(numTrees=100, maxDepth=30, featureSubsetStrategy="all", classify=False, seed=42)
        self._set(**settings)


class Forest(_ForestParams, Estimator):
    """Fits a ``ForestModel`` to a vector of features and a numeric label."""

    def _fit(self, dataset: DataFrame) -> ForestModel:
        n_trees, depth, seed = (self.getOrDefault(p) for p in (self.numTrees, self.maxDepth, self.seed))
        features = self.getFeaturesCol()
        rows = cut_lineage(dataset.select(features, F.col(self.getLabelCol()).cast("double").alias("label")))
        found = rows.first()
        if found is None:
            raise ValueError("a forest needs at least one training row")
        n_features = len(found[0])
        cuts = fit_cuts(rows.select(vector_to_array(features).alias("x")), n_features)
        rows = cut_lineage(rows.select(binned(features, cuts).alias("bins"), "label"))
        trunk, trunk_depth, finished = self._fit_trunk(rows)
        tried = n_features if self.getOrDefault(self.featureSubsetStrategy) == "all" else math.ceil(math.sqrt(n_features))

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            task = TaskContext.get().partitionId()
            for number, batch in enumerate(batches):
                bins, label, leaves = np.stack(batch.bins), batch.label.to_numpy(), np.stack(batch.leaf).astype(np.int64)
                pieces = []
                for tree in range(n_trees):
                    weight = np.random.default_rng([seed, task, number, tree]).poisson(1, len(label))
                    weight = weight if weight.any() else np.ones_like(weight)
                    for leaf, at in _by_leaf(leaves[:, tree], np.flatnonzero(weight)):
                        taken = weight[at]
                        if (tree, leaf) in finished:
                            at, taken = at[:1], taken.sum(keepdims=True)
                        pieces.append((tree, leaf, task, number, bins[at].astype(np.int8).tobytes(), label[at].tobytes(), taken.astype("<i4").tobytes()))
                yield pd.DataFrame(pieces, columns=["tree", "leaf", "task", "number", "bins", "label", "weight"])

        def finish(key: tuple[int, int, int], pieces: pd.DataFrame) -> pd.DataFrame:
            pieces = pieces.sort_values(["task", "number"])
            label, weight = np.frombuffer(b"".join(pieces.label)), np.frombuffer(b"".join(pieces.weight), "<i4").astype(float)
            nodes, gains = grow_branch(_table(pieces.bins, n_features), label, weight, depth - trunk_depth, tried, np.random.default_rng([seed, *key]))
            return pd.DataFrame({"tree": [key[1]], "leaf": [key[2]], "nodes": [nodes.tobytes()], "gains": [gains], "weight": [weight.sum()],
                                 "total": [weight @ label], "squares": [weight @ label ** 2]})

        # A few tasks per core, with as many trees each.
        n_tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
        dealt = (with_leaves(trunk, trunk_depth, rows).select("bins", "label", "leaf").sortWithinPartitions("bins", "label")
                 .mapInPandas(deal, "tree int, leaf int, task int, number int, bins binary, label binary, weight binary"))
        branches = cut_lineage(
            dealt.withColumn("part", F.pmod(F.col("tree") + F.col("leaf"), F.lit(n_tasks))).repartitionById(n_tasks, "part").groupBy("part", "tree", "leaf")
            .applyInPandas(finish, "tree int, leaf int, nodes binary, gains array<double>, weight double, total double, squares double"))
        model = ForestModel(trunk, trunk_depth, cuts, branches.select("tree", "leaf", "nodes"), _importances(trunk, branches, n_features))
        return self._copyValues(model)

    def _fit_trunk(self, rows: DataFrame) -> tuple[RandomForestRegressionModel, int, set[tuple[int, int]]]:
        """The trees' first levels, their number, and the (tree, leaf) pairs whose rows all have one label."""
        n_rows, most = rows.count(), self.getOrDefault(self.maxDepth)
        depth = min(most, math.ceil(math.log2(n_rows / BRANCH_ROWS)) + 1) if n_rows > BRANCH_ROWS else 0
        while True:
            # A trunk without levels is the same for any rows.
            grown = rows if depth else rows.limit(1)
            trunk = RandomForestRegressor(
                numTrees=self.getOrDefault(self.numTrees), maxDepth=depth, maxBins=MAX_BINS, seed=self.getOrDefault(self.seed), leafCol="leaf",
                featureSubsetStrategy=self.getOrDefault(self.featureSubsetStrategy), minInstancesPerNode=max(20, BRANCH_ROWS // 400),
                featuresCol="vector", maxMemoryInMB=1024).fit(with_vector(grown))
            if depth == 0:
                return trunk, 0, set()
            sizes = (trunk.transform(with_vector(rows)).select("label", F.posexplode(vector_to_array("leaf")).alias("tree", "leaf")).groupBy("tree", "leaf")
                     .agg(F.count(F.lit(1)).alias("n"), (F.min("label") == F.max("label")).alias("finished")).collect())
            largest = max((r.n for r in sizes if not r.finished), default=0)
            if largest <= 2 * BRANCH_ROWS or depth >= min(most, 12):
                return trunk, depth, {(r.tree, int(r.leaf)) for r in sizes if r.finished}
            depth = min(most, depth + 2)

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, ForestModel]]:
        """Fit once where only the number of trees and their depth differ: the smaller forests are parts of the largest."""
        if any(set(m) - {self.numTrees, self.maxDepth} for m in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        each = [self.copy(m) for m in paramMaps]
        whole = self.copy({p: max(e.getOrDefault(p) for e in each) for p in (self.numTrees, self.maxDepth)}).fit(dataset)
        return iter([(i, e._copyValues(whole.copy())) for i, e in enumerate(each)])


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vector", array_to_vector(F.col("bins").cast("array<double>")))


def with_leaves(trunk: RandomForestRegressionModel, trunk_depth: int, rows: DataFrame) -> DataFrame:
    """Add the number of the leaf that a row reaches in the trunk of every tree, as an array."""
    if trunk_depth == 0:
        return rows.withColumn("leaf", F.array_repeat(F.lit(0.0), trunk.getOrDefault("numTrees")))
    return trunk.transform(with_vector(rows)).withColumn("leaf", vector_to_array("leaf"))


def tune(forest: Forest, rows: DataFrame, settings: Sequence[tuple[int, int]], folds: int, seed: int) -> ForestModel:
    """Fit a forest with the (number of trees, depth) whose mean R^2 over the folds is best; of equal ones the first.

    Smaller forests are parts of the largest, so each fold grows one forest and passes over its held-out rows once.
    """
    rows = cut_lineage(rows.select(forest.getFeaturesCol(), forest.getLabelCol(), F.floor(F.rand(seed) * folds).alias("__fold")))
    sized = lambda trees, depth: forest.copy({forest.numTrees: trees, forest.maxDepth: depth})
    largest = sized(*(max(sizes) for sizes in zip(*settings)))
    label, scores = F.col(forest.getLabelCol()), np.zeros(len(settings))
    for fold in range(folds):
        found = largest.fit(rows.where(F.col("__fold") != fold)).predict(rows.where(F.col("__fold") == fold), settings, "__found")
        errors = [F.sum((label - F.col("__found")[i]) ** 2) for i in range(len(settings))]
        spread = F.var_pop(label) * F.count(label)
        scores += found.agg(F.array(*[F.coalesce(1 - F.try_divide(e, spread), F.lit(0.0)) for e in errors])).first()[0]
    return sized(*settings[int(np.argmax(scores))]).fit(rows)


def _importances(trunk: RandomForestRegressionModel, branches: DataFrame, n_features: int) -> DenseVector:
    """Each feature's share of the decrease in squared error, averaged over the trees."""
    error = lambda squares, total, weight: squares - total * total / weight
    sums = branches.groupBy("tree").agg(
        F.array(*[F.sum(F.col("gains")[i]) for i in range(n_features)]).alias("gains"),
        (error(F.sum("squares"), F.sum("total"), F.sum("weight")) - F.sum(error(F.col("squares"), F.col("total"), F.col("weight")))).alias("above")).collect()
    mean = np.zeros(n_features)
    trees = trunk.trees
    for r in sums:
        gains = np.array(r.gains) + max(r.above, 0) * trees[r.tree].featureImportances.toArray()
        mean += gains / gains.sum() if gains.sum() > 0 else 0
    return Vectors.dense(mean / mean.sum() if mean.sum() > 0 else mean)


class ForestModel(_ForestParams, Model, MLWritable, MLReadable):
    """A fitted forest: the trunks, and a table of branches with one row each."""

    #: As other fitted classifiers; no summary of the training is kept.
    hasSummary = False

    def __init__(self, trunk: RandomForestRegressionModel, trunk_depth: int, cuts: list[list[float]], branches: DataFrame, importances: DenseVector):
        super().__init__()
        self.trunk, self.trunk_depth, self.cuts, self.branches, self.featureImportances = trunk, trunk_depth, cuts, branches, importances

    @property
    def trees(self) -> list:
        """The trunks of the trees."""
        return self.trunk.trees[:self.getOrDefault(self.numTrees)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = self.predict(dataset, [(self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth))], "__found")
        mean = F.col("__found")[0]
        value = (mean > 0.5).cast("double") if self.getOrDefault(self.classify) else mean
        return found.withColumn(self.getPredictionCol(), value).drop("__found")

    def predict(self, dataset: DataFrame, settings: Sequence[tuple[int, int]], output: str) -> DataFrame:
        """Add an array with the mean answer of the first trees down to a depth, for each (number of trees, depth)."""
        n_trees, n_features = max(trees for trees, _ in settings), len(self.cuts)
        depths, trunk_depth = sorted({depth for _, depth in settings}), self.trunk_depth
        keyed = dataset.withColumn("__bins", binned(self.getFeaturesCol(), self.cuts))
        keys = cut_lineage(keyed.select(F.col("__bins").alias("bins")).distinct().withColumn("row", F.monotonically_increasing_id()))

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bins, leaves, row = np.stack(batch.bins).astype(np.int8), np.stack(batch.leaf).astype(np.int64), batch.row.to_numpy()
                yield pd.DataFrame([(tree, leaf, row[0], (row[at] - row[0]).astype("<i4").tobytes(), bins[at].tobytes()) for tree in range(n_trees)
                                    for leaf, at in _by_leaf(leaves[:, tree], np.arange(len(row)))], columns=["tree", "leaf", "first", "at", "bins"])

        def answer(pieces: pd.DataFrame, branch: pd.DataFrame) -> pd.DataFrame:
            nodes = np.frombuffer(branch.nodes[0], NODE) if len(pieces) else None
            tables = [_table([b], n_features) for b in pieces.bins]
            return pd.DataFrame({"first": pieces["first"], "tree": pieces.tree, "at": pieces["at"], "value": [
                np.concatenate([follow(nodes, t, depth - trunk_depth) for depth in depths]).tobytes() for t in tables]})

        def average(answers: pd.DataFrame) -> pd.DataFrame:
            answers = answers.sort_values("tree")
            at = [np.frombuffer(a, "<i4") for a in answers["at"]]
            values = [np.frombuffer(v).reshape(len(depths), -1) for v in answers.value]
            means = []
            for trees, depth in settings:
                n, place = int((answers.tree < trees).sum()), depths.index(depth)
                means.append(np.bincount(np.concatenate(at[:n]), np.concatenate([v[place] for v in values[:n]])) / trees)
            return pd.DataFrame({"row": answers["first"].iloc[0] + np.arange(len(means[0])), "means": list(np.stack(means, axis=1))})

        dealt = with_leaves(self.trunk, trunk_depth, keys).select("bins", "row", "leaf").mapInPandas(
            deal, "tree int, leaf int, first long, at binary, bins binary")
        answers = dealt.groupBy("tree", "leaf").cogroup(self.branches.where(F.col("tree") < n_trees).groupBy("tree", "leaf")).applyInPandas(
            answer, "first long, tree int, at binary, value binary")
        means = answers.groupBy("first").applyInPandas(average, "row long, means array<double>")
        found = cut_lineage(keys.join(means, "row").select(F.col("bins").alias("__bins"), F.col("means").alias(output)))
        return keyed.join(found, "__bins").drop("__bins")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={
            "trunkDepth": m.trunk_depth, "cuts": m.cuts, "importances": m.featureImportances.toArray().tolist()})
        m.trunk.write().save(path + "/trunk")
        m.branches.write.parquet(path + "/branches")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(RandomForestRegressionModel.load(path + "/trunk"), metadata["trunkDepth"], metadata["cuts"],
                            self.sparkSession.read.parquet(path + "/branches"), Vectors.dense(metadata["importances"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
