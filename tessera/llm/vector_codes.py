"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds over whole numbers, so results are exact and the same under any partitioning.  Between
rounds each part keeps some of its closest entries with lower bounds of their distances, in rising order, and one bound
for all other entries.  Entries move little from round to round, so most parts can tell from their bounds which entries
might have come nearer than their own, and only these distances are worked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Closest entries that each part tracks at first; later as many as all but a few parts needed in the round before.
TRACKED = 12
FEW = 0.05
#: Components beyond this count as this, so that squared distances fit a long.
LARGEST = 1 << 26
#: Up to this size, squared distances are exact in doubles.
EXACT_IN_DOUBLE = 1 << 20
ROWS_AT_ONCE = 4096
#: Label totals of up to this many labels are sent to every task; more are joined by shuffle.
LABELS_TO_SEND = 1_000_000


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, label, vector) with components ``floor(1024 * x)``; vectors that are null or not all finite are dropped.

    All vectors get the length of the longest, raised to a multiple of four, by zeros at the end.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    kept = vectors.where(F.col(column).isNotNull() & F.forall(column, finite))
    longest = kept.agg(F.max(F.size(column))).first()[0] or 1
    missing = F.array_repeat(F.lit(0), -(-longest // PARTS) * PARTS - F.size(column))
    return kept.select("vec_id", "label", F.concat(F.transform(column, whole), missing).alias("vector"))


def _matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _lists(matrix: np.ndarray, kind: type = np.int32) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(matrix.astype(kind).ravel()))


def _at_least(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares).astype(np.int64)


def _at_most(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares).astype(np.int64) + 1


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all entries."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) > EXACT_IN_DOUBLE:
        return np.stack([((x - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    x, entries = x.astype(np.float64), entries.astype(np.float64)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)).astype(np.int64)


class Nearest:
    """Nearest entries of one part position for a batch of vectors, with what the next round needs.

    ``own`` is the nearest entry (the first of equally near ones) and ``error`` its squared distance.  ``others`` are
    further close entries with their lower ``bounds``; every entry beyond them is at least ``outer`` away.
    """

    def __init__(self, x: np.ndarray, entries: np.ndarray, tracked: int):
        self.x, self.entries = x, entries
        self.own, self.error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        self.others, self.bounds = np.zeros((len(x), tracked), np.int64), np.zeros((len(x), tracked), np.int64)
        self.outer = np.zeros(len(x), np.int64)
        self.needed = np.zeros(len(x), np.int64)

    def search_all(self, rows: np.ndarray) -> None:
        """Look at every entry for some rows."""
        if not len(rows):
            return
        squares, tracked = _squares(self.x[rows], self.entries), self.others.shape[1]
        each = np.arange(len(rows))
        self.own[rows] = squares.argmin(axis=1)
        self.error[rows] = squares[each, self.own[rows]]
        if squares.shape[1] < tracked + 2:
            # So few entries are not worth bounds; with an outer bound of 0 the next round looks at all of them again.
            return
        squares[each, self.own[rows]] = -1
        order = np.argpartition(squares, tracked + 1, axis=1)[:, :tracked + 2]
        close = np.take_along_axis(squares, order, axis=1)
        by_distance = close.argsort(axis=1)
        order, close = np.take_along_axis(order, by_distance, axis=1), np.take_along_axis(close, by_distance, axis=1)
        self.others[rows], self.bounds[rows] = order[:, 1:-1], _at_least(close[:, 1:-1])
        self.outer[rows] = _at_least(close[:, -1])
        self.needed[rows] = tracked

    def follow(self, own: np.ndarray, others: np.ndarray, bounds: np.ndarray, outer: np.ndarray, moved: np.ndarray) -> None:
        """Start from the last round's state; ``moved`` is how far each entry has moved at most."""
        tracked = self.others.shape[1]
        if others.shape[1] > tracked:
            outer = np.minimum(outer, bounds[:, tracked])
        self.others, self.outer = others[:, :tracked], outer - moved.max()
        self.bounds = bounds[:, :tracked] - moved[self.others]
        self.own, self.error = own.copy(), ((self.x - self.entries[own]) ** 2).sum(axis=1)
        reach = _at_most(self.error)
        unclear = self.bounds <= reach[:, None]
        self.needed = unclear.sum(axis=1)
        every = self.outer <= reach
        rows, places = np.nonzero(unclear & ~every[:, None])
        squares = ((self.x[rows] - self.entries[self.others[rows, places]]) ** 2).sum(axis=1)
        self.bounds[rows, places] = _at_least(squares)
        # The nearest of a row's unclear entries, the first one by number if several are, against its own.
        order = np.lexsort((self.others[rows, places], squares, rows))
        rows, places, squares = rows[order], places[order], squares[order]
        best = np.flatnonzero(np.diff(rows, prepend=-1))
        rows, places, squares = rows[best], places[best], squares[best]
        entry = self.others[rows, places]
        nearer = (squares < self.error[rows]) | ((squares == self.error[rows]) & (entry < self.own[rows]))
        rows, places, entry = rows[nearer], places[nearer], entry[nearer]
        self.others[rows, places], self.bounds[rows, places] = self.own[rows], _at_least(self.error[rows])
        self.own[rows], self.error[rows] = entry, squares[nearer]
        order = self.bounds.argsort(axis=1)
        self.others, self.bounds = np.take_along_axis(self.others, order, axis=1), np.take_along_axis(self.bounds, order, axis=1)
        self.search_all(np.flatnonzero(every))


def _assign(table: DataFrame, codebooks: np.ndarray, before: np.ndarray | None, tracked: int) -> DataFrame:
    """One round: the nearest entry of every part, from the state of the round before if there is one."""
    parts, _, width = codebooks.shape
    moved = None if before is None else _at_most(((codebooks - before) ** 2).sum(axis=2)) * (codebooks != before).any(axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                x = _matrix(batch["vector"], parts * width)
                found = []
                if moved is not None:
                    own, outer = _matrix(batch["codes"], parts), _matrix(batch["outer"], parts)
                    kept = len(batch["others"].flatten()) // (parts * len(x))
                    others, bounds = (_matrix(batch[name], parts * kept).reshape(-1, parts, kept) for name in ("others", "bounds"))
                for p in range(parts):
                    nearest = Nearest(x[:, p * width:(p + 1) * width], codebooks[p], tracked)
                    if moved is None:
                        nearest.search_all(np.arange(len(x)))
                    else:
                        nearest.follow(own[:, p], others[:, p], bounds[:, p], outer[:, p], moved[p])
                    found.append(nearest)
                side_by_side = lambda name: np.stack([getattr(n, name) for n in found], axis=1).reshape(len(x), -1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["vector"], *[_lists(side_by_side(n)) for n in ("own", "others", "bounds", "outer")],
                     pa.array(side_by_side("error").sum(axis=1)), pa.array(side_by_side("needed").max(axis=1))],
                    ["vec_id", "label", "vector", "codes", "others", "bounds", "outer", "error", "needed"])

    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    return table.mapInArrow(assign, f"vec_id {types['vec_id']}, label {types['label']}, vector array<int>, codes array<int>, "
                                    "others array<int>, bounds array<int>, outer array<int>, error long, needed long")


def _refine(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Entries as the rounded-down means of their parts; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x, codes = _matrix(batch["vector"], parts * width).reshape(-1, parts, width), _matrix(batch["codes"], parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], x[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]),
                                          _lists(sums.reshape(-1, width)[used], np.int64)], ["entry", "n", "sums"])

    partial = assigned.select("vector", "codes").mapInArrow(add_up, "entry long, n long, sums array<long>")
    totals = partial.select("entry", "n", F.posexplode("sums")).groupBy("entry", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    refined = codebooks.reshape(-1, width).copy()
    # As many rows as the codebooks have components.
    for entry, place, n, total in totals.collect():
        refined[entry, place] = total // n
    return refined.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors, as (vec_id, label, codes, error), and the codebooks (part, entry, component).

    Codebooks start from the vectors of the smallest vec_ids, null last, equal ids in the order of their vectors; a table
    of fewer vectors has as many entries.  ``error`` adds up the squared distances of the parts to their entries.
    """
    spark = vectors.sparkSession
    table = whole_vectors(vectors, column)
    first = table.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    width = len(first[0].vector) // PARTS if first else 1
    codebooks = np.array([row.vector for row in first], np.int64).reshape(-1, PARTS, width).swapaxes(0, 1)
    before, tracked = None, TRACKED
    for _ in range(ROUNDS):
        needed = Observation()
        path = work_path(spark, "vector_codes")
        assigned = _assign(table, codebooks, before, tracked)
        assigned.observe(needed, F.percentile_approx("needed", 1 - FEW).alias("n")).drop("needed").write.parquet(path)
        table = spark.read.parquet(path)
        if before is not None:
            tracked = min(tracked, (needed.get["n"] or 0) + 1)
        before, codebooks = codebooks, _refine(table, codebooks)
    path = work_path(spark, "vector_codes")
    _assign(table, codebooks, before, tracked).select("vec_id", "label", "codes", "error").write.parquet(path)
    return spark.read.parquet(path), codebooks


def hex_code(codes: Column) -> Column:
    return F.concat_ws("", F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, alone and summed per label (null beyond the range of a long)."""
    coded, codebooks = encode_vectors(read_table(spark, folder, "embeddings"))
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    if totals.count() <= LABELS_TO_SEND:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same_label")), "left").select(
        "vec_id", hex_code(F.col("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
