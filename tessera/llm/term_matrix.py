"""Sparse document-term matrix in shards, with words coded alike in all of them.

Each shard is a compressed sparse row matrix: the counts of some documents' words.  Documents are counted where they
are read; only each shard's own dictionary is shuffled, so that equal words of all shards meet and get one code.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.text_batches import slices, word_codes
from tessera.llm.word_blocks import count_buckets, deal_words, pack, pack_words, restore_order, unpack, unpack_words
from tessera.session import work_path

SHARD_BYTES = 1 << 23
#: A word's code is its bucket's number times this, plus its place among the bucket's sorted words.
CODES_PER_BUCKET = 1 << 32


def _list_of(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class TermMatrix:
    """Counts of the words of documents.

    ``docs`` has ``text``, never null, and ``row``, a struct of whatever is to stay with a document.  A word is a run of
    characters other than ASCII white space; case matters.  A text without words is an empty row of the matrix.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        schema = T.StructType([
            T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(docs.schema["row"].dataType)),
            *[T.StructField(name, T.BinaryType()) for name in ("n_columns", "columns", "counts", "places", "words", "marked")],
            T.StructField("n_entries", T.LongType())])
        arrow = to_arrow_schema(schema)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId() << 32
            for batch in batches:
                start = 0
                for texts in slices(batch["text"], SHARD_BYTES):
                    owner, codes, dictionary = word_codes(texts)
                    width = max(len(dictionary), 1)
                    cells, counts = np.unique(owner * width + codes, return_counts=True)
                    words = [word.encode() for word in dictionary.to_pylist()]
                    used_by = np.bincount(cells % width, minlength=len(words))
                    arrays = [pack(np.bincount(cells // width, minlength=len(texts)).astype(np.int32)),
                              pack((cells % width).astype(np.int32)), pack(counts.astype(np.int32)),
                              pack(np.fromiter((crc32(word) >> 16 for word in words), np.uint16, len(words))),
                              pack_words(words), pack(used_by.astype(np.int32))]
                    rows = _list_of(batch["row"].slice(start, len(texts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), rows.cast(arrow.field("rows").type), *[pa.array([a]) for a in arrays],
                         pa.array([len(words)])], schema=arrow)
                    start += len(texts)
                    number += 1

        path = work_path(spark, "term_matrix")
        docs.select("text", "row").mapInArrow(count, schema).write.parquet(path)
        self.blocks = spark.read.parquet(path)
        self.n_buckets = count_buckets(self.blocks)
        self._dealt = deal_words(self.blocks.select("block", "places", "words", "marked"), self.n_buckets)

    def dictionary(self) -> DataFrame:
        """Rows of (code, word, n_documents), one per distinct word."""

        def list_words(table: pa.Table) -> pa.Table:
            found: dict[bytes, int] = {}
            for packed, used_by in zip(table["words"], table["marked"]):
                for word, n in zip(unpack_words(packed.as_py()), unpack(used_by.as_py(), np.int32).tolist()):
                    found[word] = found.get(word, 0) + n
            words = sorted(found)
            first = table["bucket"][0].as_py() * CODES_PER_BUCKET
            return pa.table({"code": np.arange(first, first + len(words)), "word": [word.decode() for word in words],
                             "n_documents": [found[word] for word in words]})

        return self._dealt.groupBy("bucket").applyInArrow(list_words, "code long, word string, n_documents long")

    def shards(self) -> DataFrame:
        """One compressed sparse row matrix per row.

        ``rows`` are its documents; document i's cells are those from ``starts[i]`` up to ``starts[i + 1]`` of ``columns``
        (word codes) and ``counts``.
        """
        n_buckets = self.n_buckets
        schema = T.StructType([self.blocks.schema["rows"], T.StructField("starts", T.ArrayType(T.LongType())),
                               T.StructField("columns", T.ArrayType(T.LongType())),
                               T.StructField("counts", T.ArrayType(T.IntegerType()))])

        def number(table: pa.Table) -> pa.Table:
            # Numbers follow the sorted words, so a task that runs again gives the same ones.
            rows = [unpack_words(packed.as_py()) for packed in table["words"]]
            first = table["bucket"][0].as_py() * CODES_PER_BUCKET
            codes = {word: first + i for i, word in enumerate(sorted(set().union(*rows)))}
            return pa.table({"block": table["block"], "bucket": table["bucket"],
                             "codes": pa.array([pack(np.array([codes[word] for word in row], np.int64)) for row in rows], pa.binary())})

        def encode(blocks: pa.Table, numbered: pa.Table) -> pa.Table:
            codes = np.concatenate([np.zeros(0, np.int64), *[unpack(c.as_py(), np.int64) for c in numbered.sort_by("bucket")["codes"]]])
            block = blocks.select(["places", "n_columns", "columns", "counts"]).to_pylist()[0]
            columns = codes[restore_order(block, n_buckets)[unpack(block["columns"], np.int32)]]
            starts = np.concatenate(([0], np.cumsum(unpack(block["n_columns"], np.int32), dtype=np.int64)))
            return pa.table({"rows": blocks["rows"], "starts": _list_of(pa.array(starts)), "columns": _list_of(pa.array(columns)),
                             "counts": _list_of(pa.array(unpack(block["counts"], np.int32)))})

        numbered = self._dealt.select("bucket", "block", "words").groupBy("bucket").applyInArrow(
            number, "block long, bucket long, codes binary")
        cells = self.blocks.select("block", "rows", "places", "n_columns", "columns", "counts")
        return cells.groupBy("block").cogroup(numbered.groupBy("block")).applyInArrow(encode, schema)


def document_sizes(shards: DataFrame) -> DataFrame:
    """Each document's ``row`` with its words (sum of its matrix row) and distinct words (its number of cells)."""
    schema = T.StructType([T.StructField("row", shards.schema["rows"].dataType.elementType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                starts, counts = (batch[name][i].values.to_numpy(zero_copy_only=False) for name in ("starts", "counts"))
                reached = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
                yield pa.RecordBatch.from_arrays([batch["rows"][i].values, pa.array(np.diff(reached[starts])),
                                                  pa.array(np.diff(starts))], ["row", "n_words", "n_distinct"])

    return shards.select("rows", "starts", "counts").mapInArrow(add_up, schema)
