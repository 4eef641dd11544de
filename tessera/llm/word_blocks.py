"""Texts as blocks of word codes, so that work on words is shuffled once per distinct word of a block.

A block holds some documents as codes into its own dictionary of words.  Only dictionaries are dealt out by word:
equal words of all blocks meet in one bucket, are worked on once, and their values go back to their blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_batches import give_back_memory, slices
from tessera.session import work_path

#: Words of a block fall into this many places by hash; buckets are runs of places.
PLACES = 1 << 16
#: Dictionary entries that one bucket gets on average.
ENTRIES_PER_BUCKET = 300_000
BLOCKS = ("block long, doc_ids array<long>, marks array<boolean>, n_words array<int>, codes binary, places binary, "
          "words binary, marked binary, n_entries long")
DEALT_BLOCKS = ("key long, block long, doc_ids array<long>, n_words array<int>, codes binary, places binary, bucket long, "
                "words binary, marked binary")

#: Words per text, codes of all words in order, and the dictionary.
Split = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, pa.Array]]


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their place value, which suits small and repeated ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    head = pack(lengths)
    return len(head).to_bytes(4, "little") + head + zstandard.ZstdCompressor(level=3).compress(b"".join(words))


def unpack_words(data: bytes) -> list[bytes]:
    head = int.from_bytes(data[:4], "little")
    ends = np.cumsum(unpack(data[4:4 + head], np.int32), dtype=np.int64).tolist()
    text = zstandard.ZstdDecompressor().decompress(data[4 + head:])
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def _blocks(batches: Iterator[pa.RecordBatch], split: Split, block_bytes: int) -> Iterator[dict]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for texts in slices(batch["text"], block_bytes):
            part = batch.slice(start, len(texts))
            start += len(texts)
            n_words, codes, dictionary = split(texts)
            words = [w.encode() if isinstance(w, str) else w for w in dictionary.to_pylist()]
            marks = part["mark"].to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(codes[np.repeat(marks, n_words)], minlength=len(words)).astype(np.int32)
            places = np.fromiter((crc32(w) >> 16 for w in words), np.uint16, len(words))
            yield {"block": number, "doc_ids": part["doc_id"].to_pylist(), "marks": marks.tolist(),
                   "n_words": n_words.tolist(), "codes": pack(codes.astype(np.int32)), "places": places,
                   "words": words, "marked": counts}
            number += 1


def make_blocks(docs: DataFrame, split: Split, block_bytes: int = 1 << 25) -> DataFrame:
    """Documents (doc_id, text, mark) as blocks of up to ``block_bytes`` of text.

    ``marked`` counts each dictionary word in the documents whose mark is true.  Which documents form a block depends
    on the input's partitions, so steps that must agree on the blocks read them from one shuffle or one written table.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, split, block_bytes):
            packed = {"places": pack(block["places"]), "words": pack_words(block["words"]), "marked": pack(block["marked"]),
                      "n_entries": len(block["words"])}
            yield pa.RecordBatch.from_pylist([block | packed], _arrow(BLOCKS))

    return docs.select("doc_id", "text", "mark").mapInArrow(blocks, BLOCKS)


def make_dealt_blocks(docs: DataFrame, split: Split, n_buckets: int, block_bytes: int) -> DataFrame:
    """Blocks whose dictionaries are dealt to buckets at once, so that one shuffle by ``key`` moves both.

    A row holds either a block without its words (``key`` is the block's number) or the words of one block that fall
    into a bucket (``key`` is below zero, and ``codes`` is null).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, split, block_bytes):
            number, places = block["block"], block["places"]
            yield pa.RecordBatch.from_pylist([block | {"key": number, "places": pack(places), "words": None, "marked": None}],
                                             _arrow(DEALT_BLOCKS))
            for bucket, words, marked in _deal(places, block["words"], block["marked"], n_buckets):
                yield pa.RecordBatch.from_pylist([{"key": -1 - bucket, "block": number, "bucket": bucket,
                                                   "words": words, "marked": marked}], _arrow(DEALT_BLOCKS))

    return docs.select("doc_id", "text", "mark").mapInArrow(rows, DEALT_BLOCKS)


def write_blocks(docs: DataFrame, split: Split) -> DataFrame:
    """Blocks written to the shared folder, for use in several jobs."""
    path = work_path(docs.sparkSession, "word_blocks")
    make_blocks(docs, split).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    fields = (field.split(" ") for field in schema.split(", "))
    return pa.schema([(name, pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind]) for name, kind in fields])


def count_buckets(blocks: DataFrame) -> int:
    return max(1, -(-(blocks.agg(F.sum("n_entries")).first()[0] or 0) // ENTRIES_PER_BUCKET))


def _buckets_of(places: np.ndarray, n_buckets: int) -> np.ndarray:
    return places.astype(np.int64) * n_buckets // PLACES


def _deal(places: np.ndarray, words: list[bytes], marked: np.ndarray, n_buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Each bucket that gets words of a dictionary, with these words and their marked counts."""
    buckets = _buckets_of(places, n_buckets)
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(buckets[own[0]]), pack_words([words[i] for i in own.tolist()]), pack(marked[own])


def deal_words(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Rows of (bucket, block, words, marked): the words of each block's dictionary that fall into a bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "places", "words", "marked"]).to_pylist():
                dealt = _deal(unpack(row["places"], np.uint16), unpack_words(row["words"]), unpack(row["marked"], np.int32),
                              n_buckets)
                for bucket, words, marked in dealt:
                    yield pa.RecordBatch.from_pydict({"bucket": [bucket], "block": [row["block"]], "words": [words],
                                                      "marked": [marked]})

    return blocks.mapInArrow(deal, "bucket long, block long, words binary, marked binary")


def per_bucket(table: pa.Table) -> tuple[dict[bytes, int], list[np.ndarray], np.ndarray]:
    """Number the distinct words of a bucket: the numbering, each row's word numbers, and total marked counts."""
    give_back_memory()
    numbers: dict[bytes, int] = {}
    rows = []
    for packed in table["words"]:
        rows.append(np.array([numbers.setdefault(w, len(numbers)) for w in unpack_words(packed.as_py())], np.int64))
    totals = np.zeros(len(numbers), np.int64)
    for row, marked in zip(rows, table["marked"]):
        totals[row] += unpack(marked.as_py(), np.int32)
    return numbers, rows, totals


def restore_order(block: dict, n_buckets: int) -> np.ndarray:
    """Where each dictionary word of a block stands when the block's rows are put in order of bucket."""
    order = np.argsort(_buckets_of(unpack(block["places"], np.uint16), n_buckets), kind="stable")
    stands = np.empty(len(order), np.int64)
    stands[order] = np.arange(len(order))
    return stands
