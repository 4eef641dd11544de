"""Byte-level BPE encoding of a corpus with each distinct word encoded once, and decoding.

Texts are cut before every single space that follows another character, where no match of the split pattern
can span the cut.  Equal words of all texts meet by hash, are encoded once, and their ids go back to the
places of the word.  Decoding looks up each id in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import whole_text
from tessera.llm.word_blocks import make_dealt_blocks, pack, per_bucket, restore_order, unpack
from tessera.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text of one block; its ids are put together at once.
BLOCK_BYTES = 6 << 20
#: Text whose words one bucket gets, on average.
BUCKET_BYTES = 16 << 20
#: Documents decoded at a time.
DECODED_AT_ONCE = 500
ENCODED_WORDS = pa.schema({"block": pa.int64(), "bucket": pa.int64(), "sizes": pa.binary(), "ids": pa.binary()})
WORD_START = re.compile(r" (?<=\S )")


@functools.lru_cache(maxsize=2)
def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text with their leading space, as codes; joined again they give the text.

    Each text has one word at least, which may be empty.
    """
    numbers = _Numbers()
    parts, sizes = [], []
    for text in texts:
        first, *rest = WORD_START.split(text.as_py())
        parts.append(np.array([numbers[first], *[numbers[" " + word] for word in rest]], np.int32))
        sizes.append(len(rest) + 1)
    codes = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return np.array(sizes, np.int32), codes, pa.array(list(numbers), pa.large_string())


def token_bytes(ids: pa.ListArray, table: pa.LargeBinaryArray) -> pa.Array:
    """Each text's bytes from its token ids and the table of token bytes."""
    texts: list[bytes | None] = []
    for first in range(0, len(ids), DECODED_AT_ONCE):
        lists = ids.slice(first, DECODED_AT_ONCE)
        tokens = table.take(lists.flatten())
        # The tokens' bytes lie one after the other, so a text is a run of them.
        ends = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)
        data = memoryview(tokens.buffers()[2] or b"")
        n_ids = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        upto = ends[np.concatenate(([0], np.cumsum(n_ids, dtype=np.int64)))].tolist()
        texts += [None if gone else bytes(data[start:end])
                  for start, end, gone in zip(upto, upto[1:], lists.is_null().to_pylist())]
    return pa.array(texts, pa.binary())


@functools.lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> pa.LargeBinaryArray:
    by_id = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def encode_documents(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """doc_id and token ids of every whole text, as the tiktoken library gives them without special tokens.

    ``rank_file`` is read once and its content sent with the functions.  With ``decoded`` the ids are also decoded again in
    place, as ``decode`` does for ids from elsewhere.  One row per input row; a null or empty text
    has no ids.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    texts = docs.select("doc_id", whole_text().alias("text"), F.lit(False).alias("mark"))
    n_buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    # One shuffle moves the blocks and their words; both uses read it, so they see the same blocks and texts are split
    # once.  Each use passes over the other's groups, as a filter would be moved below the shuffle and double it.
    dealt = make_dealt_blocks(texts, split_words, n_buckets, BLOCK_BYTES).repartition("key")

    result_schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())} | ({"decoded": pa.binary()} if decoded else {}))

    def encode(table: pa.Table) -> pa.Table:
        if table["words"].null_count:
            return ENCODED_WORDS.empty_table()
        numbers, rows, _ = per_bucket(table)
        encoder = _encoding(ranks)
        encoded = [encoder.encode_ordinary(word.decode()) for word in numbers]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "sizes": pa.array([pack(sizes[row]) for row in rows], pa.binary()),
                         "ids": pa.array([pack(np.array([i for w in row.tolist() for i in encoded[w]], np.int32))
                                          for row in rows], pa.binary())})

    def reassemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        if blocks["codes"].null_count:
            return result_schema.empty_table()
        words = words.sort_by("bucket")
        joined = lambda name: np.concatenate([unpack(x.as_py(), np.int32) for x in words[name]] or [np.zeros(0, np.int32)])
        sizes, ids = joined("sizes"), joined("ids")
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        parts = []
        for block in blocks.to_pylist():
            codes = restore_order(block, n_buckets)[unpack(block["codes"], np.int32)]
            ends = np.cumsum(block["n_words"])
            # A run of documents at a time keeps the index arrays small.
            for first in range(0, len(ends), 500):
                before, upto = ends[first - 1] if first else 0, ends[first:first + 500]
                own = codes[before:upto[-1]]
                n = sizes[own]
                reached = np.cumsum(n, dtype=np.int64)
                index = np.repeat(starts[own] - reached + n, n) + np.arange(reached[-1])
                offsets = np.concatenate(([0], reached[upto - before - 1]))
                parts.append(pa.table({"doc_id": pa.array(block["doc_ids"][first:first + 500], pa.int64()),
                                       "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[index]))}))
        result = pa.concat_tables(parts).combine_chunks()
        if decoded:
            result = result.append_column("decoded", token_bytes(result["ids"].combine_chunks(), _token_table(ranks)))
        return result

    encoded = dealt.groupBy("key").applyInArrow(encode, "block long, bucket long, sizes binary, ids binary")
    schema = "doc_id long, ids array<int>" + ", decoded binary" * decoded
    return dealt.groupBy("key").cogroup(encoded.groupBy("block")).applyInArrow(reassemble, schema)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; null stays null."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def join_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield token_bytes(batch, _token_table(ranks))

    return join_bytes(ids)


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Number of tokens and digests of ids and of decoded bytes for every document; one row per input row."""
    encoded = encode_documents(docs, rank_file, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoding_digests(read_table(spark, folder, "documents"), rank_file)
