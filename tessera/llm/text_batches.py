"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text as it is, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def crc_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the value written as text, modulo ``modulus`` (null for a null value)."""
    return (F.crc32(F.col(column).cast("string").cast("binary")) % modulus).cast("int")


def give_back_memory() -> None:
    """Return memory that a worker process no longer uses to the system, as it goes on to serve other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``max_bytes`` each (a longer text is alone)."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
        give_back_memory()


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of a batch: each word's text number, its code, and the dictionary of codes."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    return (owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64),
            coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)
