"""Quality rules on repetition inside a text, from a suffix array over its words.

A batch of texts shares one suffix array, built by prefix doubling over (text, word) ranks, so that
suffixes of different texts never match.  Neighbours in the array give, for each word, the longest run
starting there that occurs elsewhere in its text; the spans of these runs are united.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import slices, whole_text, word_codes
from tessera.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
STATS = "n_words long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"


def repeat_lengths(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that occurs again in the same text.

    ``owner`` is each word's text number (ascending), ``codes`` its word code.  Occurrences may overlap.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(owner, owner, side="right")
    key = owner * (int(codes.max()) + 1) + codes
    rank = np.zeros(n, np.int64)
    levels: list[np.ndarray] = []
    active, width = np.arange(n), 0
    while len(active):
        # Sort each group of equal prefixes by the rank of what follows; ranks are places in the array.
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        places = np.arange(len(active))
        old = rank[active]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        old_start = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), places, 0))
        start = np.maximum.accumulate(np.where(fresh, places, 0))
        rank = rank.copy()
        rank[active] = old + start - old_start
        levels.append(np.append(rank, -1).astype(np.int32))
        alone = fresh & np.append(fresh[1:], True)
        active = active[~alone]
        width = 1 << (len(levels) - 1)
        after = active + width
        following = np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + following
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    one, two = array[:-1].copy(), array[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(one, n)] == levels[level][np.minimum(two, n)]
        step = same.astype(np.int64) << level
        common, one, two = common + step, one + step, two + step
    longest = np.zeros(n, np.int64)
    longest[array[1:]] = common
    longest[array[:-1]] = np.maximum(longest[array[:-1]], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in the union of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def text_stats(texts: pa.Array, min_repeat: int) -> pa.Table:
    """Repetition figures of a batch of texts, one row each."""
    size = len(texts)
    owner, codes, _ = word_codes(texts)
    longest = repeat_lengths(owner, codes)
    per_text = lambda flags: np.bincount(owner[flags], minlength=size)
    windows, spans = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= min_repeat)
    top = np.zeros(size, np.int64)
    np.maximum.at(top, owner, longest)
    lists = pc.split_pattern(texts, "\n")
    lines, line_owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    worded = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    line_owner = line_owner.filter(worded).to_numpy(zero_copy_only=False).astype(np.int64)
    line_codes = lines.filter(worded).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = np.unique(line_owner * (len(lines) + 1) + line_codes) // (len(lines) + 1)
    return pa.table({
        "n_words": np.bincount(owner, minlength=size),
        "n_dup_lines": np.bincount(line_owner, minlength=size) - np.bincount(distinct, minlength=size),
        "n_repeat_words": per_text(covered(windows, 3, len(codes))),
        "covered_words": per_text(covered(spans, longest[spans], len(codes))),
        "longest_repeat": top,
    })


def repetition_stats(text: Column, min_repeat: int = 10, slice_bytes: int = 1 << 21) -> Column:
    """Struct of word count, repeated lines, words in repeated 3-word windows, words covered by repeated
    runs of ``min_repeat`` words or more, and the longest repeated run.  Null and empty texts give zeros."""

    @F.arrow_udf(STATS)
    def stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [text_stats(part, min_repeat) for part in slices(batch, slice_bytes)]
            if parts:
                yield pa.concat_tables(parts).combine_chunks().to_struct_array().combine_chunks()
            else:
                yield pa.array([], pa.struct([(name.split()[0], pa.int64()) for name in STATS.split(", ")]))

    return stats(text)


def fails_base(stats: Column, min_words: int = 50, max_window_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated 3-word windows."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_window_percent * stats["n_words"])


def too_repetitive(stats: Column, min_repeat: int = 10, max_covered: float = 0.3, max_repeat: float = 0.2) -> Column:
    """Repeated runs cover more than ``max_covered`` of the words, or the longest run has ``min_repeat`` words or more
    and exceeds ``max_repeat`` of the text."""
    return ((stats["covered_words"] > max_covered * stats["n_words"])
            | ((stats["longest_repeat"] >= min_repeat) & (stats["longest_repeat"] > max_repeat * stats["n_words"])))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Repetition figures and verdict of every document.

    A document is kept unless it fails the base rules or is too repetitive.  One row per input row; a null text has no
    words and fails the base rules.
    """
    text = whole_text()
    chars = F.length(F.translate(text, WHITE_SPACE, "")).cast("long")
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    rows = docs.select("doc_id", chars.alias("word_chars"), symbols.alias("n_symbols"), repetition_stats(text).alias("s"))
    stats = F.col("s")
    return rows.select("doc_id", "s.n_words", "word_chars", "n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                       fails_base(stats).alias("base_failed"), (~fails_base(stats) & ~too_repetitive(stats)).alias("kept"),
                       "s.covered_words", "s.longest_repeat")


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), repetition_stats(whole_text()).alias("stats"))
    stats = F.col("stats")
    return rows.filter(~fails_base(stats) & ~too_repetitive(stats)).select("row.*")


def run_document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    return judge_documents(read_table(spark, folder, "documents"))
