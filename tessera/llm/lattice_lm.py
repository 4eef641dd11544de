"""Text probability from a subword vocabulary, summed over all segmentations.

A text is its lower-case words, each led by a word mark, and one end.  Every way to cut a word into vocabulary
pieces is a path through a lattice; the forward recursion adds up all paths in log space.  The vocabulary and the
order of its scores are given; piece weights start from the scores and are fitted to the training words by one
step of expectation and maximisation.  Each distinct word is worked on once.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import crc_remainder, whole_text, word_codes
from tessera.llm.word_blocks import (count_buckets, deal_words, pack, per_bucket, restore_order, unpack,
                                     write_blocks)
from tessera.sources.tables import read_table

MARK = "▁"
#: Added to every piece's expected count, so that pieces not seen in training keep some probability.
SMOOTHING = 0.1
#: Ids under which the fitting step reports the training words and the distinct ones.
ALL_WORDS, DISTINCT_WORDS = -1, -2


class Lattice:
    """Segmentations of words into pieces with log weights; characters outside the vocabulary fall to bytes."""

    def __init__(self, pieces: dict[str, int], byte_ids: dict[int, int], log_weights: np.ndarray):
        self.log_weights = log_weights.tolist()
        self.pieces: dict[str, int | None] = {}
        for piece, number in pieces.items():
            self.pieces[piece] = number
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], None)
        self.byte_ids = byte_ids

    def edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each place, the pieces that start there: end, log weight and piece ids."""
        found = []
        for start in range(len(word)):
            here, end = [], start + 1
            while end <= len(word) and (piece := word[start:end]) in self.pieces:
                number = self.pieces[piece]
                if number is not None:
                    here.append((end, self.log_weights[number], (number,)))
                end += 1
            if not here or here[0][0] > start + 1:
                ids = tuple(self.byte_ids[b] for b in word[start].encode())
                here.append((start + 1, sum(self.log_weights[i] for i in ids), ids))
            found.append(here)
        return found

    @staticmethod
    def forward(edges: list[list[tuple[int, float, tuple[int, ...]]]]) -> list[float]:
        """Log of the summed weight of all paths from the start to each place."""
        reached = [0.0] + [-math.inf] * len(edges)
        for start, here in enumerate(edges):
            for end, weight, _ in here:
                reached[end] = _log_add(reached[end], reached[start] + weight)
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(word))[-1]

    def add_expected(self, word: str, times: int, counts: np.ndarray) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        edges = self.edges(word)
        reached = self.forward(edges)
        rest = [-math.inf] * len(edges) + [0.0]
        for start in range(len(edges) - 1, -1, -1):
            for end, weight, ids in edges[start]:
                rest[start] = _log_add(rest[start], weight + rest[end])
                share = times * math.exp(reached[start] + weight + rest[end] - reached[-1])
                for number in ids:
                    counts[number] += share


def _log_add(one: float, two: float) -> float:
    high, low = (one, two) if one > two else (two, one)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> tuple[dict[str, int], dict[int, int], np.ndarray]:
    """Pieces that lower-case words can have, byte pieces by byte, and starting log weights.

    The vocabulary's scores are merge ranks, negative and falling; a piece of rank r starts with weight 1 / (r + 1).
    """
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces, byte_ids, weights = {}, {}, np.full(encoder.get_piece_size(), 1e-9)
    for number in range(encoder.get_piece_size()):
        piece = encoder.id_to_piece(number)
        if encoder.is_byte(number):
            byte_ids[int(piece[3:-1], 16)] = number
        elif not (encoder.is_control(number) or encoder.is_unknown(number) or any("A" <= c <= "Z" for c in piece)):
            pieces[piece] = number
            weights[number] = 1 / (1 - encoder.get_score(number))
    return pieces, byte_ids, np.log(weights / weights.sum())


@functools.lru_cache(maxsize=2)
def _lattice(model: bytes, log_weights: bytes | None) -> Lattice:
    pieces, byte_ids, start = _vocabulary(model)
    return Lattice(pieces, byte_ids, start if log_weights is None else np.frombuffer(log_weights))


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    owner, codes, dictionary = word_codes(pc.ascii_lower(texts))
    return np.bincount(owner, minlength=len(texts)), codes, dictionary


def score_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Word and subword log10 probability of every document, learnt from the rows whose ``training`` is true.

    ``docs`` has doc_id, text and training.  The base score adds, over the words and one end, the log10 of
    (c + 1) / (N + 1 * (V + 1)) with c the token's count, N all and V distinct tokens in training texts.  ``score`` is the
    marginal log10 probability of the text over all segmentations.  One row per input row; a null or empty text
    is its end alone.  Without training texts all counts are 0.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    blocks = write_blocks(docs.select("doc_id", whole_text().alias("text"),
                                      F.coalesce("training", F.lit(False)).alias("mark")), _split)
    n_buckets = count_buckets(blocks)
    words = deal_words(blocks.select("block", "places", "words", "marked"), n_buckets)

    def fit(table: pa.Table) -> pa.Table:
        numbers, _, totals = per_bucket(table)
        lattice = _lattice(model, None)
        counts = np.zeros(len(lattice.log_weights))
        for word, times in zip(numbers, totals.tolist()):
            if times:
                lattice.add_expected(MARK + word.decode(), times, counts)
        seen = np.flatnonzero(counts)
        return pa.table({"piece": np.concatenate((seen, [ALL_WORDS, DISTINCT_WORDS])),
                         "n": np.concatenate((counts[seen], [totals.sum(), (totals > 0).sum()]))})

    # One row per vocabulary piece at most.
    fitted = dict(words.groupBy("bucket").applyInArrow(fit, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect())
    ends = blocks.select(F.sum(F.size(F.filter("marks", lambda m: m)))).first()[0] or 0
    n_tokens = int(fitted.pop(ALL_WORDS, 0)) + ends
    n_distinct = int(fitted.pop(DISTINCT_WORDS, 0)) + (ends > 0)
    counts = np.full(len(_vocabulary(model)[2]), SMOOTHING)
    for piece, n in fitted.items():
        counts[piece] += n
    total = counts.sum() + ends + SMOOTHING
    log_weights = np.log(counts / total).tobytes()
    end_score = math.log10((ends + SMOOTHING) / total)
    base_unit = math.log10(n_tokens + 1 * (n_distinct + 1))

    def score_words(table: pa.Table) -> pa.Table:
        numbers, rows, totals = per_bucket(table)
        lattice = _lattice(model, log_weights)
        scores = np.fromiter((lattice.log_probability(MARK + word.decode()) for word in numbers), float, len(numbers))
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "counts": pa.array([pack(totals[row]) for row in rows], pa.binary()),
                         "scores": pa.array([pack(scores[row]) for row in rows], pa.binary())})

    def score_texts(blocks: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        joined = lambda name, kind: np.concatenate([unpack(x.as_py(), kind) for x in words[name]] or [np.zeros(0, kind)])
        counts, scores = joined("counts", np.int64), joined("scores", np.float64) / math.log(10)
        parts = []
        for block in blocks.to_pylist():
            codes = restore_order(block, n_buckets)[unpack(block["codes"], np.int32)]
            size = len(block["doc_ids"])
            owner = np.repeat(np.arange(size), block["n_words"])
            added = lambda values: np.bincount(owner, weights=values[codes], minlength=size)
            tokens = np.array(block["n_words"], np.int64) + 1
            parts.append(pa.table({
                "doc_id": pa.array(block["doc_ids"], pa.int64()), "n_tokens": tokens,
                "n_known": added(counts > 0).astype(np.int64) + (ends > 0),
                "base_score": added(np.log10(counts + 1)) + math.log10(ends + 1) - tokens * base_unit,
                "score": added(scores) + end_score}))
        return pa.concat_tables(parts)

    scored = (words.groupBy("bucket")
              .applyInArrow(score_words, "block long, bucket long, counts binary, scores binary"))
    texts = blocks.select("block", "doc_ids", "n_words", "codes", "places")
    result = texts.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        score_texts, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def run_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, with every seventh of them by checksum held out of the training."""
    held_out = F.coalesce(crc_remainder("doc_id", 7) == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
