"""Toxicity of texts by a support vector machine on a subsequence string kernel over words.

Two words are alike if they share subsequences of three characters; gaps inside a subsequence weaken it, so
changed endings cost little.  Words are compared by their letters and digits, and a landmark with one more character
inside counts as that landmark.  The kernel of two sentences adds up that of their words, and of neighbouring short
pieces joined together, for words that are spaced out.
It is approximated by landmarks (Nystroem): words that mark toxic training sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import crc_remainder, slices, whole_text, word_codes
from tessera.models.learners import without_summary
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: A subsequence spans this many characters at most; each skipped character multiplies its weight by DECAY.
SPAN, DECAY = 6, 0.7
#: Word similarities below this count as none; others are raised to this power before they are added up.
LEAST_SIMILARITY, POWER = 0.55, 4
WORDS_AT_ONCE = 8_000
#: A landmark is this many times as common in toxic sentences as in others.
LEAST_RATIO = 3
#: What is left out of a word before it is compared.
SIGNS = r"[^\p{L}\p{M}\p{N}]+"
STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def _letters(words: pa.Array) -> pa.Array:
    """The letters and digits of each word; a word without any stays as it is."""
    bare = pc.replace_substring_regex(words, SIGNS, "")
    return pc.if_else(pc.equal(bare, ""), words, bare)


def _shortened(word: str) -> set[str]:
    """The word without any one of its inner characters."""
    return {word[:i] + word[i + 1:] for i in range(1, len(word) - 1)}


@dataclass
class Subsequences:
    """Hashed three-character subsequences of a list of words: word number, hash and weight of each."""

    words: pa.Array
    owner: np.ndarray = field(init=False)
    hashes: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        # Each word is led by a space, which marks its start and parts it from the word before.
        text = " " + " ".join(self.words.to_pylist())
        signs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        word = np.cumsum(signs == 32) - 1
        found = []
        for a, b, weight in STEPS:
            here = np.flatnonzero(word[:-b] == word[b:]) if len(signs) > b else np.zeros(0, np.int64)
            # Characters have 21 bits each, so the key names the subsequence exactly.
            key = signs[here] << np.uint64(42) | signs[here + a] << np.uint64(21) | signs[here + b]
            found.append((word[here], key, np.full(len(here), weight)))
        self.owner, self.hashes, self.weights = (np.concatenate(x) for x in zip(*found))

    def in_order(self) -> Subsequences:
        """Those of a word next to each other."""
        order = np.argsort(self.owner, kind="stable")
        self.owner, self.hashes, self.weights = self.owner[order], self.hashes[order], self.weights[order]
        return self

    def merged(self) -> Subsequences:
        """Equal subsequences of a word added up."""
        order = np.lexsort((self.hashes, self.owner))
        owner, hashes, weights = self.owner[order], self.hashes[order], self.weights[order]
        fresh = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))[:len(owner)])
        self.owner, self.hashes = owner[fresh], hashes[fresh]
        self.weights = np.add.reduceat(weights, fresh) if len(fresh) else weights
        return self

    def squared_norms(self, own_count: int) -> np.ndarray:
        return np.bincount(self.owner, weights=self.weights ** 2, minlength=own_count)


class Landmarks:
    """Kernel values between words and a fixed list of landmark words.

    ``ordinary`` words have a landmark's characters and one more, but are words of their own.
    """

    def __init__(self, words: list[str], ordinary: list[str] = ()):
        self.words = sorted(words)
        self.places = {word: i for i, word in enumerate(self.words)}
        self.ordinary = {*words, *ordinary}
        self.longest = max(map(len, words), default=0)
        cuts = [(word, i) for word in self.words for i in range(1, len(word))]
        self.starts, self.ends = (pa.array(sorted(x), pa.string()) for x in ({w[:i] for w, i in cuts}, {w[i:] for w, i in cuts}))
        self.parts = pa.array(sorted({w[i:j] for w, i in cuts for j in range(i + 1, len(w) + 1)} | {w[:i] for w, i in cuts}), pa.string())
        seqs = Subsequences(pa.array(self.words, pa.string())).merged()
        norms = np.sqrt(np.maximum(seqs.squared_norms(len(words)), 1e-12))
        self.hashes = np.unique(seqs.hashes)
        self.table = np.zeros((len(self.hashes), len(words)), np.float32)
        self.table[np.searchsorted(self.hashes, seqs.hashes), seqs.owner] = seqs.weights / norms[seqs.owner]
        # The most that any landmark has of a subsequence, overall and for groups of neighbours in the alphabet.
        starts = np.unique(np.linspace(0, len(words), 17).astype(int)[:-1])
        self.most_of_group = np.maximum.reduceat(self.table, starts, axis=1) if words else self.table
        self.most = self.most_of_group.max(axis=1, keepdims=True) if words else self.table

    def _sums(self, seqs: Subsequences, n_words: int, table: np.ndarray) -> np.ndarray:
        """For each word, the table's rows of its subsequences added up by weight, over the word's norm."""
        places = np.minimum(np.searchsorted(self.hashes, seqs.hashes), len(self.hashes) - 1)
        shared = np.flatnonzero(self.hashes[places] == seqs.hashes)
        owner, places, weights = seqs.owner[shared], places[shared], seqs.weights[shared]
        if table.shape[1] == 1:
            sums = np.bincount(owner, weights=weights * table[places, 0], minlength=n_words)[:, None]
        else:
            sums = np.zeros((n_words, table.shape[1]), np.float32)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))[:len(owner)])
            if len(starts):
                sums[owner[starts]] = np.add.reduceat(table[places] * weights[:, None].astype(np.float32), starts)
        return sums / np.sqrt(np.maximum(seqs.squared_norms(n_words), 1e-12))[:, None]

    def similar(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words that are like some landmark, and their similarity to each landmark."""
        near = np.arange(len(words))
        if not len(words) or not self.words:
            return near[:0], np.zeros((0, len(self.words)), np.float32)
        seqs = Subsequences(words)
        # No landmark is more similar than these bounds, so few words need the full kernel.
        for table in (self.most, self.most_of_group):
            bound = self._sums(seqs, len(near), table).max(axis=1)
            near = near[bound >= LEAST_SIMILARITY - 1e-6]
            seqs = Subsequences(words.take(pa.array(near))).in_order()
        values = self._sums(seqs.merged(), len(near), self.table)
        values = np.where(values >= LEAST_SIMILARITY, values, 0) ** POWER
        for row, word in enumerate(words.take(pa.array(near)).to_pylist()):
            if word not in self.ordinary:
                values[row, [self.places[x] for x in _shortened(word) if x in self.places]] = 1
        return near, values

    def _joined(self, owner: np.ndarray, codes: np.ndarray, dictionary: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Neighbouring pieces joined to words that start and end like a landmark, each with its text number.

        A piece is a part of a landmark, a single character, or signs alone, which add nothing.
        """
        size = pc.utf8_length(pc.replace_substring_regex(dictionary, SIGNS, "")).to_numpy(zero_copy_only=False)
        among = lambda pieces: pc.is_in(dictionary, value_set=pieces).to_numpy(zero_copy_only=False)
        piece, start, end = (size <= 1) | among(self.parts), among(self.starts), among(self.ends)
        first = np.flatnonzero(start[codes])
        length = size[codes[first]]
        owners, joined = [owner[:0]], [dictionary.slice(0, 0)]
        for k in range(1, 2 * self.longest):
            inside = first + k < len(codes)
            first, length = first[inside], length[inside]
            following = codes[first + k]
            length = length + size[following]
            on = piece[following] & (owner[first] == owner[first + k]) & (length <= self.longest + 1)
            first, length = first[on], length[on]
            whole = first[end[codes[first + k]]]
            if len(whole):
                owners.append(owner[whole])
                joined.append(pc.binary_join_element_wise(*[dictionary.take(pa.array(codes[whole + i])) for i in range(k + 1)], ""))
        return np.concatenate(owners), _letters(pa.concat_arrays(joined))

    def sentences(self, texts: pa.Array) -> np.ndarray:
        """Kernel values between whole texts and the landmarks, on a log scale."""
        owner, codes, dictionary = word_codes(pc.utf8_lower(texts))
        bare = _letters(dictionary).dictionary_encode()
        codes, dictionary = bare.indices.to_numpy(zero_copy_only=False).astype(np.int64)[codes], bare.dictionary
        its_owner, joined = self._joined(owner, codes, dictionary)
        coded = pa.concat_arrays([dictionary, joined]).dictionary_encode()
        # The words of the dictionary are distinct and come first, so they keep their codes.
        codes = np.concatenate((codes, coded.indices.to_numpy(zero_copy_only=False)[len(dictionary):]))
        owner, dictionary = np.concatenate((owner, its_owner)), coded.dictionary
        # Subsequences take much more room than words, so they are made for some words at a time.
        found = [self.similar(dictionary.slice(i, WORDS_AT_ONCE)) for i in range(0, max(len(dictionary), 1), WORDS_AT_ONCE)]
        near = np.concatenate([words + i * WORDS_AT_ONCE for i, (words, _) in enumerate(found)])
        values = np.concatenate([similarities for _, similarities in found])
        row_of = np.full(len(dictionary) + 1, -1)
        row_of[near] = np.arange(len(near))
        rows = row_of[codes]
        added = np.zeros((len(texts), len(self.words)), np.float32)
        np.add.at(added, owner[rows >= 0], values[rows[rows >= 0]])
        return np.log1p(added)

    def projection(self) -> np.ndarray:
        """The inverse square root of the landmarks' own kernel matrix, which makes kernel values features."""
        near, values = self.similar(pa.array(self.words, pa.string()))
        kernel = np.eye(len(self.words)) * 1e-3
        kernel[near] += values
        sizes, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
        return vectors / np.sqrt(np.maximum(sizes, 1e-3)) @ vectors.T


def _sentence_column(text: Column, landmarks: list[str], ordinary: list[str], weights: np.ndarray | None = None,
                     offset: float = 0.0, slice_bytes: int = 1 << 22) -> Column:
    """Features of each text, or with ``weights`` its probability: a logistic function of the weighted kernel values."""

    @F.arrow_udf("array<float>" if weights is None else "double")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marks = Landmarks(landmarks, ordinary)
        projection = marks.projection() if weights is None else None
        for batch in batches:
            parts = [marks.sentences(part) for part in slices(batch, slice_bytes)]
            values = np.concatenate(parts) if parts else np.zeros((0, len(landmarks)))
            if weights is None:
                yield pa.array(list((values @ projection).astype(np.float32)), pa.list_(pa.float32()))
            else:
                yield pa.array(1 / (1 + np.exp(-np.clip(values @ weights + offset, -500, 500))), pa.float64())

    return column(text)


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    offset: float
    ordinary: list[str] = field(default_factory=list)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; null and empty texts get that of a text without any mark."""
        return _sentence_column(text, self.landmarks, self.ordinary, self.weights, self.offset)


def _unlike(words: list[str], n: int, most: float = 0.85) -> list[str]:
    """The first ``n`` words that are not more similar than ``most`` to one chosen before."""
    marks = Landmarks(words)
    near, values = marks.similar(pa.array(words, pa.string()))
    values = values[:, [marks.words.index(word) for word in words]]
    alike = np.zeros((len(words), len(words)))
    alike[near] = values
    chosen: list[int] = []
    for i in range(len(words)):
        if len(chosen) < n and not (alike[i, chosen] > most ** POWER).any():
            chosen.append(i)
    return sorted(words[i] for i in chosen)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_sentences: int = 20_000, n_landmarks: int = 128) -> ToxicityModel:
    """Fit landmarks, support vector machine and calibration on labelled texts.

    ``labels`` has doc_id and toxic; up to ``max_sentences`` of them are used, chosen by a hash of doc_id.  Rows with a
    null label or without a text are passed over.  With labels of one class only, every text gets that class's score.
    """
    chosen = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_sentences))
    rows = cut_lineage(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label"))
    n_toxic, n_clean = rows.select(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*") - F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel([], np.zeros(0), 10.0 if n_toxic else -10.0)
    bare = lambda word: F.coalesce(F.nullif(F.regexp_replace(word, SIGNS, ""), F.lit("")), word)
    split = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), bare)
    words = (rows.select("label", F.explode(F.array_distinct(split)).alias("word"))
             .filter("word <> ''").groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    lead = ((F.col("toxic") / n_toxic - F.col("clean") / n_clean)
            / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean) + 1e-12))
    telling = (F.col("toxic") > 1) & (F.col("toxic") / n_toxic > LEAST_RATIO * F.col("clean") / n_clean)
    landmarks = _unlike([r.word for r in words.filter(telling).orderBy(lead.desc(), "word").limit(3 * n_landmarks).collect()],
                        n_landmarks)
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -10.0)
    without = F.transform(F.sequence(F.lit(2), F.length("word") - 1),
                          lambda i: F.concat(F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word"))))
    ordinary = [r.word for r in words.filter((F.col("clean") > 0) & (F.length("word") > 2))
                .filter(F.arrays_overlap(without, F.array(*map(F.lit, landmarks)))).select("word").collect()]
    # The features of the bounded sample are small, and each step of the solver goes over all partitions.
    features = cut_lineage(rows.select("label", array_to_vector(_sentence_column(F.col("text"), landmarks, ordinary)).alias("features"))
                           .repartition(4))
    machine = without_summary(LinearSVC(regParam=0.001, maxIter=25, tol=1e-4, standardization=False).fit(features))
    margins = machine.transform(features).select("label", F.slice(vector_to_array("rawPrediction"), 2, 1).alias("margin"))
    scale = LogisticRegression(regParam=1e-4).fit(margins.select("label", array_to_vector("margin").alias("features")))
    slope = float(scale.coefficients[0])
    weights = Landmarks(landmarks, ordinary).projection() @ machine.coefficients.toArray() * slope
    return ToxicityModel(landmarks, weights, float(machine.intercept * slope + scale.intercept), ordinary)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has not seen the third of the documents that the checksum of their id holds out."""
    return train_toxicity(docs, labels.filter(~_held_out()))


def _held_out() -> Column:
    return F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))


def keep_civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), learn_from_labels(docs, labels).score(whole_text()).alias("score"))
    return rows.filter(F.col("score") < threshold).select("row.*")


def run_document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score and verdict of every document, one row per input row."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_from_labels(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), model.score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
