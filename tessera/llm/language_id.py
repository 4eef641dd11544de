"""Language of whole texts by cross-parsing against labelled text of each language.

A suffix automaton holds the words of a language's labelled texts.  A text is cut into phrases, each the longest match
in the automaton, and the language that needs the fewest wins, counted in bits: a phrase points into the labelled text,
so it costs the logarithm of that text's length.  Phrases end with their word, so each distinct word is parsed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_batches import crc_remainder, slices
from tessera.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts that a language is learnt from, on average; they are drawn by hash.
TEXTS_PER_LANGUAGE = 2000
#: The most frequent words of these texts go into the automaton.
WORDS_PER_LANGUAGE = 10_000
#: Longer words are parsed in parts of this many characters; automata hold words up to it.
PART_CHARS = 64
SLICE_BYTES = 1 << 23
NOT_LETTERS = r"\P{L}+"
CODE_POINT_BITS = 21


def suffix_automaton(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Every substring of the text as a path from state 0: sorted keys (state, character) and the states they lead to."""
    steps: list[dict[int, int]] = [{}]
    lengths, links = [0], [-1]
    last = 0
    for code in map(ord, text):
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = links[at]
        if at >= 0:
            follower = steps[at][code]
            if lengths[follower] == lengths[at] + 1:
                links[new] = follower
            else:
                twin = len(steps)
                steps.append(dict(steps[follower]))
                lengths.append(lengths[at] + 1)
                links.append(links[follower])
                links[follower] = links[new] = twin
                while at >= 0 and steps[at].get(code) == follower:
                    steps[at][code] = twin
                    at = links[at]
        last = new
    keys = np.array([state << CODE_POINT_BITS | code for state, step in enumerate(steps) for code in step], np.int64)
    targets = np.array([target for step in steps for target in step.values()], np.int32)
    order = np.argsort(keys)
    return keys[order], targets[order]


def count_phrases(words: pa.Array, keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Phrases of each word with a space on either side, all words read side by side.

    A phrase is the longest match from where the last one ended, or one character that the automaton doesn't know.
    """
    spaced = pc.binary_join_element_wise(" ", words, " ", "")
    codes = np.frombuffer("".join(spaced.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = pc.utf8_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = -(-lengths // PART_CHARS)
    owner = np.repeat(np.arange(len(words)), parts)
    ends = np.cumsum(lengths)
    at = (ends - lengths)[owner] + PART_CHARS * (np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner])
    end = np.minimum(at + PART_CHARS, ends[owner])
    state = np.zeros(len(owner), np.int64)
    phrases = np.zeros(len(words), np.int64)
    while len(at):
        wanted = state << CODE_POINT_BITS | codes[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[place] == wanted
        # Without a match the phrase ends; its next character is read again, but for one unknown at a phrase's start.
        at = at + (known | (state == 0))
        state = np.where(known, targets[place], 0)
        done = at == end
        phrases += np.bincount(owner[~known | done], minlength=len(words))
        # A part that ends without a match was counted for that phrase already.
        going = ~done
        owner, at, end, state = owner[going], at[going], end[going], state[going]
    return phrases


class LanguageModel:
    """Automata of the learned languages; small enough to travel with the function that uses them."""

    def __init__(self, automata: list[tuple[str, int, np.ndarray, np.ndarray]]):
        self.automata = sorted(automata, key=lambda a: a[0])

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have a letter, and the cost of each text in each language."""
        lists = pc.split_pattern_regex(pc.utf8_lower(texts), NOT_LETTERS)
        words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(real).dictionary_encode()
        codes, owner = coded.indices.to_numpy(zero_copy_only=False), owner.filter(real).to_numpy(zero_copy_only=False)
        costs = np.zeros((len(texts), len(self.automata)))
        for number, (_, size, keys, targets) in enumerate(self.automata):
            phrases = count_phrases(coded.dictionary, keys, targets)
            costs[:, number] = np.bincount(owner, weights=phrases[codes], minlength=len(texts)) * np.log2(size)
        return np.bincount(owner, minlength=len(texts)) > 0, costs

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``.

        The score is the share of the winner among all languages if each is as likely as its bits say (2 to the power
        of minus the cost).  Equal costs go to the first language by name.  A text that is null or has no letter gives
        ``und`` and 0, as does every text if no language was learned.
        """
        names = np.array([name for name, *_ in self.automata] + [UNKNOWN], object)

        @F.arrow_udf("lang_pred string, score double")
        def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
                for texts in slices(batch, SLICE_BYTES) if len(names) > 1 else []:
                    lettered, costs = self.bits(texts)
                    winner = costs.argmin(axis=1)
                    share = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
                    best.append(np.where(lettered, winner, -1))
                    scores.append(np.where(lettered, share, 0.0))
                if len(names) == 1:
                    best, scores = [np.full(len(batch), -1)], [np.zeros(len(batch))]
                yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()),
                                                  pa.array(np.concatenate(scores))], ["lang_pred", "score"])

        return judge(text)


def train_languages(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, words: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language of (text, lang); rows with a null in either, and languages without a letter, teach nothing.

    About ``texts`` different texts of each language are drawn by their hash, all of them if there are fewer, and their
    ``words`` most frequent words kept.  So a model grows with the number of languages, not with the texts.
    """
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    # One row per language.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = known.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < texts).select("lang", "text").distinct()
    counted = (drawn.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
               .where(F.length("word").between(1, PART_CHARS)).groupBy("lang", "word").count())
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))

    def build(table: pa.Table) -> pa.Table:
        text = f" {' '.join(sorted(table['word'].to_pylist()))} "
        keys, targets = suffix_automaton(text)
        return pa.table({"lang": table["lang"][:1], "size": [len(text)], "keys": [keys.tobytes()], "targets": [targets.tobytes()]})

    automata = (ranked.where(F.col("rank") <= words).select("lang", "word").groupBy("lang")
                .applyInArrow(build, "lang string, size long, keys binary, targets binary").collect())
    return LanguageModel([(a["lang"], a["size"], np.frombuffer(a["keys"], np.int64), np.frombuffer(a["targets"], np.int32))
                          for a in automata])


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learnt from those outside every third by checksum."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))
    model = train_languages(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", "found.lang_pred", "found.score")
