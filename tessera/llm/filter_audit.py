"""How quality filters interact: what each removes, alone and after others, in every order.

Documents are judged by every filter once.  They then count only by which filters they fail, so the orders are worked
out from a table that has at most one row per part of the corpus and set of failed filters.
"""

from __future__ import annotations

import itertools
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.term_matrix import TermMatrix, document_sizes
from tessera.llm.text_batches import whole_text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: A: too few words; B: too few distinct words; C: too many capitals; D: symbols; E: copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"


def _mask(conditions: dict[str, Column]) -> Column:
    """Failed filters as bits, in the order of ``FILTERS``."""
    return sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in conditions.items()), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of (part, failed, good, toxic, documents): how many documents of a part fail exactly the filters in ``failed``.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic.  A null text counts as empty, a null lang as
    the empty text; unlabelled documents are neither good nor toxic, and of repeated labels one that says so is enough.
    Among equal texts the smallest doc_id (null before all) is the original; a repeated row of it is a copy.
    """
    text = whole_text()
    kept = F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
                    _mask({"C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
                           "D": text.rlike(SYMBOLS)}).alias("failed"))
    sizes = document_sizes(TermMatrix(docs.select(text.alias("text"), kept.alias("row"))).shards())
    judged = sizes.select("row.doc_id", "row.part", "row.digest", (F.col("row.failed") + _mask({
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words")})).alias("failed"))
    said = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    known = labels.groupBy("doc_id").agg(said("quality"), said("toxic"))
    labelled = judged.join(known, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    # Equal texts fail the same of the first four filters, so copies are counted together before they meet.
    kinds = ["part", "failed", "good", "toxic"]
    texts = cut_lineage(labelled.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id")).alias("least")))
    originals = texts.groupBy("digest").agg(F.min(F.struct("least", *kinds)).alias("first")).select("first.*")
    copy = 1 << FILTERS.index("E")
    as_copy = F.col("failed") + copy
    counted = (texts.select("part", as_copy.alias("failed"), "good", "toxic", "documents")
               .unionByName(originals.select("part", as_copy.alias("failed"), "good", "toxic", F.lit(-1).alias("documents")))
               .unionByName(originals.select(*kinds, F.lit(1).alias("documents"))))
    return counted.groupBy(*kinds).agg(F.sum("documents").alias("documents"))


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step removes in every order of the filters, per part: one row per part, order and step, zeros included.

    ``kept`` documents pass this and all earlier steps; ``removed`` ones fail here first; ``redundant`` ones fail here but
    were removed earlier; ``unique_fails`` fail this filter only.  ``shapley`` adds up what the filter removes over all orders.
    """
    steps = []
    for order in itertools.permutations(range(len(filters))):
        for step, bit in enumerate(order):
            earlier = sum(1 << b for b in order[:step])
            steps.append({"filter_order": "".join(filters[b] for b in order), "step": step + 1, "own": 1 << bit, "earlier": earlier})
    rows = failed.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, n=F.col("documents"): F.sum(F.when(condition, n).otherwise(0)).cast("long")
    # A document is removed by each filter that it fails in an equal share of the orders.
    share = F.lit(math.factorial(len(filters))) * F.col("documents") / F.greatest(F.bit_count("failed"), F.lit(1))
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of the five filters over all documents, per language."""
    return audit_orders(failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
