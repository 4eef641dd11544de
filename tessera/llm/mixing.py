"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Whole copies of all its documents are certain; the rest is a
sample whose inclusion odds grow with the document's size, up to certainty for the longest.  Documents are ranked
by random odds divided by inclusion odds and taken until the words reach the target.  The order is cut through
buckets of rank, so that no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.text_batches import n_words, whole_text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Cuts of the sampling order of one source; only the bucket at the threshold is sorted.
BUCKETS = 4096
#: A table of one row per source may be broadcast up to this many sources.
MAX_BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share the total size by them.
    No target exceeds ``max_copies`` times its source; what is over is shared among the others by weight.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    rows = (sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
            .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
            .withColumn("fills_at", F.col("cap") / F.col("weight")))
    # Raising one common level per unit of weight fills the sources in the order of fills_at.
    filling = W.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - before) / others)
    rows = rows.withColumn("place", F.row_number().over(filling))
    final = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def certain_sizes(sizes: DataFrame, left: DataFrame) -> DataFrame:
    """Size from which a document is certain to be sampled, per source with ``left`` words to sample.

    A shorter document is sampled with probability size / ``full_size``, so that the expected words are those left;
    ``sampled`` words of them are left to these shorter ones.  Works on one row per source and distinct size.
    """
    counts = _by_source(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")),
                        left.select("source", "left")).filter("left > 0")
    longer = W.partitionBy("source").orderBy(F.desc("size")).rowsBetween(W.unboundedPreceding, -1)
    upto = W.partitionBy("source").orderBy("size").rowsBetween(W.unboundedPreceding, 0)
    size = F.col("size").cast("double")
    sampled = F.col("left") - F.coalesce(F.sum(size * F.col("n")).over(longer), F.lit(0.0))
    fits = (counts.withColumn("sampled", sampled).withColumn("full_size", F.sum(size * size * F.col("n")).over(upto) / F.col("sampled"))
            .filter("sampled > 0 AND full_size >= size"))
    # Of all cuts that leave no probability above one, the one with the fewest certain documents.
    best = F.max(F.struct("size", "full_size", "sampled")).alias("best")
    return fits.groupBy("source").agg(best).select("source", "best.full_size", "best.sampled")


def _order_key(odds: Column, seed: int) -> Column:
    """Random odds over inclusion odds; the random number depends on the document's id and the seed only."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return (draw / (1 - draw)) / odds


def sampling_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3,
                  seed: int = 0) -> DataFrame:
    """One row per source: its target, its certain copies and where its sample ends.

    ``sizes`` has doc_id, source and size.  The sample ends where the words taken come nearest the target, so documents
    keep their inclusion odds as long as none has a large part of the words to sample.
    """
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(sizes, weights, max_copies).withColumn("certain", F.floor(copies + 1e-12).cast("int"))
            .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size"))))
    plan = cut_lineage(plan)
    plan = cut_lineage(_by_source(plan, certain_sizes(sizes, plan)))
    ranked = _ranked(sizes, plan, seed).filter("order_key IS NOT NULL")
    so_far = W.partitionBy("source").orderBy("bucket")
    edge = (ranked.groupBy("source", "bucket", "sampled").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .filter("before <= sampled AND sampled < before + words")
            .select("source", F.col("bucket").alias("edge"), "before"))
    edge = cut_lineage(edge)
    inside = _by_source(ranked, edge).filter("bucket = edge")
    order = W.partitionBy("source").orderBy("order_key", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    last = (inside.withColumn("reached", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
            .filter("reached <= sampled").groupBy("source").agg(F.max(F.struct("order_key", "doc_id")).alias("last")))
    return cut_lineage(_by_source(_by_source(plan, edge), last)
                       .select("source", "source_size", "target", "certain", "full_size", "edge", "last"))


def _by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join on the source, null included, broadcasting the one-row-per-source side when it is small."""
    few = per_source.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
    side = per_source.withColumnRenamed("source", "its_source")
    joined = rows.join(F.broadcast(side) if few else side, F.col("source").eqNullSafe(F.col("its_source")), "left")
    return joined.drop("its_source")


def _ranked(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add the plan and the place in the sampling order, which is null for documents that are certain or have no words."""
    uncertain = (F.col("size") > 0) & (F.col("size") < F.col("full_size"))
    key = F.when(uncertain, _order_key(F.col("size") / (F.col("full_size") - F.col("size")), seed))
    ranked = _by_source(rows, plan).withColumn("order_key", key)
    return ranked.withColumn("bucket", F.floor(BUCKETS * F.col("order_key") / (1 + F.col("order_key"))).cast("int"))


def copies_taken(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have doc_id, source and size."""
    ranked = _ranked(docs, plan, seed)
    within = (F.col("edge").isNull() | (F.col("bucket") < F.col("edge"))
              | ((F.col("bucket") == F.col("edge")) & F.col("last").isNotNull()
                 & (F.struct("order_key", "doc_id") <= F.col("last"))))
    sampled = F.when(F.col("order_key").isNull(), F.col("size") >= F.col("full_size")).otherwise(within)
    return (ranked.withColumn("copies", F.col("certain") + F.coalesce(sampled.cast("int"), F.lit(0)))
            .drop("certain", "full_size", "edge", "last", "order_key", "bucket"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, kept so that texts are read once."""
    return cut_lineage(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                   n_words(whole_text()).alias("size")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3,
                  seed: int = 0) -> DataFrame:
    """Words that the mix takes of every document; the same seed gives the same mix.

    One row per input row.  A text without words has size 0 and is never sampled; null sources form one source; rows with the same doc_id and
    source share their fate.
    """
    sizes = document_sizes(docs)
    mixed = copies_taken(sizes, sampling_plan(sizes, weights, max_copies, seed), seed)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3,
                    seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each repeated as often as the mix takes it."""
    plan = sampling_plan(document_sizes(docs), weights, max_copies, seed)
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), n_words(whole_text()).alias("size"),
                       F.struct("*").alias("row"))
    return (copies_taken(rows, plan, seed).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mix_documents(read_table(spark, folder, "documents"))
