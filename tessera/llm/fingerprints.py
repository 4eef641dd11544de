"""Document fingerprints: bottom-k sketches of word shingle hashes, in DataFrame expressions only.

A sketch holds the k smallest distinct hashes of a text's shingles.  Sketches of parts merge into the sketch of
the whole, and two sketches estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.text_batches import whole_text
from tessera.sources.tables import read_table

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
#: Hashes are signed 64-bit numbers, evenly spread.
HASH_RANGE = float(1 << 64)


def bottom_k(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """The k smallest distinct shingle hashes of a text, ascending; a text of fewer words is one shingle.

    A text without words gives an empty sketch.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - shingle + 1, F.lit(1)))
        # Words past the end are null, which the hash passes over.
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + (j - 1)) for j in range(shingle)]))
        return F.slice(F.sort_array(F.array_distinct(each)), 1, k)

    sketch = F.element_at(F.transform(F.array(words), hashes), 1)
    return F.when(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")) == "", F.array().cast("array<bigint>")).otherwise(sketch)


def merge(one: Column, two: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(one, two)), 1, k)


def resemblance(one: Column, two: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two shingle sets, 0 to 1; two empty sketches are alike."""
    union = merge(one, two, k)
    shared = F.size(F.array_intersect(F.array_intersect(union, one), two))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below k, else from the k-th smallest hash."""
    reach = (F.element_at(sketch, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first set's shingles that the second has, 0 to 1."""
    shared = resemblance(part, whole, k) * distinct_shingles(merge(part, whole, k), k)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_text(docs: DataFrame, rows_per_range: int = 20_000) -> DataFrame:
    """doc_id, text and the text of the next document in ascending doc_id, the last one's being the first.

    Documents are dealt into ranges of ids between quantiles; each range also gets the first row of the next, so
    the next text is found inside the range.  A null id comes first; equal ids follow in the order of their texts.
    """
    rows = docs.select("doc_id", whole_text().alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308)).alias("place"))
    n = max(1, rows.count() // rows_per_range)
    cuts = sorted(set(rows.approxQuantile("place", [i / n for i in range(1, n)] or [0.5], 0.1 / n))) or [0.0]
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="range")
    rows = ranges.transform(rows).withColumn("borrowed", F.lit(0))
    some_null = F.max(F.col("doc_id").isNull())
    first_ids = (rows.groupBy(F.col("range").alias("its_range"))
                 .agg(F.when(~some_null, F.min("doc_id")).alias("first_id")))
    firsts = (rows.join(first_ids, (F.col("range") == F.col("its_range")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
              .groupBy("range", "doc_id").agg(F.min("text").alias("text")))
    in_order = W.orderBy("range")
    # Each range's first row goes to the range before it, and the very first to the last range.
    earlier = F.coalesce(F.lag("range").over(in_order), F.max("range").over(W.partitionBy()))
    lent = firsts.select("doc_id", "text",
                         F.lit(0.0).alias("place"), earlier.alias("range"), F.lit(1).alias("borrowed"))
    along = W.partitionBy("range").orderBy("borrowed", F.col("doc_id").asc_nulls_first(), "text")
    return rows.unionByName(lent).withColumn("next_text", F.lead("text").over(along))


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness.

    The edited text has its last quarter of characters replaced by as many first ones of the next document.
    ``near_edited`` and ``near_next`` compare a document's fingerprint with those of its edited text and of the
    next document.  One row per input row; a null text counts as empty, and empty texts are alike.
    """
    rows = with_next_text(docs)
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    rows = (rows.withColumn("edited", F.coalesce(edited, F.lit("")))
            .withColumn("sketch", bottom_k(F.col("text"), k)).withColumn("edited_sketch", bottom_k(F.col("edited"), k)))
    along = W.partitionBy("range").orderBy("borrowed", F.col("doc_id").asc_nulls_first(), "text")
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(along)).filter("borrowed = 0")
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
                       distinct_shingles(F.col("sketch"), k).alias("n_shingles"))


def run_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint_documents(read_table(spark, folder, "documents"))
