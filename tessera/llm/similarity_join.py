"""Exact Jaccard self-join of documents on word shingles, by prefix filters under several token orders.

If two sets have a Jaccard similarity of t or more, then under any total order of tokens the first
n - ceil(t n) + 1 tokens of each share one.  Candidates meet on such a token of one order and must pass the same
filter under further orders before their sets are compared.  The orders put common shingles last, so passages that
many documents share bring few documents together.

Only components are asked for, so links inside a component that is already known are not sought again: documents
that meet are first compared with one pivot each, and then only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import slices, whole_text, word_codes
from tessera.llm.word_blocks import pack, unpack
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table

#: Multipliers of the token orders; each order ranks a shingle by its hash times the multiplier.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: The sketch of shingle counts has a place for so much text, between 64 thousand and 64 million places of a byte.
BYTES_PER_PLACE, LEAST_SKETCH_BITS, MOST_SKETCH_BITS = 16, 16, 26
SKETCH_PIECES = 256
#: Lists of document ids up to this length are broadcast to filter documents; longer ones are joined by shuffle.
MAX_BROADCAST_IDS = 2_000_000
MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.  A text of fewer words is one shingle; one without
    words has none.  A-Z count as a-z."""
    from xxhash import xxh3_64_intdigest

    owner, codes, dictionary = word_codes(pc.ascii_lower(texts))
    hashes = np.fromiter((xxh3_64_intdigest(word) for word in dictionary.to_pylist()), np.uint64, len(dictionary))[codes]
    ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = _mix(rolled * np.uint64(31) + hashes[i:i + len(rolled)])
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for i in range(start, end):
                whole = _mix(whole * np.uint64(31) + hashes[i])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets


class TokenOrders:
    """Total orders of tokens: by how common they are in the corpus, equally common ones by a hash each."""

    def __init__(self, levels: np.ndarray):
        self.levels, self.shift = levels, np.uint64(64 - (len(levels) - 1).bit_length())

    def prefix(self, tokens: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that a similar set must share one of, in order, and which of them are common ones."""
        n = len(tokens)
        if not n:
            return tokens, np.zeros(0, bool)
        level = self.levels[tokens >> self.shift]
        rank = (level.astype(np.uint64) << np.uint64(58)) | ((tokens * np.uint64(ORDERS[order])) >> np.uint64(6))
        length = n - -(-percent * n // 100) + 1
        first = np.argpartition(rank, length - 1)[:length]
        first = first[np.argsort(rank[first])]
        return tokens[first], level[first] > 0


def similar_enough(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of the corpus are, as one small number per place of a count sketch.

    A shingle's place is given by its first bits.  Level 0 is what chance brings to a place; each further level stands for
    1.4 times the count.  The sketch grows with the corpus up to a fixed size.  It orders tokens and decides no result.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((n_bytes // BYTES_PER_PLACE).bit_length(), LEAST_SKETCH_BITS), MOST_SKETCH_BITS)
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task counts up to 255, which is common enough.
        seen = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for part in slices(batch["text"], 1 << 22):
                tokens, n = np.unique(np.concatenate(shingle_sets(part, size)), return_counts=True)
                places = (tokens >> shift).astype(np.int64)
                starts = np.flatnonzero(np.diff(places, prepend=-1))
                if len(starts):
                    found = places[starts]
                    seen[found] = np.minimum(seen[found] + np.add.reduceat(n, starts), 255)
        for number, piece in enumerate(np.split(seen, SKETCH_PIECES)):
            if piece.any():
                yield pa.RecordBatch.from_pydict({"piece": [number], "seen": [pack(piece)]})

    def level(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << bits) // SKETCH_PIECES, np.int64)
        for piece in table["seen"]:
            total += unpack(piece.as_py(), np.uint8)
        by_chance = max(total.mean() + 4 * np.sqrt(total.mean()), 2)
        levels = np.clip(np.ceil(2 * np.log2(np.maximum(total / by_chance, 1))), 0, 63).astype(np.uint8)
        return pa.table({"piece": table["piece"][:1], "levels": [pack(levels)]})

    counted = texts.select("text").mapInArrow(count, "piece long, seen binary")
    pieces = np.zeros((SKETCH_PIECES, (1 << bits) // SKETCH_PIECES), np.uint8)
    for number, levels in counted.groupBy("piece").applyInArrow(level, "piece long, levels binary").collect():
        pieces[number] = unpack(levels, np.uint8)
    return pieces.ravel()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: rows of (node, component) from ``links`` (one, two).

    Each round hangs the larger root of every link under the smallest one it meets, then points all at the top.
    """
    component = cut_lineage(links.select(F.explode(F.array("one", "two")).alias("node")).distinct()
                            .withColumn("component", F.col("node")))
    while True:
        ends = (links.join(component.withColumnsRenamed({"node": "one", "component": "a"}), "one")
                .join(component.withColumnsRenamed({"node": "two", "component": "b"}), "two").filter("a <> b"))
        hooks = cut_lineage(ends.groupBy(F.greatest("a", "b").alias("root")).agg(F.min(F.least("a", "b")).alias("parent")))
        if hooks.isEmpty():
            return component
        moving = True
        while moving:
            above = hooks.select(F.col("root").alias("parent"), F.col("parent").alias("above"))
            hooks = cut_lineage(hooks.select("root", "parent").join(above, "parent", "left")
                                .select("root", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")))
            moving = not hooks.filter("moved").isEmpty()
        component = cut_lineage(component.join(hooks.select(F.col("root").alias("component"), "parent"), "component", "left")
                                .select("node", F.coalesce("parent", "component").alias("component")))


def _verified(pairs: DataFrame, texts: DataFrame, levels: Broadcast, percent: int, size: int) -> DataFrame:
    """The pairs (one, two) that share a prefix token under every order and are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = TokenOrders(levels.value)
        last, first, prefixes = None, np.zeros(0, np.uint64), []
        for batch in batches:
            one, two = [], []
            for a, b, packed_a, packed_b in zip(*(batch[name] for name in ("one", "two", "a", "b"))):
                if a != last:
                    last, first = a, np.frombuffer(packed_a.as_py(), np.uint64)
                    prefixes = [orders.prefix(first, k, percent)[0] for k in range(1, len(ORDERS))]
                other = np.frombuffer(packed_b.as_py(), np.uint64)
                if all(np.isin(prefixes[k - 1], orders.prefix(other, k, percent)[0], assume_unique=True).any()
                       for k in range(1, len(ORDERS))) and similar_enough(first, other, percent):
                    one.append(a.as_py())
                    two.append(b.as_py())
            yield pa.RecordBatch.from_pydict({"one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64())})

    nodes = cut_lineage(pairs.select(F.explode(F.array("one", "two")).alias("node")).distinct())
    sets = _write_sets(keep_by(texts, nodes, "node", "left_semi"), size)
    rows = (pairs.join(sets.withColumnsRenamed({"node": "two", "tokens": "b"}), "two")
            .join(sets.withColumnsRenamed({"node": "one", "tokens": "a"}), "one").select("one", "two", "a", "b"))
    return cut_lineage(rows.mapInArrow(verify, "one long, two long"))


def keep_by(rows: DataFrame, listed: DataFrame, column: str, how: str) -> DataFrame:
    """Filter rows by a one-column table of numbers (left_semi or left_anti), broadcasting it when its counted size
    is small."""
    small = listed.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return rows.join(F.broadcast(listed) if small else listed, column, how)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them again, which takes less room than a checkpoint."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _outlines(texts: DataFrame, levels: Broadcast, percent: int, size: int) -> DataFrame:
    """Per node: size and digest of its set, and its prefix under the first order in common and other tokens.

    Written to the shared folder, as several steps read it.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = TokenOrders(levels.value)
        for batch in batches:
            start = 0
            for part in slices(batch["text"], 1 << 22):
                sets = shingle_sets(part, size)
                shared, rare = [], []
                for tokens in sets:
                    first, known = orders.prefix(tokens, 0, percent)
                    shared.append(_signed(first[known]))
                    rare.append(_signed(first[~known]))
                yield pa.RecordBatch.from_pydict({
                    "node": batch["node"].slice(start, len(part)), "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(_digest, sets), pa.binary()),
                    "shared": pa.array(shared, pa.list_(pa.int64())), "rare": pa.array(rare, pa.list_(pa.int64()))})
                start += len(part)

    return _written(texts.mapInArrow(outline, "node long, n_shingles long, digest binary, shared array<long>, rare array<long>"),
                    "outlines")


def _meetings(outlines: DataFrame, percent: int) -> DataFrame:
    """Rows of (token, node, n_shingles, reach) for the prefix tokens that two nodes or more have.

    Two similar sets of n and m tokens share percent * (n + m) / (100 + percent) of them or more, so as many stand at or
    after the first one shared.  ``reach`` is the largest m for which this token can be the first.
    Common tokens are taken as shared, so only the others are counted.  Of a token that two nodes have, the count
    gives both; for the few with more, the rows are looked up again.
    """
    def rows(name: str, before: Column) -> DataFrame:
        placed = outlines.select(F.posexplode(name).alias("place", "token"), "node", "n_shingles", before.alias("before"))
        reach = F.expr(f"(n_shingles - before - place) * {100 + percent} div {percent} - n_shingles")
        return placed.select("token", "node", "n_shingles", reach.alias("reach"))

    # Common tokens come last in the order.
    rare, shared = rows("rare", F.lit(0)), rows("shared", F.size("rare"))
    node = F.struct("node", "n_shingles", "reach")
    several = _written(rare.groupBy("token").agg(F.count("*").alias("n"), F.min(node).alias("a"), F.max(node).alias("b"))
                       .filter("n > 1"), "shared_tokens")
    two = several.filter("n = 2").select("token", F.inline(F.array("a", "b")))
    more = keep_by(rare, several.filter("n > 2").select("token"), "token", "left_semi")
    return _written(two.unionByName(more).unionByName(shared), "meetings")


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """Values of ``doc_id`` that several rows have."""
    return cut_lineage(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Shingle count and component of every document (doc_id, text).

    Two documents link if 100 * shared shingles >= percent * all their shingles; ``component_id`` is the smallest
    doc_id reachable over links.  A document without words links with nothing.  One row per input row.  Rows with
    the same doc_id are one document with several texts, linked by any of them; rows without a doc_id are left alone,
    with a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    repeated = _repeated_ids(texts)
    if repeated.isEmpty():
        return _similar_nodes(texts.withColumnRenamed("doc_id", "node"), None, percent, size).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    # Each text of a repeated doc_id becomes a node of its own above all doc_ids, linked to the doc_id.
    above = texts.agg(F.max("doc_id")).first()[0] + 1
    several = _written(keep_by(texts, repeated, "doc_id", "left_semi").withColumn("node", F.monotonically_increasing_id() + above), "several_texts")
    nodes = keep_by(texts, repeated, "doc_id", "left_anti").withColumnRenamed("doc_id", "node").unionByName(several.select("node", "text"))
    found = _similar_nodes(nodes, several.select(F.col("doc_id").alias("one"), F.col("node").alias("two")), percent, size)
    return found.join(several.select("node", "doc_id"), "node", "left").select(
        F.coalesce("doc_id", "node").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def _similar_nodes(texts: DataFrame, known_links: DataFrame | None, percent: int, size: int) -> DataFrame:
    """Rows of (node, n_shingles, component) for texts of one node each, with links (one, two) that are known already."""
    # Sent to every worker once: a byte per place of the sketch.
    levels = texts.sparkSession.sparkContext.broadcast(_shingle_levels(texts, size))
    outlines = _outlines(texts, levels, percent, size)
    known = outlines.filter("n_shingles > 0 AND node IS NOT NULL")
    # Equal sets link; from here on one document stands for all of them.
    first = known.groupBy("digest").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = cut_lineage(known.join(first, "digest").filter("node <> first").select(F.col("first").alias("one"), F.col("node").alias("two")))
    distinct = keep_by(known, copies.select(F.col("two").alias("node")).distinct(), "node", "left_anti")
    meetings = _meetings(distinct, percent)
    near = f"100 * least(n, n_shingles) >= {percent} * greatest(n, n_shingles) AND node <> other"
    # Of two similar sets, the one whose prefix ends first shares all but its remaining tokens inside both prefixes.
    rest_of = lambda n: f"({percent} * {n} + 99) div 100 - 1"
    enough = f"times + greatest({rest_of('n')}, {rest_of('n_shingles')}) >= {percent} * (n + n_shingles) / {100 + percent}"
    count = lambda rows: (rows.filter(near).groupBy("node", "other", "n", "n_shingles").agg(F.count("*").alias("times"))
                          .filter(enough))

    # Each token names one of its documents, another one each round.  A document is compared with the one that most of
    # its tokens name outside its component, so a large group comes together before all its pairs are looked at.
    links = tried = None
    members = meetings.withColumn("component", F.col("node"))
    one = F.struct("node", "n_shingles", "component")
    for named in (F.min(one), F.min_by(one, F.xxhash64("node"))):
        pivots = members.groupBy("token").agg(named.alias("pivot"))
        pivots = pivots.select("token", F.col("pivot.node").alias("other"), F.col("pivot.n_shingles").alias("n"),
                               F.col("pivot.component").alias("its_component"))
        outside = count(members.join(pivots, "token").filter("component <> its_component"))
        pairs = _pairs(outside.groupBy("node").agg(F.max_by("other", F.struct("times", -F.col("other"))).alias("other")))
        pairs = cut_lineage(pairs if tried is None else pairs.join(tried, ["one", "two"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = _verified(pairs, texts, levels, percent, size)
        links = found if links is None else links.unionByName(found)
        component = connected_components(links)
        members = _written(meetings.join(component, "node", "left")
                           .withColumn("component", F.coalesce("component", "node")), "members")

    # Then with all that have the token as the first one shared and are not yet known to be in its component.
    groups = members.groupBy("token", "component").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.max("reach").alias("furthest"))
    others = groups.withColumnsRenamed({"component": "its_component", "least": "its_least", "most": "its_most",
                                        "furthest": "its_furthest"})
    across = groups.join(others, "token").filter(
        f"component < its_component AND 100 * most >= {percent} * its_least AND 100 * its_most >= {percent} * least "
        "AND its_least <= furthest AND least <= its_furthest")
    across = (across.select("token", "component", "its_component", "its_least", "its_furthest")
              .join(members, ["token", "component"]).filter("its_least <= reach AND n_shingles <= its_furthest")
              .join(members.select("token", F.col("component").alias("its_component"), F.col("node").alias("other"),
                                   F.col("n_shingles").alias("n"), F.col("reach").alias("its_reach")), ["token", "its_component"])
              .filter("n <= reach AND n_shingles <= its_reach"))
    rest = cut_lineage(_pairs(across.filter(near)).join(tried, ["one", "two"], "left_anti"))
    prefixes = distinct.select("node", "n_shingles", F.concat("rare", "shared").alias("prefix"))
    rest = cut_lineage(rest.join(prefixes.withColumnsRenamed({"node": "one"}), "one")
                       .join(prefixes.withColumnsRenamed({"node": "two", "n_shingles": "n", "prefix": "its_prefix"}), "two")
                       .withColumn("times", F.size(F.array_intersect("prefix", "its_prefix"))).filter(enough)
                       .select("one", "two").distinct())
    links = links.unionByName(_verified(rest, texts, levels, percent, size)).unionByName(copies)
    component = connected_components(links if known_links is None else links.unionByName(known_links))
    return (outlines.select("node", "n_shingles").join(component, "node", "left")
            .select("node", "n_shingles", F.coalesce("component", "node").alias("component")))


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("node", "other").alias("one"), F.greatest("node", "other").alias("two")).distinct()


def _write_sets(texts: DataFrame, size: int) -> DataFrame:
    """Shingle sets (node, tokens) of the given texts, written to the shared folder."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch["text"], 1 << 22):
                tokens = [tokens.tobytes() for tokens in shingle_sets(part, size)]
                yield pa.RecordBatch.from_pydict({"node": batch["node"].slice(start, len(part)), "tokens": pa.array(tokens, pa.binary())})
                start += len(part)

    return _written(texts.mapInArrow(sets, "node long, tokens binary"), "shingle_sets")


def one_of_each_group(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The documents without those similar to one with a smaller doc_id, directly or through others.

    Of rows with the same doc_id one stays, that with the smallest text (null before all).
    """
    grouped = similar_documents(docs.select("doc_id", "text"), percent, size)
    others = cut_lineage(grouped.filter("component_id < doc_id").select("doc_id").distinct())
    kept = keep_by(docs, others, "doc_id", "left_anti").select(docs.columns)
    repeated = _repeated_ids(docs)
    if repeated.isEmpty():
        return kept
    least = F.min_by(F.struct(*docs.columns), F.struct("text")).alias("row")
    once = keep_by(kept, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(least).select("row.*")
    return keep_by(kept, repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def _digest(tokens: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(tokens.tobytes())


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_table(spark, folder, "documents"))
