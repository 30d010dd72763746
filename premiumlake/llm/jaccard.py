"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Shingles are ordered rarest first, by counts over the whole corpus.  Two similar documents
then share a shingle within their first few, so only those prefixes are joined; lengths,
positions and a parity sketch of the shingles left over rule out most pairs before their sets
are compared, once per pair.  Documents with equal sets are one node throughout.

A large family of near copies would make a pair of every two members.  So each prefix shingle
first links its documents to one of them; after those links are grouped, only pairs that are
still in different groups are tried.  No link that could change a group is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from premiumlake.llm.slots import slots_of, texts_in_slots
from premiumlake.llm.tables import free_name, stored
from premiumlake.llm.words import Words, full_windows, mix, window_hashes, word_chunks
from premiumlake.operators.components import connected_components
from premiumlake.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
COUNTERS = 1 << 16
# Parities of a set's shingles in 512 classes, as eight numbers that a join can compare.
PARITIES = [f"p{i}" for i in range(8)]


class Sets:
    """Distinct shingles of a chunk of texts, sorted by text and value."""

    def __init__(self, words: Words):
        prints = words.hashes(lower=True)
        starts = full_windows(words.first, SHINGLE)
        values, owner = window_hashes(prints, SHINGLE)[starts], words.owners()[starts]
        counts = np.diff(words.first)
        for length in range(1, SHINGLE):
            short = np.flatnonzero(counts == length)
            if len(short):
                values = np.concatenate([values, window_hashes(prints, length)[words.first[short]]])
                owner = np.concatenate([owner, short])
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        keep = np.ones(len(values), dtype=bool)
        keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        self.values, self.owner = values[keep], owner[keep]
        self.first = np.searchsorted(self.owner, np.arange(words.texts + 1))
        self.sizes = np.diff(self.first)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum per text, modulo 2**64."""
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        return (sums[self.first[1:]] - sums[self.first[:-1]]).view(np.int64)

    def sketch(self, i: int) -> bytes:
        """Parities of the shingle counts in as many classes as there are shingles, or more."""
        classes = 1 << max(6, int(self.sizes[i] - 1).bit_length())
        own = self.values[self.first[i]: self.first[i + 1]] & np.uint64(classes - 1)
        return np.packbits(np.bincount(own.astype(np.int64), minlength=classes) & 1, bitorder="little").tobytes()


    def parities(self) -> np.ndarray:
        """A row for each text with the parities of its shingle counts in 512 classes, packed into eight numbers."""
        cell = self.owner * 512 + (self.values & np.uint64(511)).astype(np.int64)
        odd = np.bincount(cell, minlength=512 * len(self.sizes)).reshape(-1, 512) & 1
        return np.packbits(odd.astype(np.uint8), axis=1, bitorder="little").view("<i8")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, two checksums, sketch and parities; then shingle counts."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    names = ["doc_id", "n", "node", "check", "sketch", "counter", "count", *PARITIES]
    for batch in batches:
        ids = batch.column(0)
        for words in word_chunks(batch.column(1)):
            sets = Sets(words)
            counts += np.bincount((sets.values >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
            rows = words.texts
            yield pa.RecordBatch.from_arrays([
                ids.slice(words.row, rows), pa.array(sets.sizes.astype(np.int64)), pa.array(sets.totals(sets.values)),
                pa.array(sets.totals(mix(sets.values + np.uint64(1)))), pa.array([sets.sketch(i) for i in range(rows)], pa.binary()),
                pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64()), *map(pa.array, np.ascontiguousarray(sets.parities().T))], names)
    used = np.flatnonzero(counts)
    for part in np.array_split(used, 8):
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(len(part), pa.int64()) for _ in range(4)), pa.nulls(len(part), pa.binary()),
            pa.array(part.astype(np.int32)), pa.array(counts[part]), *(pa.nulls(len(part), pa.int64()) for _ in PARITIES)], names)


def _prefixes(batches: Iterator[pa.RecordBatch], frequency: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set: so many that any similar set shares one of them."""
    for batch in batches:
        for words in word_chunks(batch.column(1)):
            sets = Sets(words)
            order = np.lexsort((sets.values, frequency[(sets.values >> np.uint64(48)).astype(np.int64)], sets.owner))
            at = np.arange(len(order)) - sets.first[sets.owner]
            sizes = sets.sizes[sets.owner]
            node = sets.totals(sets.values)[sets.owner]
            _, once = np.unique(sets.totals(sets.values), return_index=True)
            inside = (at <= sizes - (percent * sizes + 99) // 100) & np.isin(sets.owner, once)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.values[order][inside].view(np.int64)), pa.array(node[inside]),
                 pa.array(sizes[inside].astype(np.int32)), pa.array(at[inside].astype(np.int32))],
                ["shingle", "node", "n", "at"])


def _could_match(n1: Column, at1: Column, n2: Column, at2: Column, percent: int) -> Column:
    """Length and position filters for two sets whose first common shingle is at these places."""
    need = F.ceil(percent * (n1 + n2) / F.lit(100 + percent))
    return (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)) & (F.least(n1 - at1, n2 - at2) >= need)


def _few_apart(one: str, two: str, percent: int) -> Column:
    """Whether the parities differ in no more places than those of similar sets could."""
    need = F.ceil(percent * (F.col(f"{one}.n") + F.col(f"{two}.n")) / F.lit(100 + percent))
    apart = sum((F.bit_count(F.col(f"{one}.{p}").bitwiseXOR(F.col(f"{two}.{p}"))) for p in PARITIES), F.lit(0))
    return apart <= F.col(f"{one}.n") + F.col(f"{two}.n") - 2 * need


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def _suffix_filter(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose parities differ in more places than similar sets could."""
    for batch in batches:
        keep = []
        for n1, n2, s1, s2 in zip(*(batch.column(c).to_pylist() for c in ("n1", "n2", "s1", "s2"))):
            one, two = np.frombuffer(s1, np.uint8), np.frombuffer(s2, np.uint8)
            size = min(len(one), len(two))
            apart = int(np.bitwise_count(_fold(one, size) ^ _fold(two, size)).sum())
            need = -(-percent * (n1 + n2) // (100 + percent))
            keep.append(apart <= n1 + n2 - 2 * need)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_chunks(batch.column(1)):
            sets = Sets(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.row, words.texts),
                 pa.ListArray.from_arrays(pa.array(sets.first.astype(np.int32)), pa.array(sets.values.view(np.int64)))],
                ["node", "shingles"])


def _similar(x: str, y: str, percent: int) -> Column:
    """Whether the intersection of two sets is at least ``percent`` of their union."""
    return (100 + percent) * F.size(F.array_intersect(x, y)) >= percent * (F.size(x) + F.size(y))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest ``doc_id`` reachable by links.

    Two documents link when their shingle sets' Jaccard similarity is at least ``percent``.
    Fewer than five words make one shingle.  Empty and null texts link with nothing; other
    columns are ignored; ``doc_id`` must be unique and not null; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, n long, node long, check long, sketch binary, counter int, count long, "
        + ", ".join(f"{p} long" for p in PARITIES)), "described")
    nodes = described.where("doc_id is not null and n > 0")
    frequency = np.zeros(COUNTERS, dtype=np.int64)
    for counter, count in described.where("counter is not null").groupBy("counter").agg(F.sum("count")).collect():
        frequency[counter] = count
    one_each = stored(nodes.groupBy("node", "check", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"),
                                                                 *[F.first(p).alias(p) for p in PARITIES]), "nodes")

    prefixes = texts.mapInArrow(lambda batches: _prefixes(batches, frequency, percent),
                                "shingle long, node long, n int, at int")
    group = Window.partitionBy("shingle")
    shared = stored(
        prefixes.withColumn("hub", F.min(F.struct("at", "n", "node")).over(group))
        .withColumn("last", F.max("node").over(group)).withColumn("first", F.min("node").over(group))
        .where(F.col("first") != F.col("last")).select("shingle", "node", "n", "at", "hub").distinct(), "shared")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        sketches = one_each.select("node", "n", "sketch")
        near = (pairs.join(sketches.toDF("a", "n1", "s1"), "a").join(sketches.toDF("b", "n2", "s2"), "b")
                .mapInArrow(lambda batches: _suffix_filter(batches, percent), "a long, b long"))
        near = stored(near, f"{name}_candidates")
        needed = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(one_each, "node")
        needed = stored(needed.select("node", "doc_id"), f"{name}_nodes")
        likely = texts_in_slots(texts, slots_of(needed))
        # Stored first, so that a task never has two Python workers at once.
        likely = stored(likely.join(needed, "doc_id").select("node", "text"), f"{name}_texts")
        sets = stored(likely.mapInArrow(_shingles, "node long, shingles array<long>"),
                      f"{name}_sets")
        return stored(near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                      .where(_similar("x", "y", percent)).select("a", "b"), f"{name}_links")

    to_hub = shared.where(F.col("node") != F.col("hub.node")).where(
        _could_match(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"), percent))
    tried = stored(to_hub.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct(),
                   "hub_pairs")
    links = linked(tried, "hub")
    groups = stored(connected_components(links, "a", "b"), "hub_groups")

    def with_group(rows: DataFrame, node: str, name: str) -> DataFrame:
        return (rows.join(groups.select(F.col("node").alias("_node"), "component"), F.col(node) == F.col("_node"), "left")
                .withColumn(name, F.coalesce("component", node)).drop("_node", "component"))

    grouped = with_group(shared.withColumn("hub_node", F.col("hub.node")).drop("hub"), "node", "group")
    grouped = stored(with_group(grouped, "hub_node", "hub_group").drop("hub_node"), "grouped")
    # Documents that share a passage but little else are many and in different groups: the join itself
    # compares their parities, so that it does not make a row of every two.
    several = grouped.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    compared = stored(grouped.join(several.select("shingle"), "shingle", "left_semi").join(
        one_each.select("node", *PARITIES), "node"), "compared")
    outside, every = compared.where("group <> hub_group").alias("o"), compared.alias("e")
    rest = outside.join(every, (F.col("o.shingle") == F.col("e.shingle")) & (F.col("o.group") != F.col("e.group"))
                        & _could_match(F.col("o.n"), F.col("o.at"), F.col("e.n"), F.col("e.at"), percent)
                        & _few_apart("o", "e", percent))
    rest = rest.select(F.least("o.node", "e.node").alias("a"), F.greatest("o.node", "e.node").alias("b")).distinct()
    links = links.union(linked(rest.join(tried, ["a", "b"], "left_anti"), "other"))
    groups = stored(connected_components(links, "a", "b"), "groups")

    placed = stored(described.where("doc_id is not null").join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("group"),
        F.when(F.col("component").isNull(), F.col("check")).alias("check")), "placed")
    heads = placed.where("n_shingles > 0").groupBy("group", "check").agg(F.min("doc_id").alias("component_id"))
    return (placed.alias("p").join(heads.alias("h"), (F.col("p.group") == F.col("h.group"))
                                   & F.col("p.check").eqNullSafe(F.col("h.check")), "left")
            .select("p.doc_id", "p.n_shingles", F.coalesce("h.component_id", "p.doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` without those documents that are linked to one with a smaller ``doc_id``."""
    head = free_name(docs, "_head")
    heads = similar_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias(head))
    return docs.join(heads, docs["doc_id"] == F.col(head), "left_semi")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
