"""Near-duplicate documents by SimHash, joined on keys from the binary Golay code.

A fingerprint of 64 bits is cut into three segments.  Two fingerprints at most three bits apart
either agree in one segment and differ by at most one bit in another, or differ by one bit in
each.  To match segments that are one bit apart, a segment is decoded: every 23-bit value lies
within three bits of exactly one codeword of the Golay code, so a value and its neighbour mostly
decode to the same one.  Where they need not, one of the two also takes the codewords four bits
away, and then they always have one in common.  Which of the two, the parities of the segments
tell.  Keys join an equal segment with a codeword, or three codewords, so few other fingerprints
share them, and no pair within three bits is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.tables import stored
from premiumlake.operators.components import connected_components
from premiumlake.sources.tables import read_table

SHINGLE = 3
SEED = 42
BITS_APART = 3
# First bit and number of bits of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code of 23 bits, 12 of them free.
GENERATOR = 0b110001110101
WORDS_AT_ONCE = 100_000
PRINTS_AT_ONCE = 10_000


def simhash(text: str | None) -> int:
    """The bits set in over half of the shingles' XXH64 values; zero for a text without words."""
    # Bytes are lower-cased and split at ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    length = min(SHINGLE, len(words))
    shingles = len(words) - length + 1
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, WORDS_AT_ONCE):
        part = words[start: start + WORDS_AT_ONCE + length - 1]
        runs = map(b" ".join, zip(*(part[k:] for k in range(length))))
        values = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], dtype="<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])


def _remainder(value: int) -> int:
    while value.bit_length() > 11:
        value ^= GENERATOR << (value.bit_length() - 12)
    return value


@cache
def _decoding() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the values of three bytes; for each remainder, the differences to the codewords near it.

    The first difference has at most three bits; five of four bits follow where there are any,
    and zeros where not.
    """
    single = [_remainder(1 << bit) for bit in range(23)]
    remainders = np.array([[_remainder(value << shift) for value in range(256)] for shift in (0, 8, 16)])
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = 0
            for bit in bits:
                rest ^= single[bit]
            near[rest].append(sum(1 << bit for bit in bits))
    return remainders, np.array([found + [0] * (6 - len(found)) for found in near])


def near_codewords(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Six codeword numbers for each value, and which of them count: the nearest, and any others four bits away."""
    remainders, differences = _decoding()
    rest = remainders[0][values & 255] ^ remainders[1][values >> 8 & 255] ^ remainders[2][values >> 16]
    found = differences[rest]
    counts = found != 0
    counts[:, 0] = True
    return (values[:, None] ^ found) >> 11, counts


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of each fingerprint."""
    segments = [(prints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64) for first, bits in SEGMENTS]
    even = [np.bitwise_count(segment) % 2 == 0 for segment in segments]
    words, near = zip(*(near_codewords(segment) for segment in segments))
    nearest = np.arange(6) == 0
    rows, keys = [], []
    for tag, (same, other) in enumerate(permutations(range(3), 2)):
        row, place = np.nonzero(near[other] & (nearest | even[other][:, None]))
        rows.append(row)
        keys.append((tag << 36) | (segments[same][row] << 12) | words[other][row, place])
    # One bit in each segment turns all parities, so of two such fingerprints one takes more codewords in each segment.
    alike = (even[0] == even[1]) & (even[1] == even[2])
    more = [even[0], np.where(alike, ~even[0], even[1]), np.where(alike, ~even[0], even[2])]
    a, b, c = (near[k] & (nearest | more[k][:, None]) for k in range(3))
    row, i, j, k = np.nonzero(a[:, :, None, None] & b[:, None, :, None] & c[:, None, None, :])
    rows.append(row)
    keys.append((6 << 36) | (words[0][row, i] << 24) | (words[1][row, j] << 12) | words[2][row, k])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PRINTS_AT_ONCE):
            prints = np.asarray(batch.column(0).slice(start, PRINTS_AT_ONCE))
            rows, keys = keys_of(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "print"])


def _near(one: str, two: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two))) <= BITS_APART


def print_groups(prints: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every one of the distinct ``prints`` (print) that has a link.

    Each key first links its fingerprints to the smallest of them.  Only keys that still hold
    more than one group are then searched for links between those, so a large family of near
    copies does not make a pair of every two members, and no link that changes a group is missed.
    All tables here grow with the corpus, so none is broadcast through the driver.
    """
    keys = prints.select("print").mapInArrow(_keyed, "key long, print long")
    heads = keys.groupBy("key").agg(F.min("print").alias("head"), F.max("print").alias("last")).where("head <> last")
    shared = stored(keys.join(heads.select("key", "head").hint("merge"), "key"), "shared_keys")
    to_head = stored(shared.where((F.col("print") != F.col("head")) & _near("print", "head")).select("print", "head").distinct(), "head_links")
    groups = stored(connected_components(to_head, "print", "head"), "head_groups")

    grouped = stored(shared.join(groups.hint("merge"), F.col("print") == F.col("node"), "left").select(
        "key", "print", F.coalesce("component", "print").alias("group")), "grouped")
    several = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    open_keys = stored(grouped.join(several.select("key").hint("merge"), "key", "left_semi"), "open_keys")
    one, two = open_keys.toDF("key", "one", "group"), open_keys.toDF("key", "two", "other")
    across = one.join(two.hint("merge"), (one["key"] == two["key"]) & (F.col("group") < F.col("other")) & _near("one", "two"))
    links = to_head.toDF("one", "two").union(across.select("one", "two").distinct())
    return connected_components(stored(links, "links"), "one", "two")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """doc_id, ``print`` (the SimHash) and component_id: the smallest ``doc_id`` reachable by links.

    Two documents link when their fingerprints differ in at most three bits.  Fewer than three
    words make one shingle; null and empty texts have the fingerprint zero and link like any
    other.  Every row is kept, repeated ones too; a null ``doc_id`` names no group, unless
    there is nothing else in it; other columns are ignored; an empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    single = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "single_fingerprints")
    grouped = stored(single.join(print_groups(single).hint("merge"), F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")), "fingerprint_groups")
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names.hint("merge"), "group").select("print", "component_id"), "named_groups")
    return prints.join(named.hint("merge"), "print").select("doc_id", "print", "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    found = fingerprinted(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
