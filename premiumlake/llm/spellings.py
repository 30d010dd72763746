"""Group spelling variants of the corpus vocabulary by reduced-alphabet generation.

Letters are hashed to a few symbols.  Words that are one edit apart then have reduced words at
most one edit apart, and over so few symbols the whole one-edit neighbourhood of a reduced word
is small enough to write down.  Neighbourhoods are joined to the reduced vocabulary, and every
match is verified on the original strings.

A pair of neighbours is generated once: from the longer word, which loses a symbol, or between
words of one length from the one with the smaller symbol.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.tables import stored
from premiumlake.sources.tables import read_table

LETTERS = re.compile("[a-zÀ-ÿ]+")
SHORTEST = 5
RAREST = 3
# A variant's form occurs so many times as often, at least.
MORE_OFTEN = 2
# One run in so many loses a letter.
SLIP_EVERY = 97
SYMBOLS = 6
# A task counts so many different words before it passes them on, and writes so many neighbours at once.
WORDS_HELD = 200_000
NEIGHBOURS_HELD = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def slipped(run: str, start: int) -> str:
    """``run``, without one letter if its checksum, continued from ``start``, says so."""
    h = zlib.crc32(run.encode(), start)
    if h % SLIP_EVERY:
        return run
    k = h % len(run)
    return run[:k] + run[k + 1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            start = zlib.crc32(f"{doc_id.as_py()}:".encode())
            # Of bytes, only A-Z are lower-cased.
            lower = (text.as_py() or "").encode().lower().decode()
            for run, n in Counter(LETTERS.findall(lower)).items():
                word = slipped(run, start)
                if len(word) >= SHORTEST:
                    held[word] += n
            if len(held) > WORDS_HELD:
                yield counted()
    yield counted()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of enough letters that occur often enough in all texts."""
    counts = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def reduced(words: list[str]) -> np.ndarray:
    """A row of symbols, 1 to ``SYMBOLS``, for each of ``words``, which have the same length."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
    return (points % SYMBOLS + 1).astype(np.uint64)


def neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fingerprint of each reduced word; then (row, fingerprint) of its neighbours.

    A fingerprint is a polynomial in the symbols, so a neighbour's takes one step whatever the
    word's length.  Equal neighbours of one word are given once.
    """
    rows, length = symbols.shape
    up = _powers(_BASE, length)
    terms = symbols * up
    until = np.zeros((rows, length + 1), dtype=np.uint64)
    np.cumsum(terms, axis=1, out=until[:, 1:])
    whole = until[:, -1]
    shorter = until[:, :-1] + (whole[:, None] - until[:, 1:]) * _BASE_INVERSE
    # Taking out either of two equal symbols in a row gives the same word.
    fresh = np.ones((rows, length), dtype=bool)
    fresh[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    owner = [np.nonzero(fresh)[0]]
    found = [shorter[fresh]]
    for more in range(1, SYMBOLS):
        larger = symbols + np.uint64(more) <= SYMBOLS
        owner.append(np.nonzero(larger)[0])
        found.append((whole[:, None] + np.uint64(more) * up[None, :])[larger])
    return whole, np.concatenate(owner), np.concatenate(found)


def _reduce(batches: Iterator[pa.RecordBatch], around: bool) -> Iterator[pa.RecordBatch]:
    """Each word's id under its reduced word's fingerprint or, if ``around``, under each of its neighbours'."""
    for batch in batches:
        ids, words = np.asarray(batch.column(0)), batch.column(1).to_pylist()
        sizes = np.array([len(word) for word in words])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            step = max(1, NEIGHBOURS_HELD // (int(size) * SYMBOLS))
            for part in (same[i: i + step] for i in range(0, len(same), step)):
                whole, owner, found = neighbourhoods(reduced([words[i] for i in part]))
                keys, rows = (found, part[owner]) if around else (whole, part)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[rows])], ["key", "id"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, in both orders.

    Neighbours carry a number for their word, not its letters, so that a very long word stays one string.
    """
    named = words.select(F.xxhash64("word").alias("id"), "word", "n")
    own = named.select("id", "word").mapInArrow(lambda batches: _reduce(batches, False), "key long, id long")
    around = named.select("id", "word").mapInArrow(lambda batches: _reduce(batches, True), "key long, id long")
    one, two = own.toDF("key", "one"), own.toDF("key", "two")
    alike = around.toDF("key", "one").join(two, "key").union(one.join(two, "key").where("one < two")).select("one", "two")
    pairs = (alike.join(named.select(F.col("id").alias("one"), F.struct("word", "n").alias("a")), "one")
             .join(named.select(F.col("id").alias("two"), F.struct("word", "n").alias("b")), "two")
             .where("levenshtein(a.word, b.word, 1) = 1"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select(
        "pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to from each word that has one.

    Every step is to a word at least twice as frequent, so chains are short; each round
    doubles the steps taken.
    """
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the vocabulary.

    ``form`` is the most frequent word one edit away, if at least twice as frequent as the
    word; of equally frequent ones, the first in code-point order.  ``root`` follows forms to
    the last, and is the word itself where there is none.  Null texts have no words; a null
    ``doc_id`` counts as the text ``None``; repeated rows count again; other columns are
    ignored; an empty table gives no rows.
    """
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= MORE_OFTEN * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "near")
    return forms.join(_with_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def vocabulary_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents' vocabulary with the spelling it is likely a variant of."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
