"""Phrase collocations from depth-truncated suffix trees, partitioned by word prefixes.

Every word starts a suffix of up to four words, which ends where its piece of text does.  The
suffixes are dealt out by their first word; where more suffixes start with it than a group may
hold, by their first two words, three or four.  These prefixes are gathered into groups of about
one memory budget.  Each group sorts its suffixes into a tree of its own, and the count of a
phrase is the total of the leaves below it.

Words and pairs of words that are too rare to be in any phrase end a suffix early, so that most of
the text's long tail never reaches a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from premiumlake.llm.slots import in_slots, slots_of
from premiumlake.llm.tables import stored
from premiumlake.llm.words import Words, mix, word_chunks
from premiumlake.sources.tables import read_table

LONGEST = 4
RAREST = 30
# A phrase goes if a longer one around it occurs at least this often in a hundred.
INSIDE_PERCENT = 80
SCALE = 2_000_000
TOP = 2000
NO_LANGUAGE = "und"
# Suffixes that one group holds, and that may share one prefix.
GROUP_BUDGET = 1_000_000
PREFIX_BUDGET = GROUP_BUDGET // 2

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[[*b" \t"]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS = ["a", "b", "c", "d"]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray]]:
    """Chunks of texts (lang, text) with their languages and a number for each word in its language."""
    for batch in batches:
        langs = batch.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in langs.dictionary.to_pylist()], dtype=np.uint64)
        of_row = np.asarray(langs.indices)
        for words in word_chunks(batch.column(1), separators=_SEPARATOR):
            own = seeds[of_row[words.row: words.row + words.texts]]
            codes = mix(words.hashes(lower=True) ^ own[words.owners()])
            # Zero stands for no word.
            yield langs.slice(words.row, words.texts).dictionary_decode(), words, np.maximum(codes, np.uint64(1))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    own = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    own[(own >= 65) & (own <= 90)] += 32
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, words, codes in _chunks(batches):
        unique, at, n = np.unique(codes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(words.owners()[at])), _strings(words.data, words.starts[at], words.ends[at]),
             pa.array(unique.view(np.int64)), pa.array(n)], ["lang", "word", "code", "n"])


def _prefixes(suffixes: list[np.ndarray]) -> list[np.ndarray]:
    """A number for the first word, the first two, three and four of each suffix."""
    found = [suffixes[0]]
    for word in suffixes[1:]:
        found.append(mix(found[-1] * _STEP + word))
    return found


def _suffixes(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray | None = None) -> Iterator[list[np.ndarray]]:
    """Suffixes of two words or more, as four word numbers.  A rare word, or a rare pair, ends them."""
    for _, chunk, codes in _chunks(batches):
        if len(codes) < 2:
            continue
        breaks, owners = np.cumsum(_BREAK[chunk.data], dtype=np.int32)[chunk.starts], chunk.owners()
        known = in_slots(codes.view(np.int64), words)
        follows = np.zeros(len(codes), dtype=bool)
        follows[:-1] = (breaks[1:] == breaks[:-1]) & (owners[1:] == owners[:-1]) & known[1:] & known[:-1]
        if pairs is not None:
            follows[:-1] &= in_slots(_prefixes([codes[:-1], codes[1:]])[-1].view(np.int64), pairs)
        starts = np.flatnonzero(follows)
        # Ends that no suffix passes, so that the last ones may look beyond the chunk.
        codes, follows = (np.concatenate([column, np.zeros(LONGEST, column.dtype)]) for column in (codes, follows))
        suffix, goes_on = [codes[starts]], np.ones(len(starts), dtype=bool)
        for k in range(1, LONGEST):
            goes_on &= follows[starts + k - 1]
            suffix.append(np.where(goes_on, codes[starts + k], np.uint64(0)))
        yield suffix


def _count_prefixes(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray | None,
                    heavy: np.ndarray | None, length: int) -> Iterator[pa.RecordBatch]:
    """How often each prefix of ``length`` words occurs, of those whose words but the last are in ``heavy`` if given."""
    for suffix in _suffixes(batches, words, pairs):
        prefixes = _prefixes(suffix[:length])
        there = suffix[length - 1] != 0
        if heavy is not None:
            there &= in_slots(prefixes[-2].view(np.int64), heavy)
        unique, n = np.unique(prefixes[-1][there], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(n)], ["code", "n"])


def _deal_out(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray, heavy: np.ndarray,
              groups: int) -> Iterator[pa.RecordBatch]:
    """Suffixes, and how often a chunk holds each, with the group of their shortest prefix that is not too common."""
    for suffix in _suffixes(batches, words, pairs):
        _, at, n = np.unique(_prefixes(suffix)[-1], return_index=True, return_counts=True)
        suffix = [word[at] for word in suffix]
        prefixes = _prefixes(suffix)
        chosen, longer = prefixes[0].copy(), np.ones(len(n), dtype=bool)
        for k in range(1, LONGEST):
            longer &= in_slots(prefixes[k - 1].view(np.int64), heavy) & (suffix[k] != 0)
            chosen[longer] = prefixes[k][longer]
        group = (mix(chosen) % np.uint64(groups)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(group), *(pa.array(word.view(np.int64)) for word in suffix), pa.array(n)], ["group", *_WORDS, "n"])


def _subtree(table: pa.Table, heavy: np.ndarray) -> pa.Table:
    """Nodes of two words or more in the tree of one group's suffixes, with the totals of their leaves.

    Rare ones are left out, but for those whose suffixes are spread over several groups.
    """
    words = [np.asarray(table.column(name)).view(np.uint64) for name in _WORDS]
    order = np.lexsort(words[::-1])
    words, n = [word[order] for word in words], np.asarray(table.column("n"))[order]
    prefixes = _prefixes(words)
    new = np.zeros(len(n), dtype=bool)
    new[0] = True
    found: list[list[np.ndarray]] = []
    for depth, word in enumerate(words, 1):
        new[1:] |= word[1:] != word[:-1]
        at = np.flatnonzero(new)
        total = np.add.reduceat(n, at)
        kept = (word[at] != 0) & ((total >= RAREST) | in_slots(prefixes[depth - 1][at].view(np.int64), heavy))
        if depth > 1:
            none = np.zeros(kept.sum(), dtype=np.int64)
            found.append([*(w[at][kept].view(np.int64) if k < depth else none for k, w in enumerate(words)), total[kept]])
    return pa.table([np.concatenate(column) for column in zip(*found)], [*_WORDS, "n"])


def frequent_words(texts: DataFrame) -> DataFrame:
    """lang, word, code, n and the language's ``total`` number of words, for words that phrases may hold."""
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, code long, n long")
                   .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return stored(words.where(F.col("n") >= RAREST).join(totals, "lang"), "frequent_words")


def phrase_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """lang, ``words`` (an array), ``phrase`` (joined by spaces) and n of every phrase that is frequent enough."""
    def marked(rows: DataFrame) -> np.ndarray:
        return slots_of(rows.select(F.col("code").alias("doc_id")))

    def counted(length: int, pairs: np.ndarray | None, heavy: np.ndarray | None, least: int) -> DataFrame:
        counts = texts.mapInArrow(lambda batches: _count_prefixes(batches, known, pairs, heavy, length), "code long, n long")
        return stored(counts.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent_prefixes")

    too_many = F.col("n") > PREFIX_BUDGET
    known = marked(words)
    frequent = counted(2, None, None, RAREST)
    pairs = marked(frequent)
    common = frequent.where(too_many)
    heavy = marked(words.where(too_many)) | marked(common)
    if not common.isEmpty():
        heavy = heavy | marked(counted(3, pairs, marked(common), PREFIX_BUDGET + 1))
    groups = max(1, ceil((frequent.agg(F.sum("n")).first()[0] or 0) / GROUP_BUDGET))
    columns = ", ".join(f"{name} long" for name in [*_WORDS, "n"])
    suffixes = texts.mapInArrow(lambda batches: _deal_out(batches, known, pairs, heavy, groups), f"group int, {columns}")
    nodes = suffixes.groupBy("group").applyInArrow(lambda table: _subtree(table, heavy), columns)
    nodes = stored(nodes.groupBy(*_WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST), "phrase_nodes")

    spelt = nodes.select(*_WORDS, "n", F.posexplode(F.array(*_WORDS)).alias("at", "code")).where("code <> 0")
    spelt = spelt.join(words.select("code", "lang", "word"), "code").groupBy(*_WORDS, "n", "lang").agg(
        F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
    return stored(spelt.select("lang", "words", F.array_join("words", " ").alias("phrase"), "n"), "phrases")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the ``top`` phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts where it holds together least;
    ``n`` counts the language's words.  Texts are split into pieces at punctuation and line
    ends, and no phrase crosses one.  Phrases of which a longer one makes up most are left out.
    A null language is ``und``; null texts are empty; repeated rows count again; other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select("lang", "text")
    words = frequent_words(texts)
    phrases = phrase_counts(texts, words)
    counts = phrases.select("lang", "phrase", "n").union(words.select("lang", "word", "n"))
    size = F.size("words")

    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"cast(a as decimal(19, 0)) * {SCALE} div (cast(l as decimal(19, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    parts = phrases.where(size > 2).select("lang", "words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    parts = parts.select("lang", "words", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = parts.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(
        F.max("n").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {INSIDE_PERCENT} * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.select("lang", "total").distinct()
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(read_table(spark, data_dir, "documents"))
