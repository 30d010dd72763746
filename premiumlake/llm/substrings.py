"""Duplicate passages by relative Lempel-Ziv parsing against indexed reference blocks.

Reference blocks are runs of ten words chosen by their content: of the eleven blocks in any
passage of 20 words, the one with the smallest fingerprint.  Two equal passages so choose the
same block, and only blocks found more than once need another look.  A document is then
factored greedily: a factor runs on for as long as each passage of 20 words in it also starts
earlier in the corpus, which fingerprints of the passages at the factor's edges decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from premiumlake.llm.slots import slots_of, texts_in_slots
from premiumlake.llm.tables import stored
from premiumlake.llm.words import Words, full_windows, mix, window_hashes, word_chunks
from premiumlake.sources.tables import read_table

PASSAGE = 20
BLOCK = 10


def _chosen_blocks(words: Words, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each whole passage of a chunk: its start and the start of its smallest block."""
    starts = full_windows(words.first, PASSAGE)
    if not len(starts):
        return starts, starts
    blocks = window_hashes(prints, BLOCK)
    reach = PASSAGE - BLOCK + 1
    size = len(blocks) - reach + 1
    least, at = blocks[:size].copy(), np.zeros(size, dtype=np.int8)
    for k in range(1, reach):
        smaller = blocks[k: k + size] < least
        np.copyto(least, blocks[k: k + size], where=smaller)
        at[smaller] = k
    return starts, starts + at[starts]


def _spread(rows: np.ndarray) -> np.ndarray:
    """Keys of their own for rows that need no partner, so that they spread evenly."""
    return mix(rows.astype(np.uint64) + np.uint64(0x51ED270B)).view(np.int64)


def _first_of_equals(keys: list[np.ndarray], doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, whether each ordered row is the earliest with its key) within one batch."""
    order = np.lexsort((at, doc, *keys))
    first = np.zeros(len(order), dtype=bool)
    if len(order):
        first[0] = True
    for key in keys:
        first[1:] |= key[order][1:] != key[order][:-1]
    return order, first


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chosen blocks.  Of equal blocks in a chunk one is sent to be matched, marked as repeated."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for words in word_chunks(batch.column(1)):
            prints = words.hashes()
            blocks = np.unique(_chosen_blocks(words, prints)[1])
            key = window_hashes(prints, BLOCK)[blocks]
            owner = words.owners()[blocks]
            doc, at = ids[words.row + owner], blocks - words.first[owner]
            order, first = _first_of_equals([key], doc, at)
            key, doc, at = key[order], doc[order], at[order]
            repeated = ~first
            repeated[:-1] |= ~first[1:]
            key = np.where(first, key.view(np.int64), _spread(doc * 31 + at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(doc), pa.array(at.astype(np.int32)), pa.array(repeated)],
                ["block", "doc_id", "at", "repeated"])


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages whose chosen block is repeated.  Of equal passages in a chunk only the earliest
    still has to be compared with the rest of the corpus; the others are known to be later."""
    for batch in batches:
        ids, marks = np.asarray(batch.column(0)), batch.column(2)
        mark_first = np.concatenate([[0], np.cumsum(np.asarray(marks.value_lengths().fill_null(0)))])
        mark_at = np.asarray(marks.flatten())
        for words in word_chunks(batch.column(1)):
            own = slice(mark_first[words.row], mark_first[words.row + words.texts])
            counts = np.diff(mark_first[words.row: words.row + words.texts + 1])
            known = np.zeros(int(words.first[-1]) + 1, dtype=bool)
            known[mark_at[own] + np.repeat(words.first[:-1], counts)] = True
            prints = words.hashes()
            starts, chosen = _chosen_blocks(words, prints)
            starts = starts[known[chosen]]
            one, two = (window_hashes(prints, PASSAGE, seed)[starts] for seed in (0xA24BAED4963EE407, 0x9FB21C651E98DF25))
            owner = words.owners()[starts]
            doc, at = ids[words.row + owner], starts - words.first[owner]
            order, first = _first_of_equals([one, two], doc, at)
            one, two, doc, at = one[order], two[order], doc[order], at[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(first, one.view(np.int64), _spread(doc * 31 + at))), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 pa.array(doc), pa.array(at.astype(np.int32)), pa.array(~first)],
                ["one", "two", "doc_id", "at", "later"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's later passages into factors and take their words out."""
    for batch in batches:
        out: dict[str, list] = {"doc_id": [], "n_words": [], "factors": [], "kept": []}
        rows = batch.column(2)
        for words in word_chunks(batch.column(1)):
            for i in range(words.texts):
                a, b = words.first[i], words.first[i + 1]
                found = rows[words.row + i].as_py()
                factors: list[dict[str, int]] = []
                keep = np.ones(b - a, dtype=bool)
                if found:
                    at = np.sort(np.array(found))
                    cuts = np.flatnonzero(np.diff(at) > PASSAGE) + 1
                    for start, end in zip(at[np.r_[0, cuts]], at[np.r_[cuts - 1, len(at) - 1]] + PASSAGE):
                        keep[start:end] = False
                        factors.append({"start": int(start), "length": int(end - start)})
                text = words.data
                out["doc_id"].append(batch.column(0)[words.row + i].as_py())
                out["n_words"].append(int(b - a))
                out["factors"].append(factors)
                out["kept"].append(b" ".join(
                    text[s:e].tobytes() for s, e in zip(words.starts[a:b][keep], words.ends[a:b][keep])).decode())
        yield pa.RecordBatch.from_arrays([
            pa.array(out["doc_id"], pa.int64()), pa.array(out["n_words"], pa.int64()),
            pa.array(out["factors"], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            pa.array(out["kept"], pa.string())], ["doc_id", "n_words", "factors", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, factors (start, length in words) and the kept words joined by spaces.

    A word goes if some passage of 20 words around it also starts earlier: in a document with
    a smaller ``doc_id``, or earlier in its own.  Passages are judged on the input texts.  Null
    texts have no words; other columns are ignored; ``doc_id`` must be unique and not null; an
    empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    blocks = texts.mapInArrow(_block_rows, "block long, doc_id long, at int, repeated boolean")
    n = F.count(F.lit(1)).over(Window.partitionBy("block"))
    repeated = (blocks.withColumn("n", n).where(F.col("repeated") | (F.col("n") > 1))
                .groupBy("doc_id").agg(F.collect_list("at").alias("blocks")))
    repeated = stored(repeated, "repeated_blocks")
    passages = texts_in_slots(texts, slots_of(repeated)).join(repeated, "doc_id").select("doc_id", "text", "blocks").mapInArrow(
        _passage_rows, "one long, two int, doc_id long, at int, later boolean")
    nth = F.row_number().over(Window.partitionBy("one", "two").orderBy("doc_id", "at"))
    later = (passages.withColumn("nth", nth).where(F.col("later") | (F.col("nth") > 1))
             .groupBy("doc_id").agg(F.collect_list("at").alias("passages")))
    later = stored(later, "later_passages")
    slots = slots_of(later)
    whole = texts_in_slots(texts, slots, marked=False).withColumn("passages", F.lit(None).cast("array<int>"))
    cut = texts_in_slots(texts, slots).join(later, "doc_id", "left").select("doc_id", "text", "passages")
    return cut.union(whole).mapInArrow(
        _cut, "doc_id long, n_words long, factors array<struct<start:long,length:long>>, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, f: total + f["length"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
