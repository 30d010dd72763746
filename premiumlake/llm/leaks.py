"""Find benchmark passages in documents by q-gram counting in diagonal bands.

Texts are reduced to their letters and digits.  A benchmark item is cut into overlapping
passages, long ones and, so that short excerpts are found too, short ones at a small stride.  A
passage that occurs in a document with few edits shares many q-grams with it, all
on nearby diagonals (position in the document minus position in the passage).  Shared q-grams
are counted in overlapping bands of diagonals; bands with as many as the edit budget allows at
worst are checked by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.tables import free_name, stored
from premiumlake.llm.words import CHUNK_BYTES, text_buffers, window_hashes
from premiumlake.sources.tables import read_table

GRAM = 10
PASSAGE = 120
# Any excerpt of EXCERPT + EXCERPT_STEP - 1 letters and digits holds a whole short passage.
EXCERPT = 60
EXCERPT_STEP = 10
SHORTEST = 40
EDIT_PERCENT = 8
BAND = 32
BLOCK_CHARS = 1_000_000
LEAKS = "doc_id long, item_id long, start long, edits int"
FOUND = f"{LEAKS}, letters int"

_KEPT = np.zeros(256, dtype=bool)
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits of UTF-8 bytes, and where each of them was."""
    at = np.flatnonzero(_KEPT[data])
    return _FOLD[data[at]], at


class Passages:
    """Passages of benchmark items with a sorted index of their q-grams."""

    def __init__(self, items: pa.Table):
        self.items, self.texts = [], []
        for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
            own = letters(np.frombuffer((text or "").encode(), np.uint8))[0]
            if len(own) < SHORTEST:
                continue
            for length, step in ((PASSAGE, PASSAGE // 2), (EXCERPT, EXCERPT_STEP)):
                if length == EXCERPT >= len(own):
                    continue
                last = max(len(own) - length, 0)
                for start in sorted({*range(0, last, step), last}):
                    self.items.append(item_id)
                    self.texts.append(own[start: start + length])
        grams = [window_hashes(_CODE[text], GRAM) for text in self.texts]
        sizes = np.array([len(g) for g in grams], dtype=np.int64)
        values = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.grams, first = np.unique(values[order], return_index=True)
        self.first = np.append(first, len(values))
        self.passage = np.repeat(np.arange(len(grams)), sizes)[order]
        self.at = (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.grams >> np.uint64(42)] = True
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.lengths = lengths.astype(np.int32)
        self.budget = lengths * EDIT_PERCENT // 100
        self.least = np.maximum(lengths - GRAM + 1 - self.budget * GRAM, 1)

    def shared(self, grams: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, index entry) of every q-gram that the passages have too."""
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)] & usable)
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[place] == grams[at]
        at, place = at[hit], place[hit]
        times = self.first[place + 1] - self.first[place]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.first[place], times)
        return np.repeat(at, times), entry


def edits_in_band(passages: list[np.ndarray], text: np.ndarray, diagonal: np.ndarray, width: int) -> np.ndarray:
    """Fewest edits that turn each passage into some stretch of ``text`` near its diagonal.

    All passages are aligned at once, row by row, over ``width`` diagonals from ``diagonal`` on.
    """
    longest = max(map(len, passages))
    padded = np.zeros((len(passages), longest), dtype=np.uint8)
    for i, passage in enumerate(passages):
        padded[i, : len(passage)] = passage
    lengths, steps = np.array([len(p) for p in passages]), np.arange(width)
    cost, result = np.zeros((len(passages), width), dtype=np.int32), np.zeros(len(passages), dtype=np.int32)
    for row in range(longest):
        at = diagonal[:, None] + row + steps
        inside = (at >= 0) & (at < len(text))
        differ = (text[np.clip(at, 0, len(text) - 1)] != padded[:, row: row + 1]) | ~inside
        new = cost + differ
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        done = lengths == row + 1
        result[done] = cost[done].min(axis=1)
    return result


def _find(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "start", "edits", "letters"]
    slack = PASSAGE * EDIT_PERCENT // 100 + 1
    for batch in batches:
        ids, (data, offsets) = np.asarray(batch.column(0)), text_buffers(batch.column(1))
        row, rows = 0, len(ids)
        while row < rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
            text, where = letters(data[offsets[row]: offsets[stop]])
            bounds = np.searchsorted(where, offsets[row: stop + 1] - offsets[row])
            base, row = row, stop
            if len(text) < GRAM:
                continue
            grams = window_hashes(_CODE[text], GRAM)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            at, entry = passages.shared(grams, owner[: len(grams)] == owner[GRAM - 1:])
            diagonal, passage = at - passages.at[entry] + PASSAGE, passages.passage[entry]
            found = []
            for shift in (0, BAND // 2):
                band = (diagonal + shift) // BAND
                key = (passage * len(bounds) + owner[at]) * (len(text) // BAND + PASSAGE) + band
                _, first, count = np.unique(key, return_index=True, return_counts=True)
                enough = count >= passages.least[passage[first]]
                first = first[enough]
                found.append(np.stack([owner[at[first]], passage[first], band[first] * BAND - shift - PASSAGE]))
            text_no, passage_no, start = np.concatenate(found, axis=1)
            order = np.argsort(text_no, kind="stable")
            text_no, passage_no, start = text_no[order], passage_no[order], start[order]
            edits = np.zeros(len(order), dtype=np.int32)
            for i in np.unique(text_no):
                mine = slice(*np.searchsorted(text_no, [i, i + 1]))
                edits[mine] = edits_in_band([passages.texts[p] for p in passage_no[mine]], text[bounds[i]: bounds[i + 1]],
                                            start[mine] - slack - bounds[i], BAND + 2 * slack)
            leak = edits <= passages.budget[passage_no]
            text_no, passage_no = text_no[leak], passage_no[leak]
            place = np.clip(start[leak], bounds[text_no], None)
            items = [passages.items[p] for p in passage_no]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[base + text_no]), pa.array(items, pa.int64()), pa.array((place - bounds[text_no]).astype(np.int64)),
                pa.array(edits[leak]), pa.array(passages.lengths[passage_no])], names)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start and edits of each benchmark item's best match in a document.

    A document matches when a passage of ``PASSAGE`` or ``EXCERPT`` letters and digits (the whole
    item, if shorter) occurs in it with at most ``EDIT_PERCENT`` percent edits.  The best match is
    the longest passage, then the one with the fewest edits; ``start`` counts letters and digits
    and is exact to a few.  Items of under ``SHORTEST`` letters are too short to
    tell and are skipped, as are null texts.  Items are compared in blocks of bounded size, each
    in one pass over the documents.  Other columns are ignored; empty tables give no rows.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        passages = Passages(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        if not passages.texts:
            continue
        part = docs.select("doc_id", "text").mapInArrow(lambda batches, p=passages: _find(batches, p), FOUND)
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], LEAKS)
    best = F.min(F.struct((-F.col("letters")).alias("shorter"), "edits", "start"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.start", "best.edits")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaking = free_name(docs, "_leaking")
    found = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias(leaking)).distinct(), "leaking")
    return docs.join(found, docs["doc_id"] == F.col(leaking), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the number of edits."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
