"""Pack tokenised documents into fixed windows by best-fit decreasing.

Every task packs the documents it reads, so nothing is shuffled.  A document longer than a
window is first cut into full windows; what is left of it is a piece.  Pieces go, longest
first, into the open window with the least room that still holds them, found by a segment
tree over remaining capacities.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from premiumlake.sources.tables import read_table

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 6_000_000
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "token_ids binary")
# How the public vocabulary splits text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A text that holds this string gets its single id there.
CONTROL = {"<|endoftext|>": 50256}


def load_encoding(tokenizer_dir: str | None = None):
    """The 50,257-entry byte-level vocabulary, with its one control string."""
    import tiktoken

    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=CONTROL)


def text_encoder(tokenizer_dir: str | None = None) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.

    The fast encoder refuses texts with about a million white-space characters in a row.  Those
    go through the slower one, which gives the same ids at any length.
    """
    fast = load_encoding(tokenizer_dir)

    @functools.cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return thorough().encode(text, add_special_tokens=False).ids

    return encode


class RoomTree:
    """Segment tree over remaining capacity: finds the tightest open window for a length."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.none = window + 1
        self.least = [self.none] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window_id: int) -> None:
        self.open[room].append(window_id)
        if len(self.open[room]) == 1:
            self._set(room, room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, its room) with the least room of at least ``length``."""
        room, left, right = self.none, length + self.size, 2 * self.size
        while left < right:
            if left & 1:
                room = min(room, self.least[left])
                left += 1
            if right & 1:
                right -= 1
                room = min(room, self.least[right])
            left, right = left >> 1, right >> 1
        if room == self.none:
            return None
        window_id = self.open[room].pop()
        if not self.open[room]:
            self._set(room, self.none)
        return window_id, room

    def _set(self, room: int, value: int) -> None:
        node = room + self.size
        self.least[node] = value
        while node > 1:
            node >>= 1
            self.least[node] = min(self.least[2 * node], self.least[2 * node + 1])


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) for each piece; full-size pieces get a window of their own."""
    tree, placed, windows = RoomTree(window), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found, windows = (windows, window), windows + 1
        window_id, room = found
        placed[i] = (window_id, window - room)
        if room > lengths[i]:
            tree.add(room - lengths[i], window_id)
    return placed


def _pack_task(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None, window: int,
               end_id: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    encode, first = text_encoder(tokenizer_dir), TaskContext.get().partitionId() << 36
    pieces: list[tuple[int, int, int, np.ndarray]] = []
    held = 0

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal first, held
        placed = best_fit_decreasing([len(p[3]) for p in pieces], window)
        for at in range(0, len(pieces), 2000):
            own, where = pieces[at: at + 2000], placed[at: at + 2000]
            columns = [[p[0] for p in own], [p[1] for p in own], [len(p[3]) for p in own], [p[2] for p in own],
                       [first + w for w, _ in where], [offset for _, offset in where]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns] + [pa.array([p[3].tobytes() for p in own], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
        first += 1 + max((w for w, _ in placed), default=0)
        pieces.clear()
        held = 0

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
            for start in range(0, len(ids), window):
                pieces.append((doc_id, start, len(ids), ids[start: start + window]))
            held += len(ids)
            if held >= block_tokens:
                yield from packed()
    yield from packed()


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in its window, and its token ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids.  A null or empty text is the end
    token alone.  Repeated rows are packed as often as they occur; other columns are ignored;
    an empty table gives no rows.  Each task packs blocks of about ``block_tokens`` tokens,
    which bounds its memory.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack_task(batches, tokenizer_dir, window, end_id, block_tokens), PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
