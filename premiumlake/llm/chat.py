"""Render conversations as training text with a loss mask, and read such text back.

Texts may hold anything, control strings included.  Their ``<`` and ``&`` are written as
``&lt;`` and ``&amp;``, so a marker in the output is always one that the template wrote, and
unescaping gives back each text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.llm.templates import Piece, compile_template

TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}<|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
TURN = re.compile(r"<s>([^<]*)<\|>([^<]*)</s>")
PART = "conv_id long, part long, text string, trained array<struct<start:long,length:long>>"


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            yield {"conv_id": conv_id, "role": role or "", "text": text or ""}


def _parts(pieces: Iterator[Piece], size: int) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Rendered text cut after whole pieces, each part with its trained spans."""
    texts, spans, length = [], [], 0
    for text, trained in pieces:
        if trained and text:
            spans.append({"start": length, "length": len(text)})
        texts.append(text)
        length += len(text)
        if length >= size:
            yield "".join(texts), spans
            texts, spans, length = [], [], 0
    if texts:
        yield "".join(texts), spans


def _render(batches: Iterator[pa.RecordBatch], template: str, size: int) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, {"escape": escape})
    rows: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.string(), spans)
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "text", "trained"])

    for conv_id, turns in groupby(_turns(batches), key=lambda turn: turn["conv_id"]):
        for part, (text, trained) in enumerate(_parts(render(turns=turns), size)):
            rows.append((conv_id, part, text, trained))
            held += len(text)
            if held >= size:
                yield batch()
                rows, held = [], 0
    yield batch()


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = 1_000_000) -> DataFrame:
    """conv_id, part, text and the trained spans of that text, in code points.

    Turns are rendered in order of ``turn``, then role and text where that repeats or is null.
    Null roles and texts are empty.  A conversation is one row; one of over ``part_chars``
    characters is several, cut between template pieces and numbered by ``part``, since its
    turns are read as a stream.  Other columns are ignored; an empty table gives no rows.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: _render(batches, template, part_chars), PART)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "trained"))))
    out: list[tuple] = []
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        turns, loss, n_turns, loss_chars, chars, left = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
        for _, text, trained in parts:
            chars += len(text)
            for span in trained:
                said = unescape(text[span["start"]: span["start"] + span["length"]])
                loss.update(said.encode())
                loss_chars += len(said)
            left, end = left + text, 0
            for turn in TURN.finditer(left):
                if turn.start() != end:
                    raise ValueError(f"conversation {conv_id}: text between turns")
                turns.update("".join(unescape(value) + "\n" for value in turn.groups()).encode())
                n_turns, end = n_turns + 1, turn.end()
            left = left[end:]
        if left:
            raise ValueError(f"conversation {conv_id}: the last turn is not closed")
        out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for at in range(0, max(len(out), 1), 10_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in out[at: at + 10_000]], kind) for i, kind in enumerate(kinds)], names)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text that formatted conversations hold.

    Reads text made with the default template.  Raises an error where it is not well formed.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "trained").mapInArrow(
        _read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
