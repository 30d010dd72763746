"""Send only those texts to a join that may find a partner there.

A bit table of fixed size marks the documents that a join needs.  Texts without a mark skip the
shuffle; a mark may be another document's, so the join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 8_388_593


def slots_of(needed: DataFrame) -> np.ndarray:
    """The bit table of the column ``doc_id``: at most one row per 32 slots reaches the driver."""
    slot = F.pmod("doc_id", F.lit(SLOTS))
    marks = needed.select(F.floor(slot / 32).alias("word"), (slot % 32).cast("int").alias("bit"))
    marks = marks.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    table = np.zeros(SLOTS // 32 + 1, dtype="<u4")
    table[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return table


def in_slots(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the slot of each id is marked."""
    slot = np.mod(ids, SLOTS)
    return (slots[slot // 32] >> (slot % 32).astype(np.uint32)) & 1 == 1


def _select(batches: Iterator[pa.RecordBatch], slots: np.ndarray, marked: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(in_slots(np.asarray(batch.column(0)), slots) == marked))


def texts_in_slots(texts: DataFrame, slots: np.ndarray, marked: bool = True) -> DataFrame:
    """The rows (doc_id, text) whose slot is marked, or those whose slot is not."""
    return texts.mapInArrow(lambda batches: _select(batches, slots, marked), "doc_id long, text string")
