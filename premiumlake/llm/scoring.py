"""Score every document with a language model learned from the corpus, beside a word baseline.

Three passes share the work out over Spark.  The first counts words and subwords of all
training documents and cuts them into token windows.  Then tasks train copies of one small
attention model on a share of the windows, and their weights are averaged; after a few such
rounds every window has been learned from once.  The last pass scores every text as a whole: its
score is what the attention model gives all its subwords.  Word counts only make the baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm import attention
from premiumlake.llm.attention import CONTEXT, Scorer, Trainer, Vocabulary
from premiumlake.llm.packing import load_encoding
from premiumlake.llm.tables import stored
from premiumlake.llm.words import Words, word_chunks
from premiumlake.sources.tables import read_table

END = 50256
VOCABULARY = 50257
END_WORD = np.uint64(0x7B1F5C3A9D2E4F61)
# Windows in a row of the intermediate table.
WINDOWS_A_ROW = 8
ROUNDS = 3
COMMON_WORDS = 1 << 19
# Windows that the model learns from at a time, and weights that tasks send in a row.
WINDOWS_A_STEP = 128
WEIGHTS_A_ROW = 4096


class Subwords:
    """Subword ids of lower-cased words, each read with a space before it."""

    def __init__(self, tokenizer_dir: str | None):
        self.encoding = load_encoding(tokenizer_dir)
        self.opens = np.array([self.encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(END)] + [False])

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many belong to each word."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids = np.array(self.encoding.encode_ordinary(" " + b" ".join(words).decode("utf-8", "replace")), dtype=np.int32)
        at = np.flatnonzero(self.opens[ids])
        if len(at) != len(words):
            each = [self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")) for word in words]
            return np.concatenate(each).astype(np.int32), np.array([len(e) for e in each])
        return ids, np.diff(np.append(at, len(ids)))

    def stream(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(distinct words, which of them each word is, ids, text of each id, first id of each item).

        Items are the words of each text and one end after them.
        """
        distinct, first, inverse = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
        data = words.data.tobytes().lower()
        ids, sizes = self.encode([data[s:e] for s, e in zip(words.starts[first], words.ends[first])])
        ids, sizes = np.append(ids, END).astype(np.int32), np.append(sizes, 1)
        starts = np.cumsum(sizes) - sizes
        order = np.insert(inverse, words.first[1:], len(distinct))
        text = np.repeat(np.arange(words.texts), np.diff(words.first) + 1)
        lengths = sizes[order]
        begin = np.cumsum(lengths) - lengths
        stream = ids[np.arange(lengths.sum()) + np.repeat(starts[order] - begin, lengths)]
        return distinct, inverse, stream, np.repeat(text, lengths), begin


def _rows(names_and_types: dict[str, pa.DataType], size: int, **columns: pa.Array) -> pa.RecordBatch:
    arrays = [columns.get(name, pa.nulls(size, kind)) for name, kind in names_and_types.items()]
    return pa.RecordBatch.from_arrays([pa.array(a, k) if isinstance(a, np.ndarray) else a for a, k in
                                       zip(arrays, names_and_types.values())], list(names_and_types))


LEARNED = {"word": pa.int64(), "subword": pa.int32(), "n": pa.int64(), "tokens": pa.binary()}


def windows_of(stream: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Windows of (tokens read, their texts, tokens to predict) that hold every token.

    The last one overlaps the one before; a stream shorter than a window is repeated to fill it.
    """
    rows = np.stack([attention.inputs_of(stream, END), text, stream]).astype("<i4")
    if len(stream) < CONTEXT:
        rows = np.take(rows, np.arange(CONTEXT) % len(stream), axis=1)
    starts = np.minimum(np.arange(0, rows.shape[1], CONTEXT), rows.shape[1] - CONTEXT)
    return rows[:, starts[:, None] + np.arange(CONTEXT)].transpose(1, 0, 2)


def _learn(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    """Counts of words and subwords, and all windows of tokens with their texts."""
    subwords, counts, texts = Subwords(tokenizer_dir), np.zeros(VOCABULARY, dtype=np.int64), 0
    for batch in batches:
        for words in word_chunks(batch.column(0)):
            distinct, inverse, stream, text, _ = subwords.stream(words)
            texts += words.texts
            counts += np.bincount(stream, minlength=VOCABULARY)
            yield _rows(LEARNED, len(distinct), word=distinct.view(np.int64), n=np.bincount(inverse, minlength=len(distinct)))
            windows = windows_of(stream, text)
            tokens = [windows[i: i + WINDOWS_A_ROW].tobytes() for i in range(0, len(windows), WINDOWS_A_ROW)]
            yield _rows(LEARNED, len(tokens), tokens=pa.array(tokens, pa.binary()))
    used = np.flatnonzero(counts)
    yield _rows(LEARNED, len(used), subword=used.astype(np.int32), n=counts[used])
    if texts:
        yield _rows(LEARNED, 1, word=np.array([END_WORD]).view(np.int64), n=np.array([texts]))


def _train(batches: Iterator[pa.RecordBatch], weights: np.ndarray, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    trainer, seen, rng = Trainer(attention.unflat(weights), rate=0.02), 0, np.random.default_rng(7)
    for batch in batches:
        windows = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, 3, CONTEXT)
        windows = windows[rng.permutation(len(windows))]
        for at in range(0, len(windows), WINDOWS_A_STEP):
            read, text, target = windows[at: at + WINDOWS_A_STEP].transpose(1, 0, 2)
            trainer.step(vocabulary.embedding[read], text, vocabulary.group[target])
            seen += 1
    if seen:
        values = attention.flat(trainer.weights).astype("<f4")
        parts = [values[at: at + WEIGHTS_A_ROW].tobytes() for at in range(0, len(values), WEIGHTS_A_ROW)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array(parts), pa.array(np.full(len(parts), seen))], ["part", "weights", "steps"])


def _mean(rows: pa.Table) -> pa.Table:
    """One part of the weights, averaged over tasks by their numbers of steps."""
    values = np.frombuffer(b"".join(rows["weights"].to_pylist()), "<f4").reshape(len(rows), -1)
    mean = np.average(values, axis=0, weights=rows["steps"].to_numpy())
    return pa.table({"part": rows["part"][:1], "weights": pa.array([mean.astype("<f4").tobytes()])})


def train_model(windows: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, Vocabulary]:
    """Average, over tasks, models trained on each task's windows: in each round on another share of them."""
    vocabulary = Vocabulary.from_counts(counts)
    weights = attention.flat(attention.first_weights(vocabulary, counts))
    for part in range(rounds):
        share = windows.where(F.pmod(F.xxhash64("tokens"), F.lit(rounds)) == part)
        trained = share.mapInArrow(lambda batches, w=weights: _train(batches, w, vocabulary), "part int, weights binary, steps long")
        means = trained.groupBy("part").applyInArrow(_mean, "part int, weights binary").collect()
        if means:
            weights = np.frombuffer(b"".join(bytes(values) for _, values in sorted(means)), "<f4")
    return weights, vocabulary


SCORED = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(),
          "word": pa.int64()}


def _score(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None, weights: np.ndarray, vocabulary: Vocabulary,
           common: np.ndarray, counts: np.ndarray, smooth: float) -> Iterator[pa.RecordBatch]:
    """A row per text, with the baseline of its words but the rare ones, and a row per rare word.

    ``common`` holds sorted word fingerprints and ends with an entry that is no word.
    """
    subwords, scorer = Subwords(tokenizer_dir), Scorer(attention.unflat(weights), vocabulary, END)
    for batch in batches:
        for words in word_chunks(batch.column(1)):
            distinct, inverse, stream, text, begin = subwords.stream(words)
            ids = np.asarray(batch.column(0))[words.row: words.row + words.texts]
            word = np.insert(np.append(distinct, END_WORD)[inverse], words.first[1:], END_WORD).view(np.int64)
            owner = text[begin]
            score = np.bincount(text, weights=scorer.score(stream, text), minlength=words.texts)
            place = np.searchsorted(common[:-1], word)
            known = (common[place] == word) & (place < len(common) - 1)
            rare = ~known & (word != END_WORD.view(np.int64))
            count = np.where(known, counts[place], 0)
            add = lambda values: np.bincount(owner, weights=np.where(rare, 0, values), minlength=words.texts)
            yield _rows(SCORED, words.texts, doc_id=ids, n_tokens=np.diff(words.first) + 1, n_known=add(known).astype(np.int64),
                        base=add(np.log10((count + 0.1) / smooth)), score=score)
            yield _rows(SCORED, int(rare.sum()), doc_id=ids[owner[rare]], word=word[rare])


def score_documents(docs: DataFrame, held_out, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for each row.

    ``held_out`` is a boolean column over ``docs``; those rows are scored but not learned from.
    Words are lower-cased (A-Z) and each text has one end token more.  ``base_score`` is a
    smoothed word-frequency model, ``score`` the attention model's log10 probability of the same
    words, read as subwords.  Null texts are empty; other columns are ignored; ``doc_id`` must be unique and
    not null; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    learned = stored(texts.where(~F.col("held_out")).select("text").mapInArrow(
        lambda batches: _learn(batches, tokenizer_dir), "word long, subword int, n long, tokens binary"), "learned")
    words = stored(learned.where("word is not null").groupBy("word").agg(F.sum("n").alias("count")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    counts = np.zeros(VOCABULARY)
    for subword, n in learned.where("subword is not null").groupBy("subword").agg(F.sum("n")).collect():
        counts[subword] = n
    weights, vocabulary = train_model(learned.where("tokens is not null").select("tokens"), counts)

    # Words above a count that few enough words reach are looked up in each task; the rest are joined.
    least, held = 1 << 62, 0
    for bit, n in sorted(words.groupBy(F.floor(F.log2("count")).alias("bits")).count().collect(), reverse=True):
        held += n
        if held > COMMON_WORDS:
            break
        least = 1 << bit
    end = int(END_WORD.view(np.int64))
    common = words.where((F.col("count") >= least) | (F.col("word") == end)).toArrow()
    order = np.argsort(common["word"].to_numpy())
    keys, values = (np.append(common[c].to_numpy()[order], 0) for c in ("word", "count"))
    smooth = total + 0.1 * (distinct + 1)
    scored = stored(texts.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, tokenizer_dir, weights, vocabulary, keys, values, smooth),
        "doc_id long, n_tokens long, n_known long, base double, score double, word long"), "scored")
    count = F.coalesce("count", F.lit(0))
    rare = scored.where("word is not null").select("doc_id", "word").join(words, "word", "left").groupBy("doc_id").agg(
        F.count("count").alias("rare_known"), F.sum(F.log10((count + 0.1) / smooth)).alias("rare_base"))
    return (scored.where("word is null").drop("word").join(rare, "doc_id", "left").join(texts.drop("text"), "doc_id")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; about a tenth, chosen by checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out)
