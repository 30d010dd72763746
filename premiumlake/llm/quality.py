"""Quality rules judged per host: rule failures are counted by source, shrunk towards the
corpus by an empirical beta prior, and joined back to the documents.

A document that is too short or repeats itself is always dropped.  Milder faults (symbols,
repeated lines, odd word lengths) drop a document only where its host fails often enough for
the fault to be believed, and a host that mostly fails is dropped whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.tables import free_name, stored
from premiumlake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SUSPECT_RATE = 0.02
BAD_HOST_RATE = 0.6
POSITION_BITS = 21
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _window_positions(words: Column, start: Column, count: int = 3) -> list[Column]:
    return [F.get(words, start + k) for k in range(count)]


def _repeated_exactly(words: Column) -> Column:
    """Starts of the three-word windows found more than once, by sorting the windows' words."""
    whole = F.sort_array(F.transform(words, lambda w, i: F.struct(
        F.concat_ws(" ", *_window_positions(words, i)).alias("words"), i.alias("at"))))
    # A one-element array binds the sorted windows, so that they are computed once.
    return F.flatten(F.transform(F.array(whole), lambda s: F.filter(
        F.transform(s, lambda w, i: F.when(
            (i > 0) & (F.get(s, i - 1)["words"] == w["words"]) | (F.get(s, i + 1)["words"] == w["words"]), w["at"])),
        lambda at: at.isNotNull() & (at < F.size(words) - 2))))


def measure(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of word, symbol, line and repetition counts.

    Each three-word window becomes one number: a fingerprint above, its position below.
    Sorting these puts repeated windows side by side.  Where neighbours agree in fingerprint
    but not in words, or a text has too many words for the position bits, its windows' words
    are sorted instead, so counts are exact.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, windows, pairs = (free_name(docs, c) for c in ("_words", "_windows", "_pairs"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    n = F.size(words)
    low = (1 << POSITION_BITS) - 1

    def place(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit(low)).cast("int")

    def packed(w: Column, i: Column) -> Column:
        code = F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
        return code.bitwiseAND(F.lit((1 << 63) - 1 - low)) + i

    measured = (
        docs.withColumn(words, F.array_remove(F.split(text, r"\s+"), ""))
        .withColumn(windows, F.sort_array(F.transform(words, packed)))
        .withColumn(pairs, F.filter(F.transform(windows, lambda p, i: F.when(
            F.get(windows, i + 1) - p <= low, F.array(place(p), place(F.get(windows, i + 1))))),
            lambda pair: pair.isNotNull()))
    )
    mistaken = F.exists(pairs, lambda pair: ~F.array(*_window_positions(F.col(words), pair[0])).eqNullSafe(
        F.array(*_window_positions(F.col(words), pair[1])))) | (n > low)
    starts = F.sort_array(F.when(mistaken, _repeated_exactly(F.col(words)))
                          .otherwise(F.array_distinct(F.flatten(pairs))))
    covered = F.when((F.size(pairs) == 0) & (n <= low), F.lit(0)).otherwise(F.get(F.transform(
        F.array(starts), lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1), at + 3) - at)),
            F.lit(0), lambda total, part: total + part)), F.lit(0)))
    counts = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    return measured.withColumn(name, counts).drop(words, windows, pairs)


def _judged(measured: DataFrame, name: str) -> DataFrame:
    """Adds ``base_failed``, ``host_rate`` and ``kept`` to the struct column ``name``."""
    m = F.col(name)
    hard = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    mean_word = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    mild = ((10 * m["n_symbols"] > m["n_words"]) | (10 * m["n_dup_lines"] > 3 * m["n_lines"])
            | (mean_word < 2) | (mean_word > 15))
    host, rate = free_name(measured, "_host"), free_name(measured, "_rate")
    hosts = (measured.where(F.col("source").isNotNull()).groupBy(F.col("source").alias(host))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(hard | mild).alias("bad")))
    hosts = stored(hosts, "hosts")
    spread = hosts.agg(F.sum("bad") / F.sum("n"), F.var_samp(F.col("bad") / F.col("n"))).first()
    mean = min(max(spread[0] if spread[0] is not None else 0.1, 1e-3), 1 - 1e-3)
    # Moments of a beta distribution; with no spread between hosts the prior is as firm as 1000 documents.
    strength = min(max(mean * (1 - mean) / spread[1] - 1, 2.0), 1000.0) if spread[1] else 1000.0
    rates = hosts.select(host, ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias(rate))
    joined = measured.join(rates, measured["source"] == rates[host], "left")
    host_rate = F.coalesce(F.col(rate), F.lit(mean))
    kept = ~hard & (host_rate < BAD_HOST_RATE) & ~(mild & (host_rate >= SUSPECT_RATE))
    return joined.withColumn(name, F.struct(*[m[c].alias(c) for c in MEASURES], hard.alias("base_failed"),
                                            host_rate.alias("host_rate"), kept.alias("kept"))).drop(host, rate)


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed``, the host's shrunk failure rate and ``kept``.

    One row per input row.  A null source has no host and gets the corpus-wide rate; a null
    text is empty and fails; other columns are ignored; an empty table gives no rows.
    """
    slim = docs.select("doc_id", "source", "text")
    measured = stored(measure(slim, "quality").drop("text"), "measures")
    return _judged(measured, "quality").select("doc_id", "source", "quality.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns unchanged."""
    name = free_name(docs, "_quality")
    measured = stored(measure(docs, name), "measured")
    return _judged(measured, name).where(F.col(name)["kept"]).select(*docs.columns)


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, judged with its source's failure rate."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "host_rate")
