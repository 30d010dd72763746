"""Document operators against plain Python on small, odd rows.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from premiumlake.llm import jaccard, leaks, packing, quality, scoring, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, kept string"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts: list[str | None] = [None, "", " \n\t ", "One", "one two three", "ONE two\tthree", "a a a a a a", "x" * 5000, "word " * 4000]
    texts += ["<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n three <|endoftext| >"]
    base = [sentence(rng.randint(30, 200)) for _ in range(12)]
    for text in base:
        texts += [text, text.upper() if rng.random() < 0.2 else text]
        for edits in (1, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = sentence(1)
            texts.append(" ".join(words))
        texts.append(sentence(20) + "\n" + text[: len(text) // 2] + "\n" + sentence(15))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[i % 7 == 0], ("site", "other", None)[i % 3], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, texts, none):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    found: dict[int, dict[int, np.ndarray]] = {}
    windows: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        found.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.token_ids, "<u4")
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.concatenate([found[i][start] for start in sorted(found[i])]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for placed in windows.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack_documents(none).count() == 0


def test_packing_very_long_white_space(spark):
    import os

    text = "a" + " " * 2_000_000 + "b"
    pieces = packing.pack_documents(spark.createDataFrame([(7, text)], "doc_id long, text string")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in pieces])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_best_fit_takes_the_tightest_window():
    placed = packing.best_fit_decreasing([60, 50, 40, 45, 5], 100)
    assert placed == [(0, 0), (1, 0), (0, 60), (1, 50), (1, 95)]


def test_quality_counts(docs, texts, none):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k: k + 3])] > 1 for j in range(3)}
        own = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(own) - len(set(own)), len(again))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (got[i].kept and got[i].base_failed)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality.judge_documents(none).count() == 0


def test_repeats_are_found_exactly_without_fingerprints(spark):
    df = spark.createDataFrame([("a b c a b c d a b",), ("a a a a",), ("x y",)], "text string")
    rows = df.select(F.sort_array(quality._repeated_exactly(F.split("text", " "))).alias("at")).collect()
    assert [r["at"] for r in rows] == [[0, 3], [0, 1], []]


def test_host_that_mostly_fails_is_dropped(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(400)] + [(1000 + i, good, "fine") for i in range(400)]
    kept = {r.doc_id for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.kept}
    assert kept == set(range(1000, 1400))


def test_similar_documents_match_all_pairs(docs, texts, none):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k: k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(none).count() == 0


def test_repeated_passages_match_plain_search(docs, texts, none):
    seen: set[tuple[str, ...]] = set()
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            passage = tuple(words[k: k + 20])
            if passage in seen:
                gone.update(range(k, k + 20))
            seen.add(passage)
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].n_words == len(words) and sum(f.length for f in got[i].factors) == len(gone)
    assert substrings.remove_repeated_passages(none).count() == 0


def test_leaks_with_few_edits(spark, docs, none):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a jug of punch for the old queen."
    edited = item.upper().replace("WIZARDS", "WIZXRDS").replace(" ", "\n")
    filler = " ".join(f"w{i}x{i * 7}" for i in range(200))
    rows = [(1, filler + item + filler), (2, edited), (3, filler), (4, item[:40] + filler), (5, None)]
    benchmark = spark.createDataFrame([(9, item), (10, "short"), (11, None)], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 9, 0), (2, 9, 1)]
    assert leaks.find_leaks(none, benchmark).count() == 0 and leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_excerpts_between_long_passages_are_leaks(spark):
    rng = random.Random(4)
    item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))
    filler = "".join(rng.choices("0123456789", k=400))
    rows = [(start, filler + item[start: start + 69] + filler) for start in range(0, 232, 7)] + [(1000, filler + item[30:160] + filler), (1001, filler)]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.edits == 0} == {i for i, _ in rows} - {1001}


def test_copies_leave_the_pipeline_with_their_lines(spark):
    import corpus_pipeline

    text = "the first line of a text that has copies\n\nand a second line that they share as well"
    rows = [(1, text), (2, text), (3, f"{text}\nwith an end of its own that no other text has"), (4, ""), (5, None)]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: text, 3: "\nwith an end of its own that no other text has", 4: "", 5: None}


def test_every_token_is_learned_from():
    import pyarrow as pa

    for size in (3, 5000):
        batch = pa.RecordBatch.from_arrays([pa.array([f"w{i} text{i}" for i in range(size)])], ["text"])
        rows = pa.Table.from_batches(scoring._learn(iter([batch]), None)).to_pylist()
        counts = {r["subword"]: r["n"] for r in rows if r["subword"] is not None}
        windows = np.frombuffer(b"".join(r["tokens"] for r in rows if r["tokens"]), "<i4").reshape(-1, 3, scoring.CONTEXT)
        learned = Counter(windows[:, 2].ravel().tolist())
        assert counts.keys() == learned.keys() and all(learned[token] >= n for token, n in counts.items())


def test_base_scores(docs, texts, none):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    got = {r.doc_id: r for r in scoring.score_documents(docs, held).collect()}
    words = {i: WORD.findall((t or "").translate(LOWER)) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].score < 0
    assert scoring.score_documents(none, held).count() == 0


def test_scores_follow_the_order_of_words(spark):
    # Made-up words: each has one successor, so only a model that reads the words before can predict them.
    vocabulary = ["red", "house", "water", "seven", "light", "garden", "music", "paper", "river", "stone", "table", "window"]
    chain = [" ".join(vocabulary[(start + k) % 12] for k in range(60)) for start in range(12)]
    mixed = [" ".join(random.Random(i).sample(text.split(), 60)) for i, text in enumerate(chain)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(chain * 150 + mixed)], "doc_id long, text string")
    got = scoring.score_documents(docs, (F.col("doc_id") >= 1788)).where("held_out").orderBy("doc_id").collect()
    ordered, shuffled = got[:12], got[12:]
    assert sum(r.score for r in ordered) > 0.8 * sum(r.base_score for r in ordered)
    assert sum(r.score for r in ordered) > 0.8 * sum(r.score for r in shuffled)
