"""Spelling variants against a plain comparison of all words.  All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from premiumlake.llm import spellings

SCHEMA = "doc_id long, text string, word string, n string, root string"


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(rows: list[tuple[int | None, str | None]]) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = "".join(sorted({c for w in words for c in w}))
    # The very long word has no neighbours, and too many possible ones to write down.
    near = {w: [x for x in edits(w, letters) if x in words] if len(w) < 99 else [] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    base = ["".join(rng.choices("abeé×ÿ", k=rng.randint(4, 8))) for _ in range(60)] + ["aaaaaa", "aaaaa", "bababab", "abababa"]
    words = [w for b in base for w in [b] * rng.choice([1, 6, 40]) + rng.sample(sorted(edits(b, "abé")), 6) * rng.choice([1, 2])]
    rows: list[tuple[int | None, str | None]] = [(None, "Straße strasse straße"), (1, None), (2, ""), (3, " 12 "), (4, "É" * 3000 + " " + "x" * 100_000)]
    rows += [(i, rng.choice(" ,\n0-").join(rng.choices(words, k=rng.randint(1, 120))).upper() if i % 5 == 0 else
              " ".join(rng.choices(words, k=rng.randint(1, 120)))) for i in range(10, 150)]
    return rows + rows[:40] * 2


def test_variants_match_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, text, "clash", "clash", "clash") for i, text in rows], SCHEMA).repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(docs).collect()}
    want = expected(rows)
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 20
    assert any(form != root for form, root, *_ in want.values() if form)


def test_no_documents_have_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("word", ["aaaaa", "abcabc", "zyxwvut"])
def test_each_neighbour_comes_once(word):
    _, _, found = spellings.neighbourhoods(spellings.reduced([word]))
    assert len(found) == len(set(found.tolist()))
