"""Phrase collocations against plain Python counts.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from premiumlake.llm import phrases

SCHEMA = "lang string, text string, word string, code string, n string"


def expected(rows: list[tuple[str | None, str | None]], top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i: i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        around = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i: i + k]] = max(around[p[i: i + k]], a)
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * around[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(2)
    words = ["the", "THE", "of", "ÿ\x85x", "É", "new", "york", "city", "in", "a\x00b"] + ["".join(rng.choices("abc", k=3)) for _ in range(60)]
    weights = [40, 3, 20, 4, 4, 1, 1, 1, 10, 1] + [1] * 60
    fixed = ["new york city", "New York", "of the same kind", "in spite of", "the the the the the"]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("fr", " .,;\n"), ("en", "the " * 20_000), ("en", "x" * 50_000)]
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 120))]
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), "".join(p + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\r\n"]) for p in parts)))
    return rows + rows[20:60]


@pytest.mark.parametrize("budget", [phrases.GROUP_BUDGET, 400])
def test_collocations_match_plain_counts(spark, monkeypatch, budget):
    """The small budget spreads common prefixes of every length over many groups."""
    monkeypatch.setattr(phrases, "GROUP_BUDGET", budget)
    monkeypatch.setattr(phrases, "PREFIX_BUDGET", budget // 4)
    rows = made_rows()
    docs = spark.createDataFrame([(lang, text, "clash", "clash", "clash") for lang, text in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, phrases.collocations(docs, top=40).collect()))
    assert got == expected(rows, 40)
    assert len(got) > 60


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
