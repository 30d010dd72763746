"""SimHash groups against plain Python and a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from premiumlake.llm import fingerprints

SCHEMA = "doc_id long, text string, print string, node string, key string"


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k: k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    for i, j in combinations(sorted(prints), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    sentence = lambda n: [("".join(rng.choices("abcdÉx", k=rng.randint(1, 7)))) for _ in range(n)]
    texts: list[str | None] = [None, "", " \n\t\x0b ", "One", "one", "one two", "a b\x85c", "word " * 250_000, "É é A a"]
    for _ in range(12):
        base = sentence(rng.choice([3, 60, 400]))
        texts += [" ".join(base)] * 2
        for _ in range(6):
            words = list(base)
            words[rng.randrange(len(words))] = "other"
            texts.append("\n".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    want = components(prints)
    got = fingerprints.fingerprinted(docs).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len({*prints.values()})


def test_spark_hashes_text_alike(spark):
    texts = ["", "a", "one two three", "É" * 40, "x" * 33]
    got = [r[0] % 2**64 for r in spark.createDataFrame([(t,) for t in texts], "t string").select(F.xxhash64("t")).collect()]
    assert got == [xxhash.xxh64_intdigest(t.encode(), 42) for t in texts]


def test_fingerprints_within_three_bits_share_a_key():
    rng = random.Random(8)
    for _ in range(3000):
        one = rng.getrandbits(64)
        two = one
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            two ^= 1 << bit
        rows, keys = fingerprints.keys_of(np.array([one, two], dtype=np.uint64))
        assert set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())


def test_links_across_groups_of_one_key(spark):
    """Chains and families of made-up fingerprints that one round of links to the smallest leaves apart."""
    rng = random.Random(4)
    prints = {rng.getrandbits(64)}
    for _ in range(700):
        one = rng.choice(sorted(prints)) if rng.random() < 0.95 else rng.getrandbits(64)
        for bit in rng.sample(range(43, 64), rng.randint(1, 5)):
            one ^= 1 << bit
        prints.add(one)
    numbered = dict(enumerate(sorted(prints)))
    signed = lambda value: value - 2**64 if value >= 2**63 else value
    df = spark.createDataFrame([(signed(p),) for p in numbered.values()], "print long").repartition(3)
    got = {r.node % 2**64: r.component for r in fingerprints.print_groups(df).collect()}
    want = components(numbered)
    for i, j in combinations(numbered, 2):
        a, b = got.get(numbered[i]), got.get(numbered[j])
        assert (a is not None and a == b) == (want[i] == want[j])


def test_empty_and_repeated_rows(spark):
    assert fingerprints.fingerprinted(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "d e f")]
    got = fingerprints.fingerprinted(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]


def test_no_table_is_broadcast_through_the_driver(spark):
    # Two texts of a pair are made up to differ in a comma only, so that there are links to group.
    rows = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(200)) + "," * k) for i in range(20) for k in (0, 1)]
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")
    try:
        got = fingerprints.fingerprinted(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset(limit)
    assert len(got) == 40 and any(r.component_id != r.doc_id for r in got)
