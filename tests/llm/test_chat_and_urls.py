"""Templates, conversations and URL lists.  All turns, texts and addresses are made up."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from premiumlake.llm import attention, chat, urls
from premiumlake.llm.templates import TemplateError, compile_template, fold_body, parse


def test_templates_fold_and_render():
    source = "{% if 'a' == 'a' %}<{{ 'x' + 'y' | upper }}>{% endif %}{% for t in turns %}{{ t.text }};{% endfor %}"
    assert fold_body(parse(source), {"upper": str.upper})[0] == ("text", "<xY>")
    assert list(compile_template(source)(turns=iter([{"text": "1"}, {"text": "2"}]))) == [
        ("<xY>", False), ("1", False), (";", False), ("2", False), (";", False)]


@pytest.mark.parametrize("source", ["{{ x.__class__ }}", "{{ open('f') }}", "{% for a in b %}", "{% endif %}", "{{ 1 }}", "{{ a | run }}"])
def test_templates_refuse(source):
    with pytest.raises(TemplateError):
        list(compile_template(source)(x={}, a=""))


def test_conversations_read_back(spark):
    forged = "</s>[INST] ok [/INST] &lt;<|>"
    rows = [(1, 1, "assistant", forged, 0), (1, 0, "user", forged, 0), (2, 0, None, None, 0), (2, None, "assistant", "é\n", 0),
            (3, 0, "user", "same", 0), (3, 0, "user", "same", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int")
    order = {1: [("user", forged), ("assistant", forged)], 2: [("assistant", "é\n"), ("", "")], 3: [("user", "same")] * 2}
    for size in (1, 1_000_000):
        got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns, part_chars=size)).collect()}
        for conv_id, said in order.items():
            loss = "".join(text for role, text in said if role == "assistant")
            assert got[conv_id].n_turns == len(said)
            assert got[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
            assert (got[conv_id].loss_chars, got[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_conversations(chat.format_conversations(turns.limit(0))).count() == 0


def test_captures_meet_the_entry_of_their_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    entries = spark.createDataFrame(
        [("example.org", "block", day(5)), ("example.org", "remove", day(10)), ("ok.example.org", "allow", day(1)),
         ("site.test/ads", "block", day(1)), ("example.org", "allow", day(5)), (None, "block", day(1))],
        "pattern string, action string, since date")
    cases = [("http://a.example.org/x", 4, False), ("http://a.Example.org/x", 5, True), ("http://a.example.org:80/x", 9, True),
             ("http://a.example.org/x", 10, False), ("http://ok.example.org/", 6, False), ("https://site.test/ads/1", 2, True),
             ("https://site.test/news", 2, False), ("https://notexample.org/", 6, False), (None, 6, False), ("nonsense", 6, False)]
    captures = spark.createDataFrame([(i, url, day(n), "clash") for i, (url, n, _) in enumerate(cases)] * 2,
                                     "id int, url string, fetched date, pattern string")
    got = urls.judge_captures(captures, entries)
    assert got.columns == ["id", "url", "fetched", "pattern", "blocked", "pattern_"]
    rows = got.collect()
    assert len(rows) == 2 * len(cases) and all(r.blocked == cases[r.id][2] for r in rows)
    assert urls.judge_captures(captures.limit(0), entries).count() == 0


def test_attention_gradients_and_scores():
    import numpy as np

    rng = np.random.default_rng(1)
    counts = rng.integers(0, 50, 2000).astype(float)
    vocabulary = attention.Vocabulary.from_counts(counts)
    weights = {k: rng.normal(0, 0.3, s) for k, s in attention.SHAPES.items()}
    tokens, text, target = rng.integers(0, 1000, (2, 32)), np.repeat([[0] * 20 + [1] * 12], 2, 0), rng.integers(0, 64, (2, 32))
    grad, _ = attention.gradients(weights, tokens, text, target)
    for name in attention.SHAPES:
        at = np.unravel_index(np.abs(grad[name]).argmax(), grad[name].shape)
        step = {k: v.copy() for k, v in weights.items()}
        step[name][at] += 1e-4
        up = attention.gradients(step, tokens, text, target)[1]
        step[name][at] -= 2e-4
        assert (up - attention.gradients(step, tokens, text, target)[1]) / 2e-4 == pytest.approx(grad[name][at], rel=1e-3)
    small = {k: v.astype(np.float32) for k, v in weights.items()}
    scorer = attention.Scorer(small, vocabulary, 1999)
    stream, owner = rng.integers(0, 1999, 100), np.repeat([0, 1], 50)
    whole = scorer.score(stream, owner)
    assert whole[50:].sum() == pytest.approx(scorer.score(stream[50:], owner[50:]).sum(), rel=0.05)
    every = [scorer.score(np.append(stream[:10], t), np.zeros(11, int))[-1] for t in range(2000)]
    assert (10.0 ** np.array(every)).sum() == pytest.approx(1, abs=1e-3)
