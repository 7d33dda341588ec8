"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from transitlens.llm.spelling import near_words, spelling_variants


def edits(word, letters):
    """Every other word that one edit gives."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(texts, ratio=2):
    lower = {k: k + 32 for k in range(65, 91)}
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)] if len(w) >= 5)
    count = {w: n for w, n in count.items() if n >= 3}
    letters, out = set("".join(count)), {}
    for word, n in count.items():
        near = edits(word, letters) & count.keys()
        form = min(near, key=lambda w: (-count[w], w), default=None)
        form = form if form and count[form] >= ratio * n else None
        out[word] = [n, len(near), form, count.get(form)]
    for word, row in out.items():
        while out[word][2]:
            word = out[word][2]
        row.append(word)
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("symbols", [1, 4])
def test_variants(spark, symbols):
    draw = random.Random(11)
    words = ["".join(draw.choices("abÉé", k=draw.choice([4, 5, 6, 7, 8]))) for _ in range(250)]
    texts = [" ".join(draw.choices(words, k=draw.choice([5, 300]))) for _ in range(30)]
    texts += [None, "", "ABCDEF abcdef Abcdef1abcdeff abcdeff,abcdeff", f"{'z' * 1_500} {'z' * 1_499}q", " ".join("yx" * 30 + "z" * k for k in range(2, 9)), "straße÷straßen×", texts[1]]
    texts += texts[-5:-1] * 2
    docs = spark.createDataFrame([(t, "x", 1, "y") for t in texts], "text string, word string, n int, form string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in spelling_variants(docs, symbols=symbols).collect()}
    assert got == expected(texts)


def test_chains_lead_to_the_last_form(spark):
    chain = ["house", "housed", "houseda", "housedab", "housedabc"]
    docs = spark.createDataFrame([(" ".join([w] * 3 * 2 ** k),) for k, w in enumerate(chain)], "text string")
    got = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert {r["root"] for r in got.values()} == {chain[-1]}
    assert [got[w]["form"] for w in chain] == [*chain[1:], None]


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling_variants(docs).collect() == spelling_variants(docs.limit(0)).collect() == []
    assert near_words(spark.createDataFrame([("a",), ("b",), ("ab",)], "word string")).count() == 6
