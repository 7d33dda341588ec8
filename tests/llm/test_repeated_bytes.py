"""Removal of repeated byte strings against a plain count of all windows; merging of sorted runs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from transitlens.llm.repeated_bytes import without_repeated_bytes
from transitlens.llm.suffix_runs import LoserTree, front_code, front_decode


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8])
def test_runs_merge_in_order(count):
    draw = random.Random(count)
    runs = [sorted(bytes(draw.choices(b"\0ab", k=draw.randrange(12))) for _ in range(draw.randrange(60))) for _ in range(count)]
    coded = [front_code(run) for run in runs]
    assert [front_decode(*c) for c in coded] == runs
    merged = list(LoserTree([(run, shared) for run, (shared, _) in zip(runs, coded, strict=True)]))
    strings = [runs[r][k] for r, k, _ in merged]
    assert strings == sorted(s for run in runs for s in run)
    assert [shared for _, _, shared in merged] == front_code(strings)[0]


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k:k + window] for d in data for k in range(len(d) - window + 1))
    out = []
    for own in data:
        gone = [False] * (len(own) + 1)
        for k in range(len(own) - window + 1):
            if count[own[k:k + window]] > 1:
                gone[k:k + window] = [True] * window
        out.append((len(own), sum(gone), sum(b and not a for a, b in zip([False, *gone], gone, strict=False)),
                    bytes(c for c, g in zip(own, gone, strict=False) if not g)))
    return out


@pytest.mark.parametrize(("window", "options"), [
    (20, {}), (20, {"shard_segments": 40}), (20, {"hot_anchor_segments": 2}), (200, {"hot_anchor_segments": 3}), (7, {})])
def test_repeated_bytes(spark, window, options):
    draw = random.Random(window)
    words = [*"ab cde f über 漢字 gh\n".split(" "), "x" * 9]
    passages = [" ".join(draw.choices(words, k=k * window // 12)) for k in (3, 4, 5, 9)]
    texts = []
    for _ in range(60):
        parts = [" ".join(draw.choices(words, k=draw.choice([2, 30]))) for _ in range(3)]
        cut = draw.randrange(5)
        texts.append(parts[0] + draw.choice(passages)[cut:] + parts[1] + draw.choice(passages)[:-1 - cut] + parts[2])
    texts += [None, "", None, texts[0], texts[0], texts[1][3:], "y" * 3 * window, "ab" * 400, "z" * (window - 1), "w" * window, texts[2] * 2,
              passages[0]]
    ids = [None, None, *range(len(texts) - 3), 0]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)],
                                 "doc_id bigint, text string, mark string, begin int").repartition(3)
    got = without_repeated_bytes(docs, window=window, **options).collect()
    told = sorted((-1 if i is None else i, *row) for i, row in zip(ids, expected(texts, window), strict=True))
    assert sorted((-1 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got) == told


def test_empty_table(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
