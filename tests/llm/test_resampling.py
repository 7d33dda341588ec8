"""Drawing documents like a target, against a plain calculation; and CRCs of word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from transitlens.llm import resampling

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return PLAIN.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def runs(words, longest):
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(texts, target, buckets, longest, percent):
    count = [Counter(zlib.crc32(r.encode()) % buckets for t in side for r in runs(plain(t), longest)) for side in (texts.values(), target)]
    total = [sum(c.values()) + buckets for c in count]
    gain = {b: math.floor(1000 * math.log((count[1][b] + 1) * total[0] / ((count[0][b] + 1) * total[1]))) for b in range(buckets)}
    out = {}
    for key, text in texts.items():
        own = [gain[zlib.crc32(r.encode()) % buckets] for r in runs(plain(text), longest)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    fit = sorted((k for k in out if len(plain(texts[k])) >= 20), key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(fit[:len(fit) * percent // 100]):
        out[key][3] = rank + 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize(("longest", "buckets"), [(2, 10_000), (1, 7), (4, 300)])
def test_resampling(spark, longest, buckets):
    draw = random.Random(5)
    words = [*"Abc de, über x1 漢字 ghi".split(), "long" * 40, "jk"]
    texts = {k: " ".join(draw.choices(words, k=draw.choice([3, 20, 70]))) for k in range(50)}
    texts |= {50: None, 51: "", 52: " .,!\n", 53: "word " * 40_000, 54: texts[3], 55: "one"}
    target = ["abc de abc de x1", None, "", texts[7]]
    docs = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in texts.items()],
                                 "doc_id bigint, text string, id string, rank int, n_words int").repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=buckets)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(texts, target, buckets, longest, 25)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (None, None)], "doc_id bigint, text string")
    empty = spark.createDataFrame([], "text string")
    assert len(resampling.resample(docs, empty, percent=100).where("rank is not null").collect()) == 3
    assert resampling.resample(docs.limit(0), empty).collect() == []
