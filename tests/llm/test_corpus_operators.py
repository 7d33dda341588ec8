"""Each corpus operator against a plain calculation, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitlens.llm import (
    contamination,
    credentials,
    language,
    licenses,
    mixing,
    ngram_join,
    quality_rules,
    repeated_passages,
    warc,
)
from transitlens.llm.fm_index import FMIndex
from transitlens.llm.token_counts import PrefixCounts, token_counts

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Columns that the operators must neither need nor trip over.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, id string, size string, label string"


def plain(text):
    return PLAIN.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def make_texts():
    """Invented texts: copies, near copies, shared passages, repeats, licence lines, empty, null and long ones."""
    draw = random.Random(3)
    vocabulary = [a + b for a in "ba ce di fo gu ly".split() for b in ("n", "r", "st", "lé", "")]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 40, 120]))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    long = draw.choices(vocabulary, k=60)
    near = ["changed", *long[1:]]
    texts += [texts[5], texts[5], " ".join(long), " ".join(long), "\n".join(long), " ".join(near), f"{texts[1]} {passage} {texts[2]}",
              f"{passage} {texts[3]}", None, "", " \n\t ", "one", "same line\nsame line\nother\n\nsame line",
              "Released under the MIT License.", "Apache-License cc by cc by", "é" * 30, "word " * 5000, passage, "🙂 ## <b> $"]
    return texts, passage


@pytest.fixture(scope="module")
def corpus(spark):
    texts, passage = make_texts()
    rows = [(k, t, ("en", "fr", None)[k % 3], ("a", "é", None)[k % 3], None, "x", "y", "z", "w") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), dict(enumerate(texts)), passage


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_quality_counts(corpus):
    docs, texts, _ = corpus
    got = by_id(quality_rules.measure(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    for key, text in texts.items():
        words, runs = SPACED.findall(text or ""), {}
        for k in range(len(words) - 2):
            runs.setdefault(tuple(words[k:k + 3]), []).append(k)
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        assert got[key] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                            len(lines) - len(set(lines)), len({k + j for v in runs.values() if len(v) > 1 for k in v for j in range(3)}))


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F
    for k, n in ((0, 50), (3, 200), (40, 1000)):
        exact = sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_at_most(F.lit(k), F.lit(n), 0.05)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_rules_reject_bad_documents_and_spare_good_ones(spark):
    # Made-up documents: every fifth is full of symbols and labelled bad.
    words = [f"w{k}" for k in range(997)]
    rows = [(k, " ".join(f"{words[(k * 7 + j * j) % 997]}{'$$' if k % 5 == 0 else ''}" for j in range(60)), "en", "q") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(400)], "doc_id bigint, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in range(600) if k % 5}


def test_licence_names(corpus):
    docs, texts, _ = corpus
    found = licenses.licence_words(docs.select("doc_id", "text"))
    got = by_id(licenses.licences(found, licenses.document_frequencies(found)).select("doc_id", "n_words", "base_labels", "labels"))
    for key, text in texts.items():
        joined = f" {' '.join(plain(text))} "
        assert got[key][:2] == (len(plain(text)), ",".join(sorted(v for p, v in licenses.NAMES.items() if f" {p} " in joined)))
        assert set(got[key][1].split(",")) <= {*got[key][2].split(","), ""}


def test_notices_do_not_displace_each_other(spark):
    notice = {label: text for label, _, text in licenses.TEMPLATES if label in ("mit", "bsd", "lgpl")}
    notice["mit"] = next(text for _, phrase, text in licenses.TEMPLATES if phrase == "permission is hereby granted")
    prose = " and ".join(w for w in licenses.INDEX if w not in licenses._split(notice["bsd"]))
    rows = [(0, "\n".join(notice.values())), (1, f"{prose}. {notice['bsd']}"), (2, prose)]
    rows += [(k, notice["bsd"]) for k in range(3, 9)]
    found = licenses.licence_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = by_id(licenses.licences(found, licenses.document_frequencies(found)).select("doc_id", "labels", "score"))
    assert set(notice) <= set(got[0][0].split(","))
    assert got[1] == got[3] == ("bsd", 1.0)
    assert got[2] == ("", 0.0)


def test_search_finds_every_place():
    text = np.random.default_rng(1).integers(0, 5, 3000)
    index = FMIndex(text)
    patterns = np.lib.stride_tricks.sliding_window_view(text, 6)[::97]
    for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
        places = [k for k in range(2995) if (text[k:k + 6] == pattern).all()]
        assert sorted(index.suffixes[low:high]) == places


def test_repeated_passages(corpus):
    docs, texts, _ = corpus
    got = by_id(repeated_passages.without_repeated_passages(docs))
    first = {}
    for key, text in texts.items():
        words, gone = SPACED.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), key) < key:
                gone |= set(range(k, k + 13))
        assert got[key] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("range_bytes", [60, 5000, 10**7])
def test_archives_come_back(spark, scratch, range_bytes):
    payloads = [None, "", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "WARC/1.1\r\n\r\n", "long é " * 90_000]
    pages = spark.createDataFrame([(k, f"u\n{k}", p) for k, p in enumerate(payloads)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages.repartition(2), f"{scratch}/archives").checkpoint()
    got = {int(r["record_id"]): r for r in warc.read_archives(files, f"{scratch}/archives", range_bytes).collect()}
    assert sorted(got) == list(range(8))
    for key, text in enumerate(payloads):
        data, row = (text or "").encode(), got[key]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "4") if key == 5 else ("response", None))


def test_credentials():
    # Made-up credentials: none of them opens anything.
    body = "a1B2" * 7 + "xy"
    good = f"ghp_{body}{credentials.token_checksum(body)}"
    wrong = f"ghp_{body}000000"
    text = f"é PassWord = 'abc123'; token: abc AKIA{'Z9' * 8} AKIAshort {'0af3' * 6} {good} {wrong}"
    found = [(credentials.KINDS[k], text[a:b]) for a, k, b in credentials.SecretFinder()(text)]
    assert found == [("assign", "PassWord = 'abc123"), ("access", f"AKIA{'Z9' * 8}"), ("hex", "0af3" * 6), ("github", good)]
    assert credentials.SecretFinder()(None) == credentials.SecretFinder()("") == []
    masked = credentials.mask_spans(text, credentials.SecretFinder()(text), "*")
    assert good not in masked and wrong in masked


def test_near_copies(corpus):
    docs, texts, _ = corpus
    got = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    words = {k: SPACED.findall(t or "") for k, t in texts.items()}
    sets = {k: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} for k, w in words.items() if w}
    group = {k: k for k in texts}
    for a in sets:
        links = {tuple(words[b]) for b in sets if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])} - {tuple(words[a])}
        assert got[a]["n_links"] == len(links)
        for b in sets:
            if b < a and (words[a] == words[b] or tuple(words[b]) in links):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert {k: r["class_id"] for k, r in got.items()} == group


def test_near_copies_whose_buckets_begin_and_end_with_other_texts(spark):
    draw, hashes = random.Random(7), ngram_join.WordHashes()
    passage = [f"p{k}" for k in range(40)]

    def minima(words, band):
        return ngram_join.minhash(ngram_join.shingles(" ".join(words).encode(), hashes))[4 * band:4 * band + 4]

    def longer(band):
        """The passage and as many other words again, in the passage's bucket of this band."""
        words = list(passage)
        while len(words) < 100:
            word = f"w{draw.random()}"
            if (minima([*words[-4:], word], band) >= minima(passage, band)).all():
                words.append(word)
        return words

    texts = [*map(longer, range(20)), [*passage, "one"], [*passage, "two"], *map(longer, range(20))]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id bigint, text string")
    got = by_id(ngram_join.near_duplicates(docs))
    assert {k: row for k, row in got.items() if row != (k, k, 0)} == {20: (20, 20, 1), 21: (20, 21, 1)}


@pytest.mark.parametrize("tile", [[0] * 6, [0, 1, 0, 1, 0, 1]])
def test_chains_of_likely_pairs(tile):
    sketches = np.arange(6 * ngram_join.VALUES, dtype=np.uint32).reshape(6, -1)
    sketches[3], sketches[4] = sketches[0], sketches[1]
    sketches[5] = sketches[2]
    sketches[5, :4] = 0
    needed = ngram_join.least_matches(0.8, 1e-4)
    assert ngram_join.first_likely(sketches, np.array(tile), needed).tolist() == [0, 1, 2, 0, 1, 2]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = docs.join(known, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert language.TextScorer(language.LanguageModel([], np.zeros((0, language.FEATURES), np.float32)))("12 🙂")[0] == "und"


def test_mix_meets_targets(corpus):
    docs, texts, _ = corpus
    rows = mixing.mixed_documents(docs, block_words=50).collect()
    assert sorted(rows) == sorted(mixing.mixed_documents(docs.repartition(5), block_words=50).collect())
    assert len(rows) == len(texts)
    taken = {}
    for row in rows:
        assert row["size"] == len(SPACED.findall(texts[row["doc_id"]] or "")) and row["taken"] <= 3 * row["size"]
        taken.setdefault((row["doc_id"] % 3, row["target"]), []).append(row["taken"])
    assert all(abs(sum(v) - target) <= 1 for (_, target), v in taken.items())


def test_token_counts_match_the_library(corpus):
    docs, texts, _ = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, counts = Tokenizer.from_file(path), PrefixCounts(path)
    got = by_id(token_counts(docs, path))
    odd = ["don't İSTANBUL x<|endoftext|>y \x1c漢字", "internationalisation"]
    for text in [*texts.values(), *odd]:
        assert counts.count(text) == len(library.encode(text or "", add_special_tokens=False))
    assert all(got[k][:2] == (len((t or "").encode()), counts.count(t)) for k, t in texts.items())
    assert counts.word_prefixes(odd[1]) == [len(library.encode(odd[1][:k + 1], add_special_tokens=False)) for k in range(20)]
    assert counts.within("one two three four", 2) == "one two"


@pytest.mark.parametrize("block_bytes", [10**7, 150])
def test_contamination(spark, corpus, block_bytes):
    docs, texts, passage = corpus
    items = {1: passage, 2: "one", 3: None, 4: "", 5: passage, 6: texts[0]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = by_id(contamination.contamination(docs, benchmark, block_bytes=block_bytes))
    for key, text in texts.items():
        words, hit, found = plain(text), set(), set()
        for item, own in ((i, plain(t)) for i, t in items.items()):
            size = min(13, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[key] == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_empty_tables(spark, corpus):
    docs = corpus[0].limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (contamination.contamination(docs, benchmark), ngram_join.near_duplicates(docs), mixing.mixed_documents(docs),
                   repeated_passages.without_repeated_passages(docs), credentials.scan_secrets(docs),
                   quality_rules.keep_good_documents(docs, labels),
                   language.identify_languages(docs, language.fit_languages(docs))):
        assert result.collect() == []
