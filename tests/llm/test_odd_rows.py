"""Repeated rows, missing ids, clashing columns and foreign files in the corpus operators."""

from __future__ import annotations

import hashlib
import random

import pytest

from transitlens.llm import contamination, credentials, language, licenses, mixing, ngram_join, quality_rules, warc


def words(seed, count):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(500)}" for _ in range(count))


@pytest.mark.parametrize("block_bytes", [10**7, 40])
def test_each_row_is_judged_however_large_the_benchmark(spark, block_bytes):
    docs = spark.createDataFrame([(1, words(1, 30)), (1, words(1, 30)), (None, words(2, 30)), (None, "none"), (None, None)],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, words(k, 20)) for k in range(1, 4)], "item_id bigint, text string")
    rows = contamination.contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["n_items"]) for r in rows) == [
        (0, 0, 0, 0), (0, 1, 0, 0), (0, 30, 20, 1), (1, 30, 20, 1), (1, 30, 20, 1)]


def test_repeated_rows_are_one_text(spark):
    first = words(1, 60)
    docs = spark.createDataFrame([(42, first), (42, first), (45, first + " more"), (None, first), (None, first), (50, words(2, 60))],
                                 "doc_id bigint, text string")
    rows = ngram_join.near_duplicates(docs).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in rows) == [(42, 42, 1), (42, 42, 1), (45, 42, 1), (50, 50, 0)]
    assert sorted((r[0] or 0) for r in ngram_join.one_of_each_group(docs).collect()) == [0, 0, 42, 50]


def test_texts_without_a_letter_have_no_language():
    heart = "❤️"
    assert not language.text_features(heart).any() and language.text_features(f"{heart}a").any()


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "en", "the MIT license", 7, "x", "y", True)],
                                 "doc_id bigint, lang string, text string, n_words bigint, hits string, places string, kept boolean")
    found = licenses.licence_words(docs)
    assert licenses.licences(found, licenses.document_frequencies(found)).first()["labels"] == "mit"
    levels = spark.createDataFrame([], "stratum string, certified_level int")
    row = quality_rules.judge(quality_rules.measure(docs), levels).first()
    assert (row["n_words"], row["kept"]) == (3, False)


def test_mix_holds_the_words_that_targets_want(spark):
    rows = [(k, f"  {words(k, 5 + k % 90)}\n end", "abc"[min(k % 7, 2)], "s") for k in range(120)]
    rows += [(None, words(9, 40), None, "s"), (None, words(8, 40), None, "s"), (3, rows[3][1], "c", "s"), (200, "", "a", "s"), (201, None, "a", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_slot string")
    mix = mixing.mixed_texts(docs, block_words=50)
    assert mix.columns == ["doc_id", "text", "source", "mix_slot", "mix_place"]
    got, taken = mix.collect(), {}
    assert len({(r["mix_slot"], r["mix_place"]) for r in got}) == len(got)
    whole = {r[1] for r in rows if r[1]}
    for r in got:
        assert any(r["text"] in text for text in whole)
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    for r in mixing.mixed_documents(docs, block_words=50).select("target", "source_size").distinct().collect():
        assert any(abs(n - r["target"]) <= 1 for n in taken.values())
    early = [r["source"] for r in got if r["mix_slot"] < 8]
    assert len(set(early)) >= 3  # sources are spread over the mix from its start


def test_masked_credentials(spark):
    # Made-up credential: it opens nothing.
    docs = spark.createDataFrame([(1, "a password=abcdef1 b"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [r["text"] for r in credentials.redact_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] b", None, ""]


def test_records_of_other_writers():
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    assert warc.parse(info) == ("urn:uuid:1", None, "warcinfo", None, 5, hashlib.sha256(b"abcde").hexdigest(), b"abcde")
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    answer = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(page), page)
    assert warc.parse(answer) == (None, "http://a", "response", None, 5, hashlib.sha256(b"hello").hexdigest(), b"hello")
