"""Recognising licence notices through their rarest words.

An index of notice templates lists where each of their telling words stands. The
words of a template that are rarest in the corpus tell whether a document can hold
enough of it. If so, all its words are looked up: those of one notice lie at one
distance from their places in the template, so the largest group at a common
distance shows how much of it is there. A template counts only if its mandatory
key phrase stands in the document too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.columns import let, plain_words
from transitlens.llm.tables import read_table
from transitlens.session import shared_dir

# Phrases that name a licence wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Usual notices: label, mandatory key phrase, text.
TEMPLATES = (
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
     "except in compliance with the License."),
    ("mit", "permission is hereby granted", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
     "this software and associated documentation files, to deal in the Software without restriction"),
    ("mit", "mit license", "Released under the MIT License."),
    ("gpl", "general public license", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "general public license", "This work is licensed under the GNU General Public License, version 3."),
    ("lgpl", "lesser general public license", "you can redistribute it and/or modify it under the terms of the GNU Lesser "
     "General Public License as published by the Free Software Foundation"),
    ("bsd", "redistribution and use", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International "
     "License."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0."),
)
COMMON = frozenset("a an and any are as at by can for form in is it may not of on or the this to use with you".split())
ENOUGH = 12
LEAST_SHARE = 0.5


def _split(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


PHRASES = tuple(dict.fromkeys([*NAMES, *(phrase for _, phrase, _ in TEMPLATES)]))
INDEX: dict[str, list[tuple[int, int]]] = defaultdict(list)
for _number, (_, _, _text) in enumerate(TEMPLATES):
    for _place, _word in enumerate(_split(_text)):
        if _word not in COMMON:
            INDEX[_word].append((_number, _place))
VOCABULARY = sorted({*INDEX, *(phrase.split()[0] for phrase in PHRASES)})


def licence_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``; ``hits``, the places of words from the index; ``places``, those of each phrase.

    All are empty for a null or empty text. Repeated rows are searched one by one. A
    column of ``docs`` that has one of these names is replaced.
    """
    docs = docs.drop("n_words", "hits", "places")

    def look(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, k: F.when(w.isin(VOCABULARY), F.struct(w.alias("word"), k.alias("at")))),
                        lambda h: h.isNotNull())
        return let(hits, lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"), found.alias("hits"),
            F.array(*[phrase_places(words, found, p) for p in PHRASES]).alias("places")))

    def phrase_places(words: Column, found: Column, phrase: str) -> Column:
        first, *rest = phrase.split()

        def stands(hit: Column) -> Column:
            test = hit["word"] == first
            for k, word in enumerate(rest, 1):
                test = test & (F.coalesce(F.get(words, hit["at"] + k), F.lit("")) == word)
            return test

        return F.transform(F.filter(found, stands), lambda hit: hit["at"].cast("long"))

    return docs.withColumn("__look", let(plain_words(F.col(text_col)), look)).select("*", "__look.*").drop("__look")


def document_frequencies(found: DataFrame) -> dict[str, int]:
    """In how many documents each index word stands. As many entries as the index has words, at most."""
    words = found.select(F.explode(F.array_distinct("hits.word")).alias("word"))
    return {r["word"]: r["count"] for r in words.groupBy("word").count().collect() if r["word"] in INDEX}


def template_shares(hits: Column, frequencies: dict[str, int]) -> Column:
    """For each template, the share of its index words that stand in the document as they do in it.

    ``ENOUGH`` words count as all. A template is left at 0 if the document has none
    of its rarest words: the others alone are too few for ``LEAST_SHARE``.
    """
    lengths, rare = [], set()
    for number, (_, _, text) in enumerate(TEMPLATES):
        words = sorted((w for w in _split(text) if w not in COMMON), key=lambda w: (frequencies.get(w, 0), w))
        lengths.append(min(ENOUGH, len(set(words))))
        rare |= {(number, w) for w in words[: len(words) - math.ceil(LEAST_SHARE * lengths[-1]) + 1]}
    postings = F.create_map(*[x for word, places in INDEX.items() for x in (F.lit(word), F.array(*[
        F.struct(F.lit(t).alias("template"), F.lit(p).alias("at"), F.lit((t, word) in rare).alias("rare")) for t, p in places]))])

    def shares(placed: Column) -> Column:
        possible = F.array_distinct(F.filter(placed, lambda p: p["rare"])["template"])
        aligned = let(possible, lambda own: F.array_sort(F.filter(placed, lambda p: F.array_contains(own, p["template"]))))
        start = F.struct(F.lit(-1).alias("template"), F.lit(0).alias("shift"), F.lit(0).alias("run"),
                         F.array(*[F.lit(0)] * len(TEMPLATES)).alias("best"))

        def step(state: Column, item: Column) -> Column:
            same = (state["template"] == item["template"]) & (state["shift"] == item["shift"])
            return let(F.when(same, state["run"] + 1).otherwise(1), lambda run: F.struct(
                item["template"].alias("template"), item["shift"].alias("shift"), run.alias("run"),
                F.transform(state["best"], lambda b, t: F.when(
                    t == item["template"], F.greatest(b, run)).otherwise(b)).alias("best")))

        best = F.aggregate(aligned, start, step, lambda state: state["best"])
        return F.transform(best, lambda b, t: F.least(b / F.array(*map(F.lit, lengths))[t], F.lit(1.0)))

    known = F.filter(hits, lambda h: F.map_contains_key(postings, h["word"]))
    return let(F.flatten(F.transform(known, lambda h: F.transform(postings[h["word"]], lambda p: F.struct(
        p["template"].alias("template"), (h["at"] - p["at"]).alias("shift"), p["rare"].alias("rare"))))), shares)


def licences(found: DataFrame, frequencies: dict[str, int]) -> DataFrame:
    """Adds ``base_labels``, ``labels`` and ``score`` to the result of :func:`licence_words`.

    ``base_labels`` come from licence names, ``labels`` also from templates of
    which at least half is there with the key phrase. ``score`` is the largest
    such share, 1 where only a name stands, and 0 without a label.
    """
    places = F.col("places")
    named = [F.when(F.size(places[k]) > 0, F.lit(label)) for k, label in enumerate(NAMES.values())]
    phrase = [F.size(places[PHRASES.index(p)]) > 0 for _, p, _ in TEMPLATES]
    shares = F.when(F.size("hits") > 0, template_shares(F.col("hits"), frequencies))
    scored = found.withColumn("__shares", shares)
    good = [(F.col("__shares")[k] >= LEAST_SHARE) & present for k, present in enumerate(phrase)]
    noticed = [F.when(test, F.lit(label)) for test, (label, _, _) in zip(good, TEMPLATES, strict=True)]
    best = F.greatest(F.lit(0.0), *[F.when(test, F.col("__shares")[k]) for k, test in enumerate(good)])

    def joined(parts: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*parts)))), ",")

    result = scored.withColumns({"base_labels": joined(named), "labels": joined(named + noticed), "__best": best})
    return result.withColumn("score", F.when(F.col("labels") == "", 0.0).when(F.col("__best") > 0, F.col("__best")).otherwise(
        1.0)).drop("__shares", "__best")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in all documents."""
    shared_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licence_words(docs).drop("text").checkpoint()
    named = F.flatten(F.slice("places", 1, len(NAMES)))
    return licences(found, document_frequencies(found)).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(named).alias("first_word"),
        F.array_max(named).alias("last_word"), "base_labels", "labels", "score")
