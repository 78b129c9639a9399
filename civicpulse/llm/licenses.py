"""License scans as a set-similarity join of license texts with blocks of documents.

A license text matches a block when the block holds at least a given share of
its distinct words. The join is exact but skips nearly all blocks: words of the
license texts are ordered by how many documents hold them, rarest first, and a
matching block must hold one of a text's few rarest words. Blocks are only cut
around places of those words, and only documents long enough are looked at.
The license texts are few, so they stand in the plan as constants and the
documents are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names by which licenses are cited. All words of a name must stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common license texts and notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CONTAINMENT = 0.8
#: Words on each side of a rare word that belong to its block.
REACH = 32


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _constant(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """How many documents hold each of ``words``."""
    held = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _constant(sorted(words)))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # at most one row per given word
    return {word: counts.get(word, 0) for word in words}


def _match(label: str, at: Column, named: bool, score: Column) -> Column:
    return F.struct(F.lit(label).alias("label"), at.cast("long").alias("at"), F.lit(named).alias("named"), score.alias("score"))


def _names(words: Column, phrase: list[str], label: str, anchor: str) -> Column:
    """Places where a license's name stands, looked up from its rarest word."""
    back = phrase.index(anchor)
    here = lambda w, i: (w == anchor) & (i >= back) & (F.slice(words, F.greatest(i + 1 - back, F.lit(1)), len(phrase)) == _constant(phrase))
    return F.array_compact(F.transform(words, lambda w, i: F.when(here(w, i), _match(label, i - back, True, F.lit(1.0)))))


def _notices(words: Column, tokens: list[str], label: str, rare: list[str], needed: int) -> Column:
    """Blocks around a license text's rare words that hold enough of its words."""
    block = lambda i: F.slice(words, F.greatest(i + 1 - REACH, F.lit(1)), 2 * REACH)
    score = lambda i: F.size(F.array_intersect(block(i), _constant(tokens))) / len(tokens)
    places = F.transform(words, lambda w, i: F.when(
        w.isin(*rare) & (F.size(words) >= needed), _match(label, i, False, score(i))))
    return F.filter(F.array_compact(places), lambda m: m["score"] * len(tokens) >= needed)


def license_matches(docs: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, all license names and texts found in ``text``.

    A match has the ``label``, the word ``at`` which it was found (from 0),
    ``named`` (a name whose words stand in a row, at its first word) and
    ``score``, the share of the license text's distinct words in the block.
    Texts that are null or have no words match nothing.
    """
    frequency = word_frequencies(docs, {w for text in [*PHRASES, *NOTICES] for w in text.split()})
    words, found, gates = F.col("__words"), [], set()
    for phrase, label in PHRASES.items():
        anchor = min(phrase.split(), key=lambda w: (frequency[w], w))  # a name needs all its words, so one decides
        gates.add(anchor)
        found.append(_names(words, phrase.split(), label, anchor))
    for notice, label in NOTICES.items():
        tokens = sorted(set(notice.split()), key=lambda w: (frequency[w], w))
        needed = math.ceil(threshold * len(tokens))
        rare = tokens[:len(tokens) - needed + 1]
        gates.update(rare)
        found.append(_notices(words, tokens, label, rare, needed))

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "licenses")]
    none = F.array().cast("array<struct<label:string,at:bigint,named:boolean,score:double>>")
    return docs.select(*kept, _words(F.col("text")).alias("__words")).select(
        *kept, F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, _constant(sorted(gates))), F.concat(*found)).otherwise(none).alias("licenses"))


def document_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """License names and texts in every document, with where names were found and a combined label list."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    named = F.filter("licenses", lambda m: m["named"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(named, lambda m: m["at"])
    return license_matches(docs).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["score"])), F.lit(0.0)).alias("score"))
