"""License notices in texts: fixed phrases, and sentences that contain most words of a known notice.

Everything runs as DataFrame expressions. Notices are matched by an exact set
containment join: the words of all notices are ordered by how few documents
hold them; a sentence that shares the required number of words with a notice
must share one of its rarest words, so only such sentences are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Notices are wrapped over lines, so only an empty line ends a sentence without a mark.
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"

# Phrases, and the license each one names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or naming sentences of common license notices, and the license each one belongs to.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache-2"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("under the terms of the gnu general public license as published by the free software foundation either version 3", "gpl-3"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2"),
    ("this work is licensed under a creative commons attribution license", "cc-by"),
    ("all rights reserved", "all-rights-reserved"),
]


def _normal(text: Column) -> Column:
    """Lower-case words between single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), SEPARATORS, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def notice_matches(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, percent: int = 80) -> DataFrame:
    """``doc_id, label, share`` of every sentence that holds at least ``percent`` of a notice's distinct words close together.

    Close together is within one and a half times the notice's length.
    ``notices`` is a short list of (words, label). One row per document and
    label, with the largest share. Null texts match nothing.
    """
    spark = docs.sparkSession
    universe = sorted({w for text, _ in notices for w in text.split()})
    listed = F.lit(universe)
    held = docs.select(F.explode(F.array_intersect(listed, F.split(_normal(F.col("text")), " "))).alias("word"))
    frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # a row per notice word at most
    order = sorted(universe, key=lambda w: (frequency.get(w, 0), w))
    prefixes, rare = [], set()
    for text, label in notices:
        own = sorted(set(text.split()), key=order.index)
        least = math.ceil(len(own) * percent / 100)
        for word in own[: len(own) - least + 1]:
            prefixes.append((word, label, own, least, math.ceil(1.5 * len(text.split()))))
            rare.add(word)
    table = spark.createDataFrame(prefixes, "word string, label string, own array<string>, least int, span int")
    sentence = docs.select("doc_id", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    # The sentence's notice words, rarest first.
    shared = sentence.select("doc_id", "sentence", F.array_intersect(F.lit(order), F.split(_normal(F.col("sentence")), " ")).alias("held"))
    probes = shared.withColumn("word", F.explode(F.array_intersect("held", F.lit(sorted(rare)))))

    def close(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - F.col("span") + 1, F.lit(1)))
        return F.exists(starts, lambda i: F.size(F.array_intersect("own", F.slice(words, i, F.col("span")))) >= F.col("least"))

    return (
        probes.join(F.broadcast(table), "word")  # a row per rare word of the listed notices
        .filter(F.size("held") - F.array_position("held", F.col("word")) + 1 >= F.col("least"))
        .withColumn("common", F.size(F.array_intersect("own", "held")))
        .filter(F.col("common") >= F.col("least"))
        # Bound as the item of an array, a sentence is split once and not again for each window.
        .filter(F.exists(F.array(F.split(_normal(F.col("sentence")), " ")), close))
        .groupBy("doc_id", "label").agg(F.max(F.col("common") / F.size("own")).alias("share"))
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    Words are runs of digits, letters and non-ASCII characters. ``n_base``
    counts the places where the words of a phrase stand in a row, ``first_word``
    and ``last_word`` number the first and last such place (from 0, null
    without one). ``labels`` adds those of :func:`notice_matches`; both label
    lists are sorted, distinct and comma-joined, and empty without a match.
    ``score`` is 1 for a phrase, else the largest share of a notice found. A
    null text counts as empty. Repeated rows each give a row; other columns
    are ignored.
    """
    texts = docs.select("doc_id", _normal(F.coalesce("text", F.lit(""))).alias("plain"))
    texts = texts.withColumn("padded", F.concat(F.lit(" "), "plain", F.lit(" ")))
    n_words = F.when(F.col("plain") == "", 0).otherwise(_spaces(F.col("plain")) + 1)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        there = F.col("padded").contains(f" {phrase} ")
        counts.append(F.when(there, F.regexp_count("padded", F.lit(f" (?={phrase} )"))).otherwise(0))
        firsts.append(F.when(there, _spaces(F.substring_index("padded", f" {phrase} ", 1))))
        after = _spaces(F.substring_index("padded", f" {phrase} ", -1))
        lasts.append(F.when(there, n_words - len(phrase.split()) - after))
        labels.append(F.when(there, F.lit(label)))
    based = texts.select(
        "doc_id", n_words.cast("bigint").alias("n_words"), sum(counts[1:], counts[0]).cast("bigint").alias("n_base"),
        F.array_min(F.array(*firsts)).cast("bigint").alias("first_word"), F.array_max(F.array(*lasts)).cast("bigint").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("found"))
    more = notice_matches(docs.select("doc_id", "text"), notices).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    return based.join(more, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("found", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
