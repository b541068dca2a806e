"""Operators of the corpus package against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import decontaminate, language_crf, license_scan, line_dedup, near_duplicates, packing, passages, repetition, sharding, storage, token_counts, words
from cartwheel.llm.components import component_ids
from cartwheel.llm.word_bpe import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b + c for a in ("ba", "ko", "ri", "the") for b in ("n", "st", "l", "") for c in ("a", "um", "is", "er", "ok")]


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice(VOCABULARY) + (rng.choice(VOCABULARY) if rng.random() < 0.6 else "") for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.03 else ". " if rng.random() < 0.05 else " ") for w in words).strip()


def made_up() -> list[tuple]:
    """Prose, exact and near copies, and odd texts."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([3, 30, 80, 200, 400])) for _ in range(60)]
    long = prose(rng, 300).split(" ")
    texts += [texts[7]] * 25
    for i in range(30):
        near = list(long)
        for _ in range(i // 3):
            near[rng.randrange(len(near))] = rng.choice(VOCABULARY)
        texts.append(" ".join(near))
    texts += [None, None, "", " ", "\n\n", "a", "don't <|endoftext|>x ÉTÉ é 日本 12 x²", "y" * 3000, "or " * 400, "line one\nline one\nline one", prose(rng, 9000)]
    return [(i, t, "en", "s", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, n):
    w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def test_token_count_at_every_prefix(docs, tokenizer):
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    texts = {i: t or "" for i, t, *_ in made_up()}
    table = token_counts.prefix_token_counts(docs, tokenizer_path("word_bpe_49k.json"))
    for row in table.collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        if len(text) < 300:
            text = unicodedata.normalize("NFC", text)
            assert np.cumsum(np.frombuffer(row.prefix_steps, np.int8)).tolist() == [count(text[:k]) for k in range(1, len(text) + 1)]
    fits = table.select("doc_id", token_counts.longest_prefix_within("prefix_steps", F.lit(10)).alias("n")).collect()
    assert all(count(unicodedata.normalize("NFC", texts[r.doc_id])[: r.n]) <= 10 for r in fits)


def test_packing_round_trip(docs, nothing, tokenizer):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, length=256).collect()
    own, places = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        places[p.sequence_id].append((p.offset, p.n_tokens))
    for i, text, *_ in made_up():
        assert sum((ids for _, ids in sorted(own[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for k, v in places.items():
        end = 0
        for at, n in sorted(v):
            assert at == end
            end += n
        assert end == 256 or k == max(places)
    assert packing.pack_documents(nothing, path).collect() == []


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = grid[np.argsort(packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_repetition_counts(docs, nothing):
    texts = {i: t or "" for i, t, *_ in made_up()}
    for r in repetition.repetition_report(docs).collect():
        w = split(texts[r.doc_id])
        seen = collections.Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (r.kept and r.base_failed)
    assert repetition.drop_repetitive(docs).columns == docs.columns and repetition.drop_repetitive(nothing).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in made_up()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id a", "id + 1 b").union(spark.sql("select 100L a, 100L b"))
    assert {(r.id, r.component) for r in component_ids(edges).collect()} == {(i, 0) for i in range(41)}


def test_lines_that_an_earlier_line_matches(docs, nothing):
    lines = [((i, k), shingles(x, 5)) for i, t, *_ in made_up() for k, x in enumerate((t or "").split("\n"))]
    # Case matters for lines; the made-up words have none.
    true = {at for n, (at, s) in enumerate(lines) if s and any(o and 10 * len(s & o) >= 8 * len(s | o) for _, o in lines[:n])}
    assert {(r.doc_id, r.line_no) for r in line_dedup.matching_lines(docs).collect()} == true
    assert line_dedup.drop_matching_lines(nothing).count() == 0


def test_different_short_lines_are_never_copies(spark):
    """Enough one-word lines that hashes of 42 bits would coincide for some."""
    texts = spark.range(0, 6_000_000, 1, 8).groupBy(F.expr("id div 1000").alias("doc_id")).agg(
        F.array_join(F.collect_list(F.concat(F.lit("w"), F.col("id").cast("string"))), "\n").alias("text"))
    assert line_dedup.matching_lines(texts).count() == 0


def test_lines_go_whatever_other_columns_are_called(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, line, 5, 6, 7), (2, f"{line}\nand more", 8, 9, None), (None, line, 1, 1, 1), (3, None, 1, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_lines int, words int, same int")
    left = line_dedup.drop_matching_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], (2, "and more", 8, 9, None), *rows[2:]], key=str)


def test_texts_stay_in_place_when_lines_go(spark):
    """Only the short list of lines moves, however small the tables that Spark would send around by itself."""
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(i, f"{line}\nonly here {i}") for i in range(9)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = line_dedup.drop_matching_lines(docs)
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert {r.text for r in left.collect()} == {f"{line}\nonly here 0", *(f"only here {i}" for i in range(1, 9))}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pasted_passages_are_found(spark, nothing):
    rng = random.Random(8)
    passage = " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(51))
    texts = [" ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(200)) for _ in range(40)]
    rows = [(i, t[:200] + f" {passage} " + t[200:] if i % 5 == 0 else t) for i, t in enumerate(texts)] + [(99, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(0, 40, 5)) and {r.doc_id for r in found if not r.removed} == {0}
    assert passages.repeated_passages(nothing).count() == 0


def test_passages_with_a_changed_word_are_found(spark):
    rng = random.Random(9)
    some = lambda n: [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n)]
    rows = []
    for i in range(0, 40, 2):
        passage = some(60)
        rows += [(i, " ".join(some(70) + passage + some(70))), (i + 1, " ".join(some(40) + passage[:30] + ["other"] + passage[31:] + some(90)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.removed} == set(range(0, 40, 2)) and {r.doc_id for r in found if r.removed} == set(range(1, 40, 2))


def test_copied_texts_are_kept_once_on_the_way(spark, monkeypatch):
    """Paragraphs that only copies share are not stored again for each of their buckets."""
    rng = random.Random(10)
    texts = [" ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(400)) for _ in range(20)]
    rows, save = [], passages.saved

    def counted(df, label):
        table = save(df, label)
        rows.append(table.count())
        return table

    monkeypatch.setattr(passages, "saved", counted)
    found = passages.repeated_passages(spark.createDataFrame([(i, texts[i % 20]) for i in range(60)], "doc_id long, text string"))
    assert {r.doc_id for r in found.filter("not removed").collect()} == set(range(20))
    assert max(rows) <= found.count()


def test_passages_do_not_depend_on_how_texts_are_dealt_out(docs):
    found = [sorted(map(tuple, passages.repeated_passages(docs.repartition(n, "doc_id")).collect())) for n in (1, 7)]
    assert found[0] and found[0] == found[1]


def test_benchmark_questions_with_other_values(spark):
    frame = "If {} buys {} apples for 30 euros and {} sells {} apples again, what is left today?"
    rows = [(1, "So: " + frame.format("Anna", 12, "Anna", 12)), (2, frame.format("Bert", 7, "Bert", 7)), (3, frame.format("Bert", 7, "Carl", 8)), (4, None), (5, "none")]
    asked = spark.createDataFrame([(1, frame.format("Anna", 12, "Anna", 12)), (2, None), (3, "two words")], "item_id long, text string")
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.reworded) for r in decontaminate.benchmark_matches(rows, asked).collect()} == {(1, 1, False), (2, 1, True)}
    assert decontaminate.benchmark_matches(rows, asked.limit(0)).collect() == []


def leaks(spark, questions, texts):
    """Documents and questions that match, numbered from 0."""
    asked = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id, r.reworded) for r in decontaminate.benchmark_matches(docs, asked).collect()}


def test_verbatim_questions_in_any_case_and_place(spark):
    capital = "What is the capital of France?"
    rivers = "Through which towns do the rivers Rhine, Main and Neckar flow before they reach Mainz and Cologne?"
    texts = ["Question: " + capital, "They asked: so, " + capital, capital.lower(), capital.upper(), "Paris is the capital of France.",
             rivers.lower(), rivers.replace(" ", "\n"), rivers.title()]
    assert leaks(spark, [capital, rivers], texts) == {(i, i // 5, False) for i in (0, 1, 2, 3, 5, 6, 7)}


def test_questions_after_a_dotted_capital_i(spark):
    asked = "If Anna buys 12 apples for 30 euros and Anna sells 5 apples again, what is left today?"
    other = asked.replace("Anna", "Bert").replace("12", "7")
    assert leaks(spark, [asked], ["In Istanbul: " + other, "In İstanbul: " + other, "in İSTANBUL " + asked]) == {(0, 0, True), (1, 0, True), (2, 0, False)}


def test_questions_with_other_names_at_sentence_starts(spark):
    apples = "{0} has {1} apples. {0} buys {2} more apples. How many apples does {0} have now?"
    pears = "{0} has {1} pears. {0} buys {2} more. How many are there?"
    asked = [t.format("Tom", 3, 5) for t in (apples, pears)]
    texts = [t.format("Anna", 7, 9) for t in (apples, pears)] + ["Solve this: " + asked[1], apples.format("Anna", 7, 9).replace("does Anna", "does Carl")]
    assert leaks(spark, asked, texts) == {(0, 0, True), (1, 1, True), (2, 1, False)}


def test_license_phrases_and_notices(spark):
    rows = [(1, "cc by-nc cc by nc x CC BY NC"), (2, None), (3, "Permission is hereby granted, free of charge, to any man obtaining a copy of this software.")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (10, 3, 0, 7, "cc-by-nc")
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[3].base_labels, found[3].labels) == (0, None, "", "", "mit")


def test_license_notices_wrapped_over_lines(spark):
    texts = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following\n# conditions are met:",
        "gpl-3": " * it under the terms of the GNU General Public License as published by\r\n * the Free Software Foundation, either version 3 of the License, or\r\n * (at your option) any later version.",
        "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
        "": "All seats are taken\n\nRights of way\n\nReserved",
    }
    found = license_scan.notice_matches(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == {(label, label) for label in texts if label}


def test_scattered_notice_words_are_no_notice(spark):
    far = "all " + "word " * 200 + "rights " + "word " * 200 + "reserved"
    rows = [(1, far), (2, "All seats are taken\nRights of way\nReserved"), (3, far + " by us, all rights\nreserved")]
    found = license_scan.notice_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.label) for r in found] == [(3, "all-rights-reserved")]


def test_shards_are_even_and_keep_copies_together(docs, nothing):
    found = sharding.shard_documents(docs, 4).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == len(made_up()) and all(sorted(v) == list(range(len(v))) for v in slots.values())
    longest = max(r.size for r in found)
    assert max(size.values()) - min(size.values()) <= longest
    text = made_up()[7][1]
    assert {r.text_crc32 for r in found if r.doc_id == 7} == {zlib.crc32(text.encode())}
    assert len({r.shard for r in found if r.text_crc32 == zlib.crc32(text.encode())}) <= 2
    assert sharding.shard_documents(nothing).count() == 0


def test_groups_of_copies_are_cut_only_if_too_large(spark):
    texts = ["one text in a third of the rows"] * 1000 + [f"a pair of equal texts, number {i:04}" for i in range(900) for _ in range(2)] + [f"a text of its own {i}" for i in range(200)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards, size = collections.defaultdict(set), collections.Counter()
    for r in found:
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert len(found) == len(texts) and len(shards.pop(texts[0])) <= 3 and all(len(s) == 1 for s in shards.values())
    assert len(size) == 8 and max(size.values()) - min(size.values()) <= 100


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_crf.train_language_model(docs.filter(~held_out))
    both = language_crf.predict_languages(docs.filter(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert both.filter("lang = lang_pred").count() >= 0.97 * both.filter("lang is not null").count()
    odd = spark.createDataFrame([(1, None), (2, "12 — 7"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_crf.predict_languages(odd, model).collect()} == {("und", 0.0)}


def test_pipeline_keeps_one_of_each_copy(spark, tmp_path):
    spark.createDataFrame(made_up(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, made_up()[12][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    copies = [i for i, t, *_ in made_up() if t == made_up()[7][1]]
    assert len(left & set(copies)) == (len(split(made_up()[7][1])) >= 50) and left


def test_equal_words_hash_equal_anywhere():
    text = ("some words of   a text that is repeated " * 2000).encode()
    data = np.frombuffer(text, np.uint8)
    begin, end, _ = words.spans(words.SPACE[data], np.array([0]))
    found = collections.defaultdict(set)
    for a, b, h in zip(begin, end, words.span_hashes(data, begin, end)):
        found[text[a:b]].add(int(h))
    assert all(len(h) == 1 for h in found.values()) and len(set.union(*found.values())) == len(found)


def test_a_job_leaves_only_its_result(spark):
    kept = []

    @storage.keeps_result
    def doubled(n):
        first = storage.saved(spark.range(n), "first")
        second = storage.saved(first.selectExpr("id * 2 as id"), "second")
        storage.discard(first)
        kept.extend([first, second])
        return second.filter("id > 0")

    assert sorted(r.id for r in doubled(4).collect()) == [2, 4, 6]
    for table in kept:
        with pytest.raises(Exception, match="(?i)not.exist"):
            table.collect()


def test_without_known_languages_all_are_undetermined(docs, nothing):
    for unlabelled in (docs.withColumn("lang", F.lit(None).cast("string")), nothing):
        model = language_crf.train_language_model(unlabelled)
        found = language_crf.predict_languages(docs, model).collect()
        assert len(found) == docs.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert language_crf.predict_languages(nothing, model).count() == 0
