"""Infilling, byte-level tokens and tokenizer alignment against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartwheel.llm import alignment, byte_bpe, chunks, fill_in_middle
from cartwheel.llm.word_bpe import byte_symbols, encoded_blocks, tokenizer_path

SCHEMA = "doc_id long, text string, output string, ids string, row int"
ODD = [
    None, "", " ", "  ", "\n", "a", "A1 b2\n\n c", "don't stop, naïve café", "日本語のテキスト と 空白", "🙂🙃 emoji 👩‍👩‍👧", "<P>marked", "x <|endoftext|> y </s> <0x41>",
    "▁ under", "tab\tand  two   spaces ", "Привет, мир! Ещё раз", "aaa" * 500, "é combining", "\x00 zero\x7f", "1234567890" * 30, "a b c",
]


def made_up() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "model", "of", "größer", "1999", "data", "e-mail", "(x)", "мир", "日本", "\n", "isn't", "🙂", "supercalifragilistic"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([2, 20, 300]))) for _ in range(80)]
    return ODD + texts + texts[:3] * 4


@pytest.fixture(scope="module")
def docs(spark):
    """The texts beside columns named like results."""
    return spark.createDataFrame([(i, t, "o", "i", 0) for i, t in enumerate(made_up())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_infilling_cuts_between_units(docs, nothing):
    made = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored_text("output", "form")).collect()
    forms = collections.Counter()
    for r in made:
        text = made_up()[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        i, j = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:i], units[i:j], units[j:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        expected = ("plain", None, None, text) if plain else (
            ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else
            ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(units), *expected, text)
        forms[r.form] += 1
    assert len(made) == len(made_up()) and min(forms[f] for f in ("plain", "psm", "spm")) > 3
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def test_rank_of_every_class_at_every_place():
    codes = np.random.default_rng(1).integers(0, 4, 300).astype(np.uint8)
    for size in (0, 1, 63, 64, 65, 300):
        matrix = fill_in_middle.WaveletMatrix(codes[:size], 2)
        for code in range(4):
            assert matrix.rank(code, np.arange(size + 1)).tolist() == [int((codes[:k] == code).sum()) for k in range(size + 1)]


def test_byte_level_ids_equal_the_library(spark, docs, nothing):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=chunks.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for r in encoded.collect():
        text = made_up()[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        char_of = [k for k, c in enumerate(text) for _ in c.encode()]
        ends = np.cumsum([0] + [len(library.decode_single_token_bytes(i)) for i in r.ids])[:-1]
        assert r.char_starts == [char_of[e] for e in ends]
    assert {r.doc_id: (bytes(r.cut_start), r.text, bytes(r.cut_end)) for r in byte_bpe.decode_ids(encoded, path).collect()} == {
        i: (b"", t or "", b"") for i, t in enumerate(made_up())}
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(nothing, path), path).count() == 0


def test_decoding_parts_that_cut_through_characters(spark):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    text = "ab 👩‍👩‍👧𝔘é日 𒀀"
    ids = byte_bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).first().ids
    parts = spark.createDataFrame([(k, [i]) for k, i in enumerate(ids)] + [(99, None)], "doc_id long, ids array<int>")
    rows = byte_bpe.decode_ids(parts, path).orderBy("doc_id").collect()
    whole = b"".join(bytes(r.cut_start) + r.text.encode() + bytes(r.cut_end) for r in rows)
    assert whole.decode() == text and any(r.cut_end for r in rows) and not any("�" in r.text for r in rows)


def plain_alignment(texts):
    """Token groups and the links within them, by walking over both token rows."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    byte_of = {s: k for k, s in enumerate(byte_symbols())}
    out = []
    for text in texts:
        text = text or ""
        rows = [[(i, bytes(byte_of[s] for s in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
        if not text or any(b"".join(p for _, p in row) != (" " + text).encode() for row in rows):
            out.append([])
            continue
        ends = [np.cumsum([len(p) for _, p in row]).tolist() for row in rows]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(row, own) if start < e <= cut] for row, own in zip(rows, ends)])
            start = cut
        out.append(groups)
    return out


@pytest.mark.parametrize("range_bytes", [1 << 18, 40])
def test_alignment_equals_a_walk_over_both_rows(docs, monkeypatch, range_bytes):
    # In the second case nearly all texts are joined from fragments, and most pairs go through the join.
    monkeypatch.setattr(alignment, "COMMON", 200_000 if range_bytes > 40 else 300)
    expected = plain_alignment(made_up())
    aligned = alignment.align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), range_bytes)
    counts = collections.Counter(p for groups in expected for p in {(a, b) for x, y in groups for a in x for b in y})
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = alignment.link_statistics(aligned.withColumn("n_best", F.lit("clash"))).collect()
    assert len(rows) == len(expected)
    for r in rows:
        groups = expected[r.doc_id]
        links = [(a, b) for x, y in groups for a in x for b in y]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))


def test_alignment_of_no_rows(nothing):
    aligned = alignment.align_tokenizers(nothing, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert alignment.link_statistics(aligned).count() == 0


def test_fragments_join_in_any_order():
    """Tokens of three bytes against tokens of two: cuts after every sixth byte, split anywhere."""
    def fragment(begin, end):
        a, b = ([k for k in range(60) if begin < (k + 1) * size <= end] for size in (3, 2))
        ends = [c for c in range(6, 121, 6) if begin < c <= end]
        at = lambda ids, size: [c // size - (ids[0] if ids else 0) for c in ends]
        return pa.table([[True], [a], [b], [at(a, 3)], [at(b, 2)]], schema=pa.schema(
            [("exact", pa.bool_())] + [(c, pa.list_(pa.int32())) for c in ("a_ids", "b_ids", "a_ends", "b_ends")]))

    rng = random.Random(2)
    join = lambda *parts: alignment.join_fragments(pa.concat_tables([p.cast(parts[0].schema) for p in parts]))
    for _ in range(50):
        i, j = sorted(rng.sample(range(1, 119), 2))
        x, y, z = fragment(0, i), fragment(i, j), fragment(j, 120)
        left, right = join(join(x, y), z), join(x, join(y, z))
        assert left.to_pylist() == right.to_pylist() == join(fragment(0, 120)).to_pylist()


def test_encoding_a_batch_takes_little_memory_besides_its_texts():
    texts = pa.array(["one more word of this text " * 80] * 1000)  # 2 MB
    path = tokenizer_path("word_bpe_49k.json")
    next(encoded_blocks(texts.slice(0, 1), path))
    tracemalloc.start()
    try:
        assert sum(len(ids) for _, _, ids, _, _ in encoded_blocks(texts, path)) >= 480_000
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_only_few_texts_are_aligned_at_once():
    texts = pa.array(["some words, and more " * 5_000] * 50)  # made up for the test: 105 kB each
    vocabularies = tuple(chunks.load(tokenizer_path(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    runs = [(i, j) for i, j, _ in alignment._align(texts, vocabularies)]
    assert [i for i, _ in runs] == [0, *[j for _, j in runs[:-1]]] and runs[-1][1] == 50
    assert max(j - i for i, j in runs) * 105_000 <= 2 << 20
