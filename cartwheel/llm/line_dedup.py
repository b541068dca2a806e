"""Removal of lines that match an earlier line, by an exact set-similarity join.

A line is its set of 5-word shingles, ordered from rare to common. Two lines of
the required Jaccard similarity must share a shingle among the rarest few of
each (the prefix), so only lines that do are compared.

Lines with the same set form a class, of which only the first line is
compared. Where many classes share a rare shingle, each is first held against
the earliest of them, which settles near copies of one line at once; what is
left looks through the others in blocks and stops at its first match, so no
pairs are listed.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import discard, keeps_result, only, saved, short_list

SHINGLE = 5
RARITY_BITS = 16
HASH_BITS = 57  # of a shingle's hash, below its rarity
BLOCK = 200
WORD_BREAK = r"[ \t\r\x0B\f]+"
OTHER_BREAK = r"[\t\r\x0B\f]"
HAS_WORD = r"[^ \t\r\n\x0B\f]"


def _runs(lines: DataFrame) -> DataFrame:
    """``lines`` that hold a word, with each of their runs of SHINGLE words in ``runs`` in place of ``line``."""
    line = F.col("line")
    # A single blank needs no regular expression, which takes longer.
    parts = F.when(line.rlike(OTHER_BREAK), F.split(line, WORD_BREAK)).otherwise(F.split(line, " "))
    split = lines.filter(line.rlike(HAS_WORD)).withColumn("parts", F.array_remove(parts, "")).drop("line")
    # Beyond the last word there is null, which adds nothing to a hash: a shorter line is one shingle.
    count = F.greatest(F.size("parts") - (SHINGLE - 1), F.lit(1))
    return split.withColumn("runs", F.arrays_zip(*[F.slice("parts", F.lit(k + 1), count).alias(f"w{k}") for k in range(SHINGLE)])).drop("parts")


def _shingled(lines: DataFrame) -> DataFrame:
    """``lines`` that hold a word, with the hash of each of their shingles in ``grams`` in place of ``line``."""
    return _runs(lines).withColumn("grams", F.transform("runs", lambda run: F.xxhash64(run))).drop("runs")


def _bucket(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 64 - RARITY_BITS).cast("int")


def _rarity(docs: DataFrame) -> bytes:
    """For each hash bucket of shingles, the logarithm of how often they occur in the whole corpus.

    Shingles may share a bucket, which can only make a rare one look more
    common; every shingle keeps one place in the order.
    """
    # No list here is empty; a plain explode would first work each of them out to see that.
    runs = _runs(docs.select(F.explode_outer(F.split("text", "\n")).alias("line"))).select(F.explode_outer("runs").alias("run"))
    weights = bytearray(1 << RARITY_BITS)
    for row in runs.groupBy(_bucket(F.xxhash64("run")).alias("id")).count().collect():
        weights[row["id"]] = row["count"].bit_length()  # one small row per bucket, however large the corpus
    return bytes(weights)


def _line_sets(lines: DataFrame, rarity: bytes) -> DataFrame:
    """``lines`` with their set of shingles in ``words``, rare ones first, and ``same``, equal for equal sets."""
    table = F.lit(rarity)

    def ranked(gram: Column) -> Column:
        weight = F.ascii(F.substring(table, _bucket(gram) + 1, F.lit(1)).cast("string")).cast("bigint")
        return F.shiftleft(weight, HASH_BITS).bitwiseOR(gram.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    sets = _shingled(lines).withColumn("words", F.array_distinct(F.sort_array(F.transform("grams", ranked))))
    # One or two shingles are told apart by all bits of their hashes.
    whole = F.xxhash64(F.sort_array(F.array_distinct("grams")))
    return sets.withColumn("same", F.when(F.size("words") < 3, whole).otherwise(F.xxhash64("words"))).drop("grams")


def _similar(size_a: Column, size_b: Column, common: Column, percent: int) -> Column:
    return common * 100 >= (size_a + size_b - common) * percent


def _sketch(items: str) -> Column:
    """The size of a set, and 128 bits of which each item turns one over."""
    def half(upper: int) -> Column:
        own = F.filter(items, lambda x: x.bitwiseAND(F.lit(64)) == 64 * upper)
        turned = lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), x.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(own, F.lit(0).cast("bigint"), turned)

    return F.struct(F.size(items).alias("n"), half(0).alias("low"), half(1).alias("high"))


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """False only for sets that are not similar: each bit in which two sketches differ takes an item that only one set has."""
    apart = F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"]))
    both = a["n"] + b["n"]
    fit = (a["n"] * 100 >= b["n"] * percent) & (b["n"] * 100 >= a["n"] * percent)
    return fit & ((both - apart) * 100 >= (both + apart) * percent)


@keeps_result
def matching_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, line_no, match_doc_id, match_line_no`` for every line that an earlier line matches.

    Lines are ordered by ``doc_id`` and place (from 0). Two lines match when
    their sets of 5-word shingles have a Jaccard similarity of ``percent`` or
    more (a line of fewer words is one shingle); the match named is one of the
    earlier ones. Lines without a word match
    nothing, nor do rows with a null ``doc_id`` or text. Of rows that repeat a
    ``doc_id``, lines at the same place count as one. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    rarity = _rarity(docs)
    numbered = lambda texts: texts.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))

    # Sets smaller than this match equal sets only, which the classes settle.
    least = math.ceil(1 / (1 - Fraction(percent, 100))) - 1 if percent < 100 else 1 << 30
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), F.when(size < least, 0).otherwise(size - F.ceil(size * percent / F.lit(100)).cast("int") + 1))
    lines = saved(_line_sets(numbered(docs), rarity).select("doc_id", "line_no", "same", prefix.alias("words")), "lines")

    place = F.struct("doc_id", "line_no")
    classes = saved(lines.groupBy("same").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("words").alias("words")), "line-classes")
    copies = lines.join(classes.filter("copies > 1").select("same", "first"), "same").filter(place > F.col("first"))
    copies = saved(copies.select("doc_id", "line_no", "first"), "line-copies")
    discard(lines)

    # Rare shingles that more than one class has; both uses read one and the same shuffle.
    posted = classes.select(F.explode("words").alias("word"), "same").repartition("word")
    common = posted.groupBy("word").agg(F.min("same").alias("low"), F.max("same").alias("high")).filter("low < high").select("word")
    shared = saved(posted.join(common.hint("shuffle_hash"), "word", "left_semi"), "shared-words")

    asked = classes.select("same", "first").join(shared.select("same").distinct(), "same").select("same", "first", "first.*")
    asked = saved(asked, "asked-lines")
    texts = numbered(only(docs, asked.select("doc_id").distinct(), "doc_id"))
    texts = texts.join(short_list(asked.select("doc_id", "line_no", "first")), ["doc_id", "line_no"]).select("first", "line")
    own = _line_sets(texts, rarity).select("first", "same", _sketch("words").alias("sketch"), "words")
    own = own.join(short_list(asked.select("first", "same")), ["first", "same"])  # a repeated doc_id may have another text
    own = saved(own.select("same", "first", "sketch", "words"), "line-sets")

    members = shared.join(own.select("same", "first", "sketch"), "same")
    earliest = members.groupBy("word").agg(F.min(F.struct("first", "same", "sketch")).alias("earliest"), F.count("same").alias("size"))
    members = members.join(earliest, "word").select(
        "word", "same", "first", "sketch", "size", F.col("earliest.same").alias("before"),
        _may_match(F.col("sketch"), F.col("earliest.sketch"), percent).alias("alike"))
    members = saved(members.filter("same != before"), "members")
    discard(shared, asked)
    before = own.select(F.col("same").alias("before"), F.col("first").alias("match"), F.col("words").alias("others"))
    like = _similar(F.size("words"), F.size("others"), F.size(F.array_intersect("words", "others")), percent)
    pairs = members.filter("alike").select("same", "before").distinct()
    near = saved(pairs.join(own.select("same", "words"), "same").join(before, "before").filter(like).groupBy("same").agg(F.min("match").alias("match")), "near-lines")

    # Sketches tell which blocks can hold a match; only there whole sets are compared.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    open_members = members.filter("size > 2").join(near, "same", "left_anti")
    left = open_members.select("word", "same", "first", "sketch", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    latest = open_members.groupBy("word").agg(F.max("first").alias("latest"))  # later lines match nobody left
    listed = members.filter("size > 2").join(latest, "word").filter("first < latest").select(
        "word", "same", "first", "sketch", F.pmod(F.xxhash64("same"), blocks).cast("int").alias("block"))
    sketches = listed.groupBy("word", "block").agg(F.collect_list(F.struct("first", "sketch")).alias("shelf"))
    fits = lambda e: (e["first"] < F.col("first")) & _may_match(F.col("sketch"), e["sketch"], percent)
    left = saved(left.join(sketches, ["word", "block"]).filter(F.exists("shelf", fits)).select("word", "same", "block"), "open-lines")

    # A common shingle that far down both sets leaves room for so many more (positional filter).
    rest = F.size("words") - F.array_position("words", F.col("word"))
    entry = F.struct("first", "sketch", rest.alias("rest"), "words")
    shelves = (
        listed.select("word", "same", "block").join(left.select("word", "block").distinct(), ["word", "block"], "left_semi").join(own, "same")
        .groupBy("word", "block").agg(F.sort_array(F.collect_list(entry)).alias("shelf"))
    )

    def matches(e: Column) -> Column:
        room = 1 + F.least(F.col("rest"), e["rest"])
        close = (e["first"] < F.col("first")) & _may_match(F.col("sketch"), e["sketch"], percent)
        close = close & _similar(F.col("sketch.n"), e["sketch"]["n"], room, percent)
        return close & _similar(F.col("sketch.n"), e["sketch"]["n"], F.size(F.array_intersect("words", e["words"])), percent)

    found = (
        left.join(own, "same").withColumn("rest", rest).join(shelves, ["word", "block"]).filter(F.exists("shelf", matches))
        .select("same", F.get(F.filter("shelf", matches), F.lit(0))["first"].alias("match"))
    )
    settled = near.union(found).groupBy("same").agg(F.min("match").alias("match")).join(classes.select("same", "first"), "same")
    firsts = settled.select("first.doc_id", "first.line_no", "match")
    return copies.union(firsts).distinct().select(
        "doc_id", "line_no", F.col("first.doc_id").alias("match_doc_id"), F.col("first.line_no").alias("match_line_no"))


def drop_matching_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without the lines of :func:`matching_lines`, all other columns as they are.

    A document of which no line with a word is left goes as a whole. Lines are
    found by ``doc_id`` and place, so rows that repeat a ``doc_id`` lose the
    same lines.
    """
    gone = "gone_" + max(docs.columns, key=len)  # no column of the documents
    lines = short_list(matching_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone)))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (
        docs.join(lines, "doc_id", "left").withColumn("text", text)
        .filter(F.col(gone).isNull() | F.col("text").rlike(HAS_WORD)).select(*docs.columns)
    )
