"""Benchmark questions inside documents, as they are or with other numbers, names or units.

Windows of words are hashed and joined, once as plain lower-case words and once
as templates, where numbers, names and units are typed placeholders. The
windows that line up are then compared word by word. A question is found where
enough of them are the same words in any case, or differ only in slots whose
values are each replaced by one and the same value throughout; a text that
merely has the same frame fails that test. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import keeps_result, only, saved

WINDOW = 8
SHORTEST = 5
SEPARATORS = r"[^\p{L}\p{N}]+"
UNITS = "km|m|cm|mm|kg|g|mg|l|ml|h|min|s|ms|mph|kmh|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|inch(?:es)?|euros?|dollars?|usd|eur"
NUMBER, UNIT, NAME = "0number0", "0unit0", "0name0"
# A capitalised word, except after a word in capitals. The capital is tried first, as few characters are one.
CAPITALISED = r"\p{Lu}(?<![\p{L}\p{N}]\p{Lu})(?<!\p{Lu}\s\p{Lu})\p{L}*(?![\p{L}\p{N}])"
CAPITALISED_INSIDE = r"(?<=[\p{Ll}\p{N},;:]\s)\p{Lu}\p{L}*(?![\p{L}\p{N}])"
# Words that begin sentences and are no names, besides those that questions also have in lower case.
OPENERS = """
a after all an and are as at before both but by can could did do does each every find for from given had has have he her his how i if in is it
its let many most no not of on once one or our she should since so some that the their then there these they this those to two under was we were
what when where which while who whom whose why will with would you your
das der die ein eine er es in ist sie wann warum was welche welcher welches wenn wer wie wieviel wo
combien comment de des elle en est il la le les où pourquoi quand que quel quelle quels quelles qui si un une
como cómo cual cuál cuando cuándo cuanto cuánto cuántos cuántas donde dónde el ella en es la las los por que qué quien quién si un una
""".split()


def _joined(text: Column) -> Column:
    """A number with points or commas is one word. İ loses its dot, which would part the word once in lower case."""
    return F.regexp_replace(F.replace(text, F.lit("İ"), F.lit("I")), r"(?<=\d)[.,:](?=\d)", "")


def _split(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _frame(joined: Column, names: str) -> Column:
    """The lower-case words with placeholders for numbers, units and what the pattern ``names`` takes for a name."""
    counted = F.regexp_replace(F.regexp_replace(joined, names, NAME), r"(?<![\p{L}\p{N}])\d+(?![\p{L}\p{N}])", NUMBER)
    return _split(F.regexp_replace(F.lower(counted), rf"(?<={NUMBER}\s)(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT))


def _words(texts: DataFrame) -> DataFrame:
    """Adds the lower-case ``words``, and ``frame``, the same words with placeholders for numbers, units and capitalised words."""
    texts = texts.withColumn("joined", _joined(F.col("text")))
    return texts.withColumn("words", _split(F.lower("joined"))).withColumn("frame", _frame(F.col("joined"), CAPITALISED))


def _places(words: Column, test) -> Column:
    """Numbers from 0 of the words whose number passes the test."""
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), test)


def _questions(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, n, hashes, slots`` of every question: ``hashes`` has a list for each window, ``slots`` the places of values.

    A capitalised word that begins a sentence is a name if it is also
    capitalised inside one, or if it is no opener and no question has it in
    lower case.
    """
    items = _words(benchmark.select("item_id", "text").dropna().distinct()).filter(F.size("frame") >= SHORTEST)
    items = items.withColumn("inside", _frame(F.col("joined"), CAPITALISED_INSIDE)).drop("text", "joined")
    at = lambda column, i: F.get(column, i)
    pick = lambda test: F.array_distinct(F.transform(_places(F.col("frame"), test), lambda i: at("words", i)))
    items = items.withColumn("names", pick(lambda i: at("inside", i) == NAME)).withColumn("capitalised", pick(lambda i: at("frame", i) == NAME))
    lower = items.select(F.explode(F.array_intersect("words", "frame")).alias("word")).distinct()
    usual = items.select("item_id", F.explode("capitalised").alias("word")).join(lower, "word", "left_semi").groupBy("item_id").agg(F.collect_set("word").alias("usual"))
    items = items.join(usual, "item_id", "left").withColumn("names", F.array_union(
        "names", F.array_except("capitalised", F.concat(F.lit(OPENERS), F.coalesce("usual", F.array().cast("array<string>"))))))
    slots = _places(F.col("frame"), lambda i: at("frame", i).isin(NUMBER, UNIT) | (
        (at("inside", i) == NAME) | (at("frame", i) == NAME) & F.array_contains("names", at("words", i))))

    # Documents may have the first word of a sentence in lower case, or all words.
    n = F.least(F.size("frame"), F.lit(WINDOW))
    every = F.sequence(F.lit(0), F.size("frame") - 1)
    forms = F.transform(every, lambda i: F.when(
        (at("frame", i) == NAME) & (at("inside", i) != NAME), F.array(F.lit(NAME), at("words", i))).otherwise(F.array(at("frame", i))))
    lowered = F.transform(every, lambda i: F.when(at("frame", i) == NAME, at("words", i)).otherwise(at("frame", i)))
    items = items.withColumn("slots", slots).withColumn("n", n).withColumn("forms", forms).withColumn("lowered", lowered)
    written = lambda i: F.aggregate(
        F.slice("forms", i + 1, F.col("n")), F.array(F.array()).cast("array<array<string>>"),
        lambda begun, form: F.flatten(F.transform(begun, lambda b: F.transform(form, lambda w: F.concat(b, F.array(w))))))
    hashes = F.transform(F.sequence(F.lit(0), F.size("frame") - F.col("n")), lambda i: F.array_distinct(F.transform(
        F.concat(written(i), F.array(F.slice("lowered", i + 1, F.col("n")), F.slice("words", i + 1, F.col("n")))), lambda w: F.xxhash64(_hashed(w)))))
    return items.select("item_id", "words", "n", "slots", hashes.alias("hashes"))


def _hashed(words: Column) -> Column:
    """A number for each word; runs of numbers are hashed faster than runs of strings."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(frame: Column, n: Column | int) -> Column:
    """Hash of every run of ``n`` words, which :func:`_hashed` made numbers."""
    last = F.size(frame) - n
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.slice(frame, i + 1, n))))


@keeps_result
def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """``doc_id, item_id, first_word, share, n_slots, reworded`` for every benchmark question in a document.

    ``share`` is the part of the question's windows found in line, at least
    ``percent``; ``n_slots`` counts the different slot values in them, and
    ``reworded`` tells that some differ from the question's. Windows have 8 words, or all words of a shorter question;
    questions under 5 words, null texts and null ids match nothing. Repeated
    rows give one match. Other columns are ignored.
    """
    items = saved(_questions(benchmark), "benchmark-frames")
    lengths = [r["n"] for r in items.select("n").distinct().collect()] or [WINDOW]  # 5 to 8
    keys = items.select("item_id", "n", F.size("hashes").alias("windows"), F.posexplode("hashes").alias("item_at", "hash"))
    keys = saved(keys.withColumn("hash", F.explode("hash")), "benchmark-windows")

    texts = _words(docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()))
    texts = texts.select("doc_id", _hashed(F.col("words")).alias("words"), _hashed(F.col("frame")).alias("frame"))
    # Each text is split once, and its windows of every length are looked up in one pass.
    runs = F.array(*[F.struct(
        F.lit(n).alias("n"), (F.size("words") - n + 1).alias("count"), F.concat(_windows(F.col("words"), n), _windows(F.col("frame"), n)).alias("both"),
    ) for n in lengths])
    seen = texts.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.n", "run.count", F.posexplode("run.both").alias("at", "hash"))
    # Spark sends the questions' windows to the documents if they are few, and deals out both by hash if not.
    found = seen.join(keys, ["n", "hash"]).select(
        "doc_id", "item_id", "windows", "item_at", (F.col("at") % F.col("count") - F.col("item_at")).alias("shift"))
    lined = found.groupBy("doc_id", "item_id", "shift").agg(F.first("windows").alias("windows"), F.sort_array(F.collect_set("item_at")).alias("item_at"))
    enough = lambda places: F.size(places) * 100 >= F.col("windows") * percent
    lined = saved(lined.filter(enough("item_at")), "aligned")

    # What the question has, and what the document has in its place.
    with_docs = only(docs.select("doc_id", "text"), lined.select("doc_id").distinct(), "doc_id")
    with_docs = with_docs.select("doc_id", _split(F.lower(_joined(F.col("text")))).alias("words"))
    both = lined.join(with_docs, "doc_id").join(items.select("item_id", F.col("words").alias("item_words"), "n", "slots"), "item_id")
    changed = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda i: ~F.get("item_words", i).eqNullSafe(F.get("words", i + F.col("shift"))))
    without = lambda places: F.filter("item_at", lambda i: ~F.exists(places, lambda c: (c >= i) & (c < i + F.col("n"))))
    both = both.withColumn("changed", changed).withColumn("same", without("changed")).withColumn("framed", without(F.array_except("changed", "slots")))

    def pairs(places: str) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(i, i + F.col("n") - 1))))
        return F.array_distinct(F.transform(F.array_intersect(covered, "slots"), lambda i: F.struct(
            F.get("item_words", i).alias("a"), F.get("words", i + F.col("shift")).alias("b"))))

    values = lambda column: F.size(F.array_distinct(F.transform(column, lambda p: p["a"])))
    both = both.withColumn("pairs", pairs("framed")).withColumn("steady", F.size("pairs") == values("pairs"))
    asked = both.withColumn("hits", F.when(F.col("steady"), F.col("framed")).otherwise(F.col("same"))).filter(enough("hits"))
    asked = asked.withColumn("pairs", F.when(F.col("steady"), F.col("pairs")).otherwise(pairs("same")))
    return asked.select(
        "doc_id", "item_id", F.greatest("shift", F.lit(0)).alias("first_word"), (F.size("hits") / F.col("windows")).alias("share"),
        values("pairs").alias("n_slots"), F.exists("pairs", lambda p: p["a"] != p["b"]).alias("reworded")).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark question."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
