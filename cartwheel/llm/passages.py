"""Passages that repeat across documents, by MinHash banding of short paragraphs.

Passages are pasted anywhere, so line breaks do not delimit them. Paragraphs
are therefore stretches of ``STRETCH`` words that begin at anchors chosen by
the text itself: in each run of ``REACH`` words the one with the smallest hash.
Wherever a passage of STRETCH + REACH words or more is pasted, it brings at
least one whole paragraph with it. A near copy has changes at several places
only if it is long, so one of its paragraphs differs in one word at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import words
from cartwheel.llm.components import component_ids
from cartwheel.llm.set_links import bands_for, similar_links, star_candidates
from cartwheel.llm.storage import keeps_result, saved, short_list

STRETCH, REACH = 30, 20
SHINGLE = 5
# Paragraphs that meet are compared by word pairs: a changed word counts there like two words cut off at an end.
PAIR = 2
BAND_ROWS = 2
BANDS_AT_ONCE = 3  # bounds the disk that their shuffle takes
PACK = 250_000  # paragraphs that are dealt to their buckets together
CROWD = 64  # wordings in one bucket, up to which each is held against the others at once
_SEEDS = words.mix(np.arange(1, 65, dtype=np.uint64))


def percent_left(size: int, changes: int) -> int:
    """Jaccard percentage of the ``size``-word shingles of two stretches that differ in so many words."""
    whole = STRETCH - size + 1
    return 100 * (whole - size * changes) // (whole + size * changes)


def anchored_stretches(column: pa.Array, *sizes: int):
    """For each block of texts: text index and first word of every stretch, and for each size hashes of its shingles (one row each)."""
    data, offsets = words.text_bytes(column)
    for i, j in words.blocks(offsets, words.BLOCK_BYTES // 2):
        starts = offsets[i : j + 1] - offsets[i]
        block = words.LOWER_ASCII[data[offsets[i] : offsets[j]]]
        begin, end, doc = words.spans(words.SPACE[block], starts)
        if len(begin) < STRETCH:
            continue
        h = words.span_hashes(block, begin, end)
        own = words.mix(h)
        runs = np.lib.stride_tricks.sliding_window_view(own, REACH)
        anchor = runs.argmin(axis=1) + np.arange(len(runs))
        anchor = np.unique(anchor[doc[: len(runs)] == doc[REACH - 1 :]])  # a text's anchors do not depend on its neighbours
        anchor = anchor[anchor + STRETCH <= len(h)]
        anchor = anchor[doc[anchor] == doc[anchor + STRETCH - 1]]
        first = np.searchsorted(doc, doc[anchor])
        yield i + doc[anchor], anchor - first, *(words.ngram_hashes(h, n)[anchor[:, None] + np.arange(STRETCH - n + 1)] for n in sizes)


def _wordings(grams: np.ndarray) -> np.ndarray:
    """A hash of each stretch, from its shingles in order."""
    return words.mix((grams * _SEEDS[: grams.shape[1]]).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _marks(pairs: np.ndarray) -> np.ndarray:
    """For each stretch: 48 bits, of which every word pair sets one."""
    return np.bitwise_or.reduce(np.uint64(1) << pairs % np.uint64(48), axis=1)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _alike(bucket: np.ndarray, mark: np.ndarray, apart: int) -> np.ndarray:
    """Which rows, sorted by bucket, have a mark that differs in up to ``apart`` bits from another one of their bucket."""
    _, start, size = np.unique(bucket, return_index=True, return_counts=True)
    like = np.repeat(size > CROWD, size)  # too many to compare here: all of them stay
    after = np.repeat(start + size, size) - np.arange(len(bucket))
    left = np.flatnonzero(~like)
    for k in range(1, CROWD):
        left = left[after[left] > k]
        if not len(left):
            break
        near = left[np.bitwise_count(mark[left] ^ mark[left + k]) <= apart]
        like[near] = like[near + k] = True
    return like


def _met(texts: DataFrame, bands: range, packs: int, apart: int) -> DataFrame:
    """``bucket, id, doc_id``: the wordings that may be like another in a bucket of these bands, each with a document that has it.

    Marks tell so: sets that differ in up to ``apart`` word pairs differ in as
    many bits at most. Buckets of a single document are left out. Paragraphs
    travel in ``packs`` packs of whole buckets, as arrays: a row for each would take longer.
    """

    def band(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for doc, _, grams, pairs in anchored_stretches(batch.column("text"), SHINGLE, PAIR):
                keys = []
                for b in bands:
                    key = np.full(len(doc), b, np.uint64)
                    for r in range(BAND_ROWS):
                        key = words.mix(key + (grams * _SEEDS[b * BAND_ROWS + r]).min(axis=1))
                    keys.append(key)
                key = np.concatenate(keys)
                pack = (key >> np.uint64(32)).astype(np.int64) % packs
                order = np.argsort(pack)
                row = order % max(1, len(doc))
                size = np.bincount(pack)
                held = np.flatnonzero(size)
                columns = key.astype(np.uint32)[order], _wordings(grams)[row], _marks(pairs)[row], ids[doc][row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), *(_packed(c, np.cumsum(size[held])) for c in columns)], names=["pack", "bucket", "id", "mark", "doc_id"])

    def meet(pack: pa.Table) -> pa.Table:
        kinds = {"bucket": np.uint32, "id": np.int64, "mark": np.uint64, "doc_id": np.int64}
        bucket, same, mark, doc = (np.frombuffer(b"".join(pack.column(c).to_pylist()), kind) for c, kind in kinds.items())
        order = np.argsort(bucket)
        twin = bucket[order[1:]] == bucket[order[:-1]]
        order = order[np.append(twin, False) | np.append(False, twin)]
        order = order[np.lexsort((doc[order], same[order], bucket[order]))]
        bucket, same, mark, doc = (x[order] for x in (bucket, same, mark, doc))
        if len(bucket):
            start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            spread = np.minimum.reduceat(doc, start) < np.maximum.reduceat(doc, start)
            keep = np.repeat(spread, np.diff(np.append(start, len(bucket))))
            keep[1:] &= (bucket[1:] != bucket[:-1]) | (same[1:] != same[:-1])
            bucket, same, mark, doc = (x[keep] for x in (bucket, same, mark, doc))
        like = _alike(bucket, mark, apart)
        first = (bands.start * packs + pack.column("pack")[0].as_py()) << 32
        return pa.table({"bucket": first + bucket[like].astype(np.int64), "id": same[like], "doc_id": doc[like]})

    keyed = texts.mapInArrow(band, "pack bigint, bucket binary, id binary, mark binary, doc_id binary")
    return saved(keyed.groupBy("pack").applyInArrow(meet, "bucket bigint, id bigint, doc_id bigint"), "met-paragraphs")


@keeps_result
def repeated_passages(docs: DataFrame, changes: int = 1, miss: float = 0.02) -> DataFrame:
    """One row per paragraph that another document has too: ``doc_id, first_word, n_words, passage_id, removed``.

    Paragraphs are the same passage when they share as many word pairs as if
    ``changes`` of their 30 words differed (up to 4), or are joined by a chain
    of such links. One change also finds passages of 50 words or more that are
    80% similar as a whole. ``passage_id`` names the group. The document with the smallest
    ``doc_id`` keeps the passage; in the others it is ``removed``. A pair at
    the threshold is missed with probability ``miss`` at most, an exact repeat
    never. Texts that are null or under 30 words, and rows without a
    ``doc_id``, have no paragraphs. Repeated rows count as one document. Other
    columns are ignored.
    """
    percent = percent_left(PAIR, changes)
    bands = bands_for(percent_left(SHINGLE, changes), BAND_ROWS, miss) if changes else 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")

    def place(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for doc, at, grams in anchored_stretches(batch.column("text"), SHINGLE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_wordings(grams)), pa.array(ids[doc]), pa.array(at.astype(np.int32))], names=["same", "doc_id", "first_word"])

    # Equal paragraphs are one class, named by its wording; only classes are compared.
    placed = saved(texts.mapInArrow(place, "same bigint, doc_id bigint, first_word int"), "paragraphs")
    apart = 2 * (STRETCH - PAIR + 1) * (100 - percent) // (100 + percent)
    packs = 1 + placed.count() * BANDS_AT_ONCE // PACK
    met = reduce(DataFrame.union, [_met(texts, range(b, min(b + BANDS_AT_ONCE, bands)), packs, apart) for b in range(0, bands, BANDS_AT_ONCE)])
    candidates = star_candidates(met.select("bucket", "id"))
    wanted = met.groupBy("id").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("id").alias("wanted"))

    def fetch(batches):
        for batch in batches:
            lists = batch.column("wanted")
            asked = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            for doc, _, grams, pairs in anchored_stretches(batch.column("text"), SHINGLE, PAIR):
                here = asked[slice(*np.searchsorted(owner, [doc[0], doc[-1] + 1]))] if len(doc) else asked[:0]
                same, own = np.unique(_wordings(grams), return_index=True)
                own = own[np.isin(same, here)]
                items = np.sort(pairs[own], axis=1)
                new = np.ones(items.shape, bool)
                new[:, 1:] = items[:, 1:] != items[:, :-1]
                ends = np.append(0, np.cumsum(new.sum(axis=1)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(_wordings(grams[own])), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(items[new].view(np.int64)))],
                    names=["id", "items"])

    found = texts.join(short_list(wanted), "doc_id").mapInArrow(fetch, "id bigint, items array<bigint>")
    sets = saved(found, "paragraph-sets").dropDuplicates(["id"])
    joined = component_ids(similar_links(candidates, sets, percent)).withColumnRenamed("id", "same")

    classes = placed.groupBy("same").agg(
        F.min(F.xxhash64("doc_id", "first_word")).alias("first"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    groups = classes.join(joined, "same", "left").filter("low < high or component is not null")
    groups = saved(groups.select("same", F.coalesce("component", "same").alias("group"), "first", "low", "high"), "groups")
    spread = groups.groupBy("group").agg(
        F.min("first").alias("passage_id"), F.min("low").alias("keeper"), F.max("high").alias("high")).filter("keeper < high")
    return (
        placed.join(groups.select("same", "group").join(spread.drop("high"), "group").drop("group"), "same")
        .select("doc_id", "first_word", F.lit(STRETCH).alias("n_words"), "passage_id", (F.col("doc_id") != F.col("keeper")).alias("removed"))
        .distinct()
    )
