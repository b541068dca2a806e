"""Near-duplicate documents by one-permutation MinHash.

One hash of each shingle is enough: its high bits choose a bin and the
smallest value of each bin is kept. Empty bins borrow from a full one chosen by
a hash of the bin and the attempt, which keeps the estimate unbiased at the
least variance. Bands of bins give the buckets; see :mod:`set_links` for how
candidates are bounded and confirmed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.llm.components import component_ids
from cartwheel.llm.set_links import bands_for, similar_links, star_candidates
from cartwheel.llm.storage import keeps_result, only, saved

BAND_ROWS = 6


def shingle_sets(column: pa.Array, size: int):
    """For each text of an Arrow column: sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words gives one hash of them all; one without words, none.
    """
    data, offsets = words.text_bytes(column)
    for i, j in words.blocks(offsets):
        starts = offsets[i : j + 1] - offsets[i]
        block = words.LOWER_ASCII[data[offsets[i] : offsets[j]]]
        begin, end, doc = words.spans(words.SPACE[block], starts)
        h = words.span_hashes(block, begin, end)
        grams = words.ngram_hashes(h, size)
        edge = np.searchsorted(doc, np.arange(j - i + 1))
        for a, b in zip(edge, edge[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield words.ngram_hashes(h[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification: a row of ``bins`` values for each non-empty sorted set."""
    out = np.zeros((len(sets), bins), np.uint64)
    full = np.zeros((len(sets), bins), bool)
    for row, s in enumerate(sets):
        at = ((s >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.append(True, at[1:] != at[:-1])  # bins follow the order of the values, so the first is the smallest
        out[row, at[first]] = s[first]
        full[row, at[first]] = True
    row, column = np.nonzero(~full)
    attempt = np.uint64(1)
    while len(row):
        donor = (words.mix(column.astype(np.uint64) + attempt * np.uint64(1 << 32)) % np.uint64(bins)).astype(np.int64)
        hit = full[row, donor]
        out[row[hit], column[hit]] = out[row[hit], donor[hit]]
        row, column, attempt = row[~hit], column[~hit], attempt + np.uint64(1)
    return out


@keeps_result
def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id`` and ``kept``.

    Documents whose sets of word shingles have a Jaccard similarity of
    ``percent`` or more are linked, and links chain; ``component_id`` is the
    smallest ``doc_id`` that can be reached, and that document is kept. A null
    or wordless text is linked with nothing. Repeated rows each
    give a row; a null ``doc_id`` stands alone and is kept. Other columns are
    ignored.
    """
    bands = bands_for(percent, BAND_ROWS)
    schema = "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>"

    def sign(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), shingle_words))
            some = [s for s in sets if len(s)]
            place = np.cumsum([len(s) > 0 for s in sets]) - 1
            values = signatures(some, bands * BAND_ROWS).reshape(len(some), bands, BAND_ROWS)
            keys = np.arange(bands, dtype=np.uint64)[None, :]
            for k in range(BAND_ROWS):
                keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            keys = keys.view(np.int64)
            whole = [(int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(words.mix(s)).view(np.int64))) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([w[0] for w in whole], pa.int64()), pa.array([w[1] for w in whole], pa.int64()),
                pa.array([keys[p] if len(s) else [] for s, p in zip(sets, place)], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "low", "high", "bands"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(sign, schema), "signatures")
    full = signed.filter("n_shingles > 0 and doc_id is not null")

    # Equal sets are one class, which its smallest document stands for.
    equal = ["n_shingles", "low", "high"]
    classes = full.groupBy(*equal).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    classes = saved(classes, "classes")
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"))
    candidates = star_candidates(buckets)

    def collect_sets(batches):
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "items"])

    needed = candidates.select(F.col("id").alias("doc_id")).union(candidates.select(F.col("centre").alias("doc_id"))).distinct()
    sets = only(texts, needed, "doc_id").mapInArrow(collect_sets, "id bigint, items array<bigint>")
    joined = component_ids(similar_links(candidates, saved(sets, "sets"), percent))

    class_component = classes.join(joined, classes["first"] == joined["id"], "left").select(
        *equal, F.coalesce("component", "first").alias("component"))
    own = full.select("doc_id", *equal).join(class_component, equal).select("doc_id", "n_shingles", "component")
    alone = signed.filter("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    return own.union(alone).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, all columns as they are."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    extra = groups.filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
