"""Links between similar sets that share a bucket, confirmed on the full sets.

Comparing all members of a bucket would square its size. Instead each bucket
gets one centre, the member that sits in the fullest buckets, and a star of
candidate edges to it. A confirmed edge settles its member. What remains are
members unlike their centre, which may still be like each other: these are
compared with the centre's other members by what sets each apart from the
centre. For sets A and B around centre C, A and B differ exactly where (A
differs from C) and (B differs from C) differ, so these short lists decide
the exact Jaccard similarity. The comparison runs in blocks of bounded size and
returns only links that connect something new.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import keeps_result, saved

BLOCK = 2000
PACK = 5000


@keeps_result
def star_candidates(buckets: DataFrame) -> DataFrame:
    """Candidate edges ``centre, id`` of buckets given as rows ``bucket, id``."""
    sizes = buckets.groupBy("bucket").agg(F.count("id").alias("size")).filter("size > 1")
    shared = saved(buckets.join(sizes, "bucket"), "shared-buckets")
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    ranked = shared.select("bucket", "id").join(weight, "id")
    centres = ranked.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), F.col("id")))["id"].alias("centre"))
    return shared.join(centres, "bucket").filter(F.col("id") != F.col("centre")).select("centre", "id").distinct()


def _similar(size_a, size_b, apart, percent: int):
    """100 * intersection >= percent * union, from the sizes and the number of elements in one set only."""
    return 100 * (size_a + size_b - apart) >= percent * (size_a + size_b + apart)


def _links_in_block(ids: np.ndarray, size: np.ndarray, asking: np.ndarray, linked: np.ndarray, lists: list, percent: int) -> list[tuple]:
    """Links of the unsettled members of one block of a centre's members with the others there."""
    group = np.where(linked, -1, ids)  # settled members already hang together
    count = np.array([len(x) for x in lists])
    owner = np.repeat(np.arange(len(ids)), count)
    values, code = np.unique(np.concatenate(lists), return_inverse=True)
    first = np.cumsum(count) - count
    mark, found = np.zeros(len(values), bool), []
    for a in np.flatnonzero(asking):
        own = code[first[a] : first[a] + count[a]]
        mark[own] = True
        common = np.bincount(owner, mark[code], len(ids))
        mark[own] = False
        like = _similar(size[a], size, count[a] + count - 2 * common, percent)
        like[a] = False
        for other in np.unique(group[like]):
            if other != group[a]:
                b = np.flatnonzero(like & (group == other))[0]
                found.append((ids[a], ids[b]))
                group[group == other] = group[a]
    return found


def _may_link(ids: np.ndarray, size: np.ndarray, lists: list, edge: list[int], percent: int) -> np.ndarray:
    """Which members may be similar to another one of their block; blocks begin and end at ``edge``.

    Each element turns over one of 64 bits, so two members differ in at least as many elements as bits.
    """
    ends = np.cumsum([0, *map(len, lists)])
    turned = np.uint64(1) << (np.concatenate(lists).astype(np.int64).view(np.uint64) % np.uint64(64))
    bits = np.bitwise_xor.accumulate(np.append(np.uint64(0), turned))[ends]
    bits = bits[1:] ^ bits[:-1]
    after = np.repeat(edge[1:], np.diff(edge)) - np.arange(len(ids))
    may, left, k = np.zeros(len(ids), bool), np.arange(len(ids)), 0
    while len(left):
        k += 1
        left = left[after[left] > k]
        other = left + k
        near = _similar(size[left], size[other], np.bitwise_count(bits[left] ^ bits[other]).astype(np.int64), percent)
        near &= ids[left] != ids[other]
        may[left[near]] = may[other[near]] = True
    return may


def _pack_links(percent: int):
    """The links of all blocks of a pack."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["centre", "i", "j"])
        place = rows[["centre", "i", "j"]].to_numpy()
        edge = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1), len(rows)]
        ids, size, asking, linked = (rows[c].to_numpy() for c in ("id", "size", "asking", "linked"))
        lists, found = rows["apart"].to_list(), []
        asking = asking & _may_link(ids, size.astype(np.int64), lists, edge, percent)
        columns = ids, size, asking, linked
        for a, b in zip(edge, edge[1:]):
            if asking[a:b].any():
                found += _links_in_block(*(c[a:b] for c in columns), lists[a:b], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return find


@keeps_result
def similar_links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets of ``percent`` Jaccard similarity or more met under a common centre.

    ``candidates`` has ``centre, id``; ``sets`` has ``id`` and the distinct
    ``items`` (64-bit hashes) of each.
    """
    own = sets.select("id", F.col("items").alias("own"))
    centre = sets.select(F.col("id").alias("centre"), F.col("items").alias("middle"))
    apart = F.concat(F.array_except("middle", "own"), F.array_except("own", "middle"))
    compared = candidates.join(own, "id").join(centre, "centre").select(
        "centre", "id", F.size("own").alias("size"), F.size("middle").alias("centre_size"), apart.alias("apart"))
    linked = _similar(F.col("size"), F.col("centre_size"), F.size("apart"), percent)
    stars = saved(compared.withColumn("linked", linked), "compared")

    left = stars.groupBy("centre").agg(F.count("id").alias("members"), F.count_if(~F.col("linked")).alias("open"))
    left = left.filter("open > 0 and members > 1")
    rows = stars.join(left, "centre")
    member_blocks, open_blocks = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("members", "open"))
    # Each unsettled member asks in every block of members; a member listens in each block of askers.
    asking = rows.filter(~F.col("linked")).select(
        "centre", "id", "size", "apart", "linked", F.lit(True).alias("asking"),
        F.explode(F.sequence(F.lit(0), member_blocks - 1)).alias("i"), F.pmod(F.xxhash64("id"), open_blocks).alias("j"))
    there = rows.select(
        "centre", "id", "size", "apart", "linked", F.lit(False).alias("asking"),
        F.pmod(F.xxhash64("id"), member_blocks).alias("i"), F.explode(F.sequence(F.lit(0), open_blocks - 1)).alias("j"))
    # Small blocks share a pack; a pack holds about PACK rows, and always whole blocks.
    packs = max(1, stars.count() // PACK)
    packed = asking.union(there).groupBy(F.pmod(F.xxhash64("centre", "i", "j"), F.lit(packs)).alias("pack"))
    more = packed.applyInPandas(_pack_links(percent), "a bigint, b bigint")
    return stars.filter("linked").select(F.col("centre").alias("a"), F.col("id").alias("b")).union(more)


def bands_for(percent: int, rows: int, miss: float = 1e-6) -> int:
    """Bands of ``rows`` hashes each, so that a pair at ``percent`` similarity shares no bucket with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))
