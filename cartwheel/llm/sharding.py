"""Even shards that keep linked documents together.

Large groups of linked documents are placed first, the largest ahead, each
whole in the fullest shard that can take it. Only a group that fits nowhere is
cut, over the shards with most room. Small groups then fill the rest whole.
Documents without links level all shards to the same size, the smaller ones
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.ordering import running_total
from cartwheel.llm.storage import saved

# A group with more than this part of a shard is placed by itself; there are at most shards / LARGE of them.
LARGE = 0.01


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    found = {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [int(found.get(s, 0)) for s in range(shards)]


def _place(sizes: list[int], room: list[float]) -> list[list[tuple[int, float]]]:
    """Shards and bytes there for each group, given from the largest to the smallest; takes them from ``room``."""
    placed = []
    for size in sizes:
        fits = [s for s, r in enumerate(room) if r >= size]
        shards, parts, left = [min(fits, key=lambda s: room[s])] if fits else sorted(range(len(room)), key=lambda s: -room[s]), [], float(size)
        for s in shards:
            part = min(left, room[s])
            if part > 0:
                parts.append((s, part))
                room[s], left = room[s] - part, left - part
        placed.append(parts or [(shards[0], float(size))])
    return placed


def gather(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """``row, size, shard`` for rows ``row, size, link``: groups of one ``link`` stay whole where a shard of ``capacity`` bytes can take them."""
    spark = linked.sparkSession
    groups = saved(linked.groupBy("link").agg(F.sum("size").alias("bytes")), "groups")
    large = groups.filter(F.col("bytes") > LARGE * capacity).orderBy(F.desc("bytes"), "link").collect()
    room = [capacity] * shards
    placed = _place([g["bytes"] for g in large], room)
    link = linked.schema["link"].dataType.simpleString()
    whole = [(g["link"], parts[0][0]) for g, parts in zip(large, placed) if len(parts) == 1]
    cut = [(g["link"], parts) for g, parts in zip(large, placed) if len(parts) > 1]
    small = _fill(groups.filter(F.col("bytes") <= LARGE * capacity).select(F.col("link").alias("row"), F.col("bytes").alias("size")), room)
    # The lists of large groups are short, and their rows many.
    found = linked.join(F.broadcast(spark.createDataFrame(whole, f"link {link}, shard int")), "link").select("row", "size", "shard")
    found = found.union(linked.join(small.select(F.col("row").alias("link"), "shard"), "link").select("row", "size", "shard"))
    if cut:
        ends, labels, at = [], [], 0.0
        for _, parts in cut:
            for shard, part in parts:
                at += part
                ends.append(F.lit(at))
                labels.append(F.lit(shard))
        turns = spark.createDataFrame([(key, turn) for turn, (key, _) in enumerate(cut)], f"link {link}, turn int")
        rows = running_total(linked.join(F.broadcast(turns), "link").select("row", "size", "turn"), ["turn", "row"], "size", "at")
        piece = F.size(F.filter(F.array(*ends[:-1]), lambda e: e <= F.col("at") + F.col("size") / 2))
        found = found.union(rows.select("row", "size", F.get(F.array(*labels), piece).alias("shard")))
    return saved(found, "gathered")


def _fill(rows: DataFrame, room: list[float]) -> DataFrame:
    """Deal rows out in proportion to the room in each shard, exact to about one row."""
    total, whole = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], sum(room) or 1.0
    ends, at = [], 0.0
    for r in room[:-1]:
        at += r * float(total) / whole
        ends.append(F.lit(at))
    placed = running_total(rows.withColumn("spread", F.xxhash64("row")), ["spread", "row"], "size", "at")
    middle = F.col("at") + F.col("size") / 2
    return placed.select("row", "size", F.size(F.filter(F.array(*ends), lambda e: e <= middle)).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document; all shards hold about the same number of bytes.

    ``size`` is the text's UTF-8 bytes plus 1. Documents with equal texts are
    linked; a group that fits no shard is spread over as few as its size and
    the others' allow. ``slot`` numbers the documents of a shard from 0. A
    null text has no bytes and no links. Repeated rows are placed each. Other
    columns are ignored.
    """
    text = F.encode("text", "utf-8")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))).alias("link"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    groups = rows.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("link")
    linked = rows.join(groups, "link").select("row", "size", "link")

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.avg("size"), F.lit(0.0))).first()
    capacity = total[0] / shards
    gathered = gather(linked, shards, capacity)
    single = saved(rows.select("row", "size").join(gathered.select("row"), "row", "left_anti"), "single")
    large, small = single.filter(F.col("size") > total[1]), single.filter(F.col("size") <= total[1])
    loads = _loads(gathered, shards)
    kept_back = small.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] / shards
    first = saved(_fill(large, [max(0.0, capacity - kept_back - load) for load in loads]), "large")
    loads = [a + b for a, b in zip(loads, _loads(first, shards))]
    placed = gathered.union(first).union(_fill(small, [max(0.0, capacity - load) for load in loads])).select("row", "shard")

    one = rows.join(placed, "row").select("row", "doc_id", "size", "text_crc32", "shard", F.lit(1).alias("one"))
    return running_total(saved(one, "shards"), ["row"], "one", "slot", within=["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
