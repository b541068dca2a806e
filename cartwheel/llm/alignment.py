"""Which tokens of one tokenizer stand for which tokens of another, in every text and over the corpus.

Both token rows of a text cover the same bytes. Where a token of each ends at
the same byte, the rows are cut; the tokens between two cuts form a group.

A *fragment* covers any byte range of a text: the tokens that end in it, and
its cuts. What lies before its first cut is an open prefix, what lies after
its last an open suffix; between them are closed groups. Putting neighbouring
fragments in a row closes the group that both hold a part of, and it does not
matter which neighbours are joined first. A long text is therefore split into
byte ranges that are encoded by different tasks, and its fragments are joined
in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.llm import chunks, words
from cartwheel.llm.storage import saved

RANGE_BYTES = 1 << 18
# Texts aligned at once; two token rows, their cuts and links take many times the memory of the text.
BLOCK_BYTES = 2 << 20
# Neighbours joined at once. Three levels join 32,768 ranges, more than the largest string Spark holds (2 GB) has.
FAN_IN, LEVELS = 32, 3
# Id pairs that hold one in so many of all (document, pair) rows, or more, are common; there are no more of them than this.
COMMON = 100_000
ID_BITS = 20
SLICE_TOKENS = 1 << 19
HELD_PAIRS = 1 << 22

INTS = T.ArrayType(T.IntegerType())
FRAGMENT = T.StructType([
    T.StructField("exact", T.BooleanType()), T.StructField("a_ids", INTS), T.StructField("b_ids", INTS),
    T.StructField("a_ends", INTS), T.StructField("b_ends", INTS),
])

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
LINKS = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("pairs", "links")]


def _cut_rows(data: np.ndarray, starts: np.ndarray, vocabularies: tuple[chunks.Vocabulary, ...]) -> list[pa.Array]:
    """Both token rows of every text between ``starts``, and their cuts: the columns of :data:`FRAGMENT`."""
    encoded = [chunks.encode_block(data, starts, v) for v in vocabularies]
    exact = encoded[0][2] & encoded[1][2]
    sides = []
    for vocabulary, (ids, own, _) in zip(vocabularies, encoded):
        text = np.repeat(np.arange(len(exact)), np.diff(own))
        before = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])
        keep = exact[text]
        end = before[1:] + (starts[:-1] - before[own[:-1]])[text]
        sides.append((ids[keep], np.concatenate([[0], np.cumsum(keep)])[own], end[keep]))
    columns = [pa.array(exact), *[chunks.list_array(ids, own) for ids, own, _ in sides]]
    for (_, own, ends), (_, _, others) in (sides, sides[::-1]):
        shared = np.zeros(starts[-1] + 1, bool)
        shared[others] = True
        at = np.flatnonzero(shared[ends])
        cuts = np.searchsorted(at, own)
        columns.append(chunks.list_array(at + 1 - np.repeat(own[:-1], np.diff(cuts)), cuts))
    return columns


def _align(texts: pa.Array, vocabularies: tuple[chunks.Vocabulary, ...]) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """Runs ``i, j`` of texts with the columns of :data:`FRAGMENT` and the notation of their groups.

    Both tokenizers start anew at every chunk, so each distinct chunk is aligned once.
    """
    data, offsets = words.text_bytes(texts)
    for i, j in words.blocks(offsets, BLOCK_BYTES):
        of_text, which, distinct = chunks.distinct_chunks(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        exact, *rows = _cut_rows(*words.text_bytes(distinct), vocabularies)
        inexact = np.concatenate([[0], np.cumsum(~exact.to_numpy(zero_copy_only=False)[which])])[of_text]
        exact = np.diff(inexact) == 0
        keep = np.repeat(exact, np.diff(of_text))
        which, of_text = which[keep], np.concatenate([[0], np.cumsum(keep)])[of_text]
        columns = {}
        for side, ids, cuts in (("a", rows[0], rows[2]), ("b", rows[1], rows[3])):
            size, n_cuts = ids.value_lengths().to_numpy().astype(np.int64), cuts.value_lengths().to_numpy().astype(np.int64)
            own, own_ends = chunks.gather(ids.flatten().to_numpy(), np.cumsum(size) - size, size, which)
            before = np.concatenate([[0], own_ends])
            ends, cut_ends = chunks.gather(cuts.flatten().to_numpy(), np.cumsum(n_cuts) - n_cuts, n_cuts, which)
            first = np.repeat(before[of_text[:-1]], np.diff(of_text))  # ids before the text that a chunk is in
            ends = ends + np.repeat(before[:-1] - first, n_cuts[which])
            columns[f"{side}_ids"] = chunks.list_array(own, before[of_text])
            columns[f"{side}_ends"] = chunks.list_array(ends, np.concatenate([[0], cut_ends])[of_text])
        notation = pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), _notation(*rows).take(pa.array(which)))
        yield i, j, [pa.array(exact), *[columns[c] for c in FRAGMENT.names[1:]], pc.binary_join(notation, ";")]


def _within(fragment: list[pa.Array], first: int, last: int, vocabularies: tuple[chunks.Vocabulary, ...]) -> list[pa.Array]:
    """What a fragment has after byte ``first`` and up to byte ``last``: tokens and cuts by where they end."""
    exact, a_ids, b_ids, a_ends, b_ends = fragment
    columns = {"exact": exact}
    for side, ids, cuts, vocabulary in (("a", a_ids, a_ends, vocabularies[0]), ("b", b_ids, b_ends, vocabularies[1])):
        ids, cuts = ids.flatten().to_numpy(), cuts.flatten().to_numpy()
        ends = np.cumsum(vocabulary.sizes[ids])
        i, j = np.searchsorted(ends, [first, last], "right")
        for name, values in ((f"{side}_ids", ids[i:j]), (f"{side}_ends", cuts[(cuts > i) & (cuts <= j)] - i)):
            columns[name] = chunks.list_array(values, np.array([0, len(values)]))
    return [columns[c] for c in FRAGMENT.names]


def _byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """``text`` in ranges of ``size`` bytes: each with the words it cuts through, and its first and last byte in that.

    A range that would begin over ``size`` bytes after the last place between
    words goes with the one before it, so no run is encoded more than twice.
    """
    data = text.encode()
    breaks = np.concatenate([[0], np.flatnonzero(chunks.chunk_breaks(np.frombuffer(data, np.uint8))), [len(data)]])
    edges = np.arange(0, len(data), size)
    edges = edges[edges - breaks[np.searchsorted(breaks, edges, "right") - 1] < size]
    low = breaks[np.searchsorted(breaks, edges, "right") - 1].tolist()
    ends = np.append(edges[1:], len(data))
    high = breaks[np.searchsorted(breaks, ends)].tolist()
    return [(data[a:b].decode(), first - a, last - a) for a, b, first, last in zip(low, high, edges.tolist(), ends.tolist())]


def join_fragments(parts: pa.Table) -> pa.Table:
    """Neighbouring fragments, in order, as one: tokens and cuts in a row, cuts counted from the start of the whole.

    A fragment that is not exact makes the whole empty and not exact.
    """
    exact = pc.all(parts.column("exact")).as_py()
    columns = {"exact": pa.array([exact])}
    for side in "ab":
        ids, ends = (parts.column(f"{side}_{c}").combine_chunks() for c in ("ids", "ends"))
        size, cuts = ids.value_lengths().to_numpy(), ends.value_lengths().to_numpy()
        whole = ids.flatten().to_numpy(), ends.flatten().to_numpy() + np.repeat(np.cumsum(size) - size, cuts)
        for name, values in zip((f"{side}_ids", f"{side}_ends"), whole):
            columns[name] = chunks.list_array(values if exact else values[:0], np.array([0, len(values) if exact else 0]))
    return pa.table(columns).select(FRAGMENT.names)


def _notation(a_ids: pa.Array, b_ids: pa.Array, a_ends: pa.Array, b_ends: pa.Array) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""
    sides = []
    for ids, ends in ((a_ids, a_ends), (b_ids, b_ends)):
        sizes = ids.value_lengths().to_numpy()
        bounds = ends.flatten().to_numpy() + np.repeat(np.cumsum(sizes) - sizes, ends.value_lengths().to_numpy())
        bounds = pa.array(np.concatenate([[0], bounds]), pa.int32())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(bounds, ids.flatten().cast(pa.string())), ","))
    texts = np.concatenate([[0], np.cumsum(a_ends.value_lengths().to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pc.binary_join_element_wise(*sides, "|")), ";")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of texts with a bounded number of tokens; a longer text is a run of its own."""
    total = np.concatenate([[0], np.cumsum(batch.column("a_ids").value_lengths().to_numpy())])
    for i, j in words.blocks(total, SLICE_TOKENS):
        yield batch.slice(i, j - i)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))


def _linked_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct id pairs linked in each text of a batch: text, pair (as one number) and links, in order."""
    sides, text = [], None
    for side in "ab":
        ids, ends = batch.column(f"{side}_ids"), batch.column(f"{side}_ends")
        text = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
        size = ids.value_lengths().to_numpy()
        bounds = ends.flatten().to_numpy() + (np.cumsum(size) - size)[text]
        group = np.repeat(np.arange(len(bounds)), np.diff(bounds, prepend=0))
        found, times = _distinct(group << ID_BITS | ids.flatten().to_numpy())
        sides.append((found >> ID_BITS, found & (1 << ID_BITS) - 1, times))
    (a_group, a, a_times), (b_group, b, b_times) = sides
    begin = np.searchsorted(b_group, np.arange(len(text) + 1))
    partners = np.diff(begin)[a_group]
    one = np.repeat(np.arange(len(a)), partners)
    other = np.arange(len(one)) - np.repeat(np.cumsum(partners) - partners - begin[a_group], partners)
    keys, links = (text[a_group[one]] << ID_BITS | a[one]) << ID_BITS | b[other], a_times[one] * b_times[other]
    distinct, times = _distinct(keys)
    repeated = np.flatnonzero(links > 1)  # an id that a group holds more than once
    np.add.at(times, np.searchsorted(distinct, keys[repeated]), links[repeated] - 1)
    return distinct >> 2 * ID_BITS, distinct & (1 << 2 * ID_BITS) - 1, times


def _links(rows: list[pa.Array]) -> list[pa.Array]:
    """The columns :data:`COUNTS` and :data:`LINKS` of texts, from their token rows and cuts."""
    out = []
    for batch in _slices(pa.RecordBatch.from_arrays(rows, names=FRAGMENT.names[1:])):
        text, pair, links = _linked_pairs(batch)
        counts = [batch.column(c).value_lengths().cast(pa.int64()) for c in ("a_ids", "b_ids", "a_ends")]
        out.append([*counts, pa.array(np.bincount(text, links, batch.num_rows).astype(np.int64)), *_as_lists(text, batch.num_rows, pair, links)])
    return [pa.chunked_array(c).combine_chunks() for c in zip(*out)]


def _as_lists(text: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.Array]:
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(c, pa.int64())) for c in columns]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per document: ``doc_id``, its token ``groups`` as text, their numbers, and the linked ``pairs`` of ids.

    ``byte_tokenizer`` (a) is a byte-level vocabulary, ``piece_tokenizer`` (b)
    a piece model; both encode the text after a space, with strings of special
    tokens as plain text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: all ids of
    both in order. ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups.
    Every token is linked with all tokens of the other side in its group;
    ``pairs`` has each distinct linked pair as ``a * 2 ** 20 + b``, ``links``
    how often it is linked, ``n_links`` the sum. A text that is null or empty,
    or that either tokenizer changes, has no tokens and no groups.

    Texts of over ``range_bytes`` are encoded in ranges of that size by
    different tasks. Ids are below 2 ** 20. Repeated rows each give a row;
    other columns are ignored.
    """
    key = T.StructType([docs.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("part", T.IntegerType())])
    ranges = T.StructType([*key, T.StructField("text", T.StringType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
    fragment = T.StructType([*key, *FRAGMENT])
    counts = [T.StructField(c, T.LongType()) for c in COUNTS]
    result = T.StructType([docs.schema["doc_id"], T.StructField("groups", T.StringType()), *counts, *LINKS])

    load = lambda: (chunks.load(byte_tokenizer), chunks.load(piece_tokenizer))

    def align(batches):
        for batch in batches:
            size = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)])
            for low, high in words.blocks(size, BLOCK_BYTES):
                text = pc.fill_null(batch.column("text")[low:high], "")
                text = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise("", text, " "))
                for i, j, (_, *rows, groups) in _align(text, load()):
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low + i : low + j], groups, *_links(rows)], names=result.names)

    def cut(batches):
        for batch in batches:
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                for part, found in enumerate(_byte_ranges(f" {text}", range_bytes)):
                    yield pa.RecordBatch.from_pylist([dict(zip(ranges.names, (doc_id, row, part, *found)))], to_arrow_schema(ranges))

    def encode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                _, _, (*columns, _) = next(_align(row.column("text"), load()))
                columns = _within(columns, row.column("first")[0].as_py(), row.column("last")[0].as_py(), load())
                yield pa.RecordBatch.from_arrays([*row.select(key.names).columns, *columns], names=fragment.names)

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        return pa.table([*parts.select(key.names).slice(0, 1).columns, *join_fragments(parts).columns], names=fragment.names)

    def finish(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                rows = row.select(FRAGMENT.names[1:]).columns
                yield pa.RecordBatch.from_arrays([row.column("doc_id"), _notation(*rows), *_links(rows)], names=result.names)

    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    pieces = saved(docs.filter(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, ranges), "byte-ranges")
    parts = pieces.repartition("row", "part").mapInArrow(encode, fragment)
    for level in range(LEVELS):
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN_IN ** (level + 1)).alias("whole")).applyInArrow(join, fragment)
    return docs.filter(~long).mapInArrow(align, result).unionByName(parts.mapInArrow(finish, result))


def _count_pairs(batches):
    """Of how many texts each pair is linked in, added up over many texts before it leaves the task."""
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _distinct(np.concatenate(found))], names=["pair", "n"])

    held = [np.zeros(0, np.int64)]
    for batch in batches:
        held.append(batch.column("pairs").flatten().to_numpy())
        if sum(map(len, held)) > HELD_PAIRS:
            yield counted(held)
            held = held[:1]
    yield counted(held)


def link_statistics(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are in the corpus, for rows of :func:`align_tokenizers`.

    The count of an id pair is the number of texts that link it. ``n_best``
    counts the links with the highest count of their first id, ties included;
    ``count_sum`` adds up the counts of all links. Both replace the columns
    ``pairs`` and ``links``; all other columns are kept.

    Common pairs are looked up in a table sent to every task: those that hold
    one in :data:`COMMON` of all (text, pair) rows or more, of which there can
    be no more than that. The others, none of them hot, are joined by a shuffle.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "links", "n_best", "count_sum")]
    texts = saved(aligned.select(*others, F.monotonically_increasing_id().alias("_row"), "pairs", "links"), "linked-pairs")
    sums = [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")]
    scored = T.StructType([*texts.schema.fields[:-2], *sums, *LINKS])
    counts = saved(texts.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first_id = F.shiftright("pair", ID_BITS).alias("a")
    most = F.broadcast(counts.groupBy(first_id).agg(F.max("n").alias("most")))  # a row for each id of a vocabulary
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = counts.withColumn("a", first_id).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    is_common = F.col("n") * COMMON >= total
    common = counts.filter(is_common).toArrow().sort_by("pair")
    known, known_n, known_best = (np.append(common.column(c).to_numpy(), -1) for c in ("pair", "n", "best"))

    def score(batches):
        for batch in batches:
            size = batch.column("pairs").value_lengths().to_numpy()
            text = np.repeat(np.arange(batch.num_rows), size)
            pair, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
            at = np.searchsorted(known[:-1], pair)
            found = known[at] == pair
            sums = [np.bincount(text[found], (links * of[at])[found], batch.num_rows).astype(np.int64) for of in (known_best, known_n)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *map(pa.array, sums), *_as_lists(text[~found], batch.num_rows, pair[~found], links[~found])], names=scored.names)

    texts = saved(texts.mapInArrow(score, scored), "scored")
    rare = texts.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("_row", "x.links", F.col("x.pairs").alias("pair"))
    rare = rare.join(counts.filter(~is_common), "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"), F.sum(F.col("links") * F.col("n")).alias("_sum"))
    more = {"n_best": "_best", "count_sum": "_sum"}
    return texts.join(rare, "_row", "left").select(
        *others, *[(F.col(c) + F.coalesce(own, F.lit(0))).alias(c) for c, own in more.items()])
