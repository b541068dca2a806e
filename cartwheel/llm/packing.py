"""Packing of documents into fixed-length training sequences along a space-filling curve.

Neighbours on a Hilbert curve through a small projection of the documents'
hashed token vectors use similar words, so a sequence holds related texts. The
documents are laid end to end along the curve and cut every ``length`` tokens;
only the last sequence is not full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.ordering import running_total
from cartwheel.llm.storage import saved
from cartwheel.llm.word_bpe import encoded_blocks

BUCKETS, DIMENSIONS, BITS = 64, 3, 10


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of every point, given as one column of ``bits``-bit integers per dimension."""
    x = [c.astype(np.int64) for c in points.T]
    level = 1 << (bits - 1)
    while level > 1:  # undo the rotations and reflections of each level
        for c in x:
            far = (c & level) != 0
            swap = np.where(far, 0, (x[0] ^ c) & (level - 1))
            x[0] ^= np.where(far, level - 1, swap)
            c ^= swap
        level >>= 1
    for a, b in zip(x, x[1:]):
        b ^= a
    flip, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    key = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for c in x:
            key = key << 1 | ((c ^ flip) >> b & 1)
    return key


def curve_places(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hilbert key of every document from its token ids: hashed signed counts, projected to few dimensions."""
    random = np.random.default_rng(5)
    bucket, sign = random.integers(0, BUCKETS, 1 << 16), random.choice([-1.0, 1.0], 1 << 16)
    doc = np.repeat(np.arange(len(counts)), counts)
    vectors = np.bincount(doc * BUCKETS + bucket[ids], sign[ids], len(counts) * BUCKETS).reshape(-1, BUCKETS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    spread = vectors @ random.normal(size=(BUCKETS, DIMENSIONS))
    return hilbert_key(np.minimum((1 << BITS) / (1 + np.exp(-1.7 * spread)), (1 << BITS) - 1), BITS)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of ``length`` tokens from all documents, each followed by ``end_id``.

    One row per piece of a document: ``doc_id, start`` (the document's tokens
    before the piece), ``n_tokens, ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens, sequence_id, offset`` (the piece's place in its
    sequence). Every token lies in exactly one piece. A null or empty text is
    just its end token. Repeated rows are packed each; copies of one text stay
    neighbours but are ordered by a hash, so they spread over tasks. Columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    coded_schema = T.StructType([
        T.StructField("row", T.LongType()), docs.schema["doc_id"], T.StructField("place", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def code(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, ids, counts, _ in encoded_blocks(batch.column("text"), tokenizer):
                ends = np.cumsum(counts)
                stored = [ids[e - n : e].tobytes() + end_id.to_bytes(2, "little") for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + j - i)), batch.column("doc_id")[i:j], pa.array(curve_places(ids, counts)),
                    pa.array(counts + 1), pa.array(stored, pa.binary())], names=coded_schema.names)
                row += j - i

    coded = saved(docs.select("doc_id", "text").mapInArrow(code, coded_schema), "token-ids")
    order = coded.select("row", "doc_tokens", "place", F.xxhash64("row").alias("spread"))
    placed = running_total(order, ["place", "spread", "row"], "doc_tokens", "at").select("row", "at")

    piece_schema = T.StructType([
        docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("start", "n_tokens")),
        T.StructField("ids", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")),
    ])

    def cut(batches):
        for batch in batches:
            at, n = (batch.column(c).to_numpy() for c in ("at", "doc_tokens"))
            pieces = (at + n - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            sequence = at[doc] // length + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length - at[doc], 0)
            end = np.minimum((sequence + 1) * length - at[doc], n[doc])
            stored = batch.column("ids")
            whole = [np.frombuffer(b.as_py(), "<u2").astype("<u4") for b in stored]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(end - start),
                pa.array([whole[d][a:b].tobytes() for d, a, b in zip(doc, start, end)], pa.binary()),
                pa.array(n[doc]), pa.array(sequence), pa.array(at[doc] + start - sequence * length)], names=piece_schema.names)

    return coded.join(placed, "row").select("doc_id", "doc_tokens", "ids", "at").mapInArrow(cut, piece_schema)
