"""Byte-level BPE: texts to token ids with the characters they begin in, and ids back to texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cartwheel.llm import chunks, words

IDS = T.StructField("ids", T.ArrayType(T.IntegerType(), False))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: ``doc_id``, its token ``ids`` and ``char_starts``, the character that each token begins in.

    ``ranks`` is the file of a byte-level vocabulary. Characters count from 0;
    a character whose bytes are split over several tokens is named by each of
    them. Strings of special tokens are plain text. A null text counts as
    empty and has no tokens. Repeated rows each give a row; other columns are
    ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], IDS, T.StructField("char_starts", T.ArrayType(T.IntegerType(), False))])

    def encode(batches):
        vocabulary = chunks.load(ranks)
        inside = np.array([p[0] & 0xC0 == 0x80 for p in vocabulary.pieces], np.int64)
        begun = np.array([sum(b & 0xC0 != 0x80 for b in p) for p in vocabulary.pieces], np.int64)
        for batch in batches:
            data, offsets = words.text_bytes(batch.column("text"))
            for i, j in words.blocks(offsets, chunks.BLOCK_BYTES):
                ids, starts, _ = chunks.encode_block(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], vocabulary)
                before = np.concatenate([[0], np.cumsum(begun[ids])])
                at = before[:-1] - inside[ids] - np.repeat(before[starts[:-1]], np.diff(starts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], chunks.list_array(ids, starts), chunks.list_array(at, starts)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _whole_characters(data: bytes) -> tuple[bytes, str, bytes]:
    """``data`` as the end of a character that began before it, whole characters, and the start of one that goes on."""
    begin = 0
    while begin < min(3, len(data)) and data[begin] & 0xC0 == 0x80:
        begin += 1
    end = len(data)
    for back in range(1, min(3, end - begin) + 1):
        lead = data[end - back]
        if lead & 0xC0 != 0x80:
            if lead >= 0xC0 and back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                end -= back
            break
    return data[:begin], data[begin:end].decode("utf-8", "replace"), data[end:]


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Per row of ``doc_id, ids``: both, and the ``text`` of the ids between ``cut_start`` and ``cut_end``.

    The ids may be any part of a document. A character that the part cuts
    through is no text yet: its bytes are in ``cut_start`` or ``cut_end``,
    and joining the latter with the next part's ``cut_start`` completes it.
    For whole documents both are empty. Bytes that form no character (ids
    that come from no text) show as U+FFFD. Null ids count as none; other
    columns are ignored.
    """
    new = [T.StructField("cut_start", T.BinaryType()), T.StructField("text", T.StringType()), T.StructField("cut_end", T.BinaryType())]
    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], *new])

    def decode(batches):
        vocabulary = chunks.load(ranks)
        for batch in batches:
            column = batch.column("ids")
            texts = []
            for k in range(0, len(column), 1000):
                part = column[k : k + 1000]
                data, ends = vocabulary.text_bytes(part.flatten().to_numpy())
                counts = part.value_lengths().fill_null(0).to_numpy()
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
                raw = data.tobytes()
                texts += [_whole_characters(raw[a:b]) for a, b in zip(bounds, bounds[1:])]
            parts = zip(*texts) if texts else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), column, *[pa.array(p, t) for p, t in zip(parts, (pa.binary(), pa.string(), pa.binary()))]], names=schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
