"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cartwheel.llm import words

# Largest share of a text's word characters that may lie in repeats of an
# n-gram of this many words, and in repeated lines.
NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
LINE_LIMIT = 0.25
MIN_WORDS = 50

COLUMNS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint",
    "base_failed": "boolean", "kept": "boolean", "dup_line_share": "double", "dup_ngram_share": "double",
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that a document holds twice or more: all of them, and all but each key's first."""
    own = words.mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again = order[1:][same]
    return np.union1d(again, order[:-1][same]), again


def _covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the ``n`` words from each given position on."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, np.minimum(at + n, size), -1)
    return np.cumsum(edge)[:size] > 0


def measure(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The values of :data:`COLUMNS` for each text of a block."""
    n = len(starts) - 1
    begin, end, doc = words.spans(words.SPACE[data], starts)
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    size = chars[end] - chars[begin]
    total = lambda of, mask=slice(None): np.bincount(doc[mask], None if of is None else of[mask], n).astype(np.int64)
    n_words, word_chars = total(None), total(size)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    n_symbols = symbols[starts[1:]] - symbols[starts[:-1]]

    line_begin, line_end, line_doc = words.spans(data == 10, starts)
    in_line = np.searchsorted(line_begin, begin, "right") - 1
    filled = np.flatnonzero(np.bincount(in_line, minlength=len(line_begin)))
    line_chars = np.bincount(in_line, size, len(line_begin))[filled]
    _, again = _repeats(words.span_hashes(data, line_begin[filled], line_end[filled]), line_doc[filled])
    n_dup_lines = np.bincount(line_doc[filled][again], minlength=n)
    line_share = np.bincount(line_doc[filled][again], line_chars[again], n) / np.maximum(word_chars, 1)

    h = words.span_hashes(data, begin, end)
    place = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
    grams = words.ngram_hashes(h, 3)
    both, _ = _repeats(grams[place], doc[place])
    twice = place[both]
    n_repeat = total(None, _covered(twice, 3, len(h)))

    worst, limit_broken = np.zeros(n), line_share > LINE_LIMIT
    for k in range(4, max(NGRAM_LIMITS) + 1):
        # A repeated k-gram begins with a repeated (k-1)-gram, and so does its second word.
        twice = twice[np.isin(twice + 1, twice, assume_unique=True)]
        if not len(twice):
            break
        gram = np.full(len(twice), k, np.uint64)
        for i in range(k):
            gram = words.mix(gram * np.uint64(31) + h[twice + i])
        both, again = _repeats(gram, doc[twice])
        if k in NGRAM_LIMITS:
            share = total(size, _covered(twice[again], k, len(h))) / np.maximum(word_chars, 1)
            worst = np.maximum(worst, share)
            limit_broken |= share > NGRAM_LIMITS[k]
        twice = twice[both]
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat, failed, ~failed & ~limit_broken, line_share, worst]


def _measured(column: pa.Array) -> list[pa.Array]:
    data, offsets = words.text_bytes(column)
    parts = [measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in words.blocks(offsets)]
    return [pa.array(np.concatenate(c)) for c in zip(*parts)]


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and :data:`COLUMNS`.

    Words are runs of bytes other than ASCII white space. ``base_failed``
    holds for texts under 50 words or with over half their words in repeated
    3-word windows. ``kept`` also asks that the characters in repeats (all
    occurrences but the first) of longer n-grams and of lines stay under
    :data:`NGRAM_LIMITS` and :data:`LINE_LIMIT`. A null text counts as empty
    and fails. Repeated rows each give a row; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(", ".join(f"{k} {v}" for k, v in COLUMNS.items()))])

    def report(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_measured(batch.column("text"))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(report, schema)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents, all columns as they are, whose ``kept`` in :func:`repetition_report` is true."""

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(_measured(batch.column("text"))[list(COLUMNS).index("kept")])

    return docs.mapInArrow(keep, docs.schema)
