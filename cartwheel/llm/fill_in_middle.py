"""Texts rearranged so that a model learns to fill in a missing middle from what surrounds it.

Texts are cut between units: runs of ASCII letters, and every other character
by itself. Each byte of a block of texts gets a class, and a wavelet matrix
over the classes answers how many units or characters lie before any byte; a
cut is found by bisection on these ranks, for all texts of a block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. A unit begins at a byte of the last two.
CHARACTER_GOES_ON, LETTERS_GO_ON, LETTERS_BEGIN, OTHER_CHARACTER = range(4)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WaveletMatrix:
    """How often a class occurs before any place, from one bit vector for each bit of the class codes."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.bits = bits
        self.levels = []
        for k in reversed(range(bits)):
            on = codes >> k & 1 == 1
            packed = np.zeros((len(on) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(on) // 8)] = np.packbits(on, bitorder="little")
            packed = packed.view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((packed, before, len(on) - np.count_nonzero(on)))
            codes = np.concatenate([codes[~on], codes[on]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """Places before ``at`` that hold ``code``."""
        begin, end = np.zeros(1, np.int64), at
        for k, (packed, before, zeros) in zip(reversed(range(self.bits)), self.levels):
            ones = [before[i >> 6] + np.bitwise_count(packed[i >> 6] & (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)) for i in (begin, end)]
            begin, end = [zeros + o if code >> k & 1 else i - o for i, o in zip((begin, end), ones)]
        return end - begin


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; letters do not go on from one text to the next."""
    letter = _LETTER[data]
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[starts[starts < len(data)]] = False
    codes = np.where(letter, np.where(goes_on, LETTERS_GO_ON, LETTERS_BEGIN), OTHER_CHARACTER)
    return np.where(data & 0xC0 == 0x80, CHARACTER_GOES_ON, codes).astype(np.uint8)


class Cuts:
    """Counts of units and characters in the texts of a block, and the places between units."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.begin, self.end = starts[:-1], starts[1:]
        self.matrix = WaveletMatrix(byte_classes(data, starts), 2)
        self.n_units = self._units(self.end) - self._units(self.begin)

    def _units(self, at: np.ndarray) -> np.ndarray:
        return self.matrix.rank(LETTERS_BEGIN, at) + self.matrix.rank(OTHER_CHARACTER, at)

    def characters(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        inside = self.matrix.rank(CHARACTER_GOES_ON, end) - self.matrix.rank(CHARACTER_GOES_ON, begin)
        return end - begin - inside

    def after(self, units: np.ndarray) -> np.ndarray:
        """The byte where each text has had so many ``units``: the last place that has no more of them before it."""
        most = self._units(self.begin) + units
        low, high = self.begin, self.end
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self._units(middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _rearranged(texts: pa.Array, draws: np.ndarray, percent: int, suffix_first_percent: int) -> list[pa.Array]:
    data, offsets = words.text_bytes(texts)
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
    columns = []
    for i, j in words.blocks(offsets):
        block, starts = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        cuts, draw = Cuts(block, starts), draws[i:j]
        places = np.sort(draw[:, :2] % (cuts.n_units[:, None] + 1), axis=1)
        first, second = cuts.after(places[:, 0]), cuts.after(places[:, 1])
        plain = (cuts.n_units == 0) | marked[i:j] | (draw[:, 2] % 100 >= percent)
        form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
        out, raw = [], block.tobytes()
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for kind, a, b, c, d in zip(form.tolist(), cuts.begin.tolist(), first.tolist(), second.tolist(), cuts.end.tolist()):
            if kind == "plain":
                out.append(raw[a:d])
            elif kind == "psm":
                out.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
            else:
                out.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
        columns.append([
            pa.array(cuts.n_units), pa.array(form.tolist(), pa.string()),
            pa.array(cuts.characters(cuts.begin, first), mask=plain), pa.array(cuts.characters(first, second), mask=plain),
            pa.array(out, pa.string()),
        ])
    return [pa.chunked_array(c).combine_chunks() for c in zip(*columns)]


def fill_in_middle(docs: DataFrame, seed: str = "1", percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Per document: ``doc_id, n_units, form, prefix_chars, middle_chars`` and the rearranged ``output``.

    Two cuts between units split a text into prefix, middle and suffix. The
    output marks each part: prefix, suffix, middle in form ``psm``; suffix,
    prefix, middle in form ``spm``, which ``suffix_first_percent`` of the
    rearranged texts take. Cuts and form follow from ``seed`` and ``doc_id``
    alone, so every run gives the same. All but about ``percent`` of the texts
    stay as they are (form ``plain``, the counts of characters null), and so do
    empty texts and those that hold a mark already. A null text counts as
    empty, a null ``doc_id`` as an empty id. Repeated rows each give a row;
    other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType()),
    ])

    def rearrange(batches):
        for batch in batches:
            if batch.num_rows:
                drawn = np.stack([batch.column(f"draw{k}").to_numpy() for k in range(4)], axis=1)
                columns = _rearranged(batch.column("text"), drawn, percent, suffix_first_percent)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=schema.names)

    return docs.select("doc_id", "text", *draws).mapInArrow(rearrange, schema)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    output, form = [F.col(c) if isinstance(c, str) else c for c in (output, form)]
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
