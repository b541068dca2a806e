"""Token ids and token counts at every prefix of a text, for a word-level BPE tokenizer.

The vocabularies meant here normalise a text (NFC, lower case, white space
dropped), split it into words, numbers and punctuation, and apply byte-level
merges within each piece, whose last symbol carries an end-of-word mark. White
space therefore separates a text into chunks that are encoded independently.

The count at a prefix of a text is the count where its last piece begins plus
the count of the part of that piece, taken as it would be encoded were the
text cut there. Parts of pieces recur all the time, so their counts are kept.

Plain pieces (ASCII and Latin-1 letters, digits, punctuation) are looked up,
and merged when new, for a whole block of texts at once in numpy. Any other
chunk is solved alone, by dynamic programming over its prefixes: a BPE
encoding is valid exactly when each pair of neighbouring tokens is, so the
encoding of a prefix is that of a shorter prefix plus one token that goes with
its last one. Its cost grows with the chunk's length, not with its square.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex

from cartwheel.llm import words

CACHE_CHUNKS = 200_000
CACHE_PIECES = 3_000_000
_loaded: dict[str, WordBpe] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> WordBpe:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def byte_symbols() -> list[str]:
    """Byte-level BPE writes each byte as one printable character: itself if printable, else from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [chr(hidden.get(b, b)) for b in range(256)]


class WordBpe:
    """Encodes chunks between white space; keeps the results of up to CACHE_CHUNKS chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        self.longest = max(map(len, self.vocab))
        self.symbols = byte_symbols()
        self.fits: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, tuple[bytes, bytes]] = {"": (b"", b"")}

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            pairs = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:])]
            best = min(pairs)
            if best == len(self.rank):
                break
            out, i = [], 0
            while i < len(symbols):
                step = 2 if i < len(pairs) and pairs[i] == best else 1
                out.append("".join(symbols[i : i + step]))
                i += step
            symbols = out
        return symbols

    def _fit(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are what their joined text is encoded as."""
        key = (left, right)
        if key not in self.fits:
            ended = right.endswith(self.end) and right != self.end
            body = right[: -len(self.end)] if ended else right
            symbols = [*left, *body]
            if ended:
                symbols[-1] += self.end
            if len(self.fits) > 4 * CACHE_CHUNKS:
                self.fits.clear()
            self.fits[key] = self._merged(symbols) == [left, right]
        return self.fits[key]

    def _piece(self, piece: str) -> tuple[list[int], list[int]]:
        """Ids of one piece, and its token count at every character prefix."""
        text, cuts = "", []
        for c in piece:
            text += "".join(self.symbols[b] for b in c.encode("utf-8"))
            cuts.append(len(text))
        vocab, fit, end, longest, n = self.vocab, self._fit, self.end, self.longest, len(text)
        last: list[str] = [""]  # of the encoding of each prefix as the inside of a longer piece
        count = [0]
        for i in range(1, n + 1 if cuts else 1):
            for j in range(max(0, i - longest), i):
                token = text[j:i]
                if token in vocab and (j == 0 or fit(last[j], token)):
                    break
            last.append(token)
            count.append(count[j] + 1)
        counts, ids = [], []
        for i in cuts:
            for j in range(max(0, i - longest), i):
                token = text[j:i] + end
                if token in vocab and (j == 0 or fit(last[j], token)):
                    break
            counts.append(count[j] + 1)
        if cuts:
            ids.append(vocab[token])
            while j:
                ids.append(vocab[last[j]])
                j -= len(last[j])
        return ids[::-1], counts

    def _ordinary(self, text: str) -> tuple[list[int], list[int]]:
        """Ids and prefix counts of a chunk without special strings."""
        chars = [c.lower() for c in text]
        lowered = "".join(chars)
        ids: list[int] = []
        counts: list[int] = []
        for m in self.pieces.finditer(lowered):
            piece, base = m.group(), len(ids)
            counts += [base] * (m.start() - len(counts))  # characters that belong to no piece
            got, inner = self._piece(piece)
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # cut short, a contraction is a quote and letters
                inner = [sum(self._piece(p)[1][-1] for p in self.pieces.findall(piece[:k])) for k in range(1, len(piece) + 1)]
            ids += got
            counts += [base + c for c in inner]
        counts += [len(ids)] * (len(lowered) - len(counts))
        if len(lowered) != len(text):  # one character became several: keep the count at its last one
            ends = np.cumsum([len(c) for c in chars]) - 1
            counts = [counts[e] for e in ends]
        return ids, counts

    def chunk(self, text: str) -> tuple[bytes, bytes]:
        """Ids of a chunk as little-endian uint16, and how the count changes with each character, as int8."""
        found = self.chunks.get(text)
        if found is None:
            ids: list[int] = []
            counts: list[int] = []
            parts = self.special_pattern.split(text) if "<" in text else [text]
            for i, part in enumerate(parts):
                base = len(ids)
                if i % 2:
                    before = unicodedata.normalize("NFC", parts[i - 1])
                    inside = self._ordinary(before + part)[1][len(before) : -1]
                    start = counts[-len(before) - 1] if len(counts) > len(before) else 0
                    counts += [start + c for c in inside] + [base + 1]
                    ids.append(self.special[part])
                else:
                    got, inner = self._ordinary(unicodedata.normalize("NFC", part))
                    ids += got
                    counts += [base + c for c in inner]
            found = np.array(ids, "<u2").tobytes(), np.diff(np.array([0, *counts])).astype(np.int8).tobytes()
            if len(self.chunks) >= CACHE_CHUNKS:
                self.chunks = {"": (b"", b"")}
            self.chunks[text] = found
        return found



SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[33:127] = MARK
_KIND[words.SPACE] = SPACE
_KIND[48:58] = DIGIT
_KIND[65:91] = _KIND[97:123] = LETTER
_KIND[[ord("'"), ord("<")]] = OTHER  # may begin a contraction or a special string
_LONGEST_PLAIN = 32


class HashTable:
    """Non-zero 64-bit keys to positions, probed for whole arrays at once."""

    def __init__(self, bits: int = 17):
        self.keys, self.values, self.size = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position kept for each key, -1 where there is none."""
        out, todo, mask = np.full(len(keys), -1), np.arange(len(keys)), len(self.keys) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        while len(todo):
            at = slot[todo]
            there = self.keys[at]
            hit = there == keys[todo]
            out[todo[hit]] = self.values[at[hit]]
            todo = todo[~hit & (there != 0)]
            slot[todo] = (slot[todo] + 1) & mask
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Keep new, distinct keys."""
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            old = self.keys != 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self.keys = np.zeros(1 << int(4 * self.size).bit_length(), np.uint64)
            self.values = np.zeros(len(self.keys), np.int64)
        todo, mask = np.arange(len(keys)), len(self.keys) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        while len(todo):
            at = slot[todo]
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[todo[free]]
            won = self.keys[at] == keys[todo]
            self.values[at[won]] = values[todo[won]]
            todo = todo[~won]
            slot[todo] = (slot[todo] + 1) & mask


def gather(pool: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given runs of ``pool``, one after the other."""
    first = np.cumsum(length) - length
    return pool[np.repeat(begin - first, length) + np.arange(length.sum())]


class BlockEncoder:
    """Encodes blocks of texts, keeping the results of every piece met; with ``prefixes`` also its count at each prefix."""

    def __init__(self, path: str, prefixes: bool = False):
        self.bpe, self.prefixes = load(path), prefixes
        vocab, end = self.bpe.vocab, self.bpe.end
        self.inner = np.array([vocab[c] for c in self.bpe.symbols])
        self.final = np.array([vocab[c + end] for c in self.bpe.symbols])
        pairs = [(vocab[a] << 20 | vocab[b], r, vocab[a + b]) for (a, b), r in self.bpe.rank.items()]
        self.pair, self.rank, self.joined = (np.array(x) for x in zip(*sorted(pairs)))
        self._forget()

    def _forget(self) -> None:
        self.table, self.count = HashTable(), 0
        self.begin, self.length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.pool, self.used = np.zeros(1 << 20, np.uint16), 0
        self.steps_begin, self.steps_length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.steps, self.steps_used = np.zeros(1 << 20, np.int8), 0

    @staticmethod
    def _put(to: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
        if at + len(values) > len(to):
            to = np.concatenate([to, np.zeros(at + len(values) + len(to), to.dtype)])
        to[at : at + len(values)] = values
        return to

    def _merge(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges of the pieces at these spans: their ids in a row, and how many each has."""
        length = end - begin
        owner = np.repeat(np.arange(len(begin)), length)
        text = gather(data, begin, length)
        ids = self.inner[text]
        ids[np.cumsum(length) - 1] = self.final[text[np.cumsum(length) - 1]]
        done_ids, done_owner = [], []
        while len(ids):
            key = ids[:-1] << 20 | ids[1:]
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            known = (self.pair[at] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.rank[at], 1 << 40), 1 << 40)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = best == 1 << 40
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            hit = (rank == best) & ~over
            # Of overlapping pairs in a run like "aaa", the first, third ... are merged.
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            ids[hit] = self.joined[at[hit[:-1]]]
            keep = ~over & ~np.append(False, hit[:-1])
            ids, owner = ids[keep], owner[keep]
        ids, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(begin))

    def _learn(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, plain: np.ndarray, keys: np.ndarray) -> None:
        ids, length = self._merge(data, begin[plain], end[plain])
        steps, steps_length = np.zeros(0, np.int8), np.zeros(plain.sum(), np.int64)
        if self.prefixes and plain.any():
            b, n = begin[plain], (end - begin)[plain]
            owner = np.repeat(np.arange(len(b)), n)
            cut = np.repeat(b, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
            whole = (data[np.minimum(cut, len(data) - 1)] & 0xC0 != 0x80) | (cut == end[plain][owner])  # only between characters
            owner, cut = owner[whole], cut[whole]
            _, new, same = np.unique(words.span_hashes(data, b[owner], cut), return_index=True, return_inverse=True)
            counts = self._merge(data, b[owner[new]], cut[new])[1][same]
            steps = np.diff(counts, prepend=0)
            opens = np.append(True, owner[1:] != owner[:-1])
            steps[opens] = counts[opens]
            steps_length = np.bincount(owner, minlength=len(b))
        rest = [self.bpe.chunk(bytes(data[b:e]).decode("utf-8", "replace")) for b, e in zip(begin[~plain], end[~plain])]
        keys = np.concatenate([keys[plain], keys[~plain]])
        length = np.concatenate([length, [len(r[0]) // 2 for r in rest]]).astype(np.int64)
        ids = np.concatenate([ids, np.frombuffer(b"".join(r[0] for r in rest), "<u2")])
        self.pool = self._put(self.pool, self.used, ids.astype(np.uint16))
        self.begin = self._put(self.begin, self.count, self.used + np.cumsum(length) - length)
        self.length = self._put(self.length, self.count, length)
        if self.prefixes:
            steps_length = np.concatenate([steps_length, [len(r[1]) for r in rest]]).astype(np.int64)
            steps = np.concatenate([steps, np.frombuffer(b"".join(r[1] for r in rest), np.int8)])
            self.steps = self._put(self.steps, self.steps_used, steps.astype(np.int8))
            self.steps_begin = self._put(self.steps_begin, self.count, self.steps_used + np.cumsum(steps_length) - steps_length)
            self.steps_length = self._put(self.steps_length, self.count, steps_length)
            self.steps_used += len(steps)
        self.table.add(keys, self.count + np.arange(len(keys)))
        self.count += len(keys)
        self.used += len(ids)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Ids of all texts in a row, how many each text has, and each text's prefix steps if asked for.

        ``data`` holds the texts' UTF-8 bytes, which begin at ``starts`` (one more than texts).
        """
        n = len(starts) - 1
        kind = _KIND[data]
        data = words.LOWER_ASCII[data]
        pair = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # Latin-1 letters
        kind[pair] = kind[pair + 1] = LETTER
        capital = pair[data[pair + 1] < 0x9F] + 1
        data[capital] += 0x20
        space = kind == SPACE
        cb, ce, cdoc = words.spans(space, starts)
        if not len(cb):
            return np.zeros(0, np.uint16), np.zeros(n, np.int64), [bytes(int(k)) for k in np.diff(starts)] if self.prefixes else []
        odd = np.add.reduceat((kind == OTHER).astype(np.int64), cb, dtype=np.int64) if len(cb) else np.zeros(0)
        odd = np.array(odd) > 0
        # In a plain chunk a piece ends where the kind changes and after each digit; an odd chunk is one unit.
        new = np.zeros(len(data), bool)
        new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        if odd.any():
            new[gather(np.arange(len(data)), cb[odd], (ce - cb)[odd])] = False
        new[cb] = True
        begin = np.flatnonzero(new & ~space)
        chunk = np.searchsorted(cb, begin, "right") - 1
        end = np.minimum(np.append(begin[1:], len(data)), ce[chunk])
        plain = ~odd[chunk] & (end - begin <= _LONGEST_PLAIN)
        keys = words.span_hashes(data, begin, end) | np.uint64(1)
        if self.count > CACHE_PIECES:
            self._forget()
        at = self.table.find(keys)
        miss = np.flatnonzero(at < 0)
        if len(miss):
            miss = miss[np.unique(keys[miss], return_index=True)[1]]
            self._learn(data, begin[miss], end[miss], plain[miss], keys[miss])
            at = self.table.find(keys)
        length = self.length[at]
        ids = gather(self.pool, self.begin[at], length)
        owner = cdoc[chunk]
        counts = np.bincount(owner, length, n).astype(np.int64)
        if not self.prefixes:
            return ids, counts, []
        # White space between units leaves the count as it is.
        last = np.append(owner[1:] != owner[:-1], True)
        gap = begin - np.where(np.append(True, last[:-1]), starts[owner], np.append(0, end[:-1]))
        inner = self.steps_length[at]
        tail = np.where(last, starts[owner + 1] - end, 0)
        size = gap + inner + tail
        steps = np.zeros(size.sum(), np.int8)
        first = np.cumsum(size) - size + gap
        steps[np.repeat(first - (np.cumsum(inner) - inner), inner) + np.arange(inner.sum())] = gather(self.steps, self.steps_begin[at], inner)
        total = np.bincount(owner, size, n).astype(np.int64)
        empty = np.bincount(owner, minlength=n) == 0
        ends = np.cumsum(total)
        return ids, counts, [bytes(int(starts[i + 1] - starts[i])) if empty[i] else steps[ends[i] - total[i] : ends[i]].tobytes() for i in range(n)]


_encoders: dict[tuple[str, bool], BlockEncoder] = {}


def encoder(path: str, prefixes: bool = False) -> BlockEncoder:
    """The block encoder of a tokenizer file, made once in each Python process."""
    if (path, prefixes) not in _encoders:
        _encoders[path, prefixes] = BlockEncoder(path, prefixes)
    return _encoders[path, prefixes]


def encoded_blocks(column: pa.Array, path: str, prefixes: bool = False):
    """For each block of an Arrow text column: its first and last text, then what :meth:`BlockEncoder.encode` gives."""
    coder = encoder(path, prefixes)
    data, offsets = words.text_bytes(column)
    for i, j in words.blocks(offsets, words.BLOCK_BYTES // 4):  # encoding holds many 64-bit numbers for each byte
        yield i, j, *coder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
