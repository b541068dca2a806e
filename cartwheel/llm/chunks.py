"""Token ids of whole texts from public BPE vocabularies, each distinct chunk of a block of texts encoded once.

The tokenizers meant here never merge across certain places, such as a space
that follows a printable ASCII character. Texts are cut there. Few of the
chunks are distinct, so encoding each distinct chunk once and looking up the
rest gives the ids of all texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cartwheel.llm.word_bpe import byte_symbols

# How texts are split before bytes are merged: contractions, letters, numbers and other signs, each with the space before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 6 << 20

SHOWN, LETTER, SIGN = np.zeros((3, 256), bool)
SHOWN[33:127] = True
LETTER[[*range(65, 91), *range(97, 123)]] = True
SIGN[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = True  # an apostrophe may go with the letters after it

# Words of these letters are never split before bytes are merged.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
WORDS_A_CALL = 500

# Gives the ids of all chunks in any order, and where each chunk's begin and how many they are.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]
_loaded: dict[str, Vocabulary] = {}


class Vocabulary:
    """``encode`` gives the ids of chunks, ``pieces`` the bytes of each id.

    A byte-level vocabulary never changes a text, and never merges letters with signs.
    """

    def __init__(self, pieces: list[bytes], encoder: Callable[[], Encoder], byte_level: bool):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.byte_level = byte_level
        self._encoder = encoder

    @cached_property
    def encode(self) -> Encoder:
        return self._encoder()

    def text_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ``ids`` in a row, and where each id's end."""
        return gather(self.bytes, np.cumsum(self.sizes) - self.sizes, self.sizes, ids)


def _merged_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that ``token`` is merged from: its bytes merged by all ranks below its own."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            raise ValueError(f"no merge of lower rank leads to token {ranks[token]}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(size.sum())), size


def _library_encoder(tokenizer: Tokenizer, sizes: np.ndarray) -> Encoder:
    """Byte-level encoding. Words need no splitting, so many of them go into one call; the bytes of the ids tell them apart."""
    merges, symbols = Tokenizer(tokenizer.model), dict(enumerate(byte_symbols()))
    merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_word = np.fromiter((WORD.fullmatch(c) is not None for c in chunks), bool, len(chunks))
        words = [c.encode() for c, w in zip(chunks, is_word) if w]
        calls = [b"\n".join(words[k : k + WORDS_A_CALL]).decode("latin-1").translate(symbols | {10: "\n"}) for k in range(0, len(words), WORDS_A_CALL)]
        word_ids, _ = _in_a_row([e.ids for e in merges.encode_batch_fast(calls, add_special_tokens=False)])
        ends = np.searchsorted(np.cumsum(sizes[word_ids]), np.cumsum([len(w) for w in words])) + 1
        other_ids, other_size = _in_a_row(
            [e.ids for e in tokenizer.encode_batch_fast([c for c, w in zip(chunks, is_word) if not w], add_special_tokens=False)])
        size = np.empty(len(chunks), np.int64)
        size[is_word], size[~is_word] = np.diff(ends, prepend=0), other_size
        order = np.concatenate([np.flatnonzero(is_word), np.flatnonzero(~is_word)])
        start = np.empty(len(chunks), np.int64)
        start[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate([word_ids, other_ids]), start, size

    return encode


def _from_ranks(path: str) -> Vocabulary:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    order = sorted(ranks, key=ranks.get)

    def encoder() -> Encoder:
        symbols = byte_symbols()
        shown = lambda token: "".join(symbols[b] for b in token)
        merges = [tuple(map(shown, _merged_pair(t, ranks))) for t in order if len(t) > 1]
        tokenizer = Tokenizer(models.BPE({shown(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return _library_encoder(tokenizer, np.array([len(t) for t in order]))

    return Vocabulary(order, encoder, byte_level=True)


def _from_byte_level_file(path: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are plain text
    byte_of = {s: b for b, s in enumerate(byte_symbols())}
    pieces = [bytes(byte_of[s] for s in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    return Vocabulary(pieces, lambda: _library_encoder(tokenizer, np.array([len(p) for p in pieces])), byte_level=True)


def _from_piece_model(path: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.vocab_size())
    ]
    space = [model.piece_to_id("▁")]

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The model puts a space before what it encodes, unless that is empty, so a chunk leaves its own out.
        found = model.encode([c[1:] for c in chunks], num_threads=1)
        ids, size = _in_a_row([space if c == " " else f for c, f in zip(chunks, found)])
        return ids, np.cumsum(size) - size, size

    return Vocabulary(pieces, lambda: encode, byte_level=False)


def load(path: str) -> Vocabulary:
    """The vocabulary of a ``.tiktoken``, ``.json`` (byte-level) or ``.model`` file, loaded once in each Python process."""
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
        kinds = {".tiktoken": _from_ranks, ".json": _from_byte_level_file, ".model": _from_piece_model}
        _loaded[path] = kinds[os.path.splitext(path)[1]](path)
    return _loaded[path]


def chunk_breaks(data: np.ndarray, letters_and_signs: bool = False) -> np.ndarray:
    """Marks the spaces that follow a printable ASCII character and, on request, the places where letters and signs meet."""
    before, here = data[:-1], data[1:]
    marks = np.zeros(len(data), bool)
    marks[1:] = (here == 32) & SHOWN[before]
    if letters_and_signs:
        marks[1:] |= (LETTER[before] & SIGN[here]) | (SIGN[before] & LETTER[here])
    return marks


def distinct_chunks(data: np.ndarray, starts: np.ndarray, letters_and_signs: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The chunks of the texts between ``starts``: where each text's begin, which one each is, and the distinct ones."""
    marks = np.append(chunk_breaks(data, letters_and_signs), True)
    marks[starts] = True
    cuts = np.flatnonzero(marks)
    column = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    coded = column.dictionary_encode()
    return np.searchsorted(cuts, starts), coded.indices.to_numpy(), coded.dictionary


def encode_block(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the texts between ``starts`` in a row, where each text's begin, and whether they hold exactly the text's bytes."""
    of_text, which, distinct = distinct_chunks(data, starts, vocabulary.byte_level)
    ids, ends = gather(*vocabulary.encode(distinct.to_numpy(zero_copy_only=False).tolist()), which)
    id_starts = np.concatenate([[0], ends])[of_text]
    if vocabulary.byte_level:
        return ids, id_starts, np.ones(len(starts) - 1, bool)
    got, ends = vocabulary.text_bytes(ids)
    got_starts = np.concatenate([[0], ends])[id_starts]
    exact = np.diff(got_starts) == np.diff(starts)
    same = np.flatnonzero(exact)
    size = np.diff(starts)
    differs = gather(data, starts[:-1], size, same)[0] != gather(got, got_starts[:-1], size, same)[0]
    exact[same] = np.diff(np.concatenate([[0], np.cumsum(differs)])[np.concatenate([[0], np.cumsum(size[same])])]) == 0
    return ids, id_starts, exact


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` named by ``which``, one after the other, and where each ends."""
    sizes = size[which]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(start[which] - ends + sizes, sizes) + np.arange(total)], ends


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
