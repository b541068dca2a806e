"""Language of the words and of the whole of a text, by a linear-chain conditional random field.

A word's score for a language sums weights of its affixes, its byte trigrams
and the word itself (the lexicon part); learned transitions make neighbouring
words agree unless the evidence for a switch is strong. Forward-backward gives
each word's distribution over languages within its line, and a document's is
the mean over its words, so a text that switches language is judged by its
larger part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words

FEATURE_BITS = 17
UNDETERMINED = "und"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass
class LanguageModel:
    """Feature weights (one row per hashed feature), transition scores, and the languages of their columns."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def word_features(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word: five per word (the word, its prefixes and suffixes), and trigrams in a row with their word."""
    spans = [(begin, end), *((begin, np.minimum(begin + k, end)) for k in (2, 4)), *((np.maximum(end - k, begin), end) for k in (2, 4))]
    fixed = np.stack([_bucket(words.mix(words.span_hashes(data, b, e) + np.uint64(i))) for i, (b, e) in enumerate(spans)], axis=1)
    count = np.maximum(end - begin - 2, 0)
    owner = np.repeat(np.arange(len(begin)), count)
    at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    d = data.astype(np.uint64)
    return fixed, np.stack([_bucket(words.mix(d[at] << np.uint64(16) | d[at + 1] << np.uint64(8) | d[at + 2])), owner])


def word_scores(features: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Sum of each word's feature weights, per language."""
    fixed, (gram, owner) = features
    scores = weights[fixed[:, 0]]
    for k in range(1, fixed.shape[1]):
        scores = scores + weights[fixed[:, k]]
    if len(owner):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        scores[owner[first]] += np.add.reduceat(weights[gram], first, axis=0)
    return scores


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's distribution over labels, and the expected number of each transition.

    Chains lie one after the other and begin at ``first``; all are walked at once, one step at a time.
    """
    n, k = scores.shape
    length = np.diff(np.append(first, n))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    x = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    move = np.exp(transitions).astype(x.dtype)
    going = np.searchsorted(-length, -np.arange(length[0]), "left")  # chains longer than each step
    ahead, back = np.empty_like(x), np.ones_like(x)
    for t, m in enumerate(going):
        at = first[:m] + t
        now = x[at] if t == 0 else (now[:m] @ move) * x[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    for t in range(len(going) - 2, -1, -1):
        at = first[: going[t + 1]] + t
        now = (x[at + 1] * back[at + 1]) @ move.T
        back[at] = now / now.sum(axis=1, keepdims=True)
    label = ahead * back
    label /= label.sum(axis=1, keepdims=True)
    inner = np.ones(n, bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    right = x[at] * back[at]
    norm = ((ahead[at - 1] @ move) * right).sum(axis=1, keepdims=True)
    return label, move * ((ahead[at - 1] / norm).T @ right)


def fit(lines: list[str], langs: list[str], epochs: int = 4, chain: int = 3, rate: float = 0.3) -> LanguageModel:
    """Learn weights and transitions from lines of known language.

    Every ``chain`` lines form one chain, so that switches of language are seen.
    """
    languages = sorted(set(langs))
    k, step = len(languages), 100 * chain
    weights, transitions = np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k))
    seen, seen_moves = np.full_like(weights, 1e-3), np.full((k, k), 1e-3)
    for _ in range(epochs):
        for i in range(0, len(lines), step):
            column = pa.array(lines[i : i + step])
            data, starts = words.text_bytes(column)
            data = words.LOWER_ASCII[data]
            begin, end, line = words.spans(words.SPACE[data], starts)
            if not len(begin):
                continue
            features = word_features(data, begin, end)
            truth = np.array([languages.index(x) for x in langs[i : i + step]])[line]
            part = line // chain
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            label, moves = forward_backward(word_scores(features, weights), first, transitions)
            label[np.arange(len(truth)), truth] -= 1
            same = part[1:] == part[:-1]
            np.subtract.at(moves, (truth[:-1][same], truth[1:][same]), 1)
            fixed, (gram, owner) = features
            ids = np.concatenate([fixed.ravel(), gram])
            own = np.concatenate([np.repeat(np.arange(len(begin)), fixed.shape[1]), owner])
            slope = np.stack([np.bincount(ids, label[own, c], len(weights)) for c in range(k)], axis=1) / len(begin)
            slope += 1e-7 * weights
            seen += slope**2
            weights -= (rate * slope / np.sqrt(seen)).astype(np.float32)
            moves = moves / len(begin) + 1e-5 * transitions
            seen_moves += moves**2
            transitions -= rate * moves / np.sqrt(seen_moves)
    return LanguageModel(languages, weights, transitions)


def train_language_model(docs: DataFrame, max_lines: int = 12_000, max_chars: int = 600) -> LanguageModel:
    """Fit on a sample of ``docs`` with ``text`` and ``lang``: at most about ``max_lines`` lines, of ``max_chars`` characters each.

    Rows without text or language are not used. The sample is drawn by a hash
    of the text, so it is the same in every run. Without any such row the model
    knows no language.
    """
    labelled = docs.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    n = labelled.select("lang").count()
    each = int(np.clip(max_lines // max(n, 1), 1, 20))
    share = min(1.0, max_lines / max(n * each, 1))
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    rows = (
        labelled.filter(spread < int(share * (1 << 30)))
        .select("lang", spread.alias("at"), F.explode(F.slice(F.split("text", "\n"), 1, each)).alias("line"))
        .select("lang", "at", F.substring("line", 1, max_chars).alias("line"))
        .filter(F.col("line").rlike(r"\p{L}")).limit(2 * max_lines).collect()
    )
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    rows.sort(key=lambda r: (hash((r["at"] * 2654435761) % 4294967291), r["line"], r["lang"]))
    return fit([r["line"] for r in rows], [r["lang"] for r in rows])


def _document_scores(data: np.ndarray, starts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Mean over each text's words with a letter of their distribution; zeros for a text without such words."""
    n = len(starts) - 1
    line_cut = np.cumsum(data == 10)
    data = words.LOWER_ASCII[data]
    begin, end, doc = words.spans(words.SPACE[data], starts)
    lettered = np.concatenate([[0], np.cumsum(_LETTER[data])])
    own = lettered[end] > lettered[begin]
    begin, end, doc = begin[own], end[own], doc[own]
    out = np.zeros((n, len(model.languages)))
    if len(begin):
        line = line_cut[begin]
        first = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])))
        label, _ = forward_backward(word_scores(word_features(data, begin, end), model.weights), first, model.transitions)
        for c in range(label.shape[1]):
            out[:, c] = np.bincount(doc, label[:, c], n)
        out /= np.maximum(np.bincount(doc, minlength=n), 1)[:, None]
    return out


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id, lang_pred`` and ``score``, the share of its words in that language.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 for
    a text that is null or has no letter, and for every text if the model knows no language. Only the text is looked at. Repeated
    rows each give a row; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the size of the corpus

    def predict(batches):
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for batch in batches:
            if not len(own.languages):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([UNDETERMINED] * batch.num_rows, pa.string()), pa.array(np.zeros(batch.num_rows))], names=schema.names)
                continue
            text = batch.column("text")
            data, offsets = words.text_bytes(text)
            for i, j in words.blocks(offsets, words.BLOCK_BYTES // 2):
                scores = _document_scores(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], own)
                best, score = scores.argmax(axis=1), scores.max(axis=1)
                plain = np.concatenate([[0], np.cumsum(_LETTER[data[offsets[i] : offsets[j]]] & (data[offsets[i] : offsets[j]] < 128))])
                ascii_letters = plain[offsets[i + 1 : j + 1] - offsets[i]] - plain[offsets[i:j] - offsets[i]]
                for d in np.flatnonzero(ascii_letters == 0):
                    if not regex.search(r"\p{L}", text[i + int(d)].as_py() or ""):
                        best[d], score[d] = len(own.languages), 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1).astype(float))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(predict, schema)
