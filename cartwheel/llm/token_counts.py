"""Token counts at every prefix of every text, and the questions they answer without encoding again."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.word_bpe import encoded_blocks


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens`` and ``prefix_steps``.

    ``prefix_steps`` holds one signed byte for each character of the text in
    NFC: by how much the token count changes when the text is cut after that
    character rather than before it. Its running sum is the exact count at
    every prefix. Special strings in a text count as the tokenizer's special
    tokens. A null text counts as empty: no bytes, no tokens, no steps.
    Repeated rows each give a row; columns besides ``doc_id`` and ``text`` are
    ignored.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("prefix_steps", T.BinaryType()),
    ])

    def count(batches):
        for batch in batches:
            ids, text = batch.column("doc_id"), batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            for i, j, _, counts, steps in encoded_blocks(text, tokenizer, prefixes=True):
                yield pa.RecordBatch.from_arrays(
                    [ids[i:j], n_bytes[i:j], pa.array(counts), pa.array(steps, pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


@F.pandas_udf(T.LongType())
def _count_at(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    return pd.Series([None if s is None else int(np.frombuffer(s, np.int8)[: max(0, n)].sum(dtype=np.int64)) for s, n in zip(steps, n_chars)], dtype="Int64")


@F.pandas_udf(T.LongType())
def _longest(steps: pd.Series, budget: pd.Series) -> pd.Series:
    def one(s: bytes, most: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= most)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([None if s is None else one(s, b) for s, b in zip(steps, budget)], dtype="Int64")


def tokens_in_prefix(steps: Column | str, n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` characters."""
    return _count_at(steps, n_chars)


def longest_prefix_within(steps: Column | str, budget: Column) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return _longest(steps, budget)
