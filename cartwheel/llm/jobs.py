"""Runnable jobs over a folder of tables: each takes ``(spark, data_dir)`` and reads ``documents.parquet`` there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.alignment import align_tokenizers, link_statistics
from cartwheel.llm.byte_bpe import decode_ids, encode_texts
from cartwheel.llm.decontaminate import benchmark_matches
from cartwheel.llm.fill_in_middle import fill_in_middle, restored_text
from cartwheel.llm.language_crf import predict_languages, train_language_model
from cartwheel.llm.license_scan import scan_licenses
from cartwheel.llm.line_dedup import matching_lines
from cartwheel.llm.near_duplicates import near_duplicate_groups
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.passages import repeated_passages
from cartwheel.llm.repetition import repetition_report
from cartwheel.llm.sharding import shard_documents
from cartwheel.llm.storage import keeps_result
from cartwheel.llm.token_counts import prefix_token_counts
from cartwheel.llm.word_bpe import tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition and the verdict of the quality rules for every document."""
    return repetition_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, its ids given by their checksum."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(WORD_BPE))
    return pieces.select(
        "doc_id", "start", F.col("n_tokens").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds a context of 2048 tokens."""
    counts = prefix_token_counts(_table(spark, data_dir, "documents"), tokenizer_path(WORD_BPE))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of doc_id, is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85% of shared 3-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def passages_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that repeats in another document, and the document that keeps it."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark question found in a document, as it is or with other values in its slots."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats or nearly repeats an earlier one, with the line it matches."""
    return matching_lines(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of equal bytes that keep equal texts together."""
    shards = shard_documents(_table(spark, data_dir, "documents"), shards=8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for infilling, its output and the text restored from it given by their digests."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, its ids and the decoded text given by their digests."""
    ranks = tokenizer_path(BYTE_BPE_RANKS)
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.concat("cut_start", F.col("text").cast("binary"), "cut_end"), 256).alias("decoded_sha256"))


@keeps_result
def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tokens that cover the same bytes in two tokenizers, and how usual their links are in the corpus."""
    aligned = align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return link_statistics(aligned.select("*", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
