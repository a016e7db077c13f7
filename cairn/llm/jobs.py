"""Corpus jobs: functions of (spark, base_dir) over the documents table and its companions.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (bpe, decontamination, hilbert_shards, multiset_fingerprint, near_dedup, quality,
                       recurrent_lm, secret_scan, substring_dedup, surrogates, token_counts)
from cairn.sources.tables import read_table

SURROGATE_KEY = "SURROGATE_KEY"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file())


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats of earlier text, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(documents, tokenizer_file())
    decoded = bpe.decode_tokens(encoded, tokenizer_file())
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced, and the number of replacements.

    The key comes from the environment variable SURROGATE_KEY; without it, surrogates can
    be computed by anyone who knows this library.
    """
    return surrogates.replace_entities(spark, read_table(spark, base_dir, "documents"),
                                       os.environ.get(SURROGATE_KEY, ""), count_column="n_replaced")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 shards of documents, cut from Hilbert order over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards.assign_shards(documents, ["lang", "source", "size"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    scores = quality.score_quality(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return scores.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 per cent or more."""
    return near_dedup.near_duplicates(spark, read_table(spark, base_dir, "documents"), shingle_words=4)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document under a recurrent language model and under word counts."""
    return recurrent_lm.score_documents(spark, read_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edit of it, and how alike they are."""
    mf = multiset_fingerprint
    pairs = mf.compare_with_edits(spark, read_table(spark, base_dir, "documents"))
    vector, edited, after = (F.col(c) for c in ("vector", "edited_vector", "next_vector"))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        mf.fingerprint_text(vector).alias("fingerprint"),
                        mf.fingerprint_text(edited).alias("edited_fingerprint"),
                        mf.likeness(vector, edited).alias("near_edited"), mf.likeness(vector, after).alias("near_next"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the item and the place."""
    return decontamination.benchmark_overlaps(
        spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: how many of each general kind, and where all of them stand."""
    found = secret_scan.find_secrets(spark, read_table(spark, base_dir, "documents"))
    general = [rule.kind for rule in secret_scan.RULES[:3]]

    def number_of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number_of, general),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
