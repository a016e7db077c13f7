"""From raw documents to token ids in five stages, each written before the next reads it.

    quality      documents that score as poor go
    near_dedup   one document of each near-duplicate group stays
    benchmark    documents with benchmark passages go
    surrogates   personal data and secrets are replaced
    encode       texts become token ids
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import bpe, decontamination, jobs, near_dedup, quality, surrogates
from cairn.llm.tables import kept
from cairn.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.drop_low_quality(spark, docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return surrogates.replace_entities(spark, docs, os.environ.get(jobs.SURROGATE_KEY, ""))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    encoded = bpe.encode_texts(docs, jobs.tokenizer_file())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("surrogates", replace_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
