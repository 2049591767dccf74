"""The training-data pipeline: raw documents in, tokenized training mix out.

Each stage takes (spark, docs, sf_dir), works on everything its predecessor kept and
returns documents again; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import bpe, curriculum_mix, quality_crf, secret_scan, simhash_dedup
from panelcast.llm.corpus import read
from panelcast.session import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier rejects."""
    return quality_crf.keep_good(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs, width=3, distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets inside texts."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the source weights, in training order."""
    return curriculum_mix.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of every text."""
    return bpe.tokenize(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and reread."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
