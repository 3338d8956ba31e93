"""Ready-to-run corpus jobs over a data folder: each function takes
(spark, root) and returns the job's result over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import (
    decontamination, jaccard_join, line_dedup, passage_dedup, quality, resampling, secret_scan, simhash, subword, toxicity,
    url_filter, vector_codes, warc,
)
from feedlens.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    return warc.archive_round_trip(read(spark, root, "pages"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_dedup.line_dedup_report(read(spark, root, "documents"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    return url_filter.judge_urls(read(spark, root, "pages"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.secrets_report(read(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.toxicity_report(read(spark, root, "documents"), read(spark, root, "labels"))


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    return subword.encode_documents(read(spark, root, "documents"), model_file())


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    return jaccard_join.similar_groups(read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    return passage_dedup.repeats_report(read(spark, root, "documents"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_codes.compress_vectors(read(spark, root, "embeddings"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def find_similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return simhash.simhash_groups(read(spark, root, "documents"))
