"""From raw documents to tokens: each stage filters or rewrites what the stage
before it kept, and the last one encodes it.

A stage takes (spark, docs, root): the documents so far, and the folder with
the tables that it learns from or compares with. `run` writes every stage's
result to shared storage before the next one reads it, so a lost executor
never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontamination, jaccard_join, line_dedup, subword, toxicity
from feedlens.llm.common import stored
from feedlens.llm.jobs import model_file, read


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without toxic documents, by a model trained on the labelled ones."""
    model = toxicity.train_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without lines that an earlier document has."""
    return line_dedup.drop_common_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard_join.keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without passages of the benchmark's items."""
    return decontamination.remove_contamination(docs, read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As tokens, with merge dropout."""
    return subword.encode_documents(docs, model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
