"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and is written as
Parquet in the shared folder, so a stage never reruns an earlier one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cyclekit.llm.contamination import remove_benchmark_text
from cyclekit.llm.mixing import mixed_documents
from cyclekit.llm.grading import good_documents
from cyclekit.llm.shingles import one_per_group
from cyclekit.llm.tokens import token_digests, word_tokenizer
from cyclekit.sources.sinks import write_new_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and low-quality documents."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and list each document's place in them."""
    return token_digests(docs, word_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mix),
    ("token shards", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last stage's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_new_table(spark, stage(spark, docs, sf_dir), re.sub(r"\W", "_", name))
    return docs
