"""Training-text pipeline: each stage works on all that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm import bpe, decontamination, near_duplicates, quality_rules, secret_scan
from sessionflow.llm.queries import WORD_BPE_FILE
from sessionflow.llm.storage import stored
from sessionflow.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their text."""
    return secret_scan.SecretScanner(docs, path="source").mask(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE), encoding="utf-8") as f:
        return bpe.encode_texts(docs, f.read())


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
