"""The operators applied to whole stored tables: each query reads the tables
below a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import bpe, collocations, decontamination, html_text, language_model, near_duplicates, quality_model, quality_rules, repeated_passages, secret_scan, shard_ring, token_alignment, toxicity
from sessionflow.sources.tables import table_path

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity probabilities of every document."""
    docs = _read(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _read(spark, root, "labels")))


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of training."""
    docs = _read(spark, root, "documents")
    model = quality_model.train_quality(docs, _read(spark, root, "labels"), ~_held_out(3, 1))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    with open(path, encoding="utf-8") as f:
        return bpe.encode_texts(_read(spark, root, "documents"), f.read(), digests=True)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return quality_rules.assess_quality(_read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_read(spark, root, "pages"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeated_passages.remove_repeated(_read(spark, root, "documents"), digests=True)


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_read(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    ids = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", ids.alias("items_sha256"), "contaminated", "near_item_ids")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate credential in the documents, judged; values only as digests."""
    docs = _read(spark, root, "documents")
    found = secret_scan.SecretScanner(docs, path="source").findings(docs)
    return found.select("doc_id", "place", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    docs = _read(spark, root, "documents")
    model = language_model.train(docs.where(~_held_out(7, 2)))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard, with numbers of documents at most one apart, and its slot there."""
    placed = shard_ring.assign_shards(_read(spark, root, "documents"), shards)
    return placed.select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations.collocations(_read(spark, root, "documents"))


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_RANK_FILE), encoding="ascii") as ranks, open(os.path.join(folder, PIECE_FILE), "rb") as pieces:
        found = token_alignment.align_tokens(_read(spark, root, "documents"), ranks.read(), pieces.read(), digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")
